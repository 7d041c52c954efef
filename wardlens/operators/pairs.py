"""Co-occurrence counts for catalogue items, computed without a self-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, posexplode, size

from wardlens.functions.columns import sum_columns


def pair_totals(
    itemsets_df: DataFrame,
    items_col: str,
    first_col: str,
    second_col: str,
    weight_cols: Sequence[str],
) -> DataFrame:
    """Sum `weight_cols` for each pair of items that co-occur in `items_col`, with `first_col` < `second_col`.

    The arrays must hold sorted, distinct items from a catalogue, which bounds their length. Rows that
    share an array suffix are aggregated before being exploded into pairs, so the work scales with the
    number of distinct itemsets rather than rows, and a large itemset is distributed across many tasks.
    """
    suffixes_df = (
        itemsets_df.where(size(items_col) > 1)
        .select(
            items_col, *weight_cols, posexplode(items_col).alias("_index", first_col)
        )
        .where(col("_index") < size(items_col) - 1)
        .groupBy(
            first_col,
            F.slice(items_col, col("_index") + 2, size(items_col)).alias("_greater"),
        )
        .agg(*sum_columns(*weight_cols))
    )
    return (
        suffixes_df.withColumn(second_col, explode("_greater"))
        .groupBy(first_col, second_col)
        .agg(*sum_columns(*weight_cols))
    )

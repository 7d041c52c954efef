"""Running aggregates and ranking that never sort an entire table or hot key in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    get,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from wardlens.operators.skew import HotKeys, find_hot_keys, get_shuffle_partitions
from wardlens.sources.scratch import checkpoint

_SLICE = "_slice"


class RunningAggregate(NamedTuple):
    """A running aggregate: the "sum" or the "min" of `value` up to and including the current row."""

    function: str
    value: Column


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add running aggregates per key. Rows tied on `order_by` are processed in one task, in arbitrary order.

    A regular key uses a single window partition. Hot keys are range-partitioned evenly; each range
    is a separate window partition whose results are merged with the totals of the preceding ranges.
    """
    hot = find_hot_keys(df, *keys) if hot is None else hot
    if not hot:
        return _accumulate_over_window(df, keys, order_by, aggregates)
    non_hot_df = _accumulate_over_window(
        df.where(~hot.matches()), keys, order_by, aggregates
    )
    return non_hot_df.unionByName(
        _accumulate_in_slices(df.where(hot.matches()), keys, order_by, aggregates)
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number in the given order, using a range sort and per-partition offsets."""
    numbered_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {_SLICE: spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    # Collects one row per shuffle partition. Generated ids are consecutive within a partition.
    partition_stats = sorted(
        numbered_df.groupBy(_SLICE).agg(F.min(output_col), count("*")).collect()
    )
    first_row_numbers = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=1
    )
    offsets = {
        partition_id: start - first_id
        for (partition_id, first_id, _), start in zip(
            partition_stats, first_row_numbers
        )
    }
    offset_array = lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    return numbered_df.withColumn(
        output_col, col(output_col) + get(offset_array, col(_SLICE))
    ).drop(_SLICE)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based rank in `rank_col`."""
    if k < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark's window group limit keeps k rows per group in each task, avoiding a shuffle of entire groups.
        ranked_df = df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked_df = with_running_aggregates(
            df, keys, order_by, {rank_col: RunningAggregate("sum", lit(1))}
        )
    return ranked_df.where(col(rank_col) <= k).withColumn(
        rank_col, col(rank_col).cast("bigint")
    )


def latest_per_key(df: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `sequence_col`. Each task shuffles at most one row per key."""
    return top_per_group(df, [key], [desc(sequence_col)], 1, "_rank").drop("_rank")


def _accumulate_over_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {
            name: call_function(function, value).over(running_window)
            for name, (function, value) in aggregates.items()
        }
    )


def _accumulate_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to ensure that both uses below see the same partitioning.
    partitioned_df = checkpoint(
        df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *keys, *order_by
        ).withColumn(_SLICE, struct(*keys, spark_partition_id().alias("_index")))
    )
    partition_totals_df = partitioned_df.groupBy(_SLICE).agg(
        *(
            call_function(function, value).alias(name)
            for name, (function, value) in aggregates.items()
        )
    )
    preceding_window = (
        Window.partitionBy(*(col(_SLICE)[key] for key in keys))
        .orderBy(col(_SLICE)["_index"])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = struct(
        *(
            call_function(agg.function, col(name)).over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        )
    )
    # Only a partition's first key can continue from an earlier one, so this has at most one row per partition.
    prefix_totals_df = (
        partition_totals_df.select(
            _SLICE,
            prefix_totals.alias("_before"),
            count("*").over(preceding_window).alias("_ranges"),
        )
        .where(col("_ranges") > 0)
        .drop("_ranges")
    )
    return (
        _accumulate_over_window(partitioned_df, [_SLICE], order_by, aggregates)
        .join(broadcast(prefix_totals_df), _SLICE, "left")
        .withColumns(
            {
                name: _merge_partials(agg.function, col("_before")[name], col(name))
                for name, agg in aggregates.items()
            }
        )
        .drop(_SLICE, "_before")
    )


def _merge_partials(function: str, left: Column, right: Column) -> Column:
    """Merge two partial aggregates, either of which is null if it had no input values."""
    if function == "sum":
        return coalesce(left + right, left, right)
    if function == "min":
        return least(left, right)
    raise ValueError(f"no running {function}")

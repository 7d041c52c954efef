"""Hot key detection and salted joins for skewed data.

Hospital data has placeholder keys, such as one patient id for all unidentified patients or one stay id
for all unlinked specimens. A single key can account for a third of a table. The choice of hot keys
affects only the partitioning, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Approximate row count at which a key is treated as hot. The session config overrides the default.
HOT_KEY_ROWS_SETTING = "spark.wardlens.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Cap on the number of salted keys, taken largest first. It is raised to the shuffle partition count
# if that is higher, so any key beyond the cap is smaller than an average partition.
_MAX_SALTED_KEYS = 2_000

# Keys with fewer rows than this are not worth salting, however small the partitions are.
_MIN_SKEWED_KEY_ROWS = 1_000

# The sampling fraction targets this many rows for a key exactly at the hot key threshold.
_SAMPLE_ROWS_PER_HOT_KEY = 50

# Dimension tables below this uncompressed size are broadcast.
BROADCAST_BYTES_SETTING = "spark.wardlens.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent values of the key columns. Empty and falsy if there are no hot keys."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        """Return a predicate for rows with a hot key. It is never null, and null keys can also be hot."""
        return xxhash64(*self.columns).isin(*self.hashes)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, *columns: str, min_rows: int | None = None) -> HotKeys:
    """Estimate key frequencies from a small sample and return the keys that are too large for one task.

    This triggers a Spark job. If `df` is expensive to compute, sample its source table instead and pass
    the result to the operator as `hot`. `min_rows` overrides the session's hot key threshold.
    """
    threshold = min_rows or get_hot_key_threshold(df.sparkSession)
    sampled_threshold = min(threshold, _SAMPLE_ROWS_PER_HOT_KEY)
    top_keys = (
        df.select(xxhash64(*columns).alias("key"))
        .sample(sampled_threshold / threshold, seed=0)
        .groupBy("key")
        .count()
        .where(col("count") >= sampled_threshold)
        .orderBy(desc("count"))
        .take(max(_MAX_SALTED_KEYS, get_shuffle_partitions(df.sparkSession)))
    )
    return HotKeys(columns, tuple(row.key for row in top_keys))


def find_skewed_keys(
    df: DataFrame, *columns: str, n_rows: int | None = None
) -> HotKeys:
    """Return the hot keys, plus smaller keys that still exceed the average shuffle partition size.

    This counts `df` unless `n_rows` is given, so it is best suited to materialised tables.
    """
    spark = df.sparkSession
    rows_per_partition = (
        df.count() if n_rows is None else n_rows
    ) // get_shuffle_partitions(spark)
    return find_hot_keys(
        df,
        *columns,
        min_rows=min(
            get_hot_key_threshold(spark), max(rows_per_partition, _MIN_SKEWED_KEY_ROWS)
        ),
    )


def skew_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a potentially skewed `fact_df` to a `lookup_df` with few rows per join key.

    Fact rows with a hot key are salted by the hash of `spread_by`, and the matching lookup rows are
    replicated for every salt value. Falls back to a plain join if there are no hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup keeps or drops facts; it cannot be a {how} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    hot = find_hot_keys(fact_df, *join_keys) if hot is None else hot
    if not hot:
        return fact_df.join(lookup_df, join_keys, how)
    return (
        _add_salt(fact_df, hot, spread_by)
        .join(
            _replicate_across_salts(lookup_df, hot.matches()), [*join_keys, _SALT], how
        )
        .drop(_SALT)
    )


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    on: str,
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join to a dimension table that is expected to be small, such as hospitals or diagnoses.

    Measures the table and, if it is small enough, broadcasts it to avoid shuffling `fact_df`.
    Otherwise falls back to `skew_join`.
    """
    max_broadcast_bytes = int(
        fact_df.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    row_bytes_expr = (
        f"octet_length(CAST(struct(*) AS string)) + {16 * len(dimension_df.columns)}"
    )
    if (
        dimension_df.selectExpr(f"coalesce(sum({row_bytes_expr}), 0)").collect()[0][0]
        < max_broadcast_bytes
    ):
        return fact_df.join(broadcast(dimension_df), on, how)
    return skew_join(fact_df, dimension_df, on, how, spread_by=spread_by)


def join_one_to_many(
    parents_df: DataFrame,
    children_df: DataFrame,
    on: str,
    *,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left-join `parents_df`, which is unique by `on`, to a potentially skewed `children_df`."""
    hot = find_hot_keys(children_df, on) if hot is None else hot
    if not hot:
        return parents_df.join(children_df, on, "left")
    # A replicated parent yields an unmatched row for each salt value with no children. Those rows
    # can be dropped if the parent is known to have children. One row per hot key is broadcast.
    hot_keys_df = (
        children_df.where(hot.matches())
        .select(on, lit(True).alias("_crowded"))
        .distinct()
    )
    is_hot_parent = col("_crowded").isNotNull()
    return (
        _replicate_across_salts(
            parents_df.join(broadcast(hot_keys_df), on, "left"), is_hot_parent
        )
        .join(
            _add_salt(children_df, hot, spread_by).withColumn("_matched", lit(True)),
            [on, _SALT],
            "left",
        )
        .where(col("_matched").isNotNull() | ~is_hot_parent)
        .drop(_SALT, "_crowded", "_matched")
    )


def _add_salt(df: DataFrame, hot: HotKeys, spread_by: str) -> DataFrame:
    salt = pmod(xxhash64(spread_by), lit(get_shuffle_partitions(df.sparkSession))).cast(
        "int"
    )
    return df.withColumn(_SALT, when(hot.matches(), salt).otherwise(0))


def _replicate_across_salts(df: DataFrame, is_hot: Column) -> DataFrame:
    max_salt = when(is_hot, get_shuffle_partitions(df.sparkSession) - 1).otherwise(0)
    return df.withColumn(_SALT, explode(sequence(lit(0), max_salt)))

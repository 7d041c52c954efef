"""Deterministic random assignment and sampling. A row's outcome depends only on the seed and its key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    get,
    size,
    sort_array,
    when,
)

from wardlens.functions.draws import DEFAULT_SEED, choose_label, choose_index, uniform
from wardlens.operators.ordered import top_per_group
from wardlens.operators.skew import join_dimension


def assign_weighted(
    rows: DataFrame,
    key: str,
    name: str,
    labels: Sequence[str] | Mapping[str, float],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add column `name` sampled from `labels`, uniformly for a sequence or by weight for a mapping."""
    return rows.withColumn(name, choose_label(uniform(key, name, seed), labels))


def assign_by_chance(
    rows: DataFrame, key: str, name: str, chance: Column, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add flag column `name`, set to 1 with the per-row probability `chance`."""
    return rows.withColumn(name, (uniform(key, name, seed) < chance).cast("bigint"))


def sample_per_group(
    rows: DataFrame, group_col: str, key: str, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to `k` rows per non-null group without replacement, adding `pick_number` and `group_size`."""
    non_null_df = rows.where(col(group_col).isNotNull())
    randomized_df = non_null_df.withColumn("_draw", uniform(key, "sample", seed))
    group_sizes_df = non_null_df.groupBy(group_col).agg(count("*").alias("group_size"))
    return (
        top_per_group(randomized_df, [group_col], ["_draw", key], k, "pick_number")
        .drop("_draw")
        .join(group_sizes_df, group_col)
    )


def collect_members(
    children_df: DataFrame, parent_col: str, child_col: str
) -> DataFrame:
    """Collect each parent's distinct children into a sorted `members` array, e.g. departments per hospital."""
    return (
        children_df.where(col(parent_col).isNotNull())
        .groupBy(parent_col)
        .agg(sort_array(collect_set(child_col)).alias("members"))
    )


def assign_within_parent(
    rows: DataFrame,
    key: str,
    children_df: DataFrame,
    parent_col: str,
    child_col: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fill nulls in `child_col` by sampling uniformly from the children of the row's parent."""
    sampled_child = get(
        "members",
        choose_index(uniform(key, child_col, seed), array_size("members")).cast("int"),
    )
    return (
        join_dimension(
            rows,
            collect_members(children_df, parent_col, child_col),
            parent_col,
            "left",
            spread_by=key,
        )
        .withColumn(child_col, coalesce(child_col, sampled_child))
        .select(*rows.columns)
    )


def department_roster(departments_df: DataFrame) -> DataFrame:
    """Return the department count and comma-separated department IDs for each hospital."""
    return collect_members(departments_df, "hospital_id", "department_id").select(
        "hospital_id",
        size("members").cast("bigint").alias("num_departments"),
        array_join("members", ",").alias("department_ids"),
    )


def fill_departments(
    stays_df: DataFrame, departments_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Impute missing departments at random from each stay's hospital. `outcome` is given, assigned or none."""
    flagged_df = stays_df.withColumn(
        "outcome", when(col("department_id").isNotNull(), "given")
    )
    filled_df = assign_within_parent(
        flagged_df, "admission_id", departments_df, "hospital_id", "department_id", seed
    )
    assignment_outcome = when(col("department_id").isNotNull(), "assigned").otherwise(
        "none"
    )
    return filled_df.withColumn("outcome", coalesce("outcome", assignment_outcome))

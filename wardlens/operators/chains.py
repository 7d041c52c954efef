"""Traversal of parent-child hierarchies, which may be very deep and contain branches, orphans and cycles."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from wardlens.operators.skew import (
    HotKeys,
    find_hot_keys,
    get_hot_key_threshold,
    skew_join,
)
from wardlens.sources.scratch import checkpoint, written

# Pointer jumps per iteration once few paths remain, when job startup costs more than a join.
_SMALL_INPUT_JUMPS = 5

_SOURCE = "_source"


def traverse_from_roots(
    nodes_df: DataFrame,
    id_col: str,
    parent_col: str,
    max_depth: int,
    value_col: str,
    combine: Callable[[Column, Column], Column] = lambda inherited, current: current,
    lazy: bool = False,
) -> DataFrame:
    """Traverse breadth-first from the roots and return the visited rows with a 1-based `depth` and `inherited`.

    A child's `inherited` is `combine` applied to its parent's `inherited` (null for a root) and `value_col`.

    Each join adds one level and retains the previous ones, so the plan is a linear chain of joins.
    These joins use only the checkpointed ids and values of non-leaf nodes; full rows are joined once,
    at the end. With `lazy`, nothing is checkpointed, so the result can define a view, at the cost of
    including the leaf nodes in every join.
    """
    is_root = col(parent_col).isNull()
    children_df = nodes_df.where(~is_root)
    hot = HotKeys((_SOURCE,), find_hot_keys(children_df, parent_col).hashes)

    def select_roots(df: DataFrame) -> DataFrame:
        typed_null = lit(None).cast(nodes_df.schema[value_col].dataType)
        return df.where(is_root).withColumns({"depth": lit(1), "inherited": typed_null})

    def expand_level(visited_df: DataFrame, df: DataFrame, how: str) -> DataFrame:
        parent_state_df = visited_df.select(
            col(id_col).alias(_SOURCE),
            (col("depth") + 1).alias("depth"),
            combine(col("inherited"), col(value_col)).alias("inherited"),
        )
        # Roots join on their own id and ignore the match. A null join key would send them all to one partition.
        keyed_df = df.withColumn(_SOURCE, coalesce(parent_col, id_col))
        return (
            skew_join(
                keyed_df, parent_state_df, _SOURCE, how, spread_by=id_col, hot=hot
            )
            .withColumn("depth", when(is_root, 1).otherwise(col("depth")))
            .withColumn("inherited", when(~is_root, col("inherited")))
            .where(col("depth") <= max_depth)
            .drop(_SOURCE)
        )

    hierarchy_df = nodes_df.select(id_col, parent_col, value_col)
    if not lazy:
        hierarchy_df = checkpoint(
            hierarchy_df.join(
                children_df.select(col(parent_col).alias(id_col)).distinct(),
                id_col,
                "left_semi",
            )
        )
    visited_df = select_roots(hierarchy_df)
    for _ in range(max_depth - 2):
        visited_df = expand_level(visited_df, hierarchy_df, "left")
    return select_roots(nodes_df).unionByName(
        expand_level(visited_df, children_df, "inner")
    )


def find_roots(
    nodes_df: DataFrame, id_col: str, parent_col: str, flag_cols: Sequence[str] = ()
) -> DataFrame:
    """Resolve each node with a parent id to the topmost existing node on its path, at any depth.

    Returns `id_col`, `top` (the topmost node), `path_length` (the node count, including both ends)
    and, for each boolean column in `flag_cols`, whether it is true for any node on the path. `top` and
    `path_length` are null for nodes in or below a cycle. Nodes with a null parent id are not returned.

    Uses pointer jumping: each iteration extends an unresolved path with the path of its next node,
    doubling its length, so a chain of a million nodes takes at most twenty iterations. Each iteration
    reads only the output of the previous one, so the work shrinks as paths are resolved.
    """
    path_cols = [id_col, "next", "top", "length", *flag_cols]
    is_resolved = col("next").isNull()
    paths_df, unresolved_count = _checkpoint_paths(
        _init_paths(nodes_df, id_col, parent_col, flag_cols)
    )
    lookup_df, resolved_dfs = paths_df, []
    while unresolved_count:
        resolved_dfs.append(paths_df.where(is_resolved).select(*path_cols))
        unresolved_df = paths_df.where(~is_resolved)
        previous_count = unresolved_count
        if unresolved_count >= get_hot_key_threshold(nodes_df.sparkSession):
            unresolved_df = _extend_paths(
                unresolved_df,
                lookup_df,
                id_col,
                flag_cols,
                find_hot_keys(unresolved_df, "next"),
            )
        else:
            for _ in range(_SMALL_INPUT_JUMPS):
                unresolved_df = _extend_paths(
                    unresolved_df, lookup_df, id_col, flag_cols, HotKeys(("next",))
                )
        paths_df, unresolved_count = _checkpoint_paths(unresolved_df)
        # Each iteration resolves at least the shortest acyclic path, so no progress means only cyclic paths remain.
        if unresolved_count == previous_count:
            break
        # An unresolved path points to a node in this iteration's output, or to the suffix of a newly resolved path.
        lookup_df = paths_df.select(*path_cols).union(
            paths_df.where(is_resolved).select("last_part.*").distinct()
        )

    return reduce(DataFrame.union, resolved_dfs, paths_df.select(*path_cols)).select(
        id_col,
        when(is_resolved, col("top")).alias("top"),
        when(is_resolved, col("length")).alias("path_length"),
        *flag_cols,
    )


def _init_paths(
    nodes_df: DataFrame, id_col: str, parent_col: str, flag_cols: Sequence[str]
) -> DataFrame:
    """Build the initial paths, resolving those whose parent is a root or is missing. Roots are not read again."""
    children_df = nodes_df.where(col(parent_col).isNotNull())
    parents_df = nodes_df.select(
        struct(col(parent_col).isNull().alias("is_root"), *flag_cols).alias("above"),
        col(id_col).alias(parent_col),
    )
    parent_is_root = col("above.is_root").eqNullSafe(True)
    return skew_join(
        children_df, parents_df, parent_col, "left", spread_by=id_col
    ).select(
        id_col,
        when(~col("above.is_root"), col(parent_col)).alias("next"),
        when(parent_is_root, col(parent_col)).otherwise(col(id_col)).alias("top"),
        when(parent_is_root, 2).otherwise(1).cast("bigint").alias("length"),
        *(
            (col(flag) | (parent_is_root & col("above")[flag])).alias(flag)
            for flag in flag_cols
        ),
    )


def _extend_paths(
    paths_df: DataFrame,
    lookup_df: DataFrame,
    id_col: str,
    flag_cols: Sequence[str],
    hot: HotKeys,
) -> DataFrame:
    """Extend each unresolved path with the path of its `next` node, storing that suffix in `last_part`."""
    suffixes_df = lookup_df.select(
        struct(id_col, "next", "top", "length", *flag_cols).alias("rest"),
        col(id_col).alias("next"),
    )
    return skew_join(
        paths_df, suffixes_df, "next", "left", spread_by=id_col, hot=hot
    ).selectExpr(
        id_col,
        "rest.next AS next",
        "coalesce(rest.top, top) AS top",
        "length + coalesce(rest.length, 0) AS length",
        *(f"{flag} OR rest.{flag} IS TRUE AS {flag}" for flag in flag_cols),
        (
            "coalesce(rest, last_part) AS last_part"
            if "last_part" in paths_df.columns
            else "rest AS last_part"
        ),
    )


def _checkpoint_paths(paths_df: DataFrame) -> tuple[DataFrame, int]:
    """Truncate the lineage and count the unresolved paths."""
    checkpointed_df = written(paths_df)
    return checkpointed_df, checkpointed_df.where(col("next").isNotNull()).count()

"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Every step is an aggregation or a salted join, so a node's adjacency list is never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from wardlens.llm.staging import stage_to_storage
from wardlens.operators.skew import skew_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the minimum node ID in its connected component, returned as `root`.

    `edges` (node, root) must point from the larger ID to the smaller. A component's minimum node has no output row.
    """
    edges = stage_to_storage(edges.distinct())
    while not _is_star_forest(edges):
        edges = stage_to_storage(
            _apply_small_star(stage_to_storage(_apply_large_star(edges)))
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.where((col("side") == 0) & (col("degree") > 1)).isEmpty()


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's minimum neighbour, if smaller."""
    with_min_root = skew_join(
        edges,
        _get_min_roots(edges).withColumnRenamed("node", "root"),
        "root",
        "left",
        spread_by="node",
    )
    return with_min_root.select("node", coalesce("least", "root").alias("root"))


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its other roots to its minimum root."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    with_min_root = skew_join(edges, _get_min_roots(edges), "node", spread_by="root")
    return with_min_root.select(
        new_node.alias("node"), col("least").alias("root")
    ).distinct()

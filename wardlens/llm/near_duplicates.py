"""Cluster near-duplicate documents using an inverted index over their MinHash signatures.

1. Index each distinct text under every (coordinate, value) pair of its signature.
2. Apply prefix filtering. With posting lists sorted by length, two texts with enough collisions must
   share a list in their prefixes. Common passages produce long lists, which this prunes.
3. Group prefix lists with the same minimum node into a neighbourhood. A task counts its collisions,
   verifies candidates against the full shingle sets, and emits at most one edge per text (`minhash.py`).
4. Split large neighbourhoods into blocks that each include the minimum node, and compare within blocks
   first. This merges a cluster of duplicates, so only texts outside the largest component need to be
   compared against all other blocks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardlens.llm.blocks import (
    TextBlock,
    to_list_array,
    apply_block_udf,
    to_struct_array,
    rebatch_by_key,
)
from wardlens.llm.columns import content_hash, null_to_empty
from wardlens.llm.components import connected_components
from wardlens.llm.minhash import MinHash
from wardlens.llm.staging import stage_to_storage
from wardlens.operators.skew import (
    HotKeys,
    find_hot_keys,
    find_skewed_keys,
    skew_join,
    get_shuffle_partitions,
)

BLOCK_BYTES = 4 * 2**20

_KEY, _GROUP = "_text_key", "_group"
_SKETCH_TYPE = "struct<n_shingles: long, weight: long, signature: array<long>>"

# Computing signatures scans a batch's shingles once per coordinate. Batches of this size fit in the CPU cache.
_SIGNATURE_BATCH_BYTES = 2**18

# Per-row overhead added to each text's size, which limits the row count of blocks of short texts.
_ROW_OVERHEAD_BYTES = 1024

# Small neighbourhoods are combined into batches of at least this many rows.
_ROWS_PER_BATCH = 128


def mark_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `kept` to `docs` (doc_id, text), overwriting them if present.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. `component_id` is the minimum ID in the
    row's connected component, and `kept` is true if it equals the row's own ID. `block_bytes` limits the
    text a task holds in memory and does not affect the result.

    Null or blank texts have no shingles and never match. Texts may be any length. Matching uses only the
    text, so IDs may be duplicated or null; a null ID is kept only if its component has no non-null ID.
    Empty input returns an empty DataFrame.
    """
    group = col(_GROUP)
    return (
        _with_duplicate_groups(docs, minhash, block_bytes)
        .withColumns(
            {"n_shingles": group["n_shingles"], "component_id": _component_id()}
        )
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        .drop(_KEY, _GROUP)
    )


def remove_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one unmodified row per `mark_near_duplicates` component, even if its minimum ID is duplicated."""
    return (
        _with_duplicate_groups(docs, minhash, block_bytes)
        .where(col(_GROUP)["is_first"] & col("doc_id").eqNullSafe(_component_id()))
        .dropDuplicates([_KEY, "doc_id"])
        .drop(_KEY, _GROUP)
    )


def _component_id() -> Column:
    group = col(_GROUP)
    return when(group["n_shingles"] > 0, group["first_id"]).otherwise(col("doc_id"))


def _with_duplicate_groups(
    docs: DataFrame, minhash: MinHash, block_bytes: int
) -> DataFrame:
    """Add each text's hash key, shingle count, minimum ID in its component, and whether it is the canonical text."""
    keyed_docs = docs.withColumn(_KEY, content_hash(null_to_empty("text")))
    hot_keys = find_skewed_keys(keyed_docs, _KEY)
    sketch = apply_block_udf(
        partial(_compute_sketches, minhash=minhash),
        null_to_empty("text"),
        _SKETCH_TYPE,
        _SIGNATURE_BATCH_BYTES,
    )
    nodes = stage_to_storage(
        keyed_docs.select(_KEY, "doc_id", sketch.alias("sketch"))
        .groupBy(_KEY)
        .agg(F.min("doc_id").alias("doc_id"), first("sketch").alias("sketch"))
        .select(_KEY, monotonically_increasing_id().alias("node"), "doc_id", "sketch.*")
    )
    members = _build_neighbourhoods(
        _prefix_postings(nodes, minhash.min_collisions), nodes
    )
    candidates = nodes.join(members, "node", "left_semi").select(_KEY, "node")
    texts = skew_join(
        keyed_docs.select(_KEY, "doc_id", "text"),
        candidates,
        _KEY,
        spread_by="doc_id",
        hot=hot_keys,
    )
    texts = stage_to_storage(texts.dropDuplicates([_KEY]).select("node", "text"))
    roots = _cluster_neighbourhoods(members, texts, minhash, block_bytes)
    return skew_join(
        keyed_docs,
        _assign_group_ids(nodes, roots),
        _KEY,
        spread_by="doc_id",
        hot=hot_keys,
    )


def _compute_sketches(texts: TextBlock, minhash: MinHash) -> pa.Array:
    shingle_sets = minhash.shingle_sets(texts)
    shingle_counts = np.diff(shingle_sets.offsets)
    non_empty_indices = np.flatnonzero(shingle_counts)
    values = minhash.signatures(shingle_sets)[non_empty_indices].ravel().view(np.int64)
    signature = to_list_array(
        values, np.repeat(non_empty_indices, minhash.n_coordinates), len(shingle_counts)
    )
    return to_struct_array(
        n_shingles=shingle_counts,
        weight=texts.lengths + _ROW_OVERHEAD_BYTES,
        signature=signature,
    )


def _prefix_postings(nodes: DataFrame, min_collisions: int) -> DataFrame:
    """Return (node, list) rows for each node's shared posting lists, excluding the `min_collisions - 1` longest."""
    postings = nodes.select(
        "node", posexplode("signature").alias("coordinate", "value")
    )
    postings = postings.select("node", xxhash64("coordinate", "value").alias("list"))
    shared_lists = (
        postings.groupBy("list")
        .agg(count("*").alias("length"))
        .where(col("length") > 1)
    )
    prefix_length = size("lists") - min_collisions + 1
    return stage_to_storage(
        skew_join(postings, shared_lists, "list", spread_by="node")
        .groupBy("node")
        .agg(collect_list(struct("length", "list")).alias("lists"))
        .where(prefix_length > 0)
        .select(
            "node",
            explode(F.slice(sort_array("lists")["list"], 1, prefix_length)).alias(
                "list"
            ),
        )
    )


def _build_neighbourhoods(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return (owner, node, weight) rows. Nodes that share a prefix posting list have a common owner."""
    owners = prefixes.groupBy("list").agg(
        F.min("node").alias("owner"), count("*").alias("length")
    )
    members = skew_join(
        prefixes, owners.where(col("length") > 1), "list", spread_by="node"
    )
    node_owners = members.groupBy("node").agg(collect_set("owner").alias("owners"))
    return stage_to_storage(
        node_owners.join(nodes, "node").select(
            explode("owners").alias("owner"), "node", "weight"
        )
    )


def _cluster_neighbourhoods(
    members: DataFrame, texts: DataFrame, minhash: MinHash, block_bytes: int
) -> DataFrame:
    """Compute connected components over all verified edges between members of the same neighbourhood."""
    hot_keys = find_hot_keys(members, "owner")
    block_counts = members.groupBy("owner").agg(
        ceil(F.sum("weight") / block_bytes).alias("n_blocks")
    )
    members = stage_to_storage(
        skew_join(members, block_counts, "owner", spread_by="node", hot=hot_keys)
    )
    n_blocks = col("n_blocks")
    block_ids = when(col("node") == col("owner"), _index_range(n_blocks)).otherwise(
        array(_assign_block(n_blocks))
    )
    tiles = members.select(
        "node", col("node").alias("root"), "owner", explode(block_ids).alias("place")
    )
    roots = connected_components(_verify_candidate_edges(tiles, texts, minhash))

    multi_block_members = members.where(n_blocks > 1)
    if multi_block_members.isEmpty():
        return roots
    tiles = stage_to_storage(
        _build_cross_block_tiles(
            stage_to_storage(_with_root(multi_block_members, roots)),
            hot_keys,
            block_bytes,
        )
    )
    return (
        roots
        if tiles.isEmpty()
        else connected_components(
            roots.union(_verify_candidate_edges(tiles, texts, minhash))
        )
    )


def _build_cross_block_tiles(
    members: DataFrame, hot_keys: HotKeys, block_bytes: int
) -> DataFrame:
    """Build tiles (block pairs) that compare each residual member with every other member of its neighbourhood.

    Residual members are those outside the neighbourhood's largest component. They are assigned to the
    first blocks, and the largest component to the remaining ones.
    """
    component_sizes = members.groupBy("owner", "root").agg(
        F.sum("weight").alias("weight")
    )
    layouts = component_sizes.groupBy("owner").agg(
        F.max(struct("weight", "root"))["root"].alias("main"),
        ceil(F.max("weight") / block_bytes).alias("n_main"),
        ceil((F.sum("weight") - F.max("weight")) / block_bytes).alias("n_stray"),
    )
    is_main = col("root") == col("main")
    n_main = col("n_main")
    n_residual = col("n_stray")
    block_id = when(is_main, n_residual + _assign_block(n_main)).otherwise(
        _assign_block(n_residual)
    )
    paired_block_ids = _index_range(
        when(is_main, n_residual).otherwise(n_residual + n_main)
    )
    return (
        skew_join(
            members,
            layouts.where(n_residual > 0),
            "owner",
            spread_by="node",
            hot=hot_keys,
        )
        .select(
            "node",
            "root",
            "owner",
            block_id.alias("own"),
            explode(paired_block_ids).alias("other"),
        )
        .select(
            "node", "root", "owner", sort_array(array("own", "other")).alias("place")
        )
    )


def _index_range(n: Column) -> Column:
    return sequence(lit(0).cast("long"), n - 1)


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("owner", "node"), n_blocks)


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _verify_candidate_edges(
    tiles: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compare the texts within each (owner, place) tile and return edges between the roots to merge."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile", _ROWS_PER_BATCH):
            old_roots = batch["root"].to_numpy()
            new_roots = minhash.merge_groups(TextBlock.of(batch["text"]), old_roots)
            yield pa.record_batch(
                {
                    "node": old_roots[new_roots < old_roots],
                    "root": new_roots[new_roots < old_roots],
                }
            )

    return (
        tiles.join(texts, "node")
        .select(xxhash64("owner", "place").alias("tile"), "root", "text")
        .repartition(get_shuffle_partitions(tiles.sparkSession), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(emit_edges, "node long, root long")
    )


def _assign_group_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    clustered = _with_root(nodes.select(_KEY, "node", "doc_id", "n_shingles"), roots)
    canonical_docs = clustered.groupBy("root").agg(
        F.min(struct(isnull("doc_id"), "doc_id", _KEY)).alias("first")
    )
    canonical = col("first")
    group = struct(
        "n_shingles",
        canonical["doc_id"].alias("first_id"),
        (canonical[_KEY] == col(_KEY)).alias("is_first"),
    )
    joined = skew_join(
        clustered,
        canonical_docs,
        "root",
        spread_by="node",
        hot=find_hot_keys(roots, "root"),
    )
    return joined.select(_KEY, group.alias(_GROUP))

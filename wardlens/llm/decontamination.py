"""Detect and remove training documents that contain benchmark text.

Each task splits its documents into shards, builds a word-level suffix array per shard, and looks up
every suffix of every benchmark item by binary search. Documents are never shuffled. The benchmark
is shipped to the tasks in size-limited blocks, with one pass over the corpus per block.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wardlens.llm.arrays import slice_by_weight, concat_ranges
from wardlens.llm.blocks import (
    NOT_ALPHANUMERIC,
    TextBlock,
    TokenizedBlock,
    to_list_array,
    apply_block_udf,
    to_struct_array,
)
from wardlens.llm.columns import merge_spans, null_to_empty, total_length
from wardlens.llm.staging import stage_to_storage
from wardlens.llm.suffix_array import SuffixArray

SHARD_BYTES = 2**20
BENCHMARK_BLOCK_BYTES = 4 * 2**20

_SEARCH_RESULT_COLUMN = "_found"
_SEARCH_RESULT_TYPE = "struct<n_words: long, matches: array<struct<start: long, end: long, item_id: string, item_start: long>>>"
_OCCURRENCE_BATCH_SIZE = 2**20
_UNKNOWN_WORD_ID = -1


class _Benchmark(NamedTuple):
    item_ids: pa.Array
    words: TokenizedBlock


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Flag `docs` whose `text` shares at least `window` consecutive words with a `benchmark` item (item_id, text).

    Words are ASCII-lowercased runs of ASCII letters, digits and non-ASCII characters. Items shorter than
    `window` must match in full. Adds these columns, overwriting any with the same name:

    - `matches`: all maximal exact matches, each with its `start` and `end` word offsets in the document,
      the `item_id` as a string, and `item_start`;
    - `n_words`, `n_hit` (words covered by any match), `item_ids` (sorted and distinct) and `contaminated`.

    Null and empty texts have no words and match nothing. Each row is checked independently, regardless of its
    ID or length. Items with the same ID count as one; items with a null ID contribute to `n_hit` but are omitted
    from `item_ids`. Either DataFrame may be empty.
    """
    if window < 1:
        raise ValueError("a window has one word at least")
    for block_idx, block in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        search = partial(_search_shard, benchmark=block, window=window)
        search_result = apply_block_udf(
            search, null_to_empty("text"), _SEARCH_RESULT_TYPE, SHARD_BYTES
        )
        matches = col(_SEARCH_RESULT_COLUMN)["matches"]
        if block_idx:
            docs = stage_to_storage(docs)
            matches = concat("matches", matches)
        docs = docs.withColumn(_SEARCH_RESULT_COLUMN, search_result)
        docs = docs.withColumns(
            {
                "n_words": col(_SEARCH_RESULT_COLUMN)["n_words"],
                "matches": sort_array(matches),
            }
        ).drop(_SEARCH_RESULT_COLUMN)
    return docs.withColumns(
        {
            "n_hit": total_length(merge_spans(col("matches"))),
            "item_ids": sort_array(
                array_distinct(array_compact(col("matches")["item_id"]))
            ),
            "contaminated": size("matches") > 0,
        }
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Filter out rows flagged by `mark_contamination`, leaving the remaining rows unchanged."""
    marked_docs = mark_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, window
    )
    return marked_docs.where(~col("contaminated")).select("row.*")


def get_longest_matches(marked_docs: DataFrame) -> DataFrame:
    """Return each leaked item's longest match across all shards of a marked corpus, breaking ties by lowest doc_id."""
    sort_key = struct(
        (col("start") - col("end")).alias("shortness"), "doc_id", "start", "item_start"
    )
    return (
        marked_docs.select("doc_id", inline("matches"))
        .groupBy("item_id")
        .agg(F.min(sort_key).alias("best"), count("*").alias("n_matches"))
        .select(
            "item_id", "n_matches", (-col("best.shortness")).alias("n_words"), "best.*"
        )
        .drop("shortness")
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[_Benchmark]:
    """Deduplicate the items and hash-partition them into one or more blocks of up to roughly `block_bytes`."""
    items = benchmark.select(
        col("item_id").cast("string"), null_to_empty("text").alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_blocks = max(1, math.ceil(total_bytes / block_bytes))
    for block_idx in range(n_blocks):
        block = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_idx
        ).toArrow()
        texts = TextBlock.of(block["text"].combine_chunks())
        yield _Benchmark(
            block["item_id"].combine_chunks(), texts.words(NOT_ALPHANUMERIC)
        )


def _search_shard(shard: TextBlock, benchmark: _Benchmark, window: int) -> pa.Array:
    doc_words = shard.words(NOT_ALPHANUMERIC)
    item_words = benchmark.words
    index = SuffixArray.build(doc_words.separated())
    # Encode the items with the shard's vocabulary. Unknown words and item separators never match.
    query = np.insert(
        item_words.ids_in(doc_words.vocabulary)[item_words.ids],
        item_words.offsets[1:],
        _UNKNOWN_WORD_ID,
    )
    item_starts, doc_starts = (
        offsets + np.arange(len(offsets))
        for offsets in (item_words.offsets, doc_words.offsets)
    )

    item_lengths = np.diff(item_words.offsets)
    window_sizes = np.minimum(item_lengths, window)
    n_windows = np.where(item_lengths > 0, item_lengths - window_sizes + 1, 0)
    shard_pos, query_pos, match_lengths = _find_maximal_matches(
        index,
        query,
        concat_ranges(item_starts[:-1], n_windows),
        np.repeat(window_sizes, n_windows),
    )

    doc_idx = np.searchsorted(doc_starts, shard_pos, side="right") - 1
    item_idx = np.searchsorted(item_starts, query_pos, side="right") - 1
    start = shard_pos - doc_starts[doc_idx]
    matches = to_struct_array(
        start=start,
        end=start + match_lengths,
        item_id=benchmark.item_ids.take(item_idx),
        item_start=query_pos - item_starts[item_idx],
    )
    return to_struct_array(
        n_words=np.diff(doc_words.offsets),
        matches=to_list_array(matches, doc_idx, len(shard.lengths)),
    )


def _find_maximal_matches(
    index: SuffixArray,
    query: np.ndarray,
    window_starts: np.ndarray,
    window_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge consecutive window matches and return their shard offsets (ascending), query offsets and lengths."""
    first_ranks, counts = index.find(query, window_starts, window_sizes)
    match_starts = [np.zeros((2, 0), np.int64)]
    match_ends = [np.zeros((2, 0), np.int64)]
    for batch in slice_by_weight(counts, _OCCURRENCE_BATCH_SIZE):
        start = np.stack(
            [
                np.repeat(window_starts[batch], counts[batch]),
                index.order[concat_ranges(first_ranks[batch], counts[batch])],
            ]
        )
        end = start + np.repeat(window_sizes[batch], counts[batch])
        match_starts.append(start[:, query[start[0] - 1] != index.tokens[start[1] - 1]])
        match_ends.append(end[:, query[end[0]] != index.tokens[end[1]]])

    def sort_by_alignment(batches: list[np.ndarray]) -> np.ndarray:
        query_pos, shard_pos = pairs = np.concatenate(batches, axis=1)
        return pairs[:, np.lexsort([query_pos, shard_pos - query_pos])]

    # Matches with the same alignment do not overlap, so their sorted starts and ends pair up.
    (query_pos, shard_pos), (query_ends, _) = sort_by_alignment(
        match_starts
    ), sort_by_alignment(match_ends)
    order = np.argsort(shard_pos, kind="stable")
    return shard_pos[order], query_pos[order], (query_ends - query_pos)[order]

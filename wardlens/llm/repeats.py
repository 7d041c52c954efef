"""Exact substring deduplication: remove every passage that occurs more than once in a corpus, at byte level.

A window is any `min_bytes` consecutive bytes of a text. Identical windows are adjacent in a suffix
array, but a suffix array over the whole corpus cannot be built on one machine. The corpus is instead
partitioned so that identical windows are always co-located:

1. A window's anchor (minimizer) is the minimum hash of its shorter substrings, so identical windows
   have the same anchor. Consecutive windows with the same anchor form a piece.
2. A piece whose anchor occurs only once contains no repeats. Identical pieces are deduplicated and
   marked as fully repeated.
3. The pieces of each unresolved anchor go to a single batch, whose Burrows-Wheeler transform (BWT) and
   longest common prefix (LCP) array identify the repeated windows (`bwt.py`). The cost is quadratic
   in string length, so the shared anchor substring is replaced with a short ID.
4. If an anchor has too many distinct pieces for one batch, they are processed recursively with longer
   anchors. In the worst case, recursion ends when the anchor is the whole window and has one piece.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from wardlens.llm.arrays import (
    is_run_start,
    offsets_to_segment_ids,
    concat_ranges,
    rolling_hash,
    rolling_min,
)
from wardlens.llm.blocks import (
    TextBlock,
    to_list_array,
    apply_block_udf,
    to_struct_array,
    rebatch_by_key,
)
from wardlens.llm.bwt import build_bwt
from wardlens.llm.columns import (
    content_hash,
    has_word,
    bind_once,
    merge_spans,
    null_to_empty,
    span,
    total_length,
)
from wardlens.llm.staging import briefly_staged, stage_to_storage
from wardlens.operators.skew import (
    HotKeys,
    find_skewed_keys,
    skew_join,
    get_shuffle_partitions,
)
from wardlens.sources.scratch import shared_folder

_KEY, _SPANS = "_text_key", "_spans"
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_PIECES_TYPE = "array<struct<start: int, length: int, anchor: long, digest: long, echoes: boolean>>"
_PIECE_KEY = ["anchor", "digest"]

# Hashing makes many passes over eight bytes per input byte. Batches of this size fit in the CPU cache.
_HASH_BATCH_BYTES = 2**16

# An anchor ID is encoded as a marker byte that never occurs in UTF-8, followed by the ID in 7-bit digits.
_ANCHOR_ID_MARKER = 0xFF
_ANCHOR_ID_BYTES = 4


@dataclass(frozen=True)
class _SearchConfig:
    """Repeat search parameters. `reach` is the number of candidate anchor substrings per window."""

    min_bytes: int
    reach: int
    max_pieces: int

    @property
    def anchor_bytes(self) -> int:
        return self.min_bytes - self.reach + 1


def mark_repeats(
    docs: DataFrame, min_bytes: int = 200, max_pieces: int = 8192
) -> DataFrame:
    """Mark the bytes covered by any window of `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    Adds `n_bytes`, `removed` (merged byte spans), `n_removed` and `kept_bytes` to `docs` (doc_id, text),
    overwriting them if present. All occurrences are marked, including the first, and they may overlap or
    be in the same text. `max_pieces` limits the BWT batch size and does not affect the result.

    Null text is treated as empty. IDs do not affect the result and may be null or duplicated; the text of
    a duplicate row counts as repeated. Texts may be any length. Empty input returns an empty DataFrame.
    """
    if min_bytes < 1 or not 1 <= max_pieces <= 2**20:
        raise ValueError("min_bytes must be positive, and max_pieces from 1 to 2**20")
    text = null_to_empty("text").cast("binary")
    search = _SearchConfig(
        min_bytes, reach=max(1, min_bytes * 2 // 5), max_pieces=max_pieces
    )
    return (
        _with_repeat_spans(docs, text, "doc_id", search)
        .withColumn("removed", merge_spans(coalesce(_SPANS, array().cast(_SPANS_TYPE))))
        .withColumns(
            {
                "n_bytes": length(text).cast("long"),
                "n_removed": total_length(col("removed")),
                "kept_bytes": array_join(
                    _retained_segments(text, col("removed")), ""
                ).cast("binary"),
            }
        )
        .drop(_SPANS)
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return `docs` with the spans found by `mark_repeats` removed from `text`.

    Characters split by a span boundary are removed entirely, so texts remain valid UTF-8. Documents left
    with no words are dropped. Documents without repeats are unchanged, including null and empty texts.
    """

    def trim_partial_chars(segment: Column) -> Column:
        return when(is_valid_utf8(segment), segment).otherwise(
            btrim(make_valid_utf8(segment), lit("\ufffd"))
        )

    row_without_text = struct("*").withField("text", lit(""))
    marked_docs = mark_repeats(
        docs.select("doc_id", "text", row_without_text.alias("row")), min_bytes
    )
    has_no_repeats = size("removed") == 0
    retained_text = array_join(
        transform(
            _retained_segments(col("text").cast("binary"), col("removed")),
            trim_partial_chars,
        ),
        "",
    )
    # Explode a zero- or one-element array, because a filter would make Spark recompute the retained text.
    texts = when(has_no_repeats, array("text")).otherwise(
        F.filter(array(retained_text), has_word)
    )
    deduplicated = marked_docs.select("row", explode(texts).alias("text"))
    return deduplicated.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _retained_segments(text: Column, removed_spans: Column) -> Column:
    """Return the bytes outside `removed_spans` as strings, which may start or end mid-character."""

    def slice_segments(data: Column) -> Column:
        starts = array_prepend(removed_spans["end"], 0)
        ends = array_append(removed_spans["start"], length(data))
        return zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )

    return bind_once(text, slice_segments)


def _with_repeat_spans(
    df: DataFrame, text: Column, salt_col: str, search: _SearchConfig
) -> DataFrame:
    """Add possibly overlapping spans that cover exactly the repeated windows of `text`, or null if there are none."""
    keyed_df = df.withColumn(_KEY, content_hash(text))
    pieces = apply_block_udf(
        partial(_split_into_pieces, search=search),
        text,
        _PIECES_TYPE,
        _HASH_BATCH_BYTES,
    )
    with briefly_staged(
        keyed_df.select(
            _KEY, monotonically_increasing_id().alias("row"), pieces.alias("cut")
        )
    ) as split_df:
        hot_text_keys = find_skewed_keys(split_df, _KEY)
        candidates, hot_anchors = _filter_shared_anchors(split_df)
    distinct_pieces = stage_to_storage(
        candidates.groupBy(*_PIECE_KEY, "length").agg(
            count("*").alias("copies"), F.min(struct(_KEY, "start")).alias("example")
        )
    )
    texts = keyed_df.select(_KEY, text.alias("text"), col(salt_col).alias("spread"))
    unresolved = stage_to_storage(
        _with_piece_text(
            _get_unresolved_anchor_pieces(distinct_pieces, hot_anchors),
            texts,
            hot_text_keys,
        )
    )
    full_span = array(span(lit(0), col("length")))
    repeats = _compare(unresolved, search).union(
        distinct_pieces.where(col("copies") > 1).select(*_PIECE_KEY, full_span)
    )

    absolute_span = span(
        col("start") + col("in_piece.start"), col("start") + col("in_piece.end")
    )
    spans = (
        skew_join(
            candidates,
            repeats,
            _PIECE_KEY,
            spread_by="row",
            hot=find_skewed_keys(candidates, *_PIECE_KEY),
        )
        .select(_KEY, "start", explode(_SPANS).alias("in_piece"))
        .groupBy(_KEY)
        .agg(collect_set(absolute_span).alias(_SPANS))
    )
    return skew_join(
        keyed_df,
        stage_to_storage(spans),
        _KEY,
        "left",
        spread_by=salt_col,
        hot=hot_text_keys,
    ).drop(_KEY)


def _filter_shared_anchors(split_df: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return the pieces whose anchor occurs more than once, within or across pieces, and the hot anchor keys."""
    pieces = split_df.select(_KEY, "row", inline("cut"))
    hot_keys = find_skewed_keys(
        pieces, "anchor", n_rows=split_df.agg(F.sum(size("cut.echoes"))).first()[0]
    )
    occurrences = F.sum(1 + col("echoes").cast("int"))
    shared_anchors = (
        pieces.groupBy("anchor")
        .agg(occurrences.alias("occurrences"))
        .where(col("occurrences") > 1)
    )
    # Few anchors are shared, so a shuffle hash join is cheaper than sorting all pieces for a sort-merge join.
    shared_anchors = shared_anchors.hint("shuffle_hash")
    return (
        stage_to_storage(
            skew_join(
                pieces.drop("echoes"),
                shared_anchors,
                "anchor",
                "left_semi",
                spread_by="row",
                hot=hot_keys,
            )
        ),
        hot_keys,
    )


def _get_unresolved_anchor_pieces(
    distinct_pieces: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return all pieces of anchors that have at least one non-duplicated piece, with the piece count per anchor."""
    anchors = distinct_pieces.groupBy("anchor").agg(
        count("*").alias("n_pieces"), F.min("copies").alias("fewest")
    )
    return skew_join(
        distinct_pieces,
        anchors.where(col("fewest") == 1),
        "anchor",
        spread_by="digest",
        hot=hot_keys,
    )


def _with_piece_text(
    pieces: DataFrame, texts: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Extract each piece's bytes from one of the texts that contain it."""
    pieces_by_text = pieces.groupBy(col("example")[_KEY].alias(_KEY)).agg(
        collect_list(struct(*_PIECE_KEY, "n_pieces", "example.start", "length")).alias(
            "wanted"
        )
    )
    return (
        skew_join(texts, pieces_by_text, _KEY, spread_by="spread", hot=hot_keys)
        .dropDuplicates([_KEY])
        .select("text", inline("wanted"))
        .select(
            *_PIECE_KEY,
            "n_pieces",
            col("text").substr(col("start") + 1, col("length")).alias("text"),
        )
    )


def _compare(pieces: DataFrame, search: _SearchConfig) -> DataFrame:
    """Find the spans of each piece that also occur in another piece or elsewhere in the same piece."""
    spark = pieces.sparkSession
    is_oversized = (col("n_pieces") > search.max_pieces) & lit(search.reach > 1)
    find_repeats = partial(
        _find_repeats_in_batches, search=search, folder=shared_folder(spark)
    )
    repeats = (
        pieces.where(~is_oversized)
        .repartition(get_shuffle_partitions(spark), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(find_repeats, f"anchor long, digest long, {_SPANS} {_SPANS_TYPE}")
    )
    oversized_groups = pieces.where(is_oversized)
    if oversized_groups.isEmpty():
        return repeats
    refined_search = replace(search, reach=max(1, search.reach // 4))
    return repeats.union(
        _with_repeat_spans(
            oversized_groups, col("text"), "digest", refined_search
        ).select(*_PIECE_KEY, _SPANS)
    )


def _split_into_pieces(block: TextBlock, search: _SearchConfig) -> pa.Array:
    """Split each text into pieces of up to `reach` consecutive windows with the same anchor."""
    hashes = rolling_hash(block.data, search.anchor_bytes)
    anchors = rolling_min(hashes, search.reach)
    has_window = block.lengths >= search.min_bytes
    is_boundary = np.append(is_run_start(anchors), True)
    is_boundary[block.offsets[:-1][has_window]] = is_boundary[
        block.offsets[1:][has_window] - search.min_bytes + 1
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    n_pieces = -(-np.diff(boundaries) // search.reach)
    starts = np.repeat(boundaries[:-1], n_pieces) + search.reach * concat_ranges(
        np.zeros_like(n_pieces), n_pieces
    )
    lengths = np.diff(starts, append=len(anchors)) + search.min_bytes - 1

    # Two windows in a piece can match only if the anchor slides out of one window and still occurs in the next.
    has_repeated_anchor = np.zeros(len(starts), bool)
    repeat_positions = np.flatnonzero(
        (hashes[: len(anchors)] == anchors) & ~is_boundary[1:]
    )
    has_repeated_anchor[np.searchsorted(starts, repeat_positions, side="right") - 1] = (
        True
    )

    text_ids = np.searchsorted(block.offsets, starts, side="right") - 1
    in_bounds = starts + lengths <= block.offsets[text_ids + 1]
    starts, lengths, text_ids = (
        starts[in_bounds],
        lengths[in_bounds],
        text_ids[in_bounds],
    )
    data = block.data.tobytes()
    digests = [
        xxhash.xxh3_64_intdigest(data[start : start + n])
        for start, n in zip(starts.tolist(), lengths.tolist())
    ]
    pieces = to_struct_array(
        start=(starts - block.offsets[text_ids]).astype(np.int32),
        length=lengths.astype(np.int32),
        anchor=anchors[starts].view(np.int64),
        digest=np.array(digests, np.uint64).view(np.int64),
        echoes=has_repeated_anchor[in_bounds],
    )
    return to_list_array(pieces, text_ids, len(block.lengths))


def _find_repeats_in_batches(
    batches: Iterator[pa.RecordBatch], search: _SearchConfig, folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "anchor", max(1, search.max_pieces // 2)):
        pieces = TextBlock.of(batch["text"])
        strings, starts, n_windows = _encode_anchors(
            pieces, batch["anchor"].to_numpy().view(np.uint64), search
        )
        is_repeated = np.zeros(len(pieces.data), bool)
        is_repeated[concat_ranges(starts, n_windows)] = _flag_repeated_windows(
            strings, search.reach - 1 + _ANCHOR_ID_BYTES, folder
        )
        first_starts, last_starts = pieces.runs(is_repeated)
        piece_ids = np.searchsorted(pieces.offsets, first_starts, side="right") - 1
        start, end = (
            np.stack([first_starts, last_starts + search.min_bytes])
            - pieces.offsets[piece_ids]
        ).astype(np.int32)
        spans = to_list_array(
            to_struct_array(start=start, end=end), piece_ids, len(batch)
        )
        yield batch.select(_PIECE_KEY).append_column(_SPANS, spans)


def _encode_anchors(
    pieces: TextBlock, anchors: np.ndarray, search: _SearchConfig
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Replace the first occurrence of the anchor in each window with a short ID.

    Encoded windows are equal if and only if the original windows are. For each anchor occurrence, returns
    one string covering its windows, the start offset of the first window, and the window count.
    """
    hashes = rolling_hash(pieces.data, search.anchor_bytes)
    position_to_piece = offsets_to_segment_ids(pieces.offsets)[: len(hashes)]
    anchor_starts = np.flatnonzero(hashes == anchors[position_to_piece])
    piece_ids = position_to_piece[anchor_starts]
    first_starts = np.maximum.reduce(
        [
            pieces.offsets[piece_ids],
            anchor_starts - search.reach + 1,
            np.append(0, anchor_starts[:-1] + 1),
        ]
    )
    last_starts = np.minimum(
        anchor_starts, pieces.offsets[piece_ids + 1] - search.min_bytes
    )
    first_starts, anchor_starts, last_starts = np.stack(
        [first_starts, anchor_starts, last_starts]
    )[:, first_starts <= last_starts]
    data = pieces.data.tobytes()
    anchor_ids = {}
    strings = []
    for first_start, anchor_start, last_start in zip(
        first_starts.tolist(), anchor_starts.tolist(), last_starts.tolist()
    ):
        anchor_end = anchor_start + search.anchor_bytes
        anchor_id = anchor_ids.setdefault(
            data[anchor_start:anchor_end], len(anchor_ids)
        )
        encoded_id = bytes(
            [_ANCHOR_ID_MARKER, anchor_id >> 14, anchor_id >> 7 & 127, anchor_id & 127]
        )
        strings.append(
            data[first_start:anchor_start]
            + encoded_id
            + data[anchor_end : last_start + search.min_bytes]
        )
    return pa.array(strings, pa.binary()), first_starts, last_starts - first_starts + 1


def _flag_repeated_windows(strings: pa.Array, width: int, folder: str) -> np.ndarray:
    """Flag each window whose suffix shares a `width`-byte prefix with an adjacent suffix in sorted order."""
    encoded = strings.dictionary_encode()
    distinct = TextBlock.of(encoded.dictionary)
    ids = encoded.indices.to_numpy()
    bwt = build_bwt(distinct, width, folder)
    matches_previous = bwt.lcp >= width
    is_repeated_row = matches_previous | np.roll(matches_previous, -1)
    is_repeated = np.repeat(np.bincount(ids) > 1, distinct.lengths)
    for positions, rows in bwt.suffix_rows(distinct, width):
        is_repeated[positions] |= is_repeated_row[rows]
    return is_repeated[
        concat_ranges(distinct.offsets[ids], distinct.lengths[ids] - width + 1)
    ]

"""Train a class-based bigram language model (Brown et al., 1992) and score documents with it.

P(word | previous word) = P(class | previous class) * P(word | class). Texts are split on ASCII whitespace,
ASCII-lowercased, and terminated with one end-of-text token.

Exchange clustering assigns each training word a class based on its neighbours. An out-of-vocabulary (OOV) word
gets the most common class among training words with the same suffix. Word counts and classes stay in a distributed
table: the most frequent words (the lexicon) are shipped to the tasks, and the rest are looked up with a join.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    posexplode,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from wardlens.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from wardlens.llm.blocks import (
    TextBlock,
    TokenizedBlock,
    to_list_array,
    apply_block_udf,
    to_struct_array,
    iter_text_blocks,
)
from wardlens.llm.columns import null_to_empty
from wardlens.llm.exchange import (
    BOUNDARY_UNIT,
    PARTIAL_COUNTS_SCHEMA,
    count_bigrams_by_shard,
    cluster_units,
)
from wardlens.llm.staging import stage_to_storage
from wardlens.operators.skew import skew_join

# Absolute discount subtracted from each known word's count and reassigned to OOV words with the same suffix.
DISCOUNT = 0.75

# Lookup table layout: the boundary token, then the suffix buckets, then the lexicon words.
_N_SUFFIX_BUCKETS = 1021
_FIRST_WORD_UNIT = 1 + _N_SUFFIX_BUCKETS
_SUFFIX_BYTES = 3

# Longer words are never sent to the tasks, which bounds the size of the lexicon in bytes.
_MAX_LEXICON_WORD_BYTES = 48

# Matches the seed of Spark's `xxhash64`, so Python and Spark hash words identically.
_HASH_SEED = 42

# Placeholder class for out-of-lexicon words until the join resolves them.
_UNRESOLVED_CLASS = -1

_BLOCK_BYTES = 4 * 2**20
_BLOCKS_PER_BATCH = 8
_PARTIAL_SCORES_TYPE = """struct<n_tokens: long, n_known: long, log_counts: double, score: double,
    other_words: array<struct<word: binary, ending: int, before: int, after: int>>>"""


class Lexicon(NamedTuple):
    """The most frequent words and their counts, sorted by descending count."""

    words: pa.Array
    counts: np.ndarray

    def units_of(self, words: TokenizedBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's table index and count, or its suffix bucket and 0 if not in the lexicon."""
        ranks = words.ids_in(self.words)
        units = np.where(
            ranks >= 0, _FIRST_WORD_UNIT + ranks, _hash_suffixes(words.vocabulary)
        )
        return units, np.append(self.counts, 0)[ranks]


class ClassTables(NamedTuple):
    """Lookup tables shipped to every task. Logarithms are base 10."""

    lexicon: Lexicon
    n_texts: int
    classes: np.ndarray
    log_transitions: np.ndarray
    log_class_weights: np.ndarray
    log_unseen_weights: np.ndarray


class ClassModel(NamedTuple):
    """A trained class-based language model.

    `word_counts` holds each training word's count and class. `n_tokens` and `n_distinct` include end-of-text tokens.
    """

    tables: ClassTables
    word_counts: DataFrame
    n_tokens: int
    n_distinct: int


def train_class_model(
    docs: DataFrame,
    n_classes: int = 32,
    *,
    rounds: int = 6,
    lexicon_words: int = 200_000,
    shard_tokens: int = 2**20,
) -> ClassModel:
    """Train a model on all tokens and bigrams in the `text` column of `docs`.

    All words are clustered, using one shard per `shard_tokens` tokens. `lexicon_words` limits how many words are
    shipped to the tasks and does not affect scores. Null texts are treated as empty and rows are not deduplicated.
    Empty input produces a model in which every word is OOV.
    """
    if n_classes < 2 or shard_tokens < 1:
        raise ValueError(
            "there must be two classes at least, and a shard must hold a token"
        )
    texts = docs.select(null_to_empty("text").alias("text"))
    n_texts = texts.count()
    word_counts = stage_to_storage(
        texts.mapInArrow(_count_words, "word binary, ending long, count long")
        .groupBy("word")
        .agg(F.max("ending").alias("ending"), F.sum("count").alias("count"))
    )
    n_tokens = n_texts + (word_counts.agg(F.sum("count")).first()[0] or 0)
    n_shards = 1 + n_tokens // shard_tokens
    partial_counts = texts.mapInArrow(
        partial(_count_bigrams, n_shards=n_shards), PARTIAL_COUNTS_SCHEMA
    )
    hashed_words = word_counts.withColumn(
        "unit", shiftrightunsigned(xxhash64("word"), 1)
    )
    seed_units = [
        row.unit
        for row in hashed_words.orderBy(desc("count"), "word")
        .select("unit")
        .take(n_classes - 2)
    ]
    unit_classes, class_bigrams = cluster_units(
        partial_counts, n_shards, seed_units, n_classes, rounds
    )
    word_counts = stage_to_storage(hashed_words.join(unit_classes, "unit").drop("unit"))

    top_words = _get_top_words(
        word_counts.where(length("word") <= _MAX_LEXICON_WORD_BYTES), lexicon_words
    )
    lexicon = Lexicon(
        top_words["word"].combine_chunks().cast(pa.large_binary()),
        top_words["count"].to_numpy(),
    )
    suffix_class_counts = word_counts.groupBy("ending", "class").count().toArrow()
    distinct_counts = np.zeros((_FIRST_WORD_UNIT, n_classes))
    distinct_counts[
        suffix_class_counts["ending"].to_numpy(),
        suffix_class_counts["class"].to_numpy(),
    ] = suffix_class_counts["count"].to_numpy()
    suffix_classes = _assign_suffix_classes(distinct_counts)
    unseen_weights = 1 + DISCOUNT * distinct_counts.sum(axis=1)
    count_adjustments = np.bincount(
        suffix_classes, unseen_weights, n_classes
    ) - DISCOUNT * distinct_counts.sum(axis=0)
    classes = np.append(suffix_classes, top_words["class"].to_numpy()).astype(np.int32)
    tables = ClassTables(
        lexicon,
        n_texts,
        classes,
        *_smooth(class_bigrams, count_adjustments),
        np.log10(unseen_weights),
    )
    return ClassModel(
        tables,
        word_counts.drop("ending"),
        n_tokens,
        int(distinct_counts.sum()) + (n_texts > 0),
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score `docs` (doc_id, text), returning one row per input row with `doc_id` and these columns:

    - `n_tokens` and `n_known`: the total number of tokens and the number seen in training;
    - `score` and `perplexity`: the log10 probability of the whole text and its per-token perplexity;
    - `base_score`: the log10 probability under a baseline unigram model with add-one smoothing.

    OOV words with the same suffix are treated as a single outcome, so every score is finite. A null or empty text
    has only the end-of-text token. IDs may be null or duplicated, texts may be any length, and other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    block_scores = apply_block_udf(
        partial(_score_block, tables=model.tables),
        null_to_empty("text"),
        _PARTIAL_SCORES_TYPE,
        _BLOCK_BYTES,
    )
    partial_scores = docs.select("doc_id", block_scores.alias("sums"))
    partial_scores = stage_to_storage(
        partial_scores.select(
            "doc_id", "sums.*", monotonically_increasing_id().alias("row")
        )
    )
    out_of_lexicon_scores = _score_out_of_lexicon_words(partial_scores, model)
    n_tokens = col("n_tokens")
    score = col("score") + zeroifnull("more_score")
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return partial_scores.join(out_of_lexicon_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("more_known")).alias("n_known"),
        (col("log_counts") + zeroifnull("more_counts") - n_tokens * log_total).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _score_out_of_lexicon_words(
    partial_scores: DataFrame, model: ClassModel
) -> DataFrame:
    """Sum the emission and incoming/outgoing transition terms of out-of-lexicon tokens for each `row`."""
    tables = model.tables
    count = col("count")
    suffix = col("ending")
    transitions = lit(tables.log_transitions.ravel())

    def get_log_transition(from_class: Column, to_class: Column) -> Column:
        return transitions[from_class * len(tables.log_transitions) + to_class]

    tokens = partial_scores.select("row", posexplode("other_words")).select(
        "row", "pos", "col.*"
    )
    joined = skew_join(tokens, model.word_counts, "word", "left", spread_by="row")
    joined = joined.withColumn(
        "class", coalesce("class", lit(tables.classes[:_FIRST_WORD_UNIT])[suffix])
    )
    joined = joined.withColumn(
        "last_class", lag("class").over(Window.partitionBy("row").orderBy("pos"))
    )
    word_class = col("class")
    prev_class = col("before")
    next_class = col("after")
    incoming = get_log_transition(
        when(prev_class == _UNRESOLVED_CLASS, col("last_class")).otherwise(prev_class),
        word_class,
    )
    outgoing = when(next_class == _UNRESOLVED_CLASS, 0.0).otherwise(
        get_log_transition(word_class, next_class)
    )
    log_weight = coalesce(
        log10(count - DISCOUNT), lit(tables.log_unseen_weights)[suffix]
    )
    return joined.groupBy("row").agg(
        F.count("count").alias("more_known"),
        F.sum(log10(count + 1)).alias("more_counts"),
        F.sum(
            incoming + outgoing + log_weight - lit(tables.log_class_weights)[word_class]
        ).alias("more_score"),
    )


def _get_top_words(word_counts: DataFrame, n_words: int) -> pa.Table:
    """Return the most frequent words, prefiltering with a count histogram so only about `n_words` rows are sorted."""
    histogram = (
        word_counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(desc("count"))
    )
    top_bins = histogram.limit(n_words).toArrow()
    is_needed = lengths_to_offsets(top_bins["words"].to_numpy())[:-1] < n_words
    min_count = min(top_bins["count"].filter(is_needed).to_pylist(), default=0)
    return (
        word_counts.where(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(n_words)
        .toArrow()
    )


def _hash_suffixes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's trailing bytes to a suffix bucket."""
    words = TextBlock.of(vocabulary)
    suffix_codes = np.zeros(len(vocabulary), np.int64)
    for from_end in range(1, _SUFFIX_BYTES + 1):
        suffix_codes = suffix_codes << 8 | np.where(
            words.lengths >= from_end,
            words.data.take(words.offsets[1:] - from_end, mode="clip"),
            0,
        )
    return 1 + suffix_codes % _N_SUFFIX_BUCKETS


def _add_boundary_tokens(word_values: np.ndarray, words: TokenizedBlock) -> np.ndarray:
    """Map each token to its word's value and append a boundary token to each text.

    When the result is rolled by one position, the boundaries also serve as start-of-text markers.
    """
    return np.insert(word_values[words.ids], words.offsets[1:], BOUNDARY_UNIT)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        ids, _, vocabulary = block.words()
        yield pa.record_batch(
            {
                "word": vocabulary.cast(pa.binary()),
                "ending": _hash_suffixes(vocabulary),
                "count": np.bincount(ids),
            }
        )


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    def tokenize_block(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        words = block.words()
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, vocabulary, repeat(_HASH_SEED)),
            np.uint64,
            len(vocabulary),
        )
        token_ids = _add_boundary_tokens(
            np.arange(1, len(hashes) + 1, dtype=np.int32), words
        )
        return np.append(BOUNDARY_UNIT, (hashes >> 1).astype(np.int64)), token_ids

    tokenized_blocks = map(tokenize_block, iter_text_blocks(batches, _BLOCK_BYTES))
    while blocks := list(islice(tokenized_blocks, _BLOCKS_PER_BATCH)):
        vocabularies, token_ids = zip(*blocks)
        units, merged_ids = np.unique(np.concatenate(vocabularies), return_inverse=True)
        starts = lengths_to_offsets(np.array(list(map(len, vocabularies))))
        merged_ids = merged_ids.astype(np.int32)
        tokens = np.concatenate(
            [merged_ids[start:][ids] for start, ids in zip(starts, token_ids)]
        )
        del blocks, vocabularies, token_ids, merged_ids
        pa.default_memory_pool().release_unused()
        yield from count_bigrams_by_shard(tokens, units, n_shards)


def _assign_suffix_classes(distinct_counts: np.ndarray) -> np.ndarray:
    """Assign each suffix (row) the class (column) with the most words, or the largest class if the suffix is unseen."""
    votes = np.where(
        distinct_counts.any(axis=1, keepdims=True),
        distinct_counts,
        distinct_counts.sum(axis=0),
    )
    return np.append(BOUNDARY_UNIT, 1 + votes[1:, 1:].argmax(axis=1))


def _smooth(
    class_bigrams: np.ndarray, count_adjustments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return smoothed log transition probabilities and the log of each class's total word weight.

    A known word's weight is its discounted count. The OOV weight of a suffix is 1 plus the mass discounted from
    known words with that suffix. `count_adjustments` is the resulting net change to each class's count. Transitions
    are smoothed towards the class weights, with a total pseudocount equal to the number of classes.
    """
    n_classes = len(class_bigrams)
    totals = class_bigrams.sum(axis=1)
    weights = totals + count_adjustments
    transitions = (class_bigrams + n_classes * weights / weights.sum()) / (
        totals[:, None] + n_classes
    )
    # Empty classes produce log(0), but are never looked up.
    with np.errstate(divide="ignore"):
        return np.log10(transitions), np.log10(weights)


def _score_block(block: TextBlock, tables: ClassTables) -> pa.Array:
    """Compute partial scores for each text, excluding terms that involve out-of-lexicon words."""
    words = block.words()
    n_texts = len(block.lengths)
    token_text_ids = offsets_to_segment_ids(words.offsets)
    units, counts = tables.lexicon.units_of(words)
    classes = tables.classes[units]
    in_lexicon = counts > 0

    def sum_by_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(token_text_ids, word_values[words.ids], n_texts)

    token_classes = _add_boundary_tokens(
        np.where(in_lexicon, classes, _UNRESOLVED_CLASS), words
    )
    prev_classes = np.roll(token_classes, 1)
    transitions = np.where(
        (prev_classes == _UNRESOLVED_CLASS) | (token_classes == _UNRESOLVED_CLASS),
        0,
        tables.log_transitions[prev_classes, token_classes],
    )
    log_weights = np.log10(np.where(in_lexicon, counts - DISCOUNT, 1))
    emissions = np.where(in_lexicon, log_weights - tables.log_class_weights[classes], 0)
    unresolved_idx = np.flatnonzero(~in_lexicon[words.ids])
    text_ids = token_text_ids[unresolved_idx]
    word_ids = words.ids[unresolved_idx]
    unresolved_words = to_struct_array(
        word=words.vocabulary.take(word_ids).cast(pa.binary()),
        ending=units[word_ids].astype(np.int32),
        before=prev_classes[unresolved_idx + text_ids],
        after=token_classes[unresolved_idx + text_ids + 1],
    )
    return to_struct_array(
        n_tokens=np.diff(words.offsets) + 1,
        n_known=sum_by_text(in_lexicon).astype(np.int64) + (tables.n_texts > 0),
        log_counts=sum_by_text(np.log10(counts + 1)) + math.log10(tables.n_texts + 1),
        score=sum_by_text(emissions)
        + np.add.reduceat(transitions, words.offsets[:-1] + np.arange(n_texts)),
        other_words=to_list_array(unresolved_words, text_ids, n_texts),
    )

"""Language identification that models each document as a mixture of languages.

Each word is assumed to come from one language, with a likelihood computed from its byte n-grams. Expectation-
maximisation (EM) fits the mixture weights for a set of languages. The set starts with the most likely single
language, and languages are added greedily while the log-likelihood gain exceeds a penalty (based on Lui,
Lau and Baldwin, 2014). Training shuffles only n-gram counts, and prediction requires no shuffle.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, nvl, when

from wardlens.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    value_counts,
    rolling_hash,
)
from wardlens.llm.blocks import (
    BLOCK_BYTES,
    NOT_ALPHABETIC,
    TextBlock,
    to_list_array,
    apply_block_udf,
    to_struct_array,
)
from wardlens.llm.columns import null_to_empty

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4)

# Caps the model size, since it is sent to every task. The model has one four-byte cell per language and bucket.
MAX_MODEL_CELLS = 2**24

_MIXTURE_TYPE = "array<struct<lang: string, share: double>>"
_EM_STEPS = 10

# Fraction of each language's probability mass that is distributed uniformly over all buckets.
_SMOOTHING = 0.01

# Floor on a word's likelihood relative to its best language, since names and loanwords occur in any language.
_MIN_LIKELIHOOD = 1e-4

# Above this many languages, the block size is scaled down to keep the word-by-language matrix the same size.
_LANGUAGES_PER_FULL_BLOCK = 8


class LanguageModel(NamedTuple):
    """Natural log probabilities of each n-gram bucket (column) for each of `languages` (row)."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_language_model(docs: DataFrame, bucket_bits: int = 16) -> LanguageModel:
    """Train a model on `docs` (text, lang) by counting n-grams in `2 ** bucket_bits` hash buckets per language.

    Rows with a null `lang` or no letters are skipped; duplicate rows are counted each time. If no rows remain,
    the model has no languages.
    """
    labelled_df = docs.select(
        null_to_empty("text").alias("text"), col("lang").cast("string")
    )
    labelled_df = labelled_df.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    max_languages = MAX_MODEL_CELLS >> bucket_bits
    if (
        docs.select("lang").dropna().distinct().limit(max_languages + 1).count()
        > max_languages
    ):
        raise ValueError(
            f"there are more than {max_languages} languages; use fewer bucket_bits"
        )
    counts = (
        labelled_df.mapInArrow(
            partial(_count_ngrams, bucket_bits=bucket_bits),
            "lang string, bucket long, count double",
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(counts["lang"].unique().to_pylist())
    count_matrix = np.zeros((len(languages), 2**bucket_bits))
    language_ids = pc.index_in(
        counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    count_matrix[language_ids, counts["bucket"].to_numpy()] = counts["count"].to_numpy()
    smoothed = (1 - _SMOOTHING) * count_matrix / count_matrix.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING / 2**bucket_bits
    return LanguageModel(languages, np.log(smoothed).astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 3.0
) -> DataFrame:
    """Add or overwrite the `languages`, `lang_pred` and `score` columns of `docs`. Only `text` is read.

    `languages` lists the detected languages with their shares of the words, in descending order with ties broken
    by name. `lang_pred` and `score` are the top language and its share. An additional language is included if it
    increases the log-likelihood of an n-word text by more than `penalty * log(n + 1)`.

    If a text is null or has no letters, or the model has no languages, the list is empty, `lang_pred` is "und"
    and `score` is 0. Rows are scored independently and may be any length. Empty input returns an empty DataFrame.
    """
    mixture = empty_mixture = array().cast(_MIXTURE_TYPE)
    if model.languages:
        block_bytes = (
            BLOCK_BYTES
            * _LANGUAGES_PER_FULL_BLOCK
            // max(_LANGUAGES_PER_FULL_BLOCK, len(model.languages))
        )
        mixture = apply_block_udf(
            partial(_predict_block, model=model, penalty=penalty),
            null_to_empty("text"),
            _MIXTURE_TYPE,
            block_bytes,
        )
    top_language = get("languages", 0)
    return docs.withColumn(
        "languages",
        when(null_to_empty("text").rlike(r"\p{L}"), mixture).otherwise(empty_mixture),
    ).withColumns(
        {
            "lang_pred": nvl(top_language["lang"], lit(UNDETERMINED)),
            "score": nvl(top_language["share"], lit(0.0)),
        }
    )


def _hash_ngrams(
    vocabulary: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the buckets of n-grams starting in or just before each word, and their offsets."""
    words = TextBlock.of(vocabulary)
    # Pad each word with enough spaces that no n-gram spans two words.
    padding = max(NGRAM_SIZES)
    starts = words.offsets[:-1] + padding * np.arange(len(vocabulary))
    padded = np.full(len(words.data) + padding * len(vocabulary), ord(" "), np.uint8)
    padded[concat_ranges(starts + 1, words.lengths)] = words.data
    positions = concat_ranges(starts, words.lengths + 1)
    offsets = lengths_to_offsets(words.lengths + 1)
    for size in NGRAM_SIZES:
        yield (
            rolling_hash(padded, size)[positions] >> np.uint64(64 - bucket_bits)
        ).view(np.int64), offsets


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            counts = np.zeros(2**bucket_bits)
            for block in TextBlock.of(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ).split(BLOCK_BYTES):
                words = block.words(NOT_ALPHABETIC)
                for buckets, offsets in _hash_ngrams(words.vocabulary, bucket_bits):
                    counts += np.bincount(
                        buckets,
                        np.repeat(np.bincount(words.ids), np.diff(offsets)),
                        len(counts),
                    )
            nonzero_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero_buckets)),
                    "bucket": nonzero_buckets,
                    "count": counts[nonzero_buckets],
                }
            )


class _Evidence(NamedTuple):
    """Likelihoods by language (row) and occurrence counts for the distinct words of each text that has words."""

    likelihoods: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def of_texts(self, text_ids: np.ndarray) -> "_Evidence":
        sizes = np.diff(self.offsets)[text_ids]
        word_indices = concat_ranges(self.offsets[text_ids], sizes)
        return _Evidence(
            self.likelihoods.take(word_indices, axis=1),
            self.counts[word_indices],
            lengths_to_offsets(sizes),
        )

    def total(self, word_values: np.ndarray | float) -> np.ndarray:
        """Sum `word_values` for each text, weighted by word count."""
        return np.add.reduceat(word_values * self.counts, self.offsets[:-1], axis=-1)

    def mixed(self, weights: np.ndarray) -> np.ndarray:
        """Return the likelihood of each word under its text's mixture `weights`."""
        return (
            self.likelihoods * np.repeat(weights, np.diff(self.offsets), axis=1)
        ).sum(axis=0)


def _predict_block(block: TextBlock, model: LanguageModel, penalty: float) -> pa.Array:
    words = block.words(NOT_ALPHABETIC)
    n_texts = len(block.lengths)
    vocab_size = len(words.vocabulary)
    scores = np.zeros((len(model.languages), vocab_size), np.float32)
    for buckets, offsets in _hash_ngrams(
        words.vocabulary, model.log_probabilities.shape[1].bit_length() - 1
    ):
        scores += np.add.reduceat(
            model.log_probabilities.take(buckets, axis=1), offsets[:-1], axis=1
        )
    # Each n-gram size covers the whole word, so average the log-likelihoods across sizes to avoid overcounting.
    likelihoods = np.maximum(
        np.exp((scores - scores.max(axis=0)) / len(NGRAM_SIZES)), _MIN_LIKELIHOOD
    )

    pair_keys, counts = value_counts(
        offsets_to_segment_ids(words.offsets) * vocab_size + words.ids
    )
    text_ids, word_ids = np.divmod(pair_keys, max(1, vocab_size))
    nonempty_text_ids, sizes = value_counts(text_ids)
    evidence = _Evidence(
        likelihoods.take(word_ids, axis=1),
        counts.astype(np.float32),
        lengths_to_offsets(sizes),
    )
    weights = _choose_mixtures(evidence, penalty).astype(np.float64)
    weights /= weights.sum(axis=0)

    language_ids, text_indices = np.nonzero(weights)
    order = np.lexsort([-weights[language_ids, text_indices], text_indices])
    language_ids = language_ids[order]
    text_indices = text_indices[order]
    predictions = to_struct_array(
        lang=pa.array(model.languages).take(language_ids),
        share=weights[language_ids, text_indices],
    )
    return to_list_array(predictions, nonempty_text_ids[text_indices], n_texts)


def _choose_mixtures(evidence: _Evidence, penalty: float) -> np.ndarray:
    """Fit the mixture weight of each language (row) in each text (column). Unselected languages get 0."""
    n_languages = len(evidence.likelihoods)
    monolingual_scores = evidence.total(np.log(evidence.likelihoods))
    weights = (
        np.arange(n_languages)[:, None] == monolingual_scores.argmax(axis=0)
    ).astype(np.float32)
    active_texts = np.arange(weights.shape[1])
    for n_components in range(2, n_languages + 1):
        trial_weights = weights[:, active_texts]
        n_words = evidence.total(1.0)
        base_likelihoods = evidence.mixed(trial_weights)
        gradients = np.where(
            trial_weights > 0,
            -np.inf,
            evidence.total(evidence.likelihoods / base_likelihoods),
        )
        trial_weights *= 1 - 1 / n_components
        trial_weights[gradients.argmax(axis=0), np.arange(len(active_texts))] = (
            1 / n_components
        )
        for _ in range(_EM_STEPS):
            trial_weights *= (
                evidence.total(evidence.likelihoods / evidence.mixed(trial_weights))
                / n_words
            )
        gain = evidence.total(np.log(evidence.mixed(trial_weights) / base_likelihoods))
        improved = np.flatnonzero(gain > penalty * np.log1p(n_words))
        if not len(improved):
            break
        active_texts = active_texts[improved]
        evidence = evidence.of_texts(improved)
        weights[:, active_texts] = trial_weights[:, improved]
    return weights

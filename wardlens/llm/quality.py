"""Filter documents by quality using two fixed rules, then a decision list learned from labelled documents.

Statistics and rules are evaluated as row-level built-in Spark expressions, so they need no shuffle and
run no Python on the executors.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wardlens.llm.columns import (
    has_word,
    bind_once,
    merge_spans,
    null_to_empty,
    span,
    total_length,
    split_words,
)
from wardlens.llm.decision_list import Rule, first_matching_rule, learn_rules

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add `base_failed` and the following statistics over the full `text`, overwriting them if present.

    - `n_words`, `word_chars`: words split on ASCII whitespace, and their total length in code points;
    - `n_symbols` (any of `#*$%&|<>`), `n_capitals`, `n_non_letters`: code point counts;
    - `n_lines`, `n_dup_lines`: non-blank lines, and how many of them duplicate an earlier line;
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text.

    `base_failed` is true if the text has fewer than 10 words or more than 20% repeated words. Null text
    is treated as empty.
    """
    text = null_to_empty("text")
    lines_expr = F.filter(split(text, "\n"), has_word)

    def build_stats(words: Column, non_blank_lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
            "n_lines": size(non_blank_lines),
            "n_dup_lines": size(non_blank_lines)
            - size(array_distinct(non_blank_lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    # Use a generator (inline) so the statistics are computed once, however many filters reference them.
    statistics = inline(
        array(
            bind_once(
                split_words(text),
                lambda words: bind_once(
                    lines_expr, lambda lines: build_stats(words, lines)
                ),
            )
        )
    )
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return (
        docs.drop(*docs.select(statistics).columns)
        .select("*", statistics)
        .withColumn("base_failed", failed)
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> list[Rule]:
    """Learn rules that reject the `docs` (doc_id, text) with quality 0 in `labels` (doc_id, quality).

    Rules are fitted on a deterministic sample of at most `max_examples` labelled rows, excluding those
    that fail the fixed rules. Null IDs and null labels are dropped. If an ID has multiple labels, the
    minimum is used. Returns no rules unless the sample contains both classes.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_poor"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    features = _ratio_features()
    rows = (
        with_statistics(
            docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
        )
        .where(~col("base_failed"))
        .select(xxhash64("doc_id", "text").alias("draw"), "is_poor", *features.values())
        .orderBy("draw")
        .take(max_examples)
    )
    is_low_quality, *feature_values = (
        np.array([row[1:] for row in rows], float).reshape(-1, 1 + len(features)).T
    )
    return learn_rules(
        dict(zip(features, feature_values)),
        is_low_quality > 0,
        min_precision,
        min_support,
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `with_statistics` columns, `rejected_by` ("base", the first matching rule, or null) and `kept`.

    Each row is evaluated independently, regardless of its ID or length. Null and empty texts fail the
    fixed rules. Empty input returns an empty DataFrame.
    """
    reason = when(col("base_failed"), "base").otherwise(
        first_matching_rule(rules, _ratio_features())
    )
    return (
        with_statistics(docs)
        .withColumn("rejected_by", reason)
        .withColumn("kept", isnull("rejected_by"))
    )


def remove_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the unmodified rows of `docs` that pass `evaluate_quality`."""
    return (
        evaluate_quality(docs.select("text", struct("*").alias("row")), rules)
        .where("kept")
        .select("row.*")
    )


def _ratio_features() -> dict[str, Column]:
    """Return the features available to rules. All are ratios, independent of document length."""
    ratios = {
        "chars_per_word": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "capital_share": ("n_capitals", "word_chars"),
        "non_letter_share": ("n_non_letters", "word_chars"),
        "words_per_line": ("n_words", "n_lines"),
        "duplicate_line_share": ("n_dup_lines", "n_lines"),
        "repeated_word_share": ("n_repeat_words", "n_words"),
    }
    return {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in ratios.items()
    }


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Sorting makes duplicates adjacent, costing O(n log n) in text length."""

    def ngram_at(start: Column) -> Column:
        return concat_ws(
            " ", *(get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        return total_length(
            merge_spans(
                transform(starts, lambda start: span(start, start + REPEAT_WINDOW))
            )
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        has_repeats = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_repeats, bind_once(sort_array(indexed_ngrams), count_covered_words)
        ).otherwise(0)

    last_start = size(words) - REPEAT_WINDOW
    return when(
        last_start > 0,
        bind_once(transform(sequence(lit(0), last_start), ngram_at), count_from_ngrams),
    ).otherwise(0)

"""Test quality metrics against a pure Python reference, and learned rules against held-out labels."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_random_text,
    table,
    add_conflicting_columns,
)
from tests.support import get_sample_dir, values
from wardlens.llm.decision_list import Condition, Rule, learn_rules
from wardlens.llm.quality import (
    evaluate_quality,
    learn_quality_rules,
    remove_low_quality,
)
from wardlens.llm.queries import read_table

LABEL_SCHEMA = "doc_id long, quality int"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "A ", "#😀\n", "\n", "\r\n"], k=rng.randint(0, 90)))
        for _ in range(80)
    ]
    texts += [
        "a " * 5,
        "a " * 6,
        generate_random_text(1, 9),
        generate_random_text(1, 10),
        f"{generate_random_text(2, 100_000)}\n{generate_random_text(2, 300)}",
        "a " * 100_000,
    ]
    texts += [
        f"{generate_random_text(3, 5)} {generate_random_text(4, n)} {generate_random_text(3, 5)}"
        for n in (39, 40)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    evaluated_df = evaluate_quality(
        add_conflicting_columns(table(spark, rows), "n_words", "kept"), []
    )
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    expected = [
        (doc_id, *brute_force_quality_metrics(text or "")) for doc_id, text in rows
    ]
    assert sort_rows(values(evaluated_df, "doc_id", *columns)) == sort_rows(expected)


def test_rules_apply_in_order_without_python_udfs_or_shuffle(spark):
    rules = [
        Rule((Condition("capital_share", True, 0.5),)),
        Rule((Condition("symbols_per_word", True, 0.5),)),
    ]
    clean_text = generate_random_text(1, 30)
    texts = [
        clean_text,
        clean_text.replace(" ", "# "),
        clean_text.upper().replace(" ", "# "),
        "short",
    ]
    docs = add_conflicting_columns(table(spark, list(enumerate(texts))), "kept")
    reasons = sorted(values(evaluate_quality(docs, rules), "doc_id", "rejected_by"))
    assert reasons == [
        (0, None),
        (1, "symbols_per_word > 0.5"),
        (2, "capital_share > 0.5"),
        (3, "base"),
    ]
    filtered_df = remove_low_quality(docs, rules)
    assert filtered_df.dtypes == docs.dtypes and values(filtered_df, "doc_id") == [0]
    sample_df = read_table(spark, get_sample_dir("sf0.001"), "documents")
    plan = (
        evaluate_quality(sample_df, rules)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_held_out_accuracy(spark):
    docs, labels = (
        read_table(spark, get_sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    evaluated_df = evaluate_quality(
        docs, learn_quality_rules(docs, labels.where(~is_held_out))
    )
    outcomes = values(
        evaluated_df.join(labels.where(is_held_out), "doc_id"), "kept", "quality"
    )
    assert np.mean([prediction == bool(label) for prediction, label in outcomes]) > 0.97


def test_sequential_covering_learns_conjunction_and_exception_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(3000) for name in "xyz"}
    true_labels = ((features["x"] > 0.6) & (features["y"] <= 0.4)) | (
        features["z"] > 0.9
    )
    rules = learn_rules(
        features,
        true_labels ^ (rng.random(3000) < 0.02),
        min_precision=0.8,
        min_support=10,
    )
    assert len(rules) <= 4
    assert (
        np.mean(np.any([rule.holds(features) for rule in rules], axis=0) == true_labels)
        > 0.99
    )


def test_learns_no_rules_without_valid_labels(spark):
    docs = table(
        spark,
        [
            (1, generate_random_text(1, 30)),
            (2, generate_random_text(1, 30)),
            *EDGE_CASE_ROWS,
        ],
    )
    assert learn_quality_rules(docs, table(spark, [], LABEL_SCHEMA)) == []
    assert (
        learn_quality_rules(
            docs,
            table(
                spark, [(1, 0), (1, 1), (2, 1), (None, 0), (9006, None)], LABEL_SCHEMA
            ),
        )
        == []
    )
    assert evaluate_quality(table(spark, []), []).collect() == []

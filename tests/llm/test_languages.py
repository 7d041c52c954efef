"""Tests for language identification on held-out documents and synthetic mixed-language texts."""

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_random_text,
    load_sample_rows,
    table,
    add_conflicting_columns,
)
from tests.support import collect_by_key, get_sample_dir, values
from wardlens.llm.languages import identify_languages, train_language_model
from wardlens.llm.queries import document_languages

LABELLED_SCHEMA = "text string, lang string"
ALPHABETS = {"early": "abcdefghij", "late": "jqrstuvwxy", "greek": "αβγδεζηθ"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_random_text(seed, 300, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(20)
    ]
    rows += [(None, "unused"), ("12 €", "unused"), (generate_random_text(0, 50), None)]
    return train_language_model(
        add_conflicting_columns(table(spark, rows, LABELLED_SCHEMA))
    )


def test_held_out_accuracy(spark):
    labels = {row["doc_id"]: row["lang"] for row in load_sample_rows("documents")}
    predictions = collect_by_key(
        document_languages(spark, get_sample_dir("sf0.01")).where("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert (
        len(predictions) > 250
        and np.mean([labels[doc_id] == lang for doc_id, lang in predictions.items()])
        > 0.97
    )


def test_reports_language_proportions_and_ignores_single_foreign_word(spark, model):
    word_counts_per_doc = [
        {"early": 200},
        {"early": 60, "late": 140},
        {"early": 100, "late": 60, "greek": 40},
    ]
    word_counts_per_doc += [
        {"late": 300, "greek": 1},
        {"greek": 300_000, "early": 100_000},
    ]
    texts = [
        " ".join(
            generate_random_text("new", n, ALPHABETS[lang])
            for lang, n in word_counts.items()
        )
        for word_counts in word_counts_per_doc
    ]
    actual = collect_by_key(
        identify_languages(table(spark, list(enumerate(texts))), model),
        "doc_id",
        "languages",
    )
    for doc_id, word_counts in enumerate(word_counts_per_doc):
        proportions = {
            lang: n / sum(word_counts.values())
            for lang, n in word_counts.items()
            if n > 1
        }
        assert dict(actual[doc_id]) == pytest.approx(proportions, abs=0.02)
        assert actual[doc_id][0].lang == max(proportions, key=proportions.get)


def test_edge_case_rows(spark, model):
    assert model.languages == sorted(ALPHABETS)
    docs_df = add_conflicting_columns(
        table(spark, [*EDGE_CASE_ROWS, (1, "12 € 😀")]), "score", "languages"
    )
    actual = values(
        identify_languages(docs_df.repartition(10), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert len(actual) == len(EDGE_CASE_ROWS) + 1
    for doc_id, lang, score in actual:
        assert (
            (lang, score) == ("und", 0)
            if doc_id in (1, 9001, 9002, 9003)
            else lang in ALPHABETS and 0 < score <= 1
        )


def test_empty_tables(spark, model):
    assert identify_languages(table(spark, []), model).collect() == []
    empty_model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    assert values(
        identify_languages(table(spark, [(1, "words")]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]

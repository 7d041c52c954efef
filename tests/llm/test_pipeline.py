"""Test the pipeline end to end on a corpus with one synthetic case per stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_random_text,
    table,
    add_conflicting_columns,
)
from wardlens.sources.tables import table_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run(spark, folder, rows, labels, benchmark_items):
    rows = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in rows
    ]
    tables = {
        "documents": add_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA)),
        "labels": table(spark, labels, "doc_id long, quality int"),
        "benchmark": table(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(folder), name))
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = {
        doc_id: generate_random_text(doc_id, 100) for doc_id in [*range(12), None]
    }
    uppercase_docs = {
        doc_id: generate_random_text(doc_id, 100).upper() for doc_id in range(20, 27)
    }
    passage = generate_random_text("passage", 60)
    benchmark_text = generate_random_text("item", 30)
    dirty_rows = [
        (30, clean_docs[0]),
        (31, replace_random_words(clean_docs[1], 1, 1)),
        (2, clean_docs[2]),
        (32, f"{generate_random_text(32, 100)},{passage}"),
        (33, f"{generate_random_text(33, 100)};{passage}"),
        (34, f"{generate_random_text(34, 100)} {benchmark_text}"),
    ]
    labels = [(doc_id, 1) for doc_id in range(10)] + [
        (doc_id, 0) for doc_id in range(20, 26)
    ]
    output_rows = run(
        spark,
        tmp_path,
        [*clean_docs.items(), *uppercase_docs.items(), *dirty_rows, *EDGE_CASE_ROWS],
        labels,
        [(1, benchmark_text)],
    )
    assert {row.doc_id: row.text for row in output_rows} == clean_docs | {
        32: f"{generate_random_text(32, 100)},",
        33: f"{generate_random_text(33, 100)};",
    }
    assert all(row.n_chars == len(row.text) for row in output_rows)
    assert Counter(row.copy for row in output_rows) in ({1: 15, 2: 7}, {1: 15, 2: 8})


def test_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path, [], [], []) == []

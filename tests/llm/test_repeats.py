"""Test repeated-passage removal against a brute-force count of every sliding window."""

import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    replace_random_words,
    sort_rows,
    generate_random_text,
    table,
    add_conflicting_columns,
)
from tests.support import values
from wardlens.llm.repeats import mark_repeats, remove_repeats


def brute_force_repeated_spans(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if counts[text[start : start + width]] > 1:
                repeat_mask[start : start + width] = b"\x01" * width
        spans = [match.span() for match in re.finditer(b"\x01+", repeat_mask)]
        yield doc_id, len(text), sum(repeat_mask), spans, bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


def assert_matches_brute_force(docs, rows, width, **options):
    marked_rows = values(
        mark_repeats(docs, width, **options),
        "doc_id",
        "n_bytes",
        "n_removed",
        "removed",
        "kept_bytes",
    )
    actual = [
        (*fields, [tuple(span) for span in spans], bytes(kept_bytes))
        for *fields, spans, kept_bytes in marked_rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force_repeated_spans(rows, width))


def test_marks_duplicates_shared_passages_and_periodic_text(strained):
    base = generate_random_text("base", 400)
    passage = generate_random_text("passage", 80, "abcé😀")
    boundary_text = generate_random_text("limit", 100)
    texts = [
        base,
        *(replace_random_words(base, seed, 4) for seed in range(5)),
        *[generate_random_text("copy", 60)] * 40,
    ]
    texts += [
        f"{generate_random_text(seed, 30)} {passage} {generate_random_text(-seed, 30)}"
        for seed in range(1, 30)
    ]
    texts += [
        f"1{boundary_text[:200]}1",
        f"2{boundary_text[:200]}2",
        f"3{boundary_text[200:399]}3",
        f"4{boundary_text[200:399]}4",
    ]
    texts += [
        "x" * 200,
        "y" * 201,
        "abc" * 67 + "a",
        "def" * 67 + "de",
        "z" * 50_000,
        generate_random_text("long", 40_000) + passage,
    ]
    text_to_split = generate_random_text("halves", 100)
    rows = [
        *enumerate(
            [*texts, text_to_split[:300], text_to_split[:150], text_to_split[150:300]]
        ),
        *EDGE_CASE_ROWS,
    ]
    assert_matches_brute_force(
        add_conflicting_columns(table(strained, rows), "n_bytes", "removed"), rows, 200
    )


@pytest.mark.parametrize("width, max_pieces", [(1, 8192), (14, 8192), (14, 3)])
def test_two_letter_alphabet_with_and_without_skewed_anchors(spark, width, max_pieces):
    rng = random.Random(width)
    rows = [
        (i, "".join(rng.choices("ab", weights=[3, 1], k=rng.randint(0, 60))))
        for i in range(80)
    ]
    assert_matches_brute_force(table(spark, rows), rows, width, max_pieces=max_pieces)


def test_removal_preserves_valid_utf8_and_schema(spark):
    passage = generate_random_text("passage", 60)
    duplicate_text = generate_random_text("copy", 60)
    # The two accented letters share their first UTF-8 byte, so the repeated span ends mid-character.
    rows = [
        (1, f"one,{passage}é end"),
        (2, f"two;{passage}è end"),
        (3, duplicate_text),
        (4, duplicate_text),
        *EDGE_CASE_ROWS,
    ]
    docs = add_conflicting_columns(table(spark, rows), "removed")
    cleaned_df = remove_repeats(docs)
    assert cleaned_df.dtypes == docs.dtypes
    assert sort_rows(values(cleaned_df, "doc_id", "text")) == sort_rows(
        [(1, "one, end"), (2, "two; end"), *EDGE_CASE_ROWS]
    )


def test_empty_table(spark):
    assert mark_repeats(table(spark, [])).collect() == []

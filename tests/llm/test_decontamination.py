"""Tests for benchmark decontamination, checked against a brute-force comparison of all position pairs."""

import random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_random_text,
    table,
    add_conflicting_columns,
    tokenize,
)
from tests.support import collect_by_key, values
from wardlens.llm.decontamination import (
    get_longest_matches,
    mark_contamination,
    remove_contaminated,
)

BENCHMARK_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(text, items, window):
    words, matches = tokenize(text, WORD_PATTERN), []
    for item_id, item_text in set(items):
        item_words = tokenize(item_text, WORD_PATTERN)
        for start in range(len(words)):
            for item_start in range(len(item_words)):
                pairs = list(zip(words[start:], item_words[item_start:]))
                length = next(
                    (
                        n
                        for n, (word, item_word) in enumerate(pairs)
                        if word != item_word
                    ),
                    len(pairs),
                )
                extends_left = (
                    start
                    and item_start
                    and words[start - 1] == item_words[item_start - 1]
                )
                if length >= min(window, len(item_words)) and not extends_left:
                    matches.append(
                        (start, start + length, item_id and str(item_id), item_start)
                    )
    n_hit = len(
        {position for start, end, *_ in matches for position in range(start, end)}
    )
    return (
        len(words),
        n_hit,
        sorted({match[2] for match in matches} - {None}),
        sort_rows(matches),
    )


@pytest.mark.parametrize("block_bytes", [2**20, 150])
def test_finds_all_maximal_matches_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(1)

    def generate_text(max_words):
        return "".join(
            rng.choice("abAé") + rng.choice([" ", ", ", "-\n"])
            for _ in range(rng.randint(3, max_words))
        )

    items = [(i, generate_text(14)) for i in range(1, 13)]
    items += [
        items[0],
        (1, "b b b"),
        (None, "é é é"),
        (20, None),
        (21, "?!"),
        (22, "twice"),
    ]
    rows = [(i, generate_text(50)) for i in range(40)] + [
        (40, "a " * 30),
        *EDGE_CASE_ROWS,
    ]
    docs_df = add_conflicting_columns(table(spark, rows), "matches", "n_hit")
    marked_df = mark_contamination(
        docs_df,
        add_conflicting_columns(table(spark, items, BENCHMARK_SCHEMA)),
        4,
        block_bytes,
    )
    actual = values(marked_df, "doc_id", "n_words", "n_hit", "item_ids", "matches")
    assert sort_rows(
        [(*rest, sort_rows(map(tuple, matches))) for *rest, matches in actual]
    ) == sort_rows(
        [(doc_id, *brute_force_contamination(text, items, 4)) for doc_id, text in rows]
    )


def test_flags_ten_word_overlap_but_not_nine(spark):
    item_words = generate_random_text("item", 40).split()
    rows = [
        (1, " ".join(item_words[:9])),
        (2, " ".join(item_words[9:18])),
        (3, "Quoted: " + ", ".join(item_words[5:15]).upper()),
        (
            4,
            f"{generate_random_text('long', 500_000)} {' '.join(item_words[2:32])} end",
        ),
    ]
    docs_df = add_conflicting_columns(table(spark, rows), "contaminated")
    benchmark_df = table(spark, [(7, " ".join(item_words))], BENCHMARK_SCHEMA)
    longest_matches_df = get_longest_matches(mark_contamination(docs_df, benchmark_df))
    assert collect_by_key(
        longest_matches_df,
        "item_id",
        "n_matches",
        "n_words",
        "doc_id",
        "start",
        "item_start",
    ) == {"7": (2, 30, 4, 500_000, 2)}
    clean_df = remove_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes and sorted(values(clean_df, "doc_id")) == [
        1,
        2,
    ]


def test_empty_tables(spark):
    assert (
        mark_contamination(
            table(spark, []), table(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert values(
        mark_contamination(
            table(spark, [(1, "a")]), table(spark, [], BENCHMARK_SCHEMA)
        ),
        "n_words",
        "n_hit",
    ) == [(1, 0)]

"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    replace_random_words,
    sort_rows,
    generate_random_text,
    table,
    add_conflicting_columns,
    tokenize,
)
from tests.support import collect_by_key, values
from wardlens.llm.components import connected_components
from wardlens.llm.minhash import MinHash, InvertedIndex
from wardlens.llm.near_duplicates import mark_near_duplicates, remove_near_duplicates


def get_shingles(text):
    words = tokenize(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_near_duplicates(rows):
    shingle_sets = [get_shingles(text) for _, text in rows]
    components = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            components = [
                components[i] if component == components[j] else component
                for component in components
            ]
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        min_doc_id = min(
            (
                row[0]
                for row, c in zip(rows, components)
                if c == component and row[0] is not None
            ),
            default=None,
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def build_corpus():
    base = generate_random_text("base", 120)
    passage = generate_random_text("passage", 90)
    chain = generate_random_text("chain", 400).split()
    long_text = generate_random_text(0, 30_000)
    texts = [replace_random_words(base, seed, 1 + seed % 6) for seed in range(60)] + [
        generate_random_text("copy", 50)
    ] * 30
    texts += [
        f"{passage} {generate_random_text(seed, 8 + seed)}" for seed in range(1, 40)
    ]
    texts += [" ".join(chain[start : start + 104]) for start in range(0, 290, 14)]
    # In each triple, the second text shares exactly 75 of 100 shingles with the first, but only 56 of 75 with the third.
    texts += [
        " ".join(generate_random_text(f"limit{seed}", 104).split()[:n])
        for seed in range(8)
        for n in (104, 79, 60)
    ]
    texts += [
        "Two words",
        "two\nWORDS",
        "two words more",
        "é É",
        "É é",
        "a " * 5,
        "a " * 500,
        long_text,
        replace_random_words(long_text, 1, 50),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, base), (None, None)]


@pytest.mark.parametrize(
    "session, block_bytes", [("spark", 2**22), ("strained", 12_000)]
)
def test_components_match_brute_force_with_and_without_block_splitting(
    request, session, block_bytes
):
    rows = build_corpus()
    docs = add_conflicting_columns(
        table(request.getfixturevalue(session), rows), "kept", "component_id"
    )
    actual = values(
        mark_near_duplicates(docs, block_bytes=block_bytes),
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    )
    assert sort_rows(actual) == sort_rows(brute_force_near_duplicates(rows))


def test_keeps_one_row_per_component(spark):
    text = generate_random_text("text", 100)
    rows = [
        (1, text),
        (1, text),
        (1, replace_random_words(text, 1, 1)),
        (2, text),
        (None, text),
        (3, None),
        (4, None),
    ]
    docs = add_conflicting_columns(table(spark, rows), "kept")
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and sorted(
        values(deduplicated_df, "doc_id")
    ) == [1, 3, 4]


def test_empty_table(spark):
    assert mark_near_duplicates(table(spark, [])).collect() == []


def test_prefix_and_skip_merging_counts_collisions_exactly():
    signatures = np.random.default_rng(0).integers(2, size=(60, 48)).astype(np.uint64)
    index = InvertedIndex(signatures)
    candidate_mask = np.arange(60) % 7 > 0
    for threshold in (1, 20, 28, 48):
        for row in range(60):
            expected = np.flatnonzero(
                candidate_mask
                & ((signatures == signatures[row]).sum(axis=1) >= threshold)
            )
            assert (
                index.colliding(row, candidate_mask, threshold).tolist()
                == expected.tolist()
            )


def test_rejects_signature_too_short_for_threshold():
    assert MinHash(min_percent=100).min_collisions == 96
    with pytest.raises(ValueError):
        MinHash(n_coordinates=4)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (199, leaf) for leaf in range(100, 199)
    ]
    roots = collect_by_key(
        connected_components(table(spark, edges, "node long, root long")),
        "node",
        "root",
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 200), 100)

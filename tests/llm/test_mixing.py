"""Test mix targets against hand-computed values, and the two invariants of dependent rounding."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import sort_rows, table, add_conflicting_columns
from tests.support import values
from wardlens.llm.mixing import pivotal_sample, plan_mix, apply_mix_plan

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def build_corpus():
    """Build rows for sources B, a, é and null (code point order) with 1,000, 6,000, 3,000 and 2,000 words."""
    sizes_by_source = {
        "B": [10] * 100,
        "a": [5, 15, 40] * 100,
        "é": [10, 20] * 100,
        None: [20] * 100,
    }
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ] + [(None, "a"), (" ", "B")]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def test_redistributes_excess_from_capped_sources_and_approximates_targets(either):
    docs = add_conflicting_columns(
        table(either, build_corpus(), SOURCE_DOCUMENT_SCHEMA), "size", "target"
    )
    plan_rows = plan_mix(docs, (5, 2, 1), scale=1.51, fan_in=8).collect()
    # Of the 18,120-word budget, B and null are capped at 2,000 and 4,000. The other two split 12,120 in a 2:1 ratio.
    targets = {"B": 2000, "a": 8080, "é": 4040, None: 4000}
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert {row.source: row.source_size for row in plan_rows} == {
        "B": 1000,
        "a": 6000,
        "é": 3000,
        None: 2000,
    }
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) < max(
            row.size for row in source_rows
        )
    assert len(plan_rows) == len(build_corpus())
    assert all(
        row.taken == row.size * row.copies
        and row.copies in ((1, 2) if row.size else (0,))
        for row in plan_rows
    )


def test_plan_depends_on_seed_but_not_partitioning(spark, strained):
    def get_copy_counts(session, rows, seed):
        return sorted(
            values(
                plan_mix(
                    table(session, rows, SOURCE_DOCUMENT_SCHEMA),
                    [1],
                    seed=seed,
                    fan_in=32,
                ),
                "doc_id",
                "copies",
            )
        )

    assert (
        get_copy_counts(spark, build_corpus(), 1)
        == get_copy_counts(strained, build_corpus()[::-1], 1)
        != get_copy_counts(spark, build_corpus(), 2)
    )


def test_distributes_copies_across_duplicate_rows(strained):
    rows = [(None, "two words", "same")] * 100 + [(1, "w " * 200_000, "unweighted")]
    plan_df = plan_mix(
        table(strained, rows, SOURCE_DOCUMENT_SCHEMA), {"same": 1}, scale=250 / 200_200
    )
    assert Counter(values(plan_df, "source", "copies")) == {
        ("same", 1): 75,
        ("same", 2): 25,
        ("unweighted", 0): 1,
    }
    assert Counter(values(apply_mix_plan(plan_df), "copy")) == {1: 100, 2: 25}


def test_empty_table_and_empty_texts(spark):
    assert plan_mix(table(spark, [], SOURCE_DOCUMENT_SCHEMA), [1]).collect() == []
    plan_df = plan_mix(
        table(spark, [(1, None, None), (2, "", "a")], SOURCE_DOCUMENT_SCHEMA), [1]
    )
    assert sort_rows(values(plan_df, "doc_id", "target", "taken")) == [
        (1, 0.0, 0),
        (2, 0.0, 0),
    ]


def test_pivotal_sampling_preserves_total_and_expected_values():
    probabilities = [0.3, 0.9, 0.0, 0.5, 0.1, 0.7]
    sizes = [100, 7, 5, 30, 30, 1]
    rng = random.Random(0)
    outcomes = np.array(
        [
            pivotal_sample(probabilities, sizes, [rng.random() for _ in sizes])
            for _ in range(20_000)
        ]
    )
    assert np.allclose(outcomes @ sizes, np.dot(probabilities, sizes))
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(probabilities, abs=0.01)

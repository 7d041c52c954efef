"""Tests for the class-based language model: exact counts, normalization, and recovery of a synthetic grammar."""

import math
import random
import tracemalloc
from collections import Counter
from itertools import cycle, islice, pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_random_text,
    table,
    add_conflicting_columns,
    tokenize,
)
from tests.support import collect_by_key, values
from wardlens.llm.blocks import TextBlock
from wardlens.llm.class_model import score_documents, train_class_model
from wardlens.llm.exchange import count_bigrams_by_shard

PARTS_OF_SPEECH = [[f"{stem}{n}" for n in range(8)] for stem in ("the", "cat", "eats")]


def generate_sentence(seed, n_words=30):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(words) for words in islice(cycle(PARTS_OF_SPEECH), n_words)
    )


TRAINING_ROWS = [
    *((seed, generate_sentence(seed)) for seed in range(150)),
    (150, generate_random_text(1, 40)),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def model(spark):
    return train_class_model(
        add_conflicting_columns(table(spark, TRAINING_ROWS)),
        n_classes=6,
        lexicon_words=26,
    )


def test_counts_and_base_scores(spark, model):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in [*tokenize(text), None]
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    rows = [
        *TRAINING_ROWS[148:],
        (200, "THE1 never seen seen"),
        (201, generate_random_text(1, 300_000)),
    ]
    scored_df = score_documents(
        add_conflicting_columns(table(spark, rows), "score"), model
    )
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*tokenize(text), None]]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (doc_id or 0, len(token_counts), np.count_nonzero(token_counts), base_score)
        )
    actual = values(
        scored_df.fillna({"doc_id": 0}), "doc_id", "n_tokens", "n_known", "base_score"
    )
    np.testing.assert_allclose(sorted(actual), sorted(expected), rtol=1e-9)


def test_clustering_recovers_parts_of_speech(spark, model):
    words = generate_sentence("held out").split()
    rows = [(1, " ".join(words)), (2, " ".join(reversed(words)))]
    perplexity = collect_by_key(
        score_documents(table(spark, rows), model), "doc_id", "perplexity"
    )
    # The grammar allows 8 words at each position, versus 24 for a unigram model.
    assert perplexity[1] < 11 and perplexity[2] > 1000


def test_single_word_probabilities_are_normalized(spark, model):
    """The known words plus one unseen word per suffix cover all outcomes, so each class's emissions sum to 1."""
    known_words = sorted({word for _, text in TRAINING_ROWS for word in tokenize(text)})
    unseen_words = [
        "new" + "".join(suffix)
        for suffix in product("abcdefghijklmnopqrstuvwxyz0123456789!~_", repeat=3)
    ]
    unseen_words += [f"new{chr(code_point)}" for code_point in range(0x80, 0xD000)]
    units, _ = model.tables.lexicon.units_of(
        TextBlock.of(pa.array(unseen_words)).words()
    )
    outcomes = known_words + list(dict(zip(units, unseen_words)).values())
    assert len(outcomes) - len(known_words) == len(model.tables.log_unseen_weights) - 1
    transitions = 10**model.tables.log_transitions
    assert np.allclose(transitions.sum(axis=1), 1)
    scores = np.array(
        values(score_documents(table(spark, list(enumerate(outcomes))), model), "score")
    )
    assert (10**scores).sum() == pytest.approx(transitions[0, 1:] @ transitions[1:, 0])


def test_scores_are_independent_of_lexicon_size(spark, model):
    lexicon = model.tables.lexicon
    truncated_tables = model.tables._replace(
        lexicon=lexicon._replace(words=lexicon.words[:24], counts=lexicon.counts[:24])
    )
    docs_df = table(spark, TRAINING_ROWS[148:])
    scores = [
        sorted(values(score_documents(docs_df, variant), "score"))
        for variant in (model, model._replace(tables=truncated_tables))
    ]
    assert scores[0] == pytest.approx(scores[1])


def test_rare_words_with_same_suffix_are_distinguished_by_context(spark):
    # 10,000 synthetic words with the same suffix, each occurring once in one of two sentence templates.
    templates = ["the {}ing sleeps", "we {}ing it"]
    rows = [(n, templates[n % 2].format(n)) for n in range(10_000)]
    trained_model = train_class_model(table(spark, rows))
    eval_rows = [
        (sign * n, templates[(n + (sign < 0)) % 2].format(n))
        for n in range(9900, 10_000)
        for sign in (1, -1)
    ]
    scores = collect_by_key(
        score_documents(table(spark, eval_rows), trained_model), "doc_id", "score"
    )
    assert all(scores[n] > scores[-n] + 2 for n in range(9900, 10_000))


def test_sharded_training_and_class_join_match_reference_counts(spark):
    trained_model = train_class_model(
        table(spark, TRAINING_ROWS),
        n_classes=6,
        rounds=2,
        lexicon_words=10,
        shard_tokens=1000,
    )
    tables = trained_model.tables
    vocabulary = {
        bytes(row.word).decode(): row for row in trained_model.word_counts.collect()
    }
    assert set(vocabulary) == {
        word for _, text in TRAINING_ROWS for word in tokenize(text)
    }
    bigram_counts, expected = np.zeros((6, 6)), []
    for _, text in TRAINING_ROWS:
        word_rows = [vocabulary[word] for word in tokenize(text)]
        expected.append(
            sum(
                math.log10(row["count"] - 0.75) - tables.log_class_weights[row["class"]]
                for row in word_rows
            )
        )
        for class_pair in pairwise([0, *(row["class"] for row in word_rows), 0]):
            bigram_counts[class_pair] += 1
            expected[-1] += tables.log_transitions[class_pair]
    weights = 10**tables.log_class_weights
    transitions = (bigram_counts + 6 * weights / weights.sum()) / (
        bigram_counts.sum(axis=1, keepdims=True) + 6
    )
    np.testing.assert_allclose(10**tables.log_transitions, transitions)
    assert sorted(
        values(score_documents(table(spark, TRAINING_ROWS), trained_model), "score")
    ) == pytest.approx(sorted(expected))


def test_bigram_counting_has_bounded_memory_overhead():
    rng = np.random.default_rng(0)
    units = np.unique(rng.integers(0, 2**63, 50_000))
    tokens = rng.integers(0, len(units), 1_000_000)
    list(count_bigrams_by_shard(tokens[:10], units, 40))
    tracemalloc.start()
    try:
        buffers = (
            chunk.as_buffer()
            for batch in count_bigrams_by_shard(tokens, units, 40)
            for chunk in batch["bigrams"]
        )
        total_count = sum(
            pa.ipc.open_stream(buffer).read_all()["times"].to_numpy().sum()
            for buffer in buffers
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert total_count == 2 * len(tokens) and peak_bytes < 3 * tokens.nbytes


def test_empty_tables(spark, model):
    assert score_documents(table(spark, []), model).collect() == []
    empty_model = train_class_model(table(spark, []), rounds=1)
    row = score_documents(table(spark, [(1, "a")]), empty_model).first()
    assert (row.n_known, row.base_score) == (0, 0) and -math.inf < row.score < 0

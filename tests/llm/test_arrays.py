"""The array code inside tasks, against plain Python."""

import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import tokenize
from wardlens.llm.arrays import stable_argsort, rolling_hash, rolling_min
from wardlens.llm.blocks import TextBlock, rebatch_by_key
from wardlens.llm.bwt import build_bwt
from wardlens.llm.suffix_array import SuffixArray

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
small_alphabet_lists = st.lists(st.integers(0, 2), max_size=40)


@deterministic_settings
@given(
    st.lists(st.none() | st.text("aB \n\x00é", max_size=12), min_size=1),
    st.integers(1, 20),
)
def test_blocks_find_the_words_of_each_text(texts, block_bytes):
    found = []
    for block in TextBlock.of(pa.array(["skipped", *texts])[1:]).split(block_bytes):
        ids, offsets, vocabulary = block.words()
        found += [
            [vocabulary[i].as_py().decode() for i in part]
            for part in np.split(ids, offsets[1:-1])
        ]
    assert found == [tokenize(text) for text in texts]


@deterministic_settings
@given(small_alphabet_lists, st.integers(1, 9))
def test_windows_have_their_minimum_and_a_hash_of_their_content(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert rolling_min(np.array(values), width).tolist() == [
        min(window) for window in windows
    ]
    hashes = rolling_hash(np.array(values, np.uint8), width).tolist()
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_sort_order_is_stable_for_keys_of_any_size():
    for large in (7, 2**62):
        assert stable_argsort(np.array([large, 0, large, 0])).tolist() == [1, 3, 0, 2]


@deterministic_settings
@given(st.lists(st.integers(0, 9)), st.integers(1, 7), st.integers(1, 7))
def test_groups_are_never_cut(keys, batch_rows, min_rows):
    keys = sorted(keys)
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    parts = [
        part["key"].to_pylist() for part in rebatch_by_key(batches, "key", min_rows)
    ]
    assert sum(parts, []) == keys
    assert all(
        one[-1] != other[0] and len(one) >= min_rows
        for one, other in zip(parts, parts[1:])
    )
    assert all(len(part) - part.count(part[-1]) < min_rows for part in parts)


@deterministic_settings
@given(small_alphabet_lists, st.none() | st.integers(1, 6))
def test_suffixes_are_sorted_to_the_given_depth(tokens, depth):
    prefixes = [tokens[start:][:depth] for start in range(len(tokens))]
    index = SuffixArray.build(np.array(tokens, np.int64), depth)
    assert index.order.tolist() == sorted(range(len(tokens)), key=prefixes.__getitem__)
    assert index.ranks.tolist() == [
        1 + sorted(prefixes).index(prefix) for prefix in sorted(prefixes)
    ]


@deterministic_settings
@given(small_alphabet_lists, st.lists(st.integers(-1, 2), min_size=1, max_size=4))
def test_binary_search_finds_every_occurrence(tokens, pattern):
    index = SuffixArray.build(np.array([*tokens, 9]))
    (first,), (count,) = index.find(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(tokens))
        if tokens[start:][: len(pattern)] == pattern
    ]
    assert sorted(index.order[first : first + count]) == expected


@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=12).map(bytes),
        min_size=1,
        max_size=8,
    ),
    st.sampled_from([1, 3, 255, 300]),
    st.integers(1, 30),
)
def test_transform_equals_that_of_sorted_suffixes(
    tmp_path_factory, strings, max_lcp, chunk_rows
):
    folder = tmp_path_factory.mktemp("transform")
    block = TextBlock.of(pa.array(strings))
    transform = build_bwt(block, max_lcp, folder.as_uri(), chunk_rows)
    rows = [
        (text[start:], i, start)
        for i, text in enumerate(strings)
        for start in range(len(text) + 1)
    ]
    rows.sort(key=lambda row: (row[0], -len(strings[row[1]])))
    shared = [
        len(os.path.commonprefix([above[0], row[0]]))
        for above, row in zip(rows, rows[1:])
    ]
    assert transform.lcp.tolist() == [0, *(min(length, max_lcp) for length in shared)]
    assert all(
        symbol == strings[i][start - 1]
        for symbol, (_, i, start) in zip(transform.bwt, rows)
        if start
    )
    placed = {
        (p, row)
        for positions, found in transform.suffix_rows(block)
        for p, row in zip(positions, found)
    }
    assert placed == {
        (block.offsets[i] + start, row)
        for row, (suffix, i, start) in enumerate(rows)
        if suffix
    }
    assert not list(folder.iterdir())

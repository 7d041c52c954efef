"""Shingle sets, MinHash signatures, and an inverted-index similarity join over the documents of one task."""

import math
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import xxhash

from wardlens.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    value_counts,
    rolling_hash,
)
from wardlens.llm.blocks import TextBlock

# Number of long posting lists to probe before pruning candidates that can no longer reach the threshold.
_LOOKUP_BATCH_SIZE = 16


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes per text. Text `i` is stored in `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def similar(
        self, query: int, candidates: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Return the `candidates` with at least `min_percent` Jaccard similarity to `query`. Sets must be non-empty."""
        query_shingles = self.values[self.offsets[query] : self.offsets[query + 1]]
        sizes = self.offsets[candidates + 1] - self.offsets[candidates]
        passes_size_filter = 100 * np.minimum(
            sizes, len(query_shingles)
        ) >= min_percent * np.maximum(sizes, len(query_shingles))
        candidates = candidates[passes_size_filter]
        sizes = sizes[passes_size_filter]
        candidate_shingles = self.values[concat_ranges(self.offsets[candidates], sizes)]
        is_shared = (
            query_shingles.take(
                np.searchsorted(query_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            100 * intersection_sizes
            >= min_percent * (len(query_shingles) + sizes - intersection_sizes)
        ]


@dataclass(frozen=True)
class MinHash:
    """MinHash near-duplicate detection with a configurable similarity threshold and false negative rate.

    Texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `min_percent`. A pair exactly at the threshold is missed with probability at most `max_miss`, and more similar
    pairs far less often.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_coordinates: int = 96
    max_miss: float = 1e-6
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or self.min_collisions < 1
        ):
            raise ValueError(
                "shingles need a word, and the signature enough coordinates for a limit from 1 to 100"
            )

    @property
    def min_collisions(self) -> int:
        """Minimum number of matching signature coordinates for two sets to become a candidate pair."""
        n, p = self.n_coordinates, self.min_percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.max_miss for probability in binomial_cdf)

    def shingle_sets(self, texts: TextBlock) -> ShingleSets:
        """Build each text's shingle set. A text shorter than `shingle_words` has one shingle, or none without words."""
        words = texts.words()
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[words.ids]
        n_words = np.diff(words.offsets)
        padding = np.maximum(0, self.shingle_words - n_words)
        shingles = rolling_hash(
            np.insert(hashes, np.repeat(words.offsets[1:], padding), 0),
            self.shingle_words,
        )
        shingles ^= shingles >> np.uint64(32)
        starts = lengths_to_offsets(n_words + padding)[:-1]
        counts = np.where(n_words > 0, n_words + padding - self.shingle_words + 1, 0)
        values = np.concatenate(
            [np.sort(shingles[start : start + n]) for start, n in zip(starts, counts)]
        )
        offsets = lengths_to_offsets(counts)
        is_first = is_run_start(values)
        is_first[offsets[:-1][counts > 0]] = True
        return ShingleSets(values[is_first], lengths_to_offsets(is_first)[offsets])

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return one signature per set: its minimum under each of `n_coordinates` permutations, or zeros if empty."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**64, size=self.n_coordinates, dtype=np.uint64
            )
            | 1
        )
        nonempty = np.flatnonzero(np.diff(sets.offsets))
        signatures = np.zeros((len(sets.offsets) - 1, self.n_coordinates), np.uint64)
        for coordinate, multiplier in enumerate(multipliers):
            signatures[nonempty, coordinate] = np.minimum.reduceat(
                sets.values * multiplier, sets.offsets[nonempty]
            )
        return signatures

    def merge_groups(self, texts: TextBlock, group_ids: np.ndarray) -> np.ndarray:
        """Merge the groups of near-duplicate `texts`, keeping the smallest group id. Every text must contain a word.

        Texts already in the same group are not compared, so a cluster of duplicates takes linear time.
        """
        sets = self.shingle_sets(texts)
        index = InvertedIndex(self.signatures(sets))
        group_ids = group_ids.copy()
        for row in range(len(group_ids)):
            is_eligible = group_ids != group_ids[row]
            is_eligible[:row] = False
            candidates = (
                index.colliding(row, is_eligible, self.min_collisions)
                if is_eligible.any()
                else []
            )
            if len(candidates) and len(
                matches := sets.similar(row, candidates, self.min_percent)
            ):
                ids_to_merge = np.append(group_ids[matches], group_ids[row])
                group_ids[np.isin(group_ids, ids_to_merge)] = ids_to_merge.min()
        return group_ids


class InvertedIndex:
    """Inverted index from each (coordinate, value) pair to a posting list of signature rows."""

    def __init__(self, signatures: np.ndarray):
        self._signatures = signatures
        sort_order = np.argsort(signatures.T, axis=1)
        is_list_start = is_run_start(
            np.take_along_axis(signatures.T, sort_order, axis=1).ravel()
        )
        is_list_start[:: len(signatures)] = True
        self._postings = sort_order.ravel()
        self._starts = np.flatnonzero(is_list_start)
        self._lengths = np.diff(self._starts, append=len(is_list_start))
        self._lists = np.empty(signatures.shape, np.int64)
        np.put_along_axis(
            self._lists.T,
            sort_order,
            (np.cumsum(is_list_start) - 1).reshape(sort_order.shape),
            axis=1,
        )

    def colliding(
        self, row: int, is_eligible: np.ndarray, min_collisions: int
    ) -> np.ndarray:
        """Return the eligible rows that share at least `min_collisions` posting lists with `row`.

        Uses prefix filtering (based on Li, Lu and Lu, 2008): a match must appear in a list other than the
        `min_collisions - 1` longest, so only those shorter lists are merged. The long lists are not scanned,
        only probed for candidates that can still reach the threshold.
        """
        coordinates = np.argsort(self._lengths[self._lists[row]])
        prefix, remaining = np.split(
            coordinates, [len(coordinates) - min_collisions + 1]
        )
        short_lists = self._lists[row, prefix]
        postings = self._postings[
            concat_ranges(self._starts[short_lists], self._lengths[short_lists])
        ]
        candidates, collisions = value_counts(postings[is_eligible[postings]])
        while len(candidates) and len(remaining):
            batch = remaining[:_LOOKUP_BATCH_SIZE]
            remaining = remaining[_LOOKUP_BATCH_SIZE:]
            collisions += (
                self._signatures[candidates[:, None], batch]
                == self._signatures[row, batch]
            ).sum(axis=1)
            can_reach_threshold = collisions + len(remaining) >= min_collisions
            candidates = candidates[can_reach_threshold]
            collisions = collisions[can_reach_threshold]
        return candidates

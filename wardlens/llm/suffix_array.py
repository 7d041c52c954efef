"""Suffix arrays over the tokens of one shard: construction by prefix doubling, and binary search."""

from typing import NamedTuple

import numpy as np

from wardlens.llm.arrays import is_run_start, stable_argsort


class SuffixArray(NamedTuple):
    """Suffix array of `tokens`. `order` holds the start offsets of the sorted suffixes; ties have equal `ranks`."""

    tokens: np.ndarray
    order: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, tokens: np.ndarray, depth: int | None = None) -> "SuffixArray":
        """Build a suffix array over non-negative `tokens`, comparing only the first `depth` tokens if given.

        Each pass doubles the prefix length and re-sorts only the suffixes that are still tied.
        """
        size = len(tokens)
        depth = depth or size
        order = np.arange(size)
        rank_by_offset = np.zeros(size + 1, np.int64)
        tied = np.arange(size)
        keys = tokens
        prefix_len = 1
        while True:
            sort_indices = stable_argsort(keys)
            suffixes = order[tied][sort_indices]
            run_starts = is_run_start(keys[sort_indices])
            order[tied] = suffixes
            rank_by_offset[suffixes] = 1 + np.maximum.accumulate(
                np.where(run_starts, tied, 0)
            )
            still_tied = ~(run_starts & np.roll(run_starts, -1))
            tied = tied[still_tied]
            suffixes = suffixes[still_tied]
            if prefix_len >= depth or not len(tied):
                return cls(tokens, order, rank_by_offset[order])
            step = min(prefix_len, depth - prefix_len)
            keys = (
                rank_by_offset[suffixes] * (size + 1)
                + rank_by_offset[np.minimum(suffixes + step, size)]
            )
            prefix_len += step

    def find(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first index in `order` and the occurrence count for each `query[start:start + length]`.

        The last element of `tokens` acts as a sentinel and must not occur in `query`.
        """
        lower_bound = self._bisect(query, starts, lengths, after_equal=False)
        return (
            lower_bound,
            self._bisect(query, starts, lengths, after_equal=True) - lower_bound,
        )

    def _bisect(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        after_equal: bool,
    ) -> np.ndarray:
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            difference = self._compare(
                self.order[middle], query, starts[active], lengths[active]
            )
            search_right = difference <= 0 if after_equal else difference < 0
            low[active[search_right]] = middle[search_right] + 1
            high[active[~search_right]] = middle[~search_right]
        return low

    def _compare(
        self,
        suffixes: np.ndarray,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the token difference at the first mismatch between each suffix and its pattern, or 0 on a match."""
        difference = np.zeros(len(starts), np.int64)
        matching, depth = np.arange(len(starts)), 0
        while len(matching := matching[lengths[matching] > depth]):
            difference[matching] = (
                self.tokens[suffixes[matching] + depth]
                - query[starts[matching] + depth]
            )
            matching = matching[difference[matching] == 0]
            depth = depth + 1
        return difference

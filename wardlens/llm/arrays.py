"""Small NumPy building blocks for the work inside tasks."""

from collections.abc import Callable, Iterator

import numpy as np

# The odd number nearest to 2**64 over the golden ratio. Multiplying by it spreads low bits upwards.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the piece that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges `start` .. `start + length - 1`, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first does."""
    opens = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    values = np.sort(values)
    firsts = np.flatnonzero(is_run_start(values))
    return values[firsts], np.diff(firsts, append=len(values))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable argsort of non-negative integers. Sorting keys and positions as one number is much faster."""
    position_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + position_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys.astype(np.int64) << position_bits | np.arange(len(keys))) & (
        (1 << position_bits) - 1
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh `limit` at most. A heavier element is a slice of its own."""
    totals, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(totals, totals[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit polynomial hash of every `width` consecutive values."""

    def extend(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        shifted = left * np.uint64(pow(HASH_MULTIPLIER, step, 2**64))
        return np.add(shifted, right, out=shifted)

    return _reduce_windows(
        values.astype(np.uint64) * np.uint64(HASH_MULTIPLIER), width, extend
    )


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    return _reduce_windows(
        values, width, lambda left, right, _: np.minimum(left, right)
    )


def _reduce_windows(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Combine windows that lie `step` apart into wider ones, doubling their width in each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], step)
        covered += step
    return values

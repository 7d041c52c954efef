"""Deterministic pseudo-random sampling based on a hash of each row's key.

`rand(seed)` changes with partitioning and task retries. A hash of the key does not, so a row
gets the same value even if the table is repartitioned, reordered or appended to.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

DEFAULT_SEED = 42
_DOUBLE_PRECISION_BITS = 53


def uniform(key: Column | str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash `key` to a uniform draw in [0, 1). Different salts give independent draws."""
    key_hash = xxhash64(lit(f"{seed}:{salt}"), key)
    return shiftrightunsigned(key_hash, 64 - _DOUBLE_PRECISION_BITS) / float(
        2**_DOUBLE_PRECISION_BITS
    )


def choose_label(draw: Column, labels: Sequence[str] | Mapping[str, float]) -> Column:
    """Map a uniform draw to one of `labels`, with equal probability for a sequence or by weight for a mapping."""
    weights = labels if isinstance(labels, Mapping) else dict.fromkeys(labels, 1.0)
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError("weights must be non-negative and not all zero")
    positive_weights = {
        label: weight for label, weight in weights.items() if weight > 0
    }
    *leading, last = positive_weights
    bounds = accumulate(positive_weights[label] / total_weight for label in leading)
    return coalesce(
        *(when(draw < bound, label) for label, bound in zip(leading, bounds)), lit(last)
    )


def choose_index(draw: Column, size: Column) -> Column:
    """Map a uniform draw to an integer index in [0, size)."""
    return floor(draw * size)

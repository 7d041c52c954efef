"""Semi and anti joins with an optional Bloom filter that avoids shuffling most rows of a large table.

When the key set is too large to broadcast, a plain join shuffles every row and column of the table. With
`screen=True`, the keys are first hashed into a single-hash Bloom filter of bounded size, which is broadcast. A row
whose bit is unset cannot match, so only the remaining rows go through the exact join. The false positive rate
grows with the number of keys, which affects performance but never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    get,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

# Maximum Bloom filter blocks (one row each) and 64-bit words per block: a bitmap of up to 16 MB.
_BLOCKS = 2**17
_BLOOM_WORDS_PER_BLOCK = 16

_MIGHT_MATCH = "_possible"


def matched(
    rows: DataFrame, others: DataFrame, columns: Sequence[str], screen: bool = False
) -> DataFrame:
    """Return the `rows` that match `others` on `columns`, using a null-safe semi join."""
    if screen and _are_hash_compatible(rows, others, columns):
        rows = (
            _with_bloom_match(rows, others, columns)
            .where(_MIGHT_MATCH)
            .drop(_MIGHT_MATCH)
        )
    return _null_safe_join(rows, others, columns, "left_semi")


def unmatched(
    rows: DataFrame, others: DataFrame, columns: Sequence[str], screen: bool = False
) -> DataFrame:
    """Return the `rows` with no match in `others` on `columns`, using a null-safe anti join.

    With `screen`, both inputs are read twice, so it is best suited to materialised tables.
    """
    if not (screen and _are_hash_compatible(rows, others, columns)):
        return _null_safe_join(rows, others, columns, "left_anti")
    flagged_df = _with_bloom_match(rows, others, columns)
    false_positives_df = _null_safe_join(
        flagged_df.where(_MIGHT_MATCH).drop(_MIGHT_MATCH), others, columns, "left_anti"
    )
    return (
        flagged_df.where(~col(_MIGHT_MATCH))
        .drop(_MIGHT_MATCH)
        .union(false_positives_df)
    )


def _null_safe_join(
    rows: DataFrame, others: DataFrame, columns: Sequence[str], how: str
) -> DataFrame:
    other_keys_df = others.select(
        *(col(name).alias(f"_other_{name}") for name in columns)
    )
    return rows.join(
        other_keys_df,
        [col(name).eqNullSafe(col(f"_other_{name}")) for name in columns],
        how,
    )


def _are_hash_compatible(
    rows: DataFrame, others: DataFrame, columns: Sequence[str]
) -> bool:
    """Check that the join key types match, since equal values of different types hash differently."""
    return rows.select(*columns).dtypes == others.select(*columns).dtypes


def _with_bloom_match(
    rows: DataFrame, others: DataFrame, columns: Sequence[str]
) -> DataFrame:
    def get_word_index(bit_offset: Column) -> Column:
        return shiftright(bit_offset, 6)

    def get_bit_mask(bit_offset: Column) -> Column:
        return call_function("shiftleft", lit(1).cast("bigint"), bit_offset % 64)

    key_hash = xxhash64(*columns)
    offset_to_set = col("_spot")
    block_index = pmod(shiftright(key_hash, 32), _BLOCKS).cast("int")
    bit_offset = pmod(key_hash, 64 * _BLOOM_WORDS_PER_BLOCK).cast("int")
    words = [
        bit_or(
            when(
                get_word_index(offset_to_set) == index, get_bit_mask(offset_to_set)
            ).otherwise(0)
        )
        for index in range(_BLOOM_WORDS_PER_BLOCK)
    ]
    bitmap_df = (
        others.select(block_index.alias("_block"), bit_offset.alias("_spot"))
        .repartition("_block")
        .groupBy("_block")
        .agg(array(*words).alias("_words"))
    )
    is_set = (
        get("_words", get_word_index(bit_offset)).bitwiseAND(get_bit_mask(bit_offset))
        != 0
    )
    joined_df = rows.join(broadcast(bitmap_df), block_index == col("_block"), "left")
    return joined_df.withColumn(_MIGHT_MATCH, coalesce(is_set, lit(False))).drop(
        "_block", "_words"
    )

"""A Bloom filter built from DataFrame operations, used to split rows without a shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is stored as a table of 64-bit words with at most 2**SLOT_BITS rows.
SLOT_BITS = 20
_BITS_PER_VALUE = 4


def build_bloom_filter(keys_df: DataFrame, slot_bits: int = SLOT_BITS) -> DataFrame:
    """Build a Bloom filter from the values of the single-column DataFrame `keys_df`."""
    word_index, mask = _word_index_and_mask(keys_df.columns[0], slot_bits)
    return keys_df.groupBy(word_index.alias("_slot")).agg(F.bit_or(mask).alias("_bits"))


def apply_bloom_filter(
    df: DataFrame,
    key: Column | str,
    bloom_filter: DataFrame,
    how: str,
    slot_bits: int = SLOT_BITS,
) -> DataFrame:
    """Return rows whose `key` may be in `bloom_filter` (`semi`) or is definitely absent (`anti`)."""
    word_index, mask = _word_index_and_mask(key, slot_bits)
    might_contain = (word_index == F.col("_slot")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def _word_index_and_mask(key: Column | str, slot_bits: int) -> tuple[Column, Column]:
    """Hash `key` to a word index and a bitmask within that word."""
    key_hash = F.xxhash64(key)
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_VALUE)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    )
    return F.shiftrightunsigned(key_hash, 64 - slot_bits), reduce(
        Column.bitwiseOR, bits
    )

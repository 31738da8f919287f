"""A DataFrame-based Bloom filter for prefiltering rows before an exact join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from vendaval.operators import bloom

_SLOT_BITS = bloom.SLOT_BITS


def bloom_prefilter(df: DataFrame, key: Column | str, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` whose `key` is in the single-column `keys_df`, plus false positives.

    `df` is not shuffled. The filter has a fixed maximum size and can always be broadcast;
    its false positive rate rises beyond roughly ten million keys.
    """
    return bloom.apply_bloom_filter(
        df, key, bloom.build_bloom_filter(keys_df, _SLOT_BITS), "semi", _SLOT_BITS
    )

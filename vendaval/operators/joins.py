"""Skew-safe joins between a large table and a table with one row per join key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.runtime.session import create_local_dataframe

# Fraction of rows sampled to detect hot keys. The join itself always processes every row.
_SAMPLE_FRACTION = 0.01

# Keep salt buckets much smaller than a partition, so that hash collisions cause little skew.
_SALTS_PER_PARTITION = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which is based on file sizes for a stored table."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` stays within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def skew_safe_join(
    df: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `dimension` (`inner`, `left`, `semi` or `anti`), avoiding skewed partitions.

    Uses a broadcast join where size allows. Otherwise every key that would fill more than half a
    shuffle partition, including null, is salted: its rows are distributed by the hash of the
    `spread_by` column, and its dimension row is replicated for each salt. The salt is
    deterministic, so a retried task sends each row to the same partition.

    `skew_of` is a DataFrame with a similar key distribution to `df` that is cheaper to sample.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return df.join(F.broadcast(dimension), join_keys, how)
    if how == "inner" and fits_broadcast(df):
        return F.broadcast(df).join(dimension, join_keys)
    salt_counts = _estimate_hot_key_salts(df if skew_of is None else skew_of, join_keys)
    if not salt_counts:
        return df.join(dimension, join_keys, how)

    hot_keys = F.broadcast(
        create_local_dataframe(df.sparkSession, salt_counts, "_hot long, _salts int")
    )
    is_hot_key = F.col("_hot") == F.xxhash64(
        *(F.col(k).cast(df.schema[k].dataType) for k in join_keys)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    left, right = (
        side.join(hot_keys, is_hot_key, "left")
        .withColumn("_salt", salt)
        .drop("_hot", "_salts")
        for side, salt in ((df, row_salt), (dimension, exploded_salts))
    )
    return left.join(right, [*join_keys, "_salt"], how).drop("_salt")


def find_new_rows(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the `incoming` rows whose key is not in `existing`.

    `incoming` has one row per key, while `existing` may contain duplicates. For a small batch, a
    broadcast semi-join filters `existing` first, which avoids shuffling the full history.
    """
    existing_keys = existing.select(key)
    if fits_broadcast(existing_keys):
        return incoming.join(F.broadcast(existing_keys), key, "anti")
    if fits_broadcast(incoming.select(key)):
        existing_keys = existing_keys.join(
            F.broadcast(incoming.select(key)), key, "semi"
        )
    return incoming.join(existing_keys.distinct(), key, "anti")


def _estimate_hot_key_salts(
    df: DataFrame, join_keys: Sequence[str]
) -> list[tuple[int, int]]:
    """Return the hash and salt count of each hot key.

    Only hot keys are collected to the driver, and there are fewer than two per shuffle partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled_keys = df.select(F.xxhash64(*join_keys).alias("key")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    key_counts = sampled_keys.groupBy("key").count()
    partition_load = (
        num_partitions * F.col("count") / key_counts.agg(F.sum("count")).scalar()
    )
    hot_keys = key_counts.filter(partition_load > 0.5).select(
        "key", F.ceil(_SALTS_PER_PARTITION * partition_load)
    )
    return [tuple(row) for row in hot_keys.collect()]

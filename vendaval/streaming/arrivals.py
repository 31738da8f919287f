"""Streaming deduplication that keeps each key's first row, however late duplicates arrive.

`dropDuplicates` would keep an arbitrary row within a batch and send every row of a hot key to one
task. Instead the stream keeps a running count per key, which Spark partially aggregates before
the shuffle. A key is new in a batch exactly when all its rows so far are in that batch. The state
holds one key and one count per sale, and a batch accesses only the state of its own keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.functions.columns import quoted

_RUNNING_COUNT_COLUMN = "_rows_so_far"


def with_duplicate_counts(stream_df: DataFrame, key: str) -> DataFrame:
    """Add a running count row for each duplicated key in a batch. Requires update output mode."""
    counts_df = (
        stream_df.groupBy(key)
        .agg(F.count("*").alias(_RUNNING_COUNT_COLUMN))
        .filter(F.col(_RUNNING_COUNT_COLUMN) > 1)
    )
    return counts_df.unionByName(stream_df, allowMissingColumns=True).select(
        *map(quoted, stream_df.columns), _RUNNING_COUNT_COLUMN
    )


def drop_count_rows(batch_df: DataFrame) -> DataFrame:
    """Remove the count rows and column added by `with_duplicate_counts`."""
    return batch_df.filter(F.isnull(_RUNNING_COUNT_COLUMN)).drop(_RUNNING_COUNT_COLUMN)


def get_first_seen_rows(
    batch_df: DataFrame, key: str, order_column: str = "seq"
) -> DataFrame:
    """Return the earliest row of each new key in a batch from `with_duplicate_counts`.

    Null is treated like any other key.
    """
    row = F.struct(
        [quoted(name) for name in batch_df.columns if name != _RUNNING_COUNT_COLUMN]
    )
    is_new = F.count(order_column) == F.coalesce(F.max(_RUNNING_COUNT_COLUMN), F.lit(1))
    return (
        batch_df.groupBy(F.hash(key), key)
        .agg(F.min_by(row, order_column).alias("row"), is_new.alias("is_new"))
        .filter("is_new")
        .select("row.*")
    )

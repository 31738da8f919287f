"""Order-dependent operations that avoid sorting a whole table in a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendaval.functions.columns import ColumnOrName, constant_array
from vendaval.operators import bloom
from vendaval.runtime.scratch import materialize

# Minimum and maximum rows per range partition, and the sample sizes used to choose boundaries.
_RANGE_ROWS = (30_000, 4_000_000)
_SAMPLES_PER_PARTITION = 100
_MAX_SAMPLES = 2_000_000


def deduplicate_keep_first(
    df: DataFrame, key: str, order_by: str = "seq", *, sift: bool = False
) -> DataFrame:
    """Return the first row for each non-null `key`, ordered by `order_by`.

    Spark also applies the rank filter before the shuffle, so even a heavily skewed key shuffles
    only one row per task. Including the hash lets the sorts compare integers, since ids tend to
    share a prefix.

    `sift` enables a Bloom filter pre-pass, intended for large stored tables, and scans the input
    three times. Key hashes are counted eagerly, and only possible duplicates are shuffled in full.
    """
    key_window = Window.partitionBy(F.hash(key), key).orderBy(order_by)

    def keep_first(candidates: DataFrame) -> DataFrame:
        ranked = candidates.withColumn("_copy", F.row_number().over(key_window))
        return ranked.filter("_copy = 1").drop("_copy")

    df, key_hash = df.filter(F.col(key).isNotNull()), F.xxhash64(key)
    if not sift:
        return keep_first(df)
    duplicate_hashes = (
        df.groupBy(key_hash.alias("hash")).count().filter("count > 1").select("hash")
    )
    bloom_filter = materialize(bloom.build_bloom_filter(duplicate_hashes), "repeated")
    unique_rows, possible_duplicates = (
        bloom.apply_bloom_filter(df, key_hash, bloom_filter, how)
        for how in ("anti", "semi")
    )
    return unique_rows.union(keep_first(possible_duplicates))


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    *,
    like: DataFrame | None = None,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add consecutive row numbers from 1 as `output_col`. The sort key `order_by` must be unique.

    Rows are range-partitioned and sorted, then `store` writes one Parquet file per partition and
    reads them back. This makes the numbers stable: each is the row's position in its file plus
    the row count of all preceding files.

    Spark evaluates `df` an extra time to sample range boundaries. If `order_by` is one integer
    column, avoid that by passing `like`: a cheap DataFrame with all values of that column, such
    as the raw feed.
    """
    partitioned = (
        df.repartitionByRange(*order_by)
        if like is None
        else _range_partition_like(df, like, *order_by)
    )
    locally_numbered = store(partitioned.sortWithinPartitions(*order_by)).withColumns(
        {
            "_range": F.expr(
                "int(substring_index(substring(_metadata.file_name, 6), '-', 1))"
            ),
            output_col: F.expr("_metadata.row_index + 1"),
        }
    )
    return _add_partition_offsets(locally_numbered, output_col, F.count("*"))


def add_running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of `value_col`, including the current row, as `output_col`.

    The sort key `order_by` must be unique, and `value_col` must be numeric and non-null.
    """
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    local_totals = materialize(
        partitioned.withColumn(output_col, F.sum(value_col).over(running_window)),
        output_col,
    )
    return _add_partition_offsets(local_totals, output_col, F.sum(value_col))


def _range_partition_like(df: DataFrame, like: DataFrame, order_by: str) -> DataFrame:
    """Range-partition `df` by ascending `order_by`, using boundaries that split `like` evenly."""
    row_count = like.count()
    min_rows, max_rows = _RANGE_ROWS
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(row_count / max_rows), min(parallelism, row_count // min_rows), 1
    )
    boundaries = []
    if num_partitions > 1:
        fraction = (
            min(num_partitions * _SAMPLES_PER_PARTITION, _MAX_SAMPLES) / row_count
        )
        samples = (
            like.select(order_by)
            .sample(fraction, seed=0)
            .toArrow()
            .column(0)
            .sort()
            .to_pylist()
        )
        boundaries = [
            samples[len(samples) * i // num_partitions]
            for i in range(1, num_partitions)
        ]

    # Binary search for the partition id: the number of boundaries below the row's value.
    boundary_array = constant_array(boundaries, "long")
    partition_id = F.col("_range")
    df = df.withColumn("_range", F.lit(0))
    for step in (2**bit for bit in reversed(range(len(boundaries).bit_length()))):
        is_above = F.get(boundary_array, partition_id + (step - 1)) < F.col(order_by)
        df = df.withColumn(
            "_range", F.when(is_above, partition_id + step).otherwise(partition_id)
        )
    return df.repartitionById(num_partitions, "_range").drop("_range")


def _add_partition_offsets(
    materialized: DataFrame, output_col: str, partition_total: Column
) -> DataFrame:
    """Convert per-partition running totals to global ones, collecting one value per partition."""
    totals = dict(materialized.groupBy("_range").agg(partition_total).collect())
    partition_ids = range(max(totals, default=0))
    offsets = accumulate((totals.get(index, 0) for index in partition_ids), initial=0)
    data_type = materialized.schema[output_col].dataType.simpleString()
    offset_array = constant_array([str(offset) for offset in offsets], "string").cast(
        f"array<{data_type}>"
    )
    global_total = (F.col(output_col) + F.get(offset_array, "_range")).cast(data_type)
    return materialized.withColumn(output_col, global_total).drop("_range")

"""Helpers to start streaming jobs and backfill their tables by replaying a stored feed."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from vendaval.operators.joins import estimate_size_bytes
from vendaval.runtime import files
from vendaval.runtime.session import changed_settings

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Target amount of stored feed data per state partition during a replay.
_FEED_BYTES_PER_PARTITION = 2**30

_query_start_lock = threading.Lock()


def read_inbox(spark: SparkSession, inbox_dir: str, schema: StructType) -> DataFrame:
    """Read Parquet files arriving in `inbox_dir` or its subdirectories as a stream."""
    files.HadoopFileSystem(spark, inbox_dir).make_folder(inbox_dir)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(files.escape_glob(inbox_dir))


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    num_partitions: int | None = None,
) -> StreamingQuery:
    """Start the query, or resume it from `checkpoint_dir`, which must be on shared storage.

    State never expires, so it is stored on disk in RocksDB rather than on the heap, unless the
    session configures another provider. `num_partitions` sets the number of state partitions. It
    defaults to the shuffle partition count and is fixed at the first start. These settings apply
    only to the query; the session's configuration is restored afterwards.
    """
    with _query_start_lock:
        settings = {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_DEFAULTS.items()
        }
        if num_partitions is not None:
            settings[_SHUFFLE_PARTITIONS_SETTING] = num_partitions
        with changed_settings(spark, settings):
            return writer.option("checkpointLocation", checkpoint_dir).start()


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    num_partitions: int | None = None,
) -> None:
    """Process all available data and then stop, as in a scheduled run."""
    start(
        spark, writer.trigger(availableNow=True), checkpoint_dir, num_partitions
    ).awaitTermination()


def replay(
    df: DataFrame,
    order_column: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    work_dir: str,
    deliveries: int = 3,
) -> None:
    """Replay a stored table through a streaming job in deliveries of roughly equal size.

    Deliveries are ascending ranges of `order_column`, which must be a non-null integer column.
    The inbox and checkpoint are created under `work_dir`. The query stops after each delivery and
    restarts from the checkpoint for the next. It can then resume from there with live files.
    """
    spark = df.sparkSession
    inbox_dir = files.join(work_dir, "inbox")
    checkpoint_dir = files.join(work_dir, "checkpoint")
    partitions_by_size = estimate_size_bytes(df) // _FEED_BYTES_PER_PARTITION
    num_partitions = max(partitions_by_size, spark.sparkContext.defaultParallelism)
    writer = build_writer(read_inbox(spark, inbox_dir, df.schema))
    for index, delivery_df in enumerate(_split_by_range(df, order_column, deliveries)):
        delivery_df.write.parquet(files.join(inbox_dir, f"delivery-{index:06d}"))
        run_available_now(spark, writer, checkpoint_dir, num_partitions)


def _split_by_range(
    df: DataFrame, order_column: str, num_splits: int
) -> Iterator[DataFrame]:
    """Yield up to `num_splits` ascending, non-overlapping ranges that cover every row."""
    boundaries = df.approxQuantile(
        order_column, [i / num_splits for i in range(num_splits)], 0.01
    )[1:]
    for boundary in sorted({min(int(boundary), 2**63 - 1) for boundary in boundaries}):
        yield df.filter(F.col(order_column) <= boundary)
        df = df.filter(F.col(order_column) > boundary)
    yield df

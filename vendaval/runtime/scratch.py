"""Intermediate tables written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from vendaval.runtime import files
from vendaval.runtime.session import changed_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Parquet codec for tables where size matters more than write time.
COMPACT_CODEC = "zstd"

# Delete shuffle files as soon as a query finishes instead of waiting for garbage collection.
_EAGER_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, which falls back to the system temp directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, cleaned up when the enclosing `scope` or application exits."""
    parent_dir = _scope_folder.get() or _get_application_folder(spark)
    return files.join(parent_dir, f"{label}-{uuid.uuid4().hex}")


def materialize(
    rows: DataFrame,
    label: str = "rows",
    *,
    compact: bool = False,
    page_rows: int | None = None,
) -> DataFrame:
    """Compute `rows` once by writing it to Parquet and reading it back.

    This truncates lineage like a reliable checkpoint, but preserves column pruning and gives the
    optimizer accurate size statistics. `compact` produces smaller files but slower writes.
    A low `page_rows` limit improves Parquet page skipping for filters on a sort column.
    """
    options = {"compression": COMPACT_CODEC} if compact else {}
    if page_rows:
        options["parquet.page.row.count.limit"] = str(page_rows)
    return _write(rows, new_folder(rows.sparkSession, label), **options)


def materialize_and_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str = "rows"
) -> DataFrame:
    """Materialize the result of `build`, then delete its intermediate tables and shuffle files."""
    output_dir = new_folder(spark, label)
    with scope(spark), changed_settings(spark, _EAGER_SHUFFLE_CLEANUP):
        return _write(build(), output_dir)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, so long-running jobs don't accumulate it."""
    shared_dir = shared_folder(spark)
    temp_dir = files.HadoopFileSystem(spark, shared_dir).make_private_folder(
        shared_dir, "vendaval"
    )
    token = _scope_folder.set(temp_dir.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        temp_dir.remove()


def _write(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    rows.write.options(maxRecordsPerFile=0, **options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(folder))


def _get_application_folder(spark: SparkSession) -> str:
    shared_dir = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_folders:
        temp_dir = files.HadoopFileSystem(spark, shared_dir).make_private_folder(
            shared_dir, "vendaval"
        )
        _application_folders[cache_key] = temp_dir.path
    return _application_folders[cache_key]

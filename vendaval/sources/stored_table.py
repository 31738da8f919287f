"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the old data before writing, so a reader or a job restarted after a
crash can see a partial table. Here data is written to a new folder, and a single rename then swaps
`current.json`, the manifest of the table's folders. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vendaval.operators.conform import conform_to_schema
from vendaval.runtime import files
from vendaval.runtime.scratch import COMPACT_CODEC

_OWN, _APPENDED = "data/", "data/appended="

Partition = tuple[str, ...]


@dataclass(frozen=True)
class Version:
    """A published or draft table snapshot. `batch` is the last batch included, for recovery."""

    folders: tuple[str, ...] = ()
    schema: StructType | None = None
    batch: int | None = None


class StoredTable:
    """A Parquet table at `path`. Written rows are conformed to `schema` if one is given.

    `partition_by` maps each partition column, which need not be in the schema, to a SQL expression.
    `on_change` is called after each commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        *,
        partition_by: Mapping[str, str] | None = None,
        on_change: Callable[[], None] = lambda: None,
    ) -> None:
        self.spark = spark
        self._files = files.HadoopFileSystem(spark, path)
        self.path = self._files.absolute(str(path))
        self.schema = schema
        self._partition_by = dict(partition_by or {})
        self._pointer = files.join(self.path, "current.json")
        self._on_change = on_change

    def current(self) -> Version:
        """Return the published version. Its schema is None if the table does not exist."""
        if not self._files.exists(self._pointer):
            return Version()
        manifest = json.loads(self._files.read_text(self._pointer))
        schema = manifest["schema"] and StructType.fromJson(manifest["schema"])
        return Version(tuple(manifest["folders"]), schema, manifest["batch"])

    def exists(self) -> bool:
        return self.current().schema is not None

    def partitions(self) -> set[Partition]:
        """Return the current partition values, as they appear in the folder names."""
        return set(map(_parse_partition_values, self.current().folders))

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the current or given version. Later commits do not affect the result."""
        version = version or self.current()
        if version.schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        if not version.folders:
            return conform_to_schema(
                self.spark.range(0).select(), version.schema
            ).limit(0)
        reader = self.spark.read.schema(version.schema).option(
            "ignoreCorruptFiles", False
        )
        if self._partition_by.keys() & version.schema.names:
            reader = reader.option("basePath", self._locate(_OWN))
        else:
            reader = reader.option("recursiveFileLookup", True)
        paths = [files.escape_glob(self._locate(folder)) for folder in version.folders]
        return conform_to_schema(reader.parquet(*paths), version.schema)

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read `partitions` from the current version. Attached files belong to partition `()`."""
        version = self.current()
        selected_folders = tuple(
            name
            for name in version.folders
            if _parse_partition_values(name) in partitions
        )
        return self.read(replace(version, folders=selected_folders))

    def draft(self, df: DataFrame) -> Version:
        """Write `df` as an unpublished version, so it can be validated before readers see it."""
        if self.schema is not None:
            df = conform_to_schema(df, self.schema)
        folder = f"{_OWN}write=w{uuid.uuid4().hex}"
        output_df = df.withColumns(
            {name: F.expr(sql) for name, sql in self._partition_by.items()}
        )
        writer = output_df.write.partitionBy(*self._partition_by)
        writer.parquet(self._locate(folder), compression=COMPACT_CODEC)
        partition_glob = "/".join(
            [folder, *(f"{name}=*" for name in self._partition_by)]
        )
        written_paths = self._files.matches(self.path, partition_glob)
        return Version(
            tuple(path[path.index(folder) :] for path in written_paths), df.schema
        )

    def publish(self, version: Version) -> None:
        """Atomically switch the table to `version`. All changes to existing rows commit here."""
        schema = None if version.schema is None else version.schema.jsonValue()
        self._files.replace_text(
            self._pointer, json.dumps({**vars(version), "schema": schema})
        )
        self._on_change()

    def replace(self, df: DataFrame, batch: int | None = None) -> None:
        """Overwrite the whole table with `df`."""
        self.publish(replace(self.draft(df), batch=batch))

    def replace_partitions(
        self,
        draft: Version,
        partitions: Collection[Partition] | None = None,
        batch: int | None = None,
    ) -> None:
        """Overwrite only `partitions` with `draft`, defaulting to the partitions it contains."""
        if partitions is None:
            partitions = set(map(_parse_partition_values, draft.folders))
        retained_folders = [
            name
            for name in self.current().folders
            if _parse_partition_values(name) not in partitions
        ]
        self.publish(Version((*retained_folders, *draft.folders), draft.schema, batch))

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append `df` to an unpartitioned table, creating the table if needed.

        The new folder is moved under one already in the manifest, so the cost does not grow with
        the number of appends. Each `batch` number can be appended only once.
        """
        draft = self.draft(df)
        append_dir = self._appended()
        if append_dir is None:
            folder = f"{_APPENDED}{uuid.uuid4().hex}"
            self._files.make_folder(append_dir := self._locate(folder))
            self.publish(Version((*self.current().folders, folder), draft.schema))
        (draft_folder,) = draft.folders
        name = uuid.uuid4().hex if batch is None else f"batch-{batch}"
        self._files.move(self._locate(draft_folder), files.join(append_dir, name))
        self._on_change()

    def includes(self, batch: int) -> bool:
        """Return whether `batch` was appended, or it or a later batch overwrote the table."""
        last_batch = self.current().batch
        append_dir = self._appended()
        if last_batch is not None:
            return batch <= last_batch
        return append_dir is not None and self._files.exists(
            files.join(append_dir, f"batch-{batch}")
        )

    def attach(self, location: str) -> None:
        """Point the table at existing Parquet files, like an external table. They are read-only."""
        self.publish(
            Version(
                (files.HadoopFileSystem(self.spark, location).absolute(location),),
                self.schema,
            )
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.clear()

    def clear(self) -> None:
        self.publish(Version((), self.schema))

    def superseded(self) -> list[str]:
        """List folders the current version does not reference, for a retention job to expire."""
        active_folders = {
            "/".join(folder.split("/")[:2]) for folder in self.current().folders
        }
        written_paths = self._files.matches(self.path, f"{_OWN}*")
        return sorted(set(written_paths) - set(map(self._locate, active_folders)))

    def _appended(self) -> str | None:
        append_folders = [
            name for name in self.current().folders if name.startswith(_APPENDED)
        ]
        return self._locate(append_folders[0]) if append_folders else None

    def _locate(self, folder: str) -> str:
        return files.join(self.path, folder) if folder.startswith(_OWN) else folder


def _parse_partition_values(folder: str) -> Partition:
    segments = folder.split("/")[2:] if folder.startswith(_OWN) else ()
    return tuple(segment.partition("=")[2] for segment in segments)

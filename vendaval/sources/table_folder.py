"""A folder of named tables, `<name>.parquet` or `<name>.csv`, passed between pipeline stages.

Each table is a plain folder of part files that any tool can read. It is written to a temporary
path and then moved into place. The previous version is archived under `_superseded`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vendaval.operators.conform import conform_to_schema, normalize_headers
from vendaval.runtime import files
from vendaval.runtime.scratch import COMPACT_CODEC
from vendaval.runtime.session import run_concurrently
from vendaval.sources.csv_files import read_csv

# Multiline CSV is not splittable, so a single task reads each part file.
CSV_PART_ROWS = 1_000_000

# Stores a table's schema and batch ID. Spark and Hadoop skip names with a leading underscore.
_METADATA_FILE = "_table.json"

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8", "lineSep": "\n"}
WRITE_OPTIONS = {
    "parquet": {"maxRecordsPerFile": 0},
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": CSV_PART_ROWS,
    },
}

# CSV part files are never split, so gzip does not reduce parallelism.
_COMPRESSION = {
    "parquet": {"compression": COMPACT_CODEC},
    "csv": {"compression": "gzip", "zlib.compress.level": "FOUR"},
}

# Null is written as an empty field and an empty string as `""`. Spark only distinguishes them on
# read if `nullValue` is non-empty, so use a random sentinel that matches no real value.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
}


class TableFolder:
    """Reads and writes tables of a single file format under `path`.

    With `compact`, CSV is compressed with gzip and Parquet with Zstandard. Tables can be read
    regardless of this setting.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        *,
        compact: bool = False,
    ) -> None:
        if file_format not in WRITE_OPTIONS:
            raise ValueError(f"Unknown format {file_format!r}; choose parquet or csv")
        self.spark = spark
        self.path = str(path)
        self.file_format = file_format
        self._compression = _COMPRESSION[file_format] if compact else {}
        self._files = files.HadoopFileSystem(spark, path)

    def location(self, name: str) -> str:
        return files.join(self.path, f"{name}.{self.file_format}")

    def batches(self, names: Iterable[str]) -> set[str | None]:
        """Return the batch IDs of the named tables. A partially failed save leaves several."""
        return {self._description(name).get("batch") for name in names}

    def superseded(self) -> list[str]:
        """List the archived table versions, for a retention job to expire."""
        return self._files.matches(self.path, "_superseded/*")

    def save(self, tables: Mapping[str, DataFrame], batch: str | None = None) -> None:
        """Overwrite the named tables, even with empty DataFrames, so no stale data remains."""
        run_concurrently(
            self.spark,
            *(partial(self._save, *table, batch) for table in tables.items()),
        )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with its saved schema, falling back to `schema` for external files.

        Types are never inferred, so tax IDs keep their leading zeros. Corrupt files fail the read.
        """
        location = self.location(name)
        metadata = self._description(name)
        if not self._files.exists(location):
            raise FileNotFoundError(f"There is no table at {location}")
        if metadata:
            schema = StructType.fromJson(metadata["schema"])
        elif self.file_format == "csv":
            return _read_external_csv(self.spark, location, schema)
        options = {**_READ_OPTIONS[self.file_format], "ignoreCorruptFiles": False}
        return self.spark.read.load(
            files.escape_glob(location), self.file_format, schema, **options
        )

    def _save(self, name: str, df: DataFrame, batch: str | None) -> None:
        location = self.location(name)
        unique_name = f"{name}-{uuid.uuid4().hex}.{self.file_format}"
        temp_path = files.join(self.path, f"_{unique_name}")
        options = {**WRITE_OPTIONS[self.file_format], **self._compression}
        df.write.save(temp_path, self.file_format, **options)
        metadata = {"schema": df.schema.jsonValue(), "batch": batch}
        self._files.write_text(
            files.join(temp_path, _METADATA_FILE), json.dumps(metadata)
        )
        if self._files.exists(location):
            self._files.move(
                location, files.join(self.path, "_superseded", unique_name)
            )
        self._files.move(temp_path, location)

    def _description(self, name: str) -> dict:
        path = files.join(self.location(name), _METADATA_FILE)
        return (
            json.loads(self._files.read_text(path)) if self._files.exists(path) else {}
        )


def _read_external_csv(
    spark: SparkSession, location: str, schema: StructType | None
) -> DataFrame:
    """Read external CSV files with the splittable reader, since their size is unknown."""
    df = normalize_headers(
        read_csv(spark, location, order_column=None, null_markers=[""])
    )
    if schema is None:
        return df
    if not set(schema.names) & set(df.columns):
        raise ValueError(f"{location} has none of the columns {schema.names}")
    return conform_to_schema(df, schema)

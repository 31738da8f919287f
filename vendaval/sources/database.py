"""Read and write warehouse tables in a relational database over JDBC."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampNTZType

from vendaval import schemas
from vendaval.operators.conform import conform_to_schema
from vendaval.operators.star import Star
from vendaval.runtime import files
from vendaval.runtime.session import run_concurrently

URL_SETTING = "spark.vendaval.database.url"

_MAX_LOAD_ATTEMPTS = 3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection properties and per-table connection limit."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> Database | None:
        """Return the database set in the session config, if any."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(url) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> Database:
        """Return an embedded Derby database in `folder`, or in memory if the path is not local.

        Requires a Spark session in local mode.
        """
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"Set {URL_SETTING}: executors cannot reach an embedded database"
            )
        root, path = files.split_root(
            files.HadoopFileSystem(spark, folder).absolute(folder)
        )
        subprotocol = "directory" if root == "file:" else "memory"
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:{subprotocol}:{path};create=true")

    def write_tables(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> None:
        """Overwrite the given warehouse tables, creating any that do not exist."""
        first_write, *remaining_writes = (
            partial(
                self.write_table, name, conform_to_schema(df, schemas.WAREHOUSE[name])
            )
            for name, df in tables.items()
        )
        # Run the first write alone, since its connection may have to create the database.
        first_write()
        run_concurrently(spark, *remaining_writes)

    def read_star(self, spark: SparkSession) -> Star:
        return Star(
            *(self.read_table(spark, name, schemas.STAR[name]) for name in Star._fields)
        )

    def write_table(self, name: str, df: DataFrame) -> None:
        """Overwrite a table, preserving its indexes and grants where Spark can truncate it.

        If an executor is lost just after committing, the retried task inserts duplicate rows. A
        row count check detects this and triggers a full reload.
        """
        expected_count = df.count()
        writer = df.write.mode("overwrite").options(
            truncate=True, batchsize=10_000, numPartitions=self.connections
        )
        for _ in range(_MAX_LOAD_ATTEMPTS):
            writer.jdbc(self.url, name, properties=dict(self.properties))
            (loaded_count,) = self._first_row(
                df.sparkSession, f"SELECT COUNT(*) AS n FROM {name}"
            )
            if loaded_count == expected_count:
                return
            log.warning(
                "%s holds %d rows instead of %d; loading it again",
                name,
                loaded_count,
                expected_count,
            )
        raise RuntimeError(f"Could not load {name} with exactly {expected_count} rows")

    def read_table(
        self, spark: SparkSession, name: str, schema: StructType
    ) -> DataFrame:
        """Read a table in parallel, partitioned on its first column, and conform it to `schema`."""
        partition_column = schema.names[0]
        bounds_query = f'SELECT MIN("{partition_column}") AS low, MAX("{partition_column}") AS high FROM {name}'
        lower_bound, upper_bound = self._first_row(spark, bounds_query)
        has_timestamp_ntz = any(
            column.dataType == TimestampNTZType() for column in schema
        )
        df = spark.read.option("preferTimestampNTZ", has_timestamp_ntz).jdbc(
            self.url,
            name,
            column=partition_column,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=self.connections,
            properties=dict(self.properties),
        )
        return conform_to_schema(df, schema)

    def _first_row(self, spark: SparkSession, query: str) -> tuple:
        reader = spark.read.format("jdbc").options(
            url=self.url, query=query, **self.properties
        )
        return tuple(reader.load().first())

"""Read feeds, deliveries and warehouse tables stored as `<name>.parquet` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendaval import schemas
from vendaval.operators.cleaning import Feeds
from vendaval.operators.star import Star
from vendaval.runtime import files

# Explicit schemas avoid a Spark job to read Parquet footers. Other tables use schema inference.
_TABLE_SCHEMAS = {
    **{f"raw_{feed}": schema for feed, schema in schemas.RAW.items()},
    **{f"wh_{name}": schema for name, schema in schemas.STAR.items()},
    "wh_executions": schemas.EXECUTIONS,
    "csv_drops": schemas.DELIVERED_FILES,
    "api_pages": schemas.API_PAGES,
}


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = (
        spark.read.schema(_TABLE_SCHEMAS[name])
        if name in _TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(files.escape_glob(table_path(data_dir, name)))


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read `raw_businesses` and `raw_transactions`."""
    return Feeds(
        *(read_table(spark, data_dir, f"raw_{feed}") for feed in Feeds._fields)
    )


def read_warehouse_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Read the named warehouse tables, which are stored as `wh_<name>`."""
    return [read_table(spark, data_dir, f"wh_{name}") for name in names]


def read_star(spark: SparkSession, data_dir: str) -> Star:
    return Star(*read_warehouse_tables(spark, data_dir, *Star._fields))


def warehouse_sources(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Map each warehouse table in `data_dir` to its stored name. Staging maps to the raw feeds."""
    fs = files.HadoopFileSystem(spark, data_dir)
    sources = {
        table: (
            table.replace("stg_", "raw_") if table.startswith("stg_") else f"wh_{table}"
        )
        for table in schemas.WAREHOUSE
    }
    return {
        table: name
        for table, name in sources.items()
        if fs.exists(table_path(data_dir, name))
    }


def read_warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    sources = warehouse_sources(spark, data_dir)
    return {table: read_table(spark, data_dir, name) for table, name in sources.items()}

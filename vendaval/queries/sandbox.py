"""Scratch workspaces that let jobs write without modifying the data directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from vendaval import schemas
from vendaval.plans.etl import Workspace
from vendaval.runtime import scratch
from vendaval.sources.dataset import table_path, warehouse_sources


def create_empty_workspace(
    spark: SparkSession, file_format: str = "parquet"
) -> Workspace:
    return Workspace(spark, scratch.new_folder(spark, "workspace"), file_format)


def clone_workspace(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> Workspace:
    """Create a workspace from the warehouse in `data_dir`, with the raw feeds as staging tables."""
    workspace = create_empty_workspace(spark, file_format)
    sources = warehouse_sources(spark, data_dir)
    for name in schemas.WAREHOUSE:
        if name in sources:
            workspace.warehouse[name].attach(table_path(data_dir, sources[name]))
        else:
            workspace.warehouse[name].create()
    return workspace

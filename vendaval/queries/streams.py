"""Run the streaming jobs by replaying a full table in batches, with restarts in between."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval import schemas
from vendaval.operators.joins import union_all
from vendaval.operators.quality import RESULT_COLUMNS
from vendaval.operators.star import WIDE_ATTRIBUTES
from vendaval.plans.merge import flag_new_rows
from vendaval.queries.sandbox import clone_workspace
from vendaval.runtime.scratch import new_folder
from vendaval.sources.dataset import read_feeds, read_table
from vendaval.sources.stored_table import StoredTable
from vendaval.streaming import jobs
from vendaval.streaming.runner import replay


def stream_ingest_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV drops and return staged record and ID counts per drop and feed."""
    staging = {
        feed: StoredTable(spark, new_folder(spark, feed)) for feed in schemas.FEED_IDS
    }
    job = partial(jobs.ingest_staging, staging=staging)
    replay(
        read_table(spark, data_dir, "csv_drops"),
        "drop_id",
        job,
        new_folder(spark, "stream"),
    )
    staged_ids = union_all(
        staging[feed]
        .read()
        .selectExpr("drop_id", f"'{feed}' AS feed", f"{id_column} AS id")
        for feed, id_column in schemas.FEED_IDS.items()
    )
    return staged_ids.groupBy("drop_id", "feed").agg(
        F.expr("count(*) AS registros"),
        F.expr("count_if(id IS NULL) AS sem_id"),
        F.expr("count(DISTINCT id) AS ids_distintos"),
    )


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the sales stream and return the output table, which matches the batch result."""
    table = StoredTable(spark, new_folder(spark, "clean-transactions"))
    job = partial(jobs.clean_transactions, table=table)
    replay(
        read_table(spark, data_dir, "raw_transactions"),
        "seq",
        job,
        new_folder(spark, "stream"),
    )
    return table.read().selectExpr("transaction_id", "* EXCEPT (transaction_id)")


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue per region from the sales stream and return the final totals."""
    feeds = read_feeds(spark, data_dir)
    table = StoredTable(spark, new_folder(spark, "daily-revenue"))
    job = partial(jobs.daily_revenue, raw_businesses=feeds.businesses, table=table)
    replay(feeds.transactions, "seq", job, new_folder(spark, "stream"))
    return table.read().select(
        "data", "regiao", "qtd_vendas", "receita", "ticket_medio"
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the eight sales quality checks incrementally and return the final results."""
    feeds = read_feeds(spark, data_dir)
    table = StoredTable(spark, new_folder(spark, "sales-checks"))
    job = partial(jobs.monitor_quality, raw_businesses=feeds.businesses, table=table)
    replay(feeds.transactions, "seq", job, new_folder(spark, "stream"))
    return table.read().select(*RESULT_COLUMNS)


def stream_merge_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the business stream into `dim_business` and return it with new rows flagged."""
    warehouse = clone_workspace(spark, data_dir).warehouse
    dim_before = warehouse["dim_business"].read()
    job = partial(jobs.merge_businesses, warehouse=warehouse)
    replay(
        read_table(spark, data_dir, "raw_businesses"),
        "seq",
        job,
        new_folder(spark, "stream"),
    )
    dim_after = (
        warehouse["dim_business"]
        .read()
        .select("business_key", "business_id", *WIDE_ATTRIBUTES)
    )
    return flag_new_rows(dim_after, dim_before, "business_key")

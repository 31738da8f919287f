"""Extraction from the delivered files and the captured API pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendaval.plans.extract import (
    FAILURES_TABLE,
    Inputs,
    extract,
    report_failures,
    stamp_ingestion,
)
from vendaval.runtime import scratch
from vendaval.runtime.session import run_concurrently
from vendaval.sources import csv_feeds
from vendaval.sources.api_feeds import PagedFeeds
from vendaval.sources.dataset import read_table
from vendaval.sources.table_folder import TableFolder


def get_drop_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read the extraction inputs, `csv_drops` and `api_pages`, from the data folder."""
    files, pages = (
        read_table(spark, data_dir, name) for name in ("csv_drops", "api_pages")
    )
    return Inputs(files=files, pages=pages)


def extract_csv_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record in the delivered files as text, with its position and ingestion time."""
    return stamp_ingestion(
        csv_feeds.parse_files(read_table(spark, data_dir, "csv_drops"))
    )


def extract_api_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of the drops whose pagination completes, and report the failed ones."""
    paged_feeds = PagedFeeds(read_table(spark, data_dir, "api_pages"))
    failures = paged_feeds.failures()
    raw_folder = TableFolder(spark, scratch.new_folder(spark, "raw"))
    run_concurrently(
        spark,
        lambda: raw_folder.save({FAILURES_TABLE: failures}),
        lambda: report_failures(failures),
    )
    return stamp_ingestion(paged_feeds.records())


def failed_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request where pagination failed for each drop and feed, so it can be retried."""
    return PagedFeeds(read_table(spark, data_dir, "api_pages")).failures()


def extract_auto_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both raw feeds as CSV, and return each drop's source, status and record counts."""
    raw_folder = TableFolder(spark, scratch.new_folder(spark, "raw"), "csv")
    return extract(
        spark, get_drop_inputs(spark, data_dir), "auto", save_to=raw_folder
    ).drops

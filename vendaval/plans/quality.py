"""Standalone data quality jobs: cleaning with row counts, quarantine, reporting and auditing."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.operators import cleaning
from vendaval.operators.analyses import sales_summary
from vendaval.operators.cleaning import Feeds
from vendaval.operators.joins import union_all
from vendaval.operators.quality import run_standard_suite
from vendaval.operators.rejections import rejected_sales
from vendaval.plans.views import AUDIT_VIEWS
from vendaval.plans.warehouse import Warehouse
from vendaval.runtime import scratch
from vendaval.runtime.scratch import materialize
from vendaval.runtime.session import run_concurrently
from vendaval.sources import reports
from vendaval.sources.csv_files import read_csv
from vendaval.sources.stored_table import StoredTable
from vendaval.sources.table_folder import TableFolder

# Sales columns required by the standard quality checks.
_CHECKED_COLUMNS = ("transaction_id", "business_id", "data_venda", "valor", "avaliacao")

log = logging.getLogger(__name__)


class CleaningResult(NamedTuple):
    """A cleaned feed with counts of all removed rows and of those removed for an invalid amount."""

    rows: DataFrame
    removed: int
    invalid_amounts: int = 0


def clean_business_feed(raw_df: DataFrame) -> CleaningResult:
    """Clean and materialize the business feed, and count the removed rows."""
    cleaned_df, raw_count = run_concurrently(
        raw_df.sparkSession,
        lambda: materialize(cleaning.clean_businesses(raw_df)),
        raw_df.count,
    )
    result = CleaningResult(cleaned_df, raw_count - cleaned_df.count())
    log.info("Removed %d of %d businesses", result.removed, raw_count)
    return result


def clean_sales_feed(raw_df: DataFrame) -> CleaningResult:
    """Clean and materialize the sales feed, and count the removed rows."""
    typed_df, raw_count = run_concurrently(
        raw_df.sparkSession,
        lambda: materialize(cleaning.deduplicate_and_standardize_sales(raw_df)),
        raw_df.count,
    )
    valid_count, valid_date_count = typed_df.selectExpr(
        f"count_if({cleaning.VALID_SALE})", "count(data_venda)"
    ).first()
    result = CleaningResult(
        typed_df.filter(cleaning.VALID_SALE),
        raw_count - valid_count,
        valid_date_count - valid_count,
    )
    log.info("Removed %d sales, %d of them for an invalid amount", *result[1:])
    return result


def quarantine_sales(raw: Feeds, table: StoredTable) -> dict[str, int]:
    """Overwrite the quarantine table with the rejected sales and return the count per reason."""
    table.replace(rejected_sales(raw))
    counts = dict(table.read().groupBy("motivo").count().collect())
    log.info("Quarantined sales per reason: %s", counts)
    return counts


def report_quality(
    raw: Feeds, quality_dir: str, processed: TableFolder | None = None
) -> dict:
    """Run the standard checks before and after cleaning, and save the report.

    If `processed` is given, cleaning is skipped and its saved tables are checked as is, to expose
    stale or corrupt data. A missing table raises an error.
    """

    def get_cleaned_feeds() -> Feeds:
        return (
            _materialize_cleaned_feeds(raw)
            if processed is None
            else _read_processed_feeds(processed)
        )

    spark = raw.transactions.sparkSession
    with scratch.scope(spark):
        before, after = run_concurrently(
            spark,
            lambda: run_standard_suite(*raw).collect(),
            lambda: run_standard_suite(*get_cleaned_feeds()).collect(),
        )
    report = reports.build_report(before, after)
    reports.save_report(spark, report, quality_dir)
    return report


def headline_stats(raw: Feeds) -> DataFrame:
    """Return a one-row summary of accepted sales, revenue, businesses and passed checks."""

    def compute_stats() -> DataFrame:
        cleaned = _materialize_cleaned_feeds(raw)
        sales_df = sales_summary(cleaned.transactions, "business_id")
        checks_df = run_standard_suite(*cleaned).selectExpr(
            "int(count_if(status = 'PASS')) AS checks_aprovados",
            "int(count(*)) AS checks_total",
        )
        combined_df = union_all([sales_df, checks_df])
        return combined_df.agg(
            *(F.max(name).alias(name) for name in combined_df.columns)
        )

    return scratch.materialize_and_cleanup(
        raw.transactions.sparkSession, compute_stats, "headline"
    )


def audit_warehouse(warehouse: Warehouse) -> DataFrame:
    """Publish the two audit views, log the row counts and return the defect counts."""
    warehouse.publish_views(AUDIT_VIEWS)
    log.info(
        "Rows per table: %s", dict(warehouse.spark.table("vw_totais_tabelas").collect())
    )
    return warehouse.spark.table("vw_qualidade_dados")


def _materialize_cleaned_feeds(raw: Feeds) -> Feeds:
    """Materialize the cleaned feeds, since the checks read each of them several times."""

    def materialize_sales() -> DataFrame:
        accepted_df = cleaning.get_accepted_sales(raw)
        return materialize(
            accepted_df.select(
                [c for c in _CHECKED_COLUMNS if c in accepted_df.columns]
            )
        )

    return Feeds(
        *run_concurrently(
            raw.transactions.sparkSession,
            lambda: materialize(cleaning.clean_businesses(raw.businesses)),
            materialize_sales,
        )
    )


def _read_processed_feeds(processed: TableFolder) -> Feeds:
    """Read the saved feeds. CSV is read as strings, like raw input, so casts cannot mask bad values."""

    def read_table(name: str) -> DataFrame:
        if processed.file_format == "csv":
            return read_csv(
                processed.spark, processed.location(name), order_column=None
            )
        return processed.read(name)

    read_tasks = (partial(read_table, f"clean_{feed}") for feed in Feeds._fields)
    return Feeds(*run_concurrently(processed.spark, *read_tasks))

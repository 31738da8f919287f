"""Transformation stage: clean the raw feeds, build the star schema and report on data quality."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from vendaval import schemas
from vendaval.operators import star as modelling
from vendaval.operators.cleaning import Feeds
from vendaval.operators.marts import business_metrics
from vendaval.operators.quality import Unique, run_standard_suite
from vendaval.operators.star import Star
from vendaval.runtime import clock, scratch
from vendaval.runtime.session import run_concurrently
from vendaval.sources import reports
from vendaval.sources.table_folder import TableFolder

METRICS_TABLE = "metricas_negocios"
_SALES_TABLE = "clean_transactions"

log = logging.getLogger(__name__)


class TransformResult(NamedTuple):
    """Removed row count per feed, and whether the `transaction_id` uniqueness check passed."""

    removed: dict[str, int]
    has_unique_ids: bool


def transform(
    raw: Feeds,
    processed: TableFolder,
    quality_dir: str | None = None,
    batch_id: str | None = None,
) -> TransformResult:
    """Transform the raw feeds and save seven tables to `processed`.

    The tables are `clean_businesses`, `clean_transactions`, the star schema and the business
    metrics. Orphan sales are dropped before the dimensions are built, so they add no dates. If
    `quality_dir` is set, the before-and-after report is saved there; failed checks are non-blocking.
    """
    spark = processed.spark
    batch_id = batch_id or clock.batch_id()

    def run_checks(feeds: Feeds) -> list[Row]:
        return [] if quality_dir is None else run_standard_suite(*feeds).collect()

    def materialize_sales(sales_df: DataFrame) -> DataFrame:
        """Write sales to Parquet for surrogate key assignment, using the cleaned table if it is Parquet."""
        if processed.file_format != "parquet":
            return scratch.materialize(sales_df, compact=True)
        processed.save({_SALES_TABLE: sales_df}, batch_id)
        return processed.read(_SALES_TABLE)

    with scratch.scope(spark):
        assign_keys = partial(modelling.key_feeds, raw, store=materialize_sales)
        keyed, before = run_concurrently(spark, assign_keys, partial(run_checks, raw))
        _, after, removed_counts = run_concurrently(
            spark,
            partial(_save_tables, keyed, processed, batch_id),
            partial(run_checks, keyed),
            partial(_count_removed_rows, raw, keyed),
        )
    if quality_dir is not None:
        reports.save_report(spark, reports.build_report(before, after), quality_dir)
    log.info("Rows removed in batch %s: %s", batch_id, removed_counts)
    check_statuses = {(row.regra, row.coluna): row.status for row in after}
    return TransformResult(
        removed_counts, check_statuses.get((Unique.kind, "transaction_id")) == "PASS"
    )


def read_star(folder: TableFolder) -> Star:
    """Read the star schema tables from a processed or export folder, with their declared types."""
    return Star(
        **{name: folder.read(name, schema) for name, schema in schemas.STAR.items()}
    )


def _save_tables(keyed: Feeds, processed: TableFolder, batch_id: str) -> None:
    businesses_df, sales_df = keyed
    fact_sales = modelling.build_fact_sales(keyed, batch_id)

    def save_business_tables() -> None:
        dim_category = modelling.build_dim_category(businesses_df)
        dim_business = modelling.build_dim_business(businesses_df, dim_category)
        tables = {
            "clean_businesses": businesses_df.drop("business_key"),
            "dim_category": dim_category,
            "dim_business": dim_business,
            METRICS_TABLE: business_metrics(fact_sales, dim_business),
        }
        processed.save(tables, batch_id)

    def save_sales_tables() -> None:
        tables = {
            "dim_time": modelling.build_dim_time(sales_df),
            "fact_sales": fact_sales,
        }
        if processed.file_format != "parquet":
            tables[_SALES_TABLE] = sales_df.drop("sale_key")
        processed.save(tables, batch_id)

    run_concurrently(processed.spark, save_business_tables, save_sales_tables)


def _count_removed_rows(raw: Feeds, cleaned: Feeds) -> dict[str, int]:
    feeds = zip(Feeds._fields, raw, cleaned)
    return {
        name: raw_df.count() - cleaned_df.count() for name, raw_df, cleaned_df in feeds
    }

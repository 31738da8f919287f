"""Load stage: write staging, dimension and fact tables in an order that is safe to retry.

Dimensions are append-only, and the fact table is replaced atomically after them. If a load is
interrupted, readers still see a complete fact table with valid foreign keys, and rerunning the
load completes it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.operators import star as modelling
from vendaval.operators.cleaning import Feeds, clean_businesses
from vendaval.operators.joins import skew_safe_join
from vendaval.operators.star import Star
from vendaval.plans.extract import stamp_ingestion
from vendaval.plans.merge import merge_businesses, merge_dates
from vendaval.plans.transform import read_star
from vendaval.plans.warehouse import Warehouse
from vendaval.runtime import clock, scratch
from vendaval.runtime.scratch import materialize
from vendaval.runtime.session import run_concurrently
from vendaval.sources.stored_table import StoredTable
from vendaval.sources.table_folder import TableFolder

_DIMENSIONS = ("dim_category", "dim_time", "dim_business")
_FACT_KEYS = ("sale_key", "transaction_id", "business_key", "date_key")

log = logging.getLogger(__name__)


class InvalidFactError(ValueError):
    """Raised when a fact batch has duplicate or null keys. The batch is not published."""


class LoadStoppedError(RuntimeError):
    """Raised when a load is stopped on request before the fact table is published."""


def load(
    warehouse: Warehouse, raw: Feeds, processed: TableFolder, *, reset: bool = False
) -> int:
    """Run only the load stage, logging its four steps. Returns the number of fact rows loaded."""
    with warehouse.log.stage("schema"):
        warehouse.create(reset=reset)
    with warehouse.log.stage("staging"):
        load_staging(warehouse, raw)
    with warehouse.log.stage("carga_silver_gold") as stage:
        stage.rows = load_star(warehouse, processed)
    with warehouse.log.stage("marts"):
        warehouse.publish_views()
    return stage.rows


def load_staging(warehouse: Warehouse, raw: Feeds) -> None:
    """Overwrite both staging tables with the raw feeds, defaulting `data_ingestao` to now if absent."""
    now = clock.utc_now()

    def overwrite_staging(feed: str, df: DataFrame) -> None:
        timestamped = df if "data_ingestao" in df.columns else stamp_ingestion(df, now)
        warehouse[f"stg_{feed}"].replace(timestamped)

    run_concurrently(
        warehouse.spark,
        *(partial(overwrite_staging, *feed) for feed in raw._asdict().items()),
    )


def load_star(
    warehouse: Warehouse,
    processed: TableFolder,
    should_stop: Callable[[], bool] | None = None,
    has_unique_ids: bool = False,
) -> int:
    """Merge the processed dimensions, then replace the fact table using the warehouse's keys.

    `should_stop` is checked between the two steps so an operator can stop a run gracefully.
    `has_unique_ids` means this run has already checked for duplicate sales and found none.
    """
    if len(processed.batches(Star._fields)) > 1:
        raise RuntimeError(
            f"{processed.path} mixes tables of several runs; transform again"
        )
    with scratch.scope(warehouse.spark):
        if any(warehouse[name].current().folders for name in _DIMENSIONS):
            fact = _merge_star(warehouse, read_star(processed))
        else:
            fact = _initialize_star(warehouse, read_star(processed))
        if should_stop is not None and should_stop():
            raise LoadStoppedError(
                "The dimensions are merged and the old fact is still in place"
            )
        return replace_fact(
            warehouse["fact_sales"], fact, has_unique_ids=has_unique_ids
        )


def refresh_fact(warehouse: Warehouse, raw: Feeds, batch_id: str | None = None) -> int:
    """Rebuild the fact table directly from the raw feeds, inserting any missing dimension rows."""
    table = warehouse["fact_sales"]
    batch_id = batch_id or clock.batch_id()
    with scratch.scope(warehouse.spark):
        keyed_feeds = merge_feeds(warehouse, raw)
        return replace_fact(table, modelling.build_fact_sales(keyed_feeds, batch_id))


def merge_feeds(
    warehouse: Warehouse, raw: Feeds, *, number_sales: bool = True
) -> Feeds:
    """Merge the feeds into all three dimensions and return `key_feeds` output with warehouse keys."""

    def merge_and_read_businesses(raw_businesses: DataFrame) -> DataFrame:
        merge_business_feed(warehouse, raw_businesses)
        incoming_ids = raw_businesses.select("business_id").distinct()
        return (
            warehouse["dim_business"].read().join(incoming_ids, "business_id", "semi")
        )

    keyed_feeds = modelling.key_feeds(
        raw, merge_and_read_businesses, number_sales=number_sales
    )
    merge_dates(
        warehouse["dim_time"],
        materialize(modelling.build_dim_time(keyed_feeds.transactions)),
    )
    return keyed_feeds


def merge_business_feed(warehouse: Warehouse, raw_businesses: DataFrame) -> None:
    """Clean raw business records and merge them into the category, then business, dimension."""
    businesses = materialize(clean_businesses(raw_businesses), "businesses")
    categories = modelling.categories(businesses)
    merge_businesses(
        warehouse["dim_business"], businesses, warehouse["dim_category"], categories
    )


def replace_fact(
    table: StoredTable, fact: DataFrame, *, has_unique_ids: bool = False
) -> int:
    """Replace the fact table using write-audit-publish. An empty batch keeps the existing rows."""
    draft = table.draft(fact)
    row_count = _validate_and_count_rows(table.read(draft), has_unique_ids)
    if row_count:
        table.publish(draft)
    else:
        log.warning("The batch has no sales; %s keeps its rows", table.path)
    return row_count


def _validate_and_count_rows(fact: DataFrame, has_unique_ids: bool) -> int:
    has_null_key = " OR ".join(f"{key} IS NULL" for key in _FACT_KEYS)
    id_count_expr = "count(*)" if has_unique_ids else "count(DISTINCT transaction_id)"
    row_count, id_count, null_count = fact.selectExpr(
        "count(*)", id_count_expr, f"count_if({has_null_key})"
    ).first()
    if row_count > id_count or null_count:
        raise InvalidFactError(
            f"{row_count - id_count} repeated transaction ids, {null_count} rows with a null key"
        )
    return row_count


def _initialize_star(warehouse: Warehouse, star: Star) -> DataFrame:
    """Populate empty dimensions. The batch's surrogate keys become the warehouse keys."""
    tables = [warehouse[name] for name in _DIMENSIONS]
    draft_jobs = [
        partial(table.draft, getattr(star, name))
        for name, table in zip(_DIMENSIONS, tables)
    ]
    for table, draft in zip(tables, run_concurrently(warehouse.spark, *draft_jobs)):
        table.publish(draft)
    return star.fact_sales


def _merge_star(warehouse: Warehouse, star: Star) -> DataFrame:
    """Merge the dimensions and return the facts with business keys remapped to warehouse keys."""
    category_table, time_table, business_table = (
        warehouse[name] for name in _DIMENSIONS
    )
    incoming_businesses = star.dim_business.withColumnRenamed("business_key", "seq")
    run_concurrently(
        warehouse.spark,
        partial(
            merge_businesses,
            business_table,
            incoming_businesses,
            category_table,
            star.dim_category,
        ),
        partial(merge_dates, time_table, star.dim_time),
    )
    warehouse_keys = business_table.read().selectExpr(
        "business_id", "business_key AS stored"
    )
    key_mapping = star.dim_business.join(warehouse_keys, "business_id").select(
        "business_key", "stored"
    )
    rekeyed = skew_safe_join(
        star.fact_sales,
        materialize(key_mapping, "keys"),
        "business_key",
        "left",
        spread_by="sale_key",
    )
    return rekeyed.withColumn("business_key", F.col("stored"))

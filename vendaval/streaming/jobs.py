"""Streaming job definitions. Each returns a writer, to be started with `runner.start`.

A batch's output and its batch ID are committed atomically. When Spark reruns a batch after a
restart, the table shows whether it is already committed, so no row is lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vendaval import schemas
from vendaval.functions.regions import state_region
from vendaval.operators import quality
from vendaval.operators.cleaning import filter_valid_sales
from vendaval.operators.joins import union_all
from vendaval.operators.ordering import deduplicate_keep_first
from vendaval.operators.totals import (
    AMOUNT_TOTALS,
    average_ticket,
    revenue,
    roll_up,
    sales_totals,
)
from vendaval.plans.extract import stamp_ingestion
from vendaval.plans.load import merge_business_feed
from vendaval.plans.warehouse import Warehouse
from vendaval.runtime import scratch
from vendaval.runtime.session import run_concurrently
from vendaval.sources.csv_feeds import parse_files
from vendaval.sources.stored_table import StoredTable
from vendaval.streaming.arrivals import (
    drop_count_rows,
    get_first_seen_rows,
    with_duplicate_counts,
)

_SALE_ID = "transaction_id"
_REQUIRED_COLUMNS = ("seq", _SALE_ID, "business_id", "data_venda", "valor")


def ingest_staging(
    delivered: DataFrame, staging: Mapping[str, StoredTable]
) -> DataStreamWriter:
    """Append each file's records to its feed's table, with drop ID, position and ingestion time."""

    def append_feed(feed: str, files_df: DataFrame, batch_id: int) -> None:
        table = staging[feed]
        if not _is_batch_committed(table, batch_id):
            records = parse_files(files_df.filter(F.col("file_name") == f"{feed}.csv"))
            columns = ("drop_id", "record_no", *schemas.FEED_FIELDS[feed])
            table.append(stamp_ingestion(records.select(*columns)), batch_id)

    def ingest_batch(files_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            files_df.sparkSession,
            *(partial(append_feed, feed, files_df, batch_id) for feed in staging),
        )

    return delivered.writeStream.foreachBatch(ingest_batch)


def clean_transactions(sales: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Append the first occurrence of each sale if valid. `sales` must arrive in `seq` order."""
    return _build_dedup_writer(
        sales,
        table,
        lambda batch_df, batch_id: table.append(
            _get_new_valid_sales(batch_df), batch_id
        ),
    )


def daily_revenue(
    sales: DataFrame, raw_businesses: DataFrame, table: StoredTable
) -> DataStreamWriter:
    """Maintain revenue per sale date and region. With no watermark, late data can update any day.

    The table has a row per day and region, so it is small enough to be overwritten every batch.
    """
    businesses_df = deduplicate_keep_first(raw_businesses, "business_id").withColumn(
        "regiao", state_region("estado")
    )
    regions_df = scratch.materialize(
        businesses_df.select("business_id", "regiao"), "regions"
    )

    def update_revenue(batch_df: DataFrame, batch_id: int) -> None:
        new_sales_df = _get_new_valid_sales(batch_df).selectExpr(
            "business_id", "date(data_venda) AS data", "valor"
        )
        partial_totals = [
            sales_totals(new_sales_df, "business_id", "data").join(
                regions_df, "business_id"
            )
        ]
        if table.exists():
            partial_totals.append(table.read().select("data", "regiao", *AMOUNT_TOTALS))
        totals_df = roll_up(union_all(partial_totals), "data", "regiao")
        table.replace(
            totals_df.select("*", revenue("receita"), average_ticket()), batch_id
        )

    return _build_dedup_writer(sales.select(*_REQUIRED_COLUMNS), table, update_revenue)


def monitor_quality(
    sales: DataFrame, raw_businesses: DataFrame, table: StoredTable
) -> DataStreamWriter:
    """Maintain cumulative results of the standard sales checks, regardless of batch order."""
    rules = quality.sale_rules(raw_businesses)
    (uniqueness_rule_id,) = (
        rule_id for rule_id, rule in rules.items() if isinstance(rule, quality.Unique)
    )
    additive_rules = {
        rule_id: rule
        for rule_id, rule in rules.items()
        if rule_id != uniqueness_rule_id
    }

    def update_check_results(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(table.spark):
            batch_df = scratch.materialize(batch_df, "batch")
            batch_sales_df = drop_count_rows(batch_df)
            # Uniqueness violations are the row count minus the number of first-seen IDs.
            partial_counts = [
                quality.count_violations(
                    quality.with_numeric_amount(batch_sales_df), additive_rules
                ),
                batch_sales_df.selectExpr(
                    f"{uniqueness_rule_id} ordem",
                    "count(*) violacoes",
                    "count(*) registros",
                ),
                get_first_seen_rows(batch_df, _SALE_ID).selectExpr(
                    f"{uniqueness_rule_id} ordem", "-count(*) violacoes"
                ),
            ]
            if table.exists():
                partial_counts.append(
                    table.read().select("ordem", "violacoes", "registros")
                )
            sum_exprs = [F.sum(name).alias(name) for name in ("violacoes", "registros")]
            counts_df = union_all(partial_counts).groupBy("ordem").agg(*sum_exprs)
            table.replace(quality.with_check_status(counts_df, rules), batch_id)

    return _build_dedup_writer(
        sales.select(*_REQUIRED_COLUMNS, "avaliacao"), table, update_check_results
    )


def merge_businesses(records: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Insert new businesses with the next surrogate keys. `records` must arrive in `seq` order.

    The dimension table serves as the state, so the merge is idempotent: a retried batch finds its
    businesses already present and inserts nothing.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(warehouse.spark):
            merge_business_feed(warehouse, batch_df)

    return records.writeStream.foreachBatch(merge_batch)


def _build_dedup_writer(
    sales: DataFrame, table: StoredTable, store: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if _is_batch_committed(table, batch_id):
            # The batch still has to run, or its sale IDs would be missing from the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            store(batch_df, batch_id)

    return (
        with_duplicate_counts(sales, _SALE_ID)
        .writeStream.outputMode("update")
        .foreachBatch(write_if_uncommitted)
    )


def _get_new_valid_sales(batch_df: DataFrame) -> DataFrame:
    return filter_valid_sales(
        get_first_seen_rows(batch_df, _SALE_ID).filter(F.isnotnull(_SALE_ID))
    )


def _is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    if table.includes(batch_id + 1):
        raise RuntimeError(
            f"{table.path} is ahead of this stream; use the checkpoint that fed it"
        )
    return table.includes(batch_id)

"""Incremental loads: fact table upserts and an incrementally maintained monthly aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from vendaval import schemas
from vendaval.operators.cleaning import Feeds
from vendaval.operators.joins import skew_safe_join, union_all, find_new_rows
from vendaval.operators.star import build_fact_sales
from vendaval.operators.totals import (
    AMOUNT_TOTALS,
    average_ticket,
    daily_totals,
    revenue,
    roll_up,
    sales_totals,
)
from vendaval.plans.load import merge_feeds
from vendaval.plans.merge import assign_surrogate_keys, get_max_key
from vendaval.plans.warehouse import FACT_MONTH, Warehouse
from vendaval.runtime import clock, files, scratch
from vendaval.sources.stored_table import StoredTable, Version

_MONTH_COLUMNS = ("ano", "mes")

_MONTHLY_TOTALS_SCHEMA = schemas.struct(
    ano=schemas.INT,
    mes=schemas.INT,
    qtd_vendas=schemas.LONG,
    soma_valor=DecimalType(38, 6),
    excesso_valor=schemas.DOUBLE,
    qtd_valor=schemas.LONG,
    lote=schemas.LONG,
)
_ADDED_SALES_SCHEMA = schemas.struct(
    transaction_id=schemas.TEXT,
    ano=schemas.INT,
    mes=schemas.INT,
    valor=schemas.DOUBLE,
    lote=schemas.LONG,
)


def upsert_fact(
    warehouse: Warehouse, raw: Feeds, batch_id: str | None = None
) -> DataFrame:
    """Atomically upsert the accepted sales into the fact table by transaction id.

    Matched rows keep their surrogate key and take all other values from the feed. New rows get the
    next available keys in feed order. Only month partitions with an updated row are rewritten.
    Returns the fact table with an `acao` column: `mantida` (unchanged), `atualizada` (updated) or
    `inserida` (inserted).
    """
    table = warehouse["fact_sales"]
    previous_max_key = get_max_key(table.read(), "sale_key")
    updated_keys = scratch.materialize_and_cleanup(
        warehouse.spark,
        lambda: _upsert(warehouse, raw, batch_id or clock.batch_id()),
        "corrected",
    )
    action = (
        F.when(F.col("sale_key") > previous_max_key, "inserida")
        .when(F.isnotnull("seq"), "atualizada")
        .otherwise("mantida")
    )
    return (
        table.read()
        .join(updated_keys, "sale_key", "left")
        .withColumn("acao", action)
        .drop("seq")
    )


def _upsert(warehouse: Warehouse, raw: Feeds, batch_id: str) -> DataFrame:
    """Publish the merged fact table and return the `sale_key` and feed `seq` of updated rows.

    Matching uses only ids and keys, so existing rows are not shuffled as long as updates are few.
    """
    table = warehouse["fact_sales"]
    existing = table.read()
    keyed_feeds = merge_feeds(warehouse, raw, number_sales=False)
    sales = keyed_feeds.transactions
    keyed_by_seq = keyed_feeds._replace(
        transactions=sales.withColumnRenamed("seq", "sale_key")
    )
    incoming = build_fact_sales(keyed_by_seq, batch_id).withColumnRenamed(
        "sale_key", "seq"
    )

    existing_ids = existing.selectExpr(
        "transaction_id", "sale_key", f"string({FACT_MONTH}) AS month"
    )
    incoming_ids = sales.select("transaction_id", "seq")
    matches = skew_safe_join(
        existing_ids, incoming_ids, "transaction_id", spread_by="sale_key"
    )
    matches = scratch.materialize(matches.drop("transaction_id"), "matches")
    affected_partitions = set(map(tuple, matches.select("month").distinct().collect()))
    if affected_partitions:
        # Attached files are not partitioned by month yet, so any of them may contain an updated row.
        affected_partitions.add(())
    matches = matches.drop("month")

    unchanged = table.read_partitions(affected_partitions).join(
        matches, "sale_key", "anti"
    )
    updated = skew_safe_join(matches, incoming, "seq", spread_by="sale_key")
    inserted = assign_surrogate_keys(
        find_new_rows(incoming, matches, "seq"), "seq", "sale_key", existing, like=sales
    )
    table.replace_partitions(
        table.draft(union_all([unchanged, updated, inserted])), affected_partitions
    )
    return matches


class MonthlyRevenue:
    """Monthly totals stored under `root` and updated incrementally, without a full recompute.

    The totals are exact and additive, with one partition per month. A separate ledger records the
    sales added since the last rebuild, each with its batch number (`lote`). Sales are written to
    the ledger first, and the totals track the last applied batch, so a failure between the two
    writes neither loses nor double-counts sales.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.totals = StoredTable(
            spark,
            files.join(root, "totals"),
            _MONTHLY_TOTALS_SCHEMA,
            partition_by={c: c for c in _MONTH_COLUMNS},
        )
        self.ledger = StoredTable(
            spark, files.join(root, "added_sales"), _ADDED_SALES_SCHEMA
        )

    def rebuild(self, fact: DataFrame, dim_time: DataFrame) -> None:
        """Recompute the totals from all fact rows with a known date and clear the ledger."""
        monthly_totals = roll_up(daily_totals(fact, dim_time), *_MONTH_COLUMNS)
        draft = self.totals.draft(monthly_totals)
        # A failure midway leaves no totals, rather than totals inconsistent with the ledger.
        self.totals.publish(Version())
        self.ledger.clear()
        self.totals.replace_partitions(draft, batch=0)

    def add(self, sales: DataFrame, fact: DataFrame) -> None:
        """Add the accepted sales that are not already in `fact` or the ledger.

        `fact` is the table used for the last rebuild. Only affected month partitions are rewritten.
        """
        existing = self.totals.read()
        last_applied_batch = self.totals.current().batch
        batch = max(get_max_key(self.ledger.read(), "lote"), last_applied_batch) + 1
        seen_ids = union_all(
            df.select("transaction_id") for df in (fact, self.ledger.read())
        )
        incoming = sales.selectExpr(
            "transaction_id",
            "year(data_venda) AS ano",
            "month(data_venda) AS mes",
            "valor",
            f"{batch}L AS lote",
        )
        self.ledger.append(find_new_rows(incoming, seen_ids, "transaction_id"))

        pending = sales_totals(
            self.ledger.read().filter(F.col("lote") > last_applied_batch),
            *_MONTH_COLUMNS,
            "lote",
        )
        updated_totals = (
            union_all([pending, existing.drop("lote")])
            .groupBy(*_MONTH_COLUMNS)
            .agg(
                *(F.sum(name).alias(name) for name in AMOUNT_TOTALS),
                F.max("lote").alias("lote"),
            )
            .filter("lote IS NOT NULL")
        )
        self.totals.replace_partitions(self.totals.draft(updated_totals), batch=batch)

    def read(self) -> DataFrame:
        """Return monthly metrics; `alterado` flags months with sales added since the last rebuild."""
        is_updated = F.expr("lote IS NOT NULL AS alterado")
        return self.totals.read().select(
            *_MONTH_COLUMNS,
            "qtd_vendas",
            revenue("receita"),
            average_ticket(),
            is_updated,
        )

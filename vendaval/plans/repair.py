"""Repair audit defects in historical data using the feed cleaning rules."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vendaval import schemas
from vendaval.functions.dates import date_of_key
from vendaval.functions.numbers import in_range_or_null
from vendaval.operators.audit import count_warehouse_defects
from vendaval.operators.cleaning import RATING_RANGE
from vendaval.operators.joins import skew_safe_join
from vendaval.operators.star import Star, build_dim_time
from vendaval.plans.load import InvalidFactError
from vendaval.plans.merge import merge_dates
from vendaval.plans.warehouse import Warehouse
from vendaval.runtime import files, scratch
from vendaval.sources.stored_table import StoredTable

_QUARANTINE_SCHEMA = StructType(
    [*schemas.FACT_SALES, *schemas.struct(motivo=schemas.TEXT)]
)

log = logging.getLogger(__name__)


def get_quarantine_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of fact rows removed by repairs, unmodified, with the reason in `motivo`."""
    return StoredTable(
        warehouse.spark, files.join(warehouse.root, "quarantine"), _QUARANTINE_SCHEMA
    )


def repair(warehouse: Warehouse) -> dict[str, int]:
    """Quarantine invalid fact rows, null out invalid ratings and backfill missing dates.

    Returns the quarantined row count per reason. The fact table is replaced last, atomically, and
    only if it passes the audit, so an interrupted repair is safe to rerun.
    """
    fact_table = warehouse["fact_sales"]
    quarantine = get_quarantine_table(warehouse)
    star = warehouse.star()
    with scratch.scope(warehouse.spark):
        rejected_df = scratch.materialize(
            _with_rejection_reason(star).filter("motivo IS NOT NULL"), "rejected"
        )
        valid_df = star.fact_sales.join(rejected_df, "sale_key", "anti")
        draft = fact_table.draft(
            valid_df.withColumn(
                "avaliacao", in_range_or_null("avaliacao", *RATING_RANGE)
            )
        )
        dates_df = fact_table.read(draft).select("date_key").distinct()
        dates_df = dates_df.select(date_of_key("date_key").alias("data_venda")).dropna()
        merge_dates(
            warehouse["dim_time"],
            scratch.materialize(build_dim_time(dates_df), "dates"),
        )

        audit_df = count_warehouse_defects(
            fact_table.read(draft), star.dim_business, warehouse["dim_time"].read()
        )
        if remaining_defects := audit_df.filter(
            "quantidade > 0 AND check_sql != 'dimensao_sem_fato'"
        ).collect():
            raise InvalidFactError(
                f"The repaired fact still has defects: {dict(remaining_defects)}"
            )
        quarantine.create()
        quarantine.append(rejected_df.subtract(quarantine.read()))
        fact_table.publish(draft)
        counts = dict(rejected_df.groupBy("motivo").count().collect())
    log.info("Quarantined facts per reason: %s", counts)
    return counts


def _with_rejection_reason(star: Star) -> DataFrame:
    """Return all fact rows with `motivo` set to the first matching rejection reason, or null."""
    fact_df = star.fact_sales
    id_counts_df = fact_df.groupBy("transaction_id").agg(
        F.min("sale_key").alias("first"), F.count("*").alias("n")
    )
    lookups = {
        "transaction_id": scratch.materialize(id_counts_df.filter("n > 1"), "repeats"),
        "date_key": star.dim_time.select("date_key", "data"),
        "business_key": star.dim_business.selectExpr("business_key", "true AS stored"),
    }
    for join_key, lookup_df in lookups.items():
        fact_df = skew_safe_join(
            fact_df,
            lookup_df,
            join_key,
            "left",
            spread_by="sale_key",
            skew_of=star.fact_sales,
        )
    reason = (
        F.when(F.col("first") < F.col("sale_key"), "duplicado")
        .when(F.isnull(F.coalesce("data", date_of_key("date_key"))), "data_invalida")
        .when(F.expr("valor IS NULL OR valor <= 0"), "valor_invalido")
        .when(F.isnull("stored"), "orfao")
    )
    return fact_df.select(*schemas.FACT_SALES.names, reason.alias("motivo"))

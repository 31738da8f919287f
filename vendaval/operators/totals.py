"""Additive sales aggregates from which every mart derives its metrics.

Marts pre-aggregate the fact table by surrogate key before joining dimensions. Partial aggregation
then reduces a hot key, such as a business or day with a third of all sales, to one row per task
before the first shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.functions.columns import ColumnOrName
from vendaval.functions.exact import exact_totals, rounded_mean, rounded_total

# SQL aggregate expressions, keyed by output column name.
AMOUNT_TOTALS = {"qtd_vendas": "count(*)", **exact_totals("valor")}
RATING_TOTALS = exact_totals("avaliacao")


def sales_totals(sales: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute each group's sales count and the exact sum and count of amounts and any ratings.

    Spark prunes the aggregates and source columns that a query does not use.
    """
    rating_aggs = RATING_TOTALS.items() if "avaliacao" in sales.columns else ()
    return sales.groupBy(*keys).agg(
        *amount_totals(), *(F.expr(sql).alias(name) for name, sql in rating_aggs)
    )


def amount_totals() -> list[Column]:
    """Return the sales aggregates required by `revenue` and `average_ticket`."""
    return [F.expr(sql).alias(name) for name, sql in AMOUNT_TOTALS.items()]


def sum_total_columns(totals: DataFrame) -> list[Column]:
    """Return a sum expression for each additive column present in `totals`."""
    names = [name for name in AMOUNT_TOTALS | RATING_TOTALS if name in totals.columns]
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def roll_up(totals: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Re-aggregate totals to a coarser grain."""
    return totals.groupBy(*keys).agg(*sum_total_columns(totals))


def daily_totals(fact: DataFrame, dim_time: DataFrame, *keys: str) -> DataFrame:
    """Aggregate sales by date and any extra `keys`, then inner join the time dimension."""
    return sales_totals(fact, "date_key", *keys).join(dim_time, "date_key")


def business_totals(fact: DataFrame, dim_business: DataFrame) -> DataFrame:
    """Aggregate sales by business, then inner join the business dimension."""
    return sales_totals(fact, "business_key").join(dim_business, "business_key")


def revenue(name: str = "receita_total") -> Column:
    return F.expr(rounded_total("valor")).alias(name)


def average_ticket() -> Column:
    """Return the mean sale amount, as opposed to the mean of the fact table's unit price."""
    return F.expr(rounded_mean("valor")).alias("ticket_medio")


def average_rating() -> Column:
    return F.expr(rounded_mean("avaliacao")).alias("avaliacao_media")

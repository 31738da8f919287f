"""Standard data marts built on the star schema.

Every fact row counts as a sale, regardless of its amount. Marts that sort by revenue break ties
by their grouping columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval import schemas
from vendaval.operators.totals import (
    average_rating,
    average_ticket,
    business_totals,
    daily_totals,
    revenue,
    roll_up,
    sales_totals,
    sum_total_columns,
)

LATEST_RUNS = 50

# `rint` is a machine instruction, whereas `round` allocates a decimal for every row.
_IS_HALF = "abs(avaliacao - rint(avaliacao)) = 0.5"
ROUNDED_RATING = f"if({_IS_HALF}, avaliacao + signum(avaliacao) / 2, rint(avaliacao))"


def kpis(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Return one row of overall KPIs. The date range covers only fact rows with a known date."""
    daily_sales = sales_totals(fact, "date_key").join(dim_time, "date_key", "left")
    active_businesses = fact.agg(
        F.count_distinct("business_key").alias("negocios_ativos")
    )
    return (
        daily_sales.unionByName(active_businesses, allowMissingColumns=True)
        .agg(
            *sum_total_columns(daily_sales),
            F.expr("max(negocios_ativos) AS negocios_ativos"),
            F.expr("min(data) AS primeira_venda"),
            F.expr("max(data) AS ultima_venda"),
        )
        .select(
            F.expr("coalesce(qtd_vendas, 0) AS total_vendas"),
            revenue(),
            average_ticket(),
            "negocios_ativos",
            average_rating(),
            "primeira_venda",
            "ultima_venda",
        )
    )


def monthly_revenue(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Return revenue, sales count and average ticket per calendar month, in date order."""
    month_cols = ("ano", "mes", "nome_mes")
    return (
        roll_up(daily_totals(fact, dim_time), *month_cols)
        .select(*month_cols, revenue("receita"), "qtd_vendas", average_ticket())
        .orderBy("ano", "mes")
    )


def business_ranking(fact: DataFrame, dim_business: DataFrame) -> DataFrame:
    """Return sales count, revenue, average ticket and rating per business with sales, unordered."""
    business_cols = ("business_key", "nome", "categoria", "cidade", "estado")
    return business_totals(fact, dim_business).select(
        *business_cols, "qtd_vendas", revenue(), average_ticket(), average_rating()
    )


def sales_by_category(
    fact: DataFrame, dim_business: DataFrame, dim_category: DataFrame
) -> DataFrame:
    """Return sales count, revenue and average ticket, grouped by the business's category key."""
    totals = roll_up(
        business_totals(fact, dim_business), F.expr("categoria_key AS category_key")
    )
    return (
        totals.join(dim_category, "category_key")
        .select("categoria", "setor", "qtd_vendas", revenue(), average_ticket())
        .orderBy(F.desc("receita_total"), "categoria")
    )


def sales_by_city(fact: DataFrame, dim_business: DataFrame) -> DataFrame:
    """Return sales count and revenue per city, state and region."""
    location_cols = ("cidade", "estado", "regiao")
    return _order_by_revenue(
        roll_up(business_totals(fact, dim_business), *location_cols), *location_cols
    )


def sales_by_payment(fact: DataFrame) -> DataFrame:
    """Return sales count and revenue per payment method."""
    return _order_by_revenue(sales_totals(fact, "forma_pagamento"), "forma_pagamento")


def sales_by_channel(fact: DataFrame) -> DataFrame:
    """Return sales count and revenue per channel."""
    return _order_by_revenue(sales_totals(fact, "canal"), "canal")


def weekday_seasonality(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Return sales count and revenue per day of the week, starting on Monday."""
    return _aggregate_by_season(fact, dim_time, "dia_semana", "nome_dia_semana")


def month_seasonality(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Return sales count and revenue per month of the year, aggregated across all years."""
    return _aggregate_by_season(fact, dim_time, "mes", "nome_mes")


def rating_distribution(fact: DataFrame) -> DataFrame:
    """Count rated sales per integer rating, rounding half away from zero."""
    return (
        fact.filter("avaliacao IS NOT NULL")
        .groupBy(F.expr(ROUNDED_RATING).alias("avaliacao"))
        .agg(F.count("*").alias("qtd_vendas"))
        .orderBy("avaliacao")
    )


def business_metrics(fact: DataFrame, dim_business: DataFrame) -> DataFrame:
    """Return unrounded metrics for every business key in the fact table, unordered.

    Keys missing from `dim_business` are included. Here `qtd_vendas` counts only sales with a
    non-null amount, and `ultima_venda` is a date key.
    """
    metrics = fact.groupBy("business_key").agg(
        F.expr("coalesce(sum(valor), 0) AS receita_total"),
        F.expr("count(valor) AS qtd_vendas"),
        F.expr("avg(valor) AS ticket_medio"),
        F.expr("avg(avaliacao) AS avaliacao_media"),
        F.expr("max(date_key) AS ultima_venda"),
    )
    return metrics.join(dim_business, "business_key", "left").select(
        schemas.BUSINESS_METRICS.names
    )


def latest_runs(executions: DataFrame, limit: int = LATEST_RUNS) -> DataFrame:
    """Return the latest run log entries, ordered by id because timestamps can be unreliable."""
    return executions.drop("detalhes").orderBy(F.desc("execution_id")).limit(limit)


def _order_by_revenue(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.select(*keys, "qtd_vendas", revenue()).orderBy(
        F.desc("receita_total"), *keys
    )


def _aggregate_by_season(
    fact: DataFrame, dim_time: DataFrame, period_col: str, label_col: str
) -> DataFrame:
    totals = roll_up(daily_totals(fact, dim_time), period_col, label_col)
    return totals.select(period_col, label_col, "qtd_vendas", revenue()).orderBy(
        period_col
    )

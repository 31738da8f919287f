"""Dashboard analyses: filters, rankings, revenue concentration and trends."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendaval.functions.formats import (
    format_currency,
    format_integer,
    format_short_currency,
)
from vendaval.operators.joins import skew_safe_join, union_all
from vendaval.operators.marts import business_ranking
from vendaval.operators.medians import exact_medians
from vendaval.operators.ordering import add_row_numbers, add_running_total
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
from vendaval.runtime.scratch import materialize

PARETO_SHARE = Decimal("0.8")

# Grouping columns per overview section; `known` flags businesses present in `dim_business`.
OVERVIEW_SECTIONS = {
    "top10": ("business_key", "nome", "known"),
    "cidade": ("cidade", "estado", "regiao", "known"),
    "dia_semana": ("dia_semana",),
    "mes": ("mes",),
    "canal": ("canal",),
}


@dataclass(frozen=True)
class SalesFilter:
    """Dashboard filters. The date range is inclusive; fields left as None apply no filter."""

    categories: Sequence[str] | None = None
    cities: Sequence[str] | None = None
    start: date | None = None
    end: date | None = None

    def on_business(self) -> Column:
        predicate = F.lit(True)
        for name, allowed in (("categoria", self.categories), ("cidade", self.cities)):
            if allowed is not None:
                predicate &= F.col(name).isin(list(allowed))
        return predicate

    def on_date(self) -> Column:
        predicate = F.lit(True)
        if self.start is not None:
            predicate &= F.col("data") >= F.lit(self.start.isoformat()).cast("date")
        if self.end is not None:
            predicate &= F.col("data") <= F.lit(self.end.isoformat()).cast("date")
        return predicate


def filter_sales(wide_sales: DataFrame, sales_filter: SalesFilter) -> DataFrame:
    """Apply the business and date filters to the wide sales table."""
    return wide_sales.filter(sales_filter.on_business() & sales_filter.on_date())


def filtered_overview(
    fact: DataFrame,
    dim_business: DataFrame,
    dim_time: DataFrame,
    filters: Mapping[str, SalesFilter],
) -> DataFrame:
    """Compute monthly KPIs for each named filter in a single scan of the fact table."""
    totals = _totals_by_selection(fact, dim_business, dim_time, filters, "ano", "mes")
    group_cols = ("selecao", "ano", "mes")
    return (
        totals.groupBy(*group_cols)
        .agg(
            *sum_total_columns(totals),
            F.count_distinct("business_key").alias("negocios"),
        )
        .select(
            *group_cols,
            "qtd_vendas",
            "negocios",
            revenue("receita"),
            average_ticket(),
            average_rating(),
        )
    )


def filtered_marts(
    fact: DataFrame,
    dim_business: DataFrame,
    dim_time: DataFrame,
    filters: Mapping[str, SalesFilter],
    leaders: int = 10,
) -> DataFrame:
    """Compute the overview sections for each named filter in a single scan of the fact table.

    Each `secao` in `OVERVIEW_SECTIONS` populates its own columns and leaves the others null. Sales
    with no matching business are excluded from the ranking and city sections.
    """
    keys = ("dia_semana", "mes", "canal")
    totals = _totals_by_selection(fact, dim_business, dim_time, filters, *keys)
    grouping_sets = [["selecao", *cols] for cols in OVERVIEW_SECTIONS.values()]
    group_cols = list(dict.fromkeys(name for cols in grouping_sets for name in cols))
    section = F.coalesce(
        *(
            F.when(F.grouping(cols[0]) == 0, name)
            for name, cols in OVERVIEW_SECTIONS.items()
        )
    )
    aggregated = materialize(
        totals.groupingSets(grouping_sets, *group_cols)
        .agg(section.alias("secao"), *sum_total_columns(totals))
        .filter("known OR secao NOT IN ('top10', 'cidade')")
        .select("secao", *group_cols, "qtd_vendas", revenue())
        .drop("known")
    )
    window = Window.partitionBy("selecao").orderBy(
        F.desc("receita_total"), "business_key"
    )
    ranked = aggregated.filter("secao = 'top10'").withColumn(
        "posicao", F.row_number().over(window)
    )
    sections = [
        ranked.filter(F.col("posicao") <= leaders),
        aggregated.filter("secao != 'top10'"),
    ]
    return union_all(sections).select(
        "selecao", "secao", "posicao", *aggregated.columns[2:]
    )


def build_kpi_cube(
    fact: DataFrame, dim_business: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Build a KPI cube over category, city and year, including all subtotals.

    Each business has one category and one city. After aggregating it to one row per year plus
    one for all years, the distinct business count is additive and rolls up like the other totals.
    """
    yearly = _totals_by_period(fact, dim_business, dim_time, "ano")
    exploded = yearly.withColumn(
        "todos_anos", F.explode(F.lit([False, True]))
    ).withColumn("ano", F.expr("if(todos_anos, NULL, ano)"))
    group_cols = ("categoria", "cidade", "todos_anos", "ano")
    base_totals = (
        roll_up(exploded, "business_key", *group_cols)
        .groupBy(*group_cols)
        .agg(*sum_total_columns(yearly), F.count("*").alias("negocios"))
    )
    grouping_sets = (["categoria", "cidade"], ["categoria"], ["cidade"], [])
    return (
        base_totals.groupingSets(
            [[*cols, "todos_anos", "ano"] for cols in grouping_sets], *group_cols
        )
        .agg(
            *sum_total_columns(base_totals),
            F.expr("sum(negocios) AS negocios"),
            F.expr("grouping(categoria) = 1 AS todas_categorias"),
            F.expr("grouping(cidade) = 1 AS todas_cidades"),
        )
        .select(
            *(
                "todas_categorias",
                "todas_cidades",
                "todos_anos",
                "categoria",
                "cidade",
                "ano",
            ),
            *("qtd_vendas", "negocios", revenue(), average_rating()),
        )
    )


def top_businesses(
    fact: DataFrame, dim_business: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top businesses by revenue, breaking ties by lowest business key."""
    sort_cols = (F.desc("receita_total"), "business_key")
    top_n = business_ranking(fact, dim_business).orderBy(*sort_cols).limit(limit)
    return top_n.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("posicao"), "*"
    )


def category_month_matrix(
    fact: DataFrame, dim_business: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Pivot revenue by category name and month of year, filling missing months with 0."""
    monthly = roll_up(
        _totals_by_period(fact, dim_business, dim_time, "mes"), "categoria", "mes"
    )
    month_cols = [
        F.expr(f"coalesce(max(if(mes = {m}, receita, NULL)), 0) AS mes_{m}")
        for m in range(1, 13)
    ]
    return (
        monthly.select("categoria", "mes", revenue("receita"))
        .groupBy("categoria")
        .agg(*month_cols)
    )


def revenue_rating_profile(fact: DataFrame, dim_business: DataFrame) -> DataFrame:
    """Flag whether each business is strictly above the median revenue and the median rating."""
    metric_cols = ("receita_total", "avaliacao_media")
    businesses = materialize(
        business_ranking(fact, dim_business).select(
            "business_key", "nome", *metric_cols
        ),
        "ranking",
    )
    unpivoted = businesses.select(
        F.posexplode(F.array(*metric_cols)).alias("posicao", "valor")
    )
    medians = dict(exact_medians(unpivoted, size_bound=businesses.count()).collect())
    return businesses.select(
        "*",
        F.lit(medians.get(0)).cast("double").alias("mediana_receita"),
        F.lit(medians.get(1)).cast("double").alias("mediana_avaliacao"),
    ).selectExpr(
        "*",
        "receita_total > mediana_receita AS receita_alta",
        "avaliacao_media > mediana_avaliacao AS avaliacao_alta",
    )


def revenue_pareto(fact: DataFrame, dim_business: DataFrame) -> DataFrame:
    """Compute cumulative revenue over businesses with positive revenue, in descending order.

    `top_80` flags the smallest set of top businesses that accounts for at least 80% of revenue.
    """
    positive_revenue = (
        business_totals(fact, dim_business)
        .select(
            "business_key",
            revenue(),
            F.expr("round(soma_valor, 2) AS exact"),
            "excesso_valor",
        )
        .filter("receita_total > 0")
    )
    sort_cols = [F.desc("receita_total"), "business_key"]
    ranked = add_row_numbers(positive_revenue, sort_cols, "posicao")
    sums = ranked.selectExpr(
        "coalesce(sum(exact), 0)", "coalesce(sum(excesso_valor), 0)"
    )
    exact_total, excess_total = sums.first()
    cumulative = add_running_total(ranked, ["posicao"], "exact", "exact_so_far")
    running_total = F.expr("double(exact_so_far)")
    total = float(exact_total) + excess_total
    is_top_80 = F.expr("exact_so_far - exact") < F.lit(exact_total * PARETO_SHARE)
    if excess_total:
        cumulative = add_running_total(
            cumulative, ["posicao"], "excesso_valor", "excess_so_far"
        )
        running_total += F.col("excess_so_far")
        is_top_80 = running_total - F.col("receita_total") < total * float(PARETO_SHARE)
    return cumulative.select(
        "business_key",
        "posicao",
        "receita_total",
        running_total.alias("receita_acumulada"),
        (running_total / total).alias("participacao_acumulada"),
        is_top_80.alias("top_80"),
    )


def weekday_vs_weekend(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Compute sales count, revenue and average ticket for weekdays (0) and weekends (1)."""
    return roll_up(daily_totals(fact, dim_time), "fim_semana").select(
        "fim_semana", "qtd_vendas", revenue(), average_ticket()
    )


def channel_evolution(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Compute each channel's monthly revenue and its share of the monthly total.

    The monthly totals are safe to broadcast because there is only one row per calendar month.
    """
    channel_totals = roll_up(
        daily_totals(fact, dim_time, "canal"), "ano", "mes", "canal"
    )
    # The filter keeps this subplan identical on both sides of the join, so Spark computes it once.
    channel_totals = channel_totals.filter("qtd_vendas > 0")
    total_revenue = F.expr(
        "double(sum(round(soma_valor, 2))) + sum(excesso_valor) AS whole"
    )
    monthly = channel_totals.groupBy("ano", "mes").agg(total_revenue)
    return (
        channel_totals.join(F.broadcast(monthly), ["ano", "mes"])
        .select("ano", "mes", "canal", "qtd_vendas", revenue("receita"), "whole")
        .withColumn("participacao", F.try_divide("receita", "whole"))
        .drop("whole")
    )


def month_over_month(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Compute the month-over-month percent change in revenue; null after a month without sales.

    Each month is exploded into two rows: its own revenue and the next month's lagged revenue.
    """
    monthly = roll_up(daily_totals(fact, dim_time), "ano", "mes")
    return (
        monthly.select("ano", "mes", revenue(), F.explode(F.lit([0, 1])).alias("ahead"))
        .groupBy(F.expr("ano * 12 + mes - 1 + ahead AS month"))
        .agg(
            F.expr("min(ahead) = 0 AS has_sales"),
            F.expr("max(if(ahead = 0, receita_total, NULL)) AS receita"),
            F.expr("max(if(ahead = 1, receita_total, NULL)) AS receita_anterior"),
        )
        .filter("has_sales")
        .selectExpr(
            "int(month div 12) AS ano",
            "month % 12 + 1 AS mes",
            "receita",
            "receita_anterior",
            "try_divide(100 * (receita - receita_anterior), receita_anterior) AS variacao_pct",
        )
    )


def localized_ranking(fact: DataFrame, dim_business: DataFrame) -> DataFrame:
    """Return the business ranking with its metrics formatted as pt-BR strings."""
    return business_ranking(fact, dim_business).select(
        "business_key",
        "nome",
        format_currency("receita_total").alias("receita_texto"),
        format_currency("ticket_medio").alias("ticket_texto"),
        format_integer("qtd_vendas").alias("vendas_texto"),
        format_short_currency("receita_total").alias("receita_curta"),
    )


def sales_summary(sales: DataFrame, business_col: str = "business_key") -> DataFrame:
    """Return a single row with the sales count, total revenue and distinct business count."""
    totals = sales_totals(sales, business_col)
    return totals.agg(
        *sum_total_columns(totals), F.count(business_col).alias("negocios")
    ).select(F.expr("coalesce(qtd_vendas, 0) AS total_vendas"), revenue(), "negocios")


def _totals_by_selection(
    fact: DataFrame,
    dim_business: DataFrame,
    dim_time: DataFrame,
    filters: Mapping[str, SalesFilter],
    *keys: str,
) -> DataFrame:
    """Return each `_totals_by_period` row once per matching filter, named in `selecao`.

    Each date gets a flag for every filter's date range. Sales are aggregated by business, `keys`
    and those flags first, so only the aggregated rows are exploded per filter.
    """
    period_flags = {
        f"_period_{i}": spec.on_date() for i, spec in enumerate(filters.values())
    }
    matching_filters = [
        F.when(F.col(flag_col) & spec.on_business(), name)
        for flag_col, (name, spec) in zip(period_flags, filters.items())
    ]
    dates = dim_time.withColumns(period_flags).filter(" OR ".join(period_flags))
    if all(spec.start or spec.end for spec in filters.values()):
        # The fact table is roughly clustered by date, so a key range filter enables data skipping.
        min_key, max_key = dates.selectExpr("min(date_key)", "max(date_key)").first()
        fact = fact.filter(F.col("date_key").between(F.lit(min_key), F.lit(max_key)))
    totals = _totals_by_period(fact, dim_business, dates, *keys, *period_flags)
    return totals.withColumn("selecao", F.explode(F.array(*matching_filters))).filter(
        "selecao IS NOT NULL"
    )


def _totals_by_period(
    fact: DataFrame, dim_business: DataFrame, dim_time: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate dated sales by business and calendar or fact `keys`, adding business attributes."""
    calendar = dim_time.select(
        "date_key", *(name for name in keys if name in dim_time.columns)
    )
    dated_sales = skew_safe_join(fact, calendar, "date_key", spread_by="sale_key")
    businesses = dim_business.withColumn("known", F.lit(True))
    return sales_totals(dated_sales, "business_key", *keys).join(
        businesses, "business_key", "left"
    )

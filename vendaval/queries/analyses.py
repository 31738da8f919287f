"""The dashboard's analyses, estimates and models over the stored warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vendaval.models import forecast, ratings, seasonality, segments
from vendaval.operators import analyses, sketches, star
from vendaval.operators.analyses import SalesFilter
from vendaval.sources.dataset import read_star, read_warehouse_tables

_DATE_TABLES = ("fact_sales", "dim_time")
_BUSINESS_TABLES = ("fact_sales", "dim_business")
_BUSINESS_AND_DATE_TABLES = ("fact_sales", "dim_business", "dim_time")

# Saved filters for the overview page.
_PERIOD = {"start": date(2023, 3, 15), "end": date(2024, 2, 29)}
_CATEGORIES = ("MERCEARIA", "LANCHONETE")
SAVED_SELECTIONS = {
    "periodo": SalesFilter(**_PERIOD),
    "categorias": SalesFilter(_CATEGORIES),
    "completa": SalesFilter(
        _CATEGORIES, ("Vila Zarumirá", "Porto Quelemirá"), **_PERIOD
    ),
}


def sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into a wide table with one row per dated sale."""
    return star.sales_wide(read_star(spark, data_dir))


def filtered_overview(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, SalesFilter] = SAVED_SELECTIONS,
) -> DataFrame:
    """Return monthly KPIs for each selection of categories, cities and period."""
    return analyses.filtered_overview(
        *read_warehouse_tables(spark, data_dir, *_BUSINESS_AND_DATE_TABLES), selections
    )


def filtered_overview_marts(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, SalesFilter] = SAVED_SELECTIONS,
) -> DataFrame:
    """Return the top ten businesses and the city, seasonality and channel marts per selection."""
    return analyses.filtered_marts(
        *read_warehouse_tables(spark, data_dir, *_BUSINESS_AND_DATE_TABLES), selections
    )


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a KPI cube over category, city and year."""
    return analyses.build_kpi_cube(
        *read_warehouse_tables(spark, data_dir, *_BUSINESS_AND_DATE_TABLES)
    )


def top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten businesses with the highest revenue."""
    return analyses.top_businesses(
        *read_warehouse_tables(spark, data_dir, *_BUSINESS_TABLES)
    )


def category_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each category's revenue by month of the year for the heat map."""
    return analyses.category_month_matrix(
        *read_warehouse_tables(spark, data_dir, *_BUSINESS_AND_DATE_TABLES)
    )


def revenue_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each business is above the median in revenue and in rating."""
    return analyses.revenue_rating_profile(
        *read_warehouse_tables(spark, data_dir, *_BUSINESS_TABLES)
    )


def revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative revenue share by business, flagging those that make up the first 80%."""
    return analyses.revenue_pareto(
        *read_warehouse_tables(spark, data_dir, *_BUSINESS_TABLES)
    )


def weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count, revenue and average ticket for weekdays and weekends."""
    return analyses.weekday_vs_weekend(
        *read_warehouse_tables(spark, data_dir, *_DATE_TABLES)
    )


def channel_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per channel and its share of the monthly total."""
    return analyses.channel_evolution(
        *read_warehouse_tables(spark, data_dir, *_DATE_TABLES)
    )


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percent change in revenue from the previous calendar month."""
    return analyses.month_over_month(
        *read_warehouse_tables(spark, data_dir, *_DATE_TABLES)
    )


def localized_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business ranking with Brazilian number and currency formatting."""
    return analyses.localized_ranking(
        *read_warehouse_tables(spark, data_dir, *_BUSINESS_TABLES)
    )


def approx_active_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active businesses per month, per year and overall."""
    return sketches.active_businesses(
        *read_warehouse_tables(spark, data_dir, *_DATE_TABLES)
    )


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the sale amount per category."""
    return sketches.ticket_quantiles(
        *read_warehouse_tables(spark, data_dir, *_BUSINESS_TABLES)
    )


def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected daily sales based on year, month and weekday, and each day's deviation."""
    return seasonality.seasonal_baseline(
        *read_warehouse_tables(spark, data_dir, *_DATE_TABLES)
    )


def segment_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group businesses into four segments by sales volume, ticket and rating."""
    return segments.segment_businesses(
        *read_warehouse_tables(spark, data_dir, *_BUSINESS_TABLES)
    )


def forecast_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual sales counts per category for the last 90 dates."""
    tables = read_warehouse_tables(
        spark, data_dir, *_BUSINESS_TABLES, "dim_category", "dim_time"
    )
    return forecast.forecast_daily_sales(*tables)


def predict_sale_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for sales without a valid one, and for sales on the last 90 dates."""
    return ratings.predict_ratings(
        *read_warehouse_tables(spark, data_dir, *_BUSINESS_TABLES)
    )

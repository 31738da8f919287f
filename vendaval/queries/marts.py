"""The standard marts over the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval.operators import marts
from vendaval.plans.load import refresh_fact
from vendaval.plans.transform import METRICS_TABLE
from vendaval.plans.warehouse import Warehouse
from vendaval.queries.sandbox import clone_workspace
from vendaval.runtime import scratch
from vendaval.runtime.session import create_isolated_session
from vendaval.sources.dataset import read_feeds, read_warehouse_tables
from vendaval.sources.table_folder import TableFolder


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall sales, revenue, average ticket, active businesses, rating and date range."""
    return marts.kpis(*read_warehouse_tables(spark, data_dir, "fact_sales", "dim_time"))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, sales count and average ticket per calendar month."""
    return marts.monthly_revenue(
        *read_warehouse_tables(spark, data_dir, "fact_sales", "dim_time")
    )


def business_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count, revenue, average ticket and rating per business."""
    return marts.business_ranking(
        *read_warehouse_tables(spark, data_dir, "fact_sales", "dim_business")
    )


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count, revenue and average ticket per category, highest revenue first."""
    tables = read_warehouse_tables(
        spark, data_dir, "fact_sales", "dim_business", "dim_category"
    )
    return marts.sales_by_category(*tables)


def sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count and revenue per city, highest revenue first."""
    return marts.sales_by_city(
        *read_warehouse_tables(spark, data_dir, "fact_sales", "dim_business")
    )


def sales_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count and revenue per payment method, highest revenue first."""
    return marts.sales_by_payment(*read_warehouse_tables(spark, data_dir, "fact_sales"))


def sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count and revenue per channel, highest revenue first."""
    return marts.sales_by_channel(*read_warehouse_tables(spark, data_dir, "fact_sales"))


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count and revenue per day of the week."""
    return marts.weekday_seasonality(
        *read_warehouse_tables(spark, data_dir, "fact_sales", "dim_time")
    )


def month_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count and revenue per month of the year."""
    return marts.month_seasonality(
        *read_warehouse_tables(spark, data_dir, "fact_sales", "dim_time")
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per rating, rounded to the nearest integer."""
    return marts.rating_distribution(
        *read_warehouse_tables(spark, data_dir, "fact_sales")
    )


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent run log entries."""
    return marts.latest_runs(*read_warehouse_tables(spark, data_dir, "executions"))


def business_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the dashboard's unrounded metrics per business; return them by descending revenue."""
    metrics = marts.business_metrics(
        *read_warehouse_tables(spark, data_dir, "fact_sales", "dim_business")
    )
    processed_folder = TableFolder(spark, scratch.new_folder(spark, "processed"))
    processed_folder.save({METRICS_TABLE: metrics})
    return processed_folder.read(METRICS_TABLE).orderBy(
        F.desc("receita_total"), "business_key"
    )


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 14 views twice, then query each by name for its row and sales counts."""
    warehouse = clone_workspace(spark, data_dir).warehouse
    for _ in range(2):
        warehouse.publish_views()
    return _summarize_views(warehouse).drop("receita")


def query_marts_from_other_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each view from a reader session before and after another session loads sales."""
    writer = clone_workspace(create_isolated_session(spark), data_dir).warehouse
    writer.publish_views()
    reader = Warehouse(spark, writer.root)
    before_df = _summarize_views(reader).selectExpr("'antes' AS fase", "*")
    refresh_fact(writer, read_feeds(writer.spark, data_dir))
    return before_df.unionByName(
        _summarize_views(reader).selectExpr("'depois' AS fase", "*")
    )


def _summarize_views(warehouse: Warehouse) -> DataFrame:
    """Return each view's row count and the totals of its sales and revenue columns, if any."""

    def build_summary_sql(view: str) -> str:
        columns = warehouse.spark.table(view).columns
        sales = next(
            (n for n in columns if n in ("qtd_vendas", "total_vendas")), "bigint(NULL)"
        )
        amount = next(
            (n for n in columns if n in ("receita", "receita_total")), "double(NULL)"
        )
        decimal_sum = f"sum(try_cast({amount} AS decimal(28, 2)))"
        revenue = f"if(max(abs({amount})) < 1e25, double({decimal_sum}), sum({amount}))"
        aggregates = f"count(*) AS linhas, sum({sales}) AS vendas, {revenue} AS receita"
        return f"SELECT '{view}' AS visao, {aggregates} FROM {view}"

    warehouse.open()
    return warehouse.spark.sql(
        " UNION ALL ".join(map(build_summary_sql, warehouse.views()))
    )

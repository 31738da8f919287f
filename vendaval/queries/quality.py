"""Data quality checks for the feeds, other source tables and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendaval.operators import audit, quality
from vendaval.operators.cleaning import clean_businesses
from vendaval.operators.joins import skew_safe_join, union_all
from vendaval.plans import quality as jobs
from vendaval.plans.repair import get_quarantine_table, repair
from vendaval.queries.sandbox import clone_workspace
from vendaval.runtime import scratch
from vendaval.sources import reports
from vendaval.sources.dataset import (
    read_feeds,
    read_star,
    read_warehouse_tables,
    read_table,
    read_warehouse,
)

# Quality rules for order lines. The `l_frete` rule is skipped for sources without that column.
ORDER_LINE_RULES = (
    {"rule": "unicidade", "column": "l_orderkey"},
    {"rule": "nao_negativo", "column": "l_extendedprice"},
    {"rule": "faixa", "column": "l_discount", "low": 0, "high": 0.08},
    {"rule": "faixa", "column": "l_quantity", "low": 1, "high": 50},
    {
        "rule": "referencia",
        "column": "l_orderkey",
        "parent": "orders",
        "parent_column": "o_orderkey",
    },
    {"rule": "nao_negativo", "column": "l_frete"},
)


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 16 standard checks on the two raw feeds."""
    return quality.run_standard_suite(*read_feeds(spark, data_dir)).select(
        *quality.RESULT_COLUMNS
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report of the 16 checks before and after cleaning, and read it back."""
    results = reports.flatten_report(_stored_report(spark, data_dir))
    return results.select("lado", *quality.RESULT_COLUMNS, "aprovados", "reprovados")


def quality_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each check before and after cleaning, in report format, for the quality page."""
    return reports.compare_before_after(_stored_report(spark, data_dir))


def headline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the landing page metrics: sales, revenue, businesses and checks passed."""
    return jobs.headline_stats(read_feeds(spark, data_dir))


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null rate of each column of the uploaded sheet, in report format."""
    sheet = read_table(spark, data_dir, "uploaded_sheet").drop("row_no")
    results = quality.check_completeness(sheet)
    return results.select(
        "coluna", "check_name", "status", "valor", "limite", "detalhe"
    )


def check_configured_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `ORDER_LINE_RULES` to the typed tables `lineitem` and `orders`."""
    order_lines, orders = (
        read_table(spark, data_dir, name) for name in ("lineitem", "orders")
    )
    rules = quality.rules_from_config(ORDER_LINE_RULES, {"orders": orders})
    results = quality.run_rules(order_lines, rules)
    return results.select(
        "ordem", "regra", "coluna", "violacoes", "registros", "status"
    )


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan facts, invalid amounts and ratings, duplicates and businesses without sales."""
    return jobs.audit_warehouse(clone_workspace(spark, data_dir).warehouse)


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a repair and return retained facts with `data` and quarantined facts with `motivo`."""
    warehouse = clone_workspace(spark, data_dir).warehouse
    repair(warehouse)
    fact = warehouse["fact_sales"].read()
    dim_time = warehouse["dim_time"].read()
    dated_facts = skew_safe_join(
        fact,
        dim_time.select("date_key", "data"),
        "date_key",
        "left",
        spread_by="sale_key",
    )
    all_facts = union_all([dated_facts, get_quarantine_table(warehouse).read()])
    return all_facts.select(*fact.columns, "data", "motivo")


def check_star_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the star schema's unique and foreign keys, which Parquet does not enforce."""
    results = audit.star_constraints(read_star(spark, data_dir))
    return results.select(
        "tabela", "regra", "coluna", "violacoes", "registros", "status"
    )


def businesses_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the businesses in the warehouse that have no sales."""
    tables = read_warehouse_tables(spark, data_dir, "dim_business", "fact_sales")
    return audit.businesses_without_sales(*tables)


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored business attributes that differ from the current feed."""
    businesses = clean_businesses(read_table(spark, data_dir, "raw_businesses"))
    return audit.detect_dimension_drift(
        businesses, *read_warehouse_tables(spark, data_dir, "dim_business")
    )


def layer_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the bronze, silver and gold tables."""
    return audit.layer_lineage(spark, read_warehouse(spark, data_dir))


def table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the warehouse tables, including the run log."""
    return audit.count_table_rows(read_warehouse(spark, data_dir))


def _stored_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report_dir = scratch.new_folder(spark, "quality")
    jobs.report_quality(read_feeds(spark, data_dir), report_dir)
    return reports.read_latest_report(spark, report_dir)

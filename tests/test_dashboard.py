"""Tests for dashboard source fallback, sales filters and data mart sort order."""

import shutil
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tests import odd_data
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from vendaval.operators.analyses import SalesFilter, filter_sales, filtered_marts
from vendaval.operators.marts import business_metrics
from vendaval.operators.star import sales_wide
from vendaval.plans.dashboard import NoDashboardDataError, load_dashboard
from vendaval.plans.transform import METRICS_TABLE
from vendaval.queries import marts, marts_sql, quality_sql
from vendaval.runtime import files
from vendaval.sources.database import Database
from vendaval.sources.dataset import read_star, read_warehouse
from vendaval.sources.table_folder import TableFolder

# Fake JDBC URL that always fails to connect.
UNREACHABLE_DATABASE = Database("jdbc:unreachable://warehouse.invalid/vendas")


@pytest.fixture(scope="module")
def star(spark, odd_dir):
    return read_star(spark, odd_dir)


@pytest.fixture(scope="module")
def database(spark, odd_dir, tmp_path_factory):
    embedded_db = Database.embedded(
        spark, str(tmp_path_factory.mktemp("database") / "star")
    )
    embedded_db.write_tables(spark, read_warehouse(spark, odd_dir))
    return embedded_db


def test_sources_fall_back_in_order_and_return_same_sales(
    spark, star, database, tmp_path
):
    def load_and_get_origin(**databases) -> str:
        dashboard = load_dashboard(spark, str(tmp_path), **databases)
        assert_rows_equal(dashboard.sales(), collect_rows(sales_wide(star)))
        return dashboard.origin

    with pytest.raises(NoDashboardDataError, match="banco, parquet, csv"):
        load_and_get_origin(database=UNREACHABLE_DATABASE)
    for file_format in ("parquet", "csv"):
        TableFolder(spark, tmp_path, file_format).save(star._asdict())
    assert load_and_get_origin(database=database) == "banco"
    assert (
        load_and_get_origin(database=UNREACHABLE_DATABASE)
        == load_and_get_origin(default_database=database)
        == "parquet"
    )

    # Simulate a corrupt Parquet file.
    (part_file,) = TableFolder(spark, tmp_path).read("dim_time").inputFiles()
    files.HadoopFileSystem(spark, part_file).write_text(part_file, "not Parquet")
    assert load_and_get_origin(default_database=database) == "banco"
    assert load_and_get_origin() == "csv"


def test_sales_and_metrics_fall_back_to_csv_on_corrupt_parquet_pages(
    spark, star, tmp_path
):
    metrics_df = business_metrics(star.fact_sales, star.dim_business)
    for file_format in ("parquet", "csv"):
        table_folder = TableFolder(spark, tmp_path / "good", file_format)
        table_folder.save({**star._asdict(), METRICS_TABLE: metrics_df})
    ignore_checksums = shutil.ignore_patterns("*.crc")
    corrupt_dir = shutil.copytree(
        tmp_path / "good", tmp_path / "bad", ignore=ignore_checksums
    )
    # Simulate corrupt pages. count() still succeeds because it only reads the intact footers.
    for name in ("fact_sales", METRICS_TABLE):
        for part_file in (corrupt_dir / f"{name}.parquet").glob("part-*"):
            part_file.write_bytes(
                part_file.read_bytes()[:4] + b"\xff" * 30 + part_file.read_bytes()[34:]
            )
    assert TableFolder(spark, corrupt_dir).read("fact_sales").count() == len(
        odd_data.FACT_SALES
    )

    dashboard = load_dashboard(spark, str(corrupt_dir), quality_dir=str(tmp_path))
    assert dashboard.origin == dashboard.saved_metrics()[0] == "csv"
    assert collect_rows(dashboard.landing_figures()) == [(8, 5000.0, 5, None, None)]


def test_marts_are_filtered_by_date_range(star):
    filters = {"p": SalesFilter(start=date(2023, 3, 15), end=date(2023, 12, 31))}
    result_df = filtered_marts(
        star.fact_sales, star.dim_business, star.dim_time, filters, leaders=1
    )
    expected = [
        ("top10", 1, 3, "Nome Antigo", 1, 2499.0),
        ("cidade", "Vila Zarumirá", 1, 2499.0),
        ("cidade", "Vila Zarumirá", "SP", "SE", 1, -0.3),
        ("dia_semana", 2, 1, 2499.0),
        ("dia_semana", 6, 2, 0.0),
        ("mes", 3, 1, 2499.0),
        ("mes", 12, 2, 0.0),
        ("canal", "SITE", 2, 2499.3),
        ("canal", 1, -0.3),
    ]
    assert_rows_equal(
        [[v for v in row[1:] if v is not None] for row in collect_rows(result_df)],
        expected,
    )


def test_dashboard_loads_without_optional_tables(spark, star, tmp_path):
    TableFolder(spark, tmp_path).save(star._asdict())
    dashboard = load_dashboard(spark, str(tmp_path))
    counts = {row.tabela: row.registros for row in dashboard.lineage().collect()}
    assert (counts["stg_businesses"], counts["fact_sales"]) == (
        0,
        len(odd_data.FACT_SALES),
    )
    assert dashboard.metrics().count() == 6
    assert dashboard.latest_runs() is None


def test_database_source_provides_lineage_and_latest_runs(
    spark, odd_dir, database, tmp_path
):
    dashboard = load_dashboard(spark, str(tmp_path), database)
    assert_matches_sql(dashboard.lineage(), odd_dir, quality_sql.LAYER_LINEAGE)
    assert_matches_sql(dashboard.latest_runs(), odd_dir, marts_sql.LATEST_RUNS)


def test_jdbc_write_is_retried_when_rows_are_duplicated(spark, database, monkeypatch):
    df = spark.range(5)
    original_jdbc = DataFrameWriter.jdbc
    duplicate_writes = []

    def write_with_simulated_task_retry(writer, url, table, **options):
        original_jdbc(writer, url, table, **options)
        if not duplicate_writes:
            duplicate_writes.append(
                original_jdbc(df.write.mode("append"), url, table, **options)
            )

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_simulated_task_retry)
    database.write_table("numbers", df)
    assert_rows_equal(database.read_table(spark, "numbers", df.schema), zip(range(5)))


def test_database_round_trip_preserves_values(spark, star, database):
    for stored_df, original_df in zip(database.read_star(spark), star):
        assert_rows_equal(stored_df, collect_rows(original_df))


@pytest.mark.parametrize(
    ("selection", "sale_keys"),
    [
        (SalesFilter(), [0, 10, 20, 30, 40, 50, 60, 80]),
        (SalesFilter(start=date(2023, 3, 15), end=date(2023, 12, 31)), [10, 20, 60]),
        (SalesFilter(cities=[""]), [40]),
        (SalesFilter(categories=[]), []),
    ],
)
def test_filter_sales_returns_matching_rows(star, selection, sale_keys):
    assert_rows_equal(
        filter_sales(sales_wide(star), selection).select("sale_key"), zip(sale_keys)
    )


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (marts.monthly_revenue, lambda row: (row.ano, row.mes)),
        (marts.weekday_seasonality, lambda row: row.dia_semana),
        (marts.month_seasonality, lambda row: row.mes),
        (marts.rating_distribution, lambda row: row.avaliacao),
        (marts.latest_runs, lambda row: -row.execution_id),
        (marts.sales_by_category, lambda row: -row.receita_total),
        (marts.sales_by_city, lambda row: -row.receita_total),
        (marts.sales_by_payment, lambda row: -row.receita_total),
        (marts.sales_by_channel, lambda row: -row.receita_total),
        (marts.business_metrics, lambda row: -row.receita_total),
    ],
)
def test_marts_have_expected_sort_order(spark, small_dir, query, order):
    rows = query(spark, small_dir).collect()
    assert len(rows) > 1 and rows == sorted(rows, key=order)

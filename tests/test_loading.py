"""Test that rerun, interrupted and rejected loads leave the warehouse consistent."""

import shutil

import pytest
from pyspark.sql import functions as F

from tests import odd_data
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from vendaval.operators.analyses import revenue_pareto
from vendaval.operators.cleaning import get_accepted_sales
from vendaval.plans import load, merge
from vendaval.plans.etl import RUN_STAGE, Workspace, resume_etl, run_etl
from vendaval.plans.extract import Inputs
from vendaval.plans.incremental import MonthlyRevenue, upsert_fact
from vendaval.plans.quality import audit_warehouse, report_quality
from vendaval.plans.repair import get_quarantine_table, repair
from vendaval.plans.run_log import RunLog
from vendaval.plans.transform import transform
from vendaval.plans.views import MART_VIEWS
from vendaval.plans.warehouse import Warehouse
from vendaval.queries import marts, modelling_sql, quality
from vendaval.queries.sandbox import clone_workspace
from vendaval.runtime.session import create_local_dataframe
from vendaval.sources.dataset import read_feeds, read_warehouse_tables
from vendaval.sources.stored_table import StoredTable


@pytest.fixture
def raw(spark, odd_dir):
    return read_feeds(spark, odd_dir)


@pytest.fixture
def workspace(spark, odd_dir):
    return clone_workspace(spark, odd_dir)


@pytest.fixture
def warehouse(workspace):
    return workspace.warehouse


def read_execution_log(warehouse, after: int = 0) -> list[tuple]:
    entries = warehouse["executions"].read().filter(F.col("execution_id") > after)
    return collect_rows(
        entries.orderBy("execution_id").select("etapa", "status", "registros")
    )


def test_reordered_feed_preserves_sale_to_business_mapping(spark, raw, tmp_path):
    def collect_business_keys() -> list[tuple]:
        star = Workspace(spark, tmp_path).warehouse.star()
        joined = star.fact_sales.join(star.dim_business, "business_key")
        return collect_rows(
            joined.select("transaction_id", "business_id", "business_key")
        )

    run_etl(Workspace(spark, tmp_path), Inputs(tables=raw))
    initial_keys = collect_business_keys()
    reordered_feeds = raw._replace(
        businesses=raw.businesses.withColumn("seq", -F.col("seq"))
    )
    assert (
        run_etl(Workspace(spark, tmp_path), Inputs(tables=reordered_feeds))
        == len(initial_keys)
        == 6
    )
    assert_rows_equal(collect_business_keys(), initial_keys)

    workspace = Workspace(spark, tmp_path)
    active_files = [
        path for df in workspace.warehouse.star() for path in df.inputFiles()
    ]
    superseded_dirs = [folder.rsplit("/", 1)[1] for folder in workspace.superseded()]
    assert superseded_dirs and not any(
        name in path for name in superseded_dirs for path in active_files
    )


def test_reset_clears_tables_and_execution_log(workspace, raw):
    run_etl(workspace, Inputs(tables=raw), reset=True)
    assert workspace.warehouse["dim_business"].read().count() == 6
    assert read_execution_log(workspace.warehouse) == [(RUN_STAGE, "OK", 6)]


def test_interrupted_run_logs_success_only_after_resume(spark, workspace, raw):
    with pytest.raises(RuntimeError, match="run it again"):
        resume_etl(workspace)
    with pytest.raises(load.LoadStoppedError):
        run_etl(workspace, Inputs(tables=raw), should_stop=lambda: True)
    assert_rows_equal(workspace.warehouse["fact_sales"].read(), odd_data.FACT_SALES)
    for _ in range(2):
        assert resume_etl(Workspace(spark, workspace.root)) == 6
    assert read_execution_log(workspace.warehouse, after=7) == [
        (RUN_STAGE, "ERRO", 0),
        (RUN_STAGE, "OK", 6),
    ]


def test_load_rejects_tables_from_different_runs(workspace, raw):
    transform(raw, workspace.processed, batch_id="first")
    workspace.processed.save(
        {"dim_business": workspace.processed.read("dim_business")}, "second"
    )
    with pytest.raises(RuntimeError, match="several runs"):
        load.load(workspace.warehouse, raw, workspace.processed)
    expected_log = [
        ("schema", "OK", 0),
        ("staging", "OK", 0),
        ("carga_silver_gold", "ERRO", 0),
    ]
    assert read_execution_log(workspace.warehouse, after=7) == expected_log


def test_merge_categories_is_idempotent(spark, warehouse):
    source_df = create_local_dataframe(
        spark, [("MERCEARIA", "x"), ("", "y")], "categoria string, setor string"
    )
    table = warehouse["dim_category"]
    assert merge.merge_categories(table, source_df) == (2, 1)
    assert merge.merge_categories(table, source_df) == (2, 0)
    assert_rows_equal(table.read(), [*odd_data.DIM_CATEGORY, (10, "", "y")])


def test_empty_batch_leaves_fact_table_unchanged(warehouse, raw, caplog):
    assert (
        load.refresh_fact(
            warehouse, raw._replace(transactions=raw.transactions.limit(0))
        )
        == 0
    )
    assert_rows_equal(warehouse["fact_sales"].read(), odd_data.FACT_SALES)
    assert "keeps its rows" in caplog.text


@pytest.mark.parametrize(
    ("column", "damage", "complaint"),
    [
        ("transaction_id", "'T'", "2 repeated"),
        ("date_key", "nullif(id, 1)", "1 rows with a null"),
    ],
)
def test_replace_fact_rejects_duplicate_or_null_keys(
    spark, warehouse, column, damage, complaint
):
    key_exprs = dict.fromkeys(
        ["sale_key", "transaction_id", "business_key", "date_key"], "id"
    )
    fact = spark.range(3).selectExpr(
        *(f"{v} AS {k}" for k, v in {**key_exprs, column: damage}.items())
    )
    with pytest.raises(load.InvalidFactError, match=complaint):
        load.replace_fact(warehouse["fact_sales"], fact)
    assert_rows_equal(warehouse["fact_sales"].read(), odd_data.FACT_SALES)


def test_empty_feed_truncates_its_staging_table(warehouse, raw):
    load.load_staging(warehouse, raw._replace(businesses=raw.businesses.limit(0)))
    assert warehouse["stg_businesses"].read().isEmpty()
    assert warehouse["stg_transactions"].read().count() == len(
        odd_data.RAW_TRANSACTIONS
    )


def test_repeated_upsert_preserves_surrogate_keys(warehouse, raw):
    first = upsert_fact(warehouse, raw, "first")
    second = upsert_fact(warehouse, raw, "second")
    assert_rows_equal(
        second.drop("batch_id", "acao"), collect_rows(first.drop("batch_id", "acao"))
    )
    expected_counts = [("mantida", "20250102_0", 6), ("atualizada", "second", 7)]
    assert_rows_equal(second.groupBy("acao", "batch_id").count(), expected_counts)


def test_upsert_rewrites_only_affected_month_partitions(spark, warehouse, raw):
    load.refresh_fact(warehouse, raw, "same")
    before = warehouse["fact_sales"].read()
    sale = before.orderBy("sale_key").first()
    source_rows = raw.transactions.filter(
        F.col("transaction_id") == sale.transaction_id
    )
    update_batch = raw._replace(
        transactions=source_rows.withColumn("data_venda", F.lit("2031-01-01"))
    )
    after = upsert_fact(warehouse, update_batch, "same")
    assert_rows_equal(
        after.groupBy("acao").count(), [("mantida", 5), ("atualizada", 1)]
    )
    assert (
        after.filter("acao = 'atualizada' AND date_key = 20310101").first()[0]
        == sale.sale_key
    )
    unchanged_files = {
        path for path in before.inputFiles() if f"={sale.date_key // 100}/" not in path
    }
    assert unchanged_files and unchanged_files == set(before.inputFiles()) & set(
        after.inputFiles()
    )

    empty_batch = raw._replace(transactions=raw.transactions.limit(0))
    after_empty_batch = upsert_fact(warehouse, empty_batch, "same")
    assert_rows_equal(after_empty_batch.groupBy("acao").count(), [("mantida", 6)])


def test_very_large_amount_is_queryable_in_standalone_warehouse(spark, raw, tmp_path):
    schema = "seq long, transaction_id string, business_id string, data_venda string, valor string"
    outlier_df = create_local_dataframe(
        spark, [(999, "HUGE", "B1", "2040-01-01", "1e30")], schema
    )
    sales = raw.transactions.unionByName(outlier_df, allowMissingColumns=True)
    run_etl(
        Workspace(spark, tmp_path / "work"),
        Inputs(tables=raw._replace(transactions=sales)),
    )
    warehouse_copy = Warehouse(
        spark, shutil.copytree(tmp_path / "work" / "warehouse", tmp_path / "alone")
    )
    metrics = warehouse_copy.sql(
        "SELECT receita, ticket_medio FROM vw_receita_mensal WHERE ano = 2040"
    )
    assert collect_rows(metrics) == [(1e30, 1e30)]
    assert spark.table("stg_transactions").count() == len(odd_data.RAW_TRANSACTIONS) + 1
    star = warehouse_copy.star()
    shares = (
        revenue_pareto(star.fact_sales, star.dim_business).orderBy("posicao").collect()
    )
    assert [row.top_80 for row in shares] == [True] + [False] * (len(shares) - 1)
    assert len(shares) > 1 and shares[-1].participacao_acumulada == 1


def test_repair_is_idempotent_and_passes_audit(warehouse, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse["fact_sales"], "publish", lambda _: 1 / 0)
        repair(warehouse)
    assert repair(warehouse) == {"duplicado": 1, "valor_invalido": 4, "orfao": 1}
    repaired = collect_rows(warehouse["fact_sales"].read())
    assert (
        repair(warehouse) == {} and get_quarantine_table(warehouse).read().count() == 6
    )
    assert_rows_equal(warehouse["fact_sales"].read(), repaired)
    violations = dict(audit_warehouse(warehouse).filter("quantidade > 0").collect())
    assert list(violations) == ["dimensao_sem_fato"]


def test_quality_report_validates_persisted_tables(workspace, raw):
    def get_failed_checks() -> set[int]:
        report = report_quality(raw, workspace.quality_dir, workspace.processed)
        return {
            check["ordem"] for check in report["depois"] if check["status"] == "FAIL"
        }

    with pytest.raises(FileNotFoundError, match="clean_businesses"):
        get_failed_checks()
    transform(raw, workspace.processed)
    baseline_failures = get_failed_checks()
    sales = workspace.processed.read("clean_transactions")
    workspace.processed.save({"clean_transactions": sales.union(sales)})
    assert get_failed_checks() - baseline_failures == {13}


def test_monthly_revenue_update_is_idempotent_after_failure(
    spark, odd_dir, raw, tmp_path, monkeypatch
):
    fact, dim_time = read_warehouse_tables(spark, odd_dir, "fact_sales", "dim_time")
    mart = MonthlyRevenue(spark, str(tmp_path))
    mart.rebuild(fact, dim_time)
    initial_folders = set(mart.totals.current().folders)
    monkeypatch.setattr(mart.totals, "replace_partitions", lambda draft, batch: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        mart.add(get_accepted_sales(raw), fact)

    restarted_mart = MonthlyRevenue(spark, str(tmp_path))
    for _ in range(2):
        restarted_mart.add(get_accepted_sales(raw), fact)
        assert_matches_sql(
            restarted_mart.read(), odd_dir, modelling_sql.MONTHLY_REVENUE_WITH_NEW_SALES
        )
    unchanged_count = restarted_mart.read().filter("NOT alterado").count()
    assert (
        len(initial_folders & set(restarted_mart.totals.current().folders))
        == unchanged_count
        == 2
    )


def test_views_reflect_latest_table_version(spark, warehouse):
    def get_sales_count() -> int:
        return spark.sql("SELECT total_vendas FROM vw_kpis_gerais").first()[0]

    warehouse.publish_views()
    assert get_sales_count() == len(odd_data.FACT_SALES)
    reopened_table = Warehouse(spark, warehouse.root)["fact_sales"]
    reopened_table.replace(reopened_table.read().filter("business_key = 3"))
    assert get_sales_count() == 3
    warehouse.create(reset=True)
    assert get_sales_count() == 0


def test_views_match_mart_queries(spark, odd_dir, warehouse):
    warehouse.publish_views()
    mart_queries = [
        *(
            marts.kpis,
            marts.monthly_revenue,
            marts.business_ranking,
            marts.sales_by_category,
        ),
        *(marts.sales_by_city, marts.sales_by_payment, marts.sales_by_channel),
        *(
            marts.weekday_seasonality,
            marts.month_seasonality,
            marts.rating_distribution,
        ),
        *(quality.layer_lineage, marts.latest_runs),
    ]
    for name, query in zip(MART_VIEWS, mart_queries, strict=True):
        view = spark.table(name)
        expected = query(spark, odd_dir)
        assert view.dtypes == expected.dtypes
        assert_rows_equal(view, collect_rows(expected))


def test_stages_are_logged_with_status_and_details(warehouse):
    warehouse.log.record("staging", "OK", 5, 12.348, "é" * 600)
    with pytest.raises(KeyError), warehouse.log.stage("marts"):
        raise KeyError("view")
    first, second = warehouse["executions"].read().orderBy("execution_id").tail(2)
    assert (first.execution_id, first.duracao_seg, first.detalhes) == (
        8,
        12.35,
        "é" * 500,
    )
    assert (second.execution_id, second.status, second.detalhes) == (
        9,
        "ERRO",
        "KeyError: 'view'",
    )


def test_run_log_failure_warns_without_raising(spark, tmp_path, caplog):
    RunLog(StoredTable(spark, tmp_path)).record("staging", "OK")
    assert "Could not log stage staging" in caplog.text

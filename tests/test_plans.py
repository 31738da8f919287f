"""Test the physical plan properties that determine whether jobs scale to large tables."""

import re
from datetime import date

import pytest

from tests.compare import assert_matches_sql
from vendaval.operators.analyses import SalesFilter
from vendaval.operators.cleaning import get_accepted_sales, clean_businesses
from vendaval.operators.rejections import rejected_sales
from vendaval.queries import (
    analyses,
    cleaning,
    extraction,
    marts,
    modelling,
    profiling,
    quality,
)
from vendaval.queries.analyses_sql import FILTERED_OVERVIEW
from vendaval.sources.dataset import read_feeds

# HotSpot does not JIT-compile methods whose bytecode exceeds this size in bytes.
JIT_LIMIT = 8000

LAZY_QUERIES = [
    marts.kpis,
    marts.sales_by_category,
    analyses.sales_wide,
    analyses.filtered_overview,
    analyses.dashboard_filter_totals,
    analyses.category_month_matrix,
    analyses.month_over_month,
    cleaning.quality_by_business,
    cleaning.validate_tax_ids,
    extraction.extract_csv_feeds,
    extraction.extract_api_feeds,
    modelling.build_dim_time,
    profiling.profile_correlations,
    profiling.profile_time_series,
    quality.quality_suite,
]


def explain(df, mode: str = "simple") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def get_max_method_size(df) -> int:
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))))


@pytest.fixture
def whole_plans(settings):
    with settings({"spark.sql.adaptive.enabled": False}):
        yield


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plans_fit_jit_limit_and_avoid_python_udfs_and_cross_joins(
    spark, small_dir, whole_plans, query
):
    result = query(spark, small_dir)
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", explain(result))
    assert "from_json(ArrayType" not in explain(
        result
    ), "a lookup table is parsed for every row"
    assert get_max_method_size(result) < JIT_LIMIT


def test_feed_cleaning_codegen_fits_jit_limit(spark, small_dir, whole_plans):
    raw = read_feeds(spark, small_dir)
    for df in (
        get_accepted_sales(raw),
        clean_businesses(raw.businesses),
        rejected_sales(raw),
    ):
        assert get_max_method_size(df) < JIT_LIMIT


def test_sales_are_deduplicated_before_shuffle_and_parsed_once(spark, small_dir):
    plan = explain(get_accepted_sales(read_feeds(spark, small_dir)))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
    assert plan.count("as timestamp_ntz") == 1


def test_marts_prune_unused_columns(spark, small_dir):
    plan = explain(marts.monthly_revenue(spark, small_dir), "formatted")
    assert "ReadSchema: struct<date_key:bigint,valor:double>" in plan


@pytest.mark.parametrize(
    "query", [analyses.channel_evolution, profiling.profile_time_series]
)
def test_reused_aggregates_scan_source_table_once(spark, small_dir, whole_plans, query):
    plan = explain(query(spark, small_dir), "formatted")
    assert len(re.findall(r"(wh_fact_sales|uploaded_sheet)\.parquet", plan)) == 1


def test_date_filter_is_pushed_down_to_fact_scan(spark, small_dir):
    period_filters = {"periodo": analyses.SAVED_SELECTIONS["periodo"]}
    overview = analyses.filtered_overview(spark, small_dir, period_filters)
    assert "GreaterThanOrEqual(date_key,20230315)" in explain(overview, "formatted")
    assert_matches_sql(
        overview, small_dir, f"FROM ({FILTERED_OVERVIEW}) WHERE selecao = 'periodo'"
    )
    future_filters = {"futuro": SalesFilter(start=date(2999, 1, 1))}
    assert analyses.filtered_overview(spark, small_dir, future_filters).isEmpty()


def test_csv_files_are_parsed_without_shuffle(spark, small_dir):
    assert "Exchange" not in explain(extraction.extract_csv_feeds(spark, small_dir))


def test_dimensions_above_threshold_are_not_broadcast(spark, small_dir, no_broadcast):
    plan = explain(analyses.sales_wide(spark, small_dir))
    broadcast_nodes = re.findall(r"BroadcastExchange.*\n[\s:+-]*(\w+)", plan)
    assert set(broadcast_nodes) == {"LocalTableScan"} and "_salt" in plan

"""Tests for data quality rules, result messages and report persistence."""

import json
from datetime import datetime, timezone

import pytest

from tests.compare import assert_rows_equal
from vendaval.operators import quality
from vendaval.runtime.session import create_local_dataframe
from vendaval.sources import reports
from vendaval.sources.dataset import read_feeds


def test_completeness_threshold_is_inclusive(spark):
    df = spark.range(40).selectExpr(
        "if(id < 2, NULL, '') AS `a.b`", "if(id < 3, NULL, id) AS c"
    )
    results_df = quality.check_completeness(df, ["a.b", "absent", "c"])
    expected = [
        (1, "PASS", "5.00%", "2 de 40 registros"),
        (3, "FAIL", "7.50%", "3 de 40 registros"),
    ]
    assert_rows_equal(
        results_df.select("ordem", "status", "valor", "detalhe"), expected
    )
    relaxed_result = quality.check_completeness(df, ["c"], limit=0.075).first()
    assert (relaxed_result.status, relaxed_result.limite) == ("PASS", "≤ 7.5%")
    assert quality.check_completeness(df, ["absent"]).isEmpty()


def test_configured_rules_report_expected_counts_and_messages(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, -1.0, "-2"), (None, nan, "x"), (None, 0.0, " 7 "), (2, inf, None)]
    df = create_local_dataframe(spark, rows, "id int, value double, count string")
    config = [
        {"rule": "unicidade", "column": "id"},
        {"rule": "nao_negativo", "column": "count"},
        {"rule": "faixa", "column": "value", "low": 0, "high": 0.5},
        {"rule": "cnpj", "column": "count"},
        {
            "rule": "referencia",
            "column": "id",
            "parent": "parents",
            "parent_column": "id",
        },
    ]
    parent_df = create_local_dataframe(spark, [(1,), (1,), (None,)], "id long")
    results_df = quality.run_rules(
        df, quality.rules_from_config(config, {"parents": parent_df})
    )
    expected = [
        ("Unicidade (sem duplicados)", "1", "coluna id"),
        ("Consistência (sem negativos)", "1", "valores negativos em count"),
        ("Faixa válida (0-0.5)", "2", "valores fora de [0, 0.5]"),
        ("Formato (CNPJ válido)", "3", "CNPJs com dígito verificador incorreto"),
        ("Integridade referencial", "3", "registros sem correspondente"),
    ]
    assert_rows_equal(results_df.select("check_name", "valor", "detalhe"), expected)


def test_unknown_rule_raises_value_error():
    with pytest.raises(ValueError, match="Unknown rule"):
        quality.rules_from_config([{"rule": "bonito", "column": "id"}])


def test_skips_checks_for_missing_feed(spark, odd_dir):
    raw = read_feeds(spark, odd_dir)
    assert_rows_equal(
        quality.run_standard_suite(raw.businesses).select("ordem"), zip(range(1, 9))
    )
    sales_results_df = quality.run_standard_suite(transactions=raw.transactions)
    assert_rows_equal(sales_results_df.select("ordem"), zip(range(9, 16)))


def test_save_report_retains_history_and_overwrites_latest(spark, odd_dir, tmp_path):
    assert reports.read_latest_report(spark, str(tmp_path / "missing")) is None
    checks = quality.run_standard_suite(*read_feeds(spark, odd_dir)).collect()
    for day, checks_after in ((1, checks), (2, [])):
        created_at = datetime(2026, 5, day, 12, tzinfo=timezone.utc)
        report = reports.build_report(checks, checks_after, created_at)
        reports.save_report(spark, report, str(tmp_path))

    archived_report = json.loads(
        (tmp_path / "relatorio_qualidade_20260501_120000.json").read_text()
    )
    assert [check["ordem"] for check in archived_report["depois"]] == list(range(1, 17))
    assert archived_report["resumo"]["antes"] == {"total": 16, "pass": 1, "fail": 15}
    latest_df = reports.flatten_report(reports.read_latest_report(spark, str(tmp_path)))
    assert_rows_equal(
        latest_df.groupBy("lado", "aprovados").count(), [("antes", 1, 16)]
    )

"""Build, save and read the JSON report of data quality before and after cleaning."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vendaval.runtime import files
from vendaval.runtime.clock import utc_now

PHASES = ("antes", "depois")

_FILE_NAME = "relatorio_qualidade_{label}.json"
_SUMMARY_SCHEMA = "struct<total int, pass int, fail int>"
_CHECKS_SCHEMA = """array<struct<ordem int, check string, coluna string, status string, valor string,
    limite string, detalhe string, violacoes long, registros long>>"""
REPORT_SCHEMA = f"""gerado_em timestamp, resumo struct<antes {_SUMMARY_SCHEMA}, depois {_SUMMARY_SCHEMA}>,
    antes {_CHECKS_SCHEMA}, depois {_CHECKS_SCHEMA}"""

log = logging.getLogger(__name__)


def build_report(
    before: Sequence[Row], after: Sequence[Row], created_at: datetime | None = None
) -> dict:
    """Build the report from the check results for the raw and cleaned feeds."""
    report = {"gerado_em": (created_at or utc_now()).isoformat(), "resumo": {}}
    for phase, checks in zip(PHASES, (before, after)):
        report[phase] = [
            _to_report_entry(row) for row in sorted(checks, key=lambda row: row.ordem)
        ]
        statuses = [entry["status"] for entry in report[phase]]
        report["resumo"][phase] = {
            "total": len(statuses),
            "pass": statuses.count("PASS"),
            "fail": statuses.count("FAIL"),
        }
    return report


def save_report(spark: SparkSession, report: dict, folder: str) -> str:
    """Write timestamped and `latest` copies of the report and return the timestamped path."""
    fs = files.HadoopFileSystem(spark, folder)
    text = json.dumps(report, ensure_ascii=False, indent=2)
    timestamped_path = _path(
        folder, f"{datetime.fromisoformat(report['gerado_em']):%Y%m%d_%H%M%S}"
    )
    for path in (timestamped_path, _path(folder, "latest")):
        fs.replace_text(path, text)
    log.info("Saved %s: %s", timestamped_path, report["resumo"])
    return timestamped_path


def read_latest_report(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the latest report as one nested row, or return None if there is no report."""
    path = _path(folder, "latest")
    if not files.HadoopFileSystem(spark, folder).exists(path):
        return None
    reader = spark.read.schema(REPORT_SCHEMA)
    return reader.json(files.escape_glob(path), multiLine=True, mode="FAILFAST")


def flatten_report(report: DataFrame) -> DataFrame:
    """Flatten a report to one row per phase and check, with the phase's pass and fail counts."""
    stack_args = ", ".join(f"'{phase}', {phase}, resumo.{phase}" for phase in PHASES)
    return (
        report.selectExpr(
            f"stack({len(PHASES)}, {stack_args}) AS (lado, checks, resumo)"
        )
        .selectExpr(
            "lado",
            "inline(checks)",
            "resumo.pass AS aprovados",
            "resumo.fail AS reprovados",
        )
        .withColumnRenamed("check", "check_name")
    )


def compare_before_after(report: DataFrame) -> DataFrame:
    """Pivot a report to one row per check, with its value, status and detail for both phases."""
    pivot_exprs = [
        F.expr(f"max(if(lado = '{phase}', {field}, NULL)) AS {field}_{phase}")
        for phase in PHASES
        for field in ("valor", "status", "detalhe")
    ]
    grouped_checks = flatten_report(report).groupBy(
        "ordem", "check_name", "coluna", "limite"
    )
    return grouped_checks.agg(*pivot_exprs).orderBy("ordem")


def _to_report_entry(result: Row) -> dict:
    fields = (
        "coluna",
        "status",
        "valor",
        "limite",
        "detalhe",
        "violacoes",
        "registros",
    )
    return {
        "ordem": result.ordem,
        "check": result.check_name,
        **{f: result[f] for f in fields},
    }


def _path(folder: str, label: str) -> str:
    return files.join(folder, _FILE_NAME.format(label=label))

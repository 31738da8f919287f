"""The whole profile of a table or of an uploaded CSV file."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vendaval.operators.joins import union_all
from vendaval.profiling import sections
from vendaval.profiling.insights import insights
from vendaval.profiling.sheet import Sheet
from vendaval.runtime.scratch import materialize
from vendaval.runtime.session import run_concurrently
from vendaval.sources.csv_files import read_csv

_ROW_ORDER_COLUMN = "_row_no"


@dataclass(frozen=True)
class Profile:
    """The computed sections. Empty and constant columns appear only in `kinds`."""

    sheet: Sheet
    kinds: DataFrame
    summary: DataFrame
    numeric: DataFrame
    top_values: DataFrame
    time_series: DataFrame
    correlations: DataFrame

    def insights(self) -> DataFrame:
        return insights(self.sheet, self.summary, self.top_values, self.correlations)

    def histograms(self) -> DataFrame:
        return sections.histograms(self.sheet)

    def report(self) -> DataFrame:
        """All sections in one layout, `(secao, coluna, item, numero)`."""
        overall = self.summary.selectExpr("'' AS coluna", "*")
        strong = self.correlations.filter("forte")
        parts = {
            "tipo": self.kinds.selectExpr("coluna", "tipo AS item", "NULL AS numero"),
            "resumo": overall.unpivot("coluna", None, "item", "numero"),
            "numerica": self.numeric.unpivot("coluna", None, "item", "numero"),
            "categoria": self.top_values.selectExpr(
                "coluna", "valor item", "contagem numero"
            ),
            "serie": self.time_series.selectExpr(
                "coluna", "periodo item", "contagem numero"
            ),
            "correlacao": strong.selectExpr(
                "coluna_a coluna", "coluna_b item", "r numero"
            ),
        }
        return union_all(
            rows.selectExpr(
                f"'{name}' AS secao", "coluna", "item", "double(numero) AS numero"
            )
            for name, rows in parts.items()
        )


def profile_table(
    table: DataFrame, order_column: str | None = None, **readings: bool
) -> Profile:
    """Detect each column's kind from its values, then compute the sections side by side.

    `readings` are the options of `Sheet`: `amounts` and `zoned`.
    """
    sheet = Sheet(table, order_column, **readings)
    kinds = sheet.kinds()

    def compute(section) -> DataFrame:
        return materialize(section(sheet), section.__name__)

    wanted = (
        sections.summary,
        sections.numeric_statistics,
        sections.top_values,
        sections.time_series,
        sections.correlations,
    )
    return Profile(
        sheet,
        kinds,
        *run_concurrently(sheet.spark, *(partial(compute, s) for s in wanted)),
    )


def profile_csv(spark: SparkSession, path: str, **readings: bool) -> Profile:
    """Profile any headed CSV file."""
    records = read_csv(spark, path, order_column=_ROW_ORDER_COLUMN)
    return profile_table(records, _ROW_ORDER_COLUMN, **readings)

"""Insights about a table, derived from its profile sections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendaval.functions.columns import constant_array
from vendaval.functions.formats import format_decimal, format_integer
from vendaval.operators.joins import union_all
from vendaval.profiling.sheet import Sheet

# Message template for each insight type, in report order. The placeholders are the count,
# the percentage, the column, the value, the second column and the correlation.
_MESSAGE_TEMPLATES = {
    "duplicados": "Linhas que repetem outra: %1$s, ou %2$s%% da tabela.",
    "vazios": "Células sem valor: %1$s, ou %2$s%% de todas.",
    "moda": "A coluna %3$s traz com mais frequência “%4$s”, em %2$s%% das linhas.",
    "correlacao": "As colunas %3$s e %5$s têm forte correlação %4$s (r = %6$s).",
    "limpa": "Nada a apontar nesta tabela.",
}


def insights(
    sheet: Sheet,
    summary_df: DataFrame,
    top_values_df: DataFrame,
    correlations_df: DataFrame,
) -> DataFrame:
    """Report duplicate rows, null cells, each categorical column's mode and strong correlations.

    `ordem` numbers the insights, and `mensagem` describes each in Portuguese. If there are none,
    a single `limpa` row is returned. Output size depends on the column count, not the row count.
    """
    table_insights_df = summary_df.selectExpr("""stack(3,
            'duplicados', duplicados, try_divide(100 * duplicados, linhas),
            'vazios', nulos_total, try_divide(100 * nulos_total, linhas * colunas),
            'limpa', NULL, NULL) AS (tipo, contagem, medida)""").filter(
        "tipo = 'limpa' OR contagem > 0"
    )
    modes_df = top_values_df.filter("posicao = 1").selectExpr(
        "'moda' AS tipo", "coluna", "valor", "contagem", "pct AS medida"
    )
    strong_correlations_df = correlations_df.filter("forte").selectExpr(
        "'correlacao' AS tipo",
        "coluna_a AS coluna",
        "coluna_b",
        "if(r > 0, 'positiva', 'negativa') AS valor",
        "r AS medida",
    )
    insight_types = constant_array(_MESSAGE_TEMPLATES, "string")
    columns = constant_array(sheet.names, "string")
    report_order = Window.orderBy(
        F.array_position(insight_types, F.col("tipo")),
        F.array_position(columns, F.col("coluna")),
        F.array_position(columns, F.col("coluna_b")),
    )
    return (
        union_all([table_insights_df, modes_df, strong_correlations_df])
        .withColumn("ordem", F.row_number().over(report_order))
        .filter("tipo != 'limpa' OR ordem = 1")
        .select(
            "ordem",
            "tipo",
            "coluna",
            "coluna_b",
            "valor",
            "contagem",
            "medida",
            _format_message(),
        )
    )


def _format_message() -> Column:
    format_args = (
        format_integer("contagem"),
        format_decimal("medida", 1),
        "coluna",
        "valor",
        "coluna_b",
        format_decimal("medida", 2),
    )
    templates = F.create_map(
        [F.lit(text) for entry in _MESSAGE_TEMPLATES.items() for text in entry]
    )
    return F.printf(templates[F.col("tipo")], *format_args).alias("mensagem")

"""Tests for profiling tables whose schemas differ from the uploaded spreadsheet."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.compare import assert_rows_equal
from vendaval.profiling import sections
from vendaval.profiling.profile import profile_csv, profile_table
from vendaval.profiling.sheet import Sheet
from vendaval.runtime.session import create_local_dataframe


def create_string_df(spark, **columns: list):
    num_rows = max(map(len, columns.values()))
    padded = [values + [None] * (num_rows - len(values)) for values in columns.values()]
    return create_local_dataframe(
        spark, zip(*padded), ", ".join(f"{name} string" for name in columns)
    )


def test_infers_column_kinds_from_values(spark):
    cases = {
        "vazia": [None],
        "constante": ["", "", None],
        "data": ["2024-01-01", "2/1/24", "2024-01-03T10:00:00"],
        "numerica": ["1", "2,5", " 3 ", "8"],
        "categorica_at_80_percent": ["1", "2", "3", "4", "x"],
        "categorica_with_two_dates": ["2024-01-01", "2024-01-02"],
        "categorica_with_thousands": ["1.480,50", "2.480,50"],
    }
    kinds_df = Sheet(create_string_df(spark, **cases)).column_kinds()
    assert_rows_equal(
        kinds_df.select("coluna", "tipo"), [(c, c.split("_")[0]) for c in cases]
    )


def test_preview_samples_first_non_null_values_of_sparse_column(spark):
    df = spark.range(0, 6000, numPartitions=5).selectExpr(
        "-id AS line",
        "CASE WHEN id < 3800 THEN 'x' WHEN id < 4000 THEN string(id) END AS late",
        "CASE WHEN id < 3800 THEN string(id) WHEN id % 10 = 0 THEN 'x' END AS rare",
    )
    expected = [
        ("late", 1, "categorica", "numerica"),
        ("rare", 2, "numerica", "categorica"),
    ]
    assert_rows_equal(Sheet(df, "line").column_kinds(), expected)


def test_statistics_parse_decimal_commas_only_when_amounts_enabled(spark):
    df = create_string_df(spark, peso=["1", "2,5", "3", "R$ 1.000,00", "5", "7"])
    metrics = ("mediana", "soma", "nulos")
    assert_rows_equal(
        sections.numeric_statistics(Sheet(df)).select(*metrics), [(4.0, 16.0, 2)]
    )
    amount_stats_df = sections.numeric_statistics(Sheet(df, amounts=True))
    assert_rows_equal(amount_stats_df.select(*metrics), [(4.0, 1018.5, 0)])


def test_profiles_typed_columns_with_special_names(spark):
    dst_gap = datetime(2017, 10, 15, 0, 30)
    rows = [
        (1.0, True, Decimal("1.50"), date(2024, 1, 1), dst_gap, [1], float("nan")),
        (
            float("inf"),
            False,
            None,
            date(2024, 1, 2),
            dst_gap.replace(microsecond=9),
            [2],
            None,
        ),
        (
            3.0,
            True,
            Decimal("2.50"),
            None,
            datetime(1969, 12, 31, 23, 59, 59, 5),
            [1],
            None,
        ),
    ]
    schema = "a double, b boolean, c decimal(5,2), d date, e timestamp_ntz, f array<int>, g double"
    names = ["a.b", "tem `aspas`", "valor", "posicao", "c1", "{0}", "só NaN"]
    profile = profile_table(create_local_dataframe(spark, rows, schema).toDF(*names))
    kinds = ["numerica"] * 3 + ["data"] * 2 + ["categorica", "vazia"]
    assert_rows_equal(profile.kinds, zip(names, kinds))
    assert_rows_equal(profile.summary, [(3, 7, 6, 0)])
    sums = [("a.b", 4.0, 1), ("tem `aspas`", 2.0, 0), ("valor", 4.0, 1)]
    assert_rows_equal(profile.numeric.select("coluna", "soma", "nulos"), sums)
    time_series_df = profile.time_series.filter("coluna = 'c1'").select(
        "periodo", "contagem"
    )
    assert_rows_equal(
        time_series_df, [("2017-10-15 00:30:00", 2), ("1969-12-31 23:59:59", 1)]
    )


def test_correlation_is_null_when_column_is_constant_over_non_null_pairs(spark):
    df = spark.range(0, 1000, numPartitions=7).selectExpr(
        "if(id < 900, 0.1D, id) AS a",
        "if(id < 900, id, NULL) AS b",
        "1e9 - 2 * id AS c",
    )
    correlations = {
        (row[0], row[1]): row[2:] for row in sections.correlations(Sheet(df)).collect()
    }
    assert correlations["a", "b"] == (900, None, False)
    assert correlations["b", "c"] == (900, pytest.approx(-1.0), True)


def test_table_without_findings_is_reported_clean(spark):
    df = create_local_dataframe(spark, [(1, 5), (2, 9), (3, 5)], "a int, b int")
    assert_rows_equal(
        profile_table(df).insights().select("ordem", "tipo"), [(1, "limpa")]
    )


def test_profiles_csv_with_arbitrary_header(spark, tmp_path):
    path = tmp_path / "upload.csv"
    path.write_bytes('\ufeff"Loja\nNorte",seq,\nA,1,\nA,2,\nNA,4,\nB,4,\n'.encode())
    profile = profile_csv(spark, str(path))
    kinds = [("Loja\nNorte", "categorica"), ("seq", "numerica"), ("_3", "vazia")]
    assert_rows_equal(profile.kinds, kinds)
    counts = [("A", 2), ("B", 1), ("(vazio)", 1)]
    assert_rows_equal(profile.top_values.select("valor", "contagem"), counts)
    assert sum(row.contagem for row in profile.histograms().collect()) == 4
    mode = profile.insights().filter("tipo = 'moda'").first()
    assert "“A”, em 50,0% das linhas" in mode.mensagem

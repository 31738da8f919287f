"""Test approximations against exact results, and models against holdout data or marginal totals."""

import re
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows_equal, connect, collect_rows
from vendaval.models import forecast, ratings, seasonality, segments
from vendaval.queries import analyses, cleaning, profiling
from vendaval.queries.cleaning_sql import CLEAN_BUSINESSES
from vendaval.queries.marts_sql import BUSINESS_RANKING, DATED_SALES, BUSINESS_SALES
from vendaval.queries.sql_terms import parse_number
from vendaval.sources.dataset import read_star


@pytest.fixture(params=["odd_dir", "empty_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_rank_error(
    estimate: float, sorted_values: list[float], quantile: float, error: float
) -> bool:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_approx_active_businesses_within_tolerance(spark, data_dir):
    sql = f"""SELECT ano, mes, count(*), count(DISTINCT business_key) FROM {DATED_SALES}
        GROUP BY ROLLUP (ano, mes) HAVING count(*) > 0"""
    expected = {row[:3]: row[3] for row in connect(data_dir).sql(sql).fetchall()}
    actual = {
        row[:3]: row[3]
        for row in collect_rows(analyses.approx_active_businesses(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=0.03)


def test_approx_ticket_quantiles_within_rank_error(spark, data_dir):
    sql = f"""SELECT categoria, list(valor ORDER BY valor) FROM {BUSINESS_SALES}
        WHERE valor IS NOT NULL GROUP BY ALL"""
    amounts = dict(connect(data_dir).sql(sql).fetchall())
    actual = collect_rows(analyses.approx_ticket_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        key: len(values) for key, values in amounts.items()
    }
    for category, _, *estimates in actual:
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert is_within_rank_error(estimate, amounts[category], quantile, 0.001)


def test_approx_column_profile_within_tolerance(spark, data_dir):
    connection = connect(data_dir)
    actual = profiling.approx_profile_columns(spark, data_dir).collect()
    assert {row.coluna for row in actual} == set(
        connection.table("uploaded_sheet").columns[1:]
    )
    for row in actual:
        null_count, distinct_count, numbers = connection.sql(
            f"""SELECT count(*) - count(cell), count(DISTINCT cell),
                coalesce(list(x ORDER BY x) FILTER (x IS NOT NULL), [])
            FROM (SELECT {row.coluna} AS cell, {parse_number(row.coluna)} AS x FROM uploaded_sheet)"""
        ).fetchall()[0]
        assert (row.nulos, row.numeros) == (null_count, len(numbers))
        assert row.distintos == pytest.approx(distinct_count, rel=0.03)
        assert (
            is_within_rank_error(row.mediana, numbers, 0.5, 0.002)
            if numbers
            else row.mediana is None
        )


def test_linked_businesses_match_connected_components(spark, data_dir):
    contacts_sql = (
        f"SELECT seq, business_id, cnpj, email, telefone FROM ({CLEAN_BUSINESSES})"
    )
    edges, ids = [], {}
    for seq, business_id, tax_id, email, phone in (
        connect(data_dir).sql(contacts_sql).fetchall()
    ):
        ids[seq] = business_id
        email = (email or "").strip().lower()
        phone = re.sub("[^0-9]", "", phone or "")
        match_keys = [
            seq,
            tax_id,
            email if "@" in email else None,
            phone if len(phone) > 7 else None,
        ]
        edges += [
            ((0, seq), node) for node in enumerate(match_keys) if node[1] is not None
        ]
    groups = [
        [seq for kind, seq in group if kind == 0]
        for group in brute_force.find_connected_components(edges)
    ]
    expected = [
        (ids[seq], ids[min(group)], len(group)) for group in groups for seq in group
    ]
    assert_rows_equal(cleaning.link_duplicate_businesses(spark, data_dir), expected)


def test_seasonal_baseline_matches_iterative_proportional_fitting(spark, medium_dir):
    daily_pdf = analyses.seasonal_baseline(spark, medium_dir).toPandas()
    expected = np.ones(len(daily_pdf))
    date_parts = [[d.year for d in daily_pdf.data], [d.month for d in daily_pdf.data]]
    for group in map(
        np.array, [*date_parts, [d.weekday() for d in daily_pdf.data]] * 200
    ):
        expected *= (
            np.bincount(group, daily_pdf.qtd_vendas)[group]
            / np.bincount(group, expected)[group]
        )
    assert list(daily_pdf.esperado) == pytest.approx(expected, rel=1e-10)
    assert list(daily_pdf.indice) == pytest.approx(
        list(daily_pdf.qtd_vendas / expected), rel=1e-10
    )


def test_seasonal_baseline_preserves_marginal_totals(spark, data_dir):
    daily_df = analyses.seasonal_baseline(spark, data_dir)
    expected_sql = """SELECT date_key, data, count(sale_key) AS qtd_vendas
        FROM wh_dim_time LEFT JOIN wh_fact_sales USING (date_key) GROUP BY ALL"""
    assert_matches_sql(daily_df.drop("esperado", "indice"), data_dir, expected_sql)
    for date_part in (F.year, F.month, F.weekday):
        for _, observed, fitted in (
            daily_df.groupBy(date_part("data")).sum("qtd_vendas", "esperado").collect()
        ):
            assert fitted == pytest.approx(observed, rel=1e-4)


def test_segments_cover_rated_businesses(spark, data_dir):
    actual = analyses.segment_businesses(spark, data_dir)
    expected_sql = f"""SELECT business_key, qtd_vendas, ticket_medio, avaliacao_media
        FROM ({BUSINESS_RANKING}) WHERE ticket_medio > 0 AND avaliacao_media IS NOT NULL"""
    assert_matches_sql(actual.drop("segmento"), data_dir, expected_sql)
    sort_keys = (F.desc("avg(qtd_vendas)"), "min(business_key)")
    ranked = (
        actual.groupBy("segmento")
        .agg(F.avg("qtd_vendas"), F.min("business_key"))
        .sort(*sort_keys)
    )
    assert [row.segmento for row in ranked.collect()] == [1, 2, 3, 4][: actual.count()]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_deterministic(spark, data_root, scale):
    star = read_star(spark, f"{data_root}/{scale}")
    actual = segments.segment_businesses(star.fact_sales, star.dim_business)
    repartitioned = segments.segment_businesses(
        star.fact_sales.repartition(7), star.dim_business
    )
    assert_rows_equal(repartitioned, collect_rows(actual))

    pdf = actual.toPandas()
    features = np.c_[
        np.log(pdf.qtd_vendas), np.log(pdf.ticket_medio), pdf.avaliacao_media
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = pdf.segmento.to_numpy() - 1
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.6 * (features**2).sum()
    )


def test_near_identical_businesses_still_yield_four_segments(spark):
    amount_expr = "CASE id WHEN 0 THEN 1e6 WHEN 1 THEN 10.01D WHEN 2 THEN 10.02D ELSE 10D END AS valor"
    fact = spark.range(50).selectExpr(
        "id AS business_key", amount_expr, "4D AS avaliacao"
    )
    blank_columns = [
        f"'' AS {name}" for name in ("nome", "categoria", "cidade", "estado")
    ]
    actual = segments.segment_businesses(
        fact, fact.selectExpr("business_key", *blank_columns)
    )
    assert_rows_equal(
        actual.groupBy("segmento").count(), [(1, 1), (2, 1), (3, 1), (4, 47)]
    )


def test_forecast_covers_every_category_and_test_date(spark, data_dir):
    predictions = analyses.forecast_daily_sales(spark, data_dir)
    expected_sql = f"""SELECT c.categoria, data, count(sale_key) AS qtd_vendas
        FROM wh_dim_category AS c
        JOIN (FROM wh_dim_time ORDER BY data DESC LIMIT 90) AS t ON true
        LEFT JOIN (FROM {BUSINESS_SALES}) AS s
            ON categoria_key = category_key AND s.date_key = t.date_key
        GROUP BY ALL"""
    assert_matches_sql(predictions.drop("previsto"), data_dir, expected_sql)
    assert all(0 <= row.previsto < float("inf") for row in predictions.collect())


@pytest.mark.parametrize(("scale", "ratio"), [("sf0.01", 0.85), ("sf0.1", 0.5)])
def test_forecast_beats_mean_baseline_without_data_leakage(
    spark, data_root, scale, ratio
):
    star = read_star(spark, f"{data_root}/{scale}")
    dimensions = (star.dim_business, star.dim_category, star.dim_time)
    predictions = forecast.forecast_daily_sales(star.fact_sales, *dimensions)
    test_pdf = predictions.toPandas()
    test_start_key = int(f"{test_pdf.data.min():%Y%m%d}")
    baseline_sql = f"""SELECT c.categoria, count(*) / (SELECT count(*) - 90 FROM wh_dim_time)
        FROM {BUSINESS_SALES} JOIN wh_dim_category AS c ON category_key = categoria_key
        SEMI JOIN wh_dim_time USING (date_key) WHERE date_key < {test_start_key} GROUP BY 1"""
    baseline = test_pdf.categoria.map(
        dict(connect(f"{data_root}/{scale}").sql(baseline_sql).fetchall())
    )
    max_rmse = ratio * rmse(baseline.fillna(0) - test_pdf.qtd_vendas)
    assert rmse(test_pdf.previsto - test_pdf.qtd_vendas) <= max_rmse

    train_df = star.fact_sales.where(F.col("date_key") < test_start_key)
    train_only_predictions = forecast.forecast_daily_sales(train_df, *dimensions)
    assert_rows_equal(
        train_only_predictions.drop("qtd_vendas"),
        collect_rows(predictions.drop("qtd_vendas")),
    )


def test_rating_predictions_cover_unrated_and_recent_sales(spark, data_dir):
    predictions = analyses.predict_sale_ratings(spark, data_dir)
    expected_sql = """FROM (
        SELECT sale_key, dense_rank() OVER (ORDER BY date_key DESC) <= 90 AS teste,
            if(avaliacao BETWEEN 1 AND 5, avaliacao, NULL) AS avaliacao
        FROM wh_fact_sales) WHERE teste OR avaliacao IS NULL"""
    assert_matches_sql(predictions.drop("prevista"), data_dir, expected_sql)
    assert all(1 <= row.prevista <= 5 for row in predictions.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_rating_predictions_beat_mean_baseline_without_data_leakage(
    spark, data_root, scale
):
    star = read_star(spark, f"{data_root}/{scale}")
    fact = star.fact_sales
    predictions = ratings.predict_ratings(fact, star.dim_business)
    test_pdf = predictions.where("teste AND avaliacao IS NOT NULL").toPandas()
    is_test = F.col("sale_key").isin(test_pdf.sale_key.tolist())
    train_df = fact.where(~is_test & F.col("avaliacao").between(1, 5))
    train_mean = train_df.agg(F.avg("avaliacao")).first()[0]
    assert rmse(test_pdf.prevista - test_pdf.avaliacao) <= 0.8 * rmse(
        train_mean - test_pdf.avaliacao
    )

    perturbed_fact = fact.withColumn(
        "avaliacao", F.when(is_test, 1.0).otherwise(F.col("avaliacao"))
    )
    perturbed_predictions = ratings.predict_ratings(perturbed_fact, star.dim_business)
    assert_rows_equal(
        perturbed_predictions.drop("avaliacao"),
        collect_rows(predictions.drop("avaliacao")),
    )


@pytest.mark.parametrize(
    ("module", "limit", "query"),
    [
        (seasonality, "_MAX_SWEEPS", analyses.seasonal_baseline),
        (segments, "_MAX_STEPS", analyses.segment_businesses),
        (forecast, "_MAX_NEWTON_STEPS", analyses.forecast_daily_sales),
    ],
)
def test_fit_logs_non_convergence_at_max_iterations(
    spark, small_dir, monkeypatch, caplog, module, limit, query
):
    monkeypatch.setattr(module, limit, 0)
    query(spark, small_dir)
    assert "had not converged" in caplog.text

"""Forecast daily sales per category from trend and seasonality, holding out the latest dates."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.functions.columns import constant_array
from vendaval.operators.joins import skew_safe_join
from vendaval.runtime.scratch import materialize

TEST_DATES = 90

# Shrinkage prior: a category's own seasonal effect gets 50% weight at this many expected sales.
_PRIOR_SALES = 400

_BASELINE_FORECAST_DDL = """struct<day int, mes int, dia_semana int,
    share double, mes_share double, dia_semana_share double>"""

_RIDGE_PENALTY = 1.0
_MAX_NEWTON_STEPS = 100

log = logging.getLogger(__name__)


def forecast_daily_sales(
    fact: DataFrame,
    dim_business: DataFrame,
    dim_category: DataFrame,
    dim_time: DataFrame,
    num_test_dates: int = TEST_DATES,
) -> DataFrame:
    """Return `(categoria, data, qtd_vendas, previsto)` for each category and held-out date.

    A Poisson regression on the daily totals of all categories fits the trend, month and weekday
    effects. This baseline is scaled to each category's volume and adjusted by its own seasonal
    factors, which shrink towards 1 when data is sparse. Training uses only earlier dates.
    """
    daily_sales = _daily_category_sales(fact, dim_business, dim_category, dim_time)
    baseline = _forecast_baseline(daily_sales, dim_time, num_test_dates)
    first_test_day = baseline[0]["day"] if baseline else 0
    train_totals = (
        daily_sales.filter(F.unix_date("data") < first_test_day)
        .groupBy("category_key")
        .agg(
            F.sum("sales").alias("total"),
            _sales_by_season("mes", 13),
            _sales_by_season("dia_semana", 7),
        )
    )
    forecast_expr = (
        f"total * share * {_seasonal_factor('mes')} * {_seasonal_factor('dia_semana')}"
    )
    return (
        dim_category.join(train_totals, "category_key", "left")
        .select("*", F.inline(constant_array(baseline, _BASELINE_FORECAST_DDL)))
        .withColumn("data", F.date_from_unix_date("day"))
        .join(
            daily_sales.select("category_key", "data", "sales"),
            ["category_key", "data"],
            "left",
        )
        .selectExpr(
            "categoria",
            "data",
            "coalesce(sales, 0) AS qtd_vendas",
            f"coalesce({forecast_expr}, 0) AS previsto",
        )
    )


def _daily_category_sales(
    fact: DataFrame,
    dim_business: DataFrame,
    dim_category: DataFrame,
    dim_time: DataFrame,
) -> DataFrame:
    """Count `sales` per category and date, omitting unmatched keys and dates without sales."""
    category_lookup = dim_business.selectExpr(
        "business_key", "categoria_key AS category_key"
    )
    return materialize(
        skew_safe_join(fact, category_lookup, "business_key", spread_by="sale_key")
        .groupBy("category_key", "date_key")
        .agg(F.count("*").alias("sales"))
        .join(dim_category, "category_key", "semi")
        .join(dim_time.select("date_key", "mes", "dia_semana", "data"), "date_key"),
        "category-days",
    )


def _forecast_baseline(
    daily_sales: DataFrame, dim_time: DataFrame, num_test_dates: int
) -> list[dict]:
    """Return each test date's expected sales as a `share` of the training period's total.

    Each entry also includes the shares of that total for the date's month and weekday.
    Collects one row per calendar day to the driver to fit the model.
    """
    totals = daily_sales.groupBy("date_key").agg(F.sum("sales").alias("sales"))
    calendar = dim_time.join(totals, "date_key", "left").selectExpr(
        "unix_date(data)", "mes", "dia_semana", "coalesce(sales, 0)"
    )
    day, month, weekday, sales = (
        np.array(sorted(calendar.collect()), np.int64).reshape(-1, 4).T
    )
    is_train = np.arange(len(day)) < len(day) - num_test_dates
    expected = _fit_daily_totals(day, month, weekday, sales, is_train)
    share = expected / (expected[is_train].sum() or 1)
    return [
        {
            "day": int(day[i]),
            "mes": int(month[i]),
            "dia_semana": int(weekday[i]),
            "share": share[i],
            "mes_share": share[is_train & (month == month[i])].sum(),
            "dia_semana_share": share[is_train & (weekday == weekday[i])].sum(),
        }
        for i in np.flatnonzero(~is_train)
    ]


def _sales_by_season(season_col: str, size: int) -> Column:
    sums = ", ".join(f"sum(if({season_col} = {i}, sales, 0))" for i in range(size))
    return F.expr(f"array({sums}) AS by_{season_col}")


def _seasonal_factor(season_col: str) -> str:
    """Return SQL for the observed-to-expected sales ratio in the date's season, shrunk towards 1."""
    return f"(by_{season_col}[{season_col}] + {_PRIOR_SALES}) / (total * {season_col}_share + {_PRIOR_SALES})"


def _fit_daily_totals(
    day: np.ndarray,
    month: np.ndarray,
    weekday: np.ndarray,
    sales: np.ndarray,
    is_train: np.ndarray,
) -> np.ndarray:
    """Fit a Poisson regression on the training days and return expected sales for all days."""
    if not sales[is_train].any():
        return np.zeros(len(day))
    years = (day - day[is_train].mean()) / 365.25
    # Extrapolate at most a year past the training data, so an outlier date cannot inflate the trend.
    trend = np.minimum(years, years[is_train].max() + 1)
    design = np.column_stack(
        [np.ones(len(day)), trend, np.eye(13)[month], np.eye(7)[weekday]]
    )
    penalty = np.r_[0.0, np.full(design.shape[1] - 1, _RIDGE_PENALTY)]
    weights = np.r_[np.log(sales[is_train].mean()), np.zeros(design.shape[1] - 1)]
    x, y = design[is_train], sales[is_train]
    for _ in range(_MAX_NEWTON_STEPS):
        mean = np.exp(x @ weights)
        hessian = x.T @ (x * mean[:, None]) + np.diag(penalty)
        step = np.linalg.solve(hessian, x.T @ (y - mean) - penalty * weights)
        max_change = np.abs(x @ step).max()
        weights += step / max(max_change, 1.0)
        if max_change < 1e-9:
            break
    else:
        log.warning("The forecast had not converged after %d steps", _MAX_NEWTON_STEPS)
    return np.exp(design @ weights)

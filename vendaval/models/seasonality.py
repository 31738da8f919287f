"""Multiplicative model of daily sales counts with year, month and weekday effects."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.runtime.scratch import materialize
from vendaval.runtime.session import create_local_dataframe

_EFFECTS = ["ano", "mes", "dia_semana"]
_TOLERANCE = 1e-13
_MAX_SWEEPS = 100_000

log = logging.getLogger(__name__)


def seasonal_baseline(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Return the sales count, expected count (`esperado`) and their ratio (`indice`) per date.

    Expected counts sum to the observed totals for every year, month and weekday.
    """
    sales = fact.groupBy("date_key").agg(F.count("*").alias("qtd_vendas"))
    calendar = dim_time.select("date_key", "data", *_EFFECTS)
    daily_sales = materialize(
        calendar.join(sales, "date_key", "left").fillna({"qtd_vendas": 0}), "days"
    )

    # Days with the same year, month and weekday share a value, so collect at most 84 rows per year.
    group_totals = (
        daily_sales.groupBy(*_EFFECTS).agg(F.count("*"), F.sum("qtd_vendas")).collect()
    )
    table = np.array(sorted(group_totals), dtype=np.int64).reshape(
        -1, len(_EFFECTS) + 2
    )
    levels = table[:, :-2]
    day_counts = table[:, -2]
    observed = table[:, -1]
    daily_rates = fit_marginals(levels, day_counts, observed) / day_counts
    expected = create_local_dataframe(
        fact.sparkSession,
        [
            (*group_key, rate)
            for group_key, rate in zip(levels.tolist(), daily_rates.tolist())
        ],
        "ano int, mes int, dia_semana int, esperado double",
    )
    return daily_sales.join(F.broadcast(expected), _EFFECTS).selectExpr(
        "date_key",
        "data",
        "qtd_vendas",
        "esperado",
        "if(qtd_vendas = 0, 0, qtd_vendas / esperado) AS indice",
    )


def fit_marginals(
    levels: np.ndarray, start: np.ndarray, observed: np.ndarray
) -> np.ndarray:
    """Scale `start` to the marginals of each `levels` column by iterative proportional fitting."""
    groups = [np.unique(column, return_inverse=True)[1] for column in levels.T]
    targets = [np.bincount(group, observed) for group in groups]
    fitted = start.astype(float)
    for _ in range(_MAX_SWEEPS):
        previous = fitted
        for group, target in zip(groups, targets):
            current = np.bincount(group, fitted)
            fitted = fitted * (target / np.where(current > 0, current, 1))[group]
        if (np.abs(fitted - previous) <= _TOLERANCE * previous).all():
            break
    else:
        log.warning(
            "The seasonal effects had not converged after %d sweeps", _MAX_SWEEPS
        )
    return fitted

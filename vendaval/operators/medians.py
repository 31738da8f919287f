"""Exact medians of a few very large groups.

Spark's built-in `median` holds all distinct values of a group in one task. This module instead
uses histograms to narrow the range around each median until one task can sort the candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendaval.runtime.session import create_local_dataframe

MAX_CANDIDATES = 200_000
_BINS = 4096


def exact_medians(
    df: DataFrame,
    *,
    size_bound: int | None = None,
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """`(posicao, mediana)` from rows of `(posicao int, valor double)`.

    Each `posicao` stands for a column, so there are few of them. Values are finite or null.
    Nulls are skipped, a group without values has no row, and an even count gives the mean of
    the middle two. `size_bound`, a known limit on the size of any group, can save the search.
    """
    df = df.filter("valor IS NOT NULL")
    if size_bound is not None and size_bound <= max_candidates:
        return _medians_from_brackets(_find_median_brackets(df, F.col("valor")))

    bracket_rows = _find_median_brackets(df, F.lit(0)).collect()
    while True:
        brackets = create_local_dataframe(
            df.sparkSession, bracket_rows, "posicao int, low double, high double"
        )
        num_candidates = max(
            (bracket.candidates for bracket in bracket_rows), default=0
        )
        if not num_candidates:
            return _medians_from_brackets(brackets)
        bracketed = df.join(F.broadcast(brackets), "posicao")
        if num_candidates <= max_candidates:
            return _medians_from_brackets(
                _find_median_brackets(bracketed, _bin_within_bracket(F.col("valor")))
            )
        bracket_rows = _find_median_brackets(
            bracketed,
            _bin_within_bracket(F.width_bucket("valor", "low", "high", _BINS)),
        ).collect()


def _medians_from_brackets(brackets: DataFrame) -> DataFrame:
    """Compute medians from brackets that contain only the one or two middle values."""
    return brackets.selectExpr(
        "posicao", "if(low = high, low, low / 2 + high / 2) AS mediana"
    )


def _bin_within_bracket(bin_expr: Column) -> Column:
    """Bin values inside the bracket by `bin_expr`, and the rest into underflow and overflow bins."""
    out_of_range_bin = "CASE WHEN valor < low THEN double('-inf') WHEN valor > high THEN double('inf') END"
    return F.coalesce(F.expr(out_of_range_bin), bin_expr)


def _find_median_brackets(df: DataFrame, bin_expr: Column) -> DataFrame:
    """Return the bracket `low..high` around each group's median and its number of `candidates`.

    The median lies inside one bin, or between the maximum of one bin and the minimum of the next.
    In the second case, or if the bin has one distinct value, it is resolved and `candidates` is 0.
    """
    running_window = Window.partitionBy("posicao").orderBy("bottom")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy("posicao", bin_expr.alias("bin"))
        .agg(
            F.count("*").alias("n"),
            F.min("valor").alias("bottom"),
            F.max("valor").alias("top"),
        )
        .withColumns(
            {
                "through": F.sum("n").over(running_window),
                "total": F.sum("n").over(full_window),
            }
        )
        .filter("2 * (through - n) <= total AND total <= 2 * through")
        .groupBy("posicao")
        .agg(
            F.expr("least(min(top), max(bottom)) AS low"),
            F.expr("greatest(min(top), max(bottom)) AS high"),
            F.expr("if(max(bottom) < min(top), sum(n), 0) AS candidates"),
        )
    )

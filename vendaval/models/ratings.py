"""Impute missing and invalid ratings, holding out the latest sales for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.functions.numbers import in_range_or_null
from vendaval.operators.cleaning import RATING_RANGE
from vendaval.operators.joins import skew_safe_join
from vendaval.runtime.scratch import materialize
from vendaval.runtime.session import run_concurrently

TEST_DATES = 90

# Shrinkage priors: the sample size at which an effect gets 50% weight. Measured in ratings for
# a channel or business, and in businesses with many ratings for a category.
_CHANNEL_PRIOR = 5
_BUSINESS_PRIOR = 1.5
_CATEGORY_PRIOR = 20


def predict_ratings(
    fact: DataFrame, dim_business: DataFrame, num_test_dates: int = TEST_DATES
) -> DataFrame:
    """Return `(sale_key, teste, avaliacao, prevista)` for held-out and unrated sales.

    The prediction is the global mean plus channel and business effects. Businesses with few or
    no ratings shrink towards their category effect. Sales on the latest date keys are held out.
    """
    test_dates = (
        fact.select("date_key")
        .distinct()
        .orderBy(F.desc("date_key"))
        .head(num_test_dates)
    )
    is_test = (
        F.col("date_key") >= test_dates[-1].date_key if test_dates else F.lit(False)
    )
    sales = fact.withColumns(
        {"teste": is_test, "avaliacao": in_range_or_null("avaliacao", *RATING_RANGE)}
    )
    rating_totals = materialize(
        sales.filter("NOT teste AND avaliacao IS NOT NULL")
        .groupBy("business_key", "canal")
        .agg(F.count("*").alias("n"), F.sum("avaliacao").alias("total")),
        "rating-cells",
    )
    global_mean, channels = run_concurrently(
        fact.sparkSession,
        lambda: rating_totals.selectExpr("sum(total) / sum(n)").first()[0]
        or sum(RATING_RANGE) / 2,
        lambda: materialize(
            rating_totals.groupBy("canal").sum("n", "total"), "channels"
        ),
    )
    channels = channels.selectExpr(
        "canal",
        f"(`sum(total)` - `sum(n)` * {global_mean}D) / (`sum(n)` + {_CHANNEL_PRIOR}) AS channel",
    )
    business_effects = _business_effects(
        rating_totals, channels, dim_business, global_mean
    )

    sales_to_score = sales.filter("teste OR avaliacao IS NULL")
    scored = skew_safe_join(
        sales_to_score, channels, "canal", "left", spread_by="sale_key"
    )
    scored = skew_safe_join(
        scored, business_effects, "business_key", "left", spread_by="sale_key"
    )
    low, high = RATING_RANGE
    prediction_expr = f"{global_mean}D + coalesce(channel, 0) + coalesce(business, 0)"
    return scored.selectExpr(
        "sale_key",
        "teste",
        "avaliacao",
        f"least(greatest({prediction_expr}, {low}), {high}) AS prevista",
    )


def _business_effects(
    rating_totals: DataFrame,
    channel_effects: DataFrame,
    dim_business: DataFrame,
    global_mean: float,
) -> DataFrame:
    """Return `(business_key, business)`: shrunk residuals net of the mean and channel effects."""
    residuals = materialize(
        skew_safe_join(
            rating_totals, channel_effects, "canal", "left", spread_by="business_key"
        )
        .groupBy("business_key")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr(
                f"sum(total - n * ({global_mean}D + coalesce(channel, 0))) AS residual"
            ),
        )
        .join(dim_business.select("business_key", "categoria"), "business_key", "full")
        .fillna({"n": 0, "residual": 0.0}),
        "residuals",
    )
    weight = f"(n + {_BUSINESS_PRIOR}D)"
    category_effects = residuals.groupBy("categoria").agg(
        F.expr(
            f"sum(residual / {weight}) / (sum(n / {weight}) + {_CATEGORY_PRIOR}) AS category"
        )
    )
    effect_expr = f"(residual + {_BUSINESS_PRIOR}D * coalesce(category, 0)) / {weight} AS business"
    joined = skew_safe_join(
        residuals, category_effects, "categoria", "left", spread_by="business_key"
    )
    return materialize(
        joined.selectExpr("business_key", effect_expr), "business-effects"
    )

"""Approximate dashboard metrics that use fixed-size sketches to avoid shuffling raw values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.operators.joins import skew_safe_join

# 2**14 registers give a standard error below 1%.
_HLL_BITS = 14

TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_sketch(column: str) -> Column:
    """Aggregate the distinct non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_BITS)


def active_businesses(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Count sales and estimate distinct businesses per month, per year (null `mes`) and overall.

    Only monthly sketches are built from the fact table; yearly and overall estimates merge them.
    """
    calendar = dim_time.select("date_key", "ano", "mes")
    monthly_sketches = (
        skew_safe_join(fact, calendar, "date_key", spread_by="sale_key")
        .groupBy("ano", "mes")
        .agg(
            F.count("*").alias("sales"),
            distinct_sketch("business_key").alias("businesses"),
        )
    )
    return monthly_sketches.rollup("ano", "mes").agg(
        F.sum("sales").alias("qtd_vendas"),
        F.hll_sketch_estimate(F.hll_union_agg("businesses")).alias("negocios_ativos"),
    )


def ticket_quantiles(
    fact: DataFrame, dim_business: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate sale amount quantiles per category name, with relative rank error `1 / accuracy`."""
    categories = dim_business.select("business_key", "categoria")
    quantiles = F.percentile_approx("valor", list(TICKET_QUANTILES.values()), accuracy)
    quantile_exprs = [
        f"quantiles[{i}] AS {name}" for i, name in enumerate(TICKET_QUANTILES)
    ]
    return (
        skew_safe_join(
            fact.filter("valor IS NOT NULL"),
            categories,
            "business_key",
            spread_by="sale_key",
        )
        .groupBy("categoria")
        .agg(F.count("*").alias("qtd_vendas"), quantiles.alias("quantiles"))
        .selectExpr("categoria", "qtd_vendas", *quantile_exprs)
    )

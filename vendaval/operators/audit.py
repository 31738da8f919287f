"""Integrity checks for the warehouse, whose storage does not enforce key constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval.operators.joins import union_all
from vendaval.operators.quality import ForeignKey, Unique, run_rules
from vendaval.operators.star import Star

# Medallion layer of each table: bronze for staging, silver for dimensions and gold for facts.
LAYERS = {
    "stg_businesses": "bronze",
    "stg_transactions": "bronze",
    "dim_category": "silver",
    "dim_time": "silver",
    "dim_business": "silver",
    "fact_sales": "gold",
}

DRIFT_ATTRIBUTES = ("nome", "cnpj", "categoria", "cidade", "estado", "endereco")


def count_warehouse_defects(
    fact: DataFrame, dim_business: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Return violation counts for six star schema checks as `(check_sql, quantidade)`.

    The fact table is aggregated by join key before each dimension join to avoid skew from hot keys.
    """
    business_counts = fact.groupBy("business_key").agg(
        F.expr("count(*) AS sales"),
        F.expr("count_if(valor IS NULL OR valor <= 0) AS bad_amounts"),
        F.expr("count_if(avaliacao NOT BETWEEN 1 AND 5) AS bad_ratings"),
    )
    dim_keys = dim_business.selectExpr("business_key", "true AS stored")
    business_checks = business_counts.join(dim_keys, "business_key", "full").selectExpr(
        "sum(if(stored, 0, sales)) AS fato_sem_negocio",
        "sum(bad_amounts) AS fato_valor_invalido",
        "sum(bad_ratings) AS fato_avaliacao_fora_faixa",
        "count_if(sales IS NULL) AS dimensao_sem_fato",
    )
    unmatched_dates = (
        fact.groupBy("date_key").count().join(dim_time, "date_key", "anti")
    )
    date_check = unmatched_dates.selectExpr("sum(count) AS fato_sem_data")
    duplicate_check = fact.selectExpr(
        "count(*) - count(DISTINCT transaction_id) AS duplicados_transaction_id"
    )
    return union_all(
        counts.unpivot([], counts.columns, "check_sql", "quantidade")
        for counts in (business_checks, date_check, duplicate_check)
    ).fillna({"quantidade": 0})


def star_constraints(star: Star) -> DataFrame:
    """Validate unique and foreign key constraints, returning one result per `tabela` and rule.

    A null category key is also a violation, since the category mart excludes that business.
    """
    constraints = {
        "dim_category": [Unique("category_key"), Unique("categoria")],
        "dim_time": [Unique("date_key")],
        "dim_business": [
            Unique("business_key"),
            Unique("business_id"),
            ForeignKey("categoria_key", star.dim_category, "category_key"),
        ],
        "fact_sales": [
            Unique("sale_key"),
            Unique("transaction_id"),
            ForeignKey("business_key", star.dim_business, "business_key"),
            ForeignKey("date_key", star.dim_time, "date_key"),
        ],
    }
    return union_all(
        run_rules(getattr(star, name), rules).selectExpr(f"'{name}' AS tabela", "*")
        for name, rules in constraints.items()
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count as `(tabela, registros)`, without reading Parquet columns."""
    return union_all(
        df.agg(F.lit(name).alias("tabela"), F.expr("count(*) AS registros"))
        for name, df in tables.items()
    )


def layer_lineage(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `(camada, tabela, registros)` for each table in `LAYERS`; missing tables report 0."""
    return union_all(
        (tables[name] if name in tables else spark.range(0)).selectExpr(
            f"'{layer}' AS camada", f"'{name}' AS tabela", "count(*) AS registros"
        )
        for name, layer in LAYERS.items()
    )


def businesses_without_sales(dim_business: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the businesses with no matching rows in the fact table."""
    unmatched = dim_business.join(
        fact.select("business_key").distinct(), "business_key", "anti"
    )
    return unmatched.select(
        "business_key",
        "business_id",
        "nome",
        "categoria",
        "cidade",
        "estado",
        "data_abertura",
    )


def detect_dimension_drift(businesses: DataFrame, dim_business: DataFrame) -> DataFrame:
    """Return one row per attribute that differs between a cleaned business and its dimension row.

    Loads are insert-only, so each difference is a stale value in the dimension.
    """
    stack_args = ", ".join(
        f"'{name}', stored.{name}, feed.{name}" for name in DRIFT_ATTRIBUTES
    )
    return (
        dim_business.alias("stored")
        .join(businesses.alias("feed"), "business_id")
        .selectExpr(
            "stored.business_key",
            "business_id",
            f"stack({len(DRIFT_ATTRIBUTES)}, {stack_args}) AS (atributo, valor_armazenado, valor_atual)",
        )
        .filter("valor_armazenado IS DISTINCT FROM valor_atual")
    )

"""Reports on raw sales excluded from the fact table, by rejection reason and by business."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.functions.columns import quoted
from vendaval.functions.dates import parse_moment
from vendaval.functions.numbers import parse_amount
from vendaval.operators.cleaning import Feeds
from vendaval.operators.joins import skew_safe_join, union_all
from vendaval.operators.ordering import deduplicate_keep_first
from vendaval.runtime.scratch import materialize


def rejected_sales(raw: Feeds) -> DataFrame:
    """Return the raw sales that cleaning rejects, with the first matching reason in `motivo`.

    The reasons are `sem_id`, `duplicado`, `data_invalida`, `valor_invalido` and `orfao`. Only
    duplicate ids are joined back to the feed, which often avoids shuffling its rows.
    """
    sales = raw.transactions
    duplicate_ids = materialize(
        sales.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(F.min("seq").alias("_first"), F.count("*").alias("_copies"))
        .filter("_copies > 1")
        .drop("_copies"),
        "repeated-ids",
    )
    flagged = skew_safe_join(
        sales, duplicate_ids, "transaction_id", "left", spread_by="seq"
    )
    business_ids = _flagged_ids(raw.businesses, "_known")
    flagged = skew_safe_join(
        flagged, business_ids, "business_id", "left", spread_by="seq", skew_of=sales
    )
    reason = F.coalesce(
        F.when(F.col("transaction_id").isNull(), "sem_id"),
        F.when(F.expr("seq > _first"), "duplicado"),
        _invalid_value_reason(),
        F.when(F.col("_known").isNull(), "orfao"),
    )
    columns = [quoted(name) for name in sales.columns]
    return flagged.select(*columns, reason.alias("motivo")).filter("motivo IS NOT NULL")


def quality_by_business(raw: Feeds) -> DataFrame:
    """Count accepted rows and rejections by reason for each business id in the sales feed.

    The duplicate count is the total minus rows without an id and first occurrences, which avoids
    joining rows to their duplicates.
    """
    id_statuses = raw.transactions.selectExpr(
        "business_id", "if(transaction_id IS NULL, 'sem_id', 'com_id') AS fate"
    )
    validation_statuses = deduplicate_keep_first(
        raw.transactions, "transaction_id"
    ).select(
        "business_id",
        F.coalesce(_invalid_value_reason(), F.lit("valida")).alias("fate"),
    )
    statuses = ("sem_id", "com_id", "data_invalida", "valor_invalido", "valida")
    return (
        union_all([id_statuses, validation_statuses])
        .groupBy("business_id")
        .agg(
            *(F.expr(f"count_if(fate = '{status}') AS {status}") for status in statuses)
        )
        .join(_flagged_ids(raw.businesses, "conhecido"), "business_id", "left")
        .fillna({"conhecido": False})
        .selectExpr(
            "business_id",
            "conhecido",
            "sem_id + com_id AS linhas",
            "sem_id",
            "com_id - data_invalida - valor_invalido - valida AS duplicadas",
            "data_invalida",
            "valor_invalido",
            "if(conhecido, 0, valida) AS orfas",
            "if(conhecido, valida, 0) AS aceitas",
        )
        .withColumn("taxa_rejeicao", F.expr("(linhas - aceitas) / linhas"))
    )


def orphan_sales(raw: Feeds, dim_business: DataFrame) -> DataFrame:
    """Return business ids in the raw sales, including null, that are not in the business feed.

    `ja_carregado` indicates whether a previous load already stored the business.
    """
    return (
        raw.transactions.groupBy("business_id")
        .agg(F.count("*").alias("qtd_vendas"), F.min("seq").alias("primeiro_seq"))
        .join(raw.businesses.select("business_id").distinct(), "business_id", "anti")
        .join(
            dim_business.selectExpr("business_id", "true AS ja_carregado"),
            "business_id",
            "left",
        )
        .fillna({"ja_carregado": False})
    )


def _invalid_value_reason() -> Column:
    is_invalid_amount = F.coalesce(parse_amount("valor") <= 0, F.lit(True))
    is_invalid_date = parse_moment("data_venda").isNull()
    return F.when(is_invalid_date, "data_invalida").when(
        is_invalid_amount, "valor_invalido"
    )


def _flagged_ids(businesses: DataFrame, flag_col: str) -> DataFrame:
    return businesses.select("business_id").distinct().withColumn(flag_col, F.lit(True))

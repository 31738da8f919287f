"""Deduplicate, parse and standardise the raw string-typed business and sales feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.functions.columns import quoted
from vendaval.functions.dates import parse_date, parse_moment
from vendaval.functions.numbers import parse_amount, parse_number, in_range_or_null
from vendaval.functions.tax_id import valid_tax_id
from vendaval.functions.text import tidy, title_case
from vendaval.operators.conform import normalize_headers
from vendaval.operators.joins import skew_safe_join
from vendaval.operators.ordering import deduplicate_keep_first

RATING_RANGE = (1, 5)
VALID_SALE = "data_venda IS NOT NULL AND valor > 0"

ColumnRules = Mapping[str, Callable[[str], Column]]


class Feeds(NamedTuple):
    """The business and sales feeds, raw or cleaned, each ordered by its `seq` column."""

    businesses: DataFrame
    transactions: DataFrame


def _normalize_upper(name: str) -> Column:
    return F.upper(tidy(name))


BUSINESS_TEXT_RULES: ColumnRules = {
    "nome": lambda name: title_case(tidy(name)),
    "categoria": tidy,
    "setor": tidy,
    "cidade": tidy,
    "estado": _normalize_upper,
    "endereco": tidy,
}

BUSINESS_RULES: ColumnRules = {
    **BUSINESS_TEXT_RULES,
    "cnpj": valid_tax_id,
    "data_abertura": parse_date,
    "num_funcionarios": parse_number,
}

SALE_RULES: ColumnRules = {
    "data_venda": parse_moment,
    "valor": parse_amount,
    "quantidade": parse_number,
    "forma_pagamento": _normalize_upper,
    "canal": _normalize_upper,
    "avaliacao": lambda name: in_range_or_null(parse_number(name), *RATING_RANGE),
}


def standardize(df: DataFrame, rules: ColumnRules) -> DataFrame:
    """Apply each rule to its column, if present. Columns without a rule are left unchanged."""
    return df.withColumns(
        {name: rules[name](name) for name in df.columns if name in rules}
    )


def clean_businesses(raw_df: DataFrame) -> DataFrame:
    """Keep and standardise the first record per business. Invalid values become null, not errors."""
    return standardize(
        deduplicate_keep_first(normalize_headers(raw_df), "business_id"), BUSINESS_RULES
    )


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    """Standardise raw sales and keep those with a valid date and a positive amount."""
    # The explode blocks predicate pushdown, which would make Spark parse every value twice.
    is_valid = F.expr(f"explode(array({VALID_SALE}))")
    flagged_sales = standardize(sales, SALE_RULES).withColumn("_valid", is_valid)
    return flagged_sales.filter("_valid").drop("_valid")


def deduplicate_and_standardize_sales(raw_df: DataFrame) -> DataFrame:
    """Keep and standardise the first record per transaction, including invalid ones."""
    return standardize(
        deduplicate_keep_first(normalize_headers(raw_df), "transaction_id"), SALE_RULES
    )


def clean_transactions(raw_df: DataFrame, *, sift: bool = False) -> DataFrame:
    """Keep and standardise the first record per transaction, then drop invalid sales.

    Deduplication runs first, so a sale with an invalid first record is dropped even if a later
    duplicate is valid. `sift` is passed to `deduplicate_keep_first`.
    """
    return filter_valid_sales(
        deduplicate_keep_first(normalize_headers(raw_df), "transaction_id", sift=sift)
    )


def get_accepted_sales(raw_feeds: Feeds) -> DataFrame:
    """Return the cleaned sales eligible for the fact table: those matching the business feed."""
    business_ids = (
        normalize_headers(raw_feeds.businesses).select("business_id").distinct()
    )
    raw_sales = normalize_headers(raw_feeds.transactions)
    sales = clean_transactions(raw_sales)
    accepted = skew_safe_join(
        sales, business_ids, "business_id", "semi", spread_by="seq", skew_of=raw_sales
    )
    return accepted.select([quoted(name) for name in sales.columns])


def deduplicate_with_stats(
    df: DataFrame, key: str, order_col: str = "seq"
) -> DataFrame:
    """Return the first row for each non-null `key`, with duplicate statistics.

    `copias` is the row count per key. `divergente` flags keys whose rows differ in any column
    other than `order_col`, which holds exactly when the min and max of their value structs differ.
    """
    value_cols = [quoted(name) for name in df.columns if name not in (key, order_col)]
    value_struct = F.struct(*value_cols)
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(F.hash(key), key)
        .agg(
            F.min_by(F.struct(order_col, *value_cols), order_col).alias("first"),
            F.count("*").alias("copias"),
            (F.min(value_struct) != F.max(value_struct)).alias("divergente"),
        )
        .select(key, "first.*", "copias", "divergente")
    )

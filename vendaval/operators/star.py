"""Build the star schema: a sales fact table and its time, business and category dimensions."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval import schemas
from vendaval.functions.columns import quoted
from vendaval.functions.dates import calendar_columns, date_key
from vendaval.functions.numbers import unit_price
from vendaval.functions.regions import state_region
from vendaval.operators.cleaning import (
    Feeds,
    get_accepted_sales,
    clean_businesses,
    clean_transactions,
)
from vendaval.operators.conform import conform_to_schema, normalize_headers
from vendaval.operators.joins import fits_broadcast, skew_safe_join
from vendaval.operators.ordering import add_row_numbers
from vendaval.runtime.scratch import materialize
from vendaval.runtime.session import run_concurrently

# Business attributes denormalized into the wide sales table.
WIDE_ATTRIBUTES = ("nome", "cnpj", "categoria", "cidade", "estado", "regiao")


class Star(NamedTuple):
    """The four tables of the star schema."""

    dim_category: DataFrame
    dim_time: DataFrame
    dim_business: DataFrame
    fact_sales: DataFrame


def categories(businesses: DataFrame) -> DataFrame:
    """Return one row per category of the cleaned businesses, with its first business's sector."""
    return businesses.groupBy("categoria").agg(F.min_by("setor", "seq").alias("setor"))


def build_dim_category(businesses: DataFrame) -> DataFrame:
    """Build the category dimension, assigning surrogate keys from 1 in alphabetical order."""
    keyed = add_row_numbers(categories(businesses), ["categoria"], "category_key")
    return keyed.select(schemas.DIM_CATEGORY.names)


def build_dim_time(sales: DataFrame) -> DataFrame:
    """Build the time dimension from the distinct dates of cleaned sales. Gaps are not filled."""
    days = sales.selectExpr("date(data_venda) AS day").distinct()
    return days.withColumns(calendar_columns("day")).drop("day")


def keyed_businesses(raw_businesses: DataFrame) -> DataFrame:
    """Clean the businesses and assign `business_key` from 1 in feed order."""
    normalized = normalize_headers(raw_businesses)
    return add_row_numbers(
        clean_businesses(normalized), ["seq"], "business_key", like=normalized
    )


def key_feeds(
    raw: Feeds,
    key_businesses: Callable[[DataFrame], DataFrame] = keyed_businesses,
    *,
    number_sales: bool = True,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> Feeds:
    """Assign surrogate keys to the businesses and accepted sales, materializing the sales once.

    `key_businesses` must return only the businesses in the raw feed, each with its `business_key`.
    If the businesses are small enough to broadcast, both feeds are processed concurrently.
    Otherwise businesses are processed first, so that a single shuffle of the sales both drops
    orphans and adds the business key.

    `store` makes that write a persistent Parquet table, which always includes the business key.
    """
    raw = Feeds(*(normalize_headers(feed).drop("business_key") for feed in raw))

    def write_sales(sales: DataFrame) -> DataFrame:
        save = store or materialize
        if number_sales:
            return add_row_numbers(
                sales, ["seq"], "sale_key", like=raw.transactions, store=save
            )
        return save(sales)

    if store is None and fits_broadcast(raw.businesses.select("business_id")):
        jobs = (
            lambda: key_businesses(raw.businesses),
            lambda: write_sales(get_accepted_sales(raw)),
        )
        return Feeds(*run_concurrently(raw.businesses.sparkSession, *jobs))
    businesses = key_businesses(raw.businesses)
    sales = clean_transactions(
        raw.transactions, sift=not fits_broadcast(raw.transactions)
    )
    return Feeds(
        businesses, write_sales(_with_business_key(sales, businesses, raw.transactions))
    )


def build_dim_business(businesses: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Build the business dimension from keyed businesses, adding the region and category key."""
    category_keys = dim_category.selectExpr(
        "categoria", "category_key AS categoria_key"
    )
    attributes = conform_to_schema(businesses, schemas.DIM_BUSINESS).drop(
        "categoria_key"
    )
    return (
        skew_safe_join(
            attributes, category_keys, "categoria", "left", spread_by="business_key"
        )
        .withColumn("regiao", state_region("estado"))
        .select(schemas.DIM_BUSINESS.names)
    )


def build_fact_sales(keyed_feeds: Feeds, batch_id: str) -> DataFrame:
    """Build the fact table from the output of `key_feeds`. Here `ticket_medio` is the unit price."""
    businesses, sales = keyed_feeds
    if "business_key" not in sales.columns:
        sales = _with_business_key(sales, businesses, sales)
    quantity = "quantidade" if "quantidade" in sales.columns else F.lit(None)
    facts = sales.withColumns(
        {
            "date_key": date_key("data_venda"),
            "ticket_medio": unit_price("valor", quantity),
            "batch_id": F.lit(batch_id),
        }
    )
    return conform_to_schema(facts, schemas.FACT_SALES)


def sales_wide(star: Star) -> DataFrame:
    """Denormalize sales that have a known date, adding business, sector and calendar columns.

    Sales with no matching business are kept with null attributes. The sector is joined on the
    category name rather than the category key.
    """
    businesses = star.dim_business.select("business_key", *WIDE_ATTRIBUTES)
    sectors = star.dim_category.select("categoria", "setor")
    wide = skew_safe_join(
        star.fact_sales, businesses, "business_key", "left", spread_by="sale_key"
    )
    wide = skew_safe_join(wide, sectors, "categoria", "left", spread_by="sale_key")
    wide = skew_safe_join(
        wide, star.dim_time, "date_key", spread_by="sale_key", skew_of=star.fact_sales
    )
    time_columns = [name for name in schemas.DIM_TIME.names if name != "date_key"]
    return wide.select(
        *schemas.FACT_SALES.names, *WIDE_ATTRIBUTES, "setor", *time_columns
    )


def _with_business_key(
    sales: DataFrame, businesses: DataFrame, skew_of: DataFrame
) -> DataFrame:
    business_keys = businesses.select("business_id", "business_key")
    joined = skew_safe_join(
        sales, business_keys, "business_id", spread_by="transaction_id", skew_of=skew_of
    )
    return joined.select(*map(quoted, sales.columns), "business_key")

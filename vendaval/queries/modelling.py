"""Build the star schema from the raw feeds, or merge the feeds into an existing one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendaval.operators import star
from vendaval.operators.cleaning import get_accepted_sales, clean_businesses
from vendaval.plans import load, merge
from vendaval.plans.incremental import MonthlyRevenue, upsert_fact
from vendaval.queries.sandbox import clone_workspace
from vendaval.runtime import clock, scratch
from vendaval.runtime.session import run_concurrently
from vendaval.sources.dataset import read_feeds, read_warehouse_tables, read_table


def build_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension from the business feed."""
    return star.build_dim_category(
        clean_businesses(read_table(spark, data_dir, "raw_businesses"))
    )


def build_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from the dates that have an accepted sale."""
    return star.build_dim_time(get_accepted_sales(read_feeds(spark, data_dir)))


def build_dim_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the business dimension, with consecutive surrogate keys in feed order."""
    businesses = star.keyed_businesses(read_table(spark, data_dir, "raw_businesses"))
    return star.build_dim_business(businesses, star.build_dim_category(businesses))


def build_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from accepted sales, with consecutive surrogate keys in feed order."""
    batch_id = clock.batch_id()
    feeds = read_feeds(spark, data_dir)
    pruned_feeds = feeds._replace(
        businesses=feeds.businesses.select("seq", "business_id")
    )
    return star.build_fact_sales(star.key_feeds(pruned_feeds), batch_id)


def merge_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's new categories and return the dimension with new rows flagged `novo`."""
    table = clone_workspace(spark, data_dir).warehouse["dim_category"]
    existing_df = table.read()
    businesses = clean_businesses(read_table(spark, data_dir, "raw_businesses"))
    merge.merge_categories(table, scratch.materialize(star.categories(businesses)))
    return merge.flag_new_rows(table.read(), existing_df, "category_key")


def merge_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's new dates and return the dimension with new rows flagged `novo`."""
    table = clone_workspace(spark, data_dir).warehouse["dim_time"]
    existing_df = table.read()
    merge.merge_dates(table, scratch.materialize(build_dim_time(spark, data_dir)))
    return merge.flag_new_rows(table.read(), existing_df, "date_key")


def merge_dim_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's new businesses and return the dimension with new rows flagged `novo`."""
    warehouse = clone_workspace(spark, data_dir).warehouse
    existing_df = warehouse["dim_business"].read()
    load.merge_business_feed(warehouse, read_table(spark, data_dir, "raw_businesses"))
    return merge.flag_new_rows(
        warehouse["dim_business"].read(), existing_df, "business_key"
    )


def refresh_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the fact table with the feed's sales, using the stored keys, and return it."""
    warehouse = clone_workspace(spark, data_dir).warehouse
    load.refresh_fact(warehouse, read_feeds(spark, data_dir))
    return warehouse["fact_sales"].read()


def upsert_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the fact table and return it with each row's action (`acao`)."""
    return upsert_fact(
        clone_workspace(spark, data_dir).warehouse, read_feeds(spark, data_dir)
    )


def refresh_monthly_mart_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new sales, including late-arriving ones, to the monthly revenue mart and return it."""
    fact, dim_time = read_warehouse_tables(spark, data_dir, "fact_sales", "dim_time")
    mart = MonthlyRevenue(spark, scratch.new_folder(spark, "monthly-revenue"))
    sales = get_accepted_sales(read_feeds(spark, data_dir))
    _, batch = run_concurrently(
        spark,
        lambda: mart.rebuild(fact, dim_time),
        lambda: scratch.materialize(
            sales.select("transaction_id", "data_venda", "valor")
        ),
    )
    mart.add(batch, fact)
    return mart.read()

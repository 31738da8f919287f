"""Standardization, deduplication and validation of the two raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval.functions.dates import parse_moment
from vendaval.functions.numbers import parse_amount, parse_number, in_range_or_null
from vendaval.functions.regions import state_region
from vendaval.functions.tax_id import is_valid_tax_id, tax_id_digits
from vendaval.operators import cleaning, linking, rejections
from vendaval.plans.quality import (
    clean_business_feed,
    clean_sales_feed,
    quarantine_sales,
)
from vendaval.runtime import scratch
from vendaval.sources.dataset import read_feeds, read_warehouse_tables, read_table
from vendaval.sources.stored_table import StoredTable


def clean_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one standardized, typed row per business and log how many rows were removed."""
    cleaned = clean_business_feed(read_table(spark, data_dir, "raw_businesses"))
    return _move_column_first("business_id", cleaned.rows)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's first record, typed, if it is valid; log how many rows were removed."""
    cleaned = clean_sales_feed(read_table(spark, data_dir, "raw_transactions"))
    return _move_column_first("transaction_id", cleaned.rows)


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's first raw record, its record count and whether duplicates conflict."""
    sales = read_table(spark, data_dir, "raw_transactions")
    return cleaning.deduplicate_with_stats(sales, "transaction_id")


def normalize_business_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace and case in each business record's text columns and add its region."""
    rules = cleaning.BUSINESS_TEXT_RULES
    businesses = read_table(spark, data_dir, "raw_businesses").select("seq", *rules)
    return cleaning.standardize(businesses, rules).withColumn(
        "regiao", state_region("estado")
    )


def validate_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business record's tax id digits, a validity flag, and the id if it is valid."""
    validated_df = read_table(spark, data_dir, "raw_businesses").select(
        "seq",
        tax_id_digits("cnpj").alias("digitos"),
        is_valid_tax_id("cnpj").alias("valido"),
    )
    return validated_df.withColumn("cnpj", F.expr("if(valido, digitos, NULL)"))


def parse_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw sale's date as a timestamp without time zone, or null if unparseable."""
    sales = read_table(spark, data_dir, "raw_transactions")
    return sales.select("seq", parse_moment("data_venda").alias("data_venda"))


def parse_sale_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw sale's amount as a number, or null if unparseable."""
    sales = read_table(spark, data_dir, "raw_transactions")
    return sales.select("seq", parse_amount("valor").alias("valor"))


def parse_units_and_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw sale's units and rating as numbers; flag and null ratings outside 1 to 5."""
    parsed_df = read_table(spark, data_dir, "raw_transactions").select(
        "seq",
        parse_number("quantidade").alias("quantidade"),
        parse_number("avaliacao").alias("nota"),
    )
    return (
        parsed_df.withColumn(
            "avaliacao", in_range_or_null("nota", *cleaning.RATING_RANGE)
        )
        .withColumn("fora_da_faixa", F.expr("nota IS DISTINCT FROM avaliacao"))
        .drop("nota")
    )


def quarantine_rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the raw sales rejected from the fact table, each with its reason."""
    table = StoredTable(spark, scratch.new_folder(spark, "quarantine"))
    quarantine_sales(read_feeds(spark, data_dir), table)
    return table.read()


def quality_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each business's rejected sales by rejection reason."""
    return rejections.quality_by_business(read_feeds(spark, data_dir))


def find_orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business ids referenced by raw sales but missing from the business feed."""
    tables = read_warehouse_tables(spark, data_dir, "dim_business")
    return rejections.orphan_sales(read_feeds(spark, data_dir), *tables)


def link_duplicate_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group business ids that are transitively linked by a shared tax id, e-mail or phone."""
    return linking.link_businesses(read_table(spark, data_dir, "raw_businesses"))


def _move_column_first(column: str, df: DataFrame) -> DataFrame:
    return df.select(column, *(name for name in df.columns if name != column))

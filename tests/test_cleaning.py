"""Tests for cleaning and conforming tables with non-standard schemas."""

from datetime import date, datetime

from tests.compare import assert_rows_equal
from vendaval import schemas
from vendaval.operators import cleaning
from vendaval.operators.conform import conform_to_schema
from vendaval.plans import quality
from vendaval.runtime.session import create_local_dataframe
from vendaval.sources.dataset import read_feeds
from vendaval.sources.stored_table import StoredTable


def test_headers_are_normalised_and_unknown_columns_pass_through(spark):
    schema = "seq long, ` Business_ID ` string, NOME string, `Obs.` string"
    raw_df = create_local_dataframe(
        spark, [(2, "B1", "later", ""), (1, "B1", " lava-rápido  ME", " x ")], schema
    )
    cleaned_df = cleaning.clean_businesses(raw_df)
    assert cleaned_df.columns == ["seq", "business_id", "nome", "obs."]
    assert_rows_equal(cleaned_df, [(1, "B1", "Lava-Rápido Me", " x ")])


def test_payment_and_channel_columns_are_optional(spark):
    schema = "seq long, TRANSACTION_ID string, Data_Venda string, valor string"
    raw_df = create_local_dataframe(spark, [(1, "T1", "5/1/2024", "12,5")], schema)
    assert_rows_equal(
        cleaning.clean_transactions(raw_df), [(1, "T1", datetime(2024, 1, 5), 12.5)]
    )


def test_sale_is_dropped_when_first_occurrence_is_invalid(spark, odd_dir):
    accepted_df = cleaning.get_accepted_sales(read_feeds(spark, odd_dir)).select(
        "transaction_id"
    )
    assert_rows_equal(accepted_df, zip(["T1", "T3", "", "T9", "OLD1", "T11"]))


def test_removed_rows_are_reported(spark, odd_dir, tmp_path):
    feeds = read_feeds(spark, odd_dir)
    assert quality.clean_business_feed(feeds.businesses).removed == 3
    assert quality.clean_sales_feed(feeds.transactions)[1:] == (11, 4)
    counts_by_reason = {
        "sem_id": 2,
        "duplicado": 3,
        "data_invalida": 2,
        "valor_invalido": 4,
        "orfao": 3,
    }
    assert (
        quality.quarantine_sales(feeds, StoredTable(spark, tmp_path))
        == counts_by_reason
    )


def test_uncastable_values_become_null(spark):
    rows = [
        ("9007199254740993", 3.0, True, "1.5", date(2024, 1, 5), "5/1/2024", "extra"),
        (" 10.0 ", 7.5, False, "NaN", None, "31/02/2024", "extra"),
        ("x", 1e10, None, "2f", None, None, "extra"),
        ("1.5", float("nan"), None, None, None, None, "extra"),
    ]
    source_schema = "key string, staff double, flag boolean, x string, text date, day string, other string"
    target_schema = schemas.struct(
        key=schemas.LONG,
        staff=schemas.INT,
        flag=schemas.INT,
        x=schemas.DOUBLE,
        text=schemas.TEXT,
        day=schemas.DATE,
        absent=schemas.TEXT,
    )
    conformed_df = conform_to_schema(
        create_local_dataframe(spark, rows, source_schema), target_schema
    )
    assert conformed_df.schema == target_schema
    expected = [
        (9007199254740993, 3, 1, 1.5, "2024-01-05", date(2024, 1, 5), None),
        (10, None, 0, None, None, None, None),
        *[(None,) * 7] * 2,
    ]
    assert_rows_equal(conformed_df, expected)

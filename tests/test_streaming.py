"""Tests that streaming output matches batch output regardless of micro-batching or restarts."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from vendaval.operators.cleaning import clean_transactions
from vendaval.operators.quality import RESULT_COLUMNS
from vendaval.plans.merge import flag_new_rows
from vendaval.queries import modelling_sql, streams_sql
from vendaval.queries.sandbox import clone_workspace
from vendaval.sources.dataset import read_feeds
from vendaval.sources.stored_table import StoredTable
from vendaval.streaming import jobs
from vendaval.streaming.runner import run_available_now, read_inbox, replay


@pytest.fixture
def raw(spark, odd_dir):
    return read_feeds(spark, odd_dir)


def test_crash_after_batch_write_creates_no_duplicates(spark, raw, tmp_path):
    sales_df = raw.transactions
    inbox, checkpoint, table_path = (
        str(tmp_path / name) for name in ("inbox", "checkpoint", "table")
    )

    def run_stream(table: StoredTable) -> None:
        job = jobs.clean_transactions(read_inbox(spark, inbox, sales_df.schema), table)
        run_available_now(spark, job, checkpoint)

    def fail_after_batch_write() -> None:
        if StoredTable(spark, table_path).includes(0):
            raise OSError("lost")

    sales_df.filter("seq < 10").write.parquet(f"{inbox}/first")
    with pytest.raises(StreamingQueryException):
        run_stream(StoredTable(spark, table_path, on_change=fail_after_batch_write))
    sales_df.filter("seq >= 10").write.parquet(f"{inbox}/second")
    run_stream(StoredTable(spark, table_path))
    assert_rows_equal(
        StoredTable(spark, table_path).read(),
        collect_rows(clean_transactions(sales_df)),
    )

    checkpoint = str(tmp_path / "another-checkpoint")
    with pytest.raises(StreamingQueryException, match="is ahead of this stream"):
        run_stream(StoredTable(spark, table_path))


def test_quality_monitor_handles_out_of_order_batches(spark, odd_dir, raw, tmp_path):
    table = StoredTable(spark, tmp_path / "checks")
    reversed_df = raw.transactions.selectExpr("*", "-seq AS arrival")
    job = partial(jobs.monitor_quality, raw_businesses=raw.businesses, table=table)
    replay(reversed_df, "arrival", job, str(tmp_path), deliveries=4)
    assert table.current().batch == 3
    assert_matches_sql(
        table.read().select(*RESULT_COLUMNS), odd_dir, streams_sql.SALES_CHECKS
    )


def test_single_micro_batch_of_businesses_matches_batch_merge(
    spark, odd_dir, raw, tmp_path
):
    warehouse = clone_workspace(spark, odd_dir).warehouse
    original_df = warehouse["dim_business"].read()
    job = partial(jobs.merge_businesses, warehouse=warehouse)
    for attempt in ("first", "repeated"):
        replay(raw.businesses, "seq", job, str(tmp_path / attempt), deliveries=1)
    merged_df = flag_new_rows(
        warehouse["dim_business"].read(), original_df, "business_key"
    )
    assert_matches_sql(merged_df, odd_dir, modelling_sql.MERGED_DIM_BUSINESS)


def test_starting_stream_preserves_session_config(spark, raw, tmp_path):
    original_config = spark.conf.getAll
    replay(
        raw.businesses,
        "seq",
        lambda df: df.writeStream.format("noop"),
        str(tmp_path),
        1,
    )
    assert spark.conf.getAll == original_config

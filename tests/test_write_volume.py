"""Tests for output compression and the shuffle volume of sales data."""

import gzip
from contextlib import nullcontext
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, collect_rows
from vendaval import schemas
from vendaval.operators.cleaning import get_accepted_sales
from vendaval.operators.ordering import deduplicate_keep_first
from vendaval.operators.star import key_feeds
from vendaval.plans.etl import Workspace, resume_etl, run_etl
from vendaval.plans.extract import Inputs
from vendaval.plans.load import LoadStoppedError
from vendaval.plans.transform import transform
from vendaval.runtime import scratch
from vendaval.sources.csv_files import read_csv
from vendaval.sources.dataset import read_feeds
from vendaval.sources.stored_table import StoredTable
from vendaval.sources.table_folder import TableFolder


def read_csv_headers(directory: str) -> set[str]:
    part_files = Path(directory).glob("part-*")
    return {
        gzip.decompress(path.read_bytes()).decode().partition("\n")[0]
        for path in part_files
    }


def read_compression_codecs(
    directory: Path, pattern: str = "part-*.parquet"
) -> set[str]:
    footers = map(pq.read_metadata, directory.rglob(pattern))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    records_written = metric.get().value() if metric.isDefined() else 0
    return records_written + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


def test_compressed_csv_preserves_header_and_values(spark, odd_dir, tmp_path):
    sales_df = read_feeds(spark, odd_dir).transactions
    TableFolder(spark, tmp_path, "csv", compact=True).save(
        {"all": sales_df, "none": sales_df.limit(0)}
    )
    folder = TableFolder(spark, tmp_path, "csv")
    assert_rows_equal(folder.read("all"), collect_rows(sales_df))
    for name in ("all", "none"):
        assert read_csv_headers(folder.location(name)) == {",".join(sales_df.columns)}


def test_stored_tables_use_zstd_compression(spark, tmp_path):
    StoredTable(spark, tmp_path).replace(spark.range(100))
    assert read_compression_codecs(tmp_path) == {"ZSTD"}


def test_csv_reader_supports_gzip_and_compresses_scratch_copy(spark, tmp_path):
    (tmp_path / "notes.csv.gz").write_bytes(gzip.compress(b'id,note\n1,"two\nlines"\n'))
    assert collect_rows(read_csv(spark, str(tmp_path))) == [(1, "1", "two\nlines")]
    assert read_compression_codecs(
        Path(scratch.shared_folder(spark)), "csv-lines-*/part-*"
    ) == {"ZSTD"}


def test_workspace_compresses_csv_by_default(spark, tmp_path):
    processed = Workspace(spark, tmp_path, "csv").processed
    processed.save({"small": spark.range(3)})
    Workspace(spark, tmp_path, "csv", compact=False).processed.save(
        {"plain": spark.range(3)}
    )
    assert read_csv_headers(processed.location("small")) == {"id"}
    assert {
        path.suffix for path in Path(processed.location("plain")).glob("part-*")
    } == {".csv"}


def test_transform_to_csv_compresses_intermediate_sales(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "scope", nullcontext)
    monkeypatch.setattr(
        scratch, "new_folder", lambda *_: str(tmp_path / "scratch" / uuid4().hex)
    )
    processed = Workspace(spark, tmp_path, "csv").processed
    transform(read_feeds(spark, odd_dir), processed)
    part_files = (tmp_path / "scratch").rglob("part-*.parquet")
    (sales_dir,) = {
        path.parent
        for path in part_files
        if "transaction_id" in pq.read_schema(path).names
    }
    assert read_compression_codecs(sales_dir) == {"ZSTD"}
    assert read_csv_headers(processed.location("fact_sales")) == {
        ",".join(schemas.FACT_SALES.names)
    }


def test_resumed_run_writes_only_compressed_tables(spark, odd_dir, tmp_path):
    inputs = Inputs(tables=read_feeds(spark, odd_dir))
    with pytest.raises(LoadStoppedError):
        run_etl(Workspace(spark, tmp_path), inputs, should_stop=lambda: True)
    assert resume_etl(Workspace(spark, tmp_path)) == 6
    assert [
        read_compression_codecs(tmp_path / layer)
        for layer in ("raw", "processed", "warehouse")
    ] == [{"ZSTD"}] * 3


def test_unique_sales_are_shuffled_only_for_business_join(
    spark, small_dir, no_broadcast
):
    raw = read_feeds(spark, small_dir)
    sales_df = key_feeds(raw, number_sales=False, store=lambda df: df).transactions
    num_rows = len(sales_df.collect())
    assert (
        num_rows
        <= count_shuffled_rows(sales_df._jdf.queryExecution().executedPlan())
        < 1.5 * num_rows
    )
    assert_rows_equal(
        sales_df.drop("business_key"), collect_rows(get_accepted_sales(raw))
    )


@pytest.mark.parametrize(
    "key", ["id", "id % 900", "if(id % 3 = 0, 0, nullif(id % 700, 5))"]
)
def test_sift_option_does_not_change_deduplication_result(spark, key):
    df = spark.range(1000).selectExpr("-id AS seq", f"string({key}) AS code")
    assert_rows_equal(
        deduplicate_keep_first(df, "code", sift=True),
        collect_rows(deduplicate_keep_first(df, "code")),
    )

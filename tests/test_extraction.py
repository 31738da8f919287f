"""Test CSV and API extraction against a sequential reference reader. Malformed inputs are synthetic."""

import csv
import io
import itertools
import json
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests import brute_force, odd_data
from tests.compare import assert_rows_equal, collect_rows
from vendaval import schemas
from vendaval.plans.extract import FAILURES_TABLE, Inputs, extract
from vendaval.queries import extraction, streams
from vendaval.runtime.clock import utc_now
from vendaval.sources import api_feeds, csv_feeds
from vendaval.sources.csv_files import read_csv
from vendaval.sources.table_folder import TableFolder


@pytest.fixture(params=["odd_dir", "empty_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def random_csv(seed: int, num_records: int, tokens: list[str]) -> str:
    rng = random.Random(seed)
    header = rng.sample([*schemas.RECORD_FIELDS, "extra"], rng.randint(2, 8))
    content = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        content, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(rng.choice([name, f" {name.upper()} "]) for name in header)
    for _ in range(num_records):
        num_fields = len(header) + rng.choice([0, 0, 0, -1, 1])
        writer.writerow(
            "".join(rng.choices(tokens, k=rng.randint(0, 3))) for _ in range(num_fields)
        )
    return rng.choice(["", "\ufeff"]) + content.getvalue()


def serve_from_files(root_dir, feeds: dict[str, list[dict]], page_size: int) -> str:
    """Write each API page to a file named after its URL and query string; return the base `file:` URL."""
    (root_dir / "api" / "v1").mkdir(parents=True)
    for feed, records in feeds.items():
        for offset in range(0, len(records) + 1, page_size):
            url = api_feeds.PAGE_URL.format(
                base=root_dir, feed=feed, offset=offset, limit=page_size
            )
            (root_dir / url).write_text(
                json.dumps(records[offset : offset + page_size])
            )
    return root_dir.as_uri()


def test_csv_records_match_reference(spark, data_dir):
    actual = extraction.extract_csv_feeds(spark, data_dir).drop("data_ingestao")
    assert_rows_equal(
        actual, brute_force.flatten_drops(brute_force.csv_drops(data_dir))
    )


def test_random_csv_files_match_reference_parser(spark):
    tokens = ["a", "é", " ", ",", '"', "\n", "\r\n", "\\", "NA", "'"]
    contents = {seed: random_csv(seed, 20, tokens) for seed in range(100)}
    contents[100] = 'nome\n"' + 'x""\n' * 20_000 + '"'
    rows = [
        (drop_id, "businesses.csv", content) for drop_id, content in contents.items()
    ]
    actual = csv_feeds.parse_files(spark.createDataFrame(rows, schemas.DELIVERED_FILES))
    drops = {
        key: {"businesses": brute_force.parse_csv_records(text)}
        for key, text in contents.items()
    }
    assert_rows_equal(actual, brute_force.flatten_drops(drops))


def test_api_records_and_failures_match_reference(spark, data_dir):
    drops, failures = brute_force.extract_api_drops(
        brute_force.read_parquet_rows(data_dir, "api_pages")
    )
    actual = extraction.extract_api_feeds(spark, data_dir).drop("data_ingestao")
    assert_rows_equal(actual, brute_force.flatten_drops(drops))
    assert_rows_equal(extraction.failed_api_requests(spark, data_dir), failures)


def test_page_body_must_be_valid_json_array_of_objects(spark):
    bodies = [
        "",
        "null",
        "[",
        "[1]",
        "[null]",
        '[""]',
        "[[]]",
        "{}",
        "[] x",
        "[][]",
        "[{},]",
    ]
    bodies += [
        "[{'nome': 'a'}]",
        '[{"nome": "a"}',
        '"[]"',
        " [ ] \n",
        '[{}, {"nome": "\\u00e9"}]',
    ]
    bodies += ['[{}],"error":"timeout"', '[{}],"closed":true} junk', '[{"nome": NaN}]']
    bodies += ['[],"page":[]', '[],"more":[]', "[]}}", '[]},"parts":{"page":[]']
    pages = [
        (drop_id, feed, 0, 5, body)
        for drop_id, body in enumerate(bodies)
        for feed in brute_force.FEEDS
    ]
    drops, failures = brute_force.extract_api_drops(pages)
    paged_feeds = api_feeds.PagedFeeds(spark.createDataFrame(pages, schemas.API_PAGES))
    assert len(drops) == 2
    assert_rows_equal(paged_feeds.failures(), failures)
    assert_rows_equal(paged_feeds.records(), brute_force.flatten_drops(drops))


def test_oversized_pages_keep_record_numbers_consecutive(spark):
    pages = [
        (
            drop_id,
            feed,
            2 * page,
            2,
            json.dumps([{"nome": f"{page}.{i}"} for i in range(size)]),
        )
        for drop_id in (1, 2, 2)
        for feed in brute_force.FEEDS
        for page, size in enumerate([3, 2, 5, 1, 4])
    ]
    paged_feeds = api_feeds.PagedFeeds(spark.createDataFrame(pages, schemas.API_PAGES))
    assert_rows_equal(
        paged_feeds.records(),
        brute_force.flatten_drops(brute_force.extract_api_drops(pages)[0]),
    )
    assert {row.registros for row in paged_feeds.sizes().collect()} == {11}


def test_records_share_utc_ingestion_timestamp_truncated_to_seconds(spark, odd_dir):
    started_at = utc_now().timestamp()
    records = extraction.extract_csv_feeds(spark, odd_dir)
    ((micros,),) = records.select(F.unix_micros("data_ingestao")).distinct().collect()
    assert micros % 10**6 == 0 and started_at <= micros / 10**6 <= utc_now().timestamp()


def test_auto_mode_selects_one_source_per_drop(spark, data_dir):
    expected = [
        (
            (drop_id, source, "OK", *(len(feeds[feed]) for feed in brute_force.FEEDS))
            if feeds
            else (drop_id, source, "ERRO", None, None)
        )
        for drop_id, (source, feeds) in brute_force.extract_auto_drops(data_dir).items()
    ]
    assert_rows_equal(extraction.extract_auto_source(spark, data_dir), expected)


def test_drop_order_is_preserved_without_broadcast_joins(
    spark, medium_dir, no_broadcast, settings
):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        sales = extract(
            spark, extraction.get_drop_inputs(spark, medium_dir)
        ).feeds.transactions
        actual = [
            sale_id
            for _, sale_id in sorted(
                collect_rows(sales.select("seq", "transaction_id"))
            )
        ]
    drops = [
        feeds
        for _, feeds in brute_force.extract_auto_drops(medium_dir).values()
        if feeds
    ]
    assert actual == [
        sale.get("transaction_id") for drop in drops for sale in drop["transactions"]
    ]


def test_sequence_numbers_are_unique_across_many_drops(spark, settings):
    files_df = spark.range(250_000).selectExpr(
        "id AS drop_id",
        "explode(array('businesses.csv', 'transactions.csv')) AS file_name",
        "'business_id\\nB1' AS content",
    )
    with settings({"spark.sql.shuffle.partitions": 4}):
        sales = extract(spark, Inputs(files=files_df)).feeds.transactions
        assert collect_rows(sales.selectExpr("count(DISTINCT seq)")) == [(250_000,)]


def test_streaming_ingest_stages_records_exactly_once(spark, data_dir):
    expected = []
    for drop_id, feeds in brute_force.csv_drops(data_dir).items():
        for feed, records in feeds.items():
            if ids := [record.get(schemas.FEED_IDS[feed]) for record in records]:
                expected.append(
                    (drop_id, feed, len(ids), ids.count(None), len(set(ids) - {None}))
                )
    assert_rows_equal(streams.stream_ingest_staging(spark, data_dir), expected)


def test_failed_drops_are_saved_and_logged(spark, odd_dir, tmp_path, caplog):
    raw_folder = TableFolder(spark, tmp_path, "csv")
    ingested_at = datetime(2017, 10, 15, 3, tzinfo=timezone.utc)
    feeds = extract(
        spark,
        extraction.get_drop_inputs(spark, odd_dir),
        save_to=raw_folder,
        ingested_at=ingested_at,
    ).feeds
    assert feeds.transactions.schema == schemas.STAGING["transactions"]
    assert set(collect_rows(feeds.transactions.select("data_ingestao"))) == {
        (ingested_at,)
    }
    expected = [
        (4, "transactions", 1, "ausente"),
        (5, "businesses", 0, "invalida"),
        (5, "transactions", 0, "invalida"),
        (6, "businesses", 0, "ausente"),
        (7, "businesses", 0, "ausente"),
        (7, "transactions", 0, "ausente"),
        (9, "businesses", 0, "ausente"),
    ]
    assert_rows_equal(raw_folder.read(FAILURES_TABLE), expected)
    assert "Drop 4 failed at transactions, offset 1" in caplog.text


def test_every_failure_is_logged_even_if_nothing_is_saved(spark, caplog):
    pages = [(drop_id, "businesses", 0, 5, "[]") for drop_id in range(50)]
    extract(spark, Inputs(pages=spark.createDataFrame(pages, schemas.API_PAGES)))
    assert caplog.text.count("failed at transactions") == 50


def test_explicit_source_disables_fallback(spark, odd_dir, caplog):
    inputs = extraction.get_drop_inputs(spark, odd_dir)
    with pytest.raises(FileNotFoundError, match="2 drops lack"):
        extract(spark, inputs, "csv")
    assert "Drop 2 lacks" in caplog.text and "Drop 9 lacks" in caplog.text
    businesses = extract(spark, inputs, "api").feeds.businesses.orderBy("seq")
    assert [row.business_id for row in businesses.collect()] == ["IGNORED", "B9"]
    with pytest.raises(ValueError, match="tables"):
        extract(spark, inputs, "tables")


def test_reads_drops_from_numbered_folders(spark, tmp_path):
    file_rows = [row for row in odd_data.CSV_DROPS if row[2]]
    for drop_id, file_name, content in [*file_rows, (1, "notes.csv", "x")]:
        (tmp_path / str(drop_id)).mkdir(exist_ok=True)
        (tmp_path / str(drop_id) / file_name).write_bytes(content.encode())
    actual = csv_feeds.read_drop_folders(spark, str(tmp_path))
    assert_rows_equal(actual, [(*row, 0) for row in file_rows])


def test_large_drop_file_is_read_in_chunks(spark, tmp_path, tiny_splits, monkeypatch):
    monkeypatch.setattr(csv_feeds, "WHOLE_FILE_BYTES", 1000)
    monkeypatch.setattr(csv_feeds, "PIECE_RECORDS", 70)
    drops = {1: {}, 2: {}}
    for seed, (drop_id, feed) in enumerate(itertools.product(drops, brute_force.FEEDS)):
        content = random_csv(
            seed, [3, 300][seed % 2], ["a", "é", ",", '"', "\n", "\r\n"]
        )
        (tmp_path / str(drop_id)).mkdir(exist_ok=True)
        (tmp_path / str(drop_id) / f"{feed}.csv").write_bytes(content.encode())
        drops[drop_id][feed] = brute_force.parse_csv_records(content)
    files_df = csv_feeds.read_drop_folders(spark, str(tmp_path))
    assert files_df.count() == 12
    assert_rows_equal(csv_feeds.parse_files(files_df), brute_force.flatten_drops(drops))
    counts = extract(spark, Inputs(files=files_df)).drops.select(
        "drop_id", "transacoes"
    )
    assert_rows_equal(
        counts, [(key, len(feeds["transactions"])) for key, feeds in drops.items()]
    )


@pytest.fixture
def tiny_splits(settings):
    with settings(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 0}
    ):
        yield


@pytest.mark.parametrize("seed", range(4))
def test_read_csv_handles_arbitrary_split_boundaries(
    spark, tmp_path, tiny_splits, seed
):
    content = random_csv(
        seed, 600, ["a", "é", "b ", ",", '"', "\\", "NA", "\n", "\r\n", "\n\n"]
    )
    content += '5" pipe,x\n\n"' + "longer than a split\n" * 100 + '",6" pipe\nlast'
    path = tmp_path / "feed [1].csv"
    path.write_bytes(content.encode())
    df = read_csv(spark, str(path))

    columns = [name.strip().lower() for name in df.columns[1:]]
    records = enumerate(brute_force.parse_csv_records(content), 1)
    assert_rows_equal(df, [(seq, *map(record.get, columns)) for seq, record in records])


def test_read_csv_renames_blank_and_conflicting_columns(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("a,,Seq,a\n1,2,3,4\n")
    df = read_csv(spark, str(tmp_path))
    assert df.first().asDict() == {
        "seq": 1,
        "a": "1",
        "_2": "2",
        "Seq_3": "3",
        "a_4": "4",
    }


def test_read_csv_combines_and_validates_part_files(spark, tmp_path):
    (tmp_path / "1.csv").write_text("\nid,seq\na,9\n")
    (tmp_path / "2.csv").write_text("id,seq\nb,9\n")
    assert_rows_equal(read_csv(spark, str(tmp_path)), [(1, "a", "9"), (2, "b", "9")])
    (tmp_path / "3.csv").write_text("other\nc\n")
    with pytest.raises(ValueError, match="the same one in each"):
        read_csv(spark, str(tmp_path))
    (tmp_path / "3.csv").write_text('id,seq\n"cut off\n')
    with pytest.raises(ValueError, match="ends inside a quoted field"):
        read_csv(spark, str(tmp_path))


def test_parallel_api_pagination_fetches_all_records(spark, tmp_path):
    feeds = {
        "businesses": [{"business_id": f"B{i}"} for i in range(3)],
        "transactions": [{"transaction_id": f"T{i}"} for i in range(29)],
    }
    pages = api_feeds.fetch_pages(
        spark, serve_from_files(tmp_path, feeds, 3), page_size=3
    )
    assert_rows_equal(
        api_feeds.PagedFeeds(pages).records(), brute_force.flatten_drops({0: feeds})
    )


def test_single_drop_prefers_csv_and_falls_back_to_api(spark, tmp_path):
    api_records = {"businesses": [{"business_id": "API"}], "transactions": []}
    api_url = serve_from_files(tmp_path / "site", api_records, api_feeds.PAGE_SIZE)
    inputs = Inputs(csv_dir=str(tmp_path), api_url=api_url)

    (tmp_path / "businesses.csv").write_text("Business_Id\nFILE\n")
    assert extract(spark, inputs).feeds.businesses.first().business_id == "API"
    with pytest.raises(FileNotFoundError, match="transactions.csv"):
        extract(spark, inputs, "csv")
    (tmp_path / "transactions.csv").write_text("transaction_id\n")
    assert extract(spark, inputs).feeds.businesses.first().business_id == "FILE"


def test_unreachable_api_raises_connection_error(spark, tmp_path):
    with pytest.raises(ConnectionError, match="businesses, offset 0"):
        extract(spark, Inputs(api_url=tmp_path.as_uri()))

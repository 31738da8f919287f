"""Extract stage: read source data into two ordered, timestamped feeds of string columns."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval import schemas
from vendaval.operators.cleaning import Feeds
from vendaval.operators.conform import conform_to_schema, normalize_headers
from vendaval.operators.joins import union_all
from vendaval.operators.ordering import add_running_total
from vendaval.runtime import files
from vendaval.runtime.clock import timestamp_literal, utc_now
from vendaval.runtime.session import run_concurrently
from vendaval.sources import api_feeds, csv_feeds
from vendaval.sources.csv_files import read_csv
from vendaval.sources.table_folder import TableFolder

SOURCES = ("auto", "csv", "api", "tables")
FAILURES_TABLE = "failed_requests"

_Input = TypeVar("_Input")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Inputs:
    """Input sources for the feeds; set whichever apply.

    For a single delivery, `csv_dir` contains `businesses.csv` and `transactions.csv`, and `api_url`
    is the live API, read by `connections` concurrent tasks per feed. For multiple data drops,
    `files` and `pages` are tables of delivered files and captured API responses. `tables` holds
    feeds that already have a `seq` column.
    """

    csv_dir: str | None = None
    api_url: str | None = None
    files: DataFrame | None = None
    pages: DataFrame | None = None
    tables: Feeds | None = None
    connections: int = api_feeds.MAX_CONNECTIONS


class ExtractionResult(NamedTuple):
    """The extracted feeds, plus per-drop status and failed requests when read from drops."""

    feeds: Feeds
    drops: DataFrame | None = None
    failures: DataFrame | None = None


def extract(
    spark: SparkSession,
    inputs: Inputs,
    source: str = "auto",
    *,
    save_to: TableFolder | None = None,
    ingested_at: datetime | None = None,
    batch_id: str | None = None,
) -> ExtractionResult:
    """Read both feeds from `source` and write them to `save_to`, if provided.

    `auto` prefers tables, then CSV if both files exist, then the API.
    """
    if source not in SOURCES:
        raise ValueError(f"Unknown source {source!r}; choose from {SOURCES}")
    if source == "tables" or (source == "auto" and inputs.tables is not None):
        extraction = ExtractionResult(_require_input(inputs.tables, "tables"))
    elif inputs.files is not None or inputs.pages is not None:
        extraction = extract_drops(inputs.files, inputs.pages, source)
    else:
        extraction = ExtractionResult(_extract_delivery(spark, inputs, source))

    timestamp = ingested_at or utc_now()
    timestamped = Feeds(
        *(stamp_ingestion(normalize_headers(df), timestamp) for df in extraction.feeds)
    )
    if save_to is None:
        return extraction._replace(feeds=timestamped)
    failure_tables = (
        {} if extraction.failures is None else {FAILURES_TABLE: extraction.failures}
    )
    save_to.save({**timestamped._asdict(), **failure_tables}, batch_id)
    return extraction._replace(feeds=read_raw(save_to))


def read_raw(folder: TableFolder) -> Feeds:
    """Read the raw feeds saved by `extract`."""
    return Feeds(*(folder.read(feed) for feed in Feeds._fields))


def stamp_ingestion(df: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Set or overwrite `data_ingestao` with one second-precision UTC timestamp for all rows."""
    return df.withColumn("data_ingestao", timestamp_literal(ingested_at))


def extract_drops(
    delivered_files: DataFrame | None, pages: DataFrame | None, source: str = "auto"
) -> ExtractionResult:
    """Extract each drop from a single source, ordering `seq` by drop id and then record number.

    `drops` has columns `(drop_id, fonte, status, negocios, transacoes)`. A drop with an API failure
    yields no records and is reported. If `source` is `csv`, a missing file raises an error.
    """
    if source != "auto":
        _require_input(delivered_files if source == "csv" else pages, source)
    use_files = delivered_files is not None and source != "api"
    paged_feeds = (
        api_feeds.PagedFeeds(pages) if pages is not None and source != "csv" else None
    )
    record_counts = (
        {"csv": csv_feeds.count_records(delivered_files)} if use_files else {}
    )
    if paged_feeds is not None:
        record_counts["api"] = paged_feeds.sizes()

    drops = _choose_sources(record_counts, source)
    failed_drops = drops.filter("status = 'ERRO'").select("drop_id")
    if source == "csv" and (incomplete_count := failed_drops.count()):
        for (drop_id,) in failed_drops.orderBy("drop_id").toLocalIterator():
            log.error("Drop %d lacks a CSV file", drop_id)
        raise FileNotFoundError(
            f"{incomplete_count} drops lack a CSV file; the last is {drop_id}"
        )
    failures = _find_failed_requests(failed_drops, paged_feeds)

    def parse_records(origin: str) -> DataFrame:
        """Parse only the drops assigned to the given source."""
        offsets = drops.filter(F.col("fonte") == origin).selectExpr(
            "drop_id", "through - size start"
        )
        if origin == "api":
            return paged_feeds.records(offsets)
        return csv_feeds.parse_files(delivered_files.join(offsets, "drop_id"))

    jobs = [
        partial(report_failures, failures),
        *(partial(parse_records, origin) for origin in record_counts),
    ]
    _, *parsed_dfs = run_concurrently(drops.sparkSession, *jobs)
    sequenced = union_all(parsed_dfs).withColumn("seq", F.expr("start + record_no"))
    feeds = Feeds(
        *(
            conform_to_schema(sequenced.filter(f"feed = '{feed}'"), schemas.RAW[feed])
            for feed in Feeds._fields
        )
    )
    return ExtractionResult(feeds, drops.drop("size", "through"), failures)


def report_failures(failures: DataFrame) -> None:
    """Log a warning for each failed request, fetching one partition at a time to the driver."""
    for row in failures.orderBy("drop_id", "feed").toLocalIterator():
        log.warning("Drop %d failed at %s, offset %d: page %s", *row)


def _extract_delivery(spark: SparkSession, inputs: Inputs, source: str) -> Feeds:
    """Extract a single delivery from a CSV folder or the live API, raising on any failure."""
    folder = inputs.csv_dir
    if source == "auto":
        has_both_files = folder is not None and all(
            files.HadoopFileSystem(spark, folder).exists(_feed_path(folder, feed))
            for feed in Feeds._fields
        )
        source = "csv" if has_both_files or inputs.api_url is None else "api"
    if source == "csv":

        def read_feed(feed: str) -> DataFrame:
            df = read_csv(spark, _feed_path(_require_input(folder, source), feed))
            return conform_to_schema(normalize_headers(df), schemas.RAW[feed])

        return Feeds(
            *run_concurrently(
                spark, *(partial(read_feed, feed) for feed in Feeds._fields)
            )
        )

    api_url = _require_input(inputs.api_url, source)
    pages = api_feeds.fetch_pages(spark, api_url, connections=inputs.connections)
    extraction = extract_drops(None, pages, source)
    if failure := extraction.failures.orderBy("feed").first():
        raise ConnectionError(
            f"The API failed at {failure.feed}, offset {failure.page_offset}"
        )
    return extraction.feeds


def _feed_path(folder: str, feed: str) -> str:
    return files.join(folder, f"{feed}.csv")


def _choose_sources(record_counts: Mapping[str, DataFrame], source: str) -> DataFrame:
    """Return one row per drop with its source, record count (`size`) and running total (`through`)."""
    count_aggs = [
        F.expr(
            f"sum(if(fonte = '{origin}' AND feed = '{feed}', registros, NULL)) {origin}_{feed}"
        )
        for origin in ("csv", "api")
        for feed in Feeds._fields
    ]
    has_files = "csv_businesses + csv_transactions IS NOT NULL"
    source_expr = (
        f"if({has_files}, 'csv', 'api')" if source == "auto" else f"'{source}'"
    )
    drops = (
        union_all(
            df.withColumn("fonte", F.lit(origin))
            for origin, df in record_counts.items()
        )
        .groupBy("drop_id")
        .agg(*count_aggs)
        .selectExpr(
            "drop_id",
            f"{source_expr} AS fonte",
            *(
                f"if({has_files}, csv_{feed}, api_{feed}) AS {feed}"
                for feed in Feeds._fields
            ),
        )
        .withColumn("size", F.expr("businesses + transactions"))
        .selectExpr(
            "drop_id",
            "fonte",
            "if(size IS NULL, 'ERRO', 'OK') AS status",
            "if(size IS NULL, NULL, businesses) AS negocios",
            "if(size IS NULL, NULL, transactions) AS transacoes",
            "coalesce(size, 0) AS size",
        )
    )
    return add_running_total(drops, ["drop_id"], "size", "through")


def _find_failed_requests(
    failed_drops: DataFrame, paged_feeds: api_feeds.PagedFeeds | None
) -> DataFrame:
    """Return the request at which each drop failed, defaulting to the first if it has no pages."""
    first_request = {"feed": Feeds._fields[0], "page_offset": 0, "motivo": "ausente"}
    failures = (
        failed_drops
        if paged_feeds is None
        else failed_drops.join(paged_feeds.failures(), "drop_id", "left")
    )
    return conform_to_schema(failures, schemas.FAILED_REQUESTS).fillna(first_request)


def _require_input(value: _Input | None, source: str) -> _Input:
    if value is None:
        raise ValueError(f"The inputs have nothing for the source {source!r}")
    return value

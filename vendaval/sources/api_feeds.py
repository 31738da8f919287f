"""Read feeds from the paginated JSON API, either live or from captured responses.

The API returns no total count. A client requests offsets 0, limit, 2 * limit and so on, until a
page has fewer than `limit` records.
"""

from __future__ import annotations

import itertools
import json
import urllib.request
import uuid
from collections.abc import Iterator
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from vendaval import schemas
from vendaval.operators.joins import skew_safe_join
from vendaval.operators.ordering import add_running_total
from vendaval.runtime.scratch import materialize

# Endpoint URL template and client defaults.
PAGE_URL = "{base}/api/v1/{feed}?offset={offset}&limit={limit}"
PAGE_SIZE = 5000
TIMEOUT_SECONDS = 10
MAX_CONNECTIONS = 4

_FEED_KEYS = ["drop_id", "feed"]
_PAGE_KEYS = [*_FEED_KEYS, "page_offset"]
_IS_REQUESTED_PAGE = "page_offset >= 0 AND page_offset % page_limit = 0"


class PagedFeeds:
    """Replays client pagination over `(drop_id, feed, page_offset, page_limit, body)` rows.

    The last page of each feed is computed eagerly, using only the page sizes.
    """

    def __init__(self, pages: DataFrame) -> None:
        self._pages = pages
        self._placed = pages.withColumn("before", F.col("page_offset"))
        self._ends = _find_last_pages(self._placed)
        if not self._ends.where("overfull").isEmpty():
            self._placed = _add_record_offsets(pages.dropDuplicates(_PAGE_KEYS))
            self._ends = _find_last_pages(self._placed)

    def sizes(self) -> DataFrame:
        """Return `(drop_id, feed, registros)` per drop and feed; failed feeds have a null count."""
        return self._ends.select(*_FEED_KEYS, "registros")

    def failures(self) -> DataFrame:
        """Return each failed feed's page and reason as `(drop_id, feed, page_offset, motivo)`."""
        return self._ends.where("motivo IS NOT NULL").select(*_PAGE_KEYS, "motivo")

    def records(self, drops: DataFrame | None = None) -> DataFrame:
        """Return `(drop_id, feed, record_no, <record fields>)` for drops with no failed feed.

        If given, `drops` filters the result by `drop_id` and adds its other columns to each record.
        """
        last_pages = self._ends.where("complete").selectExpr(
            *_FEED_KEYS, "page_offset AS last_offset"
        )
        if drops is not None:
            last_pages = materialize(last_pages.join(drops, "drop_id"), "api-drops")
        passthrough_columns = last_pages.drop("last_offset").columns
        requested_pages = self._placed.where(_IS_REQUESTED_PAGE).dropDuplicates(
            _PAGE_KEYS
        )
        joined = skew_safe_join(
            requested_pages,
            last_pages,
            _FEED_KEYS,
            spread_by="page_offset",
            skew_of=self._pages,
        )
        return (
            _parse_page_records(
                joined.where("page_offset <= last_offset"), schemas.RECORD_FIELDS
            )
            .selectExpr(
                *passthrough_columns,
                "before",
                "posexplode_outer(records) AS (place, record)",
            )
            .where("place IS NOT NULL")
            .selectExpr(
                *passthrough_columns, "before + place + 1 AS record_no", "record.*"
            )
        )


def fetch_pages(
    spark: SparkSession,
    base_url: str,
    *,
    drop_id: int = 0,
    page_size: int = PAGE_SIZE,
    timeout: float = TIMEOUT_SECONDS,
    connections: int = MAX_CONNECTIONS,
) -> DataFrame:
    """Fetch pages from a live API as a single drop, for use with `PagedFeeds`.

    Per feed, task `i` of `connections` fetches pages `i`, `i + connections` and so on, stopping at
    its first page that is not full. Failed requests are recorded with a null body and not retried.
    The feeds must not change during the fetch.
    """
    task_specs = list(itertools.product(schemas.FEED_FIELDS, range(connections)))
    arrow_schema = to_arrow_schema(schemas.API_PAGES)
    base = base_url.rstrip("/")

    def fetch_page(feed: str, offset: int) -> tuple[str | None, bool]:
        url = PAGE_URL.format(base=base, feed=feed, offset=offset, limit=page_size)
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                body = response.read().decode()
            parsed = json.loads(body)
        except (OSError, HTTPException, ValueError):
            return None, False
        return body, isinstance(parsed, list) and len(parsed) >= page_size

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task_id in (n for batch in batches for n in batch["id"].to_pylist()):
            feed, first_page = task_specs[task_id]
            for offset in itertools.count(
                first_page * page_size, connections * page_size
            ):
                body, is_full = fetch_page(feed, offset)
                yield pa.record_batch(
                    [[drop_id], [feed], [offset], [page_size], [body]], arrow_schema
                )
                if not is_full:
                    break

    tasks = spark.range(0, len(task_specs), numPartitions=len(task_specs))
    return materialize(
        tasks.mapInArrow(fetch_partition, schemas.API_PAGES), "api-pages"
    )


def _parse_page_records(pages: DataFrame, fields: tuple[str, ...] = ()) -> DataFrame:
    """Add `records`, which is null unless the body is exactly one valid JSON array of objects.

    On its own, `from_json` accepts a single object as an array and ignores trailing text. To catch
    both, the body is wrapped in an object that must have exactly two keys: `page` and a random
    sentinel. The body cannot predict the sentinel, so extra keys or an early close are detected.
    """
    fields_ddl = ", ".join(f"{name} string" for name in fields)
    sentinel = f"m{uuid.uuid4().hex}"
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{sentinel}":{{"page":'), "body", F.lit(f',"{sentinel}":[]}}}}')
        ),
        f"{sentinel} map<string, array<struct<{fields_ddl}>>>, damage string",
        {"columnNameOfCorruptRecord": "damage", **strict_options},
    )
    is_valid = f"""map_keys(json.{sentinel}) = array('page', '{sentinel}') AND json.damage IS NULL
        AND forall(json.{sentinel}.page, r -> r IS NOT NULL)"""
    return pages.withColumn("json", envelope).withColumn(
        "records", F.expr(f"if({is_valid}, json.{sentinel}.page, NULL)")
    )


def _find_last_pages(pages: DataFrame) -> DataFrame:
    """Find where pagination stops for each drop and feed, without a sequential scan.

    Each page generates the next expected offset, and each drop generates offset 0 for both feeds.
    Pagination stops at the lowest expected offset that has no full page.
    """

    def build_entry_sql(feed: str, offset: str, captured: bool) -> str:
        size_expr, before_expr = (
            ("size", "before") if captured else ("int(NULL)", "bigint(NULL)")
        )
        return (
            f"named_struct('feed', {feed}, 'page_offset', {offset}, "
            f"'captured', {captured}, 'size', {size_expr}, 'before', {before_expr})"
        )

    entries = [
        build_entry_sql("feed", "page_offset", True),
        build_entry_sql("feed", "page_offset + page_limit", False),
        *(build_entry_sql(f"'{feed}'", "0L", False) for feed in schemas.FEED_FIELDS),
    ]
    last_page_struct = """struct(page_offset, feed, before + size AS registros,
        CASE WHEN NOT captured THEN 'ausente' WHEN size IS NULL THEN 'invalida' END AS motivo)"""
    last_page_aggs = [
        f"min({last_page_struct}) FILTER (WHERE feed = '{feed}' AND coalesce(size, 0) < page_limit)"
        for feed in schemas.FEED_FIELDS
    ]
    last_pages = (
        _parse_page_records(pages)
        .withColumn("size", F.array_size("records"))
        .selectExpr("drop_id", "page_limit", f"inline(array({', '.join(entries)}))")
        .where(_IS_REQUESTED_PAGE)
        .groupBy(*_PAGE_KEYS, "page_limit")
        .agg(*(F.max(name).alias(name) for name in ("captured", "size", "before")))
        .groupBy("drop_id")
        .agg(
            F.expr(f"array({', '.join(last_page_aggs)}) AS ends"),
            F.expr("bool_or(size > page_limit) AS overfull"),
        )
        .selectExpr(
            "drop_id",
            "inline(ends)",
            "forall(ends, e -> e.motivo IS NULL) AS complete",
            "overfull",
        )
    )
    return materialize(last_pages, "api-ends")


def _add_record_offsets(pages: DataFrame) -> DataFrame:
    """Add `before`, the feed's record count on earlier pages, for when pages exceed their limit."""
    requested_pages = _parse_page_records(pages.where(_IS_REQUESTED_PAGE))
    page_sizes = requested_pages.selectExpr(
        *_PAGE_KEYS, "coalesce(array_size(records), 0) AS size"
    )
    running_totals = add_running_total(page_sizes, _PAGE_KEYS, "size", "through")
    feed_offsets = running_totals.groupBy(*_FEED_KEYS).agg(
        F.expr("min(through - size) AS start")
    )
    joined = skew_safe_join(
        running_totals, feed_offsets, _FEED_KEYS, spread_by="page_offset"
    )
    return pages.join(
        joined.selectExpr(*_PAGE_KEYS, "through - size - start AS before"),
        _PAGE_KEYS,
        "left",
    )

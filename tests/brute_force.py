"""Plain, sequential versions of the jobs whose results SQL cannot state."""

from __future__ import annotations

import csv
import io
import itertools
import json
from collections.abc import Iterable

import pyarrow.parquet as pq

from vendaval import schemas
from vendaval.functions.csv_dialect import NULL_MARKERS

FEEDS = tuple(schemas.FEED_FIELDS)

Records = list[dict]


def read_parquet_rows(data_dir: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def parse_csv_records(content: str) -> Records:
    lines = [
        line
        for line in csv.reader(io.StringIO(content.lstrip("\ufeff"), newline=""))
        if line
    ]
    header = [name.strip().lower() for name in lines[0]] if lines else []
    return [
        {name: value for name, value in zip(header, line) if value not in NULL_MARKERS}
        for line in lines[1:]
    ]


def csv_drops(data_dir: str) -> dict[int, dict[str, Records]]:
    drops: dict[int, dict[str, Records]] = {}
    for drop_id, file_name, content in read_parquet_rows(data_dir, "csv_drops"):
        drops.setdefault(drop_id, {})[file_name.removesuffix(".csv")] = (
            parse_csv_records(content)
        )
    return drops


def extract_api_drops(
    pages: Iterable[tuple],
) -> tuple[dict[int, dict[str, Records]], list[tuple]]:
    """The records of the drops that succeed, and the requests at which feeds fail."""
    bodies, limits, drops, failures = {}, {}, {}, []
    for drop_id, feed, offset, limit, body in pages:
        bodies[drop_id, feed, offset], limits[drop_id] = body, limit
    for (drop_id, limit), feed in itertools.product(limits.items(), FEEDS):
        records = drops.setdefault(drop_id, {}).setdefault(feed, [])
        for offset in itertools.count(0, limit):
            request = (drop_id, feed, offset)
            page = _parse_page(bodies.get(request))
            if page is None:
                failures.append(
                    (*request, "invalida" if request in bodies else "ausente")
                )
                break
            records += page
            if len(page) < limit:
                break
    failed = {failure[0] for failure in failures}
    return {
        drop_id: feeds for drop_id, feeds in drops.items() if drop_id not in failed
    }, failures


def extract_auto_drops(
    data_dir: str,
) -> dict[int, tuple[str, dict[str, Records] | None]]:
    """Each drop's source, and its records unless it fails."""
    pages = read_parquet_rows(data_dir, "api_pages")
    from_files, (from_api, _) = csv_drops(data_dir), extract_api_drops(pages)
    return {
        drop_id: (
            ("csv", from_files[drop_id])
            if len(from_files.get(drop_id, ())) == len(FEEDS)
            else ("api", from_api.get(drop_id))
        )
        for drop_id in sorted({*from_files, *(page[0] for page in pages)})
    }


def flatten_drops(drops: dict[int, dict[str, Records]]) -> list[tuple]:
    return [
        (drop_id, feed, number, *map(record.get, schemas.RECORD_FIELDS))
        for drop_id, feeds in drops.items()
        for feed, records in feeds.items()
        for number, record in enumerate(records, 1)
    ]


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """The connected sets of nodes."""
    group_of: dict[object, set] = {}
    for a, b in edges:
        merged = group_of.get(a, {a}) | group_of.get(b, {b})
        group_of.update(dict.fromkeys(merged, merged))
    return {frozenset(group) for group in group_of.values()}


def _parse_page(body: str | None) -> Records | None:
    """Python would accept NaN and Infinity, which are not JSON; `int` refuses them."""
    try:
        page = json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        return None
    is_whole = isinstance(page, list) and all(
        isinstance(record, dict) for record in page
    )
    return page if is_whole else None

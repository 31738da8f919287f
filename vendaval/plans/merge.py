"""Insert-only merges into the warehouse dimensions.

Existing rows are never updated, deleted or rekeyed, so the fact table's foreign keys stay valid
across loads. Each merge is a single append and is idempotent.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.operators.joins import find_new_rows
from vendaval.operators.ordering import add_row_numbers
from vendaval.operators.star import build_dim_business
from vendaval.runtime.session import run_concurrently
from vendaval.sources.stored_table import StoredTable

log = logging.getLogger(__name__)


class MergeResult(NamedTuple):
    """Row counts for a merge: incoming (`offered`) and inserted (`new`)."""

    offered: int
    new: int


def merge_categories(table: StoredTable, categories: DataFrame) -> MergeResult:
    """Insert new `(categoria, setor)` rows, assigning the next keys in alphabetical order."""
    existing = table.read()
    new_rows, result = _diff_against_stored(categories, existing, "categoria")
    if result.new:
        table.append(
            assign_surrogate_keys(new_rows, "categoria", "category_key", existing)
        )
    return result


def merge_dates(table: StoredTable, dates: DataFrame) -> MergeResult:
    """Insert new time dimension rows. Keys are derived from the date, so none are assigned."""
    new_rows, result = _diff_against_stored(dates, table.read(), "date_key")
    if result.new:
        table.append(new_rows)
    return result


def merge_businesses(
    table: StoredTable,
    businesses: DataFrame,
    category_table: StoredTable,
    categories: DataFrame,
) -> MergeResult:
    """Insert new cleaned businesses, assigning the next keys in `seq` order.

    `categories` are merged before the businesses are written, so category keys can be looked up.
    """

    def key_new_businesses() -> tuple[DataFrame, MergeResult]:
        existing = table.read()
        new_rows, result = _diff_against_stored(businesses, existing, "business_id")
        if result.new:
            new_rows = assign_surrogate_keys(new_rows, "seq", "business_key", existing)
        return new_rows, result

    (new_businesses, result), _ = run_concurrently(
        table.spark,
        key_new_businesses,
        lambda: merge_categories(category_table, categories),
    )
    if result.new:
        table.append(build_dim_business(new_businesses, category_table.read()))
    return result


def flag_new_rows(after: DataFrame, before: DataFrame, key: str) -> DataFrame:
    """Return the merged dimension `after`, with `novo` true for rows that are not in `before`."""
    existing_keys = before.selectExpr(key, "false AS novo")
    return after.join(existing_keys, key, "left").fillna({"novo": True})


def assign_surrogate_keys(
    df: DataFrame,
    order_by: str,
    key: str,
    existing: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Assign `key` with `add_row_numbers`, continuing from the maximum key in `existing`."""
    numbered, max_key = run_concurrently(
        df.sparkSession,
        lambda: add_row_numbers(df, [order_by], key, like=like),
        lambda: get_max_key(existing, key),
    )
    return numbered.withColumn(key, F.col(key) + max_key)


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum value of `key`, or 0 if the table is empty."""
    return df.agg(F.max(key)).first()[0] or 0


def _diff_against_stored(
    incoming: DataFrame, existing: DataFrame, key: str
) -> tuple[DataFrame, MergeResult]:
    """Return the incoming rows whose natural key is new, along with the merge counts."""
    new_rows = find_new_rows(incoming, existing, key)
    result = MergeResult(
        *run_concurrently(incoming.sparkSession, incoming.count, new_rows.count)
    )
    log.info(
        "Merging by %s: %d new rows of %d offered", key, result.new, result.offered
    )
    return new_rows, result

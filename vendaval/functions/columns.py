"""Expression helpers for identifier quoting, array literals and codegen control."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name for Spark SQL, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    return F.col(quoted(column)) if isinstance(column, str) else column


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a single constant-folded array literal of any length from numbers, strings or dicts."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def exclude_from_codegen(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `func(value)` outside generated code, computing `value` only once.

    Intended for rarely taken branches: a higher-order function lambda adds no generated code.
    Inlining a feed's parsers produces a method too large for the JVM to JIT-compile, which makes
    processing five times slower for every row.
    """
    return F.get(F.transform(F.array(value), func), 0)

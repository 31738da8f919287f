"""Parsers for numbers and monetary amounts. Invalid and non-finite values become null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendaval.functions.columns import ColumnOrName, as_column, exclude_from_codegen
from vendaval.functions.text import SPACE

# Validate the format first, because a plain cast also accepts `2f`, `0x1p3` and `NaN`.
_NUMBER_PATTERN = (
    rf"\A{SPACE}*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){SPACE}*+\z"
)

# Fast path for nearly all values: matches need no normalization and cannot overflow.
_PLAIN_NUMBER_PATTERN = r"\A-?\d{1,18}+(?:\.\d*+)?\z"


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(column)
    return F.when(F.abs(number) < math.inf, number)


def parse_number(column: ColumnOrName) -> Column:
    """Parse ASCII digits with optional sign, decimal point, exponent and surrounding whitespace."""
    text = as_column(column)
    return _parse_double(text, text)


def parse_amount(column: ColumnOrName) -> Column:
    """Parse a monetary amount in Brazilian (`R$ 1.480,50`) or plain (`1480.50`) format.

    A comma indicates Brazilian format, where dots are thousands separators. Without a comma, a
    dot is the decimal point, so `R$ 1.480` parses as 1.48.
    """
    text = as_column(column)
    normalized = F.when(text.contains(","), F.translate(text, ",.", ".")).otherwise(
        text
    )
    return _parse_double(text, F.regexp_replace(normalized, f"[R${SPACE}]", ""))


def in_range_or_null(column: ColumnOrName, low: float, high: float) -> Column:
    """Replace values outside the inclusive range `[low, high]` with null."""
    number = as_column(column)
    return F.when(number.between(low, high), number)


def unit_price(amount: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Return the amount per unit, treating a null or non-positive quantity as 1."""
    amount = as_column(amount)
    quantity = as_column(quantity)
    return F.when(quantity > 0, amount / quantity).otherwise(amount)


def _parse_double(text: Column, normalized: Column) -> Column:
    """Cast `text` to double if it is a plain number, otherwise validate and cast `normalized`."""
    extracted = F.regexp_extract(normalized, _NUMBER_PATTERN, 1)
    fallback = exclude_from_codegen(
        extracted,
        lambda value: F.when(value != "", finite_or_null(value.cast("double"))),
    )
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text.cast("double")).otherwise(
        fallback
    )

"""Brazilian (pt-BR) number formatting for reports. Nulls are displayed as a dash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendaval.functions.columns import ColumnOrName, as_column

MISSING = "—"
CURRENCY = "R$ "


def format_currency(column: ColumnOrName) -> Column:
    """Format an amount as currency, e.g. `R$ 12.480,50`."""
    return F.coalesce(
        F.concat(F.lit(CURRENCY), _format_with_grouping(as_column(column), 2)),
        F.lit(MISSING),
    )


def format_integer(column: ColumnOrName) -> Column:
    """Format a number as an integer, e.g. `12.480`, truncating any fractional part."""
    return F.coalesce(
        _format_with_grouping(as_column(column).try_cast("long"), 0), F.lit(MISSING)
    )


def format_short_currency(column: ColumnOrName) -> Column:
    """Abbreviate an amount as `R$ 3,4 mi`, `R$ 12 mil` or `R$ 76`, choosing the unit before rounding."""
    amount = as_column(column)
    abbreviated = (
        F.when(
            amount >= 1e6,
            F.concat(_format_without_grouping(amount / 1e6, 1), F.lit(" mi")),
        )
        .when(
            amount >= 1e3,
            F.concat(_format_without_grouping(amount / 1e3, 0), F.lit(" mil")),
        )
        .otherwise(_format_without_grouping(amount, 0))
    )
    return F.coalesce(F.concat(F.lit(CURRENCY), abbreviated), F.lit(MISSING))


def format_decimal(column: ColumnOrName, decimals: int) -> Column:
    """Format a number with the given number of decimal places, e.g. `1.234,5`."""
    return F.coalesce(
        _format_with_grouping(as_column(column), decimals), F.lit(MISSING)
    )


def _format_with_grouping(number: Column, decimals: int) -> Column:
    return F.translate(F.format_number(number, decimals), ".,", ",.")


def _format_without_grouping(number: Column, decimals: int) -> Column:
    return F.translate(F.format_number(number, decimals), ".,", ",")

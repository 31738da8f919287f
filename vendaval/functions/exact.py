"""Spark SQL expressions for order-independent sums and means of monetary values.

Floating-point sums can differ by cents depending on partitioning. These expressions use six
decimal places per value, sum exactly and round only the final result, with ties away from zero.
Values too large for a double to have a fractional part are summed separately as doubles.
"""

from __future__ import annotations

_MILLION = 1_000_000
_BLOCK = 2**32
_LARGE_VALUE_THRESHOLD = 2**53


def exact_totals(name: str) -> dict[str, str]:
    """Return additive aggregate expressions for a double column, keyed by output column name.

    `soma_<name>` is the `decimal(38,6)` sum, `excesso_<name>` the sum of very large values and
    `qtd_<name>` the non-null count. Casting every row to decimal would dominate a mart's runtime,
    so each value is split into blocks of 2**32, whole units and millionths. These are summed as
    longs, which support trillions of rows without overflow, and cast to decimal once per group.
    """
    is_large = f"abs({name}) >= {_LARGE_VALUE_THRESHOLD}D"
    value = f"if({is_large}, 0, {name})"
    blocks = f"bigint({value} / {_BLOCK}D)"
    millionths = (
        f"bigint(({value} - {blocks} * {_BLOCK}D) * {_MILLION}D + signum({value}) / 2)"
    )
    parts = {
        blocks: f"{_BLOCK}BD",
        f"{millionths} div {_MILLION}": "1BD",
        f"{millionths} % {_MILLION}": "0.000001BD",
    }
    terms = [
        f"CAST(sum({part}) AS decimal(19,0)) * {unit}" for part, unit in parts.items()
    ]
    return {
        f"soma_{name}": f"CAST({' + '.join(terms)} AS decimal(38,6))",
        f"excesso_{name}": f"sum(if({is_large}, {name}, 0))",
        f"qtd_{name}": f"count({name})",
    }


def rounded_total(name: str) -> str:
    """Return SQL for the sum from `exact_totals`, as a nullable double rounded to two decimals."""
    return f"(double(round(soma_{name}, 2)) + excesso_{name})"


def rounded_mean(name: str) -> str:
    """Return SQL for the mean from `exact_totals`, as a nullable double rounded to two decimals.

    Decimal division rounds, which could turn a mean just below half a cent into a tie. To avoid
    double rounding, the quotient is truncated to three decimals by subtracting the remainder first.
    """
    total, large_total, count = exact_totals(name)
    dividend = f"({total} - try_mod({total}, {count} * 0.001BD))"
    return f"(double(round(try_divide({dividend}, {count}), 2)) + try_divide({large_total}, {count}))"

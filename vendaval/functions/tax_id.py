"""Parsing and validation of the CNPJ, Brazil's 14-digit company tax id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendaval.functions.columns import quoted

# Official modulo-11 weights for the two check digits (positions 13 and 14).
CHECK_WEIGHTS = (
    (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2),
    (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2),
)
LENGTH = 14


def tax_id_digits(name: str) -> Column:
    """Extract the first 14 ASCII digits of the named column, or `''` if it is null or has none."""
    return F.expr(_digits_sql(name))


def is_valid_tax_id(name: str) -> Column:
    """Check that the column has 14 digits, not all equal, with valid check digits. Never null.

    The weighted sums are unrolled because higher-order array functions do not support codegen.
    """
    digits = _digits_sql(name)
    digit_exprs = [
        f"(ascii(substr({digits}, {pos}, 1)) - 48)" for pos in range(1, LENGTH + 1)
    ]
    conditions = [
        f"length({digits}) = {LENGTH}",
        f"{digits} != repeat(left({digits}, 1), {LENGTH})",
    ]
    for weights in CHECK_WEIGHTS:
        weighted_sum = " + ".join(
            f"{weight} * {digit}" for weight, digit in zip(weights, digit_exprs)
        )
        # The check digit brings the sum to a multiple of 11; a value of 10 maps to 0.
        conditions.append(
            f"pmod(-({weighted_sum}), 11) % 10 = {digit_exprs[len(weights)]}"
        )
    return F.expr(" AND ".join(conditions))


def valid_tax_id(name: str) -> Column:
    """Return the 14 digits of the tax id if it is valid, otherwise null."""
    return F.when(is_valid_tax_id(name), tax_id_digits(name))


def _digits_sql(name: str) -> str:
    return f"left(regexp_replace(coalesce(string({quoted(name)}), ''), '[^0-9]+', ''), {LENGTH})"

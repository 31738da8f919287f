"""Column functions for normalizing whitespace and case and extracting digits from free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendaval.functions.columns import ColumnOrName, as_column

# Unlike `\s` and `trim`, this matches all Unicode whitespace, including non-breaking spaces.
SPACE = r"\p{IsWhite_Space}"


def strip(column: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_replace(
        as_column(column), rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", ""
    )


def tidy(column: ColumnOrName) -> Column:
    """Trim the text and collapse each run of whitespace to a single space; null becomes `''`."""
    single_spaced = F.regexp_replace(as_column(column), f"{SPACE}+", " ")
    return F.coalesce(F.trim(single_spaced), F.lit(""))


def is_filled(column: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character; null input returns null."""
    return as_column(column).rlike(f"[^{SPACE}]")


def extract_digits(column: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(as_column(column), "[^0-9]+", "")


def title_case(column: ColumnOrName) -> Column:
    """Capitalise every run of letters: `d'uro bem-feito 24h` gives `D'Uro Bem-Feito 24H`.

    `initcap` would only start a word after a space.
    """
    text = as_column(column)
    token_pattern = F.lit(r"(\p{L}*)(\P{L}*)")
    tokens = F.zip_with(
        F.regexp_extract_all(text, token_pattern, 1),
        F.regexp_extract_all(text, token_pattern, 2),
        lambda word, separator: F.concat(
            F.upper(F.substring(word, 1, 1)),
            F.lower(F.substr(word, F.lit(2))),
            separator,
        ),
    )
    return F.array_join(tokens, "")

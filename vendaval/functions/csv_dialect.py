"""Column expressions for parsing the CSV dialect of the source feeds.

Lines end in LF or CRLF, and empty lines are skipped. A field that starts with a double quote may
contain commas, line breaks and doubled quotes. Quotes elsewhere are literal, as are all
backslashes. Spark's CSV reader assumes one header for all files and cannot split files with
multiline fields, so the feeds are parsed with these expressions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendaval.functions.columns import ColumnOrName, as_column

# Strings that spreadsheets and DataFrame libraries use for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# An escaped (doubled) quote matches as two adjacent quoted segments. Quantifiers are possessive
# to prevent backtracking, so matching runs in linear time without growing the stack.
_QUOTED = r'(?:"[^"]*+")*+'
_FIELD = rf"{_QUOTED}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\A\ufeff|\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_UNCLOSED_QUOTE = rf'\A(?:{_QUOTED}(?!")[^,]*+,)*+{_QUOTED}"'


def split_records(content: ColumnOrName) -> Column:
    """Split file content into records, header first, skipping any leading byte-order mark."""
    return F.regexp_extract_all(as_column(content), F.lit(_RECORD), 0)


def split_values(
    record: ColumnOrName, null_markers: Sequence[str] = NULL_MARKERS
) -> Column:
    """Split a record into unquoted fields, converting null markers (quoted or not) to null."""
    line = as_column(record)
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    fields = F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, ",")
    )
    markers = [*null_markers, *(f'"{marker}"' for marker in null_markers)]
    return F.transform(
        fields,
        lambda field: (
            F.when(field.isin(markers), F.lit(None))
            .when(
                field.startswith('"'),
                F.regexp_replace(field, '"([^"]*+)"(?=("?))', "$1$2"),
            )
            .otherwise(field)
        ),
    )


def ends_in_quotes(line: ColumnOrName, *, starts_in_quotes: bool) -> Column:
    """Return whether a physical line ends inside a quoted field that continues on the next line."""
    text = as_column(line)
    text_to_match = F.concat(F.lit('"'), text) if starts_in_quotes else text
    return F.when(text.contains('"'), text_to_match.rlike(_UNCLOSED_QUOTE)).otherwise(
        starts_in_quotes
    )

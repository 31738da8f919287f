"""Date and timestamp parsing for the feeds, and calendar attributes for the time dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendaval.functions.columns import (
    ColumnOrName,
    as_column,
    constant_array,
    exclude_from_codegen,
)
from vendaval.functions.text import SPACE

# Portuguese month and weekday names, starting with January and Monday.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
WEEKDAY_NAMES = ("Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo")

_YEAR = r"(?!0000)\d{4}"
_ISO_DAY = rf"{_YEAR}-\d\d?-\d\d?"
_TIME = r"\d\d?:\d\d?:\d\d?"
_EXPORTED_TIMESTAMP = (
    rf"\A{SPACE}*+({_ISO_DAY})(?:{SPACE}++|T)(\d\d?:\d\d?(?::\d\d?(?:\.\d++)?)?)"
    rf"(?:Z|([+-])([01]\d|2[0-3]):?([0-5]\d))?{SPACE}*+\z"
)

# (pattern, replacement) pairs that normalize each supported date format to year-month-day.
_DATE_FORMATS = (
    (rf"(\d\d?)([-/])(\d\d?)\2({_YEAR})", "$4-$3-$1"),
    (rf"({_YEAR})([-/])(\d\d?)\2(\d\d?)", "$1-$3-$4"),
    (r"(\d\d?)/(\d\d?)/(69|[7-9]\d)", "19$3-$2-$1"),
    (r"(\d\d?)/(\d\d?)/(\d\d)", "20$3-$2-$1"),
)


def parse_moment(column: ColumnOrName, *, allow_t: bool = False) -> Column:
    """Parse `Y-M-D`, `Y/M/D`, `D/M/Y`, `D-M-Y`, `D/M/yy` or `Y-M-D h:m:s` as `timestamp_ntz`.

    Two-digit years 69-99 map to the 1900s. Unsupported formats and invalid values return null.
    `allow_t` also accepts `T` as the date-time separator.
    """
    text = as_column(column)
    separator = f"(?:{SPACE}++|T)" if allow_t else f"{SPACE}++"

    def normalize_to_iso(value: Column) -> Column:
        iso = F.when(value.rlike(rf"\A(?!{SPACE}*+\d++[-/])"), F.lit(None))
        for pattern, replacement in (
            *_DATE_FORMATS,
            (f"({_ISO_DAY}){separator}({_TIME})", "$1 $2"),
        ):
            anchored = rf"\A{SPACE}*+{pattern}{SPACE}*+\z"
            iso = iso.when(
                value.rlike(anchored), F.regexp_replace(value, anchored, replacement)
            )
        return iso

    is_iso = text.rlike(rf"\A{_ISO_DAY}(?: {_TIME})?\z")
    return (
        F.when(is_iso, text)
        .otherwise(exclude_from_codegen(text, normalize_to_iso))
        .try_cast("timestamp_ntz")
    )


def parse_utc_moment(column: ColumnOrName) -> Column:
    """Parse the `parse_moment` formats (with `allow_t`) and exported ISO timestamps, in UTC.

    Exported timestamps may omit seconds and may end in `Z`, `±hh:mm` or `±hhmm`.
    Fractional seconds are truncated. Values without an offset are assumed to be UTC.
    """

    def parse_exported_timestamp(text: Column) -> Column:
        parts = (
            F.regexp_extract(text, _EXPORTED_TIMESTAMP, group) for group in range(1, 6)
        )
        date, time, sign, hours, minutes = parts
        utc_offset = (
            F.coalesce(F.concat(sign, n).try_cast("int"), F.lit(0))
            for n in (hours, minutes)
        )
        local_ts = F.concat_ws(" ", date, F.substring_index(time, ".", 1)).try_cast(
            "timestamp_ntz"
        )
        return local_ts - F.make_dt_interval(F.lit(0), *utc_offset)

    return F.coalesce(
        parse_moment(column, allow_t=True),
        exclude_from_codegen(as_column(column), parse_exported_timestamp),
    )


def parse_date(column: ColumnOrName) -> Column:
    """Parse a date from any format supported by `parse_moment`."""
    return parse_moment(column).cast("date")


def date_key(column: ColumnOrName) -> Column:
    """Convert a date or `timestamp_ntz` to a `yyyymmdd` integer key."""
    date = as_column(column).cast("date")
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast(
        "long"
    )


def date_of_key(column: ColumnOrName) -> Column:
    """Convert a `yyyymmdd` key to a date, or null if it is not a valid eight-digit date."""
    key = as_column(column)
    iso_date = F.regexp_replace(key.cast("string"), r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3")
    return F.when(key.between(10**7, 10**8 - 1), iso_date.try_cast("date"))


def calendar_columns(column: ColumnOrName) -> dict[str, Column]:
    """Return the time dimension columns for a date. Weekdays are numbered from Monday = 0."""
    date = as_column(column)
    month, weekday = F.month(date), F.weekday(date)
    return {
        "date_key": date_key(date),
        "data": date,
        "ano": F.year(date),
        "mes": month,
        "dia": F.dayofmonth(date),
        "trimestre": F.quarter(date),
        "dia_semana": weekday,
        "nome_mes": F.element_at(constant_array(MONTH_NAMES, "string"), month),
        "nome_dia_semana": F.get(constant_array(WEEKDAY_NAMES, "string"), weekday),
        "fim_semana": (weekday >= WEEKDAY_NAMES.index("Sábado")).cast("int"),
    }

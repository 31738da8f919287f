"""Conform a DataFrame to a declared schema before it is written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from vendaval.functions.columns import as_column
from vendaval.functions.dates import parse_moment
from vendaval.functions.numbers import finite_or_null, parse_number


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lower-case the column names."""
    names = [name.lstrip("\ufeff").strip().lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of `df` to match `schema` exactly.

    Missing columns are filled with null and extra columns are dropped. Invalid values become null
    instead of failing the load: malformed text, NaN, and fractions or overflow in an integer column.
    Booleans are cast to 0 and 1, and dates to ISO strings, where the schema requires it.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    if list(source_types.items()) == [(field.name, field.dataType) for field in schema]:
        return df
    return df.select(
        [
            _cast_column(f.name, source_types.get(f.name), f.dataType).alias(f.name)
            for f in schema
        ]
    )


def _cast_column(
    name: str, source_type: DataType | None, target_type: DataType
) -> Column:
    if source_type is None:
        return F.lit(None).cast(target_type)
    value = as_column(name)
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType):
        return _cast_from_string(value, target_type)
    if isinstance(source_type, (FloatType, DoubleType)):
        value = finite_or_null(value)
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return _cast_to_integral(value, target_type)
    return value.try_cast(target_type)


def _cast_from_string(text: Column, target_type: DataType) -> Column:
    if isinstance(target_type, IntegralType):
        # Cast integer strings directly; going through double would lose precision on long keys.
        is_integer = text.rlike(r"\A-?\d+\z")
        return F.when(is_integer, text.try_cast(target_type)).otherwise(
            _cast_to_integral(parse_number(text), target_type)
        )
    if isinstance(target_type, (FloatType, DoubleType)):
        return parse_number(text).cast(target_type)
    if isinstance(target_type, (DateType, TimestampNTZType)):
        return parse_moment(text, allow_t=True).cast(target_type)
    return text.try_cast(target_type)


def _cast_to_integral(number: Column, target_type: DataType) -> Column:
    return F.when(number % 1 == 0, number.try_cast(target_type))

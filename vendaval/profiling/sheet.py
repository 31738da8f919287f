"""Positional access to a table being profiled, and column type inference."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from vendaval.functions.columns import constant_array
from vendaval.functions.dates import parse_moment, parse_utc_moment
from vendaval.functions.numbers import parse_amount, parse_number
from vendaval.functions.text import SPACE
from vendaval.runtime.scratch import materialize
from vendaval.runtime.session import create_local_dataframe, run_concurrently

EMPTY = "vazia"
CONSTANT = "constante"
DATE = "data"
NUMERIC = "numerica"
CATEGORICAL = "categorica"

# A string column is inferred as a type if more than this percentage of its values parse as it.
_TYPE_THRESHOLD_PERCENT = 80
_MIN_DATES = 3
_SAMPLE_VALUES = 200
_SAMPLE_ROWS = 1000

_NUMBER_TYPES = (NumericType, BooleanType)
_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class ColumnStats:
    """Column statistics for type inference. `dates` and `numbers` count parseable strings."""

    values: int
    is_constant: bool
    typed_as: str | None
    dates: int = 0
    numbers: int = 0

    @property
    def kind(self) -> str:
        threshold = _TYPE_THRESHOLD_PERCENT * self.values
        if self.values == 0:
            return EMPTY
        if self.is_constant:
            return CONSTANT
        if self.typed_as is not None:
            return self.typed_as
        if self.values >= _MIN_DATES and 100 * self.dates > threshold:
            return DATE
        return NUMERIC if 100 * self.numbers > threshold else CATEGORICAL


class Sheet:
    """Address the columns of `table` by 1-based position (`posicao`) to support any column names.

    `order_column` defines the row order and is not profiled. By default, values with a decimal
    comma count toward inferring a numeric column, but only plain numbers enter its statistics.
    With `amounts`, all numbers are parsed as Brazilian amounts. With `zoned`, timestamps with
    fractional seconds and time zones also count as dates, and are converted to UTC.
    """

    def __init__(
        self,
        table: DataFrame,
        order_column: str | None = None,
        *,
        amounts: bool = False,
        zoned: bool = False,
    ) -> None:
        self.spark = table.sparkSession
        self._amounts, self._zoned = amounts, zoned
        self._is_ordered = order_column is not None
        fields = [
            (i, field)
            for i, field in enumerate(table.schema)
            if field.name != order_column
        ]
        if not fields:
            raise ValueError("The table has no columns to profile")
        self.names = [field.name for _, field in fields]
        self.positions = range(1, len(fields) + 1)
        self._types = {
            pos: field.dataType for pos, (_, field) in zip(self.positions, fields)
        }
        value_exprs = [
            f"{_normalize_value_sql(f'x{i}', field.dataType)} AS c{pos}"
            for pos, (i, field) in zip(self.positions, fields)
        ]
        order_exprs = (
            [f"x{table.columns.index(order_column)} AS ordem"]
            if self._is_ordered
            else []
        )
        renamed_df = table.toDF(*(f"x{i}" for i in range(len(table.columns))))
        self._ordered_rows = renamed_df.selectExpr(*value_exprs, *order_exprs)
        self.rows = self._ordered_rows.drop("ordem")

    @property
    def row_count(self) -> int:
        return self._census[0]

    @property
    def facts(self) -> dict[int, ColumnStats]:
        return self._census[1]

    def of_kind(self, inferred_type: str) -> list[int]:
        return [pos for pos, stats in self.facts.items() if stats.kind == inferred_type]

    def name_at(self, position_col: str = "posicao", alias: str = "coluna") -> Column:
        return F.element_at(
            constant_array(self.names, "string"), F.col(position_col)
        ).alias(alias)

    def texts(self, positions: Sequence[int]) -> DataFrame:
        """Unpivot the given columns to `(posicao, valor)` as strings, including nulls."""
        return unpivot(
            self.rows, {pos: f"string(c{pos})" for pos in positions}, "string"
        )

    @cached_property
    def numbers(self) -> DataFrame:
        """The numeric columns unpivoted to `(posicao, valor)`; unparseable values are null.

        Medians and histograms take several passes, so strings are parsed once and materialized.
        """
        positions = self.of_kind(NUMERIC)
        df = self._read_cells(positions, "double", self.read_number)
        return df if all(map(self._typed_as, positions)) else materialize(df, "numbers")

    def moments(self) -> DataFrame:
        """Unpivot the date columns to `(posicao, valor)`; unparseable values are null."""
        return self._read_cells(self.of_kind(DATE), "timestamp_ntz", self.read_moment)

    def number_at(self, position: int) -> Column:
        """Return the column of `rows` at `position`, converted to double."""
        column = F.col(f"c{position}")
        return (
            column.cast("double")
            if self._typed_as(position)
            else self.read_number(column)
        )

    def read_number(self, text: Column) -> Column:
        return parse_amount(text) if self._amounts else parse_number(text)

    def read_moment(self, text: Column) -> Column:
        return (
            parse_utc_moment(text) if self._zoned else parse_moment(text, allow_t=True)
        )

    def kinds(self) -> DataFrame:
        """Return `(coluna, tipo)`, with each column's type inferred from all its values."""
        inferred_types = zip(self.names, (stats.kind for stats in self.facts.values()))
        return create_local_dataframe(
            self.spark, inferred_types, "coluna string, tipo string"
        )

    def column_kinds(self) -> DataFrame:
        """Return the inferred column types as `(coluna, posicao, tipo, tipo_amostra)`.

        `tipo_amostra` is inferred from a sample of each column's first 200 values. It differs
        from `tipo` when later rows hold a different type of data.
        """
        stats, samples = run_concurrently(
            self.spark, lambda: self.facts, self._preview_of_top_rows
        )
        sparse_positions = [
            pos
            for pos, sample in samples.items()
            if sample["values"] < min(stats[pos].values, _SAMPLE_VALUES)
        ]
        if sparse_positions:
            samples.update(self._preview(self._ordered_rows, sparse_positions))
        inferred_types = [
            (
                name,
                pos,
                stats[pos].kind,
                replace(stats[pos], **samples.get(pos, {})).kind,
            )
            for pos, name in zip(self.positions, self.names)
        ]
        schema = "coluna string, posicao int, tipo string, tipo_amostra string"
        return create_local_dataframe(self.spark, inferred_types, schema)

    @cached_property
    def _census(self) -> tuple[int, dict[int, ColumnStats]]:
        """The row count and per-column statistics, computed without a large shuffle."""
        text_cols = self._text_positions
        # String min/max does not support codegen and would slow typed columns in the same scan.
        groups = [
            group
            for group in (text_cols, sorted({*self.positions} - {*text_cols}))
            if group
        ]
        parse_counts, *aggregates = run_concurrently(
            self.spark,
            lambda: self._count_readable(self.texts(text_cols)),
            *(self._extents(group).first for group in groups),
        )
        stats = {}
        for pos, count, is_constant in sorted(
            c for agg in aggregates for c in agg.columns
        ):
            counts = {**parse_counts.get(pos, {}), "values": count}
            stats[pos] = ColumnStats(
                is_constant=is_constant, typed_as=self._typed_as(pos), **counts
            )
        return aggregates[0].rows, stats

    def _extents(self, positions: Sequence[int]) -> DataFrame:
        """Return one row: the row count and each column's (position, value count, is constant)."""
        exprs = [
            f"struct({pos}, count(c{pos}), min(c{pos}) <=> max(c{pos}))"
            for pos in positions
        ]
        return self.rows.selectExpr(
            "count(*) AS rows", f"array({', '.join(exprs)}) AS columns"
        )

    def _preview_of_top_rows(self) -> dict[int, dict[str, int]]:
        """Sample the first rows, which avoids a full sort and covers all but sparse columns."""
        if not self._is_ordered:
            return {}
        head_df = (
            self._ordered_rows.select("ordem").orderBy("ordem").limit(_SAMPLE_ROWS)
        )
        df = self._ordered_rows.filter(
            F.col("ordem") <= head_df.agg(F.max("ordem")).first()[0]
        )
        samples = self._preview(df, self._text_positions)
        return {pos: samples.get(pos, {"values": 0}) for pos in self._text_positions}

    def _preview(
        self, df: DataFrame, positions: Sequence[int]
    ) -> dict[int, dict[str, int]]:
        row_number = F.row_number().over(Window.partitionBy("posicao").orderBy("ordem"))
        return self._count_readable(
            unpivot(df, {pos: f"c{pos}" for pos in positions}, "string", "ordem")
            .filter("valor IS NOT NULL")
            .withColumn("place", row_number)
            .filter(F.col("place") <= _SAMPLE_VALUES)
        )

    def _count_readable(self, text_df: DataFrame) -> dict[int, dict[str, int]]:
        """Count the non-null values, dates and numbers per column; no value is both types."""
        text = F.col("valor")
        number = self.read_number(
            text if self._amounts else F.expr("replace(valor, ',', '.')")
        )
        # Fast path: most values are simple numbers or words, which a regex alone can classify.
        value_type = (
            F.when(text.rlike(r"\A-?\d{1,18}+(?:[.,]\d*+)?\z"), "numbers")
            .when(text.rlike(rf"\A(?![{SPACE}R$]*+[-+.,\d])"), "words")
            .when(F.isnotnull(self.read_moment(text)), "dates")
            .when(F.isnotnull(number), "numbers")
            .otherwise("words")
        )
        counts_df = (
            text_df.filter("valor IS NOT NULL").groupBy("posicao", value_type).count()
        )
        type_counts: dict[int, Counter] = defaultdict(Counter)
        for pos, type_name, count in counts_df.collect():
            type_counts[pos][type_name] = count
        return {
            pos: {
                "values": counts.total(),
                "dates": counts["dates"],
                "numbers": counts["numbers"],
            }
            for pos, counts in type_counts.items()
        }

    def _read_cells(
        self,
        positions: Sequence[int],
        value_type: str,
        parse: Callable[[Column], Column],
    ) -> DataFrame:
        """Cast typed columns and parse string ones, unpivoting first so they share one parser."""
        casts = {
            pos: f"CAST(c{pos} AS {value_type})"
            for pos in positions
            if self._typed_as(pos)
        }
        text_df = self.texts([pos for pos in positions if pos not in casts])
        parsed_df = text_df.withColumn("valor", parse(F.col("valor")))
        return unpivot(self.rows, casts, value_type).unionByName(parsed_df)

    @property
    def _text_positions(self) -> list[int]:
        return [pos for pos in self.positions if not self._typed_as(pos)]

    def _typed_as(self, position: int) -> str | None:
        if isinstance(self._types[position], _TIME_TYPES):
            return DATE
        return NUMERIC if isinstance(self._types[position], _NUMBER_TYPES) else None


def unpivot(
    df: DataFrame, exprs: dict[int, str], value_type: str, *id_columns: str
) -> DataFrame:
    """Unpivot to `(*id_columns, posicao, valor)`, with a row per SQL expression in `exprs`."""
    if not exprs:
        null_expr = f"CAST(NULL AS {value_type}) AS valor"
        return df.selectExpr(*id_columns, "0 AS posicao", null_expr).limit(0)
    pairs = ", ".join(f"{pos}, {expr}" for pos, expr in exprs.items())
    return df.selectExpr(
        *id_columns, f"stack({len(exprs)}, {pairs}) AS (posicao, valor)"
    )


def _normalize_value_sql(column: str, data_type: DataType) -> str:
    """Build SQL to null NaN and infinities and cast non-numeric, non-temporal types to string."""
    if isinstance(data_type, (FloatType, DoubleType)):
        return f"if(abs({column}) < double('inf'), {column}, NULL)"
    return (
        column
        if isinstance(data_type, _NUMBER_TYPES + _TIME_TYPES)
        else f"string({column})"
    )

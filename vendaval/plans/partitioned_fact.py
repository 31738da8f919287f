"""Fact table partitioned by year and month, so each month can be read or overwritten on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vendaval import schemas
from vendaval.operators.joins import skew_safe_join
from vendaval.sources.stored_table import StoredTable

_PARTITION_COLUMNS = ("ano", "mes")


class PartitionedFact:
    """Sales facts partitioned by `ano` and `mes`; both are null for dates not in `dim_time`."""

    def __init__(self, spark: SparkSession, path: str, dim_time: DataFrame) -> None:
        schema = StructType(
            [
                *schemas.FACT_SALES,
                *(schemas.DIM_TIME[name] for name in _PARTITION_COLUMNS),
            ]
        )
        self.table = StoredTable(
            spark,
            path,
            schema,
            partition_by=dict(zip(_PARTITION_COLUMNS, _PARTITION_COLUMNS)),
        )
        self._calendar = dim_time.select("date_key", *_PARTITION_COLUMNS)

    def write(self, fact: DataFrame) -> None:
        """Overwrite the whole table.

        Rebalancing writes one file per small month and splits a very large month across tasks.
        """
        fact_with_month = skew_safe_join(
            fact, self._calendar, "date_key", "left", spread_by="sale_key"
        )
        self.table.replace(fact_with_month.hint("rebalance", *_PARTITION_COLUMNS))

    def rewrite_month(self, fact: DataFrame, year: int, month: int) -> None:
        """Overwrite one month's partition with its rows from `fact`, if there are any.

        The filter on the month's date keys is pushed down to the scan, which can skip most files.
        """
        days = self._calendar.filter(
            (F.col("ano") == year) & (F.col("mes") == month)
        ).collect()
        month_sales = fact.filter(
            F.col("date_key").isin([day.date_key for day in days])
        )
        month_sales = month_sales.withColumns(
            {"ano": F.lit(year), "mes": F.lit(month)}
        ).hint("rebalance")
        self.table.replace_partitions(self.table.draft(month_sales))

    def latest_month(self) -> tuple[int, int] | None:
        """Return the latest non-null `(year, month)` partition, or None if there is none."""
        month_partitions = [
            values
            for values in self.table.partitions()
            if all(map(str.isdigit, values))
        ]
        return max(
            (tuple(map(int, values)) for values in month_partitions), default=None
        )

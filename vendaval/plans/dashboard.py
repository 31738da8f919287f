"""Load the dashboard's datasets, each from the first readable source."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vendaval import schemas
from vendaval.operators import audit, marts
from vendaval.operators.analyses import sales_summary
from vendaval.operators.star import Star, sales_wide
from vendaval.plans.transform import METRICS_TABLE
from vendaval.runtime.session import run_concurrently
from vendaval.sources import reports
from vendaval.sources.database import Database
from vendaval.sources.table_folder import TableFolder

NO_ORIGIN = "nenhuma"

_UNREADABLE = (FileNotFoundError, ValueError, PySparkException, Py4JJavaError)

DashboardSource = TableFolder | Database
_Part = TypeVar("_Part")

log = logging.getLogger(__name__)


class NoDashboardDataError(FileNotFoundError):
    """Raised when the star schema cannot be read from any source."""


@dataclass(frozen=True)
class DashboardData:
    """The star schema and its `origin`: `banco` (a database), `parquet` or `csv`.

    Every other table is loaded from the first of the `sources` that has a readable copy.
    """

    spark: SparkSession
    origin: str
    star: Star
    sources: Sequence[DashboardSource]
    quality_dir: str | None = None

    def sales(self) -> DataFrame:
        """Return the denormalized sales table."""
        return sales_wide(self.star)

    def saved_metrics(self) -> tuple[str, DataFrame | None]:
        """Return the origin and DataFrame of the saved business metrics."""
        return self._find(METRICS_TABLE, schemas.BUSINESS_METRICS)

    def metrics(self) -> DataFrame:
        """Return the saved business metrics, or compute them from the star schema if unavailable."""
        _, saved = self.saved_metrics()
        return saved or marts.business_metrics(
            self.star.fact_sales, self.star.dim_business
        )

    def lineage(self) -> DataFrame:
        """Return row counts per layer, falling back to cleaned feeds where staging was not saved."""

        def read_staging(feed: str) -> DataFrame | None:
            table_names = (f"stg_{feed}", f"clean_{feed}")
            candidates = (
                self._find(name, schemas.STAGING[feed]) for name in table_names
            )
            return next((df for _, df in candidates if df), None)

        staging_dfs = run_concurrently(
            self.spark, *(partial(read_staging, feed) for feed in schemas.STAGING)
        )
        staging = {
            f"stg_{feed}": df for feed, df in zip(schemas.STAGING, staging_dfs) if df
        }
        return audit.layer_lineage(self.spark, {**staging, **self.star._asdict()})

    def latest_runs(self) -> DataFrame | None:
        """Return the latest run log entries, or None if no source has the log."""
        _, executions = self._find("executions", schemas.EXECUTIONS)
        return executions and marts.latest_runs(executions)

    def report(self) -> DataFrame | None:
        """Return the latest quality report as one nested row, or None if missing or unreadable."""
        try:
            report = self.quality_dir and reports.read_latest_report(
                self.spark, self.quality_dir
            )
            return (
                report
                if report and report.filter("resumo.depois IS NOT NULL").first()
                else None
            )
        except _UNREADABLE as error:
            log.warning(
                "Cannot read the latest quality report: %s", type(error).__name__
            )
            return None

    def landing_figures(self) -> DataFrame:
        """Return one row of KPIs: dated sales, their revenue and businesses, and checks passed."""
        report = self.report()
        summary = report.first().resumo.depois.asDict() if report else {}
        passed, total = (
            F.lit(summary.get(name)).cast("int") for name in ("pass", "total")
        )
        kpis = sales_summary(self.sales())
        return kpis.withColumns({"checks_aprovados": passed, "checks_total": total})

    def _find(self, name: str, schema: StructType) -> tuple[str, DataFrame | None]:
        source, df = _read_first_available(
            self.sources, name, partial(_read_and_verify, self.spark, name, schema)
        )
        return _get_origin(source), df


def load_dashboard(
    spark: SparkSession,
    folder: str,
    database: Database | None = None,
    default_database: Database | None = None,
    quality_dir: str | None = None,
) -> DashboardData:
    """Load dashboard data from the first source where all four star schema tables are readable.

    A configured `database` takes precedence over the Parquet and CSV copies in `folder`. Without
    one, the fallback order is Parquet, `default_database`, CSV.
    """

    def read_star(source: DashboardSource) -> Star:
        if isinstance(source, Database):
            return source.read_star(spark)
        jobs = (
            partial(_read_and_verify, spark, *table, source)
            for table in schemas.STAR.items()
        )
        return Star(*run_concurrently(spark, *jobs))

    parquet, csv = (
        TableFolder(spark, folder, file_format) for file_format in ("parquet", "csv")
    )
    candidates = (
        [database, parquet, csv] if database else [parquet, default_database, csv]
    )
    search_order = list(filter(None, candidates))
    source, star = _read_first_available(search_order, "the star", read_star)
    if star is None:
        tried = ", ".join(map(_get_origin, search_order))
        raise NoDashboardDataError(
            f"No readable copy of the star in {folder} (tried {tried})"
        )
    sources = [source, parquet, csv] if isinstance(source, Database) else [parquet, csv]
    return DashboardData(spark, _get_origin(source), star, sources, quality_dir)


def _read_first_available(
    sources: Sequence[DashboardSource],
    dataset_name: str,
    read: Callable[[DashboardSource], _Part],
) -> tuple[DashboardSource | None, _Part | None]:
    for source in sources:
        try:
            return source, read(source)
        except _UNREADABLE as error:
            level = (
                logging.INFO
                if isinstance(error, FileNotFoundError)
                else logging.WARNING
            )
            error_type = type(error).__name__
            log.log(
                level,
                "Cannot read %s from %s: %s",
                dataset_name,
                _get_origin(source),
                error_type,
            )
    return None, None


def _read_and_verify(
    spark: SparkSession, name: str, schema: StructType, source: DashboardSource
) -> DataFrame:
    """Read a table, forcing a full scan of file sources to surface read errors.

    A no-op write is used because reads are lazy and `count()` does not decode the data.
    """
    if isinstance(source, Database):
        return source.read_table(spark, name, schema)
    df = source.read(name, schema)
    df.write.format("noop").mode("append").save()
    return df


def _get_origin(source: DashboardSource | None) -> str:
    if source is None:
        return NO_ORIGIN
    return "banco" if isinstance(source, Database) else source.file_format

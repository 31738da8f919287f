"""Data profiling queries for the uploaded sheet and for an already typed table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from vendaval.profiling import sections
from vendaval.profiling.insights import insights
from vendaval.profiling.profile import profile_table
from vendaval.profiling.sheet import Sheet
from vendaval.sources.dataset import read_table

_UPLOAD = "uploaded_sheet"
_UPLOAD_ORDER = "row_no"

log = logging.getLogger(__name__)


def profile_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the upload, log the findings and return all applicable sections in one schema."""
    profile = profile_table(read_table(spark, data_dir, _UPLOAD), _UPLOAD_ORDER)
    for finding in profile.insights().collect():
        log.info("Finding %d: %s", finding.ordem, finding.mensagem)
    return profile.report()


def profile_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile `lineitem`, whose numeric and timestamp columns are typed rather than strings."""
    return profile_table(read_table(spark, data_dir, "lineitem")).report()


def profile_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each column as empty, constant, date, numeric or categorical."""
    return _read_upload(spark, data_dir).column_kinds()


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, columns, null cells and duplicate rows."""
    return sections.summary(_read_upload(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median, sum, range and standard deviation per numeric column."""
    return sections.numeric_statistics(_read_upload(spark, data_dir))


def profile_numeric_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric statistics, parsing `2,5` and `R$ 1.480,50` as numbers instead of nulls."""
    sheet = Sheet(read_table(spark, data_dir, _UPLOAD), _UPLOAD_ORDER, amounts=True)
    return sections.numeric_statistics(sheet)


def profile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 20 equal-width bins for each numeric column."""
    return sections.histograms(_read_upload(spark, data_dir))


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of numeric columns."""
    return sections.correlations(_read_upload(spark, data_dir))


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most frequent values of each categorical column."""
    return sections.top_values(_read_upload(spark, data_dir))


def profile_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per period for each date column."""
    return sections.time_series(_read_upload(spark, data_dir))


def profile_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows, null cells, most frequent values and strong correlations."""
    sheet = _read_upload(spark, data_dir)
    return insights(
        sheet,
        sections.summary(sheet),
        sections.top_values(sheet, 1),
        sections.correlations(sheet),
    )


def approx_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and numeric values and estimate distinct counts and medians in a single pass."""
    return sections.approx_column_stats(_read_upload(spark, data_dir))


def _read_upload(spark: SparkSession, data_dir: str) -> Sheet:
    return Sheet(read_table(spark, data_dir, _UPLOAD), _UPLOAD_ORDER)

"""Pipeline run log with one row per finished stage."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Row
from pyspark.sql import functions as F

from vendaval.runtime.clock import utc_now
from vendaval.sources.stored_table import StoredTable

MAX_DETAILS = 500

log = logging.getLogger(__name__)


@dataclass
class StageRecord:
    """Row count and details that a running stage sets for its log entry."""

    rows: int = 0
    details: str = ""


class RunLog:
    """Appends stage records to a table with the `schemas.EXECUTIONS` schema."""

    def __init__(self, table: StoredTable) -> None:
        self.table = table

    def record(
        self,
        stage: str,
        status: str,
        row_count: int = 0,
        duration_seconds: float = 0.0,
        details: str = "",
    ) -> None:
        """Append a record with the next execution ID. Errors log a warning rather than fail the job."""
        try:
            entry_df = self.table.read().agg(
                F.expr("coalesce(max(execution_id), 0) + 1 AS execution_id"),
                F.expr(
                    f"TIMESTAMP_NTZ '{utc_now():%Y-%m-%d %H:%M:%S}' AS data_execucao"
                ),
                F.lit(stage).alias("etapa"),
                F.lit(status).alias("status"),
                F.lit(row_count).cast("long").alias("registros"),
                F.lit(round(float(duration_seconds), 2)).alias("duracao_seg"),
                F.lit(details[:MAX_DETAILS]).alias("detalhes"),
            )
            self.table.append(entry_df)
        except Exception as error:
            log.warning("Could not log stage %s: %s", stage, error)

    def success(self, stage: str, details: str) -> Row | None:
        """Return a successful run record matching the stage and details, or None."""
        condition = (F.col("etapa") == stage) & (F.col("detalhes") == details)
        return self.table.read().filter(condition).filter("status = 'OK'").first()

    @contextmanager
    def stage(self, name: str) -> Iterator[StageRecord]:
        """Time the block and record it as `OK`, or as `ERRO` with the exception it raised."""
        stage, status = StageRecord(), "ERRO"
        start_time = time.monotonic()
        try:
            yield stage
            status = "OK"
        except Exception as error:
            stage.details = f"{type(error).__name__}: {error}"
            raise
        finally:
            self.record(
                name, status, stage.rows, time.monotonic() - start_time, stage.details
            )

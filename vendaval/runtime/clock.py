"""Run timestamps in UTC with second precision, regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time, truncated to seconds."""
    return datetime.now(timezone.utc).replace(microsecond=0)


def batch_id(started_at: datetime | None = None) -> str:
    """Return the batch ID for a run's facts: its start time formatted as `yyyyMMdd_HHmmss`."""
    return f"{started_at or utc_now():%Y%m%d_%H%M%S}"


def timestamp_literal(dt: datetime | None = None) -> Column:
    """Return a timestamp literal so that task retries and later reads all see the same value."""
    return F.timestamp_seconds(F.lit(int((dt or utc_now()).timestamp())))

"""Points in time read as UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_time(instant: str) -> Column:
    """The wall-clock time in UTC (a timestamp without zone) of a timestamp column."""
    return F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + unix_micros({instant}) * INTERVAL '0.000001' SECOND")


def utc_date(instant: str) -> Column:
    """The calendar day in UTC of a timestamp column."""
    return F.to_date(utc_time(instant))

"""Timestamp literals without time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

FLOOR = dt.datetime(1900, 1, 1)


def to_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Parse ``YYYY-MM-DD[ HH:MM:SS[.ffffff]]`` (or pass a datetime through)."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value.strip())


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal.  It is folded to a constant, so filters on
    load times reach the Parquet scan as pushed filters."""
    stamp = to_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(stamp).cast("timestamp_ntz")


def date_lit(value: str | dt.date) -> Column:
    """A ``date`` literal."""
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")

"""Event-time helpers.  Epoch values are milliseconds; timestamps are UTC instants."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def millis_to_timestamp(c: str | Column) -> Column:
    """Exact epoch-millisecond to timestamp conversion (no floating point)."""
    return F.timestamp_millis(F.col(c) if isinstance(c, str) else c)


def event_time(c: str | Column = "client_timestamp") -> Column:
    """Event time of a row: the client clock, as a timestamp."""
    return millis_to_timestamp(c)


def timestamp_to_millis(c: str | Column) -> Column:
    return F.unix_millis(F.col(c) if isinstance(c, str) else c)


def utc_millis(iso: str) -> int:
    """Epoch milliseconds of an ISO-8601 instant; a value without an offset is taken as UTC."""
    t = _dt.datetime.fromisoformat(iso.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=_dt.timezone.utc)
    return int(t.timestamp() * 1000)


def utc_date(c: str | Column = "client_timestamp") -> Column:
    """UTC calendar date of an epoch-millisecond column, independent of the session time zone."""
    ms = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


_UNIT_MS = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}


def duration_ms(text: str) -> int:
    """Milliseconds of a duration string such as ``"30 minutes"`` or ``"1 hour"``."""
    n, unit = text.split()
    return int(n) * _UNIT_MS[unit.rstrip("s")]

"""Payload map access."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def payload_value(key: str, payload: str | Column = "payload") -> Column:
    """The payload value for ``key``; null when the key or the whole payload is absent."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return p.getItem(key)

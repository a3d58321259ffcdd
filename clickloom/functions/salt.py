"""Salt buckets that spread a hot key over several storage keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def salt_bucket(key: str | Column = "event_id", buckets: int = 16) -> Column:
    """First eight hex digits of md5(key) as an unsigned number, modulo ``buckets``.

    md5 hex digits are the same in every engine, so stored buckets can be
    recomputed anywhere; Spark's own ``hash`` would not be portable.
    """
    k = F.col(key) if isinstance(key, str) else key
    head = F.conv(F.substring(F.md5(k.cast("string")), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(buckets)).cast("int")

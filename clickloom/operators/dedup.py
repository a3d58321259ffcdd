"""Duplicate removal: redelivered copies and double-submitted checkouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions import event_time, payload_value
from clickloom.operators.ordered import with_previous

HOUR_MS = 3_600_000


def deduplicate_events(df: DataFrame, watermark: str | None = None) -> DataFrame:
    """One row per event_id.

    Batch: an aggregate on event_id, combined map-side, so even a very large group of
    copies collapses before the shuffle.  Streaming (``watermark`` given): each id
    passes once while its state is kept, bounded by the event-time watermark.
    """
    if watermark:
        timed = df.where(F.col("client_timestamp").isNotNull()).withColumn("__event_time", event_time())
        return timed.withWatermark("__event_time", watermark).dropDuplicatesWithinWatermark(["event_id"]).drop(
            "__event_time"
        )
    return df.dropDuplicates(["event_id"])


def deduplicate_checkouts(df: DataFrame, within_ms: int = 10_000, bucket_ms: int = HOUR_MS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Checkouts that do not repeat the session's previous checkout value within ``within_ms``.

    Checkouts of a session are ordered by (client_timestamp, event_id); one is a
    repeat when the immediately preceding checkout has the same cart_value text
    and is at most ``within_ms`` earlier.  Copies of one event are repeats of each
    other, so they are collapsed first.  ``keep`` names further columns to return.
    """
    checkouts = (
        df.where(
            (F.col("event_type") == F.lit("checkout"))
            & F.col("session_id").isNotNull()
            & F.col("client_timestamp").isNotNull()
        )
        .select("event_id", "session_id", "user_id", "client_timestamp", payload_value("cart_value").alias("cart_value"), *keep)
        .dropDuplicates(["event_id"])
    )
    ordered = with_previous(
        checkouts,
        keys=["session_id"],
        order=["client_timestamp", "event_id"],
        carry=["client_timestamp", "cart_value"],
        bucket=F.floor(F.col("client_timestamp") / F.lit(bucket_ms)),
    )
    repeat = (
        F.col("cart_value").isNotNull()
        & F.col("prev_cart_value").isNotNull()
        & (F.col("cart_value") == F.col("prev_cart_value"))
        & ((F.col("client_timestamp") - F.col("prev_client_timestamp")) <= F.lit(within_ms))
    )
    return ordered.where(~F.coalesce(repeat, F.lit(False))).select(
        "event_id", "session_id", "user_id", "client_timestamp", "cart_value", *keep
    )

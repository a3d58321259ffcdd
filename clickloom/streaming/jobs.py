"""Streaming jobs.  Each takes a streaming DataFrame and folders, and returns the started query.

Triggers default to ``availableNow`` (process what is there, then stop), which
suits scheduled runs and tests; pass ``trigger={"processingTime": "10 seconds"}``
for a continuously running job.  Every job checkpoints, so a restart resumes
where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.operators import dedup, enrich, intake, lateness, sessions
from clickloom.sources import serving
from clickloom.sources.topic import decode_events
from clickloom.schema import ENRICHED_COLUMNS
from clickloom.functions.time import duration_ms
from clickloom.streaming import state

WATERMARK = "5 minutes"


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _append_parquet(df: DataFrame, path: str, checkpoint: str, trigger=None, partition_by=None) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _start(w.outputMode("append"), trigger)


# ---- topic enrichment ----------------------------------------------------------------


def enrich_topic(
    messages: DataFrame, sink: str, checkpoint: str, geo_ranges: DataFrame | None = None, trigger=None
) -> StreamingQuery:
    """Decode raw topic messages, enrich them and append them keyed by user_id.

    The sink rows are (key, value, topic_partition, topic_offset): the user id and
    the enriched event as a JSON document, with the source position kept so every
    record can be traced.  The file sink commits each batch exactly once.
    """
    decoded = decode_events(messages, keep=("topic_partition", "topic_offset"))
    enriched = enrich.enrich_events(decoded, geo_ranges).select(*ENRICHED_COLUMNS, "topic_partition", "topic_offset")
    encoded = enriched.select(
        F.col("user_id").cast("binary").alias("key"),
        F.to_json(F.struct(*ENRICHED_COLUMNS)).cast("binary").alias("value"),
        "topic_partition",
        "topic_offset",
    )
    return _append_parquet(encoded, sink, checkpoint, trigger)


def intake_topic(messages: DataFrame, sink: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Strict intake: accepted documents stamped, enriched and published keyed by user_id;
    rejected ones quarantined with their reason.  Both outputs of a batch are written
    under that batch's id, so a retried batch replaces its own output."""

    def write(batch: DataFrame, batch_id: int) -> None:
        verdicts = intake.collector_intake(batch, also=("topic", "message_key", "message_value", "append_time")).persist()
        accepted = verdicts.where(F.col("status") == intake.ACCEPTED).drop("status", "reason", "message_key", "message_value", "append_time")
        enriched = accepted.withColumn("is_bot", enrich.is_bot("user_agent")).withColumn(
            "country_code", enrich.country_from_octet("ip_address")
        ).withColumn("ingestion_timestamp", F.current_timestamp())
        serving.write_batch(
            enriched.select(F.col("user_id").cast("binary").alias("key"), "*"), batch_id, f"{sink}/accepted"
        )
        rejected = verdicts.where(F.col("status") == intake.REJECTED).select(
            "topic", "topic_partition", "topic_offset", "message_key", "message_value", "append_time", "reason"
        )
        serving.write_batch(rejected, batch_id, f"{sink}/rejected")
        verdicts.unpersist()

    w = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(w, trigger)


# ---- row streams ------------------------------------------------------------------------


def deduplicate_events(events: DataFrame, sink: str, checkpoint: str, trigger=None) -> StreamingQuery:
    return _append_parquet(dedup.deduplicate_events(events, watermark=WATERMARK), sink, checkpoint, trigger)


def sessionize(events: DataFrame, sink: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Completed visits, each appended once after the watermark passes its end."""
    return _append_parquet(sessions.sessionize(events, watermark=WATERMARK), sink, checkpoint, trigger)


def route_late_events(events: DataFrame, timely_sink: str, late_sink: str, checkpoint: str, trigger=None):
    """Route every row on arrival (before any watermark) to a timely and a late sink."""
    routed = lateness.route_late_events(events)
    timely = _append_parquet(
        routed.where(F.col("route") == lateness.TIMELY), timely_sink, f"{checkpoint}/timely", trigger
    )
    late = _append_parquet(routed.where(F.col("route") == lateness.LATE), late_sink, f"{checkpoint}/late", trigger)
    return timely, late


def track_sessions(events: DataFrame, store: str, checkpoint: str, trigger=None, watermark: str = WATERMARK) -> StreamingQuery:
    """Live session features upserted into a session store keyed by (user, session, start).

    Bots and repeats are kept; rows without event time are left out.  Readers of the store
    apply the 2-hour expiry with ``serving.read_live_store``; final rows replace the open ones of a visit.
    """
    track = lambda batch, batch_id: state.track_batch(batch, batch_id, store, duration_ms(watermark))
    return _start(events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(track), trigger)


def write_updates(df: DataFrame, checkpoint: str, fmt: str = "console", query_name: str | None = None, trigger=None):
    """Emit each changed aggregate row with its cumulative totals (update mode) to ``console`` or ``memory``."""
    writer = df.writeStream.outputMode("update").format(fmt).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return _start(writer, trigger)

"""Named streaming and storage jobs over a folder of input tables.

Each job streams its input table (a file stream over the table's Parquet data)
through the streaming operator into a sink under a fresh folder of the session's
checkpoint root, waits until the available input is processed, and returns the
sink's contents as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.functions.time import utc_millis
from clickloom.operators import enrich, intake, metrics, monitoring
from clickloom.schema import ENRICHED_SCHEMA, EVENT_COLUMNS, PRODUCT_COUNT_COLUMNS
from clickloom.sources import archive, avro, serving
from clickloom.sources.tables import read_click_events, read_table, store, stream_click_events, stream_table
from clickloom.sources.topic import decode_encoded, decode_events, read_event_stream
from clickloom.streaming import jobs, state
from clickloom.streaming.runner import StreamFolders, await_all

REPLAY_START = "2026-03-04T00:00:00Z"
REPLAY_END = "2026-03-06T12:00:00Z"

STORE_AS_OF = "2026-03-09T00:00:00Z"

# Event fields that product counts read; the others are not parsed.
COUNTED_FIELDS = ("event_type", "client_timestamp", "user_agent", "payload")

_TOPIC_POSITION = ("topic_partition", "topic_offset")


def _upsert_job(spark: SparkSession, tables_dir: str, name: str, build, keys: list[str]) -> DataFrame:
    folders = StreamFolders.fresh(spark, name)
    events = stream_click_events(spark, tables_dir)
    query_df = build(events)
    q = serving.upsert_stream(query_df, folders.sink(), folders.checkpoint(), keys)
    await_all(q)
    cols = query_df.columns
    current = serving.read_current(spark, folders.sink(), keys, schema=query_df.schema)
    return current.select(*cols)


def product_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute product counts kept by a watermarked stream; final totals per key."""
    return _upsert_job(
        spark, tables_dir, "product_counts_stream",
        lambda ev: metrics.product_counts(ev, watermark=jobs.WATERMARK), ["product_id", "window_start"],
    )


def salted_serving_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The salted per-minute product table as the stream leaves it."""
    return _upsert_job(
        spark, tables_dir, "salted_serving_upsert",
        lambda ev: metrics.salted_product_counts(ev, watermark=jobs.WATERMARK),
        ["product_id", "salt_bucket", "window_start"],
    )


def category_serving_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly category table as the stream leaves it."""
    catalog = read_table(spark, tables_dir, "product_catalog")
    return _upsert_job(
        spark, tables_dir, "category_serving_upsert",
        lambda ev: metrics.category_counts(ev, catalog, watermark=jobs.WATERMARK), ["category_id", "window_start"],
    )


def sliding_conversion_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming hourly conversion per category, sliding every five minutes."""
    catalog = read_table(spark, tables_dir, "product_catalog")
    return _upsert_job(
        spark, tables_dir, "sliding_conversion_stream",
        lambda ev: metrics.sliding_conversion(ev, catalog, watermark=jobs.WATERMARK), ["category_id", "window_start"],
    )


def gmv_by_minute_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming checkout count and gross merchandise value per minute."""
    return _upsert_job(
        spark, tables_dir, "gmv_by_minute_stream",
        lambda ev: metrics.gmv_by_minute(ev, watermark=jobs.WATERMARK), ["window_start"],
    )


def inventory_burn_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming cart adds and carted units per product and minute."""
    return _upsert_job(
        spark, tables_dir, "inventory_burn_stream",
        lambda ev: metrics.carted_units(ev, watermark=jobs.WATERMARK), ["product_id", "window_start"],
    )


def ingest_throughput_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming events received per minute of arrival time."""
    return _upsert_job(
        spark, tables_dir, "ingest_throughput_stream",
        lambda ev: monitoring.ingest_throughput(ev, watermark=jobs.WATERMARK), ["window_start"],
    )


def latency_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming approximate arrival-delay percentiles per hour of arrival time."""
    return _upsert_job(
        spark, tables_dir, "latency_percentiles_approx",
        lambda ev: monitoring.latency_percentiles_approx(ev, watermark=jobs.WATERMARK), ["window_start"],
    )


def high_rate_sessions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming alert table of sessions over 30 events a minute."""
    return _upsert_job(
        spark, tables_dir, "high_rate_sessions_stream",
        lambda ev: monitoring.flag_high_rate_sessions(ev, 30, watermark=jobs.WATERMARK),
        ["user_id", "session_id", "window_start"],
    )


def deduplicate_events_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event id passed once by a watermarked stream."""
    folders = StreamFolders.fresh(spark, "deduplicate_events_stream")
    q = jobs.deduplicate_events(stream_click_events(spark, tables_dir), folders.sink(), folders.checkpoint())
    await_all(q)
    return spark.read.schema(read_click_events(spark, tables_dir).schema).parquet(folders.sink()).select(*EVENT_COLUMNS)


def _topic_schema(spark: SparkSession, tables_dir: str) -> T.StructType:
    return read_table(spark, tables_dir, "topic_records").schema


_ENRICHED_OUT = T.StructType(ENRICHED_SCHEMA.fields)


def _enrich_topic_job(spark: SparkSession, tables_dir: str, name: str, geo: DataFrame | None) -> DataFrame:
    folders = StreamFolders.fresh(spark, name)
    messages = stream_table(spark, tables_dir, "topic_records", schema=_topic_schema(spark, tables_dir))
    await_all(jobs.enrich_topic(messages, folders.sink(), folders.checkpoint(), geo_ranges=geo))
    written = spark.read.parquet(folders.sink())
    docs = written.select(
        F.from_json(F.col("value").cast("string"), _ENRICHED_OUT).alias("e"), *_TOPIC_POSITION
    )
    return docs.select("e.*", *_TOPIC_POSITION)


def enrich_raw_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw topic decoded, flagged and geolocated by first octet, written keyed by user."""
    return _enrich_topic_job(spark, tables_dir, "enrich_raw_topic", None)


def enrich_with_geo_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw topic enriched with the country from the address-range table."""
    return _enrich_topic_job(spark, tables_dir, "enrich_with_geo_ranges", read_table(spark, tables_dir, "geo_ranges"))


def intake_and_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict intake of the raw topic: accepted events stamped and enriched; rejects quarantined."""
    folders = StreamFolders.fresh(spark, "intake_and_enrich")
    messages = stream_table(spark, tables_dir, "topic_records", schema=_topic_schema(spark, tables_dir))
    await_all(jobs.intake_topic(messages, folders.sink(), folders.checkpoint()))
    cols = [
        "topic_partition", "topic_offset", *EVENT_COLUMNS, "is_bot", "country_code", "ingestion_timestamp",
    ]
    accepted = serving.read_current(spark, f"{folders.sink()}/accepted", ["topic", "topic_partition", "topic_offset"])
    return accepted.select(*cols)


def collector_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic document checked against the request model; accepted ones stamped."""
    verdicts = intake.collector_intake(read_table(spark, tables_dir, "topic_records"))
    keyed = verdicts.withColumn("message_key", F.col("user_id").cast("binary"))
    return store(keyed, "collector_intake", partition_by=("status",)).drop("message_key")


def topic_to_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute human product counts straight from the raw topic messages."""
    decoded = decode_events(read_table(spark, tables_dir, "topic_records"), fields=COUNTED_FIELDS)
    return metrics.product_counts(decoded)


def _enriched_topic(spark: SparkSession, tables_dir: str, name: str) -> StreamFolders:
    """Write the enriched topic from the raw one."""
    folders = StreamFolders.fresh(spark, name)
    messages = stream_table(spark, tables_dir, "topic_records", schema=_topic_schema(spark, tables_dir))
    await_all(jobs.enrich_topic(messages, folders.sink(), folders.checkpoint()))
    return folders


def enriched_topic_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute human product counts from the enriched topic, by the bot flag stored in it."""
    folders = _enriched_topic(spark, tables_dir, "enriched_topic_product_counts")
    schema = spark.read.parquet(folders.sink()).schema
    stored = read_event_stream(spark, "parquet", {"path": folders.sink()}, schema)
    events = enrich.exclude_bots(decode_encoded(stored, _ENRICHED_OUT))
    counts = metrics.product_counts(events, watermark=jobs.WATERMARK)
    keys = ["product_id", "window_start"]
    await_all(serving.upsert_stream(counts, folders.sink("counts"), folders.checkpoint("counts"), keys))
    return serving.read_current(spark, folders.sink("counts"), keys, schema=counts.schema).select(*counts.columns)


def enriched_topic_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched topic decoded again; fails unless it equals the enrichment of the raw topic."""
    folders = _enriched_topic(spark, tables_dir, "enriched_topic_roundtrip")
    written = spark.read.parquet(folders.sink()).withColumn("message_key", F.col("key").cast("string"))
    decoded = store(decode_encoded(written, _ENRICHED_OUT, keep=("message_key",)), "enriched_topic_roundtrip", "decoded")
    raw = enrich.enrich_events(decode_events(read_table(spark, tables_dir, "topic_records")))
    # Maps cannot be compared as rows, so payloads are as sorted entries.
    compared = [c for c in _ENRICHED_OUT.names if c not in ("ingestion_timestamp", "payload")]
    rows = lambda df, key: df.groupBy(F.col(key).alias("message_key"), *compared, F.sort_array(F.map_entries("payload")).alias("payload")).count()
    left, right = rows(decoded, "message_key"), rows(raw, "user_id")
    if not (left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()):
        raise ValueError("the enriched topic differs from the enrichment of the raw topic")
    return decoded


def session_store_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits in the live session store that were active in the two hours before an instant."""
    folders = StreamFolders.fresh(spark, "session_store_expiry")
    await_all(jobs.track_sessions(stream_click_events(spark, tables_dir), folders.sink(), folders.checkpoint()))
    live = serving.read_live_store(
        spark, folders.sink(), ["user_id", "session_id", "session_start_ts"], F.timestamp_millis(F.lit(utc_millis(STORE_AS_OF))),
        schema=T._parse_datatype_string(state.OUTPUT_SCHEMA),
    )
    return live.drop("is_final")


# ---- archive ----------------------------------------------------------------------------


def _archive(spark: SparkSession, tables_dir: str, name: str) -> str:
    path = StreamFolders.fresh(spark, name).sink("archive")
    archive.write_archive(read_click_events(spark, tables_dir), path)
    return path


def archive_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw events archived by UTC event date and read back."""
    return archive.read_archive(spark, _archive(spark, tables_dir, "archive_raw_events"))


def replay_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An archived time range read back, pruned to its date partitions."""
    path = _archive(spark, tables_dir, "replay_archive")
    return archive.replay_archive(spark, path, REPLAY_START, REPLAY_END)


def recount_archived_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute product counts recomputed from a replayed archive range."""
    path = _archive(spark, tables_dir, "recount_archived_range")
    replayed = archive.replay_archive(spark, path, REPLAY_START, REPLAY_END)
    return metrics.product_counts(replayed.drop("event_date")).select(*PRODUCT_COUNT_COLUMNS)


# ---- Avro ---------------------------------------------------------------------------------


def avro_events_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events stored as Avro under the declared record (unholdable rows quarantined) and read back."""
    folders = StreamFolders.fresh(spark, "avro_events_roundtrip")
    avro.store_events(read_click_events(spark, tables_dir), folders.sink("avro"), folders.sink("quarantine"))
    return avro.read_avro(spark, folders.sink("avro")).select(*EVENT_COLUMNS)

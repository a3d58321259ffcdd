"""The live session store after out-of-order events, joined visits, restarts and expiry."""

from pyspark.sql import functions as F

from clickloom.operators import sessions
from clickloom.plans import streams
from clickloom.schema import EVENT_SCHEMA
from clickloom.sources import serving
from clickloom.sources.tables import read_click_events, read_table
from clickloom.streaming import jobs, state
from clickloom.streaming.runner import await_all
from clickloom.streaming.state import OUTPUT_SCHEMA

KEYS = ["user_id", "session_id", "session_start_ts"]
MINUTE, HOUR = 60_000, 3_600_000
START = 1_772_500_000_000


def test_store_holds_one_entry_for_each_visit(spark, scratch):
    folder, store, checkpoint = f"{scratch}/events", f"{scratch}/store", f"{scratch}/checkpoint"

    def arrive(*events):
        """Made-up events that arrive together; each call resumes the stream where it stopped."""
        rows = [(f"e{t}{u}", u, "s", "page_view", START + t * MINUTE, None, None, None, None, {}) for u, t in events]
        spark.createDataFrame(rows, EVENT_SCHEMA).write.mode("append").parquet(folder)
        await_all(jobs.track_sessions(spark.readStream.schema(EVENT_SCHEMA).parquet(folder), store, checkpoint, watermark="1 hour"))

    def live(as_of):
        schema = spark.createDataFrame([], OUTPUT_SCHEMA).schema
        rows = serving.read_live_store(spark, store, KEYS, F.timestamp_millis(F.lit(as_of)), schema=schema)
        return sorted((r["user_id"], (r["last_activity_timestamp"] - START) // MINUTE, r["event_count"]) for r in rows.collect())

    arrive(("a", 20), ("b", 0), ("b", 40))
    assert live(START) == [("a", 20, 1), ("b", 0, 1), ("b", 40, 1)]
    arrive(("a", 15), ("b", 20))
    assert live(START) == [("a", 20, 2), ("b", 40, 3)]
    assert live(START + 20 * MINUTE + 2 * HOUR) == [("b", 40, 3)]
    assert live(START + 20 * MINUTE + 2 * HOUR - 1) == [("a", 20, 2), ("b", 40, 3)]


def test_tracker_restarts_and_retries_batches(spark, scratch, sf_small):
    """Events that arrive in three parts, with one batch run twice, end as the visits of all of them."""
    events = read_click_events(spark, sf_small).where("client_timestamp is not null")
    cuts = events.selectExpr("percentile(client_timestamp, array(0.3, 0.6))").first()[0]
    part = F.when(F.col("client_timestamp") < cuts[0], 0).when(F.col("client_timestamp") < cuts[1], 1).otherwise(2)
    store, delay = f"{scratch}/store", 24 * HOUR
    for batch_id in (0, 1, 1, 2):
        state.track_batch(events.where(part == batch_id), batch_id, store, delay)
    schema = spark.createDataFrame([], OUTPUT_SCHEMA).schema
    rows = serving.read_current(spark, store, KEYS, schema=schema).where("event_count > 0")
    want = sessions.sessionize(events).select(*KEYS, "event_count", "is_purchased")
    got = rows.select(*want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert 0 < rows.where("is_final").count() < rows.count()


def test_tracker_reads_events_once_without_python(spark, sf_small):
    plan = state.update_visits(read_click_events(spark, sf_small), None, None)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Python" not in plan and "Pandas" not in plan


def test_enriched_topic_counts_equal_raw_topic_counts(spark, sf_small):
    want = streams.topic_to_product_counts(spark, sf_small)
    got = streams.enriched_topic_product_counts(spark, sf_small)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_decoded_enriched_topic_has_all_messages(spark, odd_dir):
    got = streams.enriched_topic_roundtrip(spark, odd_dir)
    assert got.count() == read_table(spark, odd_dir, "topic_records").count()
    assert got.where("ingestion_timestamp is null or not (message_key <=> user_id)").isEmpty()


def test_store_read_equals_final_visits(spark, sf_small):
    got = streams.session_store_expiry(spark, sf_small).select("user_id", "session_id", "event_count", "last_activity_timestamp")
    visits = sessions.sessionize(read_click_events(spark, sf_small)).count()
    assert 0 < got.count() < visits
    assert got.groupBy("user_id", "session_id", "last_activity_timestamp").count().where("count > 1").isEmpty()

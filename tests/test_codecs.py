"""Topic codecs, generic stream reader/writer, update-mode output and the catalog category join."""

from pyspark.sql import functions as F

from clickloom.operators import metrics
from clickloom.operators.enrich import attach_category
from clickloom.schema import EVENT_COLUMNS
from clickloom.sources.tables import read_click_events
from clickloom.sources.topic import decode_events, encode_events, read_event_stream, write_event_stream
from clickloom.streaming import jobs
from clickloom.streaming.runner import await_all


def _sorted(rows):
    return sorted(rows, key=repr)


def test_decode_of_encode_is_identity(spark, odd_dir):
    events = read_click_events(spark, odd_dir)
    messages = encode_events(events).withColumnRenamed("value", "message_value")
    back = decode_events(messages).select(*EVENT_COLUMNS)
    assert _sorted(back.collect()) == _sorted(events.collect())
    keys = encode_events(events).select(F.col("key").cast("string").alias("k")).collect()
    assert _sorted([r.k for r in keys if r.k is not None]) == _sorted(
        [r.user_id for r in events.select("user_id").collect() if r.user_id is not None]
    )


def test_stream_writer_and_reader_round_trip(spark, scratch, sf_small):
    events = read_click_events(spark, sf_small)
    src = f"{scratch}/src"
    events.write.parquet(src)
    stream = spark.readStream.schema(events.schema).parquet(src)
    await_all(write_event_stream(stream, "parquet", f"{scratch}/ckpt", {"path": f"{scratch}/topic"}))
    messages = read_event_stream(spark, "parquet", {"path": f"{scratch}/topic"}, schema="key binary, value binary")
    q = (
        decode_events(messages, value="value")
        .writeStream.format("memory")
        .queryName("decoded_topic")
        .option("checkpointLocation", f"{scratch}/ckpt2")
        .trigger(availableNow=True)
        .start()
    )
    await_all(q)
    assert _sorted(spark.table("decoded_topic").collect()) == _sorted(events.collect())


def test_update_mode_output_to_memory(spark, scratch, sf_small):
    events = read_click_events(spark, sf_small)
    src = f"{scratch}/src"
    events.write.parquet(src)
    stream = spark.readStream.schema(events.schema).parquet(src)
    counts = metrics.product_counts(stream, watermark="5 minutes")
    await_all(jobs.write_updates(counts, f"{scratch}/ckpt", fmt="memory", query_name="product_updates"))
    assert spark.table("product_updates").count() == metrics.product_counts(events).count()


def test_attach_category_prefers_payload(spark):
    events = spark.createDataFrame(
        [("a", {"sku": "S1", "category": "own"}), ("b", {"sku": "S1"}), ("c", {"sku": "S9"}), ("d", None)],
        "event_id string, payload map<string,string>",
    )
    catalog = spark.createDataFrame([("S1", "cat1")], "product_id string, category_id string")
    got = {r.event_id: r.category_id for r in attach_category(events, catalog).collect()}
    assert got == {"a": "own", "b": "cat1", "c": None, "d": None}

"""Streaming behaviour over files added batch by batch: late rows, restarts and retried batches."""

import os

from pyspark.sql import functions as F

from clickloom.operators import metrics
from clickloom.schema import EVENT_SCHEMA
from clickloom.sources import serving
from clickloom.sources.tables import read_click_events, stream_click_events
from clickloom.streaming import jobs
from clickloom.streaming.runner import await_all

KEYS = ["product_id", "window_start"]


def _row(eid, seconds, sku="S", etype="page_view", user="u", session="s"):
    ms = seconds * 1000
    return (eid, user, session, etype, ms, ms, "1.2.3.4", "Mozilla/5.0", None, {"sku": sku})


def counted(events):
    return metrics.product_counts(events, watermark=jobs.WATERMARK)


def _add_file(spark, tables, rows):
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(
        os.path.join(tables, "click_events.parquet")
    )


def _counts(spark, table):
    rows = serving.read_current(spark, table, KEYS).collect()
    return {r.window_start.timestamp(): r.page_views_count for r in rows}


def test_late_rows_follow_the_previous_watermark(spark, scratch):
    tables, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    batches = [[_row("a", 3630)], [_row("b", 60)], [_row("c", 60), _row("d", 3290), _row("e", 3310)]]
    for rows in batches:
        _add_file(spark, tables, rows)
    # One file per micro-batch, in one run.
    await_all(serving.upsert_stream(counted(stream_click_events(spark, tables, max_files_per_trigger=1)), table, ckpt, KEYS))
    # 3630 and the first 60 count; in the last batch 60 and 3290 are behind the watermark, 3310 is not.
    assert _counts(spark, table) == {3600.0: 1, 60.0: 1, 3300.0: 1}


def test_restart_equals_uninterrupted_run(spark, scratch, sf_small):
    # Split by event time so that no row of the second half is behind the first half's watermark.
    events = read_click_events(spark, sf_small).where(F.col("client_timestamp").isNotNull()).orderBy(
        "client_timestamp"
    ).collect()
    half = len(events) // 2
    parts = [events[:half], events[half:]]

    def run(name, stop_between):
        tables, table, ckpt = f"{scratch}/{name}/in", f"{scratch}/{name}/table", f"{scratch}/{name}/ckpt"
        for i, part in enumerate(parts):
            _add_file(spark, tables, part)
            if stop_between or i == len(parts) - 1:
                await_all(serving.upsert_stream(counted(stream_click_events(spark, tables)), table, ckpt, KEYS))
        return sorted(serving.read_current(spark, table, KEYS).collect(), key=repr)

    restarted = run("restarted", True)
    assert restarted == run("straight", False)
    batch = metrics.product_counts(read_click_events(spark, sf_small)).collect()
    assert restarted == sorted(batch, key=repr)


def test_retried_batch_changes_nothing(spark, scratch, sf_small):
    table = f"{scratch}/table"
    counts = metrics.product_counts(read_click_events(spark, sf_small))
    serving.write_batch(counts, 0, table)
    first = sorted(serving.read_current(spark, table, KEYS).collect(), key=repr)
    serving.write_batch(counts, 0, table)
    assert sorted(serving.read_current(spark, table, KEYS).collect(), key=repr) == first
    assert len(first) == counts.count()


def test_stream_dedup_passes_each_id_once(spark, scratch):
    tables, sink, ckpt = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ckpt"
    _add_file(spark, tables, [_row("a", 10), _row("b", 100)])
    _add_file(spark, tables, [_row("a", 10)])
    await_all(jobs.deduplicate_events(stream_click_events(spark, tables, max_files_per_trigger=1), sink, ckpt))
    assert sorted(r.event_id for r in spark.read.parquet(sink).collect()) == ["a", "b"]


def test_stream_sessions_close_after_watermark(spark, scratch):
    tables, sink, ckpt = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ckpt"
    _add_file(spark, tables, [_row("1", 10, user="a"), _row("2", 100, user="a")])
    _add_file(spark, tables, [_row("3", 9000, user="b")])
    await_all(jobs.sessionize(stream_click_events(spark, tables, max_files_per_trigger=1), sink, ckpt))
    got = [(r.user_id, r.event_count) for r in spark.read.parquet(sink).collect()]
    assert got == [("a", 2)]


def test_archive_stream_replay_adds_nothing(spark, scratch, sf_small):
    from clickloom.sources import archive

    tables, path, ckpt = f"{scratch}/in", f"{scratch}/archive", f"{scratch}/ckpt"
    rows = read_click_events(spark, sf_small).limit(500).collect()
    _add_file(spark, tables, rows)
    await_all(archive.archive_stream(stream_click_events(spark, tables), path, ckpt))
    await_all(archive.archive_stream(stream_click_events(spark, tables), path, ckpt))
    back = archive.read_archive(spark, path)
    assert back.count() == 500
    assert back.where(F.col("client_timestamp").isNotNull() & F.col("event_date").isNull()).count() == 0


def _topic_files(spark, sf_small, tables):
    records = spark.read.parquet(f"{sf_small}/topic_records.parquet").orderBy("topic_partition", "topic_offset")
    rows = records.collect()
    half = len(rows) // 2
    path = os.path.join(tables, "topic_records.parquet")
    return records.schema, [(path, rows[:half]), (path, rows[half:])], len(rows)


def test_topic_enrichment_resumes_without_loss_or_repeats(spark, scratch, sf_small):
    from clickloom.sources.tables import stream_table

    tables, sink, ckpt = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ckpt"
    schema, parts, total = _topic_files(spark, sf_small, tables)
    for path, rows in parts:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
        await_all(jobs.enrich_topic(stream_table(spark, tables, "topic_records", schema=schema), sink, ckpt))
    written = spark.read.parquet(sink)
    assert written.count() == total
    assert written.select("topic_partition", "topic_offset").distinct().count() == total
    # Keys are the user ids of the decoded documents.
    doc = F.from_json(F.col("value").cast("string"), "user_id string")
    assert written.where(~F.col("key").cast("string").eqNullSafe(doc["user_id"])).count() == 0


def test_intake_stream_resumes_and_keeps_rejects_apart(spark, scratch, sf_small):
    from clickloom.operators.intake import collector_intake
    from clickloom.sources.tables import read_table, stream_table

    tables, sink, ckpt = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ckpt"
    schema, parts, total = _topic_files(spark, sf_small, tables)
    for path, rows in parts:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
        await_all(jobs.intake_topic(stream_table(spark, tables, "topic_records", schema=schema), sink, ckpt))
    position = ["topic_partition", "topic_offset"]
    accepted = serving.read_current(spark, f"{sink}/accepted", position)
    rejected = serving.read_current(spark, f"{sink}/rejected", position)
    verdicts = collector_intake(read_table(spark, sf_small, "topic_records"))
    assert accepted.count() == verdicts.where("status = 'accepted'").count()
    assert rejected.count() == verdicts.where("status = 'rejected'").count()
    assert accepted.count() + rejected.count() == total
    same_ids = accepted.join(verdicts.select(*position, F.col("event_id").alias("batch_id_event")), position)
    assert same_ids.where(F.col("event_id") != F.col("batch_id_event")).count() == 0


def test_late_rows_go_to_their_own_sink(spark, scratch, sf_small):
    tables, ckpt = f"{scratch}/in", f"{scratch}/ckpt"
    rows = read_click_events(spark, sf_small).collect()
    _add_file(spark, tables, rows)
    await_all(*jobs.route_late_events(stream_click_events(spark, tables), f"{scratch}/timely", f"{scratch}/late", ckpt))
    timely, late = spark.read.parquet(f"{scratch}/timely"), spark.read.parquet(f"{scratch}/late")
    assert timely.count() + late.count() == len(rows)
    assert late.where("route <> 'late'").count() == 0 and timely.where("route <> 'timely'").count() == 0
    want_late = read_click_events(spark, sf_small).where(
        "client_timestamp IS NULL OR server_timestamp - client_timestamp > 300000"
    ).count()
    assert late.count() == want_late


def test_replay_stream_reads_the_range_once(spark, scratch, sf_small):
    from clickloom.sources import archive

    path, sink, ckpt = f"{scratch}/archive", f"{scratch}/sink", f"{scratch}/ckpt"
    archive.write_archive(read_click_events(spark, sf_small), path)
    start, end = "2026-03-04T00:00:00Z", "2026-03-06T12:00:00Z"
    for _ in range(2):
        q = (
            archive.replay_stream(spark, path, start, end)
            .writeStream.format("parquet")
            .option("path", sink)
            .option("checkpointLocation", ckpt)
            .trigger(availableNow=True)
            .start()
        )
        await_all(q)
    assert spark.read.parquet(sink).count() == archive.replay_archive(spark, path, start, end).count()


def test_sessions_by_user_are_newest_first(spark, scratch, sf_small):
    from clickloom.operators.sessions import sessionize

    visits = sessionize(read_click_events(spark, sf_small))
    serving.write_sessions_by_user(visits, f"{scratch}/by_user", rows_per_file=500)
    back = spark.read.parquet(f"{scratch}/by_user")
    assert back.count() == visits.count()
    first_file = sorted(f for f in os.listdir(f"{scratch}/by_user") if f.endswith(".parquet"))[0]
    rows = spark.read.parquet(f"{scratch}/by_user/{first_file}").collect()
    keys = [(r.user_id, -r.session_start_ts.timestamp()) for r in rows]
    assert keys == sorted(keys)


def test_snapshot_keeps_reads_equal(spark, scratch, sf_small):
    table = f"{scratch}/table"
    counts = metrics.product_counts(read_click_events(spark, sf_small))
    first = counts.where(F.col("page_views_count") > 0)
    serving.write_batch(first, 0, table)
    serving.write_batch(counts.where(F.col("purchases_count") > 0), 1, table)
    before = sorted(serving.read_current(spark, table, KEYS).collect(), key=repr)
    assert serving.snapshot(spark, table, KEYS) == 1
    assert sorted(serving.read_current(spark, table, KEYS).collect(), key=repr) == before
    changed = counts.where(F.col("adds_to_cart_count") > 0).withColumn("page_views_count", F.lit(-1).cast("long"))
    serving.write_batch(changed, 2, table)
    after = {(r.product_id, r.window_start): r.page_views_count for r in serving.read_current(spark, table, KEYS).collect()}
    for r in changed.collect():
        assert after[(r.product_id, r.window_start)] == -1
    written = counts.where(
        (F.col("page_views_count") > 0) | (F.col("purchases_count") > 0) | (F.col("adds_to_cart_count") > 0)
    )
    assert len(after) == written.count()


def test_running_job_folds_its_batches(spark, scratch):
    """Reads skip folded batches: the table stays whole when their files hold nothing any more."""
    tables, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    for minute in range(5):
        _add_file(spark, tables, [_row(f"e{minute}", 60 * minute), _row(f"f{minute}", 60)])
    await_all(serving.upsert_stream(counted(stream_click_events(spark, tables, max_files_per_trigger=1)), table, ckpt, KEYS, fold_every=2))
    want = _counts(spark, table)
    assert want == {0.0: 1, 60.0: 6, 120.0: 1, 180.0: 1, 240.0: 1}
    schema = spark.read.parquet(f"{table}/data/batch_id=0").schema
    for batch in range(4):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{table}/data/batch_id={batch}")
    assert _counts(spark, table) == want

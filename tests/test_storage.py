"""Avro storage, schema conformance and archive compaction on small rows built by the tests."""

import os

import pytest
from pyspark.sql import functions as F

from clickloom.schema import EVENT_SCHEMA
from clickloom.sources import archive, avro


def _rows(spark):
    base = ("e1", "u", "s", "page_view", 1_772_582_400_000, 1_772_582_400_500, "1.2.3.4", "ua", "/p", {"sku": "S"})
    rows = [
        base,
        ("e2", "u", "s", "search", 1_772_668_800_000, 1_772_668_800_100, "", "", None, {}),
        ("e3", None, "s", "search", 1, 2, "ip", "ua", None, {}),
        ("e4", "u", "s", "search", 1, 2, "ip", "ua", None, None),
        ("e5", "u", "s", "search", None, 2, "ip", "ua", None, {"k": "v"}),
    ]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_avro_round_trip_quarantines_unholdable_rows(spark, scratch):
    df = _rows(spark)
    avro.store_events(df, f"{scratch}/avro", f"{scratch}/quarantine")
    back = avro.read_avro(spark, f"{scratch}/avro")
    assert sorted(back.collect(), key=repr) == sorted(df.where(F.col("event_id").isin("e1", "e2")).collect(), key=repr)
    bad = {r.event_id: r.quarantine_reason for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert bad == {"e3": "user_id", "e4": "payload", "e5": "client_timestamp"}


def test_conform_fills_defaults_and_fails_on_missing_required_field(spark, scratch):
    good = _rows(spark).where(F.col("event_id").isin("e1", "e2"))
    avro.write_avro(good.where(F.col("event_id") == "e1"), f"{scratch}/old", avro.BASE_EVENT_RECORD)
    avro.write_avro(good.where(F.col("event_id") == "e2"), f"{scratch}/new", avro.EVENT_RECORD_NULLABLE_PAYLOAD)
    got = {r.event_id: (r.page_url, r.payload) for r in avro.conform_events(spark, [f"{scratch}/old", f"{scratch}/new"]).collect()}
    assert got == {"e1": (None, {}), "e2": (None, {})}

    short = dict(avro.BASE_EVENT_RECORD)
    short["fields"] = [f for f in avro.BASE_EVENT_RECORD["fields"] if f["name"] != "user_id"]
    avro.write_avro(good.drop("user_id"), f"{scratch}/short", short)
    with pytest.raises(Exception):
        avro.conform_events(spark, [f"{scratch}/short"]).collect()


def test_compaction_keeps_rows_and_reduces_files(spark, scratch, sf_small):
    from clickloom.sources.tables import read_click_events

    source, target = f"{scratch}/fragmented", f"{scratch}/compacted"
    archive.write_archive(read_click_events(spark, sf_small).repartition(8), source, max_records_per_file=100)
    archive.compact_archive(spark, source, target)

    def files(path):
        return sum(len([f for f in fs if f.endswith(".parquet")]) for _, _, fs in os.walk(path))

    assert files(target) < files(source) / 10
    before = sorted(archive.read_archive(spark, source).collect(), key=repr)
    assert sorted(archive.read_archive(spark, target).collect(), key=repr) == before
    with pytest.raises(ValueError):
        archive.compact_archive(spark, source, source)


def test_compaction_reads_its_source_once(spark, scratch):
    source, target = f"{scratch}/fragmented", f"{scratch}/compacted"
    archive.write_archive(_rows(spark).repartition(5), source, max_records_per_file=1)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("compaction", "compaction")
    archive.compact_archive(spark, source, target)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # One job gathers the rows by date, one writes them.
    assert len(tracker.getJobIdsForGroup("compaction")) == 2
    assert archive.read_archive(spark, target).count() == 5

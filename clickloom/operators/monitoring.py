"""Operational metrics: intake throughput, arrival delay, high-rate sessions and alert runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import millis_to_timestamp
from clickloom.operators.joins import bounded_broadcast
from clickloom.operators.metrics import tumbling_window
from clickloom.operators.ordered import BUCKET, KEY, keyed

PERCENTILES = (0.5, 0.95, 0.99)


def _window_select(df: DataFrame, *cols) -> DataFrame:
    return df.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *cols)


def ingest_throughput(df: DataFrame, size: str = "1 minute", watermark: str | None = None) -> DataFrame:
    """Events received per window of arrival time, and per second."""
    seconds = {"1 minute": 60.0, "1 hour": 3600.0}.get(size)
    if seconds is None:
        raise ValueError(f"unsupported window {size!r}")
    timed = df.withColumn("arrival_time", millis_to_timestamp("server_timestamp"))
    if watermark:
        timed = timed.withWatermark("arrival_time", watermark)
    key, start, end = tumbling_window(timed, size, "server_timestamp", "arrival_time")
    agg = timed.groupBy(key).agg(F.count(F.lit(1)).alias("events_received"))
    return agg.select(
        start.alias("window_start"),
        end.alias("window_end"),
        "events_received",
        (F.col("events_received") / F.lit(seconds)).alias("events_per_second"),
    )


def _delays(df: DataFrame) -> DataFrame:
    return df.where(F.col("client_timestamp").isNotNull()).select(
        millis_to_timestamp("server_timestamp").alias("arrival_time"),
        (F.col("server_timestamp") - F.col("client_timestamp")).alias("gap"),
    )


def latency_percentiles(df: DataFrame, size_ms: int = 3_600_000, cell_ms: int = 4_096) -> DataFrame:
    """Exact P50/P95/P99 of arrival delay per window of arrival time.

    The value at 0-based position p*(n-1) of the sorted gaps, interpolated linearly.
    Gaps are counted per value and then per cell of ``cell_ms``.  The cells of a window tell
    which of them hold the wanted positions, and only the values in those are ordered, each
    cell by itself; so no task sorts a whole window.
    """
    d = _delays(df).select(
        F.floor(F.unix_millis("arrival_time") / F.lit(size_ms)).alias("slot"),
        "gap",
    )
    counted = d.groupBy("slot", "gap").agg(F.count(F.lit(1)).alias("c")).withColumn("cell", F.floor(F.col("gap") / F.lit(cell_ms)))
    by_cell = Window.partitionBy("slot").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = counted.groupBy("slot", "cell").agg(F.sum("c").alias("held")).select(
        "slot", "cell", "held", F.coalesce(F.sum("held").over(by_cell), F.lit(0)).alias("before"), F.sum("held").over(Window.partitionBy("slot")).alias("n")
    )
    places = F.array(*[side(F.lit(p) * (F.col("n") - 1)) for p in PERCENTILES for side in (F.floor, F.ceil)])
    wanted = cells.where(F.exists(places, lambda i: (i >= F.col("before")) & (i < F.col("before") + F.col("held"))))
    within = Window.partitionBy("slot", "cell").orderBy("gap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counted.join(wanted, ["slot", "cell"]).select("slot", "gap", (F.col("before") + F.sum("c").over(within)).alias("upto"), "n")
    aggs = [F.max("n").alias("events")]
    for p in PERCENTILES:
        pos = F.lit(p) * (F.col("n") - 1)
        lo_i, hi_i = F.floor(pos), F.ceil(pos)
        aggs.append(F.min(F.when(F.col("upto") > lo_i, F.col("gap"))).alias(f"lo_{_tag(p)}"))
        aggs.append(F.min(F.when(F.col("upto") > hi_i, F.col("gap"))).alias(f"hi_{_tag(p)}"))
        aggs.append(F.max(pos - lo_i).alias(f"fr_{_tag(p)}"))
    per_slot = cum.groupBy("slot").agg(*aggs)
    outs = []
    for p in PERCENTILES:
        t = _tag(p)
        lo, hi, fr = F.col(f"lo_{t}").cast("double"), F.col(f"hi_{t}").cast("double"), F.col(f"fr_{t}")
        outs.append((lo + (hi - lo) * fr).alias(f"p{t}_ms"))
    return per_slot.select(
        F.timestamp_millis(F.col("slot") * F.lit(size_ms)).alias("window_start"),
        F.timestamp_millis((F.col("slot") + 1) * F.lit(size_ms)).alias("window_end"),
        F.col("events").cast("bigint").alias("events"),
        *outs,
    )


def _tag(p: float) -> str:
    return {0.5: "50", 0.95: "95", 0.99: "99"}[p]


def latency_percentiles_approx(
    df: DataFrame, size: str = "1 hour", watermark: str | None = None, accuracy: int = 10_000
) -> DataFrame:
    """Approximate P50/P95/P99 of arrival delay per window (mergeable sketch; streams too)."""
    d = _delays(df)
    if watermark:
        d = d.withWatermark("arrival_time", watermark)
    agg = d.groupBy(F.window("arrival_time", size).alias("window")).agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("gap", list(PERCENTILES), accuracy).alias("q"),
    )
    return _window_select(
        agg,
        "events",
        *[F.col("q")[i].cast("double").alias(f"p{_tag(p)}_ms") for i, p in enumerate(PERCENTILES)],
    )


def flag_high_rate_sessions(
    df: DataFrame, limit: int = 30, size: str = "1 minute", watermark: str | None = None
) -> DataFrame:
    """(user, session, window) with more than ``limit`` events."""
    timed = df.where(F.col("session_id").isNotNull() & F.col("client_timestamp").isNotNull()).withColumn(
        "event_time", millis_to_timestamp("client_timestamp")
    )
    if watermark:
        timed = timed.withWatermark("event_time", watermark)
    key, start, end = tumbling_window(timed, size)
    agg = timed.groupBy("user_id", "session_id", key).agg(F.count(F.lit(1)).alias("event_count"))
    return agg.where(F.col("event_count") > limit).select(
        "user_id",
        "session_id",
        start.alias("window_start"),
        end.alias("window_end"),
        "event_count",
    )


def sustained_alerts(samples: DataFrame, rules: DataFrame, bucket_s: int = 3_600) -> DataFrame:
    """Runs of consecutive samples above a rule's threshold lasting at least its hold time.

    A series is (metric, instance, topic_partition).  Within a series and rule,
    samples are ordered by time; a running count of samples at or below the
    threshold numbers the runs.  Samples are ordered per ``bucket_s`` of time and reduced to
    runs there; the counts of earlier buckets then give runs that go on the same number, so no
    task orders a whole series.  Rules are a small, fixed table joined by metric.
    """
    s = samples.where(F.col("sample_value").isNotNull())
    r = rules.select("alert", F.col("metric").alias("rule_metric"), "threshold", "hold_seconds")
    joined = s.join(bounded_broadcast(r, max_rows=100_000), s["metric"] == r["rule_metric"])
    series = ["alert", "metric", "instance", "topic_partition"]
    above = F.col("sample_value") > F.col("threshold")
    order = Window.partitionBy(KEY, BUCKET).orderBy("ts", "sample_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = keyed(joined, series, F.floor(F.unix_seconds("ts") / F.lit(bucket_s))).withColumn("run", F.sum(F.when(above, 0).otherwise(1)).over(order))
    earlier = Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    breaks = local.groupBy(KEY, BUCKET).agg(F.max("run").alias("breaks")).select(KEY, BUCKET, F.coalesce(F.sum("breaks").over(earlier), F.lit(0)).alias("before"))
    parts = local.where(above).groupBy(KEY, BUCKET, "run").agg(
        F.min("ts").alias("run_start"),
        F.max("ts").alias("run_end"),
        F.count(F.lit(1)).alias("samples"),
        F.max("sample_value").alias("peak"),
        F.first("hold_seconds").alias("hold_seconds"),
    )
    grouped = parts.join(breaks, [KEY, BUCKET]).groupBy(KEY, (F.col("before") + F.col("run")).alias("run")).agg(
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        F.sum("samples").alias("samples"),
        F.max("peak").alias("peak"),
        F.first("hold_seconds").alias("hold_seconds"),
    )
    held = (F.unix_micros("run_end") - F.unix_micros("run_start")) >= F.col("hold_seconds").cast("bigint") * 1_000_000
    return grouped.where(held).select(*[F.col(f"{KEY}.{c}").alias(c) for c in series], "run_start", "run_end", "samples", "peak")

"""Results that are put together from slices of time equal those of one ordered pass, on made-up rows."""

import datetime as dt
import random

import numpy as np
import pytest

from clickloom.operators import metrics, monitoring
from clickloom.schema import EVENT_SCHEMA

HOUR = 3_600_000


@pytest.mark.parametrize("bucket_s", [7, 60, 3_600])
def test_alert_runs_do_not_depend_on_the_buckets(spark, bucket_s):
    rng = random.Random(2)
    start = dt.datetime(2026, 3, 2)
    samples = [("lag", "w", None, start + dt.timedelta(seconds=5 * i), rng.choice([9.0, 9.0, 9.0, 1.0])) for i in range(400)]
    want, run = [], []
    for *_, ts, value in [*samples, (None, 0.0)]:
        if value > 5:
            run.append(ts)
        else:
            if run and (run[-1] - run[0]).total_seconds() >= 20:
                want.append((run[0], run[-1], len(run)))
            run = []
    frame = spark.createDataFrame(samples, "metric string, instance string, topic_partition int, ts timestamp, sample_value double")
    rules = spark.createDataFrame([("high", "lag", 5.0, 20)], "alert string, metric string, threshold double, hold_seconds int")
    got = monitoring.sustained_alerts(frame, rules, bucket_s).collect()
    assert sorted((r.run_start, r.run_end, r.samples) for r in got) == want


@pytest.mark.parametrize("cell_ms", [1, 50, 1_000_000])
def test_percentiles_do_not_depend_on_the_cells(spark, cell_ms):
    rng = random.Random(6)
    gaps = {slot: [rng.choice([rng.randrange(-200, 900), 17]) for _ in range(n)] for slot, n in ((0, 1), (1, 2), (2, 501))}
    events = spark.createDataFrame([(slot * HOUR + 5, slot * HOUR + 5 - g) for slot, own in gaps.items() for g in own], "server_timestamp long, client_timestamp long")
    got = monitoring.latency_percentiles(events, cell_ms=cell_ms).orderBy("window_start").collect()
    for row, own in zip(got, gaps.values(), strict=True):
        assert row.events == len(own)
        assert (row.p50_ms, row.p95_ms, row.p99_ms) == pytest.approx(tuple(np.percentile(own, [50, 95, 99])))


def test_funnel_steps_cross_hours(spark):
    steps = {
        "view then add later": [("page_view", 1), ("add_to_cart", 3 * HOUR), ("checkout", 4 * HOUR)],
        "same time": [("add_to_cart", 5), ("page_view", 5), ("checkout", 5)],
        "add before view only": [("add_to_cart", 1), ("page_view", 2), ("checkout", 3)],
        "add before and after": [("add_to_cart", 1), ("page_view", 2 * HOUR), ("add_to_cart", 2 * HOUR + 9), ("checkout", 2 * HOUR + 8)],
        "never viewed": [("add_to_cart", 1), ("checkout", 2)],
    }
    rows = [(f"{s}{i}", "u", s, kind, t, 0, None, None, None, {"category": "hats"}) for s, own in steps.items() for i, (kind, t) in enumerate(own)]
    catalog = spark.createDataFrame([], "product_id string, category_id string")
    assert [tuple(r) for r in metrics.category_funnel(spark.createDataFrame(rows, EVENT_SCHEMA), catalog).collect()] == [("hats", 4, 3, 2)]

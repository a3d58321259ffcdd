"""Hand-derived edge cases on small rows built by the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clickloom.functions import country_from_octet, decimal_text, integer_text, is_bot, matched_bot_token
from clickloom.operators import enrich, lateness, metrics, monitoring, sessions
from clickloom.operators.ordered import with_previous
from clickloom.schema import EVENT_SCHEMA


def _events(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(EVENT_SCHEMA.fieldNames())
        base.update(r)
        full.append(tuple(base[c] for c in EVENT_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, EVENT_SCHEMA)


def _col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_bot_flag(spark):
    agents = [None, "", "Mozilla/5.0", "HeadlessChrome", "MySPIDER", "scraper", "crawler", "CUBOT phone", "Scrapy/2.0"]
    assert _col(spark, agents, is_bot) == [False, False, False, True, True, True, True, True, False]


def test_matched_token_prefers_list_order(spark):
    assert _col(spark, ["a crawler bot", "HeadlessSpider"], matched_bot_token) == ["bot", "spider"]


def test_country_from_octet(spark):
    addrs = ["10.0.0.1", "1.1.1.1", "192.168.1.1", "8.8.8.8", "9.9.9.9", None, "", "::1", "1.2.3", "1.2.3.4.5",
             "999.a.b.c", "-7.0.0.0", "1.2.3.", "x.1.2.3", " 12 .0.0.0", "123456789012345678901234567890.0.0.0"]
    want = ["US", "GB", "IN", "DE", "CA", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown",
            "CA", "DE", "GB", "Unknown", "IN", "US"]
    assert _col(spark, addrs, country_from_octet) == want


def test_text_numbers(spark):
    assert _col(spark, ["12.345", " 7 ", "N/A", "-5.00", "1.005", "+3", ".5", None], decimal_text) == [
        Decimal("12.35"), Decimal("7.00"), None, Decimal("-5.00"), Decimal("1.01"), Decimal("3.00"), None, None
    ]
    assert _col(spark, ["two", "0", " -4 ", "3.0", "99999999999"], integer_text) == [None, 0, -4, None, None]


def test_private_and_loopback(spark):
    df = _events(spark, [
        {"event_id": str(i), "ip_address": a}
        for i, a in enumerate(["10.1.2.3", "172.16.0.1", "172.32.0.1", "192.168.9.9", "127.0.0.1", "8.8.8.8",
                               "256.1.1.1", " 10.0.0.1", "+10.0.0.1", "::1", None])
    ])
    got = {r.event_id: (r.is_private, r.is_loopback) for r in enrich.flag_private_ips(df).collect()}
    assert [got[str(i)] for i in range(11)] == [
        (True, False), (True, False), (False, False), (True, False), (False, True), (False, False),
        (None, None), (None, None), (None, None), (None, None), (None, None),
    ]


def test_minute_boundary_and_null_product(spark):
    rows = [
        {"event_id": "a", "event_type": "page_view", "client_timestamp": 59_999, "payload": {"sku": "S"}},
        {"event_id": "b", "event_type": "page_view", "client_timestamp": 60_000, "payload": {"sku": "S"}},
        {"event_id": "c", "event_type": "search", "client_timestamp": 1_000, "payload": {}},
        {"event_id": "d", "event_type": "checkout", "client_timestamp": 2_000, "payload": {"cart_value": "5"}},
        {"event_id": "e", "event_type": "checkout", "client_timestamp": None, "payload": {"sku": "S"}},
        {"event_id": "f", "event_type": "page_view", "client_timestamp": 3_000, "user_agent": "bot",
         "payload": {"sku": "S"}},
    ]
    out = sorted(
        (r.product_id or "", r.window_start, r.page_views_count, r.adds_to_cart_count, r.purchases_count)
        for r in metrics.product_counts(_events(spark, rows)).collect()
    )
    t0 = dt.datetime(1970, 1, 1)
    assert out == [("", t0, 0, 0, 1), ("S", t0, 1, 0, 0), ("S", t0 + dt.timedelta(minutes=1), 1, 0, 0)]


def test_sliding_conversion_windows_per_row(spark):
    rows = [{"event_id": "a", "event_type": "page_view", "client_timestamp": 3_600_000 * 5 + 7,
             "payload": {"category": "c"}}]
    catalog = spark.createDataFrame([("S", "c")], "product_id string, category_id string")
    assert metrics.sliding_conversion(_events(spark, rows), catalog).count() == 12


def test_session_gap_is_inclusive(spark):
    rows = [
        {"event_id": "1", "user_id": "u", "session_id": "s", "client_timestamp": 0, "page_url": "/a"},
        {"event_id": "2", "user_id": "u", "session_id": "s", "client_timestamp": 1_800_000, "page_url": "/b"},
        {"event_id": "3", "user_id": "u", "session_id": "s", "client_timestamp": 3_600_001},
        {"event_id": "4", "user_id": "u", "session_id": None, "client_timestamp": 10},
    ]
    got = sorted(
        (r.session_id or "", r.event_count, r.session_duration_sec, list(r.page_history))
        for r in sessions.sessionize(_events(spark, rows)).collect()
    )
    assert got == [("", 1, 0, []), ("s", 1, 0, []), ("s", 2, 1800, ["/a", "/b"])]


def test_late_routing_boundary(spark):
    rows = [
        {"event_id": "a", "client_timestamp": 0, "server_timestamp": 300_000},
        {"event_id": "b", "client_timestamp": 0, "server_timestamp": 300_001},
        {"event_id": "c", "client_timestamp": 10_000, "server_timestamp": 0},
        {"event_id": "d", "client_timestamp": None, "server_timestamp": 0},
    ]
    got = {r.event_id: r.route for r in lateness.route_late_events(_events(spark, rows)).collect()}
    assert got == {"a": "timely", "b": "late", "c": "timely", "d": "late"}


def test_sustained_alert_hold(spark):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

    def series(instance, value, seconds):
        return [("lag", instance, 0, start + dt.timedelta(seconds=s), value) for s in range(0, seconds + 1, 15)]

    samples = spark.createDataFrame(
        series("a", 100_001.0, 120) + series("b", 100_001.0, 105) + series("c", 100_000.0, 120),
        "metric string, instance string, topic_partition int, ts timestamp, sample_value double",
    )
    rules = spark.createDataFrame([("lag_high", "lag", 100_000.0, 120)],
                                  "alert string, metric string, threshold double, hold_seconds int")
    got = monitoring.sustained_alerts(samples, rules).collect()
    assert [(r.instance, r.samples) for r in got] == [("a", 9)]


def test_previous_row_crosses_time_buckets(spark):
    # Brute force: the previous row of each key by (t, id), with buckets far smaller than the gaps.
    rows = [("k1", t, f"e{t}") for t in (5, 17, 18, 40, 41, 99)] + [("k2", t, f"e{t}") for t in (3, 50)] + [
        (None, 7, "n7"), (None, 70, "n70")]
    df = spark.createDataFrame(rows, "k string, t long, id string")
    out = with_previous(df, ["k"], ["t", "id"], ["t"], F.floor(F.col("t") / 10))
    got = {(r.k, r.t): r.prev_t for r in out.collect()}
    want = {}
    for key in {r[0] for r in rows}:
        ts = sorted(r[1] for r in rows if r[0] == key)
        for i, t in enumerate(ts):
            want[(key, t)] = ts[i - 1] if i else None
    assert got == want


@pytest.mark.parametrize("limit,expected", [(2, 1), (3, 0)])
def test_high_rate_limit_is_strict(spark, limit, expected):
    rows = [{"event_id": str(i), "user_id": "u", "session_id": "s", "client_timestamp": i} for i in range(3)]
    assert monitoring.flag_high_rate_sessions(_events(spark, rows), limit).count() == expected


@pytest.mark.parametrize("bucket_ms", [50, 170, 10_000])
def test_sessionize_matches_brute_force_for_any_bucket(spark, bucket_ms):
    import random

    rng = random.Random(bucket_ms)
    rows = []
    for i in range(600):
        user = rng.choice(["u1", "u2", "u3"])
        session = rng.choice(["a", "b", None])
        t = rng.choice([rng.randrange(0, 4000), rng.randrange(0, 400) * 10])
        rows.append({"event_id": f"e{i:04d}", "user_id": user, "session_id": session, "client_timestamp": t,
                     "event_type": rng.choice(["page_view", "checkout"]), "page_url": rng.choice(["/x", None])})
    rows += rows[:40]
    got = sorted(
        (r.user_id, r.session_id or "", r.session_start_ts, r.event_count, r.is_purchased, tuple(r.page_history))
        for r in sessions.sessionize(_events(spark, rows), gap="100 milliseconds", bucket_ms=bucket_ms).collect()
    )
    want = []
    by_key = {}
    for r in rows:
        by_key.setdefault((r["user_id"], r["session_id"]), []).append(r)
    for (user, session), items in by_key.items():
        items.sort(key=lambda r: (r["client_timestamp"], r["event_id"]))
        visits = [[items[0]]]
        for prev, cur in zip(items, items[1:]):
            if cur["client_timestamp"] - prev["client_timestamp"] > 100:
                visits.append([])
            visits[-1].append(cur)
        for v in visits:
            want.append((user, session or "", dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v[0]["client_timestamp"]),
                         len(v), any(r["event_type"] == "checkout" for r in v),
                         tuple(r["page_url"] for r in v if r["page_url"] is not None)))
    assert got == sorted(want)


def test_running_aggregates_match_prefix_brute_force(spark):
    import random

    from clickloom.operators.ordered import with_running

    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(0, 1000), f"r{i:03d}", rng.randrange(-50, 50))
            for i in range(400)]
    df = spark.createDataFrame(rows, "k string, t long, id string, v long")
    out = with_running(
        df, ["k"], ["t", "id"],
        [("total", F.col("v"), "sum"), ("top", F.col("v"), "max"), ("low", F.col("v"), "min")],
        F.floor(F.col("t") / 37),
    )
    got = {r.id: (r.total, r.top, r.low) for r in out.collect()}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(seq):
            prefix = [x[3] for x in seq[: i + 1]]
            assert got[r[2]] == (sum(prefix), max(prefix), min(prefix))

"""Enrichment streams and approximate percentiles against plain-Python computations."""

import bisect
import json
import re

import pyarrow.parquet as pq
import pytest

from clickloom.plans import streams

TEXT = ("event_id", "user_id", "session_id", "event_type", "ip_address", "user_agent", "page_url")
LONGS = ("client_timestamp", "server_timestamp")
TOKENS = ("bot", "crawler", "spider", "scrape", "headless")
QUAD = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")


def decode(raw: bytes) -> dict:
    try:
        doc = json.loads(raw.decode("utf-8"))
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return {f: None for f in TEXT + LONGS + ("payload",)}
    out = {f: doc.get(f) if isinstance(doc.get(f), str) else None for f in TEXT}
    for f in LONGS:
        v = doc.get(f)
        out[f] = v if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 else None
    p = doc.get("payload")
    out["payload"] = p if isinstance(p, dict) else None
    return out


def octet_country(ip):
    parts = ip.split(".") if ip is not None else []
    if len(parts) != 4 or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", parts[0]):
        return "Unknown"
    return ("US", "GB", "IN", "DE", "CA")[int(parts[0].strip()) % 5]


def is_bot(ua):
    return bool(ua) and any(t in ua.lower() for t in TOKENS)


def _records(tables):
    return pq.read_table(f"{tables}/topic_records.parquet").to_pylist()


def _compare(row, want):
    for f in TEXT + LONGS:
        assert getattr(row, f) == want[f], (f, row.topic_offset)
    if want["payload"] is None:
        assert row.payload is None
    elif all(isinstance(v, str) or v is None for v in want["payload"].values()):
        assert row.payload == want["payload"]
    assert row.is_bot == is_bot(want["user_agent"])
    assert row.ingestion_timestamp is not None


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_enrich_raw_topic_matches_python(spark, request, which):
    tables = request.getfixturevalue(which)
    want = {(r["topic_partition"], r["topic_offset"]): decode(r["message_value"]) for r in _records(tables)}
    rows = streams.enrich_raw_topic(spark, tables).collect()
    assert len(rows) == len(want)
    for row in rows:
        w = want[(row.topic_partition, row.topic_offset)]
        _compare(row, w)
        assert row.country_code == octet_country(w["ip_address"])


def test_enrich_with_geo_ranges_matches_python(spark, sf_small):
    ranges = sorted((r["ip_start"], r["ip_end"], r["country_code"])
                    for r in pq.read_table(f"{sf_small}/geo_ranges.parquet").to_pylist())
    starts = [r[0] for r in ranges]

    def country(ip):
        if ip is None or not QUAD.fullmatch(ip):
            return "Unknown"
        octets = [int(x) for x in ip.split(".")]
        if any(o > 255 for o in octets):
            return "Unknown"
        n = (octets[0] << 24) | (octets[1] << 16) | (octets[2] << 8) | octets[3]
        i = bisect.bisect_right(starts, n) - 1
        return ranges[i][2] if i >= 0 and ranges[i][0] <= n <= ranges[i][1] else "Unknown"

    want = {(r["topic_partition"], r["topic_offset"]): decode(r["message_value"]) for r in _records(sf_small)}
    rows = streams.enrich_with_geo_ranges(spark, sf_small).collect()
    assert len(rows) == len(want)
    for row in rows:
        w = want[(row.topic_partition, row.topic_offset)]
        _compare(row, w)
        assert row.country_code == country(w["ip_address"])


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_approximate_percentiles_within_rank_error(spark, request, which):
    tables = request.getfixturevalue(which)
    events = pq.read_table(f"{tables}/click_events.parquet", columns=["client_timestamp", "server_timestamp"]).to_pylist()
    gaps = {}
    for e in events:
        if e["client_timestamp"] is not None:
            hour = e["server_timestamp"] - e["server_timestamp"] % 3_600_000
            gaps.setdefault(hour, []).append(e["server_timestamp"] - e["client_timestamp"])
    rows = streams.latency_percentiles_approx(spark, tables).collect()
    assert len(rows) == len(gaps)
    for r in rows:
        values = sorted(gaps[int(r.window_start.timestamp() * 1000)])
        n = len(values)
        assert r.events == n
        for p, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (p, got)
            assert min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1

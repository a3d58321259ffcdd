"""Strict intake against a plain-Python check of the same request model, over the topic records."""

import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickloom.operators.intake import collector_intake
from clickloom.sources.tables import read_table

TEXT = ("user_id", "session_id", "event_type", "ip_address", "user_agent")
REQUIRED = TEXT + ("client_timestamp",)
INT64 = (-(2**63), 2**63 - 1)


def python_verdict(raw: bytes):
    try:
        doc = json.loads(raw.decode("utf-8"), parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (UnicodeDecodeError, ValueError):
        return ("rejected", "not_json", None)
    if not isinstance(doc, dict):
        return ("rejected", "not_json", None)
    if any(k not in doc for k in REQUIRED):
        return ("rejected", "missing_field", None)
    ts = doc["client_timestamp"]
    if isinstance(ts, str) and re.fullmatch(r"[0-9]+", ts):
        ts = int(ts)
    ok = all(isinstance(doc[k], str) for k in TEXT)
    ok &= isinstance(ts, int) and not isinstance(ts, bool) and INT64[0] <= ts <= INT64[1]
    ok &= doc.get("page_url") is None or isinstance(doc.get("page_url"), str)
    if "payload" in doc:
        p = doc["payload"]
        ok &= isinstance(p, dict) and all(isinstance(v, str) for v in p.values())
    if not ok:
        return ("rejected", "wrong_type", None)
    fields = tuple(doc[k] for k in TEXT) + (ts, doc.get("page_url"), tuple(sorted(doc.get("payload", {}).items())))
    return ("accepted", None, fields)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_intake_matches_python_check(spark, request, which):
    tables = request.getfixturevalue(which)
    records = pq.read_table(f"{tables}/topic_records.parquet", columns=["topic_partition", "topic_offset",
                                                                         "message_value"]).to_pylist()
    want = {(r["topic_partition"], r["topic_offset"]): python_verdict(r["message_value"]) for r in records}
    out = collector_intake(read_table(spark, tables, "topic_records")).collect()
    assert len(out) == len(want)
    for r in out:
        status, reason, fields = want[(r.topic_partition, r.topic_offset)]
        assert (r.status, r.reason) == (status, reason), (r.topic_partition, r.topic_offset)
        if status == "accepted":
            got = (r.user_id, r.session_id, r.event_type, r.ip_address, r.user_agent, r.client_timestamp,
                   r.page_url, tuple(sorted(r.payload.items())))
            assert got == fields
            assert r.event_id and r.server_timestamp
        else:
            assert r.event_id is None and r.user_id is None
    accepted = [r.event_id for r in out if r.status == "accepted"]
    assert len(set(accepted)) == len(accepted)


def test_intake_edge_documents(spark):
    # Made-up collector documents for the test.
    docs = [
        b'{"user_id":"u","session_id":"s","event_type":"x","client_timestamp":"123","ip_address":"","user_agent":""}',
        b'{"user_id":"u","session_id":"s","event_type":"x","client_timestamp":1,"ip_address":"i","user_agent":"a",'
        b'"payload":{"n":1}}',
        b'{"session_id":"s","event_type":"x","client_timestamp":1,"ip_address":"i","user_agent":"a"}',
        b'{"user_id":"u","session_id":"s","event_type":"x","client_timestamp":"2026-03-03","ip_address":"i",'
        b'"user_agent":"a"}',
        b'{"user_id":"u","session_id":"s","event_type":"x","client_timestamp":1,"ip_address":"i","user_agent":"a",'
        b'"payload":null}',
        b"nope",
        b"\xff\xfe",
    ]
    df = spark.createDataFrame(
        [("t", 0, i, d) for i, d in enumerate(docs)],
        "topic string, topic_partition int, topic_offset long, message_value binary",
    )
    got = [(r.status, r.reason, r.client_timestamp) for r in collector_intake(df).orderBy("topic_offset").collect()]
    assert got == [
        ("accepted", None, 123),
        ("rejected", "wrong_type", None),
        ("rejected", "missing_field", None),
        ("rejected", "wrong_type", None),
        ("rejected", "wrong_type", None),
        ("rejected", "not_json", None),
        ("rejected", "not_json", None),
    ]
    payload = collector_intake(df).where(F.col("topic_offset") == 0).first().payload
    assert payload == {}

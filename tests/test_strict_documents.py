"""Malformed topic documents, made up for the tests, and values at the edge of their types."""

import json

import pytest
from pyspark.sql import functions as F

from clickloom.functions.addresses import ipv4_number
from clickloom.functions.parsing import cache_integer
from clickloom.operators.intake import collector_intake
from clickloom.operators.metrics import carted_units, gmv_by_minute
from clickloom.sources.topic import decode_events

EVENT = {"user_id": "u", "session_id": "s", "event_type": "page_view", "client_timestamp": 5, "ip_address": "1.2.3.4", "user_agent": "a"}
GOOD = json.dumps(EVENT)


def messages(spark, *values):
    rows = [("t", 0, i, v if isinstance(v, bytes) else v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, topic_partition int, topic_offset long, message_value binary")


@pytest.mark.parametrize("value", [
    GOOD + " trailing", GOOD + GOOD, GOOD + "," + GOOD, GOOD.replace('"', "'"), GOOD.encode() + b"\xff", GOOD[:-2], "[" + GOOD + "]", "7", "", "null",
])
def test_only_one_json_object_is_an_event(spark, value):
    df = messages(spark, value, GOOD)
    got = decode_events(df, keep=("topic_offset",)).orderBy("topic_offset").collect()
    assert [r["user_id"] for r in got] == [None, "u"] and got[0]["client_timestamp"] is None
    checked = collector_intake(df).orderBy("topic_offset").collect()
    assert [r["reason"] for r in checked] == ["not_json", None]


def test_a_repeated_field_name_is_accepted(spark):
    assert collector_intake(messages(spark, GOOD[:-1] + ', "user_agent": "b"}')).first()["status"] == "accepted"


def test_a_line_feed_is_no_digit(spark):
    assert collector_intake(messages(spark, json.dumps({**EVENT, "client_timestamp": "5\n"}))).first()["reason"] == "wrong_type"
    row = spark.createDataFrame([("1.2.3.4\n", "123\n")], "a string, n string").select(ipv4_number("a"), cache_integer("n")).first()
    assert tuple(row) == (None, 0)


def test_large_quantities_and_values_count(spark):
    rows = [("add_to_cart", 0, {"sku": "x", "quantity": "3000000000"}, "a"), ("checkout", 0, {"cart_value": "12345678901234567890.12"}, "a")]
    events = spark.createDataFrame(rows, "event_type string, client_timestamp long, payload map<string,string>, user_agent string")
    assert carted_units(events).first()["units_carted"] == 3_000_000_000
    assert str(gmv_by_minute(events).first()["gmv"]) == "12345678901234567890.12"


def test_only_named_fields_are_parsed(spark):
    few = decode_events(messages(spark, GOOD), fields=("event_type", "payload"))
    assert few.columns == ["event_type", "payload"]
    assert "user_agent" not in few._jdf.queryExecution().toString()


def test_absent_fields_are_null(spark):
    row = decode_events(messages(spark, "{}")).select(*map(F.col, ("user_id", "payload"))).first()
    assert tuple(row) == (None, None)

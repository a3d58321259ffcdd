"""Strict intake: validate collector documents against the request model and stamp them.

The request model: user_id, session_id, event_type, ip_address and user_agent are
required JSON strings; client_timestamp is a required JSON integer or a string of
digits (converted); page_url is an optional string or null; payload is an
optional object of string values (default empty).  Unknown fields, including a
sent event_id or server_timestamp, are ignored.  A rejected document carries the
first failing reason: not_json, then missing_field, then wrong_type.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.schema import EVENT_COLUMNS, REQUIRED_REQUEST_FIELDS
from clickloom.sources.topic import as_only_element, parse_once

ACCEPTED, REJECTED = "accepted", "rejected"
NOT_JSON, MISSING_FIELD, WRONG_TYPE = "not_json", "missing_field", "wrong_type"

_TEXT_FIELDS = ("user_id", "session_id", "event_type", "ip_address", "user_agent")
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _any(conds) -> Column:
    return reduce(lambda a, b: a | b, conds)


def validate_documents(df: DataFrame, value: str = "message_value", keep: tuple[str, ...] = ()) -> DataFrame:
    """status, reason and the typed request fields of every document (null fields when rejected)."""
    raw = F.col(value)
    # An object that repeats a field name is still an object; its last value counts.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = parse_once(
        df,
        keep,
        F.struct(F.is_valid_utf8(raw).alias("__utf8"), F.try_parse_json(as_only_element(raw)).alias("__list")),
    )
    # Text after the document would make a second element or no list at all.
    v = F.when(F.try_variant_get("__list", "$[1]", "variant").isNull(), F.try_variant_get("__list", "$[0]", "variant"))

    def field(name: str) -> Column:
        return F.try_variant_get(v, f"$.{name}", "variant")

    def kind(name: str) -> Column:
        return F.schema_of_variant(field(name))

    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    not_json = ~F.coalesce(F.col("__utf8"), F.lit(False)) | v.isNull() | ~is_object

    missing = _any([field(n).isNull() for n in REQUIRED_REQUEST_FIELDS])

    ts_kind = kind("client_timestamp")
    ts_text = F.try_variant_get(field("client_timestamp"), "$", "string")
    ts_value = (
        F.when(ts_kind.isin(*_INTEGER_TYPES), F.try_variant_get(field("client_timestamp"), "$", "bigint"))
        .when((ts_kind == "STRING") & ts_text.rlike(r"^[0-9]+\z"), ts_text.try_cast("bigint"))
    )
    payload_map = F.try_variant_get(field("payload"), "$", "map<string,variant>")
    payload_ok = field("payload").isNull() | (
        kind("payload").startswith("OBJECT")
        & F.forall(F.map_values(payload_map), lambda x: F.schema_of_variant(x) == F.lit("STRING"))
    )
    page_ok = field("page_url").isNull() | kind("page_url").isin("STRING", "VOID")
    wrong = (
        _any([kind(n) != F.lit("STRING") for n in _TEXT_FIELDS])
        | ts_value.isNull()
        | ~page_ok
        | ~F.coalesce(payload_ok, F.lit(False))
    )
    reason = F.when(not_json, F.lit(NOT_JSON)).when(missing, F.lit(MISSING_FIELD)).when(wrong, F.lit(WRONG_TYPE))
    verdicts = doc.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    )
    ok = F.col("status") == F.lit(ACCEPTED)

    def text(name: str) -> Column:
        return F.when(ok, F.try_variant_get(field(name), "$", "string"))

    return verdicts.select(
        *keep,
        "status",
        "reason",
        text("user_id").alias("user_id"),
        text("session_id").alias("session_id"),
        text("event_type").alias("event_type"),
        F.when(ok, ts_value).alias("client_timestamp"),
        text("ip_address").alias("ip_address"),
        text("user_agent").alias("user_agent"),
        F.when(ok & (kind("page_url") == "STRING"), F.try_variant_get(field("page_url"), "$", "string")).alias(
            "page_url"
        ),
        F.when(
            ok,
            F.coalesce(
                F.try_variant_get(field("payload"), "$", "map<string,string>"),
                F.create_map().cast("map<string,string>"),
            ),
        ).alias("payload"),
    )


def position_uuid(*cols: str | Column) -> Column:
    """A UUID-formatted id (name-based, version 3 layout) hashed from a source position.

    Reprocessing the same message yields the same id, so retries stay idempotent,
    while distinct positions get distinct ids.
    """
    h = F.md5(F.concat_ws("/", *[F.col(c) if isinstance(c, str) else c for c in cols]))
    variant = F.lower(F.conv(F.pmod(F.conv(F.substring(h, 17, 1), 16, 10).cast("int"), F.lit(4)) + 8, 10, 16))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("3"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def stamp_events(df: DataFrame, position: tuple[str, ...] = ("topic", "topic_partition", "topic_offset")) -> DataFrame:
    """Give accepted rows an event_id from their source position and the intake time in epoch ms."""
    ok = F.col("status") == F.lit(ACCEPTED)
    return df.withColumn("event_id", F.when(ok, position_uuid(*position))).withColumn(
        "server_timestamp", F.when(ok, F.unix_millis(F.current_timestamp()))
    )


def collector_intake(
    messages: DataFrame, position: tuple[str, ...] = ("topic", "topic_partition", "topic_offset"), also: tuple[str, ...] = ()
) -> DataFrame:
    """Check and stamp every message: status, reason and the ten event fields, plus the ``also`` columns."""
    keep = tuple(dict.fromkeys(("topic_partition", "topic_offset") + position + also))
    verdicts = validate_documents(messages, keep=keep)
    stamped = stamp_events(verdicts, position)
    return stamped.select("topic_partition", "topic_offset", "status", "reason", *EVENT_COLUMNS, *also)

"""Topic message codecs: JSON event documents in, keyed JSON documents out.

Messages have a binary key and a binary UTF-8 JSON value, as a Kafka topic (or a
table dump of one) delivers them.  Decoding is permissive: a value that is not a
JSON object gives an all-null event, absent fields and fields of the wrong JSON
type are null, and a number inside ``payload`` becomes its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.operators.frames import compute_once
from clickloom.schema import EVENT_SCHEMA

_LONG = T.LongType()


def _wire_schema() -> T.StructType:
    """The event schema as parsed off the wire: text fields as variants so their JSON type can be checked."""
    fields = []
    for f in EVENT_SCHEMA.fields:
        if isinstance(f.dataType, T.StringType):
            fields.append(T.StructField(f.name, T.VariantType(), True))
        else:
            fields.append(f)
    return T.StructType(fields)


WIRE_SCHEMA = _wire_schema()


def _json_string(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def parse_once(df: DataFrame, keep, parsed: Column) -> DataFrame:
    """``keep`` plus the fields of the parsed struct, with each message parsed exactly once."""
    return compute_once(df, parsed, keep)


def as_only_element(value: str | Column) -> Column:
    """The text of a JSON document inside a list, so that text after the document shows."""
    return F.concat(F.lit("["), (F.col(value) if isinstance(value, str) else value).cast("string"), F.lit("]"))


def decode_events(
    df: DataFrame, value: str = "message_value", keep: tuple[str, ...] = (), fields: tuple[str, ...] | None = None
) -> DataFrame:
    """The event fields parsed from each message value, plus the ``keep`` columns.

    ``fields`` names the event fields to parse (default: all ten).  Only a value that is one
    JSON object in valid UTF-8 is an event; anything else gives nulls.
    """
    wire = T.StructType([f for f in WIRE_SCHEMA.fields if fields is None or f.name in fields])
    docs = F.from_json(as_only_element(value), T.ArrayType(wire), {"allowSingleQuotes": "false"})
    listed = compute_once(df, F.struct(F.when(F.is_valid_utf8(F.col(value)), docs).alias("__docs")), keep)
    only = F.when(F.size("__docs") == 1, F.get("__docs", F.lit(0)))
    parsed = parse_once(listed, keep, F.coalesce(only, F.from_json(F.lit("{}"), wire)))
    cols = []
    for f in EVENT_SCHEMA.fields:
        if f.name not in wire.names:
            continue
        c = F.col(f.name)
        cols.append((_json_string(c) if isinstance(f.dataType, T.StringType) else c).alias(f.name))
    return parsed.select(*keep, *cols)


def encode_events(df: DataFrame, key: str = "user_id") -> DataFrame:
    """(key, value) messages: the key column as UTF-8 bytes, the row as a JSON document.

    Null fields are left out of the document, as Spark's ``to_json`` does.
    """
    value_cols = [c for c in df.columns]
    return df.select(
        F.col(key).cast("binary").alias("key"),
        F.to_json(F.struct(*value_cols)).cast("binary").alias("value"),
    )


def decode_encoded(df: DataFrame, schema: T.StructType, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Read back documents written by ``encode_events`` under ``schema``."""
    return df.select(*keep, F.from_json(F.col(value).cast("string"), schema).alias("__doc")).select(*keep, "__doc.*")


# Kafka source columns and the message-table names the jobs use.
_KAFKA_TO_MESSAGE = {
    "key": "message_key",
    "value": "message_value",
    "topic": "topic",
    "partition": "topic_partition",
    "offset": "topic_offset",
    "timestamp": "append_time",
    "timestampType": "append_time_type",
}


def read_event_stream(spark, fmt: str = "kafka", options: dict | None = None, schema=None) -> DataFrame:
    """Subscribe to a topic (``kafka``) or a folder of message files, as message rows.

    Kafka records are renamed to the message-table columns (message_key,
    message_value, topic, topic_partition, topic_offset, append_time,
    append_time_type), so the same decoders serve both.  File formats need ``schema``.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load()
    if fmt == "kafka":
        df = df.select(*[F.col(k).alias(v) for k, v in _KAFKA_TO_MESSAGE.items()])
    return df


def write_event_stream(
    df: DataFrame, fmt: str, checkpoint: str, options: dict | None = None, key: str = "user_id", trigger=None
):
    """Append events to a topic (``kafka``) or a file sink as keyed JSON messages; resumes from ``checkpoint``."""
    messages = encode_events(df, key) if "value" not in df.columns else df
    writer = (
        messages.writeStream.format(fmt)
        .options(**(options or {}))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()

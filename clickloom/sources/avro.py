"""Event tables stored as Avro files under declared records.

Spark's built-in Avro file format is addressed by its class name.  Files are
written under an explicit writer record and read under a reader record, so older
files (fewer fields) are read under a newer record with its defaults filled in,
and a file lacking a required field fails the read.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.schema import BASE_FIELDS, EVENT_COLUMNS

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
NAMESPACE = "clickloom.events"

_LONGS = {"client_timestamp", "server_timestamp"}


def _base_fields():
    return [{"name": n, "type": "long" if n in _LONGS else "string"} for n in BASE_FIELDS]


# The eight-field record of the first schema version.
BASE_EVENT_RECORD = {"type": "record", "name": "BaseEvent", "namespace": NAMESPACE, "fields": _base_fields()}

# The declared ten-field event record: page_url nullable (default null), payload a
# map of strings with default empty.
EVENT_RECORD = {
    "type": "record",
    "name": "ClickEvent",
    "namespace": NAMESPACE,
    "fields": _base_fields()
    + [
        {"name": "page_url", "type": ["null", "string"], "default": None},
        {"name": "payload", "type": {"type": "map", "values": "string"}, "default": {}},
    ],
}

# The ten-field record as the newer producers write it: the payload may also be null.
EVENT_RECORD_NULLABLE_PAYLOAD = {
    **EVENT_RECORD,
    "fields": _base_fields()
    + [
        {"name": "page_url", "type": ["null", "string"], "default": None},
        {"name": "payload", "type": [{"type": "map", "values": "string"}, "null"], "default": {}},
    ],
}


def record_json(record: dict) -> str:
    return json.dumps(record)


def record_columns(record: dict) -> list[str]:
    return [f["name"] for f in record["fields"]]


def _nullable(field: dict) -> bool:
    t = field["type"]
    return isinstance(t, list) and "null" in t


def writable(df: DataFrame, record: dict = EVENT_RECORD) -> tuple[DataFrame, DataFrame]:
    """Split rows into those the record can hold and a quarantine of the rest.

    A null in a non-nullable field, or a null value inside a string map, cannot be
    written.  The quarantine keeps the row and names the first offending field.
    """
    problems = []
    for f in record["fields"]:
        c = F.col(f["name"])
        if not _nullable(f):
            problems.append((f["name"], c.isNull()))
        t = f["type"]
        is_map = (isinstance(t, dict) and t.get("type") == "map") or (
            isinstance(t, list) and any(isinstance(x, dict) and x.get("type") == "map" for x in t)
        )
        if is_map:
            problems.append((f["name"], F.exists(F.map_values(c), lambda x: x.isNull())))
    reason = reduce(lambda acc, p: acc.when(F.coalesce(p[1], F.lit(False)), F.lit(p[0])),
                    problems[1:], F.when(F.coalesce(problems[0][1], F.lit(False)), F.lit(problems[0][0])))
    tagged = df.withColumn("__bad_field", reason)
    cols = record_columns(record)
    ok = tagged.where(F.col("__bad_field").isNull()).select(*cols)
    bad = tagged.where(F.col("__bad_field").isNotNull()).withColumnRenamed("__bad_field", "quarantine_reason")
    return ok, bad


def write_avro(df: DataFrame, path: str, record: dict = EVENT_RECORD, mode: str = "errorifexists") -> None:
    df.select(*record_columns(record)).write.format(AVRO_FORMAT).option("avroSchema", record_json(record)).mode(
        mode
    ).save(path)


def read_avro(spark: SparkSession, paths: str | list[str], record: dict = EVENT_RECORD) -> DataFrame:
    """Avro files read under ``record`` (the reader schema)."""
    reader = spark.read.format(AVRO_FORMAT).option("avroSchema", record_json(record))
    return reader.load(paths if isinstance(paths, list) else [paths])


def store_events(df: DataFrame, path: str, quarantine_path: str, record: dict = EVENT_RECORD) -> None:
    """Write the holdable rows as Avro and the rest to a Parquet quarantine."""
    ok, bad = writable(df.select(*EVENT_COLUMNS), record)
    write_avro(ok, path, record)
    bad.write.mode("errorifexists").parquet(quarantine_path)


def conform_events(spark: SparkSession, paths: list[str], record: dict = EVENT_RECORD_NULLABLE_PAYLOAD) -> DataFrame:
    """Records written under older and newer event records, read together under ``record``.

    Older records get the newer fields' defaults; a record lacking a field the
    reader requires without a default makes the read fail.
    """
    return read_avro(spark, paths, record).select(*record_columns(record))

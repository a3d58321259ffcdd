"""Declared record layouts.

One event record is declared once; the request, base, raw and enriched layouts are
derived from it so the field list never drifts between the intake, the topic codecs,
the Avro files and the jobs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields every event record carries, in record order.
BASE_FIELDS = (
    "event_id",
    "user_id",
    "session_id",
    "event_type",
    "client_timestamp",
    "server_timestamp",
    "ip_address",
    "user_agent",
)

# Fields a client must send to the collector; event_id and server_timestamp are assigned at intake.
REQUIRED_REQUEST_FIELDS = (
    "user_id",
    "session_id",
    "event_type",
    "client_timestamp",
    "ip_address",
    "user_agent",
)

_LONG_FIELDS = {"client_timestamp", "server_timestamp"}

PAYLOAD_TYPE = T.MapType(T.StringType(), T.StringType())


def _field(name: str) -> T.StructField:
    return T.StructField(name, T.LongType() if name in _LONG_FIELDS else T.StringType(), True)


# The ten-field raw event: the base fields plus the page and the free-form payload.
EVENT_SCHEMA = T.StructType(
    [_field(n) for n in BASE_FIELDS]
    + [T.StructField("page_url", T.StringType(), True), T.StructField("payload", PAYLOAD_TYPE, True)]
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.fieldNames())

BASE_EVENT_SCHEMA = T.StructType([_field(n) for n in BASE_FIELDS])

ENRICHED_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [
        T.StructField("is_bot", T.BooleanType(), True),
        T.StructField("country_code", T.StringType(), True),
        T.StructField("ingestion_timestamp", T.TimestampType(), True),
    ]
)
ENRICHED_COLUMNS = tuple(ENRICHED_SCHEMA.fieldNames())

ARCHIVE_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("event_date", T.DateType(), True)])
ARCHIVE_COLUMNS = tuple(ARCHIVE_SCHEMA.fieldNames())

PRODUCT_COUNT_COLUMNS = (
    "product_id",
    "window_start",
    "window_end",
    "page_views_count",
    "adds_to_cart_count",
    "purchases_count",
)

"""Late-event routing and reconciliation.

Routing happens on arrival delay (server minus client time), before any
watermark, so a late row is diverted to its own output instead of being dropped
silently by a windowed aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.metrics import product_counts
from clickloom.schema import PRODUCT_COUNT_COLUMNS

MAX_DELAY_MS = 300_000
TIMELY, LATE = "timely", "late"


def route_late_events(df: DataFrame, max_delay_ms: int = MAX_DELAY_MS) -> DataFrame:
    """Adds delay_ms and route: late when the delay exceeds ``max_delay_ms`` or event time is missing."""
    delay = F.col("server_timestamp") - F.col("client_timestamp")
    return df.withColumn("delay_ms", delay).withColumn(
        "route",
        F.when(F.col("client_timestamp").isNull() | (delay > F.lit(max_delay_ms)), F.lit(LATE)).otherwise(F.lit(TIMELY)),
    )


def split_late_events(df: DataFrame, max_delay_ms: int = MAX_DELAY_MS) -> tuple[DataFrame, DataFrame]:
    routed = route_late_events(df, max_delay_ms)
    return routed.where(F.col("route") == TIMELY), routed.where(F.col("route") == LATE)


def reconcile_late_events(live_counts: DataFrame, late_events: DataFrame) -> DataFrame:
    """Corrected per-minute product totals: live counts plus counts over the diverted rows."""
    late_counts = product_counts(late_events.drop("delay_ms", "route"))
    both = live_counts.select(*PRODUCT_COUNT_COLUMNS).unionByName(late_counts.select(*PRODUCT_COUNT_COLUMNS))
    return (
        both.groupBy("product_id", "window_start")
        .agg(
            F.max("window_end").alias("window_end"),
            F.sum("page_views_count").alias("page_views_count"),
            F.sum("adds_to_cart_count").alias("adds_to_cart_count"),
            F.sum("purchases_count").alias("purchases_count"),
        )
        .select(*PRODUCT_COUNT_COLUMNS)
    )


# Upper bounds (ms, inclusive) and labels of the arrival-delay bands of late events.
DELAY_BANDS = ((3_600_000, "5m-1h"), (28_800_000, "1h-8h"))
BEYOND_LAST_BAND = "over-8h"
NO_EVENT_TIME = "no-event-time"


def late_event_backlog(df: DataFrame) -> DataFrame:
    """Late events per hour of arrival and delay band, to size the offline reconciliation."""
    late = route_late_events(df).where(F.col("route") == LATE)
    band = F.when(F.col("delay_ms").isNull(), F.lit(NO_EVENT_TIME))
    for bound, label in DELAY_BANDS:
        band = band.when(F.col("delay_ms") <= F.lit(bound), F.lit(label))
    band = band.otherwise(F.lit(BEYOND_LAST_BAND))
    t = F.col("server_timestamp")
    hour = t - F.pmod(t, F.lit(3_600_000))
    return (
        late.groupBy(hour.alias("hour_ms"), band.alias("delay_band"))
        .agg(
            F.count(F.lit(1)).alias("late_events"),
            F.max("delay_ms").alias("max_delay_ms"),
        )
        .select(
            F.timestamp_millis("hour_ms").alias("window_start"),
            F.timestamp_millis(F.col("hour_ms") + F.lit(3_600_000)).alias("window_end"),
            "delay_band",
            "late_events",
            "max_delay_ms",
        )
    )

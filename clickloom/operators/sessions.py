"""Visits and per-session features.

A visit is a run of events of one (user_id, session_id) key with no idle gap of
more than 30 minutes of event time.  Spark's ``session_window`` expresses exactly
that (an event joins a session when it is at most one gap after the previous one),
for batch and for append-mode streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import event_time, payload_value
from clickloom.functions.time import duration_ms
from clickloom.operators.ordered import BUCKET, KEY, keyed, with_running

SESSION_GAP = "30 minutes"
PURCHASE, CART_ADD, SEARCH = "checkout", "add_to_cart", "search"


def _is(t: str) -> Column:
    return F.col("event_type") == F.lit(t)


def sessionize(
    df: DataFrame,
    gap: str = SESSION_GAP,
    keys: tuple[str, ...] = ("user_id", "session_id"),
    watermark: str | None = None,
    bucket_ms: int = 3_600_000,
) -> DataFrame:
    """One row per visit: start, whole-second duration, event count, purchase flag, page history.

    Page history lists non-null page_url values ordered by (event time, event_id).
    In a stream (``watermark`` given) each visit is emitted once, after the
    watermark passes its end.  ``bucket_ms`` is the slice of event time a batch
    task orders at once; any value gives the same visits.
    """
    timed = df.where(F.col("client_timestamp").isNotNull()).withColumn("event_time", event_time())
    page = F.when(F.col("page_url").isNotNull(), F.struct("client_timestamp", "event_id", "page_url"))
    if watermark or timed.isStreaming:
        timed = timed.withWatermark("event_time", watermark) if watermark else timed
        grouped = timed.groupBy(*keys, F.session_window("event_time", gap).alias("visit"))
    else:
        slim = timed.select(*keys, "event_id", "client_timestamp", "event_type", "page_url")
        parts = with_visit_parts(slim, list(keys), duration_ms(gap), bucket_ms).groupBy(*PART).agg(
            F.min("client_timestamp").alias("first"),
            F.max("client_timestamp").alias("last"),
            F.count(F.lit(1)).alias("n"),
            F.count_if(_is(PURCHASE)).alias("purchases"),
            F.collect_list(page).alias("pages"),
        )
        visits = joined_parts(parts, duration_ms(gap)).groupBy(KEY, "visit").agg(
            F.min("first").alias("__first"),
            F.max("last").alias("__last"),
            F.sum("n").alias("__n"),
            F.sum("purchases").alias("__purchases"),
            F.flatten(F.collect_list("pages")).alias("__pages"),
        )
        return _visit_rows(visits.select(*[F.col(f"{KEY}.{k}").alias(k) for k in keys], "*"), keys)
    agg = grouped.agg(
        F.min("client_timestamp").alias("__first"),
        F.max("client_timestamp").alias("__last"),
        F.count(F.lit(1)).alias("__n"),
        F.count_if(_is(PURCHASE)).alias("__purchases"),
        F.collect_list(page).alias("__pages"),
    )
    return _visit_rows(agg, keys)


def _visit_rows(visits: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return visits.select(
        *keys,
        F.timestamp_millis("__first").alias("session_start_ts"),
        F.floor((F.col("__last") - F.col("__first")) / F.lit(1000)).cast("int").alias("session_duration_sec"),
        F.col("__n").cast("int").alias("event_count"),
        (F.col("__purchases") > 0).alias("is_purchased"),
        F.transform(F.array_sort("__pages"), lambda p: p["page_url"]).alias("page_history"),
    )


#: Columns that tell the parts of visits apart: key, hour and start of the part.
PART = (KEY, BUCKET, "__part")


def with_visit_parts(timed: DataFrame, keys: list[str], gap_ms: int, bucket_ms: int = 3_600_000) -> DataFrame:
    """Tag each event with the part of a visit that it belongs to within its hour of event time.

    Rows are ordered per (key, hour), so a key that holds a large share of all events is
    spread over as many tasks as it has hours.  A part starts where the previous row of the hour
    is missing or more than ``gap_ms`` earlier.  ``joined_parts`` puts visits together again.
    """
    t = F.col("client_timestamp")
    rows = keyed(timed, keys, F.floor(t / F.lit(bucket_ms)))
    within = Window.partitionBy(KEY, BUCKET).orderBy("client_timestamp", "event_id")
    before = rows.withColumn("__before", F.lag("client_timestamp").over(within))
    starts = F.when(F.col("__before").isNull() | (t - F.col("__before") > F.lit(gap_ms)), t)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return before.withColumn("__part", F.max(starts).over(so_far))


def joined_parts(parts: DataFrame, gap_ms: int) -> DataFrame:
    """Number the visits of each key: parts at most ``gap_ms`` apart, by ``first`` and ``last``, share ``visit``.

    The parts may come from events of one hour or be whole visits found earlier; a key has
    only a few of them, whatever the number of its events.
    """
    by_start = Window.partitionBy(KEY).orderBy("first", "last")
    reached = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("__reached").isNull() | (F.col("first") - F.col("__reached") > F.lit(gap_ms)), F.col("first"))
    so_far = by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return parts.withColumn("__reached", reached).withColumn("visit", F.max(starts).over(so_far)).drop("__reached")


def session_features(df: DataFrame) -> DataFrame:
    """Personalization features per session_id.

    Two aggregation levels, both combinable map-side: per (session, category) and
    then per session.  "Latest" is the greatest (client_timestamp, event_id).
    Affinity is the most frequent non-null category, ties to the smallest.
    """
    rows = df.where(F.col("session_id").isNotNull() & F.col("client_timestamp").isNotNull()).select(
        "session_id",
        "user_id",
        "event_id",
        "event_type",
        "client_timestamp",
        payload_value("category").alias("category"),
        payload_value("search_query").alias("search_query"),
    )
    return _features(rows, ["session_id"])


def _features(rows: DataFrame, keys: list[str]) -> DataFrame:
    latest = F.struct("client_timestamp", "event_id")
    level1 = rows.groupBy(*keys, "category").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_is(PURCHASE)).alias("purchases"),
        F.max("client_timestamp").alias("last_ts"),
        F.max(F.struct("client_timestamp", "event_id", "user_id")).alias("latest_user"),
        F.max(F.when(_is(SEARCH), F.struct("client_timestamp", "event_id", "search_query"))).alias("latest_search"),
        F.max(F.when(_is(CART_ADD) | _is(PURCHASE), F.struct("client_timestamp", "event_id", "event_type"))).alias(
            "latest_cart"
        ),
    )
    level2 = level1.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("purchases").alias("purchases"),
        F.max("last_ts").alias("last_activity_timestamp"),
        F.max("latest_user").alias("latest_user"),
        F.max("latest_search").alias("latest_search"),
        F.max("latest_cart").alias("latest_cart"),
        F.min(F.when(F.col("category").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), "category"))).alias(
            "affinity"
        ),
    )
    cart_type = F.col("latest_cart.event_type")
    return level2.select(
        *keys,
        F.col("latest_user.user_id").alias("user_id"),
        F.col("n").cast("int").alias("event_count"),
        (F.col("purchases") > 0).alias("is_purchased"),
        F.col("last_activity_timestamp"),
        F.col("affinity.category").alias("affinity_category"),
        F.col("latest_search.search_query").alias("last_search"),
        F.when(cart_type == PURCHASE, "checked_out").when(cart_type == CART_ADD, "active").otherwise("empty").alias(
            "cart_status"
        ),
    )


def features_as_of_requests(
    events: DataFrame, requests: DataFrame, ttl_ms: int = 7_200_000, bucket_ms: int = 3_600_000
) -> DataFrame:
    """Session features for each request, over the session's events at or before its time.

    Requests and events of a session are merged into one time-ordered sequence and
    every feature is a running aggregate, read off at the request rows; no request
    is ever paired with all of its session's events.  The running affinity uses
    the per-category running count: the most frequent category up to a point is the
    row with the largest running count so far (ties to the smallest category).
    Requests whose session was idle ``ttl_ms`` or more give no row.
    """
    asked = requests.where(F.col("session_id").isNotNull()).select("session_id").distinct()
    ev = events.where(F.col("client_timestamp").isNotNull()).join(asked, "session_id", "left_semi").select(
        "session_id",
        F.col("client_timestamp").cast("bigint").alias("t_ms"),
        (F.col("client_timestamp") * F.lit(1000)).alias("t_us"),
        F.lit(0).alias("kind"),
        F.lit(None).cast("bigint").alias("request_id"),
        "event_id",
        "user_id",
        "event_type",
        payload_value("category").alias("category"),
        payload_value("search_query").alias("search_query"),
    )
    bucket = F.floor(F.col("t_us") / F.lit(bucket_ms * 1000))
    ev = with_running(
        ev,
        ["session_id", "category"],
        ["t_us", "event_id"],
        [("cat_count", F.when(F.col("category").isNotNull(), F.lit(1)), "sum")],
        bucket,
    ).withColumn("cat_count", F.when(F.col("category").isNotNull(), F.col("cat_count")))
    rq = requests.where(F.col("session_id").isNotNull()).select(
        "session_id",
        F.lit(None).cast("bigint").alias("t_ms"),
        F.unix_micros("requested_at").alias("t_us"),
        F.lit(1).alias("kind"),
        "request_id",
        F.lit(None).cast("string").alias("event_id"),
        F.lit(None).cast("string").alias("user_id"),
        F.lit(None).cast("string").alias("event_type"),
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("search_query"),
        F.lit(None).cast("long").alias("cat_count"),
    )
    merged = ev.unionByName(rq)
    is_event = F.col("kind") == 0
    running = with_running(
        merged,
        ["session_id"],
        ["t_us", "kind", "event_id", "request_id"],
        [
            ("event_count", F.when(is_event, F.lit(1)), "sum"),
            ("is_purchased", F.when(is_event, _is(PURCHASE)), "max"),
            ("last_activity_timestamp", F.col("t_ms"), "max"),
            ("latest_user", F.when(is_event, F.struct("t_ms", "event_id", "user_id")), "max"),
            ("latest_search", F.when(_is(SEARCH), F.struct("t_ms", "event_id", "search_query")), "max"),
            ("latest_cart", F.when(_is(CART_ADD) | _is(PURCHASE), F.struct("t_ms", "event_id", "event_type")), "max"),
            (
                "affinity",
                F.when(F.col("cat_count").isNotNull(), F.struct((-F.col("cat_count")).alias("neg"), "category")),
                "min",
            ),
        ],
        bucket,
    ).where(F.col("kind") == 1)
    answered = running.where(
        (F.col("kind") == 1)
        & (F.col("event_count") > 0)
        & (F.col("t_us") - F.col("last_activity_timestamp") * F.lit(1000) < F.lit(ttl_ms * 1000))
    )
    cart_type = F.col("latest_cart.event_type")
    return answered.select(
        "request_id",
        "session_id",
        F.col("latest_user.user_id").alias("user_id"),
        F.col("event_count").cast("int").alias("event_count"),
        F.coalesce(F.col("is_purchased"), F.lit(False)).alias("is_purchased"),
        "last_activity_timestamp",
        F.col("affinity.category").alias("affinity_category"),
        F.col("latest_search.search_query").alias("last_search"),
        F.when(cart_type == PURCHASE, "checked_out").when(cart_type == CART_ADD, "active").otherwise("empty").alias(
            "cart_status"
        ),
    )

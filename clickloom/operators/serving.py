"""Serving reads: session-cache lookups, live profiles, trending products, newest-N history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import cache_flag, cache_integer, integer_text, payload_value
from clickloom.operators.enrich import human_only
from clickloom.operators.joins import catalog_categories
from clickloom.operators.sessions import session_features

CACHE_PREFIX = "session:"
UNKNOWN_USER = "unknown"
# Engagement weights of the trending score: views, cart adds, purchases.
SCORE_WEIGHTS = {"page_view": 1.0, "add_to_cart": 3.0, "checkout": 5.0}


def cache_profiles(cache: DataFrame) -> DataFrame:
    """Session-cache entries with the serving defaults applied.

    session_id is cache_key without its prefix; user_id defaults to ``unknown``,
    counts and times to 0 when absent or unreadable; the purchase flag is a
    case-insensitive ``true``.  ``last_activity_raw`` keeps the time unreadable-as-null.
    """
    fields = F.col("fields")
    last = fields.getItem("last_activity_timestamp")
    return cache.where(F.col("cache_key").startswith(CACHE_PREFIX)).select(
        F.substring(F.col("cache_key"), len(CACHE_PREFIX) + 1, 1 << 30).alias("session_id"),
        F.coalesce(fields.getItem("user_id"), F.lit(UNKNOWN_USER)).alias("user_id"),
        cache_integer(fields.getItem("event_count"), "int").alias("event_count"),
        cache_flag(fields.getItem("is_purchased")).alias("is_purchased"),
        cache_integer(last, "bigint").alias("last_active"),
        F.when(last.rlike(r"^[+-]?[0-9]+\z"), last.try_cast("bigint")).alias("last_activity_raw"),
        fields.getItem("affinity_category").alias("affinity_category"),
    )


def lookup_sessions(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """One row per request whose session_id exactly names a cache entry.

    Both sides grow with traffic, so this is a shuffle join; a session requested
    very often is split by adaptive skew-join handling rather than sent to one task.
    """
    profiles = cache_profiles(cache)
    return requests.join(profiles, "session_id", "inner").select(
        "request_id", "session_id", "user_id", "event_count", "is_purchased", "last_active"
    )


def live_sessions(cache: DataFrame, as_of: Column, ttl_ms: int = 7_200_000) -> DataFrame:
    """Cache profiles still live at ``as_of``: as_of - last activity < ttl (a missing time is not live)."""
    profiles = cache_profiles(cache)
    as_of_ms = F.unix_millis(as_of)
    return profiles.where((as_of_ms - F.col("last_activity_raw")) < F.lit(ttl_ms)).select(
        "session_id",
        "user_id",
        "event_count",
        "is_purchased",
        F.col("last_activity_raw").alias("last_activity_timestamp"),
        "affinity_category",
    )


def audit_session_cache(cache: DataFrame, events: DataFrame, as_of: Column, ttl_ms: int = 7_200_000) -> DataFrame:
    """Compare each cached session with the features of the events that had arrived at ``as_of``.

    One row per session that is cached or live.  status is ``missing`` (live, not cached), ``orphan``
    (cached, without events), ``expired`` (cached, not live), ``wrong`` (live, with the differing fields in
    wrong_fields) or ``correct``.
    """
    fields = F.col("fields")
    cached = cache.where(F.col("cache_key").startswith(CACHE_PREFIX)).select(
        F.substring(F.col("cache_key"), len(CACHE_PREFIX) + 1, 1 << 30).alias("session_id"),
        F.struct(
            fields.getItem("affinity_category").alias("affinity_category"),
            integer_text(fields.getItem("event_count"), "bigint").alias("event_count"),
            cache_flag(fields.getItem("is_purchased")).alias("is_purchased"),
            integer_text(fields.getItem("last_activity_timestamp"), "bigint").alias("last_activity_timestamp"),
            fields.getItem("user_id").alias("user_id"),
        ).alias("cached"),
    )
    names = cached.schema["cached"].dataType.fieldNames()
    expected = session_features(events.where(F.col("server_timestamp") < F.unix_millis(as_of))).select("session_id", F.struct(*names).alias("expected"))
    live = F.unix_millis(as_of) - F.col("expected.last_activity_timestamp") < F.lit(ttl_ms)
    differs = F.array_compact(F.array(*[F.when(~F.col(f"cached.{n}").eqNullSafe(F.col(f"expected.{n}")), F.lit(n)) for n in names]))
    status = (
        F.when(F.col("cached").isNull(), "missing").when(F.col("expected").isNull(), "orphan").when(~live, "expired")
        .when(F.size(differs) > 0, "wrong").otherwise("correct")
    )
    found = cached.join(expected, "session_id", "full").where(F.col("cached").isNotNull() | live).withColumn("status", status)
    return found.select("session_id", "status", F.when(F.col("status") == "wrong", differs).otherwise(F.array().cast("array<string>")).alias("wrong_fields"))


def _score(event_type: Column) -> Column:
    expr = None
    for t, w in SCORE_WEIGHTS.items():
        expr = F.when(event_type == t, F.lit(w)) if expr is None else expr.when(event_type == t, F.lit(w))
    return expr.otherwise(F.lit(0.0))


def _rank_top(scored: DataFrame, k: int, catalog: DataFrame, partition: list[str]) -> DataFrame:
    """Top ``k`` products per ``partition`` by score desc, product_id asc, with category.

    ``row_number() <= k`` is planned as a per-partition group limit before the
    shuffle, so only k candidates per group and input partition are exchanged.
    """
    order = Window.partitionBy(*partition).orderBy(F.col("score").desc(), F.col("product_id").asc())
    top = scored.where(F.col("score") > 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    cat = catalog_categories(catalog)
    return top.join(cat, F.col("product_id") == F.col("lookup_sku"), "left").select(
        *partition, F.col("rank").cast("int").alias("rank"), "product_id", "score",
        F.col("catalog_category").alias("category"),
    )


def trending_products(
    events: DataFrame, catalog: DataFrame, as_of: Column, k: int = 3, lookback_ms: int = 3_600_000
) -> DataFrame:
    """Top ``k`` human-engaged products over [as_of - lookback, as_of)."""
    end = F.unix_millis(as_of)
    counted = human_only(
        events.where(
            payload_value("sku").isNotNull()
            & (F.col("client_timestamp") >= end - F.lit(lookback_ms))
            & (F.col("client_timestamp") < end)
        )
    )
    scored = counted.groupBy(payload_value("sku").alias("product_id")).agg(
        F.sum(_score(F.col("event_type"))).alias("score")
    )
    return _rank_top(scored, k, catalog, [])


def trending_from_counts(
    counts: DataFrame, catalog: DataFrame, as_of: Column, k: int = 3, lookback_ms: int = 3_600_000
) -> DataFrame:
    """Top ``k`` products from per-minute counts whose window starts in [as_of - lookback, as_of)."""
    end = F.unix_millis(as_of)
    start_ms = F.unix_millis("window_start")
    rows = counts.where(F.col("product_id").isNotNull() & (start_ms >= end - F.lit(lookback_ms)) & (start_ms < end))
    w = SCORE_WEIGHTS
    scored = rows.groupBy("product_id").agg(
        F.sum(
            F.col("page_views_count") * F.lit(w["page_view"])
            + F.col("adds_to_cart_count") * F.lit(w["add_to_cart"])
            + F.col("purchases_count") * F.lit(w["checkout"])
        ).alias("score")
    )
    return _rank_top(scored, k, catalog, [])


def trending_by_minute(
    events: DataFrame, catalog: DataFrame, k: int = 3, lookback_minutes: int = 60
) -> DataFrame:
    """For every minute with a counted row, the top ``k`` products over the hour ending with it.

    Scores are first summed per (sku, minute); each of those rows then contributes
    to the ``lookback_minutes`` ranking instants whose hour covers it, and only
    instants that are the end of an active minute are kept (a semi-join with the
    set of active minutes, one row per minute of the time span).  The fan-out runs
    on rows grouped by sku, so only one row per (instant, sku) is shuffled.
    """
    t = F.col("client_timestamp")
    counted = human_only(events.where(payload_value("sku").isNotNull() & t.isNotNull()))
    per_minute = counted.groupBy(
        payload_value("sku").alias("product_id"), F.floor(t / F.lit(60_000)).alias("minute")
    ).agg(F.sum(_score(F.col("event_type"))).alias("score"))
    active = per_minute.select(F.col("minute").alias("as_of_minute")).distinct()
    # Co-locate each sku's minutes (a small, already aggregated table) before the fan-out,
    # so the map-side aggregate right after it folds a sku's contributions to one instant
    # into one row; raw events are never partitioned by sku, which a hot sku would skew.
    # The width is explicit: adaptive coalescing would pack the small input into a few
    # tasks right before the fan-out multiplies it.
    width = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fanned = per_minute.repartition(width, "product_id").withColumn(
        "as_of_minute", F.explode(F.sequence(F.col("minute"), F.col("minute") + F.lit(lookback_minutes - 1)))
    )
    hourly = (
        fanned.join(active, "as_of_minute", "left_semi")
        .groupBy("as_of_minute", "product_id")
        .agg(F.sum("score").alias("score"))
        .withColumn("as_of", F.timestamp_millis((F.col("as_of_minute") + 1) * F.lit(60_000)))
    )
    return _rank_top(hourly, k, catalog, ["as_of"])


def recent_history(
    table: DataFrame,
    key: str,
    order: str,
    n: int,
    before: Column | None = None,
    tiebreak: list[Column] | None = None,
    drop_null_key: bool = True,
) -> DataFrame:
    """Newest ``n`` rows per ``key`` by ``order`` descending, numbered ``rn`` from 1.

    ``before`` pages further back: only rows with ``order`` < before.
    """
    rows = table
    if drop_null_key:
        rows = rows.where(F.col(key).isNotNull())
    if before is not None:
        rows = rows.where(F.col(order) < before)
    w = Window.partitionBy(key).orderBy(F.col(order).desc(), *(tiebreak or []))
    return rows.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n).withColumn(
        "rn", F.col("rn").cast("int")
    )

"""Windowed business metrics over human events.

Every metric keeps only human rows with an event time, groups them by an
epoch-aligned window of event time and counts event types by exact match.  The
aggregations are all decomposable, so Spark combines them map-side before the
shuffle and a hot product or category never lands whole on one reducer.  The
functions work on batch and streaming DataFrames; pass ``watermark`` for streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import decimal_text, event_time, integer_text, payload_value, salt_bucket
from clickloom.functions.time import duration_ms
from clickloom.functions.totals import exact_units, money
from clickloom.operators.enrich import attach_category, exclude_bots
from clickloom.operators.joins import bounded_broadcast, catalog_categories
from clickloom.schema import PRODUCT_COUNT_COLUMNS

VIEW, CART_ADD, PURCHASE = "page_view", "add_to_cart", "checkout"

FIVE_MINUTES_MS = 300_000
HOUR_MS = 3_600_000


def human_events(events: DataFrame, watermark: str | None = None) -> DataFrame:
    """Human rows with an event time, plus ``event_time``.

    Bots are removed before the watermark so their clocks cannot advance it.
    """
    df = exclude_bots(events.where(F.col("client_timestamp").isNotNull())).withColumn(
        "event_time", event_time("client_timestamp")
    )
    return df.withWatermark("event_time", watermark) if watermark else df


def _is(t: str) -> Column:
    return F.col("event_type") == F.lit(t)


def _window_cols(size: str, slide: str | None = None):
    return F.window("event_time", size, slide) if slide else F.window("event_time", size)


def tumbling_window(df: DataFrame, size: str, time_col: str = "client_timestamp", ts_col: str = "event_time"):
    """Grouping column and (start, end) expressions of a tumbling window.

    Streams group on ``window()`` over the watermarked timestamp so state is
    evicted by window end; batch groups on the epoch-ms start of the window, a
    plain long key that aggregates faster than the window struct.
    """
    if df.isStreaming:
        return F.window(ts_col, size).alias("window"), F.col("window.start"), F.col("window.end")
    ms = duration_ms(size)
    t = F.col(time_col)
    key = (t - F.pmod(t, F.lit(ms))).alias("window_ms")
    return key, F.timestamp_millis("window_ms"), F.timestamp_millis(F.col("window_ms") + F.lit(ms))


def _product_count_aggs():
    return [
        F.count_if(_is(VIEW)).alias("page_views_count"),
        F.count_if(_is(CART_ADD)).alias("adds_to_cart_count"),
        F.count_if(_is(PURCHASE)).alias("purchases_count"),
    ]


def product_counts(events: DataFrame, size: str = "1 minute", watermark: str | None = None) -> DataFrame:
    """Views, cart adds and purchases per payload sku and tumbling window of event time.

    Rows without a sku (searches, most checkouts) form the null product, which is kept.
    """
    df = human_events(events, watermark)
    key, start, end = tumbling_window(df, size)
    return (
        df.groupBy(payload_value("sku").alias("product_id"), key)
        .agg(*_product_count_aggs())
        .select(
            "product_id",
            start.alias("window_start"),
            end.alias("window_end"),
            "page_views_count",
            "adds_to_cart_count",
            "purchases_count",
        )
    )


def salted_product_counts(
    events: DataFrame, buckets: int = 16, size: str = "1 minute", watermark: str | None = None
) -> DataFrame:
    """``product_counts`` split by a salt of the event id, spreading a hot sku over ``buckets`` keys."""
    df = human_events(events, watermark)
    key, start, end = tumbling_window(df, size)
    return (
        df.groupBy(
            payload_value("sku").alias("product_id"),
            salt_bucket("event_id", buckets).alias("salt_bucket"),
            key,
        )
        .agg(*_product_count_aggs())
        .select(
            "product_id",
            "salt_bucket",
            start.alias("window_start"),
            end.alias("window_end"),
            "page_views_count",
            "adds_to_cart_count",
            "purchases_count",
        )
    )


def merge_salted_counts(salted: DataFrame) -> DataFrame:
    """Sum the salt buckets back into one row per product and window."""
    return (
        salted.groupBy("product_id", "window_start")
        .agg(
            F.max("window_end").alias("window_end"),
            F.sum("page_views_count").alias("page_views_count"),
            F.sum("adds_to_cart_count").alias("adds_to_cart_count"),
            F.sum("purchases_count").alias("purchases_count"),
        )
        .select(*PRODUCT_COUNT_COLUMNS)
    )


def _with_category_streaming(df: DataFrame, catalog: DataFrame) -> DataFrame:
    return attach_category(df, catalog)


def _category_slots(df: DataFrame, catalog: DataFrame, slot_ms: int) -> DataFrame:
    """Batch pre-aggregation: counts per (category, slot of ``slot_ms``) with the catalog lookup
    done on pre-aggregated (payload category, sku, slot) rows instead of on raw events."""
    pc = payload_value("category")
    t = F.col("client_timestamp")
    pre = df.groupBy(
        pc.alias("payload_category"),
        F.when(pc.isNull(), payload_value("sku")).alias("sku"),
        (t - F.pmod(t, F.lit(slot_ms))).alias("slot_ms"),
    ).agg(
        F.count_if(_is(VIEW)).alias("page_views_count"),
        F.count_if(_is(PURCHASE)).alias("purchases_count"),
    )
    cat = catalog_categories(catalog)
    joined = pre.join(cat, F.col("sku") == F.col("lookup_sku"), "left")
    return joined.select(
        F.coalesce("payload_category", "catalog_category").alias("category_id"),
        "slot_ms",
        "page_views_count",
        "purchases_count",
    )


def category_counts(
    events: DataFrame, catalog: DataFrame, size: str = "1 hour", watermark: str | None = None
) -> DataFrame:
    """Page views and purchases per category and tumbling window.

    The category is the payload category, else the catalog category of the exact
    payload sku, else null (kept as its own key).
    """
    df = human_events(events, watermark)
    if df.isStreaming:
        agg = (
            _with_category_streaming(df, catalog)
            .groupBy("category_id", _window_cols(size).alias("window"))
            .agg(F.count_if(_is(VIEW)).alias("page_views_count"), F.count_if(_is(PURCHASE)).alias("purchases_count"))
        )
        return agg.select(
            "category_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "page_views_count",
            "purchases_count",
        )
    size_ms = duration_ms(size)
    slots = _category_slots(df, catalog, size_ms)
    return (
        slots.groupBy("category_id", "slot_ms")
        .agg(F.sum("page_views_count").alias("page_views_count"), F.sum("purchases_count").alias("purchases_count"))
        .select(
            "category_id",
            F.timestamp_millis("slot_ms").alias("window_start"),
            F.timestamp_millis(F.col("slot_ms") + F.lit(size_ms)).alias("window_end"),
            "page_views_count",
            "purchases_count",
        )
    )


def sliding_conversion(
    events: DataFrame,
    catalog: DataFrame,
    size: str = "1 hour",
    slide: str = "5 minutes",
    watermark: str | None = None,
) -> DataFrame:
    """Purchases divided by page views per category over sliding windows; null without views.

    Batch form: events are first reduced to one row per (category, slide slot) and
    only those rows are fanned out to the size/slide windows containing them, so
    the fan-out never touches raw events.
    """
    df = human_events(events, watermark)
    if df.isStreaming:
        agg = (
            _with_category_streaming(df, catalog)
            .groupBy("category_id", _window_cols(size, slide).alias("window"))
            .agg(F.count_if(_is(VIEW)).alias("page_views_count"), F.count_if(_is(PURCHASE)).alias("purchases_count"))
            .select(
                "category_id",
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                "page_views_count",
                "purchases_count",
            )
        )
    else:
        size_ms, slide_ms = duration_ms(size), duration_ms(slide)
        if size_ms % slide_ms:
            raise ValueError("window size must be a multiple of the slide")
        per_slot = size_ms // slide_ms
        # Slots of one category sit together before the fan-out, so the map-side
        # aggregate after it emits one row per (category, window) and partition.  The
        # width is explicit so adaptive coalescing does not pack the fan-out into few tasks.
        width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        slots = _category_slots(df, catalog, slide_ms).repartition(width, "category_id")
        fanned = slots.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(per_slot - 1)))).withColumn(
            "start_ms", F.col("slot_ms") - F.col("k") * F.lit(slide_ms)
        )
        agg = (
            fanned.groupBy("category_id", "start_ms")
            .agg(F.sum("page_views_count").alias("page_views_count"), F.sum("purchases_count").alias("purchases_count"))
            .select(
                "category_id",
                F.timestamp_millis("start_ms").alias("window_start"),
                F.timestamp_millis(F.col("start_ms") + F.lit(size_ms)).alias("window_end"),
                "page_views_count",
                "purchases_count",
            )
        )
    rate = F.try_divide(F.col("purchases_count").cast("double"), F.col("page_views_count").cast("double"))
    return agg.withColumn("conversion_rate", F.when(F.col("page_views_count") > 0, rate))


def gmv_by_minute(events: DataFrame, size: str = "1 minute", watermark: str | None = None) -> DataFrame:
    """Checkout count and summed cart value per window.

    gmv is null when no value is readable, or when the sum has more than 26 whole digits.
    """
    df = human_events(events, watermark).where(_is(PURCHASE))
    key, start, end = tumbling_window(df, size)
    return (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            money(decimal_text(payload_value("cart_value"), 28)).alias("gmv"),
        )
        .select(start.alias("window_start"), end.alias("window_end"), "order_count", "gmv")
    )


def carted_units(events: DataFrame, size: str = "1 minute", watermark: str | None = None) -> DataFrame:
    """Cart adds and carted units per sku and window (cart rows need a sku).

    units_carted is null when the sum is beyond a bigint.
    """
    return _exact_carted_units(events, size, watermark).withColumn("units_carted", F.col("units_carted").try_cast("bigint"))


def _exact_carted_units(events: DataFrame, size: str, watermark: str | None = None) -> DataFrame:
    df = human_events(events, watermark).where(_is(CART_ADD) & payload_value("sku").isNotNull())
    key, start, end = tumbling_window(df, size)
    return (
        df.groupBy(payload_value("sku").alias("product_id"), key)
        .agg(
            F.count(F.lit(1)).alias("cart_adds"),
            exact_units(integer_text(payload_value("quantity"), "bigint")).alias("units_carted"),
        )
        .select(
            "product_id",
            start.alias("window_start"),
            end.alias("window_end"),
            "cart_adds",
            "units_carted",
        )
    )


def inventory_burn(events: DataFrame, catalog: DataFrame, size: str = "1 minute") -> DataFrame:
    """Carted units per product and minute with a running total and the stock left.

    The running total is a window over one product's minutes, whose count is bounded
    by the time span, not by the event volume.  Totals are kept exact and given as null
    where they are beyond a bigint.
    """
    per_minute = _exact_carted_units(events, size)
    running = Window.partitionBy("product_id").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    stock = bounded_broadcast(
        catalog.select(F.col("product_id").alias("stock_sku"), F.col("units_in_stock"))
    )
    return (
        per_minute.withColumn("running_units", F.sum("units_carted").over(running))
        .join(stock, F.col("product_id") == F.col("stock_sku"), "left")
        .select(
            "product_id",
            "window_start",
            "window_end",
            "cart_adds",
            F.col("units_carted").try_cast("bigint").alias("units_carted"),
            F.col("running_units").try_cast("bigint").alias("running_units"),
            (F.col("units_in_stock") - F.col("running_units")).try_cast("bigint").alias("remaining_units"),
        )
    )


def category_funnel(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sessions that viewed a category, then added from it, then checked out.

    v = first view of the category in the session; a = first cart add of the
    category at or after v; a checkout counts when one happens at or after a,
    i.e. when the session's last checkout is at or after a.  Rows are ordered only within
    an hour of a session and category, and leave one row with the hour's first view, first add
    and first add after a view.  These rows merge into a, so the only join is between
    aggregates.
    """
    df = human_events(events).where(F.col("session_id").isNotNull())
    cat = catalog_categories(catalog)
    df = (
        df.join(cat, payload_value("sku") == F.col("lookup_sku"), "left")
        .withColumn("category_id", F.coalesce(payload_value("category"), F.col("catalog_category")))
        .select("session_id", "category_id", "event_type", "client_timestamp")
    )
    t = F.col("client_timestamp")
    key = ["session_id", "category_id"]
    categorized = df.where(F.col("category_id").isNotNull() & (_is(VIEW) | _is(CART_ADD))).withColumn("hour", F.floor(t / F.lit(HOUR_MS)))
    # A view comes before an add of the same time.
    so_far = Window.partitionBy(*key, "hour").orderBy(t, _is(CART_ADD)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    viewed = F.min(F.when(_is(VIEW), t)).over(so_far).isNotNull()
    hours = categorized.withColumn("viewed", viewed).groupBy(*key, "hour").agg(
        F.min(F.when(_is(VIEW), t)).alias("view"),
        F.min(F.when(_is(CART_ADD), t)).alias("add"),
        F.min(F.when(_is(CART_ADD) & F.col("viewed"), t)).alias("add_after_view"),
    )
    earlier = Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    add = F.when(F.min("view").over(earlier).isNotNull(), F.col("add")).otherwise(F.col("add_after_view"))
    steps = hours.withColumn("a", add).groupBy(*key).agg(F.min("view").alias("v"), F.min("a").alias("a")).where("v is not null")
    last_checkout = df.where(_is(PURCHASE)).groupBy("session_id").agg(F.max("client_timestamp").alias("k_max"))
    return steps.join(last_checkout, ["session_id"], "left").groupBy("category_id").agg(
        F.count(F.lit(1)).alias("sessions_viewed"),
        F.count(F.col("a")).alias("sessions_added"),
        F.count_if(F.col("k_max") >= F.col("a")).alias("sessions_checked_out"),
    )

"""What shoppers carted: bought with a checkout, left behind, or carted together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import decimal_text, integer_text, payload_value
from clickloom.functions.totals import money, units
from clickloom.operators.enrich import human_only
from clickloom.operators.joins import bounded_broadcast
from clickloom.operators.ordered import with_running

CART_ADD, PURCHASE = "add_to_cart", "checkout"
SESSION = ["user_id", "session_id"]


def _cart_adds() -> Column:
    return (F.col("event_type") == CART_ADD) & payload_value("sku").isNotNull()


def carts_by_checkout(events: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Every human cart add once, with the checkout that buys it.

    ``bought_by`` is the session's next checkout in order of (client_timestamp, event_id), as a
    struct of these two, or null when none follows.  ``bucket_ms`` is the slice of event time
    that one task orders at once, so a session of any size spreads over its hours.
    """
    bought_or_added = (F.col("event_type") == PURCHASE) | _cart_adds()
    timed = events.where(bought_or_added & F.col("session_id").isNotNull() & F.col("client_timestamp").isNotNull())
    rows = human_only(timed).select(
        *SESSION, "event_id", "client_timestamp", "event_type",
        payload_value("sku").alias("product_id"),
        integer_text(payload_value("quantity"), "bigint").alias("quantity"),
        decimal_text(payload_value("price")).alias("price"),
    ).distinct()
    checkout = F.when(F.col("event_type") == PURCHASE, F.struct("client_timestamp", "event_id"))
    marked = with_running(
        rows, SESSION, ["client_timestamp", "event_id"], [("bought_by", checkout, "min")],
        F.floor(F.col("client_timestamp") / F.lit(bucket_ms)), backward=True,
    )
    return marked.where(F.col("event_type") == CART_ADD)


def order_lines(events: DataFrame) -> DataFrame:
    """One row per checkout and product that was carted since the session's previous checkout.

    Checkouts name no products, so the cart adds before them tell what was sold.  units is 0
    when no quantity is readable, line_value null when no row has both price and quantity;
    sums beyond their types are null.
    """
    sold = carts_by_checkout(events).where(F.col("bought_by").isNotNull())
    lines = sold.groupBy(F.col("bought_by.event_id").alias("order_id"), "product_id", *SESSION, "bought_by").agg(
        units(F.col("quantity")).alias("units"), money(F.col("price") * F.col("quantity")).alias("line_value")
    )
    return lines.select(
        "order_id", "product_id", *SESSION, F.timestamp_millis("bought_by.client_timestamp").alias("ordered_at"), "units", "line_value"
    )


def abandoned_carts(events: DataFrame, as_of: Column, idle_ms: int = 1_800_000) -> DataFrame:
    """Products carted after the last checkout of sessions idle for more than ``idle_ms`` at ``as_of``.

    Cart adds are summed per session and product before they meet the idle sessions.
    """
    left = carts_by_checkout(events).where(F.col("bought_by").isNull()).groupBy(*SESSION, "product_id").agg(
        units(F.col("quantity")).alias("units"), F.timestamp_millis(F.max("client_timestamp")).alias("last_carted_at")
    )
    active = human_only(events.where(F.col("session_id").isNotNull() & F.col("client_timestamp").isNotNull()))
    idle = active.groupBy(*SESSION).agg(F.max("client_timestamp").alias("last_ms")).where(
        F.unix_millis(as_of) - F.col("last_ms") > idle_ms
    )
    return left.join(idle, SESSION).select(
        *SESSION, "product_id", "units", "last_carted_at", F.timestamp_millis("last_ms").alias("idle_since")
    )


def baskets(events: DataFrame) -> DataFrame:
    """Each human session's carted products, once each."""
    return human_only(events.where(_cart_adds() & F.col("session_id").isNotNull())).select(
        *SESSION, payload_value("sku").alias("product_id")
    ).distinct()


def pair_counts(items: DataFrame, basket: list[str], item: str, block: int = 256) -> DataFrame:
    """(item, other, together): how many baskets hold both of two different items, in both directions.

    A basket is cut into blocks of about ``block`` items by hash, and every pair of blocks is a
    join key of its own.  A basket of any size is so spread over many tasks, while a usual
    one is a single block and is not copied.
    """
    sizes = items.groupBy(*basket).agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n"))
    cut = items.join(sizes.where("n > 1"), basket).withColumn("own", F.pmod(F.xxhash64(item), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    one = cut.select(*basket, F.col("own").alias("left_block"), every.alias("right_block"), F.col(item).alias("one"))
    two = cut.select(*basket, every.alias("left_block"), F.col("own").alias("right_block"), F.col(item).alias("two"))
    # Each unordered pair is counted once, then told from both sides.
    met = one.join(two, [*basket, "left_block", "right_block"]).where("one < two").groupBy("one", "two").agg(F.count(F.lit(1)).alias("together"))
    sides = F.explode(F.array(F.struct(F.col("one").alias("item"), F.col("two").alias("other")), F.struct(F.col("two").alias("item"), F.col("one").alias("other"))))
    return met.select(sides.alias("s"), "together").select("s.item", "s.other", "together")


def product_partners(items: DataFrame, k: int = 10) -> DataFrame:
    """For each product of ``baskets`` rows, the ``k`` products most often carted in the same sessions.

    Ties go to the smaller product id.  Only ``k`` candidates per product and task are shuffled.
    """
    best = Window.partitionBy("item").orderBy(F.col("together").desc(), F.col("other").asc())
    ranked = pair_counts(items, SESSION, "product_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(
        F.col("item").alias("product_id"), F.col("rank").cast("int").alias("rank"),
        F.col("other").alias("other_product_id"), F.col("together").alias("sessions_together"),
    )


def carted_together(events: DataFrame, k: int = 10) -> DataFrame:
    """``product_partners`` of all human sessions."""
    return product_partners(baskets(events), k)


def user_recommendations(items: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """For each user of ``baskets`` rows, the ``k`` products in stock that go best with what they carted.

    A product's score adds up its sessions together with each of the user's products that has
    it among its ten partners.  Products that the user carted before are left out; ties go to
    the smaller product id.
    """
    stocked = bounded_broadcast(catalog.where("units_in_stock > 0").select(F.col("product_id").alias("other_product_id")).distinct())
    partners = product_partners(items).join(stocked, "other_product_id", "left_semi").drop("rank")
    owned = items.where("user_id != ''").select("user_id", "product_id").distinct()
    offered = owned.join(partners, "product_id").select("user_id", F.col("other_product_id").alias("product_id"), F.col("sessions_together").alias("score"))
    # Owned products join as rows of their own, so that one aggregate both scores and rules out.
    told = offered.withColumn("owned", F.lit(False)).unionByName(owned.select("*", F.lit(0).cast("bigint").alias("score"), F.lit(True).alias("owned")))
    scored = told.groupBy("user_id", "product_id").agg(F.sum("score").alias("score"), F.max("owned").alias("owned")).where("not owned")
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("product_id").asc())
    return scored.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k).select("user_id", "rank", "product_id", "score")

"""Exact distinct visitors that can be added up over days and groups.

Distinct ids are numbered, and each group keeps one bit per id in bitmaps of fixed
size.  Bitmaps of several groups merge into an exact count of their union, which plain counts
cannot give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import agent_device, payload_value
from clickloom.functions.time import utc_date
from clickloom.operators.enrich import geoip_range_join, human_only

GROUPS = ["event_date", "country_code", "device"]
#: Bits of one of Spark's bitmaps; ids are numbered in blocks of about half as many.
BITMAP_BITS = 32_768


def daily_visitors(events: DataFrame, geo_ranges: DataFrame) -> DataFrame:
    """Human rows summed per day, country, device, user and session: page_views and purchases."""
    human = human_only(events.where(F.col("client_timestamp").isNotNull()))
    placed = geoip_range_join(
        human.select("user_id", "session_id", "event_type", "ip_address", utc_date().alias("event_date"), agent_device("user_agent").alias("device")),
        geo_ranges,
    )
    return placed.groupBy(*GROUPS, "user_id", "session_id").agg(
        F.count_if(F.col("event_type") == "page_view").alias("page_views"), F.count_if(F.col("event_type") == "checkout").alias("purchases")
    )


def id_bitmaps(rows: DataFrame, groups: list[str], identity: Column) -> DataFrame:
    """(groups, part, ids): per group, the non-null identities as bitmaps, one for each part of the numbering.

    Identities are dealt by hash into blocks of bounded size and numbered within their block by
    value, so a number depends on the data alone and a lost task gives the same ones again.
    """
    known = rows.select(*groups, identity.alias("identity")).where("identity is not null").distinct()
    blocks = 1 + 2 * known.agg(F.approx_count_distinct("identity")).first()[0] // BITMAP_BITS
    dealt = known.withColumn("block", F.pmod(F.xxhash64("identity"), F.lit(blocks)))
    place = F.dense_rank().over(Window.partitionBy("block").orderBy("identity")) - 1
    numbered = dealt.withColumn("number", F.shiftleft("block", 32) + place)
    return numbered.groupBy(*groups, F.bitmap_bucket_number("number").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("ids")
    )


def count_ids(bitmaps: DataFrame, groups: list[str], name: str) -> DataFrame:
    """Exact number of distinct identities per group; ``groups`` may be fewer than the bitmaps have."""
    merged = bitmaps.groupBy(*groups, "part").agg(F.bitmap_count(F.bitmap_or_agg("ids")).alias("n"))
    return merged.groupBy(*groups).agg(F.sum("n").alias(name))


def daily_audience(visitors: DataFrame) -> DataFrame:
    """Users, sessions, page views and purchases per day, country and device of ``daily_visitors`` rows."""
    session = F.when(F.col("session_id").isNotNull(), F.struct("user_id", "session_id"))
    users = count_ids(id_bitmaps(visitors, GROUPS, F.col("user_id")), GROUPS, "users")
    sessions = count_ids(id_bitmaps(visitors, GROUPS, session), GROUPS, "sessions")
    totals = visitors.groupBy(*GROUPS).agg(F.sum("page_views").alias("page_views"), F.sum("purchases").alias("purchases"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return totals.join(users, GROUPS, "left").join(sessions, GROUPS, "left").select(*GROUPS, zero("users"), zero("sessions"), "page_views", "purchases")


def audience_reach(visitors: DataFrame, days: tuple[int, ...] = (1, 3, 7)) -> DataFrame:
    """Distinct users per country over the ``days`` days that end with each day of traffic.

    Every day's bitmaps are made once and merged into all periods that hold the day, so a
    longer period costs no new pass over its visitors.
    """
    daily = id_bitmaps(visitors, ["event_date", "country_code"], F.col("user_id"))
    last = visitors.agg(F.max("event_date").alias("last"))
    spans = F.explode(F.array(*[F.lit(d) for d in days])).alias("days")
    ends = F.explode(F.sequence(F.col("event_date"), F.least(F.date_add("event_date", F.col("days") - 1), "last")))
    periods = daily.join(F.broadcast(last)).select("*", spans).select("country_code", "part", "ids", "days", ends.alias("period_end"))
    return count_ids(periods, ["period_end", "days", "country_code"], "users")


def user_retention(events: DataFrame) -> DataFrame:
    """Of the users first seen on each day, how many were seen again on each later day.

    Human events are reduced to one row per user and day first, so a user is never more
    rows than the events span days.
    """
    human = human_only(events.where(F.col("client_timestamp").isNotNull() & (F.col("user_id") != "")))
    days = human.select("user_id", utc_date().alias("day")).distinct()
    seen = days.withColumn("first_date", F.min("day").over(Window.partitionBy("user_id")))
    counted = seen.groupBy("first_date", F.date_diff("day", "first_date").alias("days_later")).agg(F.count(F.lit(1)).alias("users"))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("first_date"))
    return counted.withColumn("cohort_users", cohort).withColumn("retention", F.col("users") / F.col("cohort_users"))

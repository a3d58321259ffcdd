"""Row-level enrichment: bot flags, countries, agent classes, private addresses, payload fields.

All are native column expressions (no Python on executors), so they fuse into the
scan's generated code and run the same in batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions import (
    agent_browser,
    agent_device,
    agent_os,
    country_from_octet,
    decimal_text,
    integer_text,
    ipv4_number,
    is_bot,
    payload_value,
)
from clickloom.functions.addresses import loopback_from_number, private_from_number
from clickloom.functions.agents import bot_in_lowered, matched_token_in_lowered
from clickloom.operators.frames import compute_once
from clickloom.functions.addresses import UNKNOWN_COUNTRY
from clickloom.operators.joins import bounded_broadcast, catalog_categories


def flag_bots(df: DataFrame, col: str = "is_bot") -> DataFrame:
    return df.withColumn(col, is_bot("user_agent"))


def attach_category(df: DataFrame, catalog: DataFrame, out: str = "category_id") -> DataFrame:
    """Category of each event: the payload category, else the catalog category of the exact
    payload sku, else null.  The catalog is broadcast after a size check."""
    cat = catalog_categories(catalog)
    joined = df.join(cat, payload_value("sku") == F.col("lookup_sku"), "left")
    keep = [c for c in df.columns if c != out]
    return joined.select(*keep, F.coalesce(payload_value("category"), F.col("catalog_category")).alias(out))


def human_only(df: DataFrame) -> DataFrame:
    """Rows whose agent carries no bot token (null and empty agents are human).

    Each agent is lower-cased once, not once per token.
    """
    lowered = compute_once(df, F.struct(F.lower("user_agent").alias("__agent_lower")))
    return lowered.where(~bot_in_lowered("__agent_lower")).drop("__agent_lower")


def exclude_bots(df: DataFrame) -> DataFrame:
    """Keep rows whose bot flag is false; a null flag is dropped too."""
    if "is_bot" in df.columns:
        return df.where(F.col("is_bot") == F.lit(False))
    return human_only(df)


def country_by_octet(df: DataFrame, col: str = "country_code") -> DataFrame:
    return df.withColumn(col, country_from_octet("ip_address"))


def enrich_events(df: DataFrame, geo_ranges: DataFrame | None = None) -> DataFrame:
    """Add is_bot, country_code and ingestion_timestamp; drops no rows.

    With ``geo_ranges`` the country comes from the range table, else from the
    placeholder first-octet rule.
    """
    df = flag_bots(df)
    df = geoip_range_join(df, geo_ranges) if geo_ranges is not None else country_by_octet(df)
    return df.withColumn("ingestion_timestamp", F.current_timestamp())


def bot_audit(df: DataFrame) -> DataFrame:
    """Bot rows with the first bot token their agent contains (each agent lower-cased once)."""
    lowered = compute_once(df, F.struct(F.lower("user_agent").alias("__agent_lower")))
    return (
        lowered.where(bot_in_lowered("__agent_lower"))
        .withColumn("matched_token", matched_token_in_lowered("__agent_lower"))
        .drop("__agent_lower")
    )


def classify_user_agents(df: DataFrame) -> DataFrame:
    return df.select(
        "event_id",
        "user_agent",
        agent_device("user_agent").alias("device"),
        agent_os("user_agent").alias("os"),
        agent_browser("user_agent").alias("browser"),
    )


def flag_private_ips(df: DataFrame) -> DataFrame:
    """Private and loopback flags; null for addresses that are not valid IPv4.

    The address is parsed once into its number, in its own projection, and both
    flags are read off that column.
    """
    numbered = df.select("event_id", "ip_address", ipv4_number("ip_address").alias("__ip"))
    return numbered.select(
        "event_id",
        "ip_address",
        private_from_number("__ip").alias("is_private"),
        loopback_from_number("__ip").alias("is_loopback"),
    )


def extract_payload(df: DataFrame) -> DataFrame:
    """Lift the payload keys into typed columns."""
    return df.select(
        "event_id",
        "event_type",
        payload_value("sku").alias("product_id"),
        payload_value("category").alias("category"),
        payload_value("search_query").alias("search_query"),
        decimal_text(payload_value("price")).alias("price"),
        integer_text(payload_value("quantity"), "int").alias("quantity"),
        decimal_text(payload_value("cart_value")).alias("cart_value"),
    )


# Ranges are cut into /16 blocks so the lookup is an equi-join on the block plus a
# range check: a broadcast hash join instead of a nested loop over all ranges.
_BLOCK_SHIFT = 16
# Disjoint ranges cover at most 2^16 blocks, plus one partial block per range end.
_MAX_RANGE_BLOCKS = (1 << (32 - _BLOCK_SHIFT)) * 2


def range_blocks(ranges: DataFrame) -> DataFrame:
    """One row per (range, /16 block it touches)."""
    r = ranges.select(
        F.col("ip_start").alias("__ip_start"), F.col("ip_end").alias("__ip_end"), F.col("country_code").alias("__cc")
    )
    return r.withColumn(
        "__block",
        F.explode(F.sequence(F.shiftright("__ip_start", _BLOCK_SHIFT), F.shiftright("__ip_end", _BLOCK_SHIFT))),
    )


def geoip_range_join(
    df: DataFrame, ranges: DataFrame, address: str = "ip_address", out: str = "country_code"
) -> DataFrame:
    """Country of each valid IPv4 address from disjoint inclusive ranges; Unknown otherwise."""
    blocks = bounded_broadcast(range_blocks(ranges), max_rows=_MAX_RANGE_BLOCKS)
    ev = df.withColumn("__ip", ipv4_number(address)).withColumn("__ev_block", F.shiftright("__ip", _BLOCK_SHIFT))
    joined = ev.join(
        blocks,
        (F.col("__ev_block") == F.col("__block")) & F.col("__ip").between(F.col("__ip_start"), F.col("__ip_end")),
        "left",
    )
    keep = [c for c in df.columns if c != out]
    return joined.select(*keep, F.coalesce(F.col("__cc"), F.lit(UNKNOWN_COUNTRY)).alias(out))


def bot_traffic_by_token(df: DataFrame) -> DataFrame:
    """Daily bot traffic per flagging token: events, distinct agents, users and sessions.

    Distinct counts are exact: rows are first reduced to one per (day, token, user,
    session, agent), combined map-side, before the per-day counts.
    """
    bots = bot_audit(df).where(F.col("client_timestamp").isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("client_timestamp") / F.lit(86_400_000)).cast("int"))
    per_visitor = bots.groupBy(
        day.alias("event_date"), "matched_token", "user_id", "session_id", "user_agent"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_visitor.groupBy("event_date", "matched_token").agg(
        F.sum("n").alias("events"),
        F.count_distinct("user_agent").alias("agents"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
    )

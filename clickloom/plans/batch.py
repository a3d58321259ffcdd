"""Named batch jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators import accounts, audience, carts, customers, dedup, enrich, lateness, metrics, monitoring, propensity, searches, serving, sessions
from clickloom.sources.tables import read_click_events, read_table, store
from clickloom.functions import payload_value
from clickloom.functions.time import utc_millis
from clickloom.session import run_folder
from clickloom.sources.serving import write_sessions_by_user


def product_counts_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Human page views, cart adds and purchases per product and one-minute window."""
    return metrics.product_counts(read_click_events(spark, tables_dir), "1 minute")


def salted_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute product counts split over 16 salt buckets of the event id."""
    return metrics.salted_product_counts(read_click_events(spark, tables_dir), 16)


def merge_salted_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The salted table summed back over its buckets; equals product_counts_1m."""
    return metrics.merge_salted_counts(salted_product_counts(spark, tables_dir))


def category_counts_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Human page views and purchases per category and UTC hour."""
    return metrics.category_counts(
        read_click_events(spark, tables_dir), read_table(spark, tables_dir, "product_catalog"), "1 hour"
    )


def sliding_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per page view by category over 1-hour windows sliding every 5 minutes."""
    return metrics.sliding_conversion(
        read_click_events(spark, tables_dir), read_table(spark, tables_dir, "product_catalog")
    )


def category_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per category that viewed, then carted, then checked out."""
    return metrics.category_funnel(
        read_click_events(spark, tables_dir), read_table(spark, tables_dir, "product_catalog")
    )


def gmv_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkout count and gross merchandise value per minute."""
    return metrics.gmv_by_minute(read_click_events(spark, tables_dir))


def inventory_burn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units carted per product and minute, running total and stock left."""
    return metrics.inventory_burn(
        read_click_events(spark, tables_dir), read_table(spark, tables_dir, "product_catalog")
    )


TRENDING_AS_OF = "2026-03-08T12:00:00Z"
LIVE_AS_OF = "2026-03-09T00:00:00Z"
HISTORY_BEFORE = "2026-03-05T00:00:00Z"
TRAINED_UNTIL = "2026-03-07T00:00:00Z"


def _ts(text: str):
    """A UTC instant as a timestamp literal, independent of the session time zone."""
    return F.timestamp_millis(F.lit(utc_millis(text)))


def extract_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload keys of every event as typed columns."""
    return enrich.extract_payload(read_click_events(spark, tables_dir))


def bot_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bot rows with the agent token that flagged them."""
    return store(enrich.bot_audit(read_click_events(spark, tables_dir)), "bot_audit")


def classify_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device, OS and browser class of every event."""
    return enrich.classify_user_agents(read_click_events(spark, tables_dir))


def flag_private_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Private and loopback flags of every event's address."""
    return enrich.flag_private_ips(read_click_events(spark, tables_dir))


def geoip_range_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country of every event's address from the range table."""
    events = read_click_events(spark, tables_dir).select("event_id", "ip_address")
    return enrich.geoip_range_join(events, read_table(spark, tables_dir, "geo_ranges"))


# ---- duplicates ---------------------------------------------------------------------------


def deduplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id."""
    return dedup.deduplicate_events(read_click_events(spark, tables_dir))


def deduplicate_checkouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkouts that are not double submissions of the previous one."""
    return dedup.deduplicate_checkouts(read_click_events(spark, tables_dir))


def deduplicated_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute product counts with each event id counted once.

    Copies of an event are identical rows, so the human and event-time filters and
    the column choice run first, and one row of each set of equal scalars is kept.
    """
    counted = metrics.human_events(read_click_events(spark, tables_dir)).select(
        "event_id", "event_type", "client_timestamp", payload_value("sku").alias("sku")
    )
    once = counted.distinct().select(
        "event_type", "client_timestamp", F.lit(None).cast("string").alias("user_agent"), F.create_map(F.lit("sku"), F.col("sku")).alias("payload")
    )
    return metrics.product_counts(once)


# ---- sessions -------------------------------------------------------------------------


def sessionize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per (user, session id) closed by 30 idle minutes, bots included."""
    completed = store(sessions.sessionize(read_click_events(spark, tables_dir)), "sessionize_events", "completed")
    by_user = f"{run_folder(spark, 'sessionize_events')}/sessions_by_user"
    write_sessions_by_user(completed, by_user)
    return spark.read.schema(completed.schema).parquet(by_user)


def deduplicated_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits over one row per event id."""
    return sessions.sessionize(dedup.deduplicate_events(read_click_events(spark, tables_dir)))


def session_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personalization features per session id."""
    return sessions.session_features(read_click_events(spark, tables_dir))


_SESSION_HISTORY_COLUMNS = (
    "user_id", "rn", "session_id", "session_start_ts", "session_duration_sec", "event_count", "is_purchased"
)


def recent_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's ten newest visits, newest first."""
    visits = sessions.sessionize(read_click_events(spark, tables_dir))
    return serving.recent_history(
        visits, "user_id", "session_start_ts", 10, tiebreak=[F.col("session_id").asc_nulls_last()]
    ).select(*_SESSION_HISTORY_COLUMNS)


def page_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's ten newest visits that started before the cursor time."""
    visits = sessions.sessionize(read_click_events(spark, tables_dir))
    return serving.recent_history(
        visits, "user_id", "session_start_ts", 10, before=_ts(HISTORY_BEFORE),
        tiebreak=[F.col("session_id").asc_nulls_last()],
    ).select(*_SESSION_HISTORY_COLUMNS)


def recent_product_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's five newest per-minute counts."""
    return serving.recent_history(product_counts_1m(spark, tables_dir), "product_id", "window_start", 5)


def recent_category_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's 24 newest hourly counts."""
    return serving.recent_history(category_counts_1h(spark, tables_dir), "category_id", "window_start", 24)


# ---- serving ------------------------------------------------------------------------------


def serve_session_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached session profile for every lookup request, with serving defaults."""
    return serving.lookup_sessions(
        read_table(spark, tables_dir, "lookup_requests"), read_table(spark, tables_dir, "session_cache")
    )


def live_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached profiles still live (idle under two hours) at the reporting instant."""
    return serving.live_sessions(read_table(spark, tables_dir, "session_cache"), _ts(LIVE_AS_OF))


def serve_live_session_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session features as of each lookup request, while the session is live."""
    return sessions.features_as_of_requests(
        read_click_events(spark, tables_dir), read_table(spark, tables_dir, "lookup_requests")
    )


def audit_session_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, orphaned, expired and wrong entries of the session cache at the reporting instant."""
    return serving.audit_session_cache(read_table(spark, tables_dir, "session_cache"), read_click_events(spark, tables_dir), _ts(LIVE_AS_OF))


def purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of a checkout within 30 minutes for each live lookup since the model was trained."""
    events, requests = read_click_events(spark, tables_dir), read_table(spark, tables_dir, "lookup_requests")
    model = f"{run_folder(spark, 'purchase_propensity')}/model"
    propensity.train_propensity(events, requests, _ts(TRAINED_UNTIL), model)
    return propensity.purchase_propensity(events, requests.where(F.col("requested_at") >= _ts(TRAINED_UNTIL)), model)


def trending_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three products by weighted engagement in the hour before the reporting instant."""
    return serving.trending_products(
        read_click_events(spark, tables_dir), read_table(spark, tables_dir, "product_catalog"), _ts(TRENDING_AS_OF)
    )


def trending_from_salted_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trending products read from the salted per-minute table."""
    end = F.unix_millis(_ts(TRENDING_AS_OF))
    t = F.col("client_timestamp")
    # Every minute that starts in the hour lies in this range, so older dates are not read.
    recent = read_click_events(spark, tables_dir).where((t >= end - 3_600_000) & (t < end + 60_000))
    return serving.trending_from_counts(
        metrics.merge_salted_counts(metrics.salted_product_counts(recent, 16)), read_table(spark, tables_dir, "product_catalog"), _ts(TRENDING_AS_OF)
    )


def trending_products_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every active minute, the top three products over the hour ending with it."""
    return serving.trending_by_minute(
        read_click_events(spark, tables_dir), read_table(spark, tables_dir, "product_catalog")
    )


# ---- lateness -----------------------------------------------------------------------------


def route_late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with its arrival delay and route (timely or late)."""
    return store(lateness.route_late_events(read_click_events(spark, tables_dir)), "route_late_events", partition_by=("route",))


def reconcile_late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live per-minute counts over timely events corrected with the diverted late ones."""
    timely, late = lateness.split_late_events(read_click_events(spark, tables_dir))
    live = metrics.product_counts(timely.drop("delay_ms", "route"))
    return store(lateness.reconcile_late_events(live, late), "reconcile_late_events", "corrected")


# ---- monitoring ----------------------------------------------------------------------------


def ingest_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events received per minute of arrival time and per second."""
    return monitoring.ingest_throughput(read_click_events(spark, tables_dir))


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact P50/P95/P99 arrival delay per hour of arrival time."""
    return monitoring.latency_percentiles(read_click_events(spark, tables_dir))


def flag_high_rate_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions with more than 30 events in a minute."""
    return monitoring.flag_high_rate_sessions(read_click_events(spark, tables_dir), 30)


def sustained_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of monitored samples above an alert threshold for the rule's hold time."""
    return monitoring.sustained_alerts(
        read_table(spark, tables_dir, "metric_samples"), read_table(spark, tables_dir, "alert_rules")
    )


def late_event_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late events per hour of arrival and delay band."""
    return lateness.late_event_backlog(read_click_events(spark, tables_dir))


def bot_traffic_by_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bot traffic per flagging token."""
    return enrich.bot_traffic_by_token(read_click_events(spark, tables_dir))


# ---- shoppers ------------------------------------------------------------------------------


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each checkout bought, from the cart adds before it."""
    return carts.order_lines(read_click_events(spark, tables_dir))


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products left in the carts of sessions that went idle without checking out."""
    return carts.abandoned_carts(read_click_events(spark, tables_dir), _ts(LIVE_AS_OF))


def carted_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the ten products most often carted in the same sessions."""
    return carts.carted_together(read_click_events(spark, tables_dir))


def search_click_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search term, how often a product view or cart add followed."""
    return searches.search_click_through(read_click_events(spark, tables_dir))


def _daily_visitors(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    events, ranges = read_click_events(spark, tables_dir), read_table(spark, tables_dir, "geo_ranges")
    return store(audience.daily_visitors(events, ranges), job, "visitors")


def daily_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, sessions, page views and purchases per day, country and device."""
    return audience.daily_audience(_daily_visitors(spark, tables_dir, "daily_audience"))


def audience_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per country over one, three and seven days up to each day."""
    return audience.audience_reach(_daily_visitors(spark, tables_dir, "audience_reach"))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's new users that came back on each later day."""
    return audience.user_retention(read_click_events(spark, tables_dir))


def user_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products in stock for each user, by what was carted together with theirs."""
    items = store(carts.baskets(read_click_events(spark, tables_dir)), "user_recommendations", "baskets")
    return carts.user_recommendations(items, read_table(spark, tables_dir, "product_catalog"))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers in fifths by how recently, how often and for how much they bought."""
    return customers.customer_segments(store(customers.customer_orders(read_click_events(spark, tables_dir)), "customer_segments", "customers"))


def linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts that share network addresses, directly or through others."""
    return accounts.linked_accounts(store(accounts.account_addresses(read_click_events(spark, tables_dir)), "linked_accounts", "addresses"))

"""Live session tracking: features while a visit is open, a final row when it times out.

Each micro-batch is reduced to parts of visits by built-in aggregates, and these are joined
with the visits that were open before.  Open visits are mergeable summaries (interval, counts
per category, latest search and cart events) in a table beside the session store, one folder
per batch.  A batch reads the folder of the batch before it and writes its own, so a batch
that is tried again, or a restart from the checkpoint, gives the same result.  Events may come out of
order, and one may join two open visits.  A visit is final once the watermark, the newest event time
less the allowed delay, passes its last event plus the gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions import payload_value
from clickloom.operators.ordered import KEY
from clickloom.operators.sessions import CART_ADD, PART, PURCHASE, SEARCH, joined_parts, with_visit_parts
from clickloom.sources import serving

GAP_MS = 1_800_000
KEYS = ["user_id", "session_id", "session_start_ts"]

OUTPUT_SCHEMA = (
    "user_id string, session_id string, session_start_ts timestamp, event_count int, is_purchased boolean, "
    "last_activity_timestamp bigint, affinity_category string, last_search string, cart_status string, "
    "is_final boolean"
)


def _summed(rows: DataFrame, by: tuple[str, ...], told: tuple = (), all_told: tuple = ()) -> DataFrame:
    """Rows of (category, n) and visit attributes as one row per ``by``, with its categories in a list."""
    attributes = [F.min("first").alias("first"), *[F.max(c).alias(c) for c in ("last", "purchased", "search", "cart", "changed")]]
    per_category = rows.groupBy(*by, "category").agg(F.sum("n").alias("n"), *attributes, *told)
    return per_category.groupBy(*by).agg(F.collect_list(F.struct("category", "n")).alias("categories"), *attributes, *all_told)


def update_visits(events: DataFrame, before: DataFrame | None, since_ms: int | None, gap_ms: int = GAP_MS) -> DataFrame:
    """Visits after a batch of events: those in ``before`` and new ones, joined where the events join them.

    Events without event time or older than ``since_ms`` are left out.  ``told`` lists the starts
    under which a visit was published; ``changed`` tells whether the batch added to it.
    """
    t = F.col("client_timestamp")
    timed = events.where(t.isNotNull() if since_ms is None else t >= since_ms).select(
        "user_id", "session_id", "event_id", "event_type", "client_timestamp",
        payload_value("category").alias("category"), payload_value("search_query").alias("query"),
    )
    at = ["client_timestamp", "event_id"]
    single = with_visit_parts(timed, ["user_id", "session_id"], gap_ms).select(
        *PART, "category", F.lit(1).cast("long").alias("n"), t.alias("first"), t.alias("last"),
        F.coalesce(F.col("event_type") == PURCHASE, F.lit(False)).alias("purchased"),
        F.when(F.col("event_type") == SEARCH, F.struct(*at, "query")).alias("search"),
        F.when(F.col("event_type").isin(CART_ADD, PURCHASE), F.struct(*at, "event_type")).alias("cart"),
        F.lit(True).alias("changed"),
    )
    parts = _summed(single, PART).drop(*PART[1:]).withColumn("told", F.lit(None).cast("long"))
    if before is not None:
        parts = parts.unionByName(before.withColumns({"told": F.col("first"), "changed": F.lit(False)}))
    starts = F.collect_set("told").alias("told"), F.array_distinct(F.flatten(F.collect_list("told"))).alias("told")
    return _summed(joined_parts(parts, gap_ms).select("*", F.inline("categories")), (KEY, "visit"), *[(s,) for s in starts]).drop("visit")


def feature_rows(visits: DataFrame, watermark_ms: int, gap_ms: int = GAP_MS) -> DataFrame:
    """Store rows of the visits that changed or are final, and empty ones for starts that moved."""
    n = F.aggregate("categories", F.lit(0).cast("long"), lambda total, c: total + c["n"])
    known = F.filter("categories", lambda c: c["category"].isNotNull())
    affinity = F.array_min(F.transform(known, lambda c: F.struct((-c["n"]).alias("rank"), c["category"].alias("category"))))
    cart = F.col("cart.event_type")
    final = F.col("last") + gap_ms < watermark_ms
    key = [F.col(f"{KEY}.user_id").alias("user_id"), F.col(f"{KEY}.session_id").alias("session_id")]
    rows = visits.where(F.col("changed") | final).select(
        *key, F.timestamp_millis("first").alias("session_start_ts"), n.cast("int").alias("event_count"), F.col("purchased").alias("is_purchased"),
        F.col("last").alias("last_activity_timestamp"), affinity["category"].alias("affinity_category"), F.col("search.query").alias("last_search"),
        F.when(cart == PURCHASE, "checked_out").when(cart == CART_ADD, "active").otherwise("empty").alias("cart_status"), final.alias("is_final"),
    )
    moved = visits.select(*key, "first", F.explode("told").alias("start")).where("start != first").select(
        "user_id", "session_id", F.timestamp_millis("start").alias("session_start_ts"), F.lit(0).alias("event_count"),
        F.lit(False).alias("is_purchased"), F.col("start").alias("last_activity_timestamp"), *[F.lit(None).cast("string").alias(c) for c in ("affinity_category", "last_search")],
        F.lit("empty").alias("cart_status"), F.lit(False).alias("is_final"),
    )
    return rows.unionByName(moved)


def track_batch(events: DataFrame, batch_id: int, store: str, delay_ms: int, gap_ms: int = GAP_MS) -> None:
    """Fold one micro-batch into the session store at ``store``."""
    spark = events.sparkSession
    folder = lambda name, n: f"{store.rstrip('/')}/{name}/batch_id={n}"
    since, before = None, None
    if batch_id > 0:
        since = spark.read.parquet(folder("watermark", batch_id - 1)).first()["watermark_ms"]
        before = spark.read.parquet(folder("visits", batch_id - 1)).drop("told", "changed")
        if since is not None:
            before = before.where(F.col("last") + gap_ms >= since)
    update_visits(events, before, since, gap_ms).write.mode("overwrite").parquet(folder("visits", batch_id))
    visits = spark.read.parquet(folder("visits", batch_id))
    newest = visits.agg(F.max("last")).first()[0]
    watermark = max((t for t in (since, newest and newest - delay_ms) if t is not None), default=None)
    serving.write_batch(feature_rows(visits, watermark or 0, gap_ms), batch_id, store)
    serving.fold(spark, store, KEYS, batch_id)
    _write_watermark(spark, watermark, folder("watermark", batch_id))


def _write_watermark(spark: SparkSession, watermark: int | None, path: str) -> None:
    spark.createDataFrame([(watermark,)], "watermark_ms long").write.mode("overwrite").parquet(path)


def final_features(rows: DataFrame) -> DataFrame:
    """The final row of each visit from the tracker's output."""
    return rows.where(F.col("is_final")).drop("is_final")

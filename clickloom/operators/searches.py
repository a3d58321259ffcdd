"""What shoppers did after a search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import payload_value
from clickloom.operators.enrich import human_only
from clickloom.operators.ordered import BUCKET, KEY, keyed

VIEW, CART_ADD, SEARCH = "page_view", "add_to_cart", "search"


def search_spans(events: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """(search, viewed, carted) for every human search: what followed before the session's next one.

    Rows are ordered per session and hour, and reduced to one row of flags for each search
    and one for what precedes the hour's first search.  Only the latter look for their search in
    earlier hours, so no task orders a whole session.  Copies of an event change nothing.
    """
    wanted = F.col("event_type").isin(SEARCH, CART_ADD) | ((F.col("event_type") == VIEW) & payload_value("sku").isNotNull())
    rows = human_only(events.where(wanted & F.col("session_id").isNotNull() & F.col("client_timestamp").isNotNull())).select(
        "user_id", "session_id", "event_id", "client_timestamp", "event_type", payload_value("search_query").alias("query")
    )
    rows = keyed(rows, ["user_id", "session_id"], F.floor(F.col("client_timestamp") / F.lit(bucket_ms)))
    so_far = Window.partitionBy(KEY, BUCKET).orderBy("client_timestamp", "event_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    search = F.when(F.col("event_type") == SEARCH, F.struct("client_timestamp", "event_id", "query"))
    spans = rows.withColumn("search", F.max(search).over(so_far)).groupBy(KEY, BUCKET, "search").agg(
        F.max(F.col("event_type") == VIEW).alias("viewed"), F.max(F.col("event_type") == CART_ADD).alias("carted")
    )
    leading = F.col("search").isNull()
    hours = spans.groupBy(KEY, BUCKET).agg(
        F.max("search").alias("last"), F.max(F.when(leading, F.col("viewed"))).alias("viewed"), F.max(F.when(leading, F.col("carted"))).alias("carted")
    )
    earlier = Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.withColumn("search", F.max("last").over(earlier)).where("viewed is not null and search is not null")
    flags = [KEY, "search", "viewed", "carted"]
    both = spans.where(~leading).select(*flags).union(carried.select(*flags))
    return both.groupBy(KEY, "search").agg(F.max("viewed").alias("viewed"), F.max("carted").alias("carted")).drop(KEY)


def search_click_through(events: DataFrame) -> DataFrame:
    """Per search term: searches, those followed by a product view or a cart add, and the view rate.

    Terms are compared in lower case with single spaces.  A blank search is not reported, but
    ends the one before it.
    """
    term = F.trim(F.regexp_replace(F.lower("search.query"), r"(?U)\s+", " "))
    told = search_spans(events).withColumn("search_term", term).where(F.col("search_term") != "")
    return told.groupBy("search_term").agg(
        F.count(F.lit(1)).alias("searches"), F.count_if("viewed").alias("searches_viewed"), F.count_if("carted").alias("searches_carted")
    ).withColumn("click_through_rate", F.col("searches_viewed") / F.col("searches"))

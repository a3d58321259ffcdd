"""The probability that a live session checks out soon, learned from earlier lookups."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.ordered import with_running
from clickloom.operators.sessions import PURCHASE, features_as_of_requests

WITHIN_MS = 1_800_000
SIGNALS = ["idle", "events", "bought", "carted", "searched"]
#: Propensities stay this far from 0 and 1.
MARGIN = 1e-6


def purchases_after(events: DataFrame, requests: DataFrame, within_ms: int = WITHIN_MS, bucket_ms: int = 3_600_000) -> DataFrame:
    """(request_id, requested_at, purchased): whether the session checks out within ``within_ms`` after the request.

    Checkouts and requests of a session are put in one order, and each request takes the next
    checkout from it, so no request is paired with all checkouts.
    """
    none = lambda t: F.lit(None).cast(t)
    bought = events.where((F.col("event_type") == PURCHASE) & F.col("session_id").isNotNull() & F.col("client_timestamp").isNotNull()).select(
        "session_id", (F.col("client_timestamp") * 1000).alias("t"), F.lit(0).alias("kind"), none("bigint").alias("request_id"), none("timestamp").alias("requested_at")
    )
    asked = requests.where(F.col("session_id").isNotNull()).select("session_id", F.unix_micros("requested_at").alias("t"), F.lit(1).alias("kind"), "request_id", "requested_at")
    following = with_running(
        bought.unionByName(asked), ["session_id"], ["t", "kind"], [("next", F.when(F.col("kind") == 0, F.col("t")), "min")],
        F.floor(F.col("t") / F.lit(bucket_ms * 1000)), backward=True,
    ).where("kind = 1")
    soon = F.coalesce(F.col("next") - F.col("t") <= F.lit(within_ms * 1000), F.lit(False))
    return following.select("request_id", "requested_at", soon.alias("purchased"))


def request_signals(events: DataFrame, requests: DataFrame) -> DataFrame:
    """The answered requests with what their session did up to then, and whether it then bought."""
    idle_us = F.unix_micros("requested_at") - F.col("last_activity_timestamp") * 1000
    flag = lambda c: c.cast("double")
    return features_as_of_requests(events, requests).join(purchases_after(events, requests), "request_id").select(
        "request_id", "session_id", "requested_at", "purchased",
        F.log1p(idle_us / 1e6).alias("idle"), F.log1p("event_count").alias("events"), flag(F.col("is_purchased")).alias("bought"),
        flag(F.col("cart_status") == "active").alias("carted"), flag(F.col("last_search").isNotNull()).alias("searched"),
    )


def train_propensity(events: DataFrame, requests: DataFrame, until: Column, path: str) -> None:
    """Learn from what was known at ``until`` and keep the model at ``path``.

    Only requests whose outcome was known by then count.  Two made-up requests, one of them followed by a
    purchase, weigh as much as one real one, so that the model exists without any purchases too.
    """
    end = F.unix_millis(until)
    known = events.where((F.col("client_timestamp") < end) & (F.col("server_timestamp") < end))
    settled = requests.where(F.unix_micros("requested_at") < (end - WITHIN_MS) * 1000)
    label = F.col("purchased").cast("double").alias("label")
    rows = request_signals(known, settled).select(*SIGNALS, label, F.lit(1.0).alias("weight"))
    assumed = events.sparkSession.createDataFrame([(7.0, 2.0, 0.0, 0.0, 0.0, y, 0.5) for y in (0.0, 1.0)], rows.schema)
    steps = [VectorAssembler(inputCols=SIGNALS, outputCol="signals"), LogisticRegression(featuresCol="signals", weightCol="weight", regParam=0.001)]
    Pipeline(stages=steps).fit(rows.union(assumed)).write().save(path)


def purchase_propensity(events: DataFrame, requests: DataFrame, path: str) -> DataFrame:
    """Score each answered request with the model kept at ``path``, beside what then happened."""
    scored = PipelineModel.load(path).transform(request_signals(events, requests))
    chance = F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), vector_to_array("probability")[1]))
    return scored.select("request_id", "session_id", "requested_at", chance.alias("propensity"), "purchased")

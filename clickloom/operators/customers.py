"""Customers graded by how recently, how often and for how much they bought."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import decimal_text, is_human
from clickloom.functions.totals import money
from clickloom.operators.dedup import deduplicate_checkouts
from clickloom.sources.tables import store

#: What customers are graded by; each fits a decimal(30,2).
MEASURES = {"recency_score": "last_order_at", "frequency_score": "orders", "value_score": "revenue"}


def customer_orders(events: DataFrame) -> DataFrame:
    """Latest order, number of orders and revenue of each user with a human, not double-submitted checkout."""
    placed = deduplicate_checkouts(events.withColumn("human", is_human("user_agent")), keep=("human",)).where("human and user_id != ''")
    return placed.groupBy("user_id").agg(
        F.timestamp_millis(F.max("client_timestamp")).alias("last_order_at"),
        F.count(F.lit(1)).alias("orders"),
        money(decimal_text("cart_value", 28)).alias("revenue"),
    )


def _number(column: str) -> Column:
    """A measure as a number; null comes before every amount."""
    value = F.unix_millis(column) if column == "last_order_at" else F.col(column)
    return F.coalesce(value.cast("decimal(30,2)"), F.lit(Decimal("-1e27")).cast("decimal(30,2)"))


def limits(values: DataFrame, grades: int) -> DataFrame:
    """(measure, above): the values that a value must exceed for each grade after the first.

    ``values`` holds (measure, value).  The limit of grade g + 1 is the value at place
    ceil(g * n / grades) of the n sorted ones.  Equal values are counted together first, then cut
    into ranges; only the ranges that hold a wanted place are ordered, each by itself.
    """
    counted = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("c"))
    # The ranges are written, as a second reading might cut them elsewhere.
    ranged = store(counted.repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id()), "customer-ranges")
    earlier = Window.partitionBy("measure").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("measure", "part").agg(F.sum("c").alias("held")).select(
        "measure", "part", "held", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"), F.sum("held").over(Window.partitionBy("measure")).alias("n")
    )
    places = [F.expr(f"({g} * n + {grades - 1}) div {grades}") for g in range(1, grades)]
    wanted = parts.where(F.exists(F.array(*places), lambda k: (k > F.col("before")) & (k <= F.col("before") + F.col("held"))))
    so_far = Window.partitionBy("measure", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = ranged.join(F.broadcast(wanted), ["measure", "part"]).withColumn("upto", F.col("before") + F.sum("c").over(so_far))
    return reached.groupBy("measure").agg(F.array(*[F.min(F.when(F.col("upto") >= k, F.col("value"))) for k in places]).alias("above"))


def customer_segments(customers: DataFrame, grades: int = 5) -> DataFrame:
    """Grade ``customer_orders`` rows from 1 to ``grades`` by each measure.

    A grade is 1 + floor(grades * share of users with a lower value), so equal values get equal grades.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), _number(c).alias("value")) for m, c in MEASURES.items()]))
    above = {r["measure"]: r["above"] for r in limits(customers.select(pairs.alias("p")).select("p.*"), grades).collect()}
    grade = lambda m, c: sum(((_number(c) > F.lit(x)).cast("int") for x in above.get(m, [])), F.lit(1)).alias(m)
    return customers.select("*", *[grade(m, c) for m, c in MEASURES.items()])

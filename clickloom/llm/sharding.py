"""Rendezvous hashing of records over weighted shards.

Each shard draws a score for each key from a hash of both; the highest score wins.  A new
shard only takes keys that it wins, so nothing moves between the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Records numbered by one task, about; shards are numbered in as many parts as this takes.
PART_ROWS = 1_000_000


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that wins the key; shares are in proportion to the weights.

    Equal scores go to the lowest shard, a weight of 0 takes nothing, and null keys are
    one key.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a positive weight")
    key = F.coalesce(F.xxhash64(key), F.lit(0).cast("long"))
    best = None
    for shard, weight in enumerate(weights):
        if weight <= 0:
            continue
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / float(1 << 53)
        score = F.struct((F.lit(float(weight)) / -F.log(draw)).alias("score"), F.lit(-shard).alias("order"))
        best = score if best is None else (best, score) if not isinstance(best, tuple) else (*best, score)
    winner = F.greatest(*best) if isinstance(best, tuple) else best
    return -winner["order"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float], part_rows: int = PART_ROWS) -> DataFrame:
    """Add shard, and slot: the record's place in its shard, counted from 0 without gaps.

    Slots follow a hash of the key, then the key.  Each shard is numbered in parts of about
    ``part_rows`` rows whose sizes are counted first, so no task holds a whole shard.  Rows
    that repeat a key share its shard and get slots of their own.  Input columns named shard
    or slot are replaced.
    """
    from clickloom.llm.frames import without

    source = without(records, ["shard", "slot"])
    parts = max(1, -(-source.count() // (part_rows * sum(w > 0 for w in weights))))
    placed = source.withColumns({"shard": shard_of(F.col(f"`{key}`"), weights), "_part": F.pmod(F.xxhash64(F.lit("part"), F.col(f"`{key}`")), F.lit(parts)).cast("int")})
    sizes = placed.groupBy("shard", "_part").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("shard", "_part", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(f"`{key}`"))
    return placed.withColumn("slot", place).join(starts, ["shard", "_part"]).withColumn("slot", F.col("slot") - 1 + F.col("_before")).drop("_part", "_before")

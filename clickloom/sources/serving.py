"""Serving tables kept current by streams: per-batch upserts with absolute values.

Each micro-batch's changed rows (cumulative totals, never increments) are written
to their own ``batch_id=N`` folder, overwriting it if the batch is retried, and
the batch id is then recorded in a commit log.  Readers take only committed
batches and, per key, the row of the highest batch id.  A retried or replayed
batch therefore changes nothing, and a half-written batch is never read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickloom.operators.joins import bounded_broadcast


def _data(path: str) -> str:
    return f"{path.rstrip('/')}/data"


def _commits(path: str) -> str:
    return f"{path.rstrip('/')}/commits"


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Upsert one micro-batch: overwrite its own folder, then record the commit."""
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(f"{_data(path)}/batch_id={batch_id}")
    spark.createDataFrame([(int(batch_id),)], "batch_id long").write.mode("append").parquet(
        f"{_commits(path)}/batch_id={batch_id}"
    )


#: Batches after which a running job folds its serving table.
FOLD_EVERY = 50


def upsert_stream(
    df: DataFrame, path: str, checkpoint: str, keys: list[str], output_mode: str = "update", trigger: dict | None = None,
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Run ``df`` (a streaming aggregate) into the serving table at ``path`` with one row per ``keys``.

    Every ``fold_every`` batches the table is folded into a snapshot while the stream runs, so a
    read takes the same time however long the job has been running.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, path)
        fold(batch.sparkSession, path, keys, batch_id, fold_every)

    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}/snapshots"


def _latest_snapshot(spark: SparkSession, path: str):
    """Batch id covered by the newest finished snapshot, or None."""
    try:
        done = spark.read.parquet(f"{_snapshots(path)}/_done")
    except AnalysisException:
        return None
    row = done.agg(F.max("upto").alias("upto")).first()
    return None if row is None else row["upto"]


def read_current(spark: SparkSession, path: str, keys: list[str], schema=None) -> DataFrame:
    """Current table contents: per key, the row of the highest committed batch.

    When a snapshot exists, only the snapshot and the batches after it are read.
    """
    committed = spark.read.parquet(_commits(path)).select("batch_id").distinct()
    upto = _latest_snapshot(spark, path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())]))
    rows = reader.option("basePath", _data(path)).parquet(_data(path))
    rows = rows.join(bounded_broadcast(committed), "batch_id", "left_semi")
    if upto is not None:
        base = spark.read.parquet(f"{_snapshots(path)}/upto={upto}")
        rows = rows.where(F.col("batch_id") > F.lit(upto)).unionByName(
            base.withColumn("batch_id", F.lit(upto).cast("long")), allowMissingColumns=True
        )
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("__row"))
    return latest.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in values])


def snapshot(spark: SparkSession, path: str, keys: list[str], schema=None) -> int | None:
    """Fold the committed batches into a snapshot so later reads skip them.

    The snapshot is written to its own folder, then marked finished; readers use
    only finished snapshots.  Returns the last batch id it covers.
    """
    upto = spark.read.parquet(_commits(path)).agg(F.max("batch_id").alias("m")).first()["m"]
    if upto is None:
        return None
    current = read_current(spark, path, keys, schema)
    current.write.mode("overwrite").parquet(f"{_snapshots(path)}/upto={upto}")
    spark.createDataFrame([(int(upto),)], "upto long").write.mode("append").parquet(f"{_snapshots(path)}/_done")
    return int(upto)


def fold(spark: SparkSession, path: str, keys: list[str], batch_id: int, every: int = FOLD_EVERY) -> None:
    """Take a snapshot after every ``every``-th batch."""
    if (batch_id + 1) % every == 0:
        snapshot(spark, path, keys)


def write_sessions_by_user(sessions: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Completed visits laid out as the sessions-by-user table: by user, newest visit first.

    Range partitioning on (user_id, session_start_ts) keeps each user's visits
    contiguous and ordered while splitting a user with very many visits over
    several files, instead of hashing a whole user into one task.
    """
    rows = sessions.count()
    parts = max(1, -(-rows // rows_per_file))
    (
        sessions.repartitionByRange(parts, F.col("user_id"), F.col("session_start_ts").desc())
        .sortWithinPartitions(F.col("user_id"), F.col("session_start_ts").desc())
        .write.mode("append")
        .parquet(path)
    )


def read_live_store(
    spark: SparkSession, path: str, keys: list[str], as_of, ttl_ms: int = 7_200_000, schema=None
) -> DataFrame:
    """Current rows of a session store whose last activity is under ``ttl_ms`` before ``as_of``.

    Entries without events are retired: their visit has another start by now.
    """
    current = read_current(spark, path, keys, schema=schema)
    return current.where("event_count > 0").where(F.unix_millis(as_of) - F.col("last_activity_timestamp") < F.lit(ttl_ms))

"""The raw-event archive: Parquet partitioned by the UTC date of event time.

Every raw event is archived, bots included; rows without an event time land in
the null date partition.  Replays read only the date partitions that overlap the
requested range, and compaction rewrites dates into few large files at a new path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.time import utc_date, utc_millis
from clickloom.schema import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA, EVENT_COLUMNS

# Target rows per compacted file (about 128-256 MB of event rows).
COMPACT_ROWS_PER_FILE = 1_000_000


def with_event_date(df: DataFrame) -> DataFrame:
    return df.select(*EVENT_COLUMNS, utc_date("client_timestamp").alias("event_date"))


def write_archive(df: DataFrame, path: str, mode: str = "append", max_records_per_file: int | None = None) -> None:
    """Append raw events to the archive at ``path``."""
    writer = with_event_date(df).write.mode(mode).partitionBy("event_date")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(path)


def archive_stream(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream raw events into the archive; the file sink commits each batch exactly once."""
    writer = (
        with_event_date(df)
        .writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive with its declared columns, event_date read back from the partition folders."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select(*ARCHIVE_COLUMNS)


def _date_of(ms: int) -> dt.date:
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc).date()


def in_range(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows with event time in [start, end); the date bounds prune partitions first."""
    start_ms, end_ms = utc_millis(start), utc_millis(end)
    first, last = _date_of(start_ms), _date_of(end_ms - 1)
    return df.where(
        F.col("event_date").between(F.lit(first), F.lit(last))
        & (F.col("client_timestamp") >= F.lit(start_ms))
        & (F.col("client_timestamp") < F.lit(end_ms))
    )


def replay_archive(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Archived rows with event time in [start, end), touching only the overlapping dates."""
    return in_range(read_archive(spark, path), start, end)


def replay_stream(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """The same replay as a file stream over the archive."""
    df = spark.readStream.schema(ARCHIVE_SCHEMA).parquet(path).select(*ARCHIVE_COLUMNS)
    return in_range(df, start, end)


def compact_archive(
    spark: SparkSession,
    source: str,
    target: str,
    dates: list[dt.date] | None = None,
    rows_per_file: int = COMPACT_ROWS_PER_FILE,
) -> None:
    """Rewrite archived dates into few large files at ``target``; ``source`` is left untouched.

    The source is read once, however many files it has.  Rows are gathered by date in the shuffle,
    which joins small dates and splits large ones as their sizes turn out, so no date has to fit in one task.
    """
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("compaction writes to a new path")
    df = read_archive(spark, source)
    if dates:
        df = df.where(F.col("event_date").isin(list(dates)))
    (
        df.hint("rebalance", "event_date")
        .sortWithinPartitions("event_date", "client_timestamp")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", str(rows_per_file))
        .partitionBy("event_date")
        .parquet(target)
    )

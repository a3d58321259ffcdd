"""Input tables, one Parquet dataset per table under a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickloom.schema import EVENT_SCHEMA
from clickloom.session import run_folder


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def store(df: DataFrame, job: str, name: str = "rows", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a job's output under a fresh run folder of the shared storage and read it back."""
    path = f"{run_folder(df.sparkSession, job)}/{name}"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_click_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "click_events")


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, schema=None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A table read as a file stream; new files added to the table's folder are picked up.

    A table stored as a single Parquet file is streamed from its folder with a
    file-name filter, since a file stream source watches a directory.
    """
    path = table_path(tables_dir, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def stream_click_events(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return stream_table(spark, tables_dir, "click_events", schema=EVENT_SCHEMA, **kw)

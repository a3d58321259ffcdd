"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from clickloom.llm.words import SLICE_BYTES, text_slices
from clickloom.session import run_folder


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """The frame without its columns of these names, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def with_text_columns(
    df: DataFrame, text: str, added: str, make: Callable[[], Callable[..., list[pa.Array]]], drop: tuple[str, ...] = (), most: int = SLICE_BYTES,
) -> DataFrame:
    """Append columns computed from a text column, many rows at a time.

    ``added`` is a DDL list of the new columns; input columns of those names, or named in
    ``drop``, are replaced.  ``make`` runs once in each task and returns the function that
    takes (rows, their UTF-8 bytes, row offsets) and returns one array per new column; it gets about
    ``most`` bytes of text at once.
    """
    fields = _parse_datatype_string(added)
    names = [f.name for f in fields]
    source = without(df, [n for n in names if n.lower() != text.lower()])
    gone = {n.lower() for n in (*names, *drop)}
    kept = [f for f in source.schema.fields if f.name.lower() not in gone]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            for rows, data, offsets in text_slices(batch, text, most):
                arrays = [rows.column(rows.schema.get_field_index(f.name)) for f in kept]
                yield pa.RecordBatch.from_arrays([*arrays, *step(rows, data, offsets)], [f.name for f in kept] + names)

    return source.mapInArrow(run, StructType(kept + list(fields)))


def rows_where(docs: DataFrame, text: str, add: Callable[[DataFrame, str], DataFrame], condition: Column | str) -> DataFrame:
    """The rows whose added columns meet a condition, with just the columns they came with."""
    names = docs.columns
    marked = add(docs.toDF(*[f"_in{i}" for i in range(len(names))]), f"_in{names.index(text)}")
    return marked.where(condition).select(*[F.col(f"_in{i}").alias(n) for i, n in enumerate(names)])


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder of the cluster and read it back.

    Later steps start from the files, so a lost executor costs no earlier work.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

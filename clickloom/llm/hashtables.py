"""Tables of fixed size that count hashes over a whole DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

PARTS = 64


def count_hashes(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int, finish: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """How often each value of the lowest ``bits`` of the hashes occurs, as ``finish`` puts it.

    Each task counts its rows in one table, up to 255 of a value, so that the table is short to
    send; the tables are added up in parts.  The result has the same size whatever the input, so
    it can be sent to every executor.
    """
    size = 1 << bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, pack = np.zeros(size, dtype=np.uint32), zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            for own in hashes(batch):
                places, n = np.unique(own & np.uint64(size - 1), return_counts=True)
                total[places] += n.astype(np.uint32)
        parts = np.split(np.minimum(total, 255).astype(np.uint8), PARTS)
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([pack(x.tobytes()) for x in parts], pa.binary())], ["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(size // PARTS, dtype=np.uint64)
        for x in table["counts"]:
            total += np.frombuffer(zstandard.decompress(x.as_buffer()), np.uint8)
        return pa.table({"part": table["part"][:1], "counts": pa.array([finish(total).tobytes()], pa.binary())})

    rows = df.mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(add, "part int, counts binary").collect()
    if not rows:
        return finish(np.zeros(size, dtype=np.uint64))
    return np.frombuffer(b"".join(r["counts"] for r in sorted(rows, key=lambda r: r["part"])), dtype=finish(np.zeros(1)).dtype)


def mark_hashes(df: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray], bits: int) -> np.ndarray:
    """A table with one bit for each value of the lowest ``bits`` of the hashes: does it occur?"""
    size = 1 << bits

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size // 8, dtype=np.uint8)
        for batch in batches:
            own = np.unique(hashes(batch) & np.uint64(size - 1))
            if len(own):
                place = own >> np.uint64(3)
                first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
                table[place[first]] |= np.add.reduceat(np.uint8(1) << (own & np.uint64(7)).astype(np.uint8), first)
        parts = np.split(table, PARTS)
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary())], ["part", "marks"])

    def join(table: pa.Table) -> pa.Table:
        total = np.zeros(size // 8 // PARTS, dtype=np.uint8)
        for x in table["marks"]:
            total |= np.frombuffer(x.as_buffer(), np.uint8)
        return pa.table({"part": table["part"][:1], "marks": pa.array([total.tobytes()], pa.binary())})

    rows = df.mapInArrow(mark, "part int, marks binary").groupBy("part").applyInArrow(join, "part int, marks binary").collect()
    return np.frombuffer(b"".join(r["marks"] for r in sorted(rows, key=lambda r: r["part"])) or bytes(size // 8), dtype=np.uint8)


def marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit in the table; a few others may have it too."""
    place = hashes & np.uint64(8 * len(table) - 1)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

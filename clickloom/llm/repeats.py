"""Remove long byte strings that occur more than once in a corpus.

Every window of 400 bytes lies in one segment: a run of windows that share their least
32-byte gram.  Equal windows have equal grams, so only segments of one gram can hold them.
Segments that are equal as a whole are repeats; different segments of one gram are sorted
together, or, where a passage stands in very many surroundings, their windows are counted
by hash, which spreads over all tasks.  For sorting a Burrows-Wheeler transform of all of them is built column by column:
each round puts one more symbol in front of every document and inserts the new suffixes into
the sorted collection, whose order and common prefixes lie in files that are read and
written from front to back.  A symbol is a block of 200 bytes, so two common symbols are a
common window.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from clickloom.llm.frames import saved, without
from clickloom.llm.hashtables import mark_hashes, marked
from clickloom.llm.words import RangeHash, mixed, text_slices

REPEAT_BYTES = 400
GRAM_BYTES = 32
#: Bytes in one symbol of the sorted collections; REPEAT_BYTES is a multiple of it.
SYMBOL_BYTES = 200
#: Size of the table that marks the segments to sort, as a power of two.
MARK_BITS = 27
#: Most different segments of one gram that are sorted together.
CROWD = 5_000


def segments(data: np.ndarray, offsets: np.ndarray, hashed: RangeHash) -> tuple[np.ndarray, ...]:
    """Row, start, number of windows, gram and content hash of every segment of the rows."""
    width, windows = REPEAT_BYTES - GRAM_BYTES + 1, len(data) - REPEAT_BYTES + 1
    if windows <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    gram = hashed.grams(GRAM_BYTES)
    # The first place of the least gram: hash above, position below.
    bits = np.uint64(max(20, int(len(data)).bit_length()))
    below = (np.uint64(1) << bits) - np.uint64(1)
    ranked = np.full(-(-len(gram) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    np.bitwise_or(gram & ~below, np.arange(len(gram), dtype=np.uint64), out=ranked[: len(gram)])
    blocks = ranked.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(after[:windows], before[width - 1 : width - 1 + windows])
    edge = np.ones(windows, dtype=bool)
    np.not_equal(least[1:], least[:-1], out=edge[1:])
    # Windows that reach into the next row belong to none.
    stops = np.concatenate([offsets[:-1], offsets[1:] - REPEAT_BYTES + 1])
    edge[stops[(stops >= 0) & (stops < windows)]] = True
    begin = np.flatnonzero(edge)
    size = np.diff(begin, append=windows)
    row = np.searchsorted(offsets, begin, side="right") - 1
    own = begin + REPEAT_BYTES <= offsets[row + 1]
    begin, size, row = begin[own], size[own], row[own]
    return row, begin - offsets[row], size, mixed(gram[(least[begin] & below).astype(np.int64)]).view(np.int64), hashed(begin, begin + size + REPEAT_BYTES - 1).view(np.int64)


def text_ids(offsets: np.ndarray, hashed: RangeHash) -> np.ndarray:
    """A 64-bit name for each text, equal for equal texts."""
    return mixed(hashed(offsets[:-1], offsets[1:]) + np.diff(offsets).astype(np.uint64)).view(np.int64)


class SortedCollection:
    """Suffixes of many documents in order, kept in files between rounds."""

    def __init__(self, folder: str):
        self.folder, self.round = folder, 0
        self.files: dict[str, np.ndarray] = {}
        self.write(place=np.zeros(0, np.int64), key=np.zeros(0, np.int64), common=np.zeros(0, np.uint8))

    def write(self, **columns: np.ndarray) -> None:
        self.round += 1
        old = [f.filename for f in self.files.values() if isinstance(f, np.memmap)]
        for name, values in columns.items():
            path = os.path.join(self.folder, f"{name}-{self.round}")
            values.tofile(path)
            self.files[name] = np.memmap(path, dtype=values.dtype, mode="r") if len(values) else values
        for path in old:
            os.unlink(path)

    def insert(self, places: np.ndarray, symbols: np.ndarray, tails: np.ndarray, most: int) -> np.ndarray:
        """Add suffixes given by their first symbol and the rank of the rest (-1: nothing).

        Returns the new ranks of ``places``.  ``common`` tells how many symbols each suffix
        shares with the one before it, up to ``most``.
        """
        place, key, common = self.files["place"], self.files["key"], self.files["common"]
        own = (symbols << 32) | (tails + 1)
        order = np.argsort(own, kind="stable")
        to = np.searchsorted(key, own[order], side="right") + np.arange(len(own))
        merged = np.ones(len(key) + len(own), dtype=bool)
        merged[to] = False
        keys, where = np.empty(len(merged), np.int64), np.empty(len(merged), np.int64)
        keys[merged], keys[to], where[merged], where[to] = key, own[order], place, places[order]
        # Suffixes share what their tails share, and one symbol more if they begin alike.
        alike = np.flatnonzero(np.diff(keys >> 32, prepend=-1) == 0)
        tail, other = (keys[alike] & 0xFFFFFFFF) - 1, (keys[alike - 1] & 0xFFFFFFFF) - 1
        shared = np.zeros(len(keys), dtype=np.uint8)
        shared[alike] = 1
        both = (tail >= 0) & (other >= 0)
        for depth in range(1, most):
            group = np.cumsum(np.asarray(common) < depth)
            both[both] = group[tail[both]] == group[other[both]]
            shared[alike[both]] += 1
        # Ranks of tails move up by the suffixes inserted before them.
        moved = np.concatenate([[0], np.flatnonzero(merged) + 1])
        self.write(place=where, key=(keys >> 32 << 32) | moved[keys & 0xFFFFFFFF], common=shared)
        ranks = np.empty(len(own), dtype=np.int64)
        ranks[order] = to
        return ranks


def repeated_windows(texts: list[bytes]) -> list[np.ndarray]:
    """For each text a mark on every window that also starts elsewhere in the collection."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(lengths)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    hashed = RangeHash(data)
    left = np.repeat(ends, lengths) - np.arange(len(data))
    at = np.flatnonzero(left >= SYMBOL_BYTES)
    symbol = np.zeros(len(data), dtype=np.int64)
    symbol[at] = np.unique(hashed(at, at + SYMBOL_BYTES), return_inverse=True)[1]
    marks = np.zeros(len(data), dtype=bool)
    most = REPEAT_BYTES // SYMBOL_BYTES
    rank = np.full(len(data) + SYMBOL_BYTES, -1, dtype=np.int64)
    with tempfile.TemporaryDirectory() as folder:
        collection = SortedCollection(folder)
        for depth in range(1, int(left.max(initial=0)) // SYMBOL_BYTES + 1):
            places = at[left[at] // SYMBOL_BYTES == depth]
            tails = rank[places + SYMBOL_BYTES] if depth > 1 else np.full(len(places), -1)
            rank[places] = collection.insert(places, symbol[places], tails, most)
        same = collection.files["common"] >= most
        place = np.asarray(collection.files["place"])
        marks[place[same]] = True
        marks[place[np.flatnonzero(same) - 1]] = True
    return np.split(marks, ends[:-1])


def _read_segments(text: str):
    """Task function: one row for each segment of each text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch, text):
                hashed = RangeHash(data)
                row, *columns = segments(data, offsets, hashed)
                yield pa.RecordBatch.from_arrays([pa.array(text_ids(offsets, hashed)[row]), *map(pa.array, columns)], ["text_id", "start", "windows", "gram", "content"])

    return read


def _mark(gram: np.ndarray, content: np.ndarray, text_id: np.ndarray) -> np.ndarray:
    return mixed(mixed(gram.view(np.uint64), 1) + mixed(content.view(np.uint64), 2) + text_id.view(np.uint64))


def _marked_segments(batch: pa.RecordBatch, text: str, table, crowded: bool) -> Iterator[tuple]:
    """Bytes, their hashes, and start, windows, gram and content of the segments that the table marks.

    ``crowded`` chooses between segments of the grams listed with the table and all others.
    """
    marks, crowds = table.value
    for _, data, offsets in text_slices(batch, text):
        hashed = RangeHash(data)
        row, start, size, gram, content = segments(data, offsets, hashed)
        names = _mark(gram, content, text_ids(offsets, hashed)[row])
        some = np.flatnonzero(marked(marks, names) & (np.isin(gram, crowds) == crowded))
        # Copies of one text mark the same segments; one of each is enough.
        some = some[np.unique(names[some], return_index=True)[1]]
        yield data, hashed, offsets[row[some]] + start[some], size[some], gram[some], content[some]


def _read_marked(text: str, table):
    """Task function: the bytes of the segments to sort."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, _, begin, size, gram, content in _marked_segments(batch, text, table, False):
                whole = data.tobytes()
                own = [whole[a:b] for a, b in zip(begin.tolist(), (begin + size + REPEAT_BYTES - 1).tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(content), pa.array(own, pa.binary())], ["gram", "content", "bytes"])

    return read


def _read_windows(text: str, table):
    """Task function: the hash of every window of the segments that are too many to sort."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashed, begin, size, gram, content in _marked_segments(batch, text, table, True):
                first = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                at = np.repeat(begin, size) + first
                columns = [np.repeat(gram, size), np.repeat(content, size), first, hashed(at, at + REPEAT_BYTES).view(np.int64)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["gram", "content", "first", "window"])

    return read


def _counted_windows(windows: DataFrame) -> DataFrame:
    """Repeated windows by their hashes: ranges of window numbers, as from sorting."""
    # Tasks add up their own counts first, so a window that is everywhere is a few rows.
    repeated = windows.groupBy("window").agg(F.count("*").alias("times")).where("times > 1").select("window")
    own = windows.join(repeated, "window").groupBy("gram", "content").agg(F.sort_array(F.collect_set("first")).alias("firsts"))
    # Numbers that follow each other differ from their places by the same amount.
    each = own.select("gram", "content", F.posexplode("firsts").alias("place", "first"))
    runs = each.groupBy("gram", "content", F.col("first") - F.col("place")).agg(F.min("first").alias("first"), (F.max("first") + 1).alias("end"))
    return runs.select("gram", "content", "first", "end")


def _sorted_together(table: pa.Table) -> pa.Table:
    """Repeated windows of the different segments of many grams: ranges of window numbers."""
    gram, content, first, end = [], [], [], []
    for g, c, marks in zip(table["gram"].to_pylist(), table["content"].to_pylist(), repeated_windows([x.as_py() for x in table["bytes"]])):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.view(np.int8), [0]]))).tolist()
        for a, b in zip(edges[::2], edges[1::2]):
            gram.append(g), content.append(c), first.append(a), end.append(b)
    return pa.table({"gram": pa.array(gram, pa.int64()), "content": pa.array(content, pa.int64()), "first": pa.array(first, pa.int64()), "end": pa.array(end, pa.int64())})


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Drop every byte that a string of 400 bytes covers which also starts anywhere else.

    Adds n_bytes, kept (the remaining bytes in one piece, which need not be valid UTF-8 where a
    character was cut), n_removed and n_spans (maximal removed runs).  Strings are judged on
    the texts as they came, so overlapping repeats and all copies go.  No string crosses
    documents.  A null text is empty; texts under 400 bytes stay whole.  The text column and
    columns of the new names are dropped.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = docs.select(F.col(f"`{text}`").alias("text"))
    found = saved(own.mapInArrow(_read_segments("text"), "text_id long, start long, windows long, gram long, content long"), "repeats")

    # The same segment may be counted for many copies of a text; tasks add up their own first.
    kinds = saved(found.groupBy("gram", "content").agg(F.count("*").alias("times"), F.min("text_id").alias("text_id")), "repeats")
    mixed_grams = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
    partly = kinds.join(mixed_grams.select("gram"), "gram")
    crowds = np.array([r["gram"] for r in mixed_grams.where(F.col("kinds") > CROWD).select("gram").collect()], dtype=np.int64)

    def marks(batch: pa.RecordBatch) -> np.ndarray:
        return _mark(*(batch[c].to_numpy(zero_copy_only=False) for c in ("gram", "content", "text_id")))

    table = spark.sparkContext.broadcast((mark_hashes(partly.select("gram", "content", "text_id"), marks, MARK_BITS), crowds))
    pieces = own.mapInArrow(_read_marked("text", table), "gram long, content long, bytes binary")
    ranges = saved(pieces.groupBy(F.pmod(F.xxhash64("gram"), F.lit(8 * parts)).alias("part")).applyInArrow(_sorted_together, "gram long, content long, first long, end long"), "repeats")
    if len(crowds):
        windows = own.mapInArrow(_read_windows("text", table), "gram long, content long, first long, window long")
        ranges = ranges.union(saved(_counted_windows(windows), "repeats"))

    whole = kinds.where("times > 1").select("gram", "content", F.lit(0).cast("long").alias("first"), F.lit(None).cast("long").alias("end"))
    hits = found.join(whole.union(ranges), ["gram", "content"]).select("text_id", (F.col("start") + F.col("first")).alias("a"), (F.col("start") + F.coalesce("end", "windows") + REPEAT_BYTES - 1).alias("b"))
    # A text has as many hits as it has segments, however often it was copied.
    spans = hits.distinct().groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct("a", "b"))).alias("hits"))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, text):
                ids = pa.array(text_ids(offsets, RangeHash(data)))
                yield pa.RecordBatch.from_arrays([*rows.columns, ids], [*rows.schema.names, "_text_id"])

    kept = without(docs, [c for c in ("n_bytes", "kept", "n_removed", "n_spans", "_text_id") if c != text])
    named = kept.mapInArrow(name, StructType([*kept.schema.fields, StructField("_text_id", LongType())]))
    joined = named.join(spans.withColumnsRenamed({"text_id": "_text_id", "hits": "_hits"}), "_text_id", "left").drop("_text_id")
    others = [f for f in kept.schema.fields if f.name != text]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, rest, gone, runs = [], [], [], []
            for t, hits in zip(batch[text].cast(pa.large_binary()).to_pylist(), batch["_hits"].to_pylist()):
                t, at, out, n = t or b"", 0, [], 0
                for h in hits or []:
                    if h["a"] > at or not n:
                        out.append(t[at : h["a"]])
                        n += 1
                    at = max(at, h["b"])
                out.append(t[at:])
                left = b"".join(out)
                sizes.append(len(t)), rest.append(left), gone.append(len(t) - len(left)), runs.append(n)
            yield pa.RecordBatch.from_arrays(
                [*(batch[f.name] for f in others), pa.array(sizes, pa.int64()), pa.array(rest, pa.binary()), pa.array(gone, pa.int64()), pa.array(runs, pa.int64())],
                [*(f.name for f in others), "n_bytes", "kept", "n_removed", "n_spans"],
            )

    added = [StructField("n_bytes", LongType()), StructField("kept", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())]
    return joined.mapInArrow(cut, StructType([*others, *added]))

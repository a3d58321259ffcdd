"""Find passages of benchmark items in documents by Wu-Manber multi-pattern search.

Items are cut into windows of consecutive words.  Each window is a test string; a document
word inside any occurrence of one is a hit.  A table over hashed byte blocks tells how far
the scan may skip; where it may not skip, the hash of the last block selects the test
strings to compare byte by byte.  The scan advances many stretches of text together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.frames import rows_where, with_text_columns
from clickloom.llm.words import ALPHANUMERIC, LOWER, mixed, word_spans

WINDOW_WORDS = 10
#: Item text sent to the executors at once; more items are searched for in further passes.
BLOCK_BYTES = 16 << 20
_LANE = 512
_LENGTHS = (3, 8, 16, 32)


def spaced(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as lower-case words with one blank before, between and after them.

    Returns the bytes, the start of every word in them and the row offsets among the words.
    A zero byte precedes each row, so that no run of words crosses rows.
    """
    starts, ends, words = word_spans(data, rows, ALPHANUMERIC)
    lengths = ends - starts
    row = np.repeat(np.arange(len(rows) - 1), np.diff(words))
    begins = np.cumsum(lengths) - lengths + np.arange(len(starts)) + 2 * (row + 1)
    out = np.full(int(lengths.sum()) + len(starts) + 2 * (len(rows) - 1), 32, dtype=np.uint8)
    letters = np.repeat(begins - starts, lengths)
    kept = np.flatnonzero(ALPHANUMERIC[data])
    out[kept + letters] = LOWER[data[kept]]
    before = np.concatenate([[0], np.cumsum(lengths)])[words[:-1]] + words[:-1] + 2 * np.arange(len(rows) - 1)
    out[before] = 0
    return out, begins, words


def _eights(data: np.ndarray) -> np.ndarray:
    """Every run of eight bytes as one number; ``data`` ends in eight spare bytes."""
    return np.ndarray(len(data) - 7, dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))


def _low(n: np.ndarray | int) -> np.ndarray:
    """Masks of the lowest ``n`` bytes, for n from 0 to 8."""
    masks = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)
    return masks[n]


class TestStrings:
    """Search tables over test strings of similar length."""

    __test__ = False

    def __init__(self, strings: list[bytes], numbers: np.ndarray):
        self.lengths = np.array([len(s) for s in strings])
        self.least = int(self.lengths.min())
        self.block = min(8, max(2, self.least // 4))
        self.bits = min(22, max(12, int(np.log2(self.lengths.sum())) + 4))
        self.bytes = np.frombuffer(b"".join(strings) + bytes(8), dtype=np.uint8)
        self.begins = np.cumsum(self.lengths) - self.lengths
        eights = _eights(self.bytes)
        self.skip = np.full(1 << self.bits, self.least - self.block + 1, dtype=np.uint8 if self.least < 255 else np.int64)
        for back in range(self.least - self.block, -1, -1):
            at = self._hash(eights[self.begins + self.least - self.block - back])
            self.skip[at] = np.minimum(self.skip[at], back)
        last = self._hash(eights[self.begins + self.least - self.block])
        order = np.argsort(last, kind="stable")
        self.order, self.numbers = order, numbers
        self.bucket = np.searchsorted(last[order], np.arange((1 << self.bits) + 1))

    def _hash(self, eights: np.ndarray) -> np.ndarray:
        return (mixed(eights & _low(self.block)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``text`` and numbers of the strings that occur there."""
        eights = _eights(np.concatenate([text, np.zeros(self.least + 8, dtype=np.uint8)]))
        at = np.arange(0, len(text), _LANE)
        stop = np.minimum(at + _LANE, len(text) - self.least + 1)
        found, buckets = [], []
        live = at < stop
        while live.any():
            at, stop = at[live], stop[live]
            last = self._hash(eights[at + self.least - self.block])
            skip = self.skip[last]
            here = skip == 0
            found.append(at[here])
            buckets.append(last[here])
            at = at + np.maximum(skip, 1)
            live = at < stop
        place, bucket = np.concatenate([*found, [0]]).astype(np.int64)[:-1], np.concatenate([*buckets, [0]]).astype(np.int64)[:-1]
        sizes = self.bucket[bucket + 1] - self.bucket[bucket]
        place = np.repeat(place, sizes)
        within = np.arange(len(place)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        string = self.order[np.repeat(self.bucket[bucket], sizes) + within]
        fits = place + self.lengths[string] <= len(text)
        place, string = place[fits], string[fits]
        own = _eights(self.bytes)
        for done in range(0, int(self.lengths.max()), 8):
            left = np.clip(self.lengths[string] - done, 0, 8)
            more = np.minimum(done, self.lengths[string])
            same = ((eights[place + more] ^ own[self.begins[string] + more]) & _low(left)) == 0
            place, string = place[same], string[same]
            if not len(place):
                break
        return place, self.numbers[string]


class ItemWindows:
    """All word windows of a block of items, ready to be searched for."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        owners: dict[bytes, set[str]] = {}
        self.words: list[int] = []
        for name, text in items:
            data = np.frombuffer((text or "").encode(), dtype=np.uint8)
            joined, begins, _ = spaced(data, np.array([0, len(data)]))
            edges = [*begins.tolist(), len(joined)]
            for k in range(max(1, len(begins) - width + 1) if len(begins) else 0):
                window = joined[edges[k] - 1 : edges[min(k + width, len(begins))]].tobytes()
                if window not in owners:
                    owners[window] = set()
                    self.words.append(min(width, len(begins)))
                if name is not None:
                    owners[window].add(name)
        strings = list(owners)
        self.words = np.array(self.words, dtype=np.int64)
        self.names = [sorted(x) for x in owners.values()]
        lengths = np.array([len(s) for s in strings])
        self.tables = []
        for k, least in enumerate(_LENGTHS):
            own = [i for i, n in enumerate(lengths) if least <= n and (k + 1 == len(_LENGTHS) or n < _LENGTHS[k + 1])]
            if own:
                self.tables.append(TestStrings([strings[i] for i in own], np.array(own)))

    def search(self, rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        text, begins, words = spaced(data, offsets)
        found = [t.find(text) for t in self.tables]
        place = np.concatenate([p for p, _ in found] or [np.zeros(0, np.int64)])
        window = np.concatenate([w for _, w in found] or [np.zeros(0, np.int64)])
        first = np.searchsorted(begins, place + 1)
        row = np.searchsorted(words, first, side="right") - 1
        change = np.zeros(len(begins) + 1, dtype=np.int64)
        np.add.at(change, first, 1)
        np.add.at(change, first + self.words[window], -1)
        n = len(offsets) - 1
        hits: list[list] = [[] for _ in range(n)]
        names: list[set] = [set() for _ in range(n)]
        at = {c: rows.schema.get_field_index(c) for c in ("hit_ranges", "hit_items")}
        earlier = rows.column(at["hit_ranges"]).to_pylist() if at["hit_ranges"] >= 0 else None
        for r, w in set(zip(row.tolist(), window.tolist())):
            names[r].update(self.names[w])
        touched = set(row.tolist())
        if earlier is not None:
            before = rows.column(at["hit_items"]).to_pylist()
            for r in range(n):
                names[r].update(before[r])
                for x in earlier[r]:
                    change[words[r] + x["start"]] += 1
                    change[words[r] + x["end"]] -= 1
                    touched.add(r)
        inside = np.cumsum(change)[:-1] > 0
        for r in touched:
            edges = np.flatnonzero(np.diff(np.concatenate([[False], inside[words[r] : words[r + 1]], [False]]).astype(np.int8)))
            hits[r] = [{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()]
        return [
            pa.array(np.diff(words).astype(np.int64)),
            pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array([sorted(x) for x in names], pa.list_(pa.string())),
        ]


def find_overlaps(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    width: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Mark the words of each document that lie in a passage of an item.

    Words are runs of digits, letters and characters beyond ASCII, compared without regard
    to the case of A-Z.  A passage is ``width`` consecutive words of an item, or all words
    of a shorter item.  Adds n_words, hit_ranges (word ranges, end exclusive, in order, not
    touching) and hit_items (ids as text, sorted), replacing columns of those names.

    A null or wordless text has no words and no hits; a null or wordless item matches
    nothing; repeated items count once; an item without an id marks words but is not listed.
    Items beyond ``block_bytes`` are searched for in several passes over the documents.
    """
    spark = docs.sparkSession
    items = items.select(F.col(f"`{item_id}`").cast("string").alias("id"), F.col(f"`{item_text}`").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // block_bytes) or 1
    out = docs
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k) if passes > 1 else items
        index = spark.sparkContext.broadcast(ItemWindows([tuple(r) for r in block.collect()], width))
        added = "n_words long, hit_ranges array<struct<start: long, end: long>>, hit_items array<string>"
        if k == 0:
            out = with_text_columns(out, text, added, lambda index=index: index.value.search)
        else:
            again = out.withColumnsRenamed({"hit_ranges": "_ranges", "hit_items": "_items"})
            out = with_text_columns(again, text, added, lambda index=index: _again(index.value), drop=("_ranges", "_items"))
    return out


def _again(index: ItemWindows):
    """Search that adds to the hits of earlier passes."""

    def search(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        names = [{"_ranges": "hit_ranges", "_items": "hit_items"}.get(n, n) for n in rows.schema.names]
        return index.search(rows.rename_columns(names), data, offsets)

    return search


def hit_words(ranges: str = "hit_ranges") -> Column:
    """How many words lie in the hit ranges."""
    return F.aggregate(ranges, F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """Documents without any benchmark passage, with the columns they came with."""
    return rows_where(docs, text, lambda d, t: find_overlaps(d, items, text=t, **options), "size(hit_ranges) = 0")

"""Words of many texts at once: numpy views over Arrow string columns.

The corpus operators work on the UTF-8 bytes of a slice of documents.  Helpers here find
word boundaries and give every word a 64-bit hash without a Python step per word, so one
core reads tens of megabytes of text a second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

#: ASCII capitals to small letters; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Word bytes when words end only at blanks: everything but space and the control blanks.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[32, 9, 10, 11, 12, 13]] = False

#: Word bytes when words are digits, letters and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def text_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each.

    Yields the rows, their text as one byte array, and the row offsets in it.  A null text
    has no bytes.  A text longer than ``most`` is a slice of its own, whole.
    """
    at = batch.schema.get_field_index(column)
    texts = batch.column(at).cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(ends, ends[row] + most, side="right")) - 1)
        yield batch.slice(row, to - row), data[ends[row] : ends[to]], ends[row : to + 1] - ends[row]
        row = to


def word_spans(data: np.ndarray, rows: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the offsets of the rows among the words."""
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[rows] = True
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros_like(inside)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, rows)


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; another seed gives another, independent order."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHash:
    """64-bit hashes of any byte ranges of one array, each in constant time."""

    _up = _down = np.ones(1, dtype=np.uint64)

    def __init__(self, data: np.ndarray):
        if len(RangeHash._up) <= len(data):
            n = max(len(data) + 1, SLICE_BYTES + 1)
            RangeHash._up, RangeHash._down = powers(_BASE, n), powers(_INVERSE, n)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data] * RangeHash._up[: len(data)], out=self.sums[1:])

    def grams(self, width: int) -> np.ndarray:
        """Unmixed hashes of all runs of ``width`` bytes: even in their upper bits only."""
        n = max(0, len(self.sums) - width)
        return (self.sums[width:] - self.sums[:n]) * RangeHash._down[:n]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * RangeHash._down[starts])


def shingle_hashes(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``width`` words, and the row offsets among them.

    A row with fewer words, but not none, has one run: all of its words.
    """
    counts = np.diff(rows)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_rows = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(rows[:-1] - out_rows[:-1], runs) + np.arange(out_rows[-1])
    last = np.repeat(rows[1:], runs)
    total = np.zeros(len(first), dtype=np.uint64)
    for k in range(width):
        at = first + k
        there = at < last
        word = np.where(there, words[np.minimum(at, len(words) - 1)], np.uint64(0)) if len(words) else total
        total = mixed(total * np.uint64(_BASE) + word, k)
    return total, out_rows

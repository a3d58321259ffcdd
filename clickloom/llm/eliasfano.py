"""Elias-Fano sequences: growing numbers in little more than two bits each plus their low bits.

The upper bits of the values are written in unary, the lower ones packed side by side.
Everything is one byte string that can be memory-mapped and searched for many values at once.
"""

from __future__ import annotations

import numpy as np

_WORD = np.uint64(64)
#: Values packed or read at a time; a multiple of 64, so that each run begins with a word of its own.
_RUN = 1 << 16


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    """Numbers of ``width`` bits side by side in 64-bit words, with a spare word."""
    out = np.zeros(len(values) * width // 64 + 2, dtype=np.uint64)
    for first in range(0, len(values) if width else 0, _RUN):
        own = values[first : first + _RUN]
        at = np.arange(first, first + len(own), dtype=np.uint64) * np.uint64(width)
        word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[starts]] = np.bitwise_or.reduceat(own << bit, starts)
        over = np.flatnonzero(bit + np.uint64(width) > _WORD)
        out[word[over] + 1] |= own[over] >> (_WORD - bit[over])
    return out


class EliasFano:
    """A non-decreasing sequence of numbers below 2^63, read from its bytes."""

    def __init__(self, data: np.ndarray):
        self.n, self.width, n_low, n_high = (int(x) for x in data[:4])
        self.low = data[4 : 4 + n_low]
        self.high = data[4 + n_low : 4 + n_low + n_high]
        self.ones = data[4 + n_low + n_high : 4 + n_low + 2 * n_high]
        self.zeros = np.arange(n_high, dtype=np.uint64) * _WORD - self.ones
        self.last = int(self.get(np.array([self.n - 1]))[0]) >> self.width if self.n else 0

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """The sequence as 64-bit words: header, low bits, high bits, ones before each word."""
        values = values.astype(np.uint64)
        n, top = len(values), int(values[-1]) + 1 if len(values) else 1
        width = max(0, (top // max(1, n)).bit_length() - 1)
        low = _packed(values & np.uint64((1 << width) - 1), width)
        upper = (values >> np.uint64(width)).astype(np.int64)
        size = n + (int(upper[-1]) if n else 0) + 2
        bits = np.zeros(-(-size // 64) * 64, dtype=bool)
        bits[upper + np.arange(n)] = True
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        ones = np.cumsum(np.bitwise_count(high), dtype=np.uint64) - np.bitwise_count(high)
        return np.concatenate([np.array([n, width, len(low), len(high)], dtype=np.uint64), low, high, ones])

    def _lows(self, at: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(at), dtype=np.uint64)
        bit = at.astype(np.uint64) * np.uint64(self.width)
        word, bit = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
        found = self.low[word] >> bit
        found |= (self.low[word + 1] << (np.uint64(63) - bit)) << np.uint64(1)
        return found & np.uint64((1 << self.width) - 1)

    def _select(self, rank: np.ndarray, ones: bool) -> np.ndarray:
        """Position of the bit of this kind that has ``rank`` such bits before it."""
        before = self.ones if ones else self.zeros
        word = np.searchsorted(before, rank.astype(np.uint64), side="right") - 1
        bits = self.high[word] if ones else ~self.high[word]
        left = rank.astype(np.uint64) - before[word]
        at = word.astype(np.int64) * 64
        for step in (32, 16, 8, 4, 2, 1):
            here = np.bitwise_count(bits & np.uint64((1 << step) - 1)).astype(np.uint64)
            on = left >= here
            left = left - here * on
            bits = np.where(on, bits >> np.uint64(step), bits)
            at += step * on
        return at

    def get(self, at: np.ndarray) -> np.ndarray:
        """The values at these places."""
        upper = self._select(at, True) - at
        return (upper.astype(np.uint64) << np.uint64(self.width)) | self._lows(at)

    def values(self) -> np.ndarray:
        """The whole sequence, for tasks that look up about as many values as it has."""
        out = np.flatnonzero(np.unpackbits(self.high.view(np.uint8), bitorder="little")).astype(np.uint64)
        for first in range(0, self.n, _RUN):
            at = np.arange(first, min(first + _RUN, self.n))
            own = out[first : first + _RUN]
            own[:] = (own - at.astype(np.uint64)) << np.uint64(self.width) | self._lows(at)
        return out

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Place of the first value that is at least as large; n if there is none."""
        if not self.n or not len(values):
            return np.zeros(len(values), dtype=np.int64)
        values = values.astype(np.uint64)
        zeros = 64 * len(self.high) - self.n
        upper = np.minimum((values >> np.uint64(self.width)).astype(np.int64), zeros)
        past = upper >= self.last
        lo = np.where(upper > 0, self._select(np.maximum(upper - 1, 0), False) - upper + 1, 0)
        hi = np.where(past, self.n, self._select(np.minimum(upper, zeros - 1), False) - upper)
        lo, hi = np.minimum(lo, self.n), np.minimum(hi, self.n)
        low = values & np.uint64((1 << self.width) - 1)
        open_ = np.flatnonzero(lo < hi)
        while len(open_):
            middle = (lo[open_] + hi[open_]) >> 1
            less = self._lows(middle) < low[open_]
            lo[open_[less]] = middle[less] + 1
            hi[open_[~less]] = middle[~less]
            open_ = open_[lo[open_] < hi[open_]]
        beyond = (values >> np.uint64(self.width)).astype(np.int64) > self.last
        return np.where(beyond, self.n, lo)

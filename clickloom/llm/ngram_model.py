"""An n-gram language model as a trie of Elias-Fano levels, trained and read in parallel.

The words of the training texts are numbered in the order of their hashes and come with running
totals of their counts; executors map this table into memory.  Longer n-grams are cut into parts by the
word before the last one, so that each part holds all that is known after its words; a very
frequent word is shared among several parts by the word before it.  A part has
a level of contexts for each length, and for each context the words seen after it, as numbers that
grow along the level; both are looked up by binary search relative to what comes before.
Probabilities are discounted and interpolated with shorter contexts, and kept in two bytes.

Texts are scored where the parts are: every token is sent with its context to the part that
covers it, so no task reads more than one part at a time.  Tokens travel in blocks of many texts,
and each part sends back one number for each text of a block that asked it.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import zstandard
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.eliasfano import EliasFano
from clickloom.llm.frames import saved, without
from clickloom.llm.words import LOWER, NOT_BLANK, RangeHash, text_slices, word_spans
from clickloom.session import run_folder

ORDER = 3
#: This much of each count is left to words not seen after the context.
DISCOUNT = 0.75
#: Tokens that a task holds before it passes them on in training and in scoring, and training tokens in a part.
HELD_TOKENS, BLOCK_TOKENS, PART_TOKENS = 2_000_000, 1_000_000, 2_000_000
#: N-grams that a task unpacks before it adds them up or looks them up.
OPEN_GRAMS = 500_000
#: Steps of a stored log10 probability; two bytes reach down to 1e-16, enough for a word seen
#: once after a context seen 10^15 times.
STEPS = 4096
#: Steps of the sums of log10 probabilities that parts send back.
SUM_STEPS = 1 << 32
#: The token after the last word of each text, which also stands before the first.
END = np.uint64(0x5E0F7E875E0F7E87 >> 1)


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each row followed by END, and the row offsets among them."""
    data = LOWER[data]
    starts, ends, words = word_spans(data, offsets, NOT_BLANK)
    rows = words + np.arange(len(words))
    tokens = np.full(rows[-1], END, dtype=np.uint64)
    own = np.ones(rows[-1], dtype=bool)
    own[rows[1:] - 1] = False
    tokens[own] = RangeHash(data)(starts, ends) >> np.uint64(1)
    return tokens, rows


def _joined(arrays: list[np.ndarray]) -> bytes:
    """Arrays as one byte string, each from a multiple of eight bytes on, after their sizes."""
    raw = [a.tobytes() for a in arrays]
    sizes = np.array([len(raw), *[-(-len(r) // 8) for r in raw]], dtype=np.uint64)
    return b"".join([sizes.tobytes(), *[r + bytes(-len(r) % 8) for r in raw]])


def _parted(data: np.ndarray) -> list[np.ndarray]:
    n = int(data[0])
    return np.split(data[1 + n :], np.cumsum(data[1 : n + 1].astype(np.int64)))[:n]


def _squeezed(numbers: np.ndarray) -> bytes:
    """Mostly small numbers, compressed with their first bytes together, then the second ones, and so on."""
    numbers = numbers.astype(np.uint64)
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    planes = numbers.view(np.uint8).reshape(-1, 8)
    return zstandard.compress(b"".join([bytes([width]), *[planes[:, i].tobytes() for i in range(width)]]), 1)


def _restored(data: pa.BinaryScalar) -> np.ndarray:
    """The numbers again, in four bytes each if they fit."""
    raw = np.frombuffer(zstandard.decompress(data.as_buffer()), np.uint8)
    planes = raw[1:].reshape(raw[0], -1)
    kind = np.dtype(np.uint32 if len(planes) <= 4 else np.uint64)
    out = np.zeros((planes.shape[1], kind.itemsize), dtype=np.uint8)
    for i, plane in enumerate(planes):
        out[:, i] = plane
    return out.view(kind).ravel()


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _keys(columns: list[np.ndarray]) -> np.ndarray:
    """One number for each row, in the order of the rows."""
    key, top = np.zeros(len(columns[0]), dtype=np.int64), 1
    for c in columns:
        least, most = (int(c.min()), int(c.max())) if len(c) else (0, 0)
        width = most - least + 1
        if top * width >= 1 << 63:
            # Ranks are below the number of rows, so they leave room for the next column.
            key = np.unique(key, return_inverse=True)[1]
            top = len(key)
        key, top = key * width + (c - least).astype(np.int64), top * width
    return key


def _grouped(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The different rows in order, and the sum of their counts."""
    key = _keys(columns)
    if (key[1:] < key[:-1]).any():
        order = np.argsort(key)
        first = np.flatnonzero(_runs(key[order]))
        counts, at = counts[order], order[first]
    else:
        at = first = np.flatnonzero(_runs(key))
    return [c[at] for c in columns], np.add.reduceat(counts, first, dtype=np.int64) if len(first) else counts


@dataclass
class Vocabulary:
    """Where the word table is: per part its key, the words and tokens before it, and its file."""

    parts: list[tuple[int, int, int, str]]
    width: int
    words: int
    tokens: int


@dataclass
class Model:
    """A trained model: its words, and the parts of its longer n-grams as (part, data) rows."""

    vocabulary: Vocabulary
    order: int
    step: int
    grams: DataFrame

    @property
    def words(self) -> int:
        return self.vocabulary.words

    @property
    def tokens(self) -> int:
        return self.vocabulary.tokens


class Words:
    """The word table, mapped into memory; words are numbered from 1, and 0 is any other word."""

    def __init__(self, vocabulary: Vocabulary):
        self.parts = [[EliasFano(x) for x in _mapped(name, key)] for key, _, _, name in vocabulary.parts]
        self.begins = np.array([key * vocabulary.width for key, *_ in vocabulary.parts], dtype=np.uint64)
        self.firsts = np.array([first for _, first, _, _ in vocabulary.parts], dtype=np.int64)
        self.before = np.array([before for _, _, before, _ in vocabulary.parts], dtype=np.int64)

    def _covered(self, keys: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, slice]]:
        edges = [*np.searchsorted(keys, begins), len(keys)]
        return ((i, slice(a, b)) for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        keys, back = np.unique(hashes, return_inverse=True)
        number = np.zeros(len(keys), dtype=np.int64)
        for i, at in self._covered(keys, self.begins):
            nodes, own = self.parts[i][0], keys[at] - self.begins[i]
            found = nodes.successor(own)
            there = np.minimum(found, nodes.n - 1)
            number[at] = np.where((found < nodes.n) & (nodes.get(there) == own), there + self.firsts[i] + 1, 0)
        return number[back]

    def totals(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The training tokens of all words before each word, and of the word itself."""
        keys, back = np.unique(numbers, return_inverse=True)
        before, count = np.zeros((2, len(keys)), dtype=np.int64)
        for i, at in self._covered(keys, self.firsts + 1):
            own = keys[at] - self.firsts[i] - 1
            start, stop = (self.parts[i][1].get(x).astype(np.int64) for x in (own, own + 1))
            before[at], count[at] = start + self.before[i], stop - start
        return before[back], count[back]


def _mapped(name: str, key: int) -> list[np.ndarray]:
    """The arrays of one part of the word table, from the file that Spark brought to this machine."""
    source = SparkFiles.get(name)
    path = f"{source}.{key}.bin"
    if not os.path.exists(path):
        table = pq.read_table(source, filters=[("part", "=", key)])
        with open(f"{path}.{os.getpid()}", "wb") as out:
            out.write(table["data"][0].as_buffer())
        os.replace(f"{path}.{os.getpid()}", path)
    return _parted(np.memmap(path, dtype=np.uint64, mode="r"))


class Children:
    """For each parent a growing list of words, all in one sequence that grows from parent to parent."""

    def __init__(self, nodes: np.ndarray, starts: np.ndarray):
        self.nodes, self.starts = (EliasFano(x).values().astype(np.int64) for x in (nodes, starts))

    @staticmethod
    def encode(parents: np.ndarray, words: np.ndarray, n: int) -> list[np.ndarray]:
        last = np.flatnonzero(np.diff(parents, append=-1))
        base = np.cumsum(words[last]) - words[last]
        return [EliasFano.encode(words + np.repeat(base, np.diff(last, prepend=-1))), EliasFano.encode(np.searchsorted(parents, np.arange(n + 1)))]

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Place of each word (from 1) below its parent, or -1."""
        place = np.full(len(words), -1, dtype=np.int64)
        at = np.flatnonzero((parents >= 0) & (words > 0))
        start, stop = self.starts[parents[at]], self.starts[parents[at] + 1]
        some = start < stop
        at, start, stop = at[some], start[some], stop[some]
        if len(at):
            wanted = np.where(start > 0, self.nodes[start - 1], 0) + words[at]
            found = np.minimum(np.searchsorted(self.nodes, wanted), stop - 1)
            same = self.nodes[found] == wanted
            place[at[same]] = found[same]
        return place


class Grams:
    """One part of the trie, read from its bytes."""

    def __init__(self, data: np.ndarray):
        own = _parted(data)
        self.levels = [(Children(*own[i : i + 2]), Children(*own[i + 2 : i + 4]), *(x.view(np.uint16) for x in own[i + 4 : i + 6])) for i in range(0, len(own), 6)]

    @staticmethod
    def encode(columns: list[np.ndarray], counts: np.ndarray) -> bytes:
        """From n-grams in order: their contexts from the nearest word to the farthest, then the last word."""
        out, parent, n = [], np.zeros(len(counts), dtype=np.int64), 1
        for k in range(len(columns) - 1):
            # At the start of a text there is no farther word.
            some = columns[k] > 0
            if not some.all():
                columns, counts, parent = [c[some] for c in columns], counts[some], parent[some]
            new = _runs(parent, columns[k])
            out += Children.encode(parent[new], columns[k][new], n)
            parent, n = np.cumsum(new) - 1, int(new.sum())
            (context, word), seen = _grouped([parent, columns[-1]], counts)
            share = (seen - DISCOUNT) / np.bincount(context, seen, n)[context]
            code = np.minimum(65535, np.ceil(-np.log10(share) * STEPS)).astype(np.uint16)
            del seen, share
            given = np.bincount(context, 10.0 ** (-code.astype(float) / STEPS), n)
            out += [*Children.encode(context, word, n), code, np.floor(np.clip(1 - given, 0, 1) * 65535).astype(np.uint16)]
        return _joined(out)

    def interpolated(self, columns: list[np.ndarray], p: np.ndarray) -> np.ndarray:
        """Probability of the last words after their contexts, given their own probability ``p``."""
        context = np.zeros(len(p), dtype=np.int64)
        for (contexts, words, code, backoff), before in zip(self.levels, columns):
            context = contexts.find(context, before)
            place = words.find(context, columns[-1])
            known, seen = np.flatnonzero(context >= 0), np.flatnonzero(place >= 0)
            p = p.copy()
            p[known] *= backoff[context[known]] / 65535
            p[seen] += 10.0 ** (code[place[seen]] / -STEPS)
        return p


def _contexts(words: np.ndarray, rows: np.ndarray, end: int, order: int) -> list[np.ndarray]:
    """For every token the words before it, nearest first, and its own word; 0 where a text has none."""
    columns = [words]
    for first in [end, *[0] * (order - 2)]:
        before = np.empty_like(words)
        before[1:] = columns[-1][:-1]
        before[rows[:-1]] = first
        columns.append(before)
    return [*columns[1:], words]


def _ranked(tokens: np.ndarray, rows: np.ndarray, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The different words of a block, and for every token its context and itself as ranks among them, from 1."""
    words, back = np.unique(tokens, return_inverse=True)
    return words, _contexts(back.astype(np.int32) + 1, rows, int(np.searchsorted(words, END)) + 1, order)


def _learn_words(docs: DataFrame, text: str, parts: int) -> Vocabulary:
    width = -(-(1 << 63) // parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _held((tokens_of(data, offsets)[:1] for batch in batches for _, data, offsets in text_slices(batch, text))):
            keys, counts = np.unique(tokens[0], return_counts=True)
            yield from _rows((keys // np.uint64(width)).astype(np.int64), [keys % np.uint64(width), counts])

    def build(table: pa.Table) -> pa.Table:
        part, (keys, counts) = table["part"][0].as_py(), _columns(table)
        keys, back = np.unique(keys, return_inverse=True)
        totals = np.zeros(len(keys) + 1, dtype=np.int64)
        np.add.at(totals, back + 1, counts.astype(np.int64))
        data = _joined([EliasFano.encode(keys), EliasFano.encode(np.cumsum(totals))])
        return pa.table({"part": pa.array([part], pa.int32()), "words": pa.array([len(keys)], pa.int64()), "tokens": pa.array([totals.sum()], pa.int64()), "data": pa.array([data], pa.binary())})

    counted = docs.select(f"`{text}`").mapInArrow(count, "part int, body array<binary>")
    built = saved(counted.groupBy("part").applyInArrow(build, "part int, words long, tokens long, data binary"), "ngram-words")
    for path in built.inputFiles():
        docs.sparkSession.sparkContext.addFile(path)
    own, words, tokens = [], 0, 0
    for r in built.select("part", "words", "tokens", F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file")).orderBy("part").collect():
        own.append((r["part"], words, tokens, r["file"]))
        words, tokens = words + r["words"], tokens + r["tokens"]
    return Vocabulary(own, width, words, tokens)


def _gathered(pieces: Iterator[list[np.ndarray]], most: int) -> Iterator[list[list[np.ndarray]]]:
    """Lists of pieces with about ``most`` rows together, as their last columns tell."""
    held, size = [], 0
    for piece in pieces:
        held.append(piece)
        size += len(piece[-1])
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def _held(pieces: Iterator[tuple[np.ndarray, ...] | list[np.ndarray]], most: int = HELD_TOKENS) -> Iterator[list[np.ndarray]]:
    """The same columns in fewer, longer pieces."""
    return ([np.concatenate(c) for c in zip(*held)] for held in _gathered(pieces, most))


def _sized(tokens: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.diff(rows), tokens


def _rows(part: np.ndarray, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Columns cut by part, which must be in order."""
    starts = np.flatnonzero(_runs(part))
    for own, *cut in zip(part[starts], *[np.split(c, starts[1:]) for c in columns]):
        yield pa.RecordBatch.from_arrays([pa.array([own], pa.int32()), pa.array([[_squeezed(c) for c in cut]], pa.list_(pa.binary()))], ["part", "body"])


def _more_parts(times: np.ndarray, step: int, order: int) -> np.ndarray:
    """How many parts after its first one share what follows a word that occurs so many times."""
    return times // (2 * step) if order > 2 else np.zeros_like(times)


def _shared(part: np.ndarray, more: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """N-grams and their counts by part.

    Parts share a very frequent word by the word before it.  They also get each other's n-grams, cut
    to the last two words, so that each of them knows all pairs that the word begins.
    """
    if not more.any():
        return part, columns
    own = columns[1] % (more + 1)
    parts, rows = [part + own], [columns]
    for shift in range(1, int(more.max()) + 1):
        at = np.flatnonzero(more >= shift)
        to = part[at] + (own[at] + shift) % (more[at] + 1)
        (to, first, last), counts = _grouped([to, columns[0][at], columns[-2][at]], columns[-1][at])
        parts.append(to)
        rows.append([first, *[np.zeros_like(first)] * (len(columns) - 3), last, counts])
    part = np.concatenate(parts)
    order = np.argsort(part, kind="stable")
    return part[order], [np.concatenate(c)[order] for c in zip(*rows)]


def _columns(table: pa.Table) -> list[np.ndarray]:
    return [np.concatenate(c) for c in zip(*[[_restored(x) for x in body.values] for body in table["body"]])]


def _added_up(bodies: pa.ChunkedArray) -> tuple[list[np.ndarray], np.ndarray]:
    """The different n-grams of a part in order and their counts, of which few are ever held twice."""
    sums: list[tuple[list[np.ndarray], np.ndarray]] = []
    for *columns, counts in _held(([_restored(x) for x in body.values] for body in bodies), OPEN_GRAMS):
        sums.append(_grouped(columns, counts))
        # Sums of about one size are joined, so that each n-gram is moved only a few times.
        while len(sums) > 1 and len(sums[-2][1]) < 2 * len(sums[-1][1]):
            sums.append(_merged([sums.pop(), sums.pop()]))
    return sums[0] if len(sums) == 1 else _merged(sums)


def _merged(sums: list[tuple[list[np.ndarray], np.ndarray]]) -> tuple[list[np.ndarray], np.ndarray]:
    columns = [np.concatenate(c) for c in zip(*[c for c, _ in sums])]
    counts = np.concatenate([n for _, n in sums])
    sums.clear()
    return _grouped(columns, counts)


def _lean(spark: SparkSession, write: Callable[[], None]) -> None:
    """Write a result, and drop the shuffle files behind it as soon as it is there."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        write()
    finally:
        spark.conf.set(key, before)


def _bucketed(df: DataFrame, n: int, name: str) -> DataFrame:
    """Save rows by ``part`` in ``n`` buckets, so that later groups by part start from the files without moving them."""
    spark = df.sparkSession
    path, table = f"{run_folder(spark, name)}/data", f"ngrams_{uuid.uuid4().hex}"
    _lean(spark, lambda: df.write.bucketBy(n, "part").format("parquet").option("path", path).saveAsTable(table))
    found = spark.table(table)
    # The files stay; only their name in the catalog goes.
    spark.sql(f"DROP TABLE {table}")
    return found


def train(docs: DataFrame, text: str = "text", order: int = ORDER, parts: int | None = None) -> Model:
    """Learn from all texts n-grams of up to ``order`` words, at least 2.

    ``parts`` splits the words and the longer n-grams; by default, words have as many parts as there are
    shuffle partitions, and n-grams one for each ``PART_TOKENS`` tokens.
    """
    vocabulary = _learn_words(docs, text, parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    step = max(1, -(-vocabulary.tokens // parts) if parts else PART_TOKENS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Words(vocabulary)
        for sizes, tokens in _held(_sized(*tokens_of(data, offsets)) for batch in batches for _, data, offsets in text_slices(batch, text)):
            words, columns = _ranked(tokens, np.cumsum(np.append(0, sizes)), order)
            bits = len(words).bit_length()
            if bits * order < 64:
                # Sorting one number for each n-gram is many times as fast as sorting rows.
                key = columns[0].astype(np.int64)
                for c in columns[1:]:
                    key = key << bits | c
                key.sort()
                first = np.flatnonzero(_runs(key))
                counts, key = np.diff(first, append=len(key)), key[first]
                columns = [key >> bits * i & (1 << bits) - 1 for i in reversed(range(order))]
            else:
                columns, counts = _grouped(columns, np.ones(len(tokens), dtype=np.int64))
            numbers = table.numbers(words)
            before, times = table.totals(numbers)
            part, more, numbers = (np.append(0, x) for x in (before // step, _more_parts(times, step, order), numbers))
            yield from _rows(*_shared(part[columns[0]], more[columns[0]], [*[numbers[c] for c in columns], counts]))

    def build(table: pa.Table) -> pa.Table:
        return pa.table({"part": table["part"][:1], "data": pa.array([zstandard.compress(Grams.encode(*_added_up(table["body"])), 1)], pa.binary())})

    counted = docs.select(f"`{text}`").mapInArrow(count, "part int, body array<binary>")
    n = -(-vocabulary.tokens // step) or 1
    grams = counted.repartition(n, "part").groupBy("part").applyInArrow(build, "part int, data binary")
    return Model(vocabulary, order, step, _bucketed(grams, n, "ngram-parts"))


def _message(part: int, block: bytes, home: bool, body: list[bytes]) -> pa.RecordBatch:
    arrays = [pa.array([part], pa.int32()), pa.array([block], pa.binary()), pa.array([home]), pa.array([body], pa.list_(pa.binary()))]
    return pa.RecordBatch.from_arrays(arrays, ["part", "block", "home", "body"])


def answers(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """For each block of texts one row with what word counts tell, and one from each part of the trie it asked."""
    vocabulary, order, step = model.vocabulary, model.order, model.step
    total = model.tokens + (model.words + 1 if model.words else 1)
    n = -(-model.tokens // step) or 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Words(vocabulary)

        def pieces() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                for texts, data, offsets in text_slices(batch, "text"):
                    yield np.array(texts["id"].to_pylist(), dtype="S32"), *_sized(*tokens_of(data, offsets))

        for ids, sizes, tokens in _held(pieces(), BLOCK_TOKENS):
            rows = np.cumsum(np.append(0, sizes))
            words, columns = _ranked(tokens, rows, order)
            numbers = table.numbers(words)
            before, counts = table.totals(numbers)
            part, more, numbers, counts = (np.append(0, x) for x in (before // step, _more_parts(counts, step, order), numbers, counts))
            base = np.log10((counts + 1) / total)[columns[-1]]
            # Nothing is known after a word that was never seen.
            asked = np.flatnonzero(numbers[columns[0]])
            alone = np.where(numbers[columns[0]] > 0, 0.0, base)
            asked = asked[np.argsort(_keys([c[asked] for c in columns]))]
            nearest = columns[0][asked]
            part = part[nearest] + numbers[columns[1][asked]] % (more[nearest] + 1)
            if more.any():
                by_part = np.argsort(part, kind="stable")
                asked, part = asked[by_part], part[by_part]
            starts = np.flatnonzero(_runs(part))
            block = hashlib.md5(ids.tobytes()).digest()
            sums = [np.add.reduceat(x, rows[:-1]) for x in (counts[columns[-1]] > 0, base, alone)]
            own = [ids, sizes, sums[0].astype(np.int64), *sums[1:], np.array([len(starts)])]
            yield _message(int.from_bytes(block[:4]) % n, block, True, [x.tobytes() for x in own])
            row = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)[asked]
            for a, b in zip(starts, [*starts[1:], len(part)]):
                body = [row[a:b], *[numbers[c[asked[a:b]]] for c in columns]]
                body[1] = np.diff(body[1], prepend=0)
                yield _message(part[a], block, False, [_squeezed(x) for x in body])

    def answer(trie: pa.Table, sent: pa.Table) -> pa.Table:
        out = [_message(0, block.as_py(), True, body.as_py()) for block, home, body in zip(sent["block"], sent["home"], sent["body"]) if home.as_py()]
        asked = sent.filter(pc.invert(sent["home"]))
        if asked.num_rows:
            table, grams = Words(vocabulary), Grams(np.frombuffer(zstandard.decompress(trie["data"][0].as_buffer()), dtype=np.uint64))
            bodies = ([np.full(1, i), *map(_restored, body.values)] for i, body in enumerate(asked["body"]))
            for held in _gathered(bodies, OPEN_GRAMS):
                which, rows, *columns = ([x[i] for x in held] for i in range(order + 2))
                columns = [np.concatenate([np.cumsum(x) for x in columns[0]]), *map(np.concatenate, columns[1:])]
                columns = [c.astype(np.int64) for c in columns]
                key = _keys(columns)
                sorted_ = np.argsort(key)
                new = _runs(key[sorted_])
                each = [c[sorted_[new]] for c in columns]
                p = np.empty(len(key))
                p[sorted_] = np.log10(grams.interpolated(each, (table.totals(each[-1])[1] + 1) / total))[np.cumsum(new) - 1]
                for i, row, own in zip(which, rows, np.split(p, np.cumsum([len(x) for x in rows])[:-1])):
                    row = row.astype(np.int64)
                    there = np.flatnonzero(np.bincount(row))
                    body = [_squeezed(np.diff(there, prepend=0)), _squeezed(np.rint(np.bincount(row, own)[there] * -SUM_STEPS))]
                    out.append(_message(0, asked["block"][int(i[0])].as_py(), False, body))
        return pa.Table.from_batches(out, sent.schema)

    message = "part int, block binary, home boolean, body array<binary>"
    found = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    sent = docs.select(F.md5(found).alias("id"), found.alias("text")).mapInArrow(send, message)
    return model.grams.groupBy("part").cogroup(sent.groupBy("part")).applyInArrow(answer, message)


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add n_tokens, n_known, base_score and score to each document.

    Tokens are the words, split at ASCII blanks with A-Z in small letters, and one end; a
    null or empty text is just an end.  base_score is the log10 probability under add-one
    word counts alone, score under the whole model.  Words never seen in training share the
    probability of one unseen word.  A model of no text gives every text log probability 0.

    Word counts alone are summed up where the text is read.  What longer n-grams add comes back
    from each part by block, and is shared among copies of a text.
    """
    added = ["n_tokens", "n_known", "base_score", "score"]

    def add_up(table: pa.Table) -> pa.Table:
        own = [body.values for home, body in zip(table["home"], table["body"]) if home.as_py()]
        ids, *sums, parts = (np.frombuffer(x.as_buffer(), dtype=t) for x, t in zip(own[0], ["S32", "i8", "i8", "f8", "f8", "i8"]))
        # Equal blocks have one name and are answered as often as they were sent.
        if table.num_rows != len(own) * (1 + parts[0]):
            raise RuntimeError("a block of texts changed while it was scored; give documents in a fixed order")
        more = np.zeros(len(ids))
        for home, body in zip(table["home"], table["body"]):
            if not home.as_py():
                row, p = (_restored(x) for x in body.values)
                more[np.cumsum(row).astype(np.int64)] -= p / SUM_STEPS
        return pa.table([pa.array(ids.astype(str)), *map(pa.array, sums[:3]), pa.array(sums[3] + more / len(own))], ["id", *added])

    sums = answers(docs, model, text).groupBy("block").applyInArrow(add_up, "id string, n_tokens long, n_known long, base_score double, score double")
    scores = sums.groupBy("id").agg(*[F.max(c).alias(c) for c in added])
    # The digest is made before the join, so that texts nobody asks for are not moved.
    kept = without(docs, [c for c in added if c != text])
    digest = "_" * (1 + max(map(len, kept.columns)))
    named = kept.withColumn(digest, F.md5(F.coalesce(F.col(f"`{text}`"), F.lit(""))))
    return named.join(scores, named[digest] == scores["id"]).select(*[named[f"`{c}`"] for c in kept.columns], *[scores[c] for c in added])

"""Packing of token sequences: documents share training sequences of fixed length.

Documents longer than a sequence are cut; all others stay whole.  Lengths alone decide where a
document goes, so bins with the same lengths inside are planned together, as one entry with a
number: the plan starts from a count of every length and is as small for a billion documents
as for a thousand.  Best fit gives the first plan.  Then a local search lets bins with room
exchange documents, one for one, two for one, one for two or one for nothing, always so that the
fuller bin gets fuller.  The sum of squared fills grows with every exchange, until bins are
empty or no exchange is left.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from clickloom.llm.frames import saved, without
from clickloom.llm.words import text_slices

CAPACITY, END_ID = 1024, 2
#: How byte-level vocabularies split a text before they merge.  Runs of blanks at the end come first, as they need no search.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A long run of blanks before a word.  The split has an edge before its last blank anyway, and would search the run in vain.
_LONG_BLANKS = re.compile(f"[{_WHITE}]{{10000,}}(?=[^{_WHITE}])")

Contents = tuple[int, ...]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def cut_documents(docs: DataFrame, vocabulary_file: str | None = None, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids): every document as tokens, in pieces of at most ``capacity``.

    A document's tokens end with an end token.  Only the first piece may be shorter than
    ``capacity``.  ids holds unsigned 32-bit little-endian numbers.  A null or empty text is just the end
    token; control strings in a text are ordinary text.  ``vocabulary_file`` lists byte strings in
    base64 with their ranks; the default is byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    with open(vocabulary_file or default_vocabulary(), "rb") as file:
        listed = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, listed.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

        def encoded(text: str) -> list[np.ndarray]:
            places = [0, *(m.end() - 1 for m in _LONG_BLANKS.finditer(text)), len(text)] if len(text) > 10_000 else [0, len(text)]
            return [encoding.encode_to_numpy(text[a:b], disallowed_special=()) for a, b in zip(places, places[1:])] + [end]

        end = np.array([END_ID], dtype=np.uint32)
        for batch in batches:
            for rows, _, _ in text_slices(batch, "text"):
                tokens = [np.concatenate(encoded(t or "")) for t in rows["text"].to_pylist()]
                total = np.array([len(t) for t in tokens])
                pieces = -(-total // capacity)
                first = total - (pieces - 1) * capacity
                row = np.repeat(np.arange(len(tokens)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.where(piece == 0, first[row], capacity)
                start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
                ids = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(np.concatenate([[0], np.cumsum(4 * length)])), pa.py_buffer(np.concatenate(tokens))])
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), ids.cast(pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    own = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return own.mapInArrow(cut, f"doc_id {own.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> Counter[Contents]:
    """Bins for so many documents of each length, the longest first, each where least room is left."""
    open_bins: list[list[tuple[Contents, int]]] = [[] for _ in range(capacity + 1)]
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = next((r for r in range(length, capacity) if open_bins[r]), None)
            if room is None:
                each = capacity // length
                for held, bins in ((each, left // each), (left % each, 1)):
                    if held and bins:
                        open_bins[capacity - held * length].append(((length,) * held, bins))
                break
            contents, bins = open_bins[room].pop()
            used = min(bins, left)
            if bins > used:
                open_bins[room].append((contents, bins - used))
            open_bins[room - length].append((contents + (length,), used))
            left -= used
    plan: Counter[Contents] = Counter()
    for same_room in open_bins:
        for contents, bins in same_room:
            plan[contents] += bins
    return plan


def _parts(contents: Contents) -> list[Contents]:
    """The one or two documents that a bin can give away."""
    lengths = sorted(set(contents))
    return [(a,) for a in lengths] + list(combinations(lengths, 2)) + [(a, a) for a in lengths if contents.count(a) > 1]


def _exchanged(contents: Contents, given: Contents, taken: Contents) -> Contents:
    return tuple(sorted((Counter(contents) - Counter(given) + Counter(taken)).elements(), reverse=True))


def exchange(plan: Counter[Contents], capacity: int = CAPACITY) -> Counter[Contents]:
    """The plan after exchanges between bins with room, from the fullest bin down.

    Each bin takes what fills it best, from the emptiest bin that has it.  Bins with the same
    contents do so together.  A bin that finds nothing stays as it is.
    """
    settled: Counter[Contents] = Counter()
    bins: Counter[Contents] = Counter()
    holders: dict[int, set[tuple[Contents, Contents]]] = defaultdict(set)
    fullest: list[tuple[int, Contents]] = []

    def put(contents: Contents, number: int) -> None:
        if not contents or sum(contents) == capacity:
            settled[contents] += number
            return
        if contents not in bins:
            for part in _parts(contents):
                holders[sum(part)].add((contents, part))
        bins[contents] += number
        heapq.heappush(fullest, (-sum(contents), contents))

    def take(contents: Contents, number: int) -> None:
        bins[contents] -= number
        if not bins[contents]:
            del bins[contents]
            for part in _parts(contents):
                holders[sum(part)].discard((contents, part))

    def best(full: Contents) -> tuple[Contents, Contents, Contents] | None:
        for rise in range(capacity - sum(full), 0, -1):
            found = [
                (sum(donor), len(part) + len(given), donor, part, given)
                for given in [(), *_parts(full)]
                for donor, part in holders.get(sum(given) + rise, ())
                if len(part) + len(given) <= 3 and (donor != full or bins[full] > 1)
            ]
            if found:
                return min(found)[2:]
        return None

    for contents, number in plan.items():
        put(contents, number)
    while fullest:
        _, full = heapq.heappop(fullest)
        if full not in bins:
            continue
        change = best(full)
        if change is None:
            number = bins[full]
            take(full, number)
            settled[full] += number
            continue
        donor, part, given = change
        number = bins[full] // 2 if donor == full else min(bins[full], bins[donor])
        take(full, number)
        take(donor, number)
        put(_exchanged(full, given, part), number)
        put(_exchanged(donor, part, given), number)
        if full in bins:
            heapq.heappush(fullest, (-sum(full), full))
    del settled[()]
    return settled


def _slots(plan: Counter[Contents]) -> tuple[np.ndarray, ...]:
    """For every length, runs of documents by their number: key, first sequence and offset of each run."""
    taken: Counter[int] = Counter()
    runs, sequence = [], 0
    for contents, bins in sorted(plan.items()):
        offset = 0
        for length in contents:
            runs.append((length << 48 | taken[length], sequence, offset))
            taken[length] += bins
            offset += length
        sequence += bins
    return tuple(np.array(x, dtype=np.int64) for x in zip(*sorted(runs))) if runs else (np.zeros(0, np.int64),) * 3


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset: where each piece lies, gapless from 0 in every sequence.

    ``pieces`` needs a column length of 1 to ``capacity``; columns named sequence_id or offset are
    replaced.  The pieces are written to the shared folder once, numbered by length within
    each task; only one count per length comes to the driver.  No rows give no rows.
    """
    given = without(pieces, ["sequence_id", "offset", "_task", "_number"])
    number = StructType([*given.schema.fields, StructField("_task", IntegerType()), StructField("_number", LongType())])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            length = np.asarray(batch["length"])
            order = np.argsort(length, kind="stable")
            alike = np.searchsorted(length[order], length[order], side="left")
            own = np.empty(len(length), dtype=np.int64)
            own[order] = seen[length[order]] + np.arange(len(length)) - alike
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(own), task), pa.int32()), pa.array(own)], number.names)

    stored = saved(given.mapInArrow(numbered, number), "pieces")
    counts = stored.groupBy("length", "_task").agg(F.count("*").alias("n"))
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    keys, sequences, offsets = _slots(exchange(best_fit(lengths, capacity), capacity))

    before = F.coalesce(F.expr("sum(n) over (partition by length order by _task rows between unbounded preceding and 1 preceding)"), F.lit(0))
    placed = stored.join(counts.select("length", "_task", before.alias("_before")), ["length", "_task"]).select(
        *given.columns, (F.col("_before") + F.col("_number")).alias("_number")
    )
    packed = StructType([*given.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = np.asarray(batch["length"]) << 48 | np.asarray(batch["_number"])
            run = np.searchsorted(keys, key, side="right") - 1
            place = [sequences[run] + key - keys[run], offsets[run]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, place)], packed.names)

    return placed.mapInArrow(find, packed)

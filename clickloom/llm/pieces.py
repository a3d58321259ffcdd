"""SentencePiece encoding and decoding with the N best segmentations of each text.

A text is cut where a blank begins a new word; no piece crosses such a cut.  Forward Viterbi
scores of the piece lattice give the best segmentation of every distinct word, many words at
once.  The next best ones differ from it only in the words that lose least, and for those an
A* search runs backward over the lattice, with the forward scores as exact heuristics.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.frames import with_text_columns
from clickloom.llm.words import RangeHash

#: Words of more bytes are segmented one by one.
TOGETHER_BYTES = 64
#: Segmentations found for each text, the best one included.
NBEST = 5
#: Words whose segmentations a task remembers.
HELD_WORDS = 100_000
#: Text segmented at once; words that repeat in it are segmented once.
ENCODED_BYTES = 1 << 18
#: Pieces decoded at once.
DECODED_PIECES = 1 << 18
ENCODED = "pieces array<int>, piece_score double, nbest array<struct<score: double, changes: array<struct<start: int, end: int, pieces: array<int>>>>>"


@dataclass
class Vocabulary:
    """The pieces of a model as bytes, with blanks for the word mark, and their log probabilities."""

    pieces: list[bytes]
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    byte_score: float

    @staticmethod
    def load(model_file: str) -> Vocabulary:
        """Read a SentencePiece model that has byte pieces.

        A model of merges holds ranks instead of probabilities; by Zipf's law the probability
        of the piece of rank r is taken as proportional to 1 / r.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        byte_ids = np.full(256, -1)
        for i in every:
            if model.is_byte(i):
                byte_ids[int(model.id_to_piece(i)[3:-1], 16)] = i
        if (byte_ids < 0).any():
            raise ValueError(f"{model_file} has no byte pieces, so some texts would not survive encoding")
        own = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in own])
        if (scores == np.round(scores)).all():
            scores = -np.log(np.arange(1, len(own) + 1) * np.log(len(own) + 1))
        return Vocabulary([model.id_to_piece(i).replace("▁", " ").encode() for i in own], np.array(own), scores, byte_ids, float(scores.min()) - 10)


class Encoder:
    """Segments texts; one in each task."""

    def __init__(self, vocabulary: Vocabulary, nbest: int):
        self.v, self.nbest = vocabulary, nbest
        self.held: dict[bytes, list[tuple[float, tuple[int, ...]]]] = {}
        self.known = {p: (int(i), float(s)) for p, i, s in zip(vocabulary.pieces, vocabulary.ids, vocabulary.scores)}
        self.longest = max(map(len, vocabulary.pieces))
        # Without this every text is one word.
        self.cuts = all(b" " not in p.lstrip(b" ") for p in vocabulary.pieces)
        ends = np.cumsum([len(p) for p in vocabulary.pieces])
        hashes = RangeHash(np.frombuffer(b"".join(vocabulary.pieces), np.uint8))(np.concatenate([[0], ends[:-1]]), ends)
        order = np.argsort(hashes)
        self.hashes, self.number = hashes[order], order
        slots = self.hashes >> np.uint64(44)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[slots] = True
        self.slot = np.searchsorted(slots, np.arange(1 << 20)).astype(np.int32)
        self.crowd = int(np.unique(slots, return_counts=True)[1].max())

    def lattice(self, word: bytes) -> list[list[tuple[int, tuple[int, ...], float]]]:
        """For each end position the pieces that end there: start, ids and score, longest first."""
        edges: list[list[tuple[int, tuple[int, ...], float]]] = [[] for _ in range(len(word) + 1)]
        for start in range(len(word)):
            if word[start] & 0xC0 == 0x80:
                continue
            size = 1 if word[start] < 0x80 else 2 if word[start] < 0xE0 else 3 if word[start] < 0xF0 else 4
            if word[start : start + size] not in self.known:
                edges[start + size].append((start, tuple(self.v.byte_ids[list(word[start : start + size])].tolist()), size * self.v.byte_score))
            for end in range(start + 1, min(len(word), start + self.longest) + 1):
                piece = self.known.get(word[start:end])
                if piece:
                    edges[end].append((start, (piece[0],), piece[1]))
        return edges

    def segmentations(self, word: bytes) -> Iterator[tuple[float, tuple[int, ...]]]:
        """All segmentations of a word, best first."""
        edges = self.lattice(word)
        forward = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            forward[end] = max((forward[s] + x for s, _, x in edges[end]), default=-np.inf)
        tick = count()
        heap = [(-forward[-1], next(tick), len(word), 0.0, None)]
        while heap:
            total, _, at, behind, tail = heapq.heappop(heap)
            if at == 0:
                ids = []
                while tail:
                    ids += tail[0]
                    tail = tail[1]
                yield -total, tuple(ids)
                continue
            for start, ids, x in edges[at]:
                heapq.heappush(heap, (-(forward[start] + x + behind), next(tick), start, x + behind, (ids, tail)))

    def _first_segmentations(self, word: bytes) -> list[tuple[float, tuple[int, ...]]]:
        """One more than ``nbest`` segmentations; the same words are close calls in many texts."""
        found = self.held.get(word)
        if found is None:
            found = list(islice(self.segmentations(word), self.nbest + 1))
            if len(word) <= TOGETHER_BYTES:
                if len(self.held) >= HELD_WORDS:
                    self.held.clear()
                self.held[word] = found
        return found

    def _edges(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, length, id (-1 for plain bytes) and score of every piece in many words."""
        hashed = RangeHash(data)
        left = ends - np.arange(len(data))
        at, found = np.arange(len(data)), []
        single = np.zeros(len(data), dtype=bool)
        size = np.select([data < 0x80, data < 0xC0, data < 0xE0, data < 0xF0], [1, 0, 2, 3], 4)
        for length in range(1, min(self.longest, int(left.max(initial=0))) + 1):
            at = at[left[at] >= length]
            h = hashed(at, at + length)
            some = self.maybe[h >> np.uint64(44)]
            here, h = at[some], h[some]
            place = self.slot[h >> np.uint64(44)]
            for _ in range(self.crowd - 1):
                place = np.minimum(place + (self.hashes[place] < h), len(self.hashes) - 1)
            same = self.hashes[place] == h
            here, number = here[same], self.number[place[same]]
            single[here[size[here] == length]] = True
            found.append((here, np.full(len(here), length), self.v.ids[number], self.v.scores[number]))
        bare = np.flatnonzero((size > 0) & ~single)
        found.append((bare, size[bare], np.full(len(bare), -1), size[bare] * self.v.byte_score))
        return tuple(np.concatenate(x) for x in zip(*found))

    def best(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best segmentation of many words that follow each other in ``data``.

        Returns all piece ids, the offsets of the words among them, the scores, and how much
        the second best segmentation of each word loses.
        """
        lengths = ends - starts
        word = np.repeat(np.arange(len(starts)), lengths)
        at, size, ids, score = self._edges(data, np.repeat(ends, lengths))
        # Each word has a node before every byte and one at its end.
        source = at + word[at]
        target = source + size
        step = at - starts[word[at]] + size
        order = np.argsort((step << 40) | (target << 8) | (255 - size), kind="stable")
        at, size, ids, score, source, target, step = (x[order] for x in (at, size, ids, score, source, target, step))
        first, second = np.full(len(data) + len(starts), -np.inf), np.full(len(data) + len(starts), -np.inf)
        first[starts + np.arange(len(starts))] = 0.0
        came = np.zeros(len(first), dtype=np.int64)
        bounds = np.searchsorted(step, np.arange(1, int(lengths.max(initial=0)) + 2))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if a == b:
                continue
            value, own = first[source[a:b]] + score[a:b], target[a:b]
            groups = np.flatnonzero(np.diff(own, prepend=-1))
            top = np.maximum.reduceat(value, groups)
            place = np.where(value == np.repeat(top, np.diff(groups, append=b - a)), np.arange(b - a), b - a)
            winner = np.minimum.reduceat(place, groups)
            nodes = own[groups]
            first[nodes], came[nodes] = top, winner + a
            value[winner] = second[source[a + winner]] + score[a + winner]
            second[nodes] = np.maximum.reduceat(value, groups)
        last = ends + np.arange(len(starts))
        node, live, steps = last.copy(), np.flatnonzero(lengths > 0), []
        while len(live):
            edge = came[node[live]]
            steps.append((live, edge))
            node[live] = source[edge]
            live = live[node[live] > starts[live] + live]
        owner = np.concatenate([w for w, _ in steps] or [np.zeros(0, np.int64)])
        edge = np.concatenate([e for _, e in steps] or [np.zeros(0, np.int64)])
        order = np.lexsort((at[edge], owner))
        owner, edge = owner[order], edge[order]
        width = np.where(ids[edge] < 0, size[edge], 1)
        within = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
        edge = np.repeat(edge, width)
        pieces = np.where(ids[edge] < 0, self.v.byte_ids[data[np.minimum(at[edge] + within, max(0, len(data) - 1))]], ids[edge])
        offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, width, len(starts)).astype(np.int64))])
        with np.errstate(invalid="ignore"):
            return pieces, offsets, first[last], first[last] - second[last]

    def encode(self, rows: pa.RecordBatch, column: str, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        n = len(offsets) - 1
        some = np.flatnonzero(np.diff(offsets) > 0)
        data = np.insert(data, offsets[some], 32)
        offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
        begins = np.zeros(len(data) + 1, dtype=bool)
        if self.cuts and len(data):
            begins[:-1] = data == 32
            begins[1:-1] &= data[:-1] != 32
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        words = np.searchsorted(starts, offsets)
        _, shown, which = np.unique(RangeHash(data)(starts, ends), return_index=True, return_inverse=True)
        lengths = ends[shown] - starts[shown]
        short = lengths <= TOGETHER_BYTES

        own = shown[short]
        sizes = ends[own] - starts[own]
        to = np.cumsum(sizes)
        joined = data[np.repeat(starts[own] - to + sizes, sizes) + np.arange(sizes.sum())]
        pieces, inner, score, loss = self.best(joined, to - sizes, to)
        begin, size = np.zeros(len(shown), np.int64), np.zeros(len(shown), np.int64)
        begin[short], size[short] = inner[:-1], np.diff(inner)
        scores, losses = np.zeros(len(shown)), np.full(len(shown), np.inf)
        scores[short], losses[short] = score, loss
        total, extra = len(pieces), [pieces]
        for k in np.flatnonzero(~short).tolist():
            found = self.segmentations(data[starts[shown[k]] : ends[shown[k]]].tobytes())
            scores[k], ids = next(found)
            if self.nbest > 1:
                losses[k] = scores[k] - next(found, (-np.inf, ()))[0]
            begin[k], size[k], total = total, len(ids), total + len(ids)
            extra.append(np.array(ids, dtype=np.int64))
        pieces = np.concatenate(extra)

        width = size[which]
        to = np.concatenate([[0], np.cumsum(width)])
        out = pieces[np.repeat(begin[which] - to[:-1], width) + np.arange(to[-1])]
        row_to = to[words]
        sums = np.concatenate([[0.0], np.cumsum(scores[which])])
        best = sums[words[1:]] - sums[words[:-1]]
        nbest: list[list] = [[] for _ in range(n)]
        if self.nbest > 1:
            for r in some.tolist():
                a, b = int(words[r]), int(words[r + 1])
                loss = losses[which[a:b]]
                near = np.arange(b - a) if b - a < self.nbest else np.sort(np.argpartition(loss, self.nbest - 2)[: self.nbest - 1])
                nbest[r] = self._next_best(best[r], [(int(to[a + k] - to[a]), int(to[a + k + 1] - to[a]), data[starts[a + k] : ends[a + k]].tobytes(), tuple(out[to[a + k] : to[a + k + 1]].tolist())) for k in near.tolist() if np.isfinite(loss[k])])
        there = rows.column(rows.schema.get_field_index(column)).is_null()
        return [
            pa.ListArray.from_arrays(pa.array(row_to, pa.int32()), pa.array(out, pa.int32()), mask=there), pa.array(best),
            pa.array(nbest, pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("pieces", pa.list_(pa.int32()))])))]))),
        ]

    def _next_best(self, best: float, words: list[tuple[int, int, bytes, tuple[int, ...]]]) -> list[dict]:
        """The segmentations after the best one, each as its changes to the best one."""
        choices = []
        for _, _, word, own in words:
            found = self._first_segmentations(word)
            top = found[0][0]
            choices.append([(0.0, own), *((top - s, ids) for s, ids in found if ids != own)][: self.nbest])
        out, heap = [], [(0.0, (0,) * len(words), 0)]
        while heap and len(out) < self.nbest:
            lost, taken, last = heapq.heappop(heap)
            out.append({"score": best - lost, "changes": [{"start": w[0], "end": w[1], "pieces": c[k][1]} for w, c, k in zip(words, choices, taken) if k]})
            for j in range(last, len(words)):
                if taken[j] + 1 < len(choices[j]):
                    more = choices[j][taken[j] + 1][0] - choices[j][taken[j]][0]
                    heapq.heappush(heap, (lost + more, (*taken[:j], taken[j] + 1, *taken[j + 1 :]), j))
        return out[1:]


def encode(docs: DataFrame, model_file: str | None = None, text: str = "text", nbest: int = NBEST) -> DataFrame:
    """Add pieces, piece_score and nbest to each document.

    pieces are the ids of the most probable segmentation and piece_score is its log
    probability.  nbest holds the next ``nbest`` - 1 segmentations, each with its score and the
    ranges of ``pieces`` that it replaces.  Decoding gives back every text exactly.  A null
    text has null pieces, an empty text none; both have score 0.  Characters without a piece
    become byte pieces.  Ties go to longer last pieces.  ``model_file`` defaults to the
    32,000-piece model in the folder that TOKENIZER_DIR names.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file or default_model()))

    def start():
        encoder = Encoder(vocabulary.value, nbest)
        return lambda rows, data, offsets: encoder.encode(rows, text, data, offsets)

    return with_text_columns(docs, text, ENCODED, start, most=ENCODED_BYTES)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _slices(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose lists have about ``most`` items in all; a longer list is a run of its own."""
    ends = np.asarray(batch[column].offsets, dtype=np.int64)
    row = 0
    while row < len(batch):
        to = max(row + 1, int(np.searchsorted(ends, ends[row] + most, side="right")) - 1)
        yield batch.slice(row, to - row)
        row = to


def decode(encoded: DataFrame, model_file: str | None = None, pieces: str = "pieces", into: str = "decoded") -> DataFrame:
    """Add the text that the pieces spell.  Null pieces give null, unknown ids nothing."""
    v = Vocabulary.load(model_file or default_model())
    spelled = [b""] * (int(max(v.ids.max(), v.byte_ids.max())) + 2)
    for i, p in [*zip(v.ids.tolist(), v.pieces), *((int(i), bytes([b])) for b, i in enumerate(v.byte_ids))]:
        spelled[i] = p
    table = encoded.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([0, *map(len, spelled)])))
    kept = [f for f in encoded.schema.fields if f.name.lower() != into.lower()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, ends = table.value
        for batch in (part for whole in batches for part in _slices(whole, pieces, DECODED_PIECES)):
            lists = batch[pieces]
            ids = np.clip(lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False), -1, len(ends) - 2)
            size = ends[ids + 1] - ends[ids]
            to = np.concatenate([[0], np.cumsum(size)])
            whole = letters[np.repeat(ends[ids] - to[:-1], size) + np.arange(to[-1])].tobytes()
            counts = np.array(lists.value_lengths().fill_null(0))
            rows = to[np.concatenate([[0], np.cumsum(counts)])].tolist()
            there = lists.is_valid().to_pylist()
            texts = [whole[a:b].removeprefix(b" ").decode(errors="replace") if ok else None for ok, a, b in zip(there, rows[:-1], rows[1:])]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), pa.array(texts, pa.string())], [f.name for f in kept] + [into])

    from pyspark.sql.types import StringType, StructField, StructType

    return encoded.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(run, StructType([*kept, StructField(into, StringType())]))

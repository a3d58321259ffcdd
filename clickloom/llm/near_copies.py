"""Near copies by word shingles: all pairs of documents above a Jaccard similarity, in groups.

Two sets that are similar enough share a shingle among the first few of each, whatever the
order of the shingles, as long as both sets use the same order.  Rare shingles come first in
every order used here, and several independent orders must agree before two sets are
compared.  Documents with equal sets are one node; every node is compared with the least
node of each shingle that it shares, and with others only where that leaves a link open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.components import connected_components
from clickloom.llm.frames import saved
from clickloom.llm.hashtables import count_hashes
from clickloom.llm.words import LOWER, NOT_BLANK, RangeHash, mixed, shingle_hashes, text_slices, word_spans

SHINGLE_WORDS, SIMILARITY_PERCENT = 5, 80
#: Token orders that must all give a shared prefix token.
ORDERS = 3
#: Size of the table of shingle counts, as a power of two.
COUNTER_BITS = 23
#: Longs in the bitmap that tells how much of a set another one lacks at least.
MARK_LONGS = 32
#: Nodes whose sets a task remembers, so that copies beside each other are looked up once.
SEEN_NODES = 1_000_000
#: Bytes of text whose sets are compared at once.
COMPARED_BYTES = 1 << 21


def sets_of(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data = LOWER[data]
    starts, ends, words = word_spans(data, offsets, NOT_BLANK)
    hashes, rows = shingle_hashes(RangeHash(data)(starts, ends), words, width)
    return [np.unique(hashes[a:b]) for a, b in zip(rows[:-1].tolist(), rows[1:].tolist())]


def frequency_classes(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """Rough document frequency of every shingle, as a power of two, by its hash.

    All shingles of all documents are counted in one table of fixed size, where some share a
    counter; the orders only need the same answer everywhere, not an exact one.
    """

    def hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, offsets in text_slices(batch, text):
            yield np.concatenate(sets_of(data, offsets, width))

    return count_hashes(docs.select(f"`{text}`"), hashes, COUNTER_BITS, lambda n: np.ceil(np.log2(n + 1.0)).astype(np.uint8))


def prefix(shingles: np.ndarray, classes: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The first tokens of a set under one order: enough to meet every similar set."""
    n = len(shingles)
    rank = classes[shingles & np.uint64(len(classes) - 1)].astype(np.uint64)
    tokens = (rank << np.uint64(57)) | (mixed(shingles, order + 1) >> np.uint64(7))
    return np.sort(tokens)[: n + 1 + (-percent * n) // 100 if n else 0]


def node_of(shingles: np.ndarray, classes: np.ndarray) -> int:
    """A name for a set: a hash below four bits that say how rare its shingles are.

    The least node of a group of copies is then one with few changes of its own.
    """
    usual = int(classes[shingles & np.uint64(len(classes) - 1)].mean()) if len(shingles) else 0
    name = mixed(mixed(shingles, 7).sum(keepdims=True) + np.uint64(len(shingles)))[0]
    return (int(name) >> 5) | (max(0, 15 - usual) << 59)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit for each value of a small hash of the shingles."""
    bits = np.zeros(64 * MARK_LONGS, dtype=np.uint8)
    bits[mixed(shingles, 9) % np.uint64(len(bits))] = 1
    return np.packbits(bits).view(np.int64)


def _marked(docs: DataFrame, doc_id: str, text: str, width: int, percent: int, classes) -> DataFrame:
    """(doc_id, node, n, tokens, marks): the set's name, size, prefix under the first order and bitmap.

    Copies of a text in the same task have no tokens and marks, as those of one stand for all.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = classes.value, set()
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                sets = sets_of(data, offsets, width)
                nodes = [node_of(s, table) for s in sets]
                tokens, marks = [], []
                for node, own in zip(nodes, sets):
                    marks.append(None if node in seen else bitmap(own))
                    tokens.append(prefix(own[:0] if node in seen else own, table, 0, percent).view(np.int64))
                    seen.add(node)
                if len(seen) > SEEN_NODES:
                    seen.clear()
                ends = np.cumsum([0, *map(len, tokens)])
                yield pa.RecordBatch.from_arrays([
                    rows.column(rows.schema.get_field_index("doc_id")), pa.array(nodes, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(tokens))), pa.array(marks, pa.list_(pa.int64())),
                ], ["doc_id", "node", "n", "tokens", "marks"])

    own = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return own.mapInArrow(mark, f"doc_id {own.schema['doc_id'].dataType.simpleString()}, node long, n long, tokens array<long>, marks array<long>")


def _compared(pairs: DataFrame, texts: DataFrame, width: int, percent: int, classes) -> DataFrame:
    """Each pair of nodes with the sizes of their sets and of what these share, or 0 if an order rules it out."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, unpack = classes.value, zstandard.ZstdDecompressor().decompress
        meets = lambda one, other: all(np.isin(prefix(one, table, k, percent), prefix(other, table, k, percent)).any() for k in range(1, ORDERS))
        for batch in batches:
            start = 0
            while start < len(batch):
                held, size, row = [], 0, start
                while row < len(batch) and (row == start or size < COMPARED_BYTES):
                    held += [unpack(batch["packed"][row].as_buffer()), unpack(batch["packed_"][row].as_buffer())]
                    size, row = size + len(held[-1]) + len(held[-2]), row + 1
                sets = sets_of(np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)]), width)
                pairs = list(zip(sets[::2], sets[1::2]))
                shared = [len(np.intersect1d(one, other, assume_unique=True)) if meets(one, other) else 0 for one, other in pairs]
                columns = [[len(one) for one, _ in pairs], [len(other) for _, other in pairs], shared]
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(start, row - start) for c in "ab"), *(pa.array(c, pa.int64()) for c in columns)], ["a", "b", "n", "m", "shared"])
                start = row

    one = texts.select(F.col("node").alias("a"), "packed")
    other = texts.select(F.col("node").alias("b"), F.col("packed").alias("packed_"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "packed", "packed_").mapInArrow(compare, "a long, b long, n long, m long, shared long")


def group_near_copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    A document's set holds its distinct runs of ``width`` words, split at ASCII blanks with
    A-Z in small letters; fewer words are one run.  Documents link when the shared part of
    their sets is at least ``percent`` of the union.  component_id is the least doc_id that
    can be reached by links.  A null or wordless text has no shingles and is alone.  Rows are
    told apart by text, so repeated and null ids do no harm.  No pair above the threshold is
    missed, however many documents share a shingle.
    """
    spark = docs.sparkSession
    classes = spark.sparkContext.broadcast(frequency_classes(docs, text, width))
    marked = saved(_marked(docs, doc_id, text, width, percent, classes), "near-copies")
    rows = marked.where("n > 0").select("node", F.col("n").cast("int").alias("n"), F.posexplode("tokens").alias("i", "token"))
    alike = Window.partitionBy("token")
    ends = [F.min("node").over(alike).alias("least"), F.max("node").over(alike).alias("most"), F.max(_early(percent)).over(alike).alias("early")]
    met = saved(rows.select("*", *ends).where("least != most and early").select("token", "node", "n", "i", "least").distinct(), "near-copies")
    nodes = saved(marked.where("marks is not null").join(met.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]).select("node", "n", "marks"), "near-copies")

    def similar(pairs: DataFrame) -> DataFrame:
        likely = saved(_likely(pairs, nodes, percent), "near-copies")
        texts = saved(_texts_of_nodes(docs, doc_id, text, width, classes, marked, likely), "near-copies")
        close = F.col("shared") * (100 + percent) >= percent * (F.col("n") + F.col("m"))
        return saved(_compared(likely, texts, width, percent, classes).where(close).select("a", "b"), "near-copies")

    links = similar(met.where("node != least").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct())
    groups = connected_components(links)
    more = similar(_open_pairs(met, groups, percent))
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    placed = marked.select("doc_id", "node", "n").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = placed.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(names, "component", "left").select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _early(percent: int, i: str = "i", n: str = "n") -> Column:
    """Whether a token stands early enough in a set to be the first that a similar set, at least as large, shares."""
    return F.col(i) * (100 + percent) <= F.col(n) * (100 - percent)


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose bitmaps allow enough in common.

    Each bit that only one set has stands for a shingle that the other lacks, so no similar pair is left out.
    """
    lacks = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q)))), F.lit(0), lambda total, bits: total + bits)
    one = nodes.toDF("a", "n", "marks")
    other = nodes.toDF("b", "m", "marks_")
    most = F.least(F.col("n") - lacks("marks", "marks_"), F.col("m") - lacks("marks_", "marks"))
    return pairs.join(one, "a").join(other, "b").where(most * (100 + percent) >= percent * (F.col("n") + F.col("m"))).select("a", "b")


def _texts_of_nodes(docs: DataFrame, doc_id: str, text: str, width: int, classes, marked: DataFrame, pairs: DataFrame) -> DataFrame:
    """(node, packed): one compressed text of each node in a pair; sets are several times as large."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, pack, seen = classes.value, zstandard.ZstdCompressor(level=1).compress, set()
        for batch in batches:
            for _, data, offsets in text_slices(batch, "text"):
                found = {node_of(s, table): (a, b) for s, a, b in zip(sets_of(data, offsets, width), offsets[:-1].tolist(), offsets[1:].tolist()) if len(s)}
                new = [node for node in found if node not in seen]
                seen.update(new)
                packed = [pack(data[slice(*found[node])].tobytes()) for node in new]
                yield pa.RecordBatch.from_arrays([pa.array(new, pa.int64()), pa.array(packed, pa.binary())], ["node", "packed"])

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ids = marked.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("wanted_id")).select("wanted_id").distinct()
    own = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    found = own.join(ids, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi").select("text").mapInArrow(read, "node long, packed binary")
    # Rows that share an id may bring a node again, or one that is in no pair.
    return found.dropDuplicates(["node"]).join(wanted, "node", "left_semi")


def _open_pairs(met: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a token and may be similar, but are in different groups so far.

    Most documents of a token are in the group of its least node; only the others are paired
    with all.  The smaller set must have the token early.  A pair is left out when its token
    stands too late in either set for enough to follow.
    """
    main = groups.select(F.col("node").alias("least"), F.col("component").alias("main"))
    own = met.join(groups, "node", "left").join(main, "least", "left").select(
        "token", "node", "n", "i", F.coalesce("component", "node").alias("component"), F.coalesce("main", "least").alias("main")
    )
    outside = F.col("component") != F.col("main")
    enough = F.least(F.col("n") - F.col("i"), F.col("n_") - F.col("i_")) * (100 + percent) >= percent * (F.col("n") + F.col("n_"))

    def pairs(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        other = larger.select("token", *[F.col(c).alias(f"{c}_") for c in ("node", "n", "i", "component")])
        met = smaller.where(_early(percent)).join(other, "token").where((F.col("n") <= F.col("n_")) & (F.col("component") != F.col("component_")) & enough)
        return met.select(F.least("node", "node_").alias("a"), F.greatest("node", "node_").alias("b"))

    return pairs(own, own.where(outside)).union(pairs(own.where(outside), own)).distinct()


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The document of least id from every group of near copies, with the columns it came with.

    Rows that share an id stay or go together; documents without an id or words stay.
    """
    kept = group_near_copies(docs, doc_id, text, **options).where("component_id is null or doc_id = component_id").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, docs[f"`{doc_id}`"].eqNullSafe(kept["_kept_id"]), "left_semi")

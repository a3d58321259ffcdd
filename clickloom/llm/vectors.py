"""Near-duplicate embeddings: sign hashing proposes pairs, exact cosines decide.

Random hyperplanes give every vector one bucket in each of several tables.  Vectors that
share a bucket are compared in blocks; a pair counts in the first table where it meets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.components import connected_components
from clickloom.llm.frames import saved

COSINE = 0.95
#: Share of pairs right at the threshold that the tables must bring together.
RECALL = 0.99
#: Vectors wanted in a usual bucket, and the most that are compared with as many others at once.
BUCKET_SIZE, BLOCK_SIZE = 16, 1024


def tables_for(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits per table and number of tables for so many vectors."""
    same = 1 - math.acos(cosine) / math.pi
    bits = min(40, max(2, math.ceil(math.log2(max(1, rows) / BUCKET_SIZE)))) if rows > BUCKET_SIZE else 2
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - same**bits)))


def _linked(table: pa.Table, cosine: float) -> pa.Table:
    """Compare the vectors of one bucket, or of two blocks of it.

    Returns for each vector that has links here how many rows it links to, and the least
    node of its part of the links.
    """
    at = table["table"][0].as_py()
    node, rows, side = (table[c].to_numpy() for c in ("node", "rows", "side"))
    codes = np.array(table["codes"].to_pylist(), dtype=np.int64)
    vectors = np.array(table["vector"].to_pylist(), dtype=np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    linked = vectors @ vectors.T >= cosine
    np.fill_diagonal(linked, False)
    if table["i"][0] != table["j"][0]:
        linked &= side[:, None] != side[None, :]
    for k in range(at):
        linked &= codes[:, k, None] != codes[None, :, k]
    least = np.where(linked.any(axis=1), node, np.iinfo(np.int64).max)
    while True:
        lower = np.minimum(least, np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
        if (lower == least).all():
            break
        least = lower
    some = linked.any(axis=1)
    return pa.table({"node": node[some], "links": (linked @ rows)[some].astype(np.int64), "least": least[some]})


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector.

    Two vectors link when their cosine, in double precision, is at least ``cosine``.  Equal
    vectors always do, each row counting as one.  n_links is the number of other vectors
    linked directly, component_id the least id that links reach, and kept says that it is the
    vector's own.  Null, empty and zero vectors, and those with null or non-finite parts, link
    with nothing, nor do vectors of different length.  Of pairs right at the threshold a share
    of ``recall`` is expected to be found, of closer ones more.  Buckets of any size are
    compared whole, in blocks.
    """
    own = vectors.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vector").isNotNull() & ~F.coalesce(bad, F.lit(False)) & F.exists("vector", lambda x: x != 0)
    own = own.withColumn("node", F.when(usable, F.xxhash64(F.transform("vector", lambda x: x + 0.0), F.lit(0))))
    whole = own.where("node is not null").groupBy("node").agg(F.count("*").alias("rows"), F.first("vector").alias("vector"))
    whole = saved(whole, "vectors")
    bits, tables = tables_for(whole.count(), cosine, recall)

    def code(batches):
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            found = []
            for x in batch["vector"]:
                x = np.array(x.as_py())
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng([len(x), 7]).standard_normal((tables, bits, len(x)))
                signs = planes[len(x)] @ (x / np.abs(x).max()) > 0
                found.append(signs @ (1 << np.arange(bits)) + (len(x) << 42))
            codes = pa.array([c.tolist() for c in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["node"], batch["rows"], batch["vector"], codes], ["node", "rows", "vector", "codes"])

    coded = saved(whole.mapInArrow(code, "node long, rows long, vector array<double>, codes array<long>"), "vectors")
    placed = coded.select("*", F.posexplode("codes").alias("table", "code"))
    sizes = placed.groupBy("table", "code").agg(F.count("*").alias("size")).where("size > 1").withColumn("blocks", F.ceil(F.col("size") / BLOCK_SIZE).cast("int")).drop("size")
    block = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int")
    spread = placed.join(sizes, ["table", "code"]).withColumn("block", block).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = spread.select("table", "code", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"), "node", "rows", "vector", "codes", (F.col("block") > F.col("with")).cast("int").alias("side"))
    # In a meeting of two blocks the lower one has side 0 and the higher one side 1.
    found = saved(spread.groupBy("table", "code", "i", "j").applyInArrow(lambda t: _linked(t, cosine), "node long, links long, least long"), "vectors")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "least"), "node", "least")
    nodes = whole.select("node", "rows").join(links, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = own.select("vec_id", "node").join(nodes, "node", "left")
    names = placed.where("node is not null").groupBy("component").agg(F.min("vec_id").alias("name"))
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("name"))
    n_links = F.when(F.col("node").isNull(), 0).otherwise(F.coalesce("links", F.lit(0)) + F.col("rows") - 1).cast("long")
    return placed.join(names, "component", "left").select("vec_id", n_links.alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))

"""Linked embeddings against cosines of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from clickloom.llm import vectors
from clickloom.llm.vectors import link_vectors
from tests.llm.test_near_copies import least_reachable


def brute(rows, cosine):
    usable = {i: np.array(v, float) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids = list(usable)
    same = lambda a, b: len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= cosine
    links = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1 :] if same(usable[a], usable[b]) or (usable[a] is not None and np.array_equal(usable[a], usable[b]))]
    name = least_reachable([i for i, _ in rows], links)
    return {i: (sum(i in e for e in links), name[i], name[i] == i) for i, _ in rows}


def made(seed, groups, size):
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(groups):
        centre = rng.standard_normal(24)
        rows += [(centre + rng.standard_normal(24) * rng.choice([0.0, 0.05, 0.15, 0.25])).tolist() for _ in range(size)]
    return [(int(i), v) for i, v in zip(rng.permutation(len(rows)) * 3, rows)]


def test_links_equal_comparison_of_all_pairs(spark, monkeypatch):
    rows = made(1, 60, 6) + [(10**6 + k, v) for k, v in enumerate([None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [1.0, 2.0], [2.0, 4.0], [1e300] * 24, [1e-300] * 24])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("node", F.lit("x"))
    rows = [(i, v) for i, v in rows if i < 10**6 + 8]
    got = {r[0]: tuple(r)[1:] for r in link_vectors(frame, recall=0.999999).collect()}
    want = brute(rows, 0.95)
    assert {i: got[i] for i in want} == want
    assert got[10**6 + 8] == (1, 10**6 + 8, True) and got[10**6 + 9] == (1, 10**6 + 8, False)
    # Blocks smaller than the buckets change nothing.
    monkeypatch.setattr(vectors, "BLOCK_SIZE", 3)
    assert {r[0]: tuple(r)[1:] for r in link_vectors(frame, recall=0.999999).collect()} == got


def test_recall_and_empty_table(spark):
    rows = made(2, 150, 8)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    want = sum(n for n, _, _ in brute([(i, np.float32(v).tolist()) for i, v in rows], 0.95).values())
    found = link_vectors(frame).agg(F.sum("n_links")).first()[0]
    assert 0.95 * want <= found <= want
    assert link_vectors(frame.limit(0)).count() == 0

"""Near copies and connected components against comparisons of all pairs."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from clickloom.operators.components import connected_components
from clickloom.llm import near_copies
from clickloom.llm.near_copies import group_near_copies, keep_one_of_each


def least_reachable(nodes, links):
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(name[a], name[b])
            if name[a] != low or name[b] != low:
                name[a] = name[b] = low
                changed = True
    return name


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute(docs, width, percent):
    sets = {i: shingles(t, width) for i, t in docs}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    name = least_reachable(sets, links)
    return {i: (len(sets[i]), name[i]) for i in sets}


def test_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(1)
    ids = rng.sample(range(10**6), 120)
    links = list(zip(ids[:40], ids[1:40])) + [(ids[50], x) for x in ids[51:80]] + [(ids[90], ids[91]), (ids[91], ids[92]), (ids[92], ids[90]), (ids[3], ids[3])] * 2
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = least_reachable({x for e in links for x in e}, links)
    assert got == {k: v for k, v in want.items() if any(k in e and e[0] != e[1] for e in links)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_groups_equal_comparison_of_all_pairs(spark, width, percent):
    rng = random.Random(percent)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    docs = []
    for _ in range(12):
        first = [word() for _ in range(rng.choice([3, 8, 40, 120, 200]))]
        for _ in range(rng.choice([1, 2, 5, 14])):
            copy = list(first)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 5])):
                k = rng.randrange(len(copy))
                copy[k : k + rng.choice([0, 1])] = [word()]
            docs.append((rng.randrange(10**9), "\n".join(copy).upper() if rng.random() < 0.2 else " ".join(copy)))
    passage = " ".join(word() for _ in range(60))
    docs += [(rng.randrange(10**9), passage + " " + " ".join(word() for _ in range(rng.choice([5, 12, 20, 60])))) for _ in range(25)]
    docs += [(-1, None), (-2, ""), (-3, " \n"), (-4, "one"), (-5, "ONE"), (-6, "word " * 9000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in group_near_copies(frame, width=width, percent=percent).collect()}
    assert got == brute(docs, width, percent)


def test_one_of_each_group_stays_with_its_columns(spark):
    long = " ".join(map(str, range(50)))
    rows = [(3, long, "x"), (2, long + " end", "y"), (7, None, None), (8, None, None), (None, "alone", "z"), (9, "other words", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    assert sorted(keep_one_of_each(docs).collect(), key=str) == sorted((r for r in docs.collect() if r["doc_id"] != 3), key=str)
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_many_texts_behind_one_passage(spark):
    """Made-up texts: one passage of 40 words and five words of their own, too few to link, in 40,000 documents."""
    passage = F.lit(" ".join(f"w{i}" for i in range(40)))
    own = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(4)), lambda k: F.concat(F.lit("o"), F.xxhash64("id", k).cast("string"))), " ")
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", passage, own).alias("text"))
    began = time.monotonic()
    found = near_copies.group_near_copies(docs)
    assert found.where("doc_id != component_id").isEmpty()
    assert time.monotonic() - began < 60

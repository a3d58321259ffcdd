"""Benchmark passages found by the pattern search against a plain search of word lists."""

import random
import re

from clickloom.llm.decontamination import drop_contaminated, find_overlaps, hit_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, width):
    out = {}
    for key, text in docs:
        own, hit, names = words(text), set(), set()
        for name, item in items:
            w = words(item)
            for k in range(max(1, len(w) - width + 1) if w else 0):
                window = w[k : k + width]
                for i in range(len(own) - len(window) + 1):
                    if own[i : i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        if name is not None:
                            names.add(str(name))
        out[key] = (len(own), len(hit), sorted(names))
    return out


def cases():
    rng = random.Random(5)
    vocabulary = ["a", "b", "the", "Été", "ni10", "zz", "Überlang" * 9, "x"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "\x7f", "@"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 5, 9, 10, 14]))) for i in range(25)]
    items += [(3, items[3][1]), (90, None), (91, "..."), (None, "no name but words"), (92, "solo")]
    docs = [(i, text(rng.randint(0, 300)) + rng.choice(items[:25])[1] + text(3)) for i in range(60)]
    docs += [(100, None), (101, ""), (102, " ,. "), (103, "solo"), (104, "solo" * 2000), (105, "say No NAME but words!"), (106, "a " * 40000)]
    return docs, items


def found(spark, docs, items, **options):
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = find_overlaps(d, spark.createDataFrame(items, "item_id long, text string"), **options)
    return {r[0]: tuple(r)[1:] for r in got.select("doc_id", "n_words", hit_words(), "hit_items").collect()}


def test_hits_equal_plain_search(spark):
    docs, items = cases()
    assert found(spark, docs, items, width=5) == brute(docs, items, 5)


def test_items_in_several_passes_give_the_same_hits(spark):
    docs, items = cases()
    assert found(spark, docs, items, width=10, block_bytes=200) == found(spark, docs, items, width=10)


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "one two", "mine", None)], "doc_id long, text string, n_words string, Hit_Items int")
    none = spark.createDataFrame([], "item_id long, text string")
    row = find_overlaps(docs, none).first()
    assert (row["n_words"], row["hit_ranges"], row["hit_items"]) == (2, [], [])
    assert find_overlaps(docs.limit(0), none).count() == 0
    assert drop_contaminated(docs, none).collect() == docs.collect()
    assert drop_contaminated(docs, spark.createDataFrame([(1, "TWO")], "item_id long, text string")).count() == 0

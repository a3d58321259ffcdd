"""Repeated passages against a dictionary of all windows."""

import random
from collections import Counter

from pyspark.sql import functions as F

from clickloom.llm import repeats
from clickloom.llm.repeats import REPEAT_BYTES, remove_repeats, repeated_windows


def passages(rng, n):
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 8)))
    return [" ".join(word() for _ in range(rng.choice([60, 90, 130, 200]))) for _ in range(n)]


def made_texts(seed, n):
    rng = random.Random(seed)
    shared = passages(rng, 6)
    texts = []
    for _ in range(n):
        parts = [rng.choice(shared) if rng.random() < 0.5 else passages(rng, 1)[0] for _ in range(rng.randint(0, 5))]
        text = rng.choice(["", " "]).join(parts)
        if text and rng.random() < 0.4:
            k = rng.randrange(len(text))
            text = text[:k] + "X" + text[k + 1 :]
        texts.append(text)
    return texts + ["", "short", "ab" * 900, "x" * 401, "y" * 400, shared[0][:399], shared[1] + shared[1]]


def windows(texts):
    return Counter(t[i : i + REPEAT_BYTES] for t in texts for i in range(len(t) - REPEAT_BYTES + 1))


def test_sorted_collection_marks_all_repeated_windows():
    texts = [t.encode() for t in made_texts(1, 25)]
    seen = windows(texts)
    for t, marks in zip(texts, repeated_windows(texts)):
        want = [seen[t[i : i + REPEAT_BYTES]] > 1 for i in range(len(t) - REPEAT_BYTES + 1)]
        assert marks[: len(want)].tolist() == want and not marks[len(want) :].any()


def check_removal(spark, texts):
    raw = [(t or "").encode() for t in texts]
    seen = windows(raw)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("kept", F.lit("mine")).repartition(5)
    got = {r["doc_id"]: r for r in remove_repeats(docs).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(raw):
        hit = bytearray(len(t))
        for k in range(len(t) - REPEAT_BYTES + 1):
            if seen[t[k : k + REPEAT_BYTES]] > 1:
                hit[k : k + REPEAT_BYTES] = b"\x01" * REPEAT_BYTES
        assert bytes(got[i]["kept"]) == bytes(c for c, h in zip(t, hit) if not h)
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(t), sum(hit), len(bytes(hit).replace(b"\x00", b" ").split()))


def test_removed_bytes_equal_brute_force(spark):
    check_removal(spark, made_texts(2, 90) + made_texts(3, 5) * 2 + [None, "a long tail " * 9000])


def test_passages_of_over_50_words_stay_if_they_are_under_400_bytes(spark):
    rng = random.Random(9)
    words = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(n))
    # 60 words are 299 bytes, 80 words 399 and 100 words 499; each passage stands between different words.
    repeated = [words(n) for n in (60, 80, 100)]
    texts = [f"{words(90)}{i}/{p}/{i + 5}{words(90)}" for i, p in enumerate(repeated * 2)]
    check_removal(spark, texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    # The slash on either side is repeated too.
    assert [r["n_removed"] for r in remove_repeats(docs).orderBy("doc_id").collect()] == [0, 401, 501] * 2


def test_passage_in_many_surroundings_is_not_sorted_in_one_task(spark, monkeypatch):
    together = repeats._sorted_together

    def few_together(table):
        assert max(Counter(table["gram"].to_pylist()).values()) <= 12
        return together(table)

    monkeypatch.setattr(repeats, "CROWD", 12, raising=False)
    monkeypatch.setattr(repeats, "_sorted_together", few_together)
    rng = random.Random(6)
    common = passages(rng, 1)[0] + passages(rng, 1)[0]
    around = [passages(rng, 1)[0] + common + passages(rng, 1)[0] for _ in range(60)]
    check_removal(spark, around + around[:3] * 20 + made_texts(7, 40))


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id int, text string")).count() == 0

"""Elias-Fano sequences and the language model against plain counting."""

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm import ngram_model
from clickloom.llm.eliasfano import EliasFano
from clickloom.llm.ngram_model import DISCOUNT, _restored, _squeezed, answers, score, train


@pytest.mark.parametrize("n, top", [(0, 1), (1, 1), (1, 2**62), (5, 3), (1000, 50), (1000, 10**6), (70000, 2**62), (64, 64)])
def test_sequences_give_values_and_successors(n, top):
    rng = np.random.default_rng(n)
    values = np.sort(rng.integers(0, top, n)).astype(np.uint64)
    packed = EliasFano(EliasFano.encode(values))
    assert (packed.get(np.arange(n)) == values).all()
    assert (packed.values() == values).all()
    wanted = np.concatenate([values, values + np.uint64(1), rng.integers(0, top + 5, 500).astype(np.uint64), np.array([0, 2**62 + 9], np.uint64)])
    assert (packed.successor(wanted) == np.searchsorted(values, wanted)).all()


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def plain_scores(learned, text, order):
    """The same model by dictionaries, with exact instead of stored probabilities."""
    words = Counter(t for x in learned for t in tokens(x))
    n, v = sum(words.values()), len(words)
    after = defaultdict(Counter)
    for x in learned:
        own = [None, *tokens(x)]
        for k in range(2, order + 1):
            for i in range(len(own) - k + 1):
                after[tuple(own[i : i + k - 1])][own[i + k - 1]] += 1
    base = total = 0.0
    own = [None, *tokens(text)]
    for i in range(1, len(own)):
        p = (words[own[i]] + 1) / (n + v + 1)
        base += math.log10(p)
        for k in range(1, order):
            context = tuple(own[i - k : i])
            if i - k < 0 or context not in after:
                break
            seen = sum(after[context].values())
            kept = {w: (c - DISCOUNT) / seen for w, c in after[context].items()}
            p = kept.get(own[i], 0.0) + (1 - sum(kept.values())) * p
        total += math.log10(p)
    return len(own) - 1, sum(words[t] > 0 for t in own[1:]), base, total


@pytest.mark.parametrize("order, parts", [(2, 1), (3, 5)])
def test_scores_equal_plain_counting(spark, order, parts):
    rng = random.Random(3)
    vocabulary = ["the", "The", "a", "b\x0bc", "Été", "zz.", "x" * 30, "q"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice(" \n") for _ in range(n))
    learned = [text(rng.randint(0, 60)) for _ in range(50)] + [None, "", "the a b", text(5000)]
    held = [text(12), None, "", "new words only", "the a new the a", "\x1c"]
    frame = lambda texts: spark.createDataFrame(list(enumerate(texts)), "i long, text string").repartition(3)
    got = {r["i"]: r for r in score(frame(held), train(frame(learned), order=order, parts=parts)).collect()}
    for i, x in enumerate(held):
        n, known, base, total = plain_scores(learned, x, order)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (n, known)
        assert got[i]["base_score"] == pytest.approx(base)
        assert got[i]["score"] == pytest.approx(total, abs=0.01 * n)


def test_word_pairs_and_triples_seen_once_count(spark):
    frame = lambda texts: spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, text string")
    # All words are seen once, so only longer n-grams can tell the texts apart.
    held = frame(["a b c", "a b f", "a e c"])
    triple, pair, none = (r["score"] for r in score(held, train(frame(["a b c", "d e f"]))).orderBy("i").collect())
    assert triple > pair + 0.1 and pair > none + 0.1


def test_answers_come_back_by_block_and_not_by_text(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(30)) for _ in range(2000)]
    docs = spark.createDataFrame([(t,) for t in texts + texts[:500]], "text string").coalesce(1)
    model = train(docs, parts=9)
    assert score(docs, model).count() == 2500
    # One row for each part, and one for the texts themselves.
    assert answers(docs, model).count() <= 10


@pytest.mark.parametrize("order", [3, 4])
def test_parts_share_what_follows_a_very_frequent_word(spark, order):
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(3000)}"
    texts = [" ".join(f"{word()} the {word()}" for _ in range(40)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, text string").repartition(3)
    model = train(docs, order=order, parts=24)
    sizes = [len(r["data"]) for r in model.grams.collect()]
    assert max(sizes) < sum(sizes) / 5
    held = [*texts[:5], "w1 the w2 the w3", "the the"]
    got = score(spark.createDataFrame(list(enumerate(held)), "i long, text string"), model).orderBy("i").collect()
    for r, x in zip(got, held, strict=True):
        n, _, _, total = plain_scores(texts, x, order)
        assert r["score"] == pytest.approx(total, abs=0.01 * n)


def test_a_part_is_added_up_without_holding_all_its_pieces():
    rng = np.random.default_rng(4)
    grams = np.sort(rng.integers(1, 1 << 20, 50_000))
    piece = [_squeezed(x) for x in (grams, grams % 1000 + 1, grams % 77 + 1, np.ones(len(grams)))]
    bodies = pa.chunked_array([pa.array([piece] * 100, pa.list_(pa.binary()))])
    tracemalloc.start()
    columns, counts = ngram_model._added_up(bodies)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (columns[0] == np.unique(grams)).all() and counts.sum() == 100 * len(grams)
    # All pieces unpacked would take 80 MB at four bytes a number.
    assert peak < 50e6


def test_empty_tables(spark):
    none = spark.createDataFrame([], "text string")
    one = spark.createDataFrame([("some text", "mine")], "text string, score string")
    assert score(one, train(none)).select("n_tokens", "n_known", "score").first() == (3, 0, 0.0)
    assert score(none, train(one)).count() == 0


def test_counts_beyond_four_bytes_are_kept():
    counts = np.array([1, 2**33, 7], dtype=np.uint64)
    totals = EliasFano(EliasFano.encode(np.concatenate([[0], np.cumsum(counts)])))
    assert (totals.get(np.arange(1, 4)) - totals.get(np.arange(3)) == counts).all()
    assert (_restored(pa.scalar(_squeezed(counts))) == counts).all()

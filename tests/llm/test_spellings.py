"""Spelling variants against a comparison of all pairs, on made-up words."""

import random
from collections import Counter

import pytest

from clickloom.llm import spellings


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(words):
    forms = {}
    for w, n in words.items():
        others = [o for o in words if near(w, o)]
        best = min(others, key=lambda o: (-words[o], o), default=None)
        forms[w] = (best if best and words[best] >= 10 * n else None, len(others))
    out = {}
    for w, (form, count) in forms.items():
        root = w
        while forms[root][0]:
            root = forms[root][0]
        out[w] = (form, root, words[w], count, form and words[form])
    return out


@pytest.mark.parametrize("shard_words", [10, 50_000])
def test_near_words_match_all_pairs(spark, shard_words):
    rng = random.Random(shard_words)
    words = {}
    for _ in range(40):
        base = "".join(rng.choice("abé") for _ in range(rng.choice([7, 8, 12])))
        for _ in range(12):
            at, extra = rng.randrange(len(base)), rng.choice("abéà")
            words[rng.choice([base[:at] + base[at + 1 :], base[:at] + extra + base[at:], base[:at] + extra + base[at + 1 :], base])] = 2 * 10 ** rng.randrange(6)
    words |= {"a" * 300: 2, "a" * 301: 50, "b" * 7: 3, "b" * 8: 30, "abcdefgh": 5}
    words = {w: n for w, n in words.items() if len(w) >= 6}
    got = spellings.group_spellings(spark.createDataFrame(list(words.items()), "word string, n long"), shard_words=shard_words)
    assert {r.word: tuple(r)[1:] for r in got.collect()} == plain(words)


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([("Straßen-STRASSEN, élevées1ÉLEVÉES",), ("strassen kurz élevées",), (None,), ("",), ("strassen" * 2,), ("stras",), ("sen",)], "text string")
    got = {r.word: r.n for r in spellings.count_words(docs, least_count=1).collect()}
    assert got == Counter({"straßen": 1, "strassen": 2, "élevées": 2, "ÉlevÉes": 1, "strassenstrassen": 1})


def test_empty_and_short_vocabularies(spark):
    words = lambda rows: spark.createDataFrame(rows, "word string, n long")
    assert spellings.group_spellings(words([])).isEmpty()
    with pytest.raises(ValueError):
        spellings.group_spellings(words([("short", 3)]))

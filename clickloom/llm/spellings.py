"""Spelling variants: words one edit away from a much more frequent word.

A word with one wrong letter still has one half right.  So every word is searched twice: once
with its first half matched exactly and the rest with one error, and once the same way
from its end.  Both searches run on the delimited vocabulary in the order of what stands
before each place: places that end the same string are neighbours there, so a
string is a range of ranks, and one more letter turns it into another range.  One index reads words
forward, the other backward; each task holds the words that share three letters at that end.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.frames import saved
from clickloom.llm.words import text_slices

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH, LEAST_COUNT = 7, 2
#: How much more frequent a word must be to count as the right form of another.
FORM_RATIO = 10
#: Words that one task searches, and error places that it looks at together.
SHARD_WORDS, PLACES = 20_000, 100_000
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000


def count_words(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): runs of letters of a text column with A-Z in small letters, and how often they occur.

    Shorter and rarer words are left out.  A null text has no words.
    """
    word = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        told = lambda: pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})
        for batch in batches:
            for _, data, _ in text_slices(batch, "text"):
                seen.update(word.findall(data.tobytes().lower().decode()))
                if len(seen) > COUNTED_WORDS:
                    yield told()
                    seen.clear()
        yield told()

    # Texts lie end to end in a slice; the line feed keeps words of two texts apart.
    counted = docs.select(F.concat(F.col(f"`{text}`"), F.lit("\n")).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class PrefixRanks:
    """Words as ranges of ranks: an index that is extended by one letter at a time.

    ``letters`` holds every word after a 0, ``heads`` the places of these zeros.  A place's rank is
    its position in the order of the strings that end there, read backward to the 0.
    """

    def __init__(self, letters: np.ndarray, heads: np.ndarray):
        n = len(letters)
        self.letters, self.heads, self.n = letters, heads, n + 1
        self.owner = np.cumsum(letters == 0) - 1
        depth = np.arange(n) - heads[self.owner]
        #: Places whose words agree up to there share a class.
        _, self.node = np.unique(letters, return_inverse=True)
        reach, classes = 1, 0
        while reach <= depth.max(initial=0) and self.node.max() >= classes:
            classes = self.node.max() + 1
            before = np.where(depth >= reach, self.node[np.maximum(np.arange(n) - reach, 0)] + 1, 0)
            _, self.node = np.unique(self.node * (n + 1) + before, return_inverse=True)
            reach *= 2
        self.order = np.argsort(self.node, kind="stable")
        self.bounds = np.searchsorted(self.node[self.order], np.arange(self.node.max(initial=0) + 2))
        follows = np.append(letters[1:], 0)[self.order]
        ranked = np.argsort(follows, kind="stable")
        #: Ranks by the letter that follows, as one sorted array of letter and rank.
        self.following = follows[ranked] * self.n + ranked
        alphabet = np.arange(letters.max(initial=0) + 2)
        self.shift = np.searchsorted(letters[self.order], alphabet) - np.searchsorted(self.following, alphabet * self.n)
        inner = np.flatnonzero(np.append(letters[1:], 0))
        self.edges = np.unique(self.node[inner] * self.n + self.node[inner + 1])
        self.edge_letter = letters[self.order[self.bounds[self.edges % self.n]]]

    def extended(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of the strings with one more letter; empty where no word goes on so."""
        at = letter * self.n
        return np.searchsorted(self.following, at + low) + self.shift[letter], np.searchsorted(self.following, at + high) + self.shift[letter]

    def whole(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which ranges hold a whole word, and these words."""
        at = np.searchsorted(self.following, low)
        ends = self.following[np.minimum(at, len(self.following) - 1)] < high
        return ends, self.owner[self.order[self.following[at[ends]]]]


def one_error(index: PrefixRanks, exact: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word, other) of ``words`` and all words that differ by one edit after ``exact`` letters."""
    starts = index.heads[words] + 1
    ends = np.append(index.heads, len(index.letters))[words + 1]
    count = ends - starts - exact[words] + 1
    word = np.repeat(words, count)
    place = np.repeat(starts + exact[words] - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
    end = np.repeat(ends, count)
    letter = np.append(index.letters, 0)
    here = np.where(place < end, letter[np.minimum(place, len(index.letters))], 0)
    after = np.where(place + 1 < end, letter[np.minimum(place + 1, len(index.letters))], 0)
    node = index.node[place - 1]

    # One letter too many: of equal neighbours only the last is left out.
    less = np.flatnonzero((here != 0) & (here != after))
    # Another letter, or one more; before an equal letter it would be the same as after it.
    first = np.searchsorted(index.edges, node * index.n)
    fan = np.searchsorted(index.edges, (node + 1) * index.n) - first
    source = np.repeat(np.arange(len(place)), fan)
    edge = np.repeat(first - np.concatenate([[0], np.cumsum(fan)[:-1]]), fan) + np.arange(fan.sum())
    new = index.edge_letter[edge] != here[source]
    source, child = source[new], (index.edges % index.n)[edge[new]]
    other = here[source] != 0

    at = np.concatenate([less, source[other], source])
    reached = np.concatenate([node[less], child[other], child])
    to = np.concatenate([place[less] + 1, place[source[other]] + 1, place[source]])
    low, high = index.bounds[reached], index.bounds[reached + 1]
    found = []
    while len(at):
        done = to == end[at]
        whole, others = index.whole(low[done], high[done])
        found.append((word[at[done][whole]], others))
        at, to, low, high = (x[~done] for x in (at, to, low, high))
        low, high = index.extended(low, high, index.letters[to])
        alive = low < high
        at, to, low, high = at[alive], to[alive] + 1, low[alive], high[alive]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _search(table: pa.Table) -> pa.Table:
    """For each word of a shard: how many near words this side finds, and the most frequent of them."""
    table = table.combine_chunks().sort_by("word")
    backward = table["backward"][0].as_py()
    words, n = table["word"].combine_chunks(), np.asarray(table["n"])
    text = np.frombuffer(("\0" + "\0".join(words.to_pylist())).encode("utf-32-le"), np.uint32)
    alphabet, letters = np.unique(text, return_inverse=True)
    heads = np.flatnonzero(letters == 0)
    lengths = np.diff(np.append(heads, len(letters))) - 1
    if backward:
        place = np.arange(len(letters)) - np.repeat(heads, lengths + 1)
        letters = letters[np.repeat(heads, lengths + 1) + np.where(place, np.repeat(lengths + 1, lengths + 1) - place, 0)]
    half = lengths // 2
    index = PrefixRanks(letters, heads)
    exact = lengths - half if backward else half
    chunks = np.cumsum(lengths - exact + 1) // PLACES
    pairs = [one_error(index, exact, np.flatnonzero(chunks == k)) for k in range(chunks[-1] + 1)]
    word, other = (np.concatenate(x) for x in zip(*pairs))
    if backward:
        # Words that agree in the first half were found from the front.
        agree = np.minimum(lengths[word], lengths[other]) >= half[word]
        left = np.flatnonzero(agree)
        for k in range(half.max()):
            left = left[half[word[left]] > k]
            if not len(left):
                break
            last = lambda w: letters[heads[w] + lengths[w] - k]
            same = last(word[left]) == last(other[left])
            agree[left[~same]] = False
            left = left[same]
        word, other = word[~agree], other[~agree]
    ranked = np.lexsort((other, -n[other], word))
    word, other = word[ranked], other[ranked]
    best = np.flatnonzero(np.diff(word, prepend=-1))
    form = np.full(len(n), -1)
    form[word[best]] = other[best]
    known = form >= 0
    return pa.table({
        "word": words, "n": table["n"], "n_near": np.bincount(word, minlength=len(n)),
        "form": words.take(pa.array(form, mask=~known)), "form_n": pa.array(n[form], mask=~known),
    })


def group_spellings(words: DataFrame, ratio: int = FORM_RATIO, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for a vocabulary of distinct words and their counts.

    Words are near if one inserted, deleted or replaced code point is all that differs.  n_near
    counts the near words.  A word's form is its most frequent near word (ties: the first in
    code-point order) if that is at least ``ratio`` times as frequent, else null; root is where
    following the forms ends.  Rows with a null word or fewer than six letters give an error, as their
    halves are too short; an empty vocabulary gives no rows.
    """
    known = saved(words.select("word", "n"), "vocabulary")
    size, most, shortest = known.agg(F.count("*"), F.max("n"), F.min(F.coalesce(F.length("word"), F.lit(0)))).first()
    if size and shortest < 6:
        raise ValueError("words need at least six letters")
    ends = F.explode(F.array(F.struct(F.lit(False).alias("backward"), F.left("word", F.lit(3)).alias("end")), F.struct(F.lit(True).alias("backward"), F.right("word", F.lit(3)).alias("end"))))
    shard = F.pmod(F.xxhash64("side.end"), F.lit(1 + size // shard_words))
    sides = known.select("word", "n", ends.alias("side")).select("word", "n", "side.backward", shard.alias("shard"))
    found = sides.groupBy("backward", "shard").applyInArrow(_search, "word string, n long, n_near long, form string, form_n long")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("rank"), "form")))
    near = found.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    right = -F.col("best.rank") >= ratio * F.col("n")
    forms = saved(near.select("word", F.when(right, F.col("best.form")).alias("form"), "n", "n_near", F.when(right, -F.col("best.rank")).alias("form_n")), "spellings")

    # Each form is ``ratio`` times as frequent, so chains are short; every pass doubles the steps taken.
    steps = forms.where("form is not null").select(F.col("word").alias("from"), F.col("form").alias("root"))
    longest = 0
    while size and ratio > 1 and most >= ratio ** (longest + 1):
        longest += 1
    for _ in range(max(longest - 1, 0).bit_length()):
        on = steps.select(F.col("from").alias("root"), F.col("root").alias("further"))
        steps = steps.join(on, "root", "left").select("from", F.coalesce("further", "root").alias("root"))
    return forms.join(steps, F.col("word") == F.col("from"), "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Packing against the tokenizer itself and the least number of sequences, on made-up texts."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickloom.llm import packing


def squared_fill(plan):
    return sum(sum(c) ** 2 * n for c, n in plan.items())


def least_bins(lengths, capacity):
    """Fewest bins by trying every place for every document."""
    best = [len(lengths)]

    def place(i, room):
        if len(room) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(room)
            return
        for r in {r for r in room if r >= lengths[i]}:
            k = room.index(r)
            place(i + 1, [*room[:k], r - lengths[i], *room[k + 1 :]])
        place(i + 1, [*room, capacity - lengths[i]])

    place(0, [])
    return best[0]


def test_exchanges_keep_documents_and_save_bins():
    rng = random.Random(4)
    saved = left = 0
    for _ in range(150):
        lengths = sorted((rng.randrange(8, 50) for _ in range(9)), reverse=True)
        first = packing.best_fit(Counter(lengths), 100)
        plan = packing.exchange(first, 100)
        for p in (first, plan):
            assert Counter(x for c, n in p.items() for x in c * n) == Counter(lengths) and max(map(sum, p)) <= 100
        assert squared_fill(plan) >= squared_fill(first)
        saved += first.total() - plan.total()
        left += plan.total() - least_bins(lengths, 100)
    assert saved > 0 and left <= 2


def test_one_for_one_exchange_empties_a_bin():
    # 6+3 and 4+4 have room for 1 and 2; with 6+4 and 4+3, the last 3 fits too.
    plan = packing.exchange(Counter({(6, 3): 5, (4, 4): 5, (3,): 5}), 10)
    assert plan == Counter({(6, 4): 5, (4, 3, 3): 5})


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def test_pieces_hold_the_tokens_and_sequences_have_no_gaps(spark, tokenizer):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["wörd", "it's", "  ", "42", "\n\n", "東京", "<|endoftext|>"], k=rng.choice([1, 50, 700, 3_000]))) for _ in range(60)]
    texts += [None, "", " " * 30_000 + "end", "same text"] + ["same text"] * 40
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = packing.pack_pieces(packing.cut_documents(docs)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in enumerate(texts):
        own = sorted(by_doc[doc_id], key=lambda r: r.piece)
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], np.uint32)
        assert b"".join(r.ids for r in own) == ids.tobytes()
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert all(r.length == 1024 for r in own[1:]) and len(own) == -(-len(ids) // 1024)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 1024) + 1


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_pieces(packing.cut_documents(docs)).isEmpty()
    pieces = spark.createDataFrame([(5, "x", None), (5, "x", None)], "length long, Offset string, other int")
    packed = packing.pack_pieces(pieces, 10)
    assert packed.columns == ["length", "other", "sequence_id", "offset"]
    assert sorted((r.sequence_id, r.offset) for r in packed.collect()) == [(0, 0), (0, 5)]

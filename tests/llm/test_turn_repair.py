"""Conversation repair against a plain search over all edits, on made-up turns."""

import itertools
import random
import re

import numpy as np

from clickloom.llm import turn_repair
from tests.llm.plain_repair import plain_repair

SOUND = re.compile(r"(s?(ua)+)?")


def every_edit(symbols):
    """Least (cost, letters) over all ways to edit a few turns, with up to two inserts at each place."""
    gaps = ["", "u", "a", "ua", "au"]
    best = None
    for inserts in itertools.product(gaps, repeat=len(symbols) + 1):
        for edits in itertools.product("KUAD", repeat=len(symbols)):
            cost, letters, roles = 3 * len(inserts[0]), "I" * len(inserts[0]), inserts[0]
            for (initial, fault), edit, more in zip(symbols, edits, inserts[1:]):
                if fault == "gone" and edit != "D":
                    break
                cost += {"K": 0, "D": 4}.get(edit, 3) + (3 if fault == "truncated" and edit != "D" else 0) + 3 * len(more)
                letters += edit.translate(str.maketrans("UA", "RR")) + "I" * len(more)
                roles += {"K": initial, "D": ""}.get(edit, edit.lower()) + more
            else:
                if SOUND.fullmatch(roles) and (best is None or (cost, letters) < best):
                    best = cost, letters
    return best


def code(initial, fault):
    return turn_repair.GONE if fault == "gone" else "sua".find(initial) % 4 + (4 if fault == "truncated" else 0)


def test_edits_match_a_search_over_all_edits():
    kinds = [(i, f) for i in "suax" for f in ("", "truncated")] + [("u", "gone")]
    cases = list(itertools.product(kinds, repeat=2)) + random.Random(3).sample(list(itertools.product(kinds, repeat=3)), 12)
    rows = np.cumsum([0, *map(len, cases)])
    cost, letters = turn_repair.cheapest_edits(np.array([code(*k) for c in cases for k in c]), rows)
    for i, case in enumerate(cases):
        own = "".join(letters[rows[i] : rows[i + 1]]).translate(str.maketrans("uaUA", "IIRR"))
        assert (cost[i], own) == every_edit(case), case


def test_long_and_short_conversations_match_plain_repair(spark):
    rng = random.Random(11)
    texts = ["Yes.", "No!", "cut off", "", " \t", "Why? ", None]
    turns = []
    for conv in range(120):
        n = rng.choice([1, 2, 5, 9, 40]) if conv else 3_000
        for i in range(n):
            turn = rng.choice([i, i, i, i + 1, None]) if conv % 3 else i
            text = rng.choice(texts)
            turns.append((conv if conv != 1 else None, turn, rng.choice(["system", "user", "assistant", "assistant", "user", "tool", None]), text and text.replace("Yes", f"Yes {rng.randrange(n)}")))
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    by_conv = {}
    for conv, *row in turns:
        by_conv.setdefault(conv, []).append(row)
    got = {r.conv_id: r for r in turn_repair.repair_conversations(frame.withColumn("piece", frame.turn).withColumn("Key", frame.text)).collect()}
    assert got.keys() == by_conv.keys()
    for conv, rows in by_conv.items():
        r = got[conv]
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [(t.role, t.text) for t in r.turns]) == plain_repair(rows), conv


def test_empty_table_gives_no_rows(spark):
    assert turn_repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()

"""Repair of conversation structure: the cheapest edits that make turns alternate.

A sound conversation is an optional system turn and then pairs of a user and an assistant
turn, or nothing.  Turns may be kept, given another role, deleted, or inserted without text.
Each turn counts only by its symbol: the initial of its role and its fault.  What the rest
of a conversation costs from each state of that pattern is a vector of four numbers, and up to
a common summand there are only a few such vectors.  So the step over any block of symbols
is worked out once, and conversations are processed block by block through a table, from
their last block to the first.  Tracing back then meets the edits in reading order, which lets
it take the least letter wherever several edits cost the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
#: Turns that one row holds together with their texts, by turn number.
PIECE_TURNS = 1024
BLOCK = 4

REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
_AFTER_INSERT = np.array([2, 2, 3, 2])
# Next state when a turn of initial s, u, a or another is kept; -1 where the pattern forbids it.
_AFTER_KEEP = np.array([[1, 2, -1, -1], [-1, 2, -1, -1], [-1, -1, 3, -1], [-1, 2, -1, -1]])
# Symbols: initial + 4 if truncated, a turn that must go, and padding.
GONE, PAD, SYMBOLS = 8, 9, 10
_FAR = 1 << 20


def _with_inserts(direct: list[int]) -> tuple[int, ...]:
    """Cheapest cost from each state when turns may be inserted first."""
    user = min(direct[2], INSERT + direct[3])
    return min(direct[0], INSERT + user), min(direct[1], INSERT + user), user, min(direct[3], INSERT + direct[2])


def _step(rest: tuple[int, ...], symbol: int) -> tuple[tuple[int, ...], list[tuple[str, int]]]:
    """Costs before a turn, given those after it, and each state's edits here and next state.

    Edits are letters: K keep, D delete, U or A give that role, u or a insert such a turn.
    """
    if symbol == PAD:
        return rest, [("", q) for q in range(4)]
    options: list[list[tuple[int, str, str, int]]] = []
    for q in range(4):
        own = [(DELETE + rest[q], "D", "D", q)]
        if symbol != GONE:
            more = UNFINISHED if symbol >= 4 else 0
            kept, turned = int(_AFTER_KEEP[q][symbol % 4]), int(_AFTER_INSERT[q])
            own.append((REROLE + more + rest[turned], "R", "UA"[turned - 2], turned))
            if kept >= 0:
                own.append((more + rest[kept], "K", "K", kept))
        options.append(own)
    costs = _with_inserts([min(own)[0] for own in options])

    def edits(q: int) -> tuple[str, int]:
        to = int(_AFTER_INSERT[q])
        choices = [(audit, letter, end) for cost, audit, letter, end in options[q] if cost == costs[q]]
        if INSERT + costs[to] == costs[q]:
            choices.append(("I", "ua"[to - 2], -1))
        _, letter, end = min(choices)
        if end >= 0:
            return letter, end
        later, end = edits(to)
        return letter + later, end

    return costs, [edits(q) for q in range(4)]


@lru_cache(maxsize=1)
def tables() -> dict[str, np.ndarray]:
    """Transitions of normalised cost vectors over single symbols and over every block of them."""
    last = _with_inserts([0, _FAR, _FAR, 0])
    vectors, nexts, rises, states = [last], [], [], []
    texts: dict[str, int] = {}
    for vector in vectors:
        row = [_step(vector, s) for s in range(SYMBOLS)]
        for costs, _ in row:
            low = tuple(c - min(costs) for c in costs)
            if low not in vectors:
                vectors.append(low)
        nexts.append([vectors.index(tuple(c - min(costs) for c in costs)) for costs, _ in row])
        rises.append([min(costs) for costs, _ in row])
        states.append([[(texts.setdefault(t, len(texts)), q) for t, q in found] for _, found in row])
    step, rise, traced = np.array(nexts), np.array(rises), np.array(states)
    blocks = np.arange(SYMBOLS**BLOCK)
    at = np.repeat(np.arange(len(vectors))[:, None], len(blocks), axis=1)
    total = np.zeros_like(at)
    for k in range(BLOCK):
        symbol = blocks // SYMBOLS**k % SYMBOLS
        total += rise[at, symbol]
        at = step[at, symbol]
    return {
        "step": step, "block_step": at.astype(np.int32), "block_rise": total.astype(np.int32), "vectors": np.array(vectors),
        "edits": traced[..., 0], "state": traced[..., 1], "texts": np.array(list(texts), dtype=object),
    }


def cheapest_edits(symbols: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cost of each conversation and the edits at each of its turns.

    ``symbols`` holds the turns of all conversations one after another, ``rows`` their offsets.
    """
    t = tables()
    counts = np.diff(rows)
    blocks = -(-counts // BLOCK)
    first = np.concatenate([[0], np.cumsum(blocks)])
    padded = np.full(first[-1] * BLOCK, PAD)
    place = np.repeat(first[:-1] * BLOCK - rows[:-1], counts) + np.arange(len(symbols))
    padded[place] = symbols
    grid = padded.reshape(-1, BLOCK)
    codes = grid @ (SYMBOLS ** np.arange(BLOCK)[::-1])

    longest = np.argsort(-blocks, kind="stable")
    upto = np.searchsorted(-blocks[longest], -np.arange(blocks.max(initial=0)), side="left")
    at, cost = np.zeros(len(counts), dtype=np.int64), np.zeros(len(counts), dtype=np.int64)
    after = np.zeros(len(codes), dtype=np.int64)
    for k, n in enumerate(upto):
        own = longest[:n]
        block = first[own + 1] - 1 - k
        after[block] = at[own]
        cost[own] += t["block_rise"][at[own], codes[block]]
        at[own] = t["block_step"][at[own], codes[block]]
    cost += t["vectors"][at, 0]

    rest = np.zeros_like(grid)
    for k in reversed(range(BLOCK)):
        rest[:, k] = after
        after = t["step"][after, grid[:, k]]
    rest = rest.reshape(-1)[place]
    longest = np.argsort(-counts, kind="stable")
    upto = np.searchsorted(-counts[longest], -np.arange(counts.max(initial=0)), side="left")
    state, edits = np.zeros(len(counts), dtype=np.int64), np.zeros(len(symbols), dtype=np.int64)
    for k, n in enumerate(upto):
        own = longest[:n]
        turn = rows[own] + k
        where = rest[turn], symbols[turn], state[own]
        edits[turn], state[own] = t["edits"][where], t["state"][where]
    letters = t["texts"][edits]
    # A conversation that ends after a system or user turn gets what its last pair lacks.
    ends = np.flatnonzero(counts)
    letters[rows[ends + 1] - 1] += np.array(["", "ua", "a", ""], dtype=object)[state[ends]]
    return cost, letters


def _marks(text: Column, role: Column) -> Column:
    """Role initial as 0 to 3, plus 4 for a truncated text, or 8 for a blank one."""
    end = F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))
    initial = F.left(role, F.lit(1))
    code = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return (code + F.when(end == "", 8).when(~end.isin(".", "!", "?"), 4).otherwise(0)).cast("int")


def turn_pieces(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Turns in order, in pieces: (key, piece, turns), with key a struct that holds conv_id.

    Turns are ordered by number, null first; turns that share a number by role, then text.
    A null role or text is one space.
    """
    spoken = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" "))
    number = F.col(f"`{turn}`").cast("long")
    part = F.struct(number.alias("turn"), spoken(role).alias("role"), spoken(text).alias("text"))
    piece = F.coalesce(F.floor(number / F.lit(PIECE_TURNS)), F.lit(-(1 << 62)))
    return turns.groupBy(F.struct(F.col(f"`{conversation}`").alias("conv_id")).alias("key"), piece.alias("piece")).agg(
        F.sort_array(F.collect_list(part)).alias("turns")
    )


def plan_repairs(pieces: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost of its repair and the edits of every piece.

    gaps counts missing turn numbers; blank, duplicate and truncated count turns by their first
    fault, a duplicate being a turn whose role and text were seen before; illegal counts
    neighbours that may not follow each other.  audit has one letter per edit, in order: K keep,
    R new role, D delete, I insert.  Only some 50 bytes a turn are brought together here, no texts.
    """
    told = F.transform("turns", lambda t, i: F.struct(
        F.col("piece"), i.alias("i"), t["turn"].alias("turn"), _marks(t["text"], t["role"]).alias("mark"),
        F.xxhash64(t["role"], t["text"]).alias("one"), F.xxhash64(t["text"], t["role"]).alias("two"),
    ))
    whole = pieces.select("key", told.alias("told")).groupBy("key").agg(F.sort_array(F.flatten(F.collect_list("told"))).alias("told"))
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    key = whole.schema["key"].dataType.simpleString()

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["told"]
            rows = np.asarray(lists.offsets, dtype=np.int64)
            rows, flat = rows - rows[0], lists.flatten()
            piece, mark, one, two = (np.asarray(flat.field(n)) for n in ("piece", "mark", "one", "two"))
            turn = flat.field("turn")
            known, turn = np.asarray(turn.is_valid()), np.asarray(turn.fill_null(0))
            owner = np.repeat(np.arange(len(batch)), np.diff(rows))
            count = lambda which: np.bincount(owner[which], minlength=len(batch))

            alike = np.lexsort((np.arange(len(one)), two, one, owner))
            again = np.zeros(len(one), dtype=bool)
            again[alike[1:]] = np.all([x[alike[1:]] == x[alike[:-1]] for x in (owner, one, two)], axis=0)
            blank = mark >= 8
            duplicate, truncated = again & ~blank, ~again & ~blank & (mark >= 4)
            beside = owner[1:] == owner[:-1]
            initial = mark % 4
            legal = np.isin(initial[:-1] * 4 + initial[1:], [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1])
            # Nulls come first, so known turn numbers are in order and each first one is new.
            new = known.copy()
            new[1:] &= ~(beside & known[:-1] & (turn[1:] == turn[:-1]))
            span = np.zeros(len(batch), dtype=np.int64)
            some = count(known) > 0
            head = rows[1:] - count(known)
            span[some] = turn[rows[1:][some] - 1] - turn[head[some]] + 1
            cost, letters = cheapest_edits(np.where(blank | duplicate, GONE, mark), rows)

            starts = np.flatnonzero(np.concatenate([[True], ~beside | (piece[1:] != piece[:-1])]))[: len(one)]
            edits = pa.ListArray.from_arrays(pa.array(np.append(starts, len(one)), pa.int32()), pa.array(letters, pa.string()))
            parts = pa.StructArray.from_arrays([pa.array(piece[starts]), edits], ["piece", "edits"])
            values = [span - count(new), count(blank), count(duplicate), count(truncated), count(np.append(~legal & beside, False)), cost]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], *[pa.array(v, pa.int64()) for v in values], pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, rows), pa.int32()), parts)],
                ["key", *numbers, "pieces"],
            )

    planned = whole.mapInArrow(plan, f"key {key}, {', '.join(f'{n} long' for n in numbers)}, pieces array<struct<piece: long, edits: array<string>>>")
    edits = F.array_join(F.flatten(F.transform("pieces", lambda p: p["edits"])), "")
    return planned.select("key", *numbers, F.translate(edits, "uaUA", "IIRR").alias("audit"), "pieces")


def repair_turns(pieces: DataFrame, plans: DataFrame) -> DataFrame:
    """(key, piece, turns): every piece after its edits, each turn with role, text and its edit's letter."""
    edits = plans.select("key", F.explode("pieces").alias("p")).select("key", "p.piece", "p.edits")
    user, assistant, nothing = F.lit("user"), F.lit("assistant"), F.lit("")

    def turned(t: Column, letter: Column) -> Column:
        role = F.when(F.lower(letter) == "u", user).when(F.lower(letter) == "a", assistant).otherwise(t["role"])
        text = F.when(letter.isin("u", "a"), nothing).otherwise(t["text"])
        return F.struct(role.alias("role"), text.alias("text"), F.translate(letter, "uaUA", "IIRR").alias("edit"))

    one = lambda t, letters: F.transform(F.filter(F.split(letters, ""), lambda c: ~c.isin("D", "")), lambda c: turned(t, c))
    return pieces.join(edits, ["key", "piece"]).select("key", "piece", F.flatten(F.zip_with("turns", "edits", one)).alias("turns"))


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: faults, cost and audit as in ``plan_repairs``, and its repaired turns.

    Each repaired turn has a role, a text and the letter of its edit.  An empty table gives no
    rows; turns without a conversation id are one conversation; other columns are ignored.
    """
    pieces = turn_pieces(turns, conversation, turn, role, text)
    plans = plan_repairs(pieces)
    whole = repair_turns(pieces, plans).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("piece", "turns"))).alias("parts"))
    return plans.drop("pieces").join(whole, "key").select("key.conv_id", *plans.columns[1:-1], F.flatten(F.transform("parts", lambda p: p["turns"])).alias("turns"))

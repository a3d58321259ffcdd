"""Chat formatting in Spark expressions: turns in, one training text per conversation out.

A formatted conversation is a row of blocks, one for each run of turns by the same role:

    <s>[ROLE]role[TEXT]first text[NEXT]second text</s>

Texts and roles are escaped so that no marker can appear inside them: every ``[`` becomes
``[[]`` and every ``<`` becomes ``<<>``.  Markers are found again by their exact spelling,
and unescaping gives back the turns as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, ROLE, TEXT, NEXT, CLOSE = "<s>", "[ROLE]", "[TEXT]", "[NEXT]", "</s>"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("["), F.lit("[[]")), F.lit("<"), F.lit("<<>"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<<>"), F.lit("<")), F.lit("[[]"), F.lit("["))


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, the formatted text and the ranges to train on.

    Turns are ordered by turn number; turns that share a number by role, then text.
    Repeated rows are repeated turns.  A null text or role is empty, a null turn number comes
    first, and rows without a conversation id form one conversation.  Neighbouring turns of
    one role share a block.  loss_ranges holds start and end (code points, end exclusive) of
    every text by ``trained_role`` in the formatted text.  An empty table gives no rows.
    """
    blank = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    part = F.struct(F.col(f"`{turn}`").alias("turn"), escaped(blank(role)).alias("role"), escaped(blank(text)).alias("text"))
    grouped = turns.groupBy(F.col(f"`{conversation}`").alias("conv_id")).agg(F.sort_array(F.collect_list(part)).alias("turns"))
    place = F.transform("turns", lambda t, i: F.struct(t["role"].alias("role"), t["text"].alias("text"), i.alias("i")))
    headed = F.transform(place, lambda t: F.struct(
        F.when((t["i"] > 0) & (F.get("turns", t["i"] - 1)["role"] == t["role"]), F.lit(NEXT))
        .otherwise(F.concat(F.when(t["i"] > 0, F.lit(CLOSE)).otherwise(F.lit("")), F.lit(OPEN + ROLE), t["role"], F.lit(TEXT))).alias("head"),
        t["text"].alias("text"), t["role"].alias("role"),
    ))
    parts = grouped.select("conv_id", headed.alias("parts"))
    joined = F.concat(F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"])), ""), F.lit(CLOSE))
    first = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start: long, end: long>>").alias("ranges"))

    def extend(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["head"])
        end = start + F.length(p["text"])
        own = F.when(p["role"] == escaped(F.lit(trained_role)), F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(F.array().cast("array<struct<start: long, end: long>>"))
        return F.struct(end.alias("at"), F.concat(state["ranges"], own).alias("ranges"))

    return parts.select("conv_id", joined.alias("formatted"), F.aggregate("parts", first, extend, lambda s: s["ranges"]).alias("loss_ranges"))


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Read the turns and the trained text back from formatted conversations.

    Adds turns (role and text of each turn, in order) and loss_text (all trained texts, one
    after another), both without escapes.
    """
    blocks = F.slice(F.split("formatted", OPEN + r"\[ROLE\]"), F.lit(2), F.size(F.split("formatted", OPEN + r"\[ROLE\]")))

    def turns_of(block: Column) -> Column:
        role = F.substring_index(block, TEXT, 1)
        body = F.substring(block, F.length(role) + len(TEXT) + 1, F.length(block) - F.length(role) - len(TEXT) - len(CLOSE))
        return F.transform(F.split(body, r"\[NEXT\]"), lambda t: F.struct(unescaped(role).alias("role"), unescaped(t).alias("text")))

    trained = F.transform("loss_ranges", lambda r: unescaped(F.substring("formatted", (r["start"] + 1).cast("int"), (r["end"] - r["start"]).cast("int"))))
    return formatted.withColumns({"turns": F.flatten(F.transform(blocks, turns_of)), "loss_text": F.array_join(trained, "")})

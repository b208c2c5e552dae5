"""Conversations as single training strings with a loss mask.

Template: ``<|role:ROLE|>`` opens a block, its turns follow with ``<|turn|>``
between them, and ``<|end|>`` closes it.  Adjacent turns of one role share a
block.  Control strings all start with ``<|``; a backslash is put between
the two characters wherever a text holds them, so a text can't forge a turn,
and any text comes back unchanged.

Everything is a Spark SQL expression.  A formatted conversation is one
string, so one conversation is the unit that has to fit a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"

_OPEN, _NEXT, _CLOSE = "<|role:", "<|turn|>", "<|end|>\n"


def escaped(text: Column) -> Column:
    """The text with ``<|`` broken up; ``<\\|`` gains a backslash too, to stay distinct."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Per conversation: conv_id, ``formatted`` and ``loss_spans``.

    Turns are ordered by turn number, a null one first; equal numbers by role and
    text.  Repeated rows are turns of their own.  Null texts and roles count as empty.
    ``loss_spans`` lists (start, length) in characters, from 0, of every
    assistant text in ``formatted``.  Rows without conv_id form one
    conversation; an empty table gives no rows.
    """
    turns = conversations.select(
        "conv_id", F.struct(
            "turn", F.coalesce("role", F.lit("")).alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("text")
        ).alias("t")
    ).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def piece(turn: Column, i: Column) -> Column:
        before = F.get(F.col("turns"), i - 1)
        opening = F.concat(F.lit(_OPEN), F.url_encode(turn["role"]), F.lit("|>"))
        return F.struct(
            F.when(i == 0, opening).when(before["role"] == turn["role"], F.lit(_NEXT))
            .otherwise(F.concat(F.lit(_CLOSE), opening)).alias("mark"),
            turn["text"].alias("text"), (turn["role"] == LEARNED_ROLE).alias("learned"),
        )

    def extend(state: Column, p: Column) -> Column:
        start = state["at"] + F.char_length(p["mark"])
        length = F.char_length(p["text"])
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct(
            (start + length).alias("at"),
            F.when(p["learned"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return turns.select("conv_id", F.transform("turns", piece).alias("pieces")).select(
        "conv_id",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["text"])), ""), F.lit(_CLOSE)).alias("formatted"),
        F.aggregate("pieces", none, extend, lambda state: state["spans"]).alias("loss_spans"),
    )


def turns_of(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation was made from."""
    blocks = F.split(formatted, r"<\|end\|>\n")
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)

    def turns(block: Column) -> Column:
        role = F.url_decode(F.substring_index(F.substr(block, F.lit(len(_OPEN) + 1)), "|>", 1))
        texts = F.split(F.substr(block, F.instr(block, "|>") + 2), r"<\|turn\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(
        loss_spans, lambda s: unescaped(F.substr(formatted, s["start"] + 1, s["length"]))), "")

"""Formatting conversations for training, with Spark expressions only.

A turn becomes ``<|im_start|>ROLE<|im_sep|>TEXT<|im_end|>``.  Adjacent turns of
one role are merged into one, their texts divided by ``<|im_next|>``.  Control
strings that occur in a role or text get a backslash after their first
character, and lose it when read back, so that no text can pass for markup and
every turn can be recovered from the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, ROLE_END, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
#: Control strings of common chat templates, in the two halves that a backslash comes between.
_FIRST, _REST = r"([<\[])", r"(\|[A-Za-z0-9_]+\|>|/?s>|/?INST\]|</?SYS>>)"

#: Role whose texts a model learns to write.
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` with its control strings broken; one that is broken already is broken once more."""
    return F.regexp_replace(text, _FIRST + r"(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, _FIRST + r"\\(\\*)" + _REST, "$1$2$3")


def format_conversations(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``id_col, formatted, learned``: every conversation as one string.

    ``learned`` lists the texts under the loss mask in order, as
    ``struct<start, length>`` in code points of ``formatted``.  Turns are
    ordered by ``order_col``, nulls last, then by role and text; repeated rows
    are turns of their own.  A null role or text counts as empty.  A
    conversation has to fit one row, as its output does.
    """
    turn = F.struct(F.col(f"`{order_col}`").isNull().alias("unplaced"), F.col(f"`{order_col}`").alias("place"),
                    F.coalesce(F.col(f"`{role_col}`"), F.lit("")).alias("role"),
                    F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    turns = (turns.groupBy(F.col(f"`{id_col}`").alias("id"))
             .agg(F.array_sort(F.collect_list(turn)).alias("turns")))
    # The turns that begin a run of one role; a run ends where the next begins.
    begins = turns.withColumn("begins", F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"])))
    runs = begins.withColumn("runs", F.transform("begins", lambda at, k: F.struct(
        F.get("turns", at)["role"].alias("role"),
        F.transform(F.slice("turns", at + 1, F.coalesce(F.get("begins", k + 1), F.size("turns")) - at),
                    lambda t: escape(t["text"])).alias("texts"))))
    # Markup and texts alternate; only texts of the learned role are learned.
    piece = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    pieces = runs.select("id", F.flatten(F.transform("runs", lambda run: F.concat(
        F.flatten(F.transform(run["texts"], lambda text, k: F.array(
            piece(F.when(k == 0, F.concat(F.lit(START), escape(run["role"]), F.lit(ROLE_END)))
                  .otherwise(F.lit(NEXT)), F.lit(False)),
            piece(text, run["role"] == LEARNED_ROLE)))),
        F.array(piece(F.lit(END), F.lit(False)))))).alias("pieces"))
    spans = F.aggregate(
        "pieces",
        F.struct(F.lit(0).cast("long").alias("at"),
                 F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.char_length(p["text"])).alias("at"),
            F.when(p["learn"], F.concat(done["spans"], F.array(F.struct(
                done["at"].alias("start"), F.char_length(p["text"]).cast("long").alias("length")))))
            .otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    return pieces.select(F.col("id").alias(id_col),
                         F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
                         spans.alias("learned"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as ``array<struct<role, text>>``."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda block: block != "")

    def turns(block: Column) -> Column:
        parts = F.split(block, r"<\|im_sep\|>")
        role = unescape(F.substring(parts[0], len(START) + 1, 2**31 - 1))
        return F.transform(F.split(parts[1], r"<\|im_next\|>"),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(formatted: Column, learned: Column) -> Column:
    """All texts under the loss mask as they were before formatting, joined without a break."""
    return F.array_join(F.transform(learned, lambda span: unescape(
        F.substr(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")))), "")

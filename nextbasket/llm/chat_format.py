"""Chat conversations as training examples, one for each assistant turn.

A turn is written between markers, and marker strings inside roles and texts
are escaped so that they can be restored. Every assistant turn becomes an
example of its own: all turns before it as context, its text as the only part
to train on. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
REPLIES = "assistant"


def escape(text: Column) -> Column:
    """Double every backslash, then part every ``<|`` with a single one."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def training_examples(conversations: DataFrame) -> DataFrame:
    """One row for each assistant turn of ``conversations (conv_id, turn, role, text)``.

    Returns ``(conv_id, example, text, loss_start, loss_chars, whole)``: the
    formatted example, the code points at which its trainable reply starts and
    how many it has, and whether the example holds the whole conversation. A
    conversation that does not end with a reply gets a last example without a
    trainable part, so no turn is lost. Rows are put in order of turn, role and
    text, nulls first; null roles and texts are empty, repeated rows are turns
    of their own, rows without a conv_id are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    shown = F.replace(escape(role), F.lit("\n"), F.lit(LINE))
    turn = F.struct(F.col("turn").alias("turn"), role.alias("role"), escape(text).alias("text"), shown.alias("shown"))
    talks = conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")) \
        .withColumn("formatted", F.transform("turns", lambda t: F.concat(
            F.lit(START), t["shown"], F.lit("\n"), t["text"], F.lit(END + "\n"))))
    places = F.filter(F.sequence(F.lit(1), F.size("turns") + 1),
                      lambda i: F.coalesce(F.get("turns", i - 1)["role"] == REPLIES,
                                           F.element_at("turns", -1)["role"] != REPLIES))
    examples = talks.select("conv_id", "turns", "formatted", F.posexplode(places).alias("example", "place"))
    before = F.array_join(F.slice("formatted", 1, F.col("place") - 1), "")
    head, reply = F.lit(f"{START}{REPLIES}\n"), F.get("turns", F.col("place") - 1)["text"]
    return examples.select(
        "conv_id", "example", before.alias("_before"), reply.alias("_reply"),
        (F.col("place") >= F.size("turns")).alias("whole")).select(
        "conv_id", "example",
        F.when(F.col("_reply").isNull(), F.col("_before"))
        .otherwise(F.concat("_before", head, "_reply", F.lit(END + "\n"))).alias("text"),
        F.when(F.col("_reply").isNull(), F.length("_before")).otherwise(F.length(F.concat("_before", head))).alias("loss_start"),
        F.coalesce(F.length("_reply"), F.lit(0)).alias("loss_chars"), "whole")


def read_turns(text: Column) -> Column:
    """The turns of a formatted example, as an array of ``(role, text)``."""
    parts = F.slice(F.split(text, r"<\|im_start\|>", -1), 2, 1 << 30)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.replace(F.substring_index(p, "\n", 1), F.lit(LINE), F.lit("\n"))).alias("role"),
        unescape(F.substr(p, F.instr(p, "\n") + 1, F.length(p) - F.instr(p, "\n") - len(END) - 1)).alias("text")))


def trainable_text() -> Column:
    """The text under an example's loss mask, as it was before formatting."""
    return unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_chars")))

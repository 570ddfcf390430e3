"""Chat training examples: one per assistant reply, with all earlier turns as context.

A turn is written as ``<|role|>text</s>``.  Strings inside a text that a
tokenizer could take for control strings get an escape after their first
character, so a text cannot open or close a turn, and reading an example back
gives the exact texts.  Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE_END = "|>"
TURN_END = "</s>"
#: First characters of control strings: <|...|>, <s>, </s>, [INST], [/INST].
CONTROL = r"([<\[])(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Break up control strings; backslashes are marked too, so that it can be undone."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\s")), CONTROL, r"$1\\p")


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\p"), F.lit("")), F.lit("\\s"), F.lit("\\"))


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id``, ``example``, ``text``, ``loss_start``, ``loss_end``.

    ``text`` holds every turn up to and with the reply.  Characters from
    ``loss_start`` up to ``loss_end`` (from 0, the end excluded) are the reply,
    the only part to learn from.  A conversation that doesn't end in a reply
    has a last row with its whole text and nothing to learn from
    (``loss_start = loss_end``), so no turn is lost.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns go by ``turn``, equal ones by role and text, repeated rows
    stay.  Null roles and texts count as empty.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("|"), F.lit("\\b"))
    start = F.concat(F.lit("<|"), role, F.lit(ROLE_END))
    body = escape(F.coalesce("text", F.lit("")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")
    turns = (conversations.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("copy"))
             .withColumns({"opening": F.length(start), "formatted": F.concat(start, body, F.lit(TURN_END))})
             .withColumn("end", F.sum(F.length("formatted")).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    reply = F.coalesce(F.col("role") == "assistant", F.lit(False))
    whole = (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("end", "opening", reply.alias("reply"), "formatted"))).alias("turns"))
        .withColumn("whole", F.array_join(F.transform("turns", lambda t: t.formatted), ""))
        .withColumn("turns", F.transform("turns", lambda t: F.struct(
            t.end.alias("end"), t.reply.alias("reply"),
            (t.end - F.length(t.formatted) + t.opening).alias("loss_start")))))
    last = F.element_at("turns", -1).end
    kept = F.filter("turns", lambda t: t.reply | (t.end == last))
    return (whole.select("conv_id", "whole", F.posexplode(kept).alias("example", "t"))
            .select("conv_id", "example", F.substring("whole", F.lit(1), F.col("t.end").cast("int")).alias("text"),
                    F.when(F.col("t.reply"), F.col("t.loss_start")).otherwise(F.col("t.end")).alias("loss_start"),
                    F.when(F.col("t.reply"), F.col("t.end") - len(TURN_END)).otherwise(F.col("t.end")).alias("loss_end")))


def _read_turn(turn: Column) -> Column:
    start = F.substring_index(turn, ROLE_END, 1)
    role = F.replace(F.substring(start, F.lit(3), F.length(start)), F.lit("\\b"), F.lit("|"))
    text = F.substring(turn, F.length(start) + len(ROLE_END) + 1, F.length(turn))
    return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))


def read_back(examples: DataFrame) -> DataFrame:
    """Turns and replies of each conversation, read from its examples.

    Returns ``conv_id``, ``formatted`` (the longest example), ``turns`` (array
    of role and text) and ``replies`` (the texts to learn from, in order).
    """
    size = (F.col("loss_end") - F.col("loss_start")).cast("int")
    reply = F.when(size >= 0, F.struct("example", F.substring(
        "text", (F.col("loss_start") + 1).cast("int"), size).alias("text"),
        (F.col("loss_end") < F.length("text")).alias("learned")))
    found = examples.groupBy("conv_id").agg(F.max_by("text", "example").alias("formatted"),
                                            F.sort_array(F.collect_list(reply)).alias("replies"))
    ended = F.split("formatted", TURN_END)
    return found.select(
        "conv_id", "formatted",
        F.transform(F.slice(ended, F.lit(1), F.size(ended) - 1), _read_turn).alias("turns"),
        F.transform(F.filter("replies", lambda r: r.learned), lambda r: unescape(r.text)).alias("replies"))

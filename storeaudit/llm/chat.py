"""Conversations formatted as training windows with a loss mask, in DataFrame functions only.

Running sums of turn tokens cut a conversation into windows at turn borders.  Every
later window repeats the leading system turn and the last few turns before it as
context; only assistant turns that are new in a window count for the loss.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEW_TOKENS = 1536      # new turns of a window; a longer turn stands alone
HISTORY_TOKENS = 256   # repeated turns before them
TURN_TOKENS = 4        # marks around a turn
START, MIDDLE, END = "<|start|>", "\n", "<|end|>\n"
# Strings that chat models read as marks; inside a text they are broken up.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escaped(text: Column) -> Column:
    """Text without any control string: backslashes are doubled, and one is put after a control string's first sign."""
    inside = "|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in CONTROL)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), inside, r"\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def chat_windows(turns: DataFrame) -> DataFrame:
    """One row per window: conv_id, window, text, spans.

    ``turns`` has conv_id, turn, role, text; null roles and texts count as empty, equal
    turn numbers are ordered by role and text, and a null conv_id is one conversation.
    A span gives a turn's place in ``text`` (role_start, role_length, text_start,
    text_length, from 1), whether it is repeated context and whether it is a target of
    the loss.  Every turn is new in exactly one window.
    """
    by = Window.partitionBy("conv_id")
    in_order = by.orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    tokens = F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")) + TURN_TOKENS
    rows = (rows.withColumn("at", F.row_number().over(in_order)).withColumn("tokens", tokens.cast("bigint"))
            .withColumn("start", F.sum("tokens").over(by.orderBy("at")) - F.col("tokens")))
    # turns within one stretch of NEW_TOKENS share an even window; one that crosses a border has an odd one
    first, last = (F.floor(x / NEW_TOKENS) for x in (F.col("start"), F.col("start") + F.col("tokens") - 1))
    part = F.struct("at", F.col("role"), F.col("text"))
    system = (F.col("at") == 1) & (F.col("role") == "system")
    rows = (rows.withColumn("window", first + last)
            .withColumn("opens", F.col("window") != F.lag("window").over(by.orderBy("at")))
            .withColumn("system", F.first(F.when(system, part), True).over(by.orderBy("at")))
            .withColumn("recent", F.collect_list(F.when(~system, part)).over(
                by.orderBy("start").rangeBetween(-HISTORY_TOKENS, -1))))
    context = F.when(F.col("opens"), F.concat(F.array_compact(F.array("system")), "recent")).otherwise(F.array())
    parts = rows.select("conv_id", "window", F.explode(F.concat(
        F.transform(context, lambda x: F.struct(x.alias("part"), F.lit(True).alias("repeated"))),
        F.array(F.struct(part.alias("part"), F.lit(False).alias("repeated"))))).alias("p"))
    parts = parts.select("conv_id", "window", "p.repeated", "p.part.at", (F.col("p.part.role") == "assistant").alias("answer"),
                         escaped(F.col("p.part.role")).alias("role"), escaped(F.col("p.part.text")).alias("text"))
    parts = parts.withColumn("piece", F.concat(F.lit(START), "role", F.lit(MIDDLE), "text", F.lit(END)))
    ends = F.sum(F.length("piece")).over(Window.partitionBy("conv_id", "window").orderBy("at"))
    role_start = F.col("end") - F.length("piece") + len(START) + 1
    span = F.struct(
        "at", role_start.alias("role_start"), F.length("role").alias("role_length"),
        (role_start + F.length("role") + len(MIDDLE)).alias("text_start"), F.length("text").alias("text_length"),
        "repeated", (F.col("answer") & ~F.col("repeated")).alias("target"))
    return (parts.withColumn("end", ends).groupBy("conv_id", "window")
            .agg(F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("pieces"),
                 F.array_sort(F.collect_list(span)).alias("spans"))
            .select("conv_id", "window", F.array_join("pieces.piece", "").alias("text"), "spans"))


def window_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold when read back: turns and loss text, counted and hashed."""

    def read(start: str, length: str):
        return lambda s: unescaped(F.substring(F.col("text"), s[start].cast("int"), s[length].cast("int")))

    role, said = read("role_start", "role_length"), read("text_start", "text_length")
    new = F.filter("spans", lambda s: ~s["repeated"])
    new_turns = F.transform(new, lambda s: F.concat(role(s), F.lit("\n"), said(s), F.lit("\n")))
    targets = F.transform(F.filter("spans", lambda s: s["target"]), said)
    joined = F.array_sort(F.collect_list(F.struct("window", F.array_join(new_turns, "").alias("turns"),
                                                  F.array_join(targets, "").alias("loss"))))
    whole = windows.groupBy("conv_id").agg(
        F.sum(F.size(new)).cast("bigint").alias("n_turns"), joined.alias("w"),
        F.sum(F.length("text")).cast("bigint").alias("formatted_chars"))
    turns, loss = F.array_join("w.turns", ""), F.array_join("w.loss", "")
    return whole.select("conv_id", "n_turns", F.sha2(turns, 256).alias("turns_sha256"),
                        F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                        "formatted_chars")

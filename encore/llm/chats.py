"""Logged conversations collapsed to their longest versions, then rendered as training text.

Chat services often log the whole conversation so far at each turn, so one talk is stored many times,
each copy a prefix of the next. A digest of every prefix of every conversation identifies the copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def turn_digest(salt: int) -> Column:
    """A 40-bit number for a turn at its place; nulls differ from empty strings."""
    body = F.to_json(F.struct("place", "role", "text"), {"ignoreNullFields": "false"})
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), body), 24)


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """The turns of conversations that are no prefix of a longer one.

    ``conversations`` holds conv_id, turn, role and text. Turns are ordered by number (null first), then
    by role and text, and exact repeats of a row count once. Of conversations that are equal throughout
    the one with the smallest conv_id stays. Rows without conv_id belong to no conversation and are
    left out. Returns conv_id, place (from 1), role, text.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = (conversations.select("conv_id", "turn", "role", "text").where(F.col("conv_id").isNotNull()).distinct()
             .withColumn("place", F.row_number().over(in_order)))
    # Rolling digests: sums of the digests of placed turns. Two of 40 bits leave room for millions of turns.
    rolled = turns.select("conv_id", "place", *[F.sum(turn_digest(i)).over(so_far).alias(f"digest_{i}") for i in (1, 2)])
    digest = ["place", "digest_1", "digest_2"]
    ends = rolled.groupBy("conv_id").agg(F.max(F.struct(*digest)).alias("end")).select("conv_id", "end.*")
    one_each = ends.groupBy(*digest).agg(F.min("conv_id").alias("conv_id"))
    # A prefix that stops short of its conversation's end.
    inner = rolled.join(ends.select("conv_id", F.col("place").alias("last")), "conv_id").where("place < last")
    longest = one_each.join(inner.select(*digest).distinct(), digest, "left_anti")
    return turns.join(longest.select("conv_id"), "conv_id", "left_semi").select("conv_id", "place", "role", "text")


def render_chats(conversations: DataFrame) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns and its rendered text.

    Each turn becomes ``<|im_start|>role``, its text and ``<|im_end|>`` on lines of their own. A turn
    without role is the user's, and one without text is empty.
    """
    turn = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("user")), F.lit("\n"),
                    F.coalesce("text", F.lit("")), F.lit("<|im_end|>\n"))
    return (maximal_conversations(conversations)
            .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", turn.alias("part")))).alias("turns"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.array_join(F.col("turns.part"), "").alias("text")))

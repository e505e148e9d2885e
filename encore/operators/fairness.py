"""Whether the top-voted song was played: every song started against the one that was due at that moment.

Comparing each start with the whole queue of its session would cost the square of the queue. Instead the starts of a
session are numbered in order of time, and an item waits with a given number of votes from one start to another. Each
such span is cut into blocks of 1, 2, 4, 8 ... starts, and each block keeps its best item only. A start then looks up the
few blocks that hold it, one for each size, so a session of any length is spread over many tasks.

Rows are dealt out to as many tasks as their number asks for, so that a task's memory doesn't grow with the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.sequencing import running, time_bucket
from encore.sources.tables import Tables


def dealt(t: Tables, rows_in_task: int) -> tuple[Tables, int]:
    """The tables with distinct queue items and votes dealt out by item, and the number of tasks that hold them."""
    items, votes = t.stored("queue_items"), t.stored("votes")
    tasks = 1 + (items.count() + votes.count()) // rows_in_task
    return t.with_(queue_items=items.repartition(tasks, "queue_item_id").dropDuplicates(["queue_item_id"]),
                   votes=votes.repartition(tasks, "queue_item_id").dropDuplicates(["queue_item_id", "vote_id"])), tasks


def places(t: Tables, tasks: int) -> tuple[DataFrame, DataFrame]:
    """Items (session_id, queue_item_id, queued, gone, start) and votes (queue_item_id, place, n) among the session's starts.

    A place is the number of starts of the session before that moment: the first start that finds an item queued, a
    vote cast or a song gone. ``start`` is the number of the item's own start; it and ``gone`` are null without one.
    """
    items = t.queue_items.select("session_id", "queue_item_id", "queued_at", "started_at")
    happened = items.select("session_id", "queue_item_id", F.explode(F.array(
        F.struct(F.lit("queued").alias("kind"), F.col("queued_at").alias("time")),
        F.struct(F.lit("gone").alias("kind"), F.col("started_at").alias("time")),
        F.struct(F.lit("start").alias("kind"), F.col("started_at").alias("time")))).alias("e"))
    cast = (t.votes.select("queue_item_id", "created_at").join(items.select("session_id", "queue_item_id"), "queue_item_id")
            .select("session_id", "queue_item_id", F.lit("vote").alias("kind"), F.col("created_at").alias("time")))
    events = (happened.select("session_id", "queue_item_id", "e.*").where("time IS NOT NULL").unionByName(cast)
              .withColumn("is_start", F.when(F.col("kind") == "start", 1).otherwise(0)))
    # At equal times starts come last, so that they don't count as earlier than the other events.
    placed = running(events, ["session_id"], ["time", "is_start", "queue_item_id"], time_bucket("time", 3600), F.col("is_start"),
                     "place", before=True, tasks=tasks)

    def place(kind: str):
        return F.max(F.when(F.col("kind") == kind, F.col("place"))).alias(kind)

    return (placed.where("kind <> 'vote'").repartition(tasks, "queue_item_id").groupBy("session_id", "queue_item_id").agg(place("queued"), place("gone"), place("start")),
            placed.where("kind = 'vote'").repartition(tasks, "queue_item_id").groupBy("queue_item_id", "place").agg(F.count("*").alias("n")))


def best_of_blocks(spans: DataFrame) -> DataFrame:
    """session_id, size, block, best, waiting: per block of 2^size starts the largest ``item`` and the number of spans.

    ``spans`` holds session_id, item and the starts from ``first`` up to but without ``end``. Each start of a span lies
    in exactly one of the blocks that the span is cut into, at most two of each size.
    """
    sizes = F.sequence(F.lit(0), F.ceil(F.log2(F.col("end") - F.col("first"))).cast("int"))
    cut = (spans.withColumn("size", F.explode(sizes))
           .withColumns({"_from": F.expr("shiftright(first + shiftleft(1L, size) - 1, size)"), "_to": F.expr("shiftright(end, size)")})
           .where("_from < _to"))
    ends = F.array_compact(F.array(F.when(F.col("_from") % 2 == 1, F.col("_from")), F.when(F.col("_to") % 2 == 1, F.col("_to") - 1)))
    return (cut.withColumn("block", F.explode(ends)).groupBy("session_id", "size", "block")
            .agg(F.max("item").alias("best"), F.count("*").alias("waiting")))


def play_order_audit(t: Tables, rows_in_task: int = 300_000) -> DataFrame:
    """One row per song started: the item that was due, the votes of both at that time, and how many items waited.

    Waiting are the started item and those of its session that were queued by then, can be played and started later, or
    are still queued. The most votes win, then the earliest queued, then the lowest id.
    """
    t, tasks = dealt(t, rows_in_task)
    placed, votes = places(t, tasks)
    playable = t.songs.where("track_uri IS NOT NULL").select("song_id")
    can_wait = (t.where("queue_items", "started_at IS NOT NULL OR status = 'Queued'").select("queue_item_id", "song_id", "queued_at")
                .join(playable, "song_id", "left_semi").select("queue_item_id", F.unix_micros("queued_at").alias("since")))
    starts = placed.groupBy("session_id").agg(F.count("start").alias("starts")).where("starts > 0")
    waits = (placed.join(can_wait, "queue_item_id").join(starts, "session_id")
             .select("session_id", "queue_item_id", "since", F.col("queued").alias("first"), F.coalesce("gone", "starts").alias("end"))
             .where("first < end"))
    # The votes of an item rise at some starts; between two of them it waits with the same number.
    rises = (waits.withColumns({"place": F.col("first"), "n": F.lit(0).cast("long")})
             .unionByName(waits.join(votes, "queue_item_id").where("place < end").withColumn("place", F.greatest("place", "first")))
             .groupBy("session_id", "queue_item_id", "since", "end", "place").agg(F.sum("n").alias("n")))
    in_time = Window.partitionBy("queue_item_id").orderBy("place")
    spans = rises.select("session_id", F.struct(
        F.sum("n").over(in_time).alias("votes"), (-F.col("since")).alias("since"), (-F.col("queue_item_id")).alias("id")).alias("item"),
        F.col("place").alias("first"), F.coalesce(F.lead("place").over(in_time), "end").alias("end"))

    started = t.where("queue_items", "started_at IS NOT NULL").select("queue_item_id", "started_at", F.unix_micros("queued_at").alias("since"))
    own_votes = (placed.where("start IS NOT NULL").join(votes, "queue_item_id").where("place <= start")
                 .groupBy("queue_item_id").agg(F.sum("n").alias("votes")))
    lookups = (placed.where("start IS NOT NULL").join(starts, "session_id")
               .withColumn("size", F.explode(F.sequence(F.lit(0), F.ceil(F.log2("starts")).cast("int"))))
               .withColumn("block", F.expr("shiftright(start, size)")))
    others = (lookups.join(best_of_blocks(spans), ["session_id", "size", "block"], "left")
              .repartition(tasks, "queue_item_id").groupBy("session_id", "queue_item_id")
              .agg(F.max("best").alias("best"), F.coalesce(F.sum("waiting"), F.lit(0)).alias("others")))
    own = F.struct(F.coalesce("votes", F.lit(0)).cast("long").alias("votes"), (-F.col("since")).alias("since"),
                   (-F.col("queue_item_id")).alias("id"))
    return (others.join(started, "queue_item_id").join(own_votes, "queue_item_id", "left")
            .withColumn("own", own).withColumn("due", F.greatest("own", F.coalesce("best", "own")))
            .select("queue_item_id", "session_id", "started_at", F.col("own.votes").alias("votes"), (-F.col("due.id")).alias("due_item_id"),
                    F.col("due.votes").alias("due_votes"), (F.col("others") + 1).alias("waiting"),
                    (F.col("due.id") == F.col("own.id")).alias("in_order")))

"""The ranked queue kept current as votes arrive, replacing the page's polling."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.board import enrich_queue, rank_order
from encore.operators.sequencing import sequence
from encore.sources.tables import Tables, path_exists
from encore.streaming.sources import list_files, read_stream, run_until_caught_up

BOARD = ["session_id", "queue_item_id", "status", "queued_at", "vote_count", "rank"]


def first_board(t: Tables) -> DataFrame:
    """The board before any vote: each session's items in the order in which they were queued."""
    items = enrich_queue(t).select(*BOARD[:4], F.lit(0).cast("long").alias("vote_count"))
    return _ranked(items).withColumn("rank", F.col("rank").cast("int")).select(*BOARD)


def _ranked(items: DataFrame) -> DataFrame:
    return sequence(items, ["session_id"], rank_order(),
                    [-F.col("vote_count"), F.floor(F.unix_micros("queued_at") / F.lit(3_600_000_000))], out="rank")


def moved_rows(board: DataFrame, counts: DataFrame) -> DataFrame:
    """The rows of ``board`` that new ``counts`` (queue_item_id, votes) change, in their new state.

    When an item rises from one number of votes to another, only items of its session with as many votes as that,
    or a number in between, can change places. They hold neighbouring ranks before and after, so they are ranked
    among themselves, from the first of these ranks on.
    """
    voted = board.join(counts, "queue_item_id")
    spans = voted.groupBy("session_id").agg(F.min("vote_count").alias("least"), F.max("votes").alias("most"))
    reach = (board.join(spans, "session_id").where(F.col("vote_count").between(F.col("least"), F.col("most")))
             .join(counts, "queue_item_id", "left")
             .select("session_id", "queue_item_id", "status", "queued_at", F.coalesce("votes", "vote_count").alias("vote_count"),
                     F.col("vote_count").alias("votes_before"), F.col("rank").alias("rank_before")))
    first = reach.groupBy("session_id").agg((F.min("rank_before") - 1).alias("ahead"))
    return (_ranked(reach).join(first, "session_id").withColumn("rank", (F.col("ahead") + F.col("rank")).cast("int"))
            .where("rank <> rank_before OR vote_count <> votes_before").select(*BOARD))


def stream_queue_board(spark: SparkSession, source: str, t: Tables, out: str, files: str | None = None,
                       max_files_per_trigger: int | None = None, whole_every: int = 20) -> DataFrame:
    """Consume vote files; each micro-batch writes only the rows of the board that its votes move.

    Votes are counted once by vote_id, so repeated and late rows change nothing. Rows are appended under their batch,
    and the newest row of an item counts; every ``whole_every`` batches the whole board is written, from which readers
    start. A batch that runs again after a failure sees the board before it and writes the same rows.
    """
    votes = read_stream(spark, source, "votes", files, max_files_per_trigger)
    counts = (votes.select("queue_item_id", "vote_id").dropDuplicates(["queue_item_id", "vote_id"])
              .groupBy("queue_item_id").agg(F.count(F.lit(1)).alias("votes")))
    sink = posixpath.join(out, "board")
    if not path_exists(spark, posixpath.join(sink, "whole=-1", "_SUCCESS")):
        first_board(t).write.mode("overwrite").parquet(posixpath.join(sink, "whole=-1"))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        moved = moved_rows(current_board(spark, sink, batch_id), batch)
        moved.write.mode("overwrite").parquet(posixpath.join(sink, f"moved={batch_id}"))
        if batch_id % whole_every == whole_every - 1:
            current_board(spark, sink, batch_id + 1).write.mode("overwrite").parquet(posixpath.join(sink, f"whole={batch_id}"))

    query = (counts.writeStream.outputMode("update").foreachBatch(refresh)
             .option("checkpointLocation", posixpath.join(out, "checkpoint"))
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return current_board(spark, sink)


def current_board(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame:
    """The board as of the latest micro-batch, or as it was before batch ``before``."""
    def written(kind: str) -> list[int]:
        found = [int(path.split(f"{kind}=")[1].split("/")[0]) for path in list_files(spark, posixpath.join(sink, f"{kind}=*", "_SUCCESS"))]
        return sorted(n for n in found if before is None or n < before)

    start = written("whole")[-1]
    board = spark.read.parquet(posixpath.join(sink, f"whole={start}"))
    later = [posixpath.join(sink, f"moved={n}") for n in written("moved") if n > start]
    if not later:
        return board
    moved = (spark.read.schema(board.schema).parquet(*later)
             .withColumn("batch", F.regexp_extract(F.col("_metadata.file_path"), "moved=([0-9]+)", 1).cast("long"))
             .groupBy("queue_item_id").agg(F.max_by(F.struct(*BOARD), "batch").alias("row")).select("row.*"))
    return board.join(moved.select("queue_item_id"), "queue_item_id", "left_anti").select(*BOARD).unionByName(moved)

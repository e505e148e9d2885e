"""Who sets the taste: users ranked by the votes their songs draw, a vote weighing more the higher its voter stands."""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.tables import Tables, materialize


def vote_links(t: Tables) -> DataFrame:
    """voter, user_id, n: votes by one user on songs that another one queued."""
    items = t.queue_items.select("queue_item_id", F.col("added_by_user_id").alias("added_by"))
    return (t.votes.select("queue_item_id", F.col("user_id").alias("voter")).join(items, "queue_item_id")
            .where("voter <> added_by").groupBy("voter", F.col("added_by").alias("user_id")).agg(F.count("*").alias("n")))


def taste_makers(t: Tables, out: str, damping: float = 0.85, tolerance: float = 5e-6, most_steps: int = 300) -> DataFrame:
    """user_id, votes_received, score for every user who voted for, or drew votes from, somebody else.

    A user hands ``damping`` of the own score on, split over the votes cast; the rest, and the scores of those who cast
    none, are shared by all alike. Scores add up to 1. In each step the voters whose scores have moved most since they
    were last handed on hand on the difference, until no score has moved by more than ``tolerance`` of itself. So later
    steps move few rows, and the links stay where their voters are. Each step is written below ``out``. The driver reads
    two numbers for each step.
    """
    spark = t.votes.sparkSession
    links = vote_links(t)
    cast = links.groupBy("voter").agg(F.sum("n").alias("cast"))
    shares = materialize(links.join(cast, "voter").select("voter", "user_id", "n", (F.col("n") / F.col("cast")).alias("share")),
                         posixpath.join(out, "links"))
    users = materialize(
        shares.select("user_id", "n", F.lit(False).alias("votes"))
        .unionByName(shares.select(F.col("voter").alias("user_id"), F.lit(0).cast("long").alias("n"), F.lit(True).alias("votes")))
        .groupBy("user_id").agg(F.sum("n").alias("votes_received"), F.max("votes").alias("votes")), posixpath.join(out, "users"))
    n_users, n_voters = users.agg(F.count("*"), F.count_if("votes")).first()
    if not n_users:
        return users.select("user_id", "votes_received", F.lit(0.0).alias("score"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_voter = (shares.select("voter", "user_id", "share").repartition(tasks, "voter").sortWithinPartitions("voter")
                .persist(StorageLevel.DISK_ONLY))
    # ``handed`` is the part of a voter's score that has been handed on so far, null for users who cast no votes.
    start = F.when(F.col("votes"), F.lit(1 / n_users))
    state = users.select("user_id", F.lit(0.0).alias("drawn"), start.alias("handed"), start.alias("change"))
    handed_on, least = n_voters / n_users, tolerance
    try:
        for step in range(most_steps):
            drawn = (by_voter.join(state.where("change <> 0").select(F.col("user_id").alias("voter"), "change"), "voter")
                     .groupBy("user_id").agg(F.sum(F.col("share") * F.col("change")).alias("more")))
            score = F.lit((1 - damping * handed_on) / n_users) + damping * F.col("drawn")
            moved = F.abs(score - F.col("handed")) / score
            state = materialize(
                state.select("user_id", "drawn", "handed").join(drawn, "user_id", "left")
                .withColumn("drawn", F.col("drawn") + F.coalesce("more", F.lit(0.0)))
                .select("user_id", "drawn", F.when(moved > least, score).otherwise(F.col("handed")).alias("handed"),
                        F.when(moved > least, score - F.col("handed")).alias("change")),
                posixpath.join(out, f"step={step}"))
            most, handed_on = state.agg(F.max(F.coalesce(F.abs("change") / F.col("handed"), moved)), F.sum("handed")).first()
            if most <= tolerance:
                return users.join(state.select("user_id", score.alias("score")), "user_id").select("user_id", "votes_received", "score")
            least = max(tolerance, most / 10)
    finally:
        by_voter.unpersist()
    raise RuntimeError(f"scores still move by {most:.1e} of themselves after {most_steps} steps")

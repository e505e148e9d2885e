"""How people use the service: visits in the request log, and how far new sessions get."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.lookups import resolve_logins
from encore.operators.sequencing import running, time_bucket
from encore.sources.tables import Tables

HOUR = 3600


def user_visits(t: Tables, requests: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """Each user's requests grouped into visits, which end after more than ``pause_seconds`` of silence.

    A who-am-i request belongs to the user whose login token it presents. Requests are put in order an hour at a time,
    so a user with a large share of the log doesn't end up in one task.
    """
    known = resolve_logins(t, requests.where("endpoint = 'whoami'")).select("request_id", F.col("user_id").alias("_caller"))
    own = (requests.select("request_id", "ts", "endpoint", "user_id").join(known, "request_id", "left")
           .withColumn("user_id", F.when(F.col("endpoint") == "whoami", F.col("_caller")).otherwise(F.col("user_id")))
           .where("user_id IS NOT NULL").drop("_caller"))
    order, hour = ["ts", "request_id"], time_bucket("ts", HOUR)
    paused = running(own, ["user_id"], order, hour, F.unix_micros("ts"), "_before", "max", before=True)
    starts = F.when(F.unix_micros("ts") - F.col("_before") <= pause_seconds * 1_000_000, 0).otherwise(1)
    visits = running(paused, ["user_id"], order, hour, starts, "visit_no")
    place = F.struct("ts", "request_id")
    return (visits.groupBy("user_id", F.col("visit_no").cast("int").alias("visit_no"))
            .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count("*").alias("requests"),
                 F.min_by("endpoint", place).alias("first_endpoint"), F.max_by("endpoint", place).alias("last_endpoint")))


def host_funnel(t: Tables, hours: int = 24) -> DataFrame:
    """Per week of creation, how many sessions got a first song, then a first vote, then a first play.

    A step counts if its event happens at the time of the step before or up to ``hours`` later; the earliest such event
    is the step's time, and events may concern different songs.
    """
    sessions = t.sessions.select("session_id", F.col("created_at").alias("created"))
    items = t.queue_items.select("session_id", "queue_item_id", "queued_at", "started_at")
    votes = t.votes.select("queue_item_id", "created_at").join(items.select("queue_item_id", "session_id"), "queue_item_id")

    def step(reached: DataFrame, events: DataFrame, moment: str, before: str, name: str) -> DataFrame:
        limit = F.timestamp_add("HOUR", F.lit(hours), F.col(before))
        first = (events.select("session_id", F.col(moment).alias("_at")).join(reached.select("session_id", before), "session_id")
                 .where(F.col("_at").between(F.col(before), limit)).groupBy("session_id").agg(F.min("_at").alias(name)))
        return reached.join(first, "session_id", "left")

    found = step(sessions, items, "queued_at", "created", "queued")
    found = step(found, votes, "created_at", "queued", "voted")
    found = step(found, items, "started_at", "voted", "played")
    minutes = (F.unix_micros("played") - F.unix_micros("created")) / 6e7
    return (found.groupBy(F.date_trunc("week", "created").cast("date").alias("week"))
            .agg(F.count("created").alias("created"), F.count("queued").alias("queued"), F.count("voted").alias("voted"),
                 F.count("played").alias("played"), F.avg(minutes).alias("minutes_to_play")))

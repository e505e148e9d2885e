"""Who was there: presence in sessions, the audience of songs, attendance over time, and sessions nobody closed.

Presences and plays are intervals. They are matched in slices of time, so a session that stayed open for days, or one
that holds a large share of all members, is spread over many tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.ingest import Applied
from encore.operators.lookups import open_sessions
from encore.operators.sequencing import running, time_bucket
from encore.sources.schemas import PARTICIPANTS, QUEUE_ITEMS, SESSIONS
from encore.sources.tables import Tables

SLICE_SECONDS = 1800
DAY = 86_400_000_000


def presences(t: Tables, as_of: datetime) -> DataFrame:
    """session_id, user_id, since, until: from joining to leaving, else to the session's end, else to ``as_of``."""
    ends = t.sessions.select("session_id", F.col("ended_at").alias("_ended"))
    return (t.participants.join(ends, "session_id", "left")
            .select("session_id", "user_id", F.col("joined_at").alias("since"),
                    F.coalesce("left_at", "_ended", F.lit(as_of).cast("timestamp")).alias("until")).where("since < until"))


def merged(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, since, until: the intervals of each key with those that overlap or touch put together."""
    day = F.floor(F.unix_micros("since") / DAY)
    reach = running(intervals, keys, ["since", "until"], day, F.col("until"), "_reach", "max", before=True)
    fresh = F.when(F.col("_reach").isNull() | (F.col("_reach") < F.col("since")), 1).otherwise(0)
    groups = running(reach, keys, ["since", "until"], day, fresh, "_group")
    return groups.groupBy(*keys, "_group").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("_group")


def slices(since: Column, until: Column) -> Column:
    """The slices of time that an interval touches; its end is not part of it."""
    last = F.floor((F.unix_micros(until) - 1) / (SLICE_SECONDS * 1_000_000)).cast("long")
    return F.explode(F.sequence(time_bucket(since, SLICE_SECONDS), last))


def song_audience(t: Tables, as_of: datetime) -> DataFrame:
    """Per song: its plays, distinct listeners, hearings (a user present during a play) and the seconds heard.

    A play is a queue item that started before it ended. Presences are cut to the time from the first to the last play
    of their session before they are sliced, so members of a session that was never closed cost nothing extra.
    """
    plays = t.where("queue_items", F.col("started_at") < F.col("ended_at")).select(
        "session_id", "song_id", "queue_item_id", "started_at", "ended_at")
    spans = plays.groupBy("session_id").agg(F.min("started_at").alias("_first"), F.max("ended_at").alias("_last"))
    present = (presences(t, as_of).join(spans, "session_id")
               .select("session_id", "user_id", F.greatest("since", "_first").alias("since"), F.least("until", "_last").alias("until"))
               .where("since < until"))
    present = merged(present, ["session_id", "user_id"]).withColumn("slice", slices(F.col("since"), F.col("until")))
    sliced = plays.withColumn("slice", slices(F.col("started_at"), F.col("ended_at")))
    start, end = F.greatest("since", "started_at"), F.least("until", "ended_at")
    # A pair meets in every slice it shares; it counts in the first.
    heard = (sliced.join(present, ["session_id", "slice"]).where((start < end) & (time_bucket(start, SLICE_SECONDS) == F.col("slice")))
             .groupBy("song_id", "user_id", "queue_item_id").agg(F.sum(F.unix_micros(end) - F.unix_micros(start)).alias("micros"))
             .groupBy("song_id", "user_id").agg(F.count("*").alias("hearings"), F.sum("micros").alias("micros"))
             .groupBy("song_id").agg(F.count("*").alias("listeners"), F.sum("hearings").alias("hearings"), F.sum("micros").alias("micros")))
    return (plays.groupBy("song_id").agg(F.count("*").alias("plays")).join(heard, "song_id", "left")
            .select("song_id", "plays", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("listeners", "hearings")],
                    (F.coalesce("micros", F.lit(0)) / 1e6).alias("heard_seconds")))


def last_activity(t: Tables) -> DataFrame:
    """session_id and the latest moment at which anything happened in each session."""
    votes = t.votes.groupBy("queue_item_id").agg(F.max("created_at").alias("_voted"))
    items = (t.queue_items.join(votes, "queue_item_id", "left")
             .select("session_id", F.greatest("queued_at", "started_at", "ended_at", "_voted").alias("moment")))
    moments = (t.sessions.select("session_id", F.greatest("created_at", "started_at", "ended_at").alias("moment"))
               .unionByName(t.participants.select("session_id", F.greatest("joined_at", "left_at").alias("moment")))
               .unionByName(items))
    return moments.groupBy("session_id").agg(F.max("moment").alias("last_at"))


def close_idle_sessions(t: Tables, idle_before: datetime) -> Applied:
    """End open sessions in which nothing happened since ``idle_before``, at the time of their last activity.

    Their playing songs become Played and their present members leave at that time; queued songs stay queued. Outcomes:
    session_id, ended_at, songs_stopped, members_left. Closing again changes nothing.
    """
    idle = (last_activity(t).where(F.col("last_at") < F.lit(idle_before).cast("timestamp"))
            .join(open_sessions(t).select("session_id"), "session_id", "left_semi"))
    closed = {"status": F.lit("Ended"), "ended_at": F.col("last_at")}
    sessions = t.sessions.join(idle, "session_id").withColumns(closed).select(SESSIONS.fieldNames())
    stopped = (t.where("queue_items", F.col("status") == "Playing").join(idle, "session_id")
               .withColumns({"status": F.lit("Played"), "ended_at": F.col("last_at")}).select(QUEUE_ITEMS.fieldNames()))
    left = (t.participants.where("left_at IS NULL").join(idle, "session_id").withColumn("left_at", F.col("last_at"))
            .select(PARTICIPANTS.fieldNames()))

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("session_id").agg(F.count("*").alias(name))

    outcomes = (idle.join(count(stopped, "songs_stopped"), "session_id", "left").join(count(left, "members_left"), "session_id", "left")
                .select("session_id", F.col("last_at").alias("ended_at"),
                        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("songs_stopped", "members_left")]))
    changes = {"sessions": sessions, "queue_items": stopped, "participants": left}

    def after(name: str, key: str) -> DataFrame:
        table = getattr(t, name)
        return table.join(changes[name].select(key), key, "left_anti").unionByName(changes[name])

    return Applied(t.with_(sessions=after("sessions", "session_id"), queue_items=after("queue_items", "queue_item_id"),
                           participants=after("participants", "participant_id")), outcomes, changes)


def peak_attendance(t: Tables, as_of: datetime) -> DataFrame:
    """Per day on which anyone was present: the most users present at one moment, and the first such moment.

    A user counts once, however many sessions they are in. Joining and leaving are summed up per moment and then along
    the time, a day at a time; each midnight takes part, because people may stay from one day to the next.
    """
    users = merged(presences(t, as_of).select("user_id", "since", "until"), ["user_id"])
    steps = users.select(F.col("since").alias("moment"), F.lit(1).alias("step")).unionByName(
        users.select(F.col("until").alias("moment"), F.lit(-1).alias("step")))
    first, last = F.date_trunc("day", F.min("since")), F.date_trunc("day", F.max("until"))
    days = (users.agg(first.alias("first"), last.alias("last")).where("first IS NOT NULL")
            .select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("moment"), F.lit(0).alias("step")))
    moments = steps.unionByName(days).groupBy("moment").agg(F.sum("step").alias("step"))
    present = running(moments, [], ["moment"], F.floor(F.unix_micros("moment") / DAY), F.col("step"), "users")
    best = F.max(F.struct("users", (-F.unix_micros("moment")).alias("early")))
    return (present.groupBy(F.to_date("moment").alias("day")).agg(best.alias("best")).where("best.users > 0")
            .select("day", F.col("best.users").alias("peak_users"), F.timestamp_micros(-F.col("best.early")).alias("peak_at")))

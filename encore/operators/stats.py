"""Dashboard reports: leaderboards, session and personal statistics, activity summaries.

Fact rows are aggregated to the grain of the smaller side before joining dimensions (items per
song before songs, votes per item before items), so the joins carry tallies, not raw rows.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.clock import seconds_between
from encore.functions.numbers import average_2dp
from encore.functions.text import fold_name
from encore.operators.board import vote_tallies
from encore.operators.lookups import queued_between
from encore.operators.sequencing import sequence
from encore.sources.schemas import OPEN_STATUSES
from encore.sources.tables import Tables


def ranked_leaderboard(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Top k rows by ``order`` (a total order), numbered rank 1..k.

    The sort is planned as a take-ordered (per-partition top k, then a merge of k-row lists), so it
    never sorts the whole input; the numbering window runs over the k result rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_queued_songs(t: Tables, k: int = 3) -> DataFrame:
    """The k songs queued most often (any status), by count, then folded name, then song id."""
    per_song = t.queue_items.groupBy("song_id").agg(F.count(F.lit(1)).alias("queue_count"))
    named = (per_song.join(t.songs.select("song_id", "song_name", "artist_id"), "song_id")
             .join(t.artists.select("artist_id", "artist_name"), "artist_id"))
    order = [F.col("queue_count").desc(), fold_name("song_name").asc(), F.col("song_id").asc()]
    return ranked_leaderboard(named, order, k).select("rank", "song_id", "song_name", "artist_name",
                                                      "queue_count")


def _artist_totals(items: DataFrame, t: Tables, by: list[str]) -> DataFrame:
    """songs_queued and total_play_time_seconds per (by..., artist), from items joined to songs."""
    per_song = items.groupBy(*by, "song_id").agg(F.count(F.lit(1)).alias("_n"))
    songs = t.songs.select("song_id", "artist_id", "duration_seconds")
    artists = t.artists.select("artist_id", "artist_name")
    totals = (per_song.join(songs, "song_id")
              .groupBy(*by, "artist_id")
              .agg(F.sum("_n").alias("songs_queued"),
                   F.sum(F.col("_n") * F.col("duration_seconds")).alias("total_play_time_seconds")))
    return (totals.join(artists, "artist_id")
            .withColumn("average_song_duration_seconds",
                        average_2dp("total_play_time_seconds", "songs_queued")))


def _artist_order() -> list[Column]:
    return [F.col("songs_queued").desc(), F.col("total_play_time_seconds").desc(),
            fold_name("artist_name").asc(), F.col("artist_id").asc()]


_ARTIST_COLUMNS = ["rank", "artist_id", "artist_name", "songs_queued", "total_play_time_seconds",
                   "average_song_duration_seconds"]


def artist_leaderboard(t: Tables, start: date | str | None = None, end: date | str | None = None,
                       k: int = 10) -> DataFrame:
    """Top k artists by items queued in any status, optionally between two dates (both inclusive)."""
    items = queued_between(t, start, end)
    return ranked_leaderboard(_artist_totals(items, t, []), _artist_order(), k).select(*_ARTIST_COLUMNS)


def artist_monthly_leaderboard(t: Tables, k: int = 10) -> DataFrame:
    """The artist leaderboard of every calendar month (UTC) of queued_at.

    The per-month top k is a row_number filter, which Spark plans with a group limit before the
    shuffle, so each partition forwards at most k rows per month.
    """
    items = t.queue_items.withColumn("month", F.trunc("queued_at", "month"))
    totals = _artist_totals(items, t, ["month"])
    ranked = totals.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*_artist_order())))
    return ranked.where(F.col("rank") <= k).select("month", F.col("rank").cast("int").alias("rank"),
                                                   *_ARTIST_COLUMNS[1:])


def session_playback_stats(t: Tables) -> DataFrame:
    """Per session: Played items whose song exists, their catalog seconds, and the 2-decimal mean."""
    played = (t.where("queue_items", F.col("status") == "Played").groupBy("session_id", "song_id")
              .agg(F.count(F.lit(1)).alias("_n"))
              .join(t.songs.select("song_id", "duration_seconds"), "song_id")
              .groupBy("session_id")
              .agg(F.sum("_n").alias("_played"), F.sum(F.col("_n") * F.col("duration_seconds")).alias("_secs")))
    joined = t.sessions.select("session_id", "session_code").join(played, "session_id", "left")
    played_n = F.coalesce(F.col("_played"), F.lit(0)).cast("long")
    secs = F.coalesce(F.col("_secs"), F.lit(0)).cast("long")
    return joined.select("session_code", played_n.alias("total_songs_played"),
                         secs.alias("total_playback_duration_seconds"),
                         F.coalesce(average_2dp(secs, played_n), F.lit(0).cast("decimal(10,2)"))
                         .alias("average_song_length_seconds"))


def votes_cast(t: Tables) -> DataFrame:
    """Per user: votes on existing items, and votes per distinct session voted in (NULL if none)."""
    counted = (t.votes.select("queue_item_id", "user_id")
               .join(t.queue_items.select("queue_item_id", "session_id"), "queue_item_id"))
    per_user = counted.groupBy("user_id").agg(F.count(F.lit(1)).alias("_votes"),
                                              F.count_distinct("session_id").alias("_sessions"))
    joined = t.users.select("user_id").join(per_user, "user_id", "left")
    return joined.select("user_id", F.coalesce(F.col("_votes"), F.lit(0)).cast("long").alias("total_votes"),
                         average_2dp("_votes", "_sessions").alias("average_session_votes"))


def votes_received(t: Tables) -> DataFrame:
    """Per (adding user, session) with items: votes on those items, zeros kept, self-votes counted."""
    items = (t.queue_items.select("queue_item_id", "session_id", "added_by_user_id")
             .join(vote_tallies(t), "queue_item_id", "left"))
    return (items.groupBy(F.col("added_by_user_id").alias("user_id"), "session_id")
            .agg(F.coalesce(F.sum("vote_count"), F.lit(0)).cast("long").alias("votes_received")))


def personal_stats(t: Tables) -> DataFrame:
    """votes_cast plus the most votes the user received in a single session (0 if none)."""
    best = votes_received(t).groupBy("user_id").agg(F.max("votes_received").alias("_best"))
    return (votes_cast(t).join(best, "user_id", "left")
            .select("user_id", "total_votes", "average_session_votes",
                    F.coalesce(F.col("_best"), F.lit(0)).cast("long").alias("max_votes_received_single_session")))


def _count(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)


def host_activity(t: Tables) -> DataFrame:
    """Per session creator: sessions, open sessions, Played items and votes in their sessions."""
    sessions = t.sessions.select("session_id", F.col("created_by_user_id").alias("user_id"), "status")
    per_session_items = (t.queue_items.groupBy("session_id")
                         .agg(F.count(F.when(F.col("status") == "Played", 1)).alias("_played")))
    per_session_votes = (vote_tallies(t).join(t.queue_items.select("queue_item_id", "session_id"), "queue_item_id")
                         .groupBy("session_id").agg(F.sum("vote_count").alias("_votes")))
    joined = sessions.join(per_session_items, "session_id", "left").join(per_session_votes, "session_id", "left")
    return (joined.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("sessions_created"),
                 F.count(F.when(F.col("status").isin(OPEN_STATUSES), 1)).alias("open_sessions"),
                 F.coalesce(F.sum("_played"), F.lit(0)).cast("long").alias("songs_played"),
                 F.coalesce(F.sum("_votes"), F.lit(0)).cast("long").alias("votes_in_sessions")))


def session_summary(t: Tables) -> DataFrame:
    """One overview row per session: host, head counts, queue size, plays, votes and voters."""
    hosts = t.users.select(F.col("user_id").alias("created_by_user_id"), F.col("username").alias("host_username"))
    heads = t.participants.groupBy("session_id").agg(F.count(F.lit(1)).alias("participants"))
    items = (t.queue_items.groupBy("session_id")
             .agg(F.count(F.lit(1)).alias("items"),
                  F.count(F.when(F.col("status") == "Played", 1)).alias("played_items")))
    votes = (t.votes.select("queue_item_id", "user_id")
             .join(t.queue_items.select("queue_item_id", "session_id"), "queue_item_id")
             .groupBy("session_id")
             .agg(F.count(F.lit(1)).alias("votes"), F.count_distinct("user_id").alias("distinct_voters")))
    joined = (t.sessions.select("session_id", "session_code", "status", "created_by_user_id")
              .join(hosts, "created_by_user_id", "left")
              .join(heads, "session_id", "left").join(items, "session_id", "left").join(votes, "session_id", "left"))
    return joined.select("session_id", "session_code", "status", "host_username", _count("participants"),
                         _count("items"), _count("played_items"), _count("votes"), _count("distinct_voters"))


def user_activity(t: Tables) -> DataFrame:
    """Per user: sessions created and joined, items added, votes cast and votes received."""
    created = t.sessions.groupBy(F.col("created_by_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("sessions_created"))
    joined_n = t.participants.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions_joined"))
    added = (t.queue_items.select("queue_item_id", "added_by_user_id").join(vote_tallies(t), "queue_item_id", "left")
             .groupBy(F.col("added_by_user_id").alias("user_id"))
             .agg(F.count(F.lit(1)).alias("items_added"), F.sum("vote_count").alias("votes_received")))
    cast = t.votes.groupBy("user_id").agg(F.count(F.lit(1)).alias("votes_cast"))
    out = (t.users.select("user_id").join(created, "user_id", "left").join(joined_n, "user_id", "left")
           .join(added, "user_id", "left").join(cast, "user_id", "left"))
    return out.select("user_id", _count("sessions_created"), _count("sessions_joined"), _count("items_added"),
                      _count("votes_cast"), _count("votes_received"))


def daily_activity(t: Tables) -> DataFrame:
    """Per UTC date: sessions created, items queued, votes cast and logins created (0 if none)."""
    def per_day(df: DataFrame, ts: str, name: str) -> DataFrame:
        return df.groupBy(F.to_date(ts).alias("day")).agg(F.count(F.lit(1)).alias(name))

    days = (per_day(t.sessions, "created_at", "sessions_created")
            .join(per_day(t.queue_items, "queued_at", "items_queued"), "day", "full")
            .join(per_day(t.votes, "created_at", "votes_cast"), "day", "full")
            .join(per_day(t.logins, "created_at", "logins_created"), "day", "full"))
    return days.select("day", _count("sessions_created"), _count("items_queued"), _count("votes_cast"),
                       _count("logins_created"))


def song_skip_rate(t: Tables) -> DataFrame:
    """Per song with a Played or Skipped item: played, skipped and skipped / (played + skipped)."""
    per_song = (t.where("queue_items", F.col("status").isin("Played", "Skipped")).groupBy("song_id")
                .agg(F.count(F.when(F.col("status") == "Played", 1)).alias("played"),
                     F.count(F.when(F.col("status") == "Skipped", 1)).alias("skipped")))
    return (per_song.join(t.songs.select("song_id", "song_name"), "song_id")
            .select("song_id", "song_name", "played", "skipped",
                    (F.col("skipped") / (F.col("played") + F.col("skipped"))).alias("skip_rate")))


def queue_wait_times(t: Tables) -> DataFrame:
    """Per session: items that started, mean and largest wait from queuing to start, in seconds.

    Waits are summed as whole microseconds (exact) and divided once at the end.
    """
    waits = (t.where("queue_items", F.col("queued_at").isNotNull() & F.col("started_at").isNotNull())
             .select("session_id", (F.unix_micros("started_at") - F.unix_micros("queued_at")).alias("_us")))
    return (waits.groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("started_items"), (F.avg("_us") / F.lit(1_000_000.0)).alias("avg_wait_seconds"),
                 (F.max("_us") / F.lit(1_000_000.0)).alias("max_wait_seconds")))


def playback_history(t: Tables) -> DataFrame:
    """Each session's Played items in play order with the gap since the previous one ended.

    Play order is numbered with the bucketed sequence (hour of start), and the previous item is
    found by an equi-join on (session, play_order - 1), whose keys are unique, so a session with a
    very long history is not funnelled through one task.
    """
    played = t.where("queue_items", (F.col("status") == "Played") & F.col("started_at").isNotNull()
                     & F.col("ended_at").isNotNull()).select("session_id", "queue_item_id", "started_at", "ended_at")
    order = [F.col("started_at").asc(), F.col("queue_item_id").asc()]
    numbered = sequence(played, ["session_id"], order,
                        [F.floor(F.unix_micros("started_at") / F.lit(3_600_000_000))], out="play_order")
    numbered = numbered.withColumn("play_order", F.col("play_order").cast("int"))
    previous = numbered.select("session_id", (F.col("play_order") + 1).alias("play_order"),
                               F.col("ended_at").alias("_previous_end"))
    return (numbered.join(previous, ["session_id", "play_order"], "left")
            .select("session_id", "queue_item_id", "play_order", "started_at", "ended_at",
                    seconds_between("_previous_end", "started_at").alias("gap_seconds")))


def duplicate_artist_names(t: Tables) -> DataFrame:
    """Folded artist names held by two or more artists, and the lowest id name matching picks."""
    return (t.artists.groupBy(fold_name("artist_name").alias("folded_name"))
            .agg(F.count(F.lit(1)).alias("artist_count"), F.min("artist_id").alias("resolved_artist_id"))
            .where(F.col("artist_count") >= 2))


def login_activity(t: Tables, as_of: datetime) -> DataFrame:
    """Per user: logins held, valid at as_of, revoked, and the latest login time."""
    active = ((F.col("created_at") <= F.lit(as_of)) & (F.col("expires_at") > F.lit(as_of))
              & F.col("revoked_at").isNull())
    return (t.logins.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("logins"), F.count(F.when(active, 1)).alias("active_logins"),
                 F.count(F.when(F.col("revoked_at").isNotNull(), 1)).alias("revoked_logins"),
                 F.max("created_at").alias("last_login_at")))


def session_top_songs(t: Tables, k: int = 3) -> DataFrame:
    """Per session, the k songs with the most votes over all their items there, then by song id."""
    per_song = (t.queue_items.select("queue_item_id", "session_id", "song_id")
                .join(vote_tallies(t), "queue_item_id", "left")
                .groupBy("session_id", "song_id")
                .agg(F.coalesce(F.sum("vote_count"), F.lit(0)).cast("long").alias("votes"))
                .join(t.songs.select("song_id", "song_name"), "song_id"))
    w = Window.partitionBy("session_id").orderBy(F.col("votes").desc(), F.col("song_id").asc())
    return (per_song.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("session_id", "rank", "song_id", "song_name", "votes"))


def user_retention(t: Tables) -> DataFrame:
    """Weekly cohorts of users by their first activity, and how many were active in each later week.

    Users are active when they create or join a session, add a song or vote. Each user's weeks are gathered
    in one set, so the activities are shuffled once and in partly aggregated form.
    """
    activities = [("sessions", "created_by_user_id", "created_at"), ("participants", "user_id", "joined_at"),
                  ("queue_items", "added_by_user_id", "queued_at"), ("votes", "user_id", "created_at")]
    active = reduce(DataFrame.unionByName, [
        t.stored(name).select(F.col(user).alias("user_id"), F.date_trunc("week", at).cast("date").alias("week"))
        for name, user, at in activities])
    weeks = (active.where("user_id IS NOT NULL AND week IS NOT NULL").groupBy("user_id")
             .agg(F.collect_set("week").alias("weeks")))
    counts = (weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", "week").agg(F.count("*").alias("active_users")))
    sizes = counts.where("week = cohort_week").select("cohort_week", F.col("active_users").alias("cohort_size"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"), "cohort_size",
        "active_users", (F.col("active_users") / F.col("cohort_size")).alias("retention"))

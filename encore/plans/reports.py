"""Report jobs: each takes (spark, data_dir), reads the tables under data_dir and returns the report.

The snapshot time of the extracts is ``SNAPSHOT_AS_OF``; jobs that need a clock take it as a
parameter instead of reading the machine's clock.
"""

from __future__ import annotations

import posixpath
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.clock import format_clock, format_elapsed, seconds_between
from encore.functions.numbers import coerce_duration as coerce_duration_expr
from encore.functions.text import normalize_code as normalize_code_expr
from encore.functions.text import sanitize_code as sanitize_code_expr
from encore.operators import approx, audience, board, catalog, fairness, influence, journeys, lookups, search, stats
from encore.session import new_run_dir
from encore.sources.tables import export_json, load_requests, load_tables, materialize, read_table

# Snapshot time of the operational extracts.
SNAPSHOT_AS_OF = datetime(2026, 12, 31, 0, 0, 0)


def top_queued_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three songs queued most often across all sessions."""
    return stats.top_queued_songs(load_tables(spark, data_dir), 3)


def artist_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time top ten artists; the result is also exported as JSON records with NULL fields kept."""
    run = new_run_dir(spark, "artist_leaderboard")
    board_df = materialize(stats.artist_leaderboard(load_tables(spark, data_dir)), posixpath.join(run, "parquet"))
    export_json(board_df, posixpath.join(run, "json"))
    return board_df


def artist_leaderboard_between(spark: SparkSession, data_dir: str,
                               start: str | None = "2026-06-01", end: str | None = "2026-06-30") -> DataFrame:
    """Top ten artists over items queued between two dates, both days included in full."""
    return stats.artist_leaderboard(load_tables(spark, data_dir), start, end)


def artist_monthly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten artists of every calendar month."""
    return stats.artist_monthly_leaderboard(load_tables(spark, data_dir))


def queued_between(spark: SparkSession, data_dir: str, start: str | None = "2026-06-01",
                   end: str | None = "2026-06-30") -> DataFrame:
    """Queue items queued between two dates, both days included in full."""
    return lookups.queued_between(load_tables(spark, data_dir), start, end)


def session_playback_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: songs played, their catalog seconds and the two-decimal average."""
    return stats.session_playback_stats(load_tables(spark, data_dir))


def votes_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: votes cast and average votes per session voted in."""
    return stats.votes_cast(load_tables(spark, data_dir))


def votes_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and session: votes received on the songs the user added."""
    return stats.votes_received(load_tables(spark, data_dir))


def personal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal dashboard of every user; also exported as JSON records with NULL fields kept."""
    run = new_run_dir(spark, "personal_stats")
    result = materialize(stats.personal_stats(load_tables(spark, data_dir)), posixpath.join(run, "parquet"))
    export_json(result, posixpath.join(run, "json"))
    return result


def host_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.host_activity(load_tables(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.session_summary(load_tables(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.user_activity(load_tables(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.daily_activity(load_tables(spark, data_dir))


def song_skip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.song_skip_rate(load_tables(spark, data_dir))


def queue_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.queue_wait_times(load_tables(spark, data_dir))


def playback_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.playback_history(load_tables(spark, data_dir))


def duplicate_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.duplicate_artist_names(load_tables(spark, data_dir))


def login_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.login_activity(load_tables(spark, data_dir), SNAPSHOT_AS_OF)


def session_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.session_top_songs(load_tables(spark, data_dir), 3)


def related_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per song, the ten songs most often queued in the same sessions, to suggest what to add next."""
    return catalog.related_songs(load_tables(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts: how many of the users first active in a week came back in each later week."""
    return stats.user_retention(load_tables(spark, data_dir))


def approx_session_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_session_voters(load_tables(spark, data_dir))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_artist_listeners(load_tables(spark, data_dir))


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_wait_percentiles(load_tables(spark, data_dir))


# Queue views.

def enrich_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return board.enrich_queue(load_tables(spark, data_dir))


def ranked_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return board.ranked_queue(load_tables(spark, data_dir))


def split_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return board.split_queue(board.ranked_queue(load_tables(spark, data_dir)))


def queue_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return board.queue_board(load_tables(spark, data_dir))


def now_playing(spark: SparkSession, data_dir: str) -> DataFrame:
    return board.now_playing(load_tables(spark, data_dir))


def next_track(spark: SparkSession, data_dir: str) -> DataFrame:
    return board.next_track(load_tables(spark, data_dir))


def next_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return board.next_positions(load_tables(spark, data_dir))


# Lookups over the request log.

def open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.open_sessions(load_tables(spark, data_dir))


def valid_provider_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.valid_provider_tokens(load_tables(spark, data_dir), SNAPSHOT_AS_OF)


def joinable_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.joinable_sessions(load_tables(spark, data_dir), load_requests(spark, data_dir, "join"))


def lookup_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.lookup_users(load_tables(spark, data_dir), load_requests(spark, data_dir, "login"))


def participant_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.participant_roles(load_tables(spark, data_dir), load_requests(spark, data_dir, "role"))


def authorized_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.authorized_hosts(load_tables(spark, data_dir), load_requests(spark, data_dir, "sync"))


def resolve_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.resolve_logins(load_tables(spark, data_dir), load_requests(spark, data_dir, "whoami"))


def votable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.votable_requests(load_tables(spark, data_dir), load_requests(spark, data_dir, "vote"))


# Column transforms over whole tables.

def _coded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return (load_requests(spark, data_dir).where(F.col("session_code").isNotNull())
            .select("request_id", F.col("session_code").alias("raw_code")))


def normalize_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed session code, normalised as the join and create forms do."""
    return _coded_requests(spark, data_dir).withColumn("normalized_code", normalize_code_expr("raw_code"))


def sanitize_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed session code, cleaned as the join box does, and whether it is usable."""
    return (_coded_requests(spark, data_dir).withColumn("sanitized_code", sanitize_code_expr("raw_code"))
            .withColumn("usable", F.length("sanitized_code") == 5))


def format_clock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each song's length as m:ss."""
    songs = load_tables(spark, data_dir).songs
    return songs.select("song_id", "duration_seconds", format_clock("duration_seconds").alias("clock"))


def format_elapsed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each Played item actually played, rounded to seconds, with its dashboard label."""
    played = load_tables(spark, data_dir).where("queue_items", F.col("status") == "Played")
    elapsed = seconds_between("started_at", "ended_at")
    rounded = F.floor(F.coalesce(elapsed, F.lit(0.0)) + F.lit(0.5)).cast("long")
    return played.select("queue_item_id", rounded.alias("elapsed_seconds"), format_elapsed(elapsed).alias("label"))


def coerce_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration text of every enqueue request as whole seconds."""
    return (load_requests(spark, data_dir, "enqueue")
            .select("request_id", F.col("duration_seconds").alias("raw"),
                    coerce_duration_expr("duration_seconds").alias("seconds")))


def song_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per song: plays, distinct listeners, hearings and the time heard."""
    return audience.song_audience(load_tables(spark, data_dir), SNAPSHOT_AS_OF)


def peak_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the most users present at once and when; sessions idle for a day count as closed."""
    closed = audience.close_idle_sessions(load_tables(spark, data_dir), SNAPSHOT_AS_OF - timedelta(days=1))
    return audience.peak_attendance(closed.tables, SNAPSHOT_AS_OF)


def search_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stored songs that fit each logged search best, typing errors forgiven."""
    return search.search_catalog(load_tables(spark, data_dir), read_table(spark, data_dir, "search_responses"))


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of each user grouped into visits that end after half an hour of silence."""
    return journeys.user_visits(load_tables(spark, data_dir), load_requests(spark, data_dir))


def host_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of creation, how many sessions got a first song, vote and play."""
    return journeys.host_funnel(load_tables(spark, data_dir))


def play_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every song started, and the top-voted song that was due at that moment."""
    return fairness.play_order_audit(load_tables(spark, data_dir))


def taste_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users scored by the votes their songs draw, each vote weighing as much as its voter stands for."""
    return influence.taste_makers(load_tables(spark, data_dir), new_run_dir(spark, "taste_makers"))

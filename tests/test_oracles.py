"""Each query against its DuckDB SQL, on the sf0.01 tables and on the small odd copy."""

from __future__ import annotations

import pytest

from encore.plans import reports, transforms
from tests.duckdb_check import assert_same, sql_for

QUERIES = {
    "top_queued_songs": reports.top_queued_songs,
    "artist_leaderboard": reports.artist_leaderboard,
    "artist_leaderboard_between": reports.artist_leaderboard_between,
    "artist_monthly_leaderboard": reports.artist_monthly_leaderboard,
    "queued_between": reports.queued_between,
    "session_playback_stats": reports.session_playback_stats,
    "votes_cast": reports.votes_cast,
    "votes_received": reports.votes_received,
    "personal_stats": reports.personal_stats,
    "host_activity": reports.host_activity,
    "session_summary": reports.session_summary,
    "user_activity": reports.user_activity,
    "daily_activity": reports.daily_activity,
    "song_skip_rate": reports.song_skip_rate,
    "queue_wait_times": reports.queue_wait_times,
    "playback_history": reports.playback_history,
    "duplicate_artist_names": reports.duplicate_artist_names,
    "login_activity": reports.login_activity,
    "session_top_songs": reports.session_top_songs,
    "related_songs": reports.related_songs,
    "user_retention": reports.user_retention,
    "song_audience": reports.song_audience,
    "peak_attendance": reports.peak_attendance,
    "search_catalog": reports.search_catalog,
    "user_visits": reports.user_visits,
    "host_funnel": reports.host_funnel,
    "play_order_audit": reports.play_order_audit,
    "close_idle_sessions": transforms.close_idle_sessions,
    "merge_duplicate_artists": transforms.merge_duplicate_artists,
    "enrich_queue": reports.enrich_queue,
    "ranked_queue": reports.ranked_queue,
    "split_queue": reports.split_queue,
    "queue_board": reports.queue_board,
    "now_playing": reports.now_playing,
    "next_track": reports.next_track,
    "next_positions": reports.next_positions,
    "open_sessions": reports.open_sessions,
    "valid_provider_tokens": reports.valid_provider_tokens,
    "joinable_sessions": reports.joinable_sessions,
    "lookup_users": reports.lookup_users,
    "participant_roles": reports.participant_roles,
    "authorized_hosts": reports.authorized_hosts,
    "resolve_logins": reports.resolve_logins,
    "votable_requests": reports.votable_requests,
    "normalize_code": reports.normalize_code,
    "sanitize_code": reports.sanitize_code,
    "format_clock": reports.format_clock_report,
    "format_elapsed": reports.format_elapsed_report,
    "coerce_duration": reports.coerce_duration,
    "expire_playing": transforms.expire_playing,
    "expire_playing_inclusive": transforms.expire_playing_inclusive,
    "check_domains": transforms.check_domains,
    "check_foreign_keys": transforms.check_foreign_keys,
    "cast_votes": transforms.cast_votes,
    "clean_votes": transforms.clean_votes,
    "register_users": transforms.register_users,
    "record_logins": transforms.record_logins,
    "merge_provider_tokens": transforms.merge_provider_tokens,
    "check_required": transforms.check_required,
    "check_unique": transforms.check_unique,
    "load_votes_atomic": transforms.load_votes_atomic,
    "ingest_request_log": transforms.ingest_request_log,
}


def test_attendance_of_tables_too_large_to_broadcast(spark, sf001):
    """Changed rows then meet the stored ones in shuffled joins, whose unions adaptive execution must be able to run."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        assert_same(reports.peak_attendance(spark, sf001), sf001, sql_for("peak_attendance"))
    finally:
        spark.conf.set(key, before)

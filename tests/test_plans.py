"""Plan shape: no Python in batch report plans, no cartesian products, pushed-down filters."""

from __future__ import annotations

import re

import pytest

from encore.plans import reports

REPORTS = ["top_queued_songs", "artist_leaderboard_between", "artist_monthly_leaderboard", "session_playback_stats",
           "personal_stats", "session_summary", "user_activity", "ranked_queue", "queue_board", "next_track",
           "now_playing", "split_queue", "joinable_sessions", "resolve_logins", "votable_requests",
           "approx_session_voters", "approx_wait_percentiles"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_batch_plan_is_jvm_only_and_has_no_cartesian_product(spark, sf001, name):
    text = plan_text(getattr(reports, name)(spark, sf001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in text, f"{name} plan contains {banned}"


def test_date_bounds_reach_the_scan(spark, sf001):
    text = plan_text(reports.queued_between(spark, sf001))
    assert "PushedFilters: [IsNotNull(queued_at), GreaterThanOrEqual(queued_at" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(reports.top_queued_songs(spark, sf001))
    assert "ReadSchema: struct<queue_item_id:bigint,song_id:bigint>" in text
    assert "ReadSchema: struct<song_id:bigint,song_name:string,artist_id:bigint>" in text


def test_the_board_is_not_shuffled_for_the_viewers_votes(spark, sf001):
    """There is a row for each viewer and item; only the far fewer votes are dealt out by viewer."""
    assert not re.search(r"hashpartitioning\(queue_item_id#\d+L?, (viewer_)?user_id", plan_text(reports.queue_board(spark, sf001)))

"""Approximate reports stay within their error budgets of the exact answers."""

from __future__ import annotations

import math

from encore.plans import reports
from tests.duckdb_check import duck


def test_distinct_voters_and_listeners_within_five_percent(spark, sf001):
    _, exact = duck(sf001, """
        SELECT q.session_id, count(DISTINCT v.user_id) FROM (SELECT DISTINCT * FROM votes) v
        JOIN (SELECT DISTINCT * FROM queue_items) q ON q.queue_item_id = v.queue_item_id GROUP BY 1""")
    got = {r.session_id: r.voters for r in reports.approx_session_voters(spark, sf001).collect()}
    assert set(got) == {s for s, _ in exact}
    assert all(abs(got[s] - n) <= 0.05 * n for s, n in exact)

    _, exact = duck(sf001, """
        SELECT s.artist_id, count(DISTINCT q.added_by_user_id) FROM (SELECT DISTINCT * FROM queue_items) q
        JOIN songs s ON s.song_id = q.song_id GROUP BY 1""")
    got = {r.artist_id: r.listeners for r in reports.approx_artist_listeners(spark, sf001).collect()}
    assert set(got) == {a for a, _ in exact}
    assert all(abs(got[a] - n) <= 0.05 * n for a, n in exact)


def test_wait_percentiles_rank_within_one_percent(spark, sf001):
    _, waits = duck(sf001, """
        SELECT session_id, (epoch_us(started_at) - epoch_us(queued_at)) / 1000000.0
        FROM (SELECT DISTINCT * FROM queue_items) WHERE started_at IS NOT NULL AND queued_at IS NOT NULL""")
    by_session: dict[int, list[float]] = {}
    for s, w in waits:
        by_session.setdefault(s, []).append(w)
    for row in reports.approx_wait_percentiles(spark, sf001).collect():
        values = sorted(by_session[row.session_id])
        n = len(values)
        assert row.started_items == n
        for q, got in ((0.5, row.p50_wait_seconds), (0.9, row.p90_wait_seconds)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-6]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)

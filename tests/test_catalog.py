"""Tables after merging artists that were stored twice, and songs brought up to date."""

from __future__ import annotations

import json

from encore.operators.catalog import candidate_pairs, merge_duplicate_artists, refresh_songs, related_songs, shared_sessions
from encore.sources.schemas import SEARCH_RESPONSES
from encore.sources.tables import load_tables, overlay
from tests.helpers import at, item, song, tables


def test_merging_artists_leaves_distinct_names_and_every_song(spark, sf001):
    t = load_tables(spark, sf001)
    result = merge_duplicate_artists(t)
    kept_of = {r.removed_artist_id: r.kept_artist_id for r in result.merged.collect()}
    assert kept_of
    before = {r.artist_id: r for r in t.artists.collect()}
    after = {r.artist_id: r for r in result.artists.collect()}
    assert after.keys() == before.keys() - kept_of.keys()
    for artist_id, row in after.items():
        merged = [before[i] for i in sorted(i for i, kept in kept_of.items() if kept == artist_id)]
        external = next((r.external_artist_id for r in [before[artist_id], *merged] if r.external_artist_id), None)
        assert row.asDict() == before[artist_id].asDict() | {"external_artist_id": external}

    songs = overlay(t.songs, result.songs, "song_id")
    expected = {r.song_id: kept_of.get(r.artist_id, r.artist_id) for r in t.songs.collect()}
    assert {r.song_id: r.artist_id for r in songs.collect()} == expected
    assert merge_duplicate_artists(t.with_(artists=result.artists, songs=songs)).merged.isEmpty()


def test_a_large_session_gives_few_pairs(spark):
    """300 songs meet in one session; each was also queued in a small one, which pairs of songs share."""
    rows = [(0, song) for song in range(300)] + [(1 + song // 2, song) for song in range(300)]
    pairs = candidate_pairs(spark.createDataFrame(rows, "session_id long, song_id long"), 2)
    assert {tuple(r) for r in pairs.collect()} == {(song, song + 1) for song in range(0, 300, 2)}  # not 44,850


def test_large_sessions_count_in_full(spark):
    """Songs share small sessions, large ones or one of each, wherever the line between them is."""
    rows = [(session, song) for session in range(12) for song in range(1, 3 * session + 2) if (song * 7 + session) % 3]
    t = tables(spark, songs=[song(i, 1) for i in range(1, 40)], queue_items=[item(i, *row, position=i) for i, row in enumerate(rows)])
    expected = sorted(map(tuple, related_songs(t).collect()))
    assert len(expected) > 100
    for large in (0, 5, 12):
        assert sorted(map(tuple, related_songs(t, large=large).collect())) == expected


def test_pairs_of_songs_are_shuffled_once(spark):
    """What grows with the pairs is dealt out by one song of each; no lookup of sessions multiplies them."""
    queued = spark.createDataFrame([(session, song) for session in range(50) for song in range(40)], "session_id long, song_id long")
    sessions = queued.groupBy("song_id").count().toDF("song_id", "sessions")
    plan = shared_sessions(queued, sessions, 2)._jdf.queryExecution().executedPlan().toString()
    after = plan[:plan.index("Generate explode(others")]
    assert "Exchange" not in after and "Join" not in after


def response(rid: int, when: float, *tracks: dict) -> tuple:
    # A made-up answer of a search provider.
    return rid, at(when), "typed", json.dumps({"tracks": {"items": list(tracks)}})


def test_songs_take_what_the_newest_response_says(spark):
    t = tables(spark, songs=[song(1, 1, uri=None), song(2, 1), song(3, 1), song(4, 1), dict(song(5, 1), track_id=None)])
    responses = spark.createDataFrame([
        response(1, 10, {"id": "t1", "uri": "new:1", "name": "song 1", "duration_ms": 200_000}, {"id": "t2", "name": "late", "duration_ms": 9e12}),
        response(2, 5, {"id": "t1", "uri": "old:1", "name": "old"}, {"id": "T3", "name": "other case"}),
        response(3, 10, {"id": "t2", "name": " ", "uri": "", "duration_ms": 999, "album": {"name": "album"}}, {"id": "t4", "name": "song 4"}),
        response(4, 20, {"id": None, "name": "no id"}, {"id": "t9", "name": "not stored"}),
    ], SEARCH_RESPONSES)
    songs, report = refresh_songs(t, responses)
    assert sorted(map(tuple, report.collect())) == [
        (1, "new:1", "song 1", None, 200, True), (2, "uri:2", "song 2", "album", 200, False)]
    updated = overlay(t.songs, songs, "song_id")
    assert updated.count() == 5 and refresh_songs(t.with_(songs=updated), responses)[1].count() == 0

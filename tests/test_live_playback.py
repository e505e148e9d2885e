"""Playback in streaming state gives what applying the requests one at a time gives."""

from __future__ import annotations

import random
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
from encore.sources.schemas import API_REQUESTS
from encore.streaming.playback import NEVER, Song, play_events
from tests.helpers import at, item, requests, session, song, tables, user

import pandas as pd


def land(df, folder: Path, name: str) -> None:
    """One file of the log, as the web tier drops it."""
    folder.mkdir(exist_ok=True)
    pq.write_table(df.select(*API_REQUESTS.fieldNames()).toArrow(), folder / f"api_requests_{name}.parquet")


def test_played_songs_leave_the_state():
    songs, last = {}, 0
    for n in range(200):  # a song is queued and played every minute
        moment = n * 60_000_000
        event = dict(outcome=None, user=1, item=NEVER, play_ok=True, length=50_000_000, playable=True)
        events = pd.DataFrame([dict(request_id=2 * n, moment=moment, endpoint="enqueue", **event),
                               dict(request_id=2 * n + 1, moment=moment + 1, endpoint="tick", **event)])
        last, told = play_events(songs, last, events)
        assert [outcome for _, _, outcome, _ in told] == ["queued", "started"]
        assert len(songs) == 1 and isinstance(next(iter(songs.values())), Song)
    assert last == 200

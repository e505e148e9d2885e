"""Search of the stored catalog."""

from __future__ import annotations

import pandas as pd

from encore.operators import search
from tests.helpers import artist, song, tables


def test_parts_of_any_size_find_the_same_songs(spark, monkeypatch):
    """Many songs are somewhat alike; only the best of each part leave it, and no song is missed."""
    names = ["summer rain", "summer train", "Summer  Rain \U0001f3b6", "winter", "rain"]
    t = tables(spark, artists=[artist(1, "The Rains")], songs=[song(i, 1 + i % 2, name=names[i % 5]) for i in range(1, 101)])
    typed = spark.createDataFrame([(q,) for q in ("Summer rain", " summer  RAIN", "sumer rian", "\U0001f3b6", "r", "zzz", " ")], "query_text string")
    expected = sorted(map(tuple, search.search_catalog(t, typed).collect()))
    assert len({row[0] for row in expected}) >= 3 and max(row[2] for row in expected) == 10
    assert search.search_catalog(t, typed, best=100).where("search = 'summer rain' AND score = 1").count() == 40
    monkeypatch.setattr(search, "SONGS_PER_PART", 15)
    monkeypatch.setattr(search, "SEARCHES_PER_PART", 2)
    assert sorted(map(tuple, search.search_catalog(t, typed).collect())) == expected


def test_a_part_hands_on_only_its_best_songs():
    """A thousand songs fit the search, of which ten leave the task."""
    songs = pd.DataFrame({"song_id": range(1000, 0, -1), "text": ["summer rain"] * 1000})
    found = search.best_songs(songs, pd.DataFrame({"search": ["summer rain"]}), 0.5, 10)
    assert sorted(found["song_id"]) == list(range(1, 11)) and set(found["score"]) == {1.0}

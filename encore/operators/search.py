"""Search of the stored catalog that forgives typing errors.

Texts are compared by their triples, runs of three characters. Songs and searches are dealt into parts of bounded size, and
each part of one side meets each part of the other in a task. It counts shared triples by an index of its songs and hands on
only the best songs of each search, so what is shuffled doesn't grow with the number of songs that are somewhat alike.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.sources.tables import Tables

SONGS_PER_PART = 100_000
SEARCHES_PER_PART = 10_000


def search_form(text: Column) -> Column:
    """Lower case, with each run of white space as one space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def triples(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Place of the text and triple, as one number, of each distinct run of three characters in each of ``texts``.

    Two spaces are put in front of a text and one behind.
    """
    padded = "  " + texts + " "
    points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(np.int64)
    text = np.repeat(np.arange(len(texts)), padded.str.len())
    same = text[2:] == text[:-2]
    runs = pd.DataFrame({"text": text[2:][same], "triple": (points[:-2] << 42 | points[1:-1] << 21 | points[2:])[same]}).drop_duplicates()
    return runs["text"].to_numpy(), runs["triple"].to_numpy()


def best_songs(songs: pd.DataFrame, searches: pd.DataFrame, least: float, best: int) -> pd.DataFrame:
    """search, song_id, size and score of the ``best`` of ``songs`` (song_id, text) for each of ``searches`` (search)."""
    if songs.empty or searches.empty:
        return pd.DataFrame({"search": [], "song_id": [], "size": [], "score": []})
    text, triple = triples(songs["text"])
    sizes = np.bincount(text, minlength=len(songs))
    # Songs take their places in the order that decides between equal scores.
    order = np.lexsort((songs["song_id"], sizes))
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    by_triple = np.argsort(triple, kind="stable")
    known, starts = np.unique(triple[by_triple], return_index=True)
    having = {}
    for run, places in zip(known.tolist(), np.split(place[text[by_triple]], starts[1:])):
        if len(places) > len(songs) / 20:  # Frequent triples are added up faster as whole columns.
            having[run] = np.zeros(len(songs), np.uint8)
            having[run][places] = 1
        else:
            having[run] = places

    text, triple = triples(searches["search"])
    found = []
    for i, wants in enumerate(np.split(triple, np.flatnonzero(np.diff(text)) + 1)):
        shared = np.zeros(len(songs), np.min_scalar_type(len(wants)))
        for run in wants.tolist():
            places = having.get(run)
            if places is not None and places.dtype == np.uint8:
                shared += places
            elif places is not None:
                shared[places] += 1
        needed = max(1, np.searchsorted(np.arange(len(wants) + 1) / len(wants), least))
        left = best
        for n in range(int(shared.max()), needed - 1, -1):
            fits = np.flatnonzero(shared == n)[:left]
            found.append((np.full(len(fits), i), order[fits], np.full(len(fits), n / len(wants))))
            left -= len(fits)
            if not left:
                break
    search, song, score = (np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, int), np.empty(0, int), np.empty(0))
    return pd.DataFrame({"search": searches["search"].to_numpy()[search], "song_id": songs["song_id"].to_numpy()[song],
                         "size": sizes[song], "score": score})


def search_catalog(t: Tables, queries: DataFrame, least: float = 0.5, best: int = 10) -> DataFrame:
    """The songs that fit each distinct text of ``queries`` (query_text): search, song_id, rank, score.

    The score is the share of the search's triples that the song's title and artist have; songs from ``least`` on match.
    """
    songs = (t.songs.join(t.artists.select("artist_id", "artist_name"), "artist_id", "left")
             .select("song_id", search_form(F.concat_ws(" ", "song_name", "artist_name")).alias("text")))
    searches = queries.select(search_form(F.col("query_text")).alias("search")).where("search <> ''").distinct()
    parts, blocks = t.songs.count() // SONGS_PER_PART + 1, queries.count() // SEARCHES_PER_PART + 1

    def dealt(rows: DataFrame, key: str, own: str, n: int, other: str, m: int) -> DataFrame:
        others = F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))
        return rows.select("*", F.pmod(F.xxhash64(key), F.lit(n)).cast("long").alias(own), F.explode(others).alias(other))

    def meet(some_songs: pd.DataFrame, some_searches: pd.DataFrame) -> pd.DataFrame:
        return best_songs(some_songs, some_searches, least, best)

    scored = (dealt(songs, "song_id", "part", parts, "block", blocks).groupBy("part", "block")
              .cogroup(dealt(searches, "search", "block", blocks, "part", parts).groupBy("part", "block"))
              .applyInPandas(meet, "search string, song_id long, size long, score double"))
    order = Window.partitionBy("search").orderBy(F.desc("score"), "size", "song_id")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("search", "song_id", F.col("rank").cast("int").alias("rank"), "score"))

"""The song catalog: artists stored twice, songs brought up to date, and songs that are queued together."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.text import blank_to_null, fold_name, strip_space
from encore.sources.search import flatten_tracks
from encore.sources.tables import Tables

# Pairs of songs that one task counts.
PAIRS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class MergedArtists:
    """``merged``: one row per removed artist; ``artists``: all that remain; ``songs``: those that moved."""

    merged: DataFrame
    artists: DataFrame
    songs: DataFrame


def merge_duplicate_artists(t: Tables) -> MergedArtists:
    """Merge artists whose names differ at most in case and trailing spaces into the one with the lowest id.

    That artist keeps its row; if it has no external id, it takes that of the first merged artist with one.
    """
    with_external = F.when(F.col("external_artist_id").isNotNull(), F.struct("artist_id", "external_artist_id"))
    groups = (t.artists.groupBy(fold_name("artist_name").alias("_folded"))
              .agg(F.min("artist_id").alias("kept_artist_id"), F.count("*").alias("_artists"),
                   F.min(with_external)["external_artist_id"].alias("_external")).where("_artists > 1"))
    removed = (t.artists.withColumn("_folded", fold_name("artist_name")).join(groups, "_folded")
               .where("artist_id <> kept_artist_id")
               .select(F.col("artist_id").alias("removed_artist_id"), "kept_artist_id"))
    external = groups.select(F.col("kept_artist_id").alias("artist_id"), "_external")
    artists = (t.artists.join(removed, F.col("artist_id") == F.col("removed_artist_id"), "left_anti")
               .join(external, "artist_id", "left")
               .withColumn("external_artist_id", F.coalesce("external_artist_id", "_external"))
               .select(t.artists.columns))
    songs = (t.songs.join(removed, F.col("artist_id") == F.col("removed_artist_id"))
             .withColumn("artist_id", F.col("kept_artist_id")).select(t.songs.columns))
    counts = t.songs.groupBy(F.col("artist_id").alias("removed_artist_id")).agg(F.count("*").alias("songs_moved"))
    merged = removed.join(counts, "removed_artist_id", "left").fillna(0, ["songs_moved"])
    return MergedArtists(merged, artists, songs)


def refresh_songs(t: Tables, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored songs brought up to date from the newest search response that lists their track.

    Address, name, album and duration are replaced unless the response lacks them. Returns the songs that change, as
    whole rows, and a report of them; ``now_playable`` marks those that had no playable address before.
    """
    texts = ["track_uri", "song_name", "album_name"]
    listed = (flatten_tracks(responses).where("track_id IS NOT NULL")
              .join(t.songs.select("track_id").distinct(), "track_id", "left_semi")
              .join(responses.select("response_id", "ts").distinct(), "response_id"))
    duration = F.expr("try_cast(duration_seconds AS int)")
    newest = listed.groupBy("track_id").agg(F.max_by(
        F.struct(*[F.when(blank_to_null(strip_space(c)).isNotNull(), F.col(c)).alias(c) for c in texts],
                 F.when(duration >= 1, duration).alias("duration_seconds")),
        F.struct("ts", "response_id", "track_index")).alias("new"))
    values = [*texts, "duration_seconds"]
    moved = (t.songs.join(newest, "track_id")
             .where(" OR ".join(f"NOT coalesce(new.{c}, {c}) <=> {c}" for c in values))
             .withColumn("now_playable", F.col("track_uri").isNull() & F.col("new.track_uri").isNotNull())
             .withColumns({c: F.coalesce(f"new.{c}", c) for c in values}))
    return moved.select(t.songs.columns), moved.select("song_id", *values, "now_playable")


def candidate_pairs(queued: DataFrame, least_shared: int) -> DataFrame:
    """Pairs (a, b) of songs that may share ``least_shared`` of the sessions in ``queued`` (session_id, song_id).

    With sessions in order of size, songs that share several meet in the smallest of these, which is not among the
    largest ones of either. So each song skips its ``least_shared`` - 1 largest sessions, and huge sessions hardly
    give any pairs.
    """
    sizes = queued.groupBy("session_id").agg(F.count("*").alias("size"))
    largest = Window.partitionBy("song_id").orderBy(F.desc("size"), F.desc("session_id"))
    met = (queued.join(sizes, "session_id").withColumn("place", F.row_number().over(largest))
           .where(F.col("place") >= least_shared).select("session_id", "song_id"))
    return (met.alias("x").join(met.alias("y"), "session_id").where("x.song_id < y.song_id")
            .select(F.col("x.song_id").alias("a"), F.col("y.song_id").alias("b")).distinct())


def shared_sessions(queued: DataFrame, sessions: DataFrame, least_shared: int, large: int = 2000) -> DataFrame:
    """Pairs (a, b) of songs with the number of sessions in ``queued`` (session_id, song_id) that hold both.

    Pairs are counted where they meet, in sessions of up to ``large`` songs. All pairs of a session go to its song with
    the fewest ``sessions`` (song_id, sessions), so a song that is queued everywhere doesn't fill one task. Larger
    sessions would give too many pairs: these are looked up for pairs that met elsewhere or may share several of them.
    """
    sizes = queued.groupBy("session_id").agg(F.count("*").alias("size"))
    is_large = F.col("size") > large
    met, n_large = sizes.agg(F.sum(F.when(~is_large, F.col("size") * F.col("size") / 2)), F.count_if(is_large)).first()
    small = queued if not n_large else queued.join(sizes.where(is_large), "session_id", "left_anti")
    members = (small.join(sessions, "song_id").groupBy("session_id")
               .agg(F.sort_array(F.collect_list(F.struct("sessions", "song_id")))["song_id"].alias("songs")))
    partners = (members.select("songs", F.posexplode("songs").alias("place", "a"))
                .select("a", F.slice("songs", F.col("place") + 2, F.size("songs")).alias("others")).where(F.size("others") > 0))
    pairs = (partners.repartition(int(met or 0) // PAIRS_PER_TASK + 1, "a").select("a", F.explode("others").alias("b"))
             .groupBy("a", "b").agg(F.count("*").alias("shared_sessions")))
    if n_large:
        rest = queued.join(sizes.where(is_large), "session_id", "left_semi").select("session_id", "song_id")
        held = rest.groupBy("song_id").agg(F.collect_set("session_id").alias("held"))
        pairs = (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "shared_sessions")
                 .unionByName(candidate_pairs(rest, least_shared).withColumn("shared_sessions", F.lit(0).cast("long")))
                 .groupBy("a", "b").agg(F.sum("shared_sessions").alias("shared_sessions"))
                 .join(held.toDF("a", "held_a"), "a", "left").join(held.toDF("b", "held_b"), "b", "left")
                 .select("a", "b", (F.col("shared_sessions") + F.coalesce(F.array_size(F.array_intersect("held_a", "held_b")), F.lit(0)))
                         .alias("shared_sessions")))
    return pairs.where(F.col("shared_sessions") >= least_shared)


def related_songs(t: Tables, k: int = 10, least_shared: int = 2, large: int = 2000) -> DataFrame:
    """Per song, the ``k`` songs most alike by the sessions in which both were queued.

    Similarity is the number of sessions with both songs over the number with either. Songs queued in fewer
    than ``least_shared`` sessions can't reach that many shared ones and leave before songs are paired.
    """
    queued = (t.stored("queue_items").select("session_id", "song_id").distinct()
              .join(t.songs.select("song_id"), "song_id", "left_semi"))
    sessions = queued.groupBy("song_id").agg(F.count("*").alias("sessions")).where(F.col("sessions") >= least_shared)
    queued = queued.join(sessions.select("song_id"), "song_id", "left_semi")
    pairs = (shared_sessions(queued, sessions, least_shared, large)
             .join(sessions.toDF("a", "sessions_a"), "a").join(sessions.toDF("b", "sessions_b"), "b")
             .withColumn("similarity", F.col("shared_sessions")
                         / (F.col("sessions_a") + F.col("sessions_b") - F.col("shared_sessions"))))
    both = pairs.withColumn("pair", F.explode(F.array(
        F.struct(F.col("a").alias("song_id"), F.col("b").alias("related_song_id")),
        F.struct(F.col("b").alias("song_id"), F.col("a").alias("related_song_id")))))
    best = Window.partitionBy("song_id").orderBy(F.desc("similarity"), F.desc("shared_sessions"), "related_song_id")
    return (both.select("pair.*", "shared_sessions", "similarity").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k)
            .select("song_id", "related_song_id", "rank", "shared_sessions", "similarity"))

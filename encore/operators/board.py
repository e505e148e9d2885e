"""The session queue: enrichment, vote tallies, ranking, now playing, next track and positions.

Votes are counted per item before any join (the tally is far smaller than the vote table), and
per-session choices (now playing, next track) are partially aggregated ``min``s over structs, so
a session with a huge queue never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.sequencing import sequence
from encore.sources.tables import Tables


def vote_tallies(t: Tables) -> DataFrame:
    """queue_item_id, vote_count: distinct votes per item, orphan items included."""
    return t.votes.groupBy("queue_item_id").agg(F.count(F.lit(1)).alias("vote_count"))


def enrich_queue(t: Tables) -> DataFrame:
    """Inner star join of items to their song, the song's artist and the adding user."""
    songs = t.songs.select("song_id", "song_name", "duration_seconds", "album_name", "artist_id")
    artists = t.artists.select("artist_id", "artist_name")
    users = t.users.select(F.col("user_id").alias("added_by_user_id"), F.col("username").alias("added_by"))
    return (t.queue_items.select("queue_item_id", "session_id", "position", "status", "queued_at", "song_id",
                                 "added_by_user_id")
            .join(songs, "song_id").join(artists, "artist_id").join(users, "added_by_user_id")
            .select("queue_item_id", "session_id", "position", "status", "queued_at", "song_id", "song_name",
                    "duration_seconds", "album_name", "artist_id", "artist_name", "added_by_user_id", "added_by"))


def with_tallies(items: DataFrame, t: Tables) -> DataFrame:
    """Add vote_count (0 for items without votes)."""
    return (items.join(vote_tallies(t), "queue_item_id", "left")
            .withColumn("vote_count", F.coalesce(F.col("vote_count"), F.lit(0)).cast("long")))


def rank_order():
    """Board order: most votes first, then earliest queued, then lowest id. Position plays no part."""
    return [F.col("vote_count").desc(), F.col("queued_at").asc(), F.col("queue_item_id").asc()]


def ranked_queue(t: Tables) -> DataFrame:
    """Every enriched item with vote_count and its rank 1..n within its session."""
    items = with_tallies(enrich_queue(t).select("queue_item_id", "session_id", "status", "queued_at"), t)
    # Buckets are a coarse prefix of the board order: vote count (descending), then queue hour.
    ranked = sequence(items, ["session_id"], rank_order(),
                      [-F.col("vote_count"), F.floor(F.unix_micros("queued_at") / F.lit(3_600_000_000))],
                      out="rank")
    return ranked.select("session_id", "queue_item_id", "status", "queued_at", "vote_count",
                         F.col("rank").cast("int").alias("rank"))


def split_queue(ranked: DataFrame) -> DataFrame:
    """Now playing (lowest-ranked Playing row) and up next (every non-Playing row); Played dropped."""
    live = ranked.where(F.col("status") != "Played")
    playing = (live.where(F.col("status") == "Playing").groupBy("session_id")
               .agg(F.min("rank").alias("_now_rank")))
    joined = live.join(playing, "session_id", "left")
    slot = (F.when((F.col("status") == "Playing") & (F.col("rank") == F.col("_now_rank")), F.lit("now_playing"))
            .when(F.col("status") != "Playing", F.lit("up_next")))
    return (joined.withColumn("slot", slot).where(F.col("slot").isNotNull())
            .select("session_id", "queue_item_id", "slot", "rank"))


def now_playing(t: Tables) -> DataFrame:
    """Per session, the Playing item with the lowest id, with song and artist names."""
    playing = (t.where("queue_items", F.col("status") == "Playing")
               .select("queue_item_id", "session_id", "song_id", "started_at")
               .join(t.songs.select("song_id", "song_name", "artist_id"), "song_id")
               .join(t.artists.select("artist_id", "artist_name"), "artist_id"))
    first = (playing.groupBy("session_id")
             .agg(F.min(F.struct("queue_item_id", "song_name", "artist_name", "started_at")).alias("_p")))
    return first.select("session_id", "_p.queue_item_id", "_p.song_name", "_p.artist_name", "_p.started_at")


def next_track(t: Tables, items: DataFrame | None = None) -> DataFrame:
    """Per session, the first Queued item with a playable song in board order.

    ``items`` defaults to the stored queue; playback passes the queue state after expiry. Items
    whose song or artist is missing are ignored; the adding user need not exist.
    """
    queued = t.where("queue_items", F.col("status") == "Queued") if items is None else items.where(
        F.col("status") == "Queued")
    candidates = (queued
                  .select("queue_item_id", "session_id", "song_id", "queued_at")
                  .join(t.songs.where(F.col("track_uri").isNotNull())
                        .select("song_id", "track_uri", "song_name", "artist_id"), "song_id")
                  .join(t.artists.select("artist_id", "artist_name"), "artist_id"))
    candidates = with_tallies(candidates, t)
    best = (candidates.groupBy("session_id")
            .agg(F.min(F.struct((-F.col("vote_count")).alias("neg_votes"), "queued_at", "queue_item_id",
                                "track_uri", "song_name", "artist_name", "vote_count")).alias("_b")))
    return best.select("session_id", "_b.queue_item_id", "_b.track_uri", "_b.song_name", "_b.artist_name",
                       "_b.vote_count")


def next_positions(t: Tables) -> DataFrame:
    """Per session, the highest position of any status plus one; 1 for an empty queue."""
    top = t.queue_items.groupBy("session_id").agg(F.max("position").alias("_max"))
    return (t.sessions.select("session_id").join(top, "session_id", "left")
            .select("session_id", (F.coalesce(F.col("_max"), F.lit(0)) + 1).cast("int").alias("next_position")))


def queue_board(t: Tables) -> DataFrame:
    """Each session's enriched queue with tallies, once per participant viewer and once anonymously.

    The output is inherently (viewers x items) per session; it is produced by an equi-join on
    session_id (adaptive execution splits a hot session). Each viewer brings along the items voted for
    in that session, so these many wide rows are never shuffled to find the viewer's own votes.
    """
    items = with_tallies(enrich_queue(t), t)
    sessions = t.sessions.select("session_id", "session_code")
    own = (t.votes.select("queue_item_id", F.col("user_id").alias("viewer_user_id"))
           .join(t.queue_items.select("queue_item_id", "session_id"), "queue_item_id")
           .groupBy("session_id", "viewer_user_id").agg(F.collect_set("queue_item_id").alias("_voted")))
    viewers = (t.participants.select("session_id", F.col("user_id").alias("viewer_user_id")).distinct()
               .unionByName(t.sessions.select("session_id", F.lit(None).cast("long").alias("viewer_user_id")))
               .join(own, ["session_id", "viewer_user_id"], "left"))
    board = items.join(sessions, "session_id").join(viewers, "session_id")
    return board.select("session_code", "viewer_user_id", "queue_item_id", "position", "status", "queued_at",
                        "song_name", "duration_seconds", "album_name", "artist_name", "added_by", "vote_count",
                        F.coalesce(F.array_contains("_voted", F.col("queue_item_id")), F.lit(False)).cast("int").alias("user_has_voted"))

"""Playback kept per session while songs, votes and player ticks stream in.

Each open session has its own streaming state: the songs that play or wait, with their voters, and the last
position given out. A micro-batch touches only the sessions that it names, whatever the size of the stored tables,
and a song leaves the state once it has been played. The stored queue is read once, to fill the state at the start.
Tracks that the catalog lacks have a state of their own, because the first request for one decides its length.
"""

from __future__ import annotations

import heapq
import posixpath
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from encore.functions.numbers import coerce_duration
from encore.functions.text import code_key
from encore.operators.lookups import open_sessions
from encore.sources.schemas import VOTABLE_ITEM_STATUSES
from encore.sources.tables import Tables
from encore.streaming.sources import read_stream, run_until_caught_up

NEVER = -1  # stands for a missing number: a song without a start or a length never ends
NEW_ITEMS = 1 << 61  # songs queued in the stream are known by their request, above all stored items
EVENT = ("session_id long, request_id long, moment long, endpoint string, user long, item long, play_ok boolean, "
         "track_id string, length long, playable boolean, outcome string")
SONG = "position int, moment long, length long, playable boolean, started long, voters array<long>"
OUTCOME = "request_id long, endpoint string, session_id long, outcome string, position int"
ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Workers get this module's code with the query, so they need no installed copy of the package.
register_pickle_by_value(sys.modules[__name__])


@dataclass
class Song:
    """A song of a session's queue; ``started`` is NEVER while it waits, and 0 if it plays since an unknown time."""

    position: int
    moment: int
    length: int
    playable: bool
    started: int = NEVER
    voters: set[int] = field(default_factory=set)

    @property
    def waits(self) -> bool:
        return self.started == NEVER


def play_events(songs: dict[int, Song], last: int, events: pd.DataFrame) -> tuple[int, list[tuple]]:
    """Apply a session's events in order of time to its ``songs``; songs that are over leave.

    Returns the last position given out, and for each event request_id, endpoint, outcome and position.
    """
    board = [(-len(s.voters), s.moment, item) for item, s in songs.items() if s.playable and s.waits]
    heapq.heapify(board)  # outdated entries stay until they come to the top
    playing = {item for item, s in songs.items() if not s.waits}
    told = []
    for e in events.sort_values(["moment", "request_id"]).itertuples():
        outcome, position = e.outcome, None
        if outcome:
            pass
        elif e.endpoint == "enqueue":
            outcome, position = "queued", last + 1
            last, item = position, NEW_ITEMS + e.request_id
            songs[item] = Song(position, e.moment, e.length, e.playable)
            if e.playable:
                heapq.heappush(board, (0, e.moment, item))
        elif e.endpoint == "vote":
            song = songs.get(e.item)
            if song is None:
                outcome = "item_not_found"
            elif e.user in song.voters:
                outcome = "already_voted"
            else:
                outcome, position = "voted", song.position
                song.voters.add(e.user)
                if song.playable and song.waits:
                    heapq.heappush(board, (-len(song.voters), song.moment, e.item))
        else:
            for item in [i for i in playing if songs[i].started and songs[i].length != NEVER]:
                if songs[item].started + songs[item].length < e.moment:
                    playing.remove(item)
                    del songs[item]
            while board and not (board[0][2] in songs and songs[board[0][2]].waits
                                 and -board[0][0] == len(songs[board[0][2]].voters)):
                heapq.heappop(board)
            if playing:
                outcome, position = "still_playing", songs[min(playing)].position
            elif not board:
                outcome = "nothing_to_play"
            elif not e.play_ok:
                outcome = "play_failed"
            else:
                item = heapq.heappop(board)[2]
                outcome, position = "started", songs[item].position
                songs[item].started = e.moment
                playing.add(item)
        told.append((e.request_id, e.endpoint, outcome, position))
    return last, told


class SessionPlayer(StatefulProcessor):
    """The player of one session. Its state holds songs that play or wait, and nothing about those played."""

    def init(self, handle) -> None:
        self.songs = handle.getMapState("songs", "item long", SONG)
        self.last = handle.getValueState("last", "position int")

    def handleInitialState(self, key, stored: pd.DataFrame, timers) -> None:
        known = self.last.get()[0] if self.last.exists() else 0
        self.last.update((max(known, int(stored["last"].max())),))
        for r in stored[stored["item"] != NEVER].itertuples():
            self.songs.updateValue((r.item,), (r.position, r.moment, r.length, r.playable, r.started, [*r.voters]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timers) -> Iterator[pd.DataFrame]:
        before = {item[0]: tuple(song) for item, song in self.songs.iterator()}
        songs = {item: Song(*song[:5], set(song[5])) for item, song in before.items()}
        last, told = play_events(songs, self.last.get()[0] if self.last.exists() else 0, pd.concat(rows))
        self.last.update((last,))
        for item in before.keys() - songs.keys():
            self.songs.removeKey((item,))
        for item, s in songs.items():
            if item not in before or (before[item][4], len(before[item][5])) != (s.started, len(s.voters)):
                self.songs.updateValue((item,), (s.position, s.moment, s.length, s.playable, s.started, sorted(s.voters)))
        found = pd.DataFrame(told, columns=["request_id", "endpoint", "outcome", "position"]).astype({"position": "Int32"})
        found.insert(2, "session_id", key[0])
        yield found

    def close(self) -> None:
        pass


class NewTrack(StatefulProcessor):
    """A track that the catalog lacks: the first request with a length adds it, and later ones get that length."""

    def init(self, handle) -> None:
        self.song = handle.getValueState("song", "length long, playable boolean")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timers) -> Iterator[pd.DataFrame]:
        song = tuple(self.song.get()) if self.song.exists() else None
        events = pd.concat(rows).sort_values(["moment", "request_id"])
        found = []
        for e in events.itertuples(index=False):
            if song is None and e.length > 0:
                song = (e.length, e.playable)
                self.song.update(song)
            found.append(e._replace(outcome="bad_duration") if song is None else e._replace(length=song[0], playable=song[1]))
        yield pd.DataFrame(found, columns=events.columns)

    def close(self) -> None:
        pass


def stored_queues(t: Tables) -> DataFrame:
    """The songs that play or wait in each open session, with their voters; a session without any has one row."""
    songs = (t.songs.join(t.artists.select("artist_id", F.lit(True).alias("known")), "artist_id", "left")
             .select("song_id", (F.col("duration_seconds").cast("long") * 1_000_000).alias("length"),
                     (F.col("track_uri").isNotNull() & F.col("known").isNotNull()).alias("playable")))
    voters = t.votes.groupBy("queue_item_id").agg(F.collect_set("user_id").alias("voters"))
    started = F.when(F.col("status") == "Playing", F.coalesce(F.unix_micros("started_at"), F.lit(0)))
    live = (t.where("queue_items", F.col("status").isin(VOTABLE_ITEM_STATUSES)).join(songs, "song_id", "left")
            .join(voters, "queue_item_id", "left")
            .select("session_id", F.col("queue_item_id").alias("item"), "position", F.unix_micros("queued_at").alias("moment"),
                    "length", "playable", started.alias("started"), "voters"))
    tops = t.stored("queue_items").groupBy("session_id").agg(F.max("position").alias("last"))
    numbers = {c: F.coalesce(c, F.lit(NEVER)) for c in ("item", "position", "moment", "length", "started")}
    return (open_sessions(t).select("session_id").join(tops, "session_id", "left").join(live, "session_id", "left")
            .withColumns({**numbers, "last": F.coalesce("last", F.lit(0)), "playable": F.coalesce("playable", F.lit(False)),
                          "voters": F.coalesce("voters", F.array().cast("array<bigint>"))}))


def checked_events(requests: DataFrame, t: Tables) -> DataFrame:
    """Enqueue, vote and tick requests as events of their open session, with the first check that they fail."""
    sessions = open_sessions(t).select(F.col("session_code").alias("_key"), "session_id")
    holders = t.provider_tokens.select("user_id", F.col("expires_at").alias("_until"))
    artists = t.artists.select("artist_id", F.lit(True).alias("_artist"))
    songs = (t.songs.where("track_id IS NOT NULL").join(artists, "artist_id", "left")
             .groupBy("track_id").agg(F.min(F.struct("song_id", "duration_seconds", "track_uri", "_artist")).alias("_song")))
    missing = F.exists(F.array("track_id", "song_name", "artist_name"), lambda c: F.coalesce(c, F.lit("")) == "")
    enqueue, vote, tick = (F.col("endpoint") == e for e in ("enqueue", "vote", "tick"))
    outcome = (F.when(F.col("user_id").isNull(), "not_logged_in")
               .when(enqueue & missing, "missing_fields").when(vote & F.col("queue_item_id").isNull(), "item_required")
               .when(tick & (F.coalesce("device_id", F.lit("")) == ""), "device_required")
               .when(tick & ~F.coalesce(F.col("_until") > F.col("ts"), F.lit(False)), "no_provider_token")
               .when(F.col("session_id").isNull(), F.when(vote, "item_not_found").otherwise("session_not_found")))
    seconds = F.when(F.col("_song").isNotNull(), F.col("_song.duration_seconds")).otherwise(coerce_duration("duration_seconds"))
    playable = F.when(F.col("_song").isNotNull(), F.col("_song.track_uri").isNotNull() & F.col("_song._artist").isNotNull())
    return (requests.withColumn("_key", code_key("session_code")).join(sessions, "_key", "left")
            .join(holders, "user_id", "left").join(songs, "track_id", "left")
            .select("session_id", "request_id", F.unix_micros("ts").alias("moment"), "endpoint",
                    F.coalesce("user_id", F.lit(NEVER)).alias("user"), F.coalesce("queue_item_id", F.lit(NEVER)).alias("item"),
                    F.coalesce("play_ok", F.lit(True)).alias("play_ok"), "track_id",
                    F.coalesce(seconds.cast("long") * 1_000_000, F.lit(NEVER)).alias("length"),
                    F.coalesce(playable, F.col("track_uri").isNotNull()).alias("playable"), outcome.alias("outcome"),
                    (enqueue & F.col("_song").isNull()).alias("new_track")))


def stream_playback(spark: SparkSession, source: str, t: Tables, out: str, files: str | None = None,
                    max_files_per_trigger: int | None = None, repeats_within: str = "2 days") -> DataFrame:
    """Apply the enqueue, vote and tick requests landing in ``source``; return every request's outcome so far.

    Micro-batches count in the order in which they arrive, and the requests of one in the order of time. Sessions,
    provider tokens and the catalog are those of ``t``. A repeated request is ignored if it arrives within
    ``repeats_within`` of the first. Outcomes go to ``out``/outcomes, exactly once; a restart goes on from the
    checkpoint beside them.
    """
    requests = read_stream(spark, source, "api_requests", files, max_files_per_trigger)
    events = checked_events(requests.where(F.col("endpoint").isin("enqueue", "vote", "tick") & F.col("request_id").isNotNull()
                                           & F.col("ts").isNotNull()), t)
    refused = events.where("outcome IS NOT NULL").select(
        "request_id", "endpoint", "session_id", "outcome", F.lit(None).cast("int").alias("position"))
    valid = events.where("outcome IS NULL")
    added = (valid.where("new_track").drop("new_track").groupBy("track_id")
             .transformWithStateInPandas(NewTrack(), EVENT, "append", "none"))
    played = (valid.where("NOT new_track").drop("new_track").unionByName(added)
              .withColumn("arrived_at", F.current_timestamp()).withWatermark("arrived_at", repeats_within)
              .dropDuplicatesWithinWatermark(["request_id"]).drop("arrived_at").groupBy("session_id")
              .transformWithStateInPandas(SessionPlayer(), OUTCOME, "append", "none",
                                          initialState=stored_queues(t).groupBy("session_id")))
    sink = posixpath.join(out, "outcomes")
    setting = "spark.sql.streaming.stateStore.providerClass"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, ROCKS)  # the one that can hold several states for a key; a query keeps what it starts with
    try:
        query = (refused.unionByName(played).writeStream.format("parquet").option("path", sink)
                 .option("checkpointLocation", posixpath.join(out, "checkpoint")).trigger(availableNow=True).start())
    finally:
        spark.conf.set(setting, usual)
    run_until_caught_up(query)
    return spark.read.schema(OUTCOME).parquet(sink).dropDuplicates(["request_id"])

"""Small hand-built tables for unit tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from encore.sources.schemas import API_REQUESTS, TABLE_SCHEMAS
from encore.sources.tables import Tables

T0 = datetime(2026, 12, 31, 0, 0, 0)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def frame(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    return Tables(**{name: frame(spark, schema, rows.get(name, [])) for name, schema in TABLE_SCHEMAS.items()})


def requests(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, API_REQUESTS, rows)


def user(uid: int, name: str) -> dict:
    # Made-up account for the test; the hash is not a real credential.
    return dict(user_id=uid, username=name, password_hash=f"hash-{uid}", created_at=at(-86400))


def session(sid: int, code: str, status: str = "Active", owner: int = 1) -> dict:
    return dict(session_id=sid, session_code=code, session_name=f"s{sid}", created_by_user_id=owner,
                created_at=at(-3600), started_at=at(-3600), status=status)


def artist(aid: int, name: str) -> dict:
    return dict(artist_id=aid, artist_name=name, created_at=at(-86400))


def song(sid: int, artist_id: int, duration: int = 200, uri: str | None = "uri", track: str | None = None,
         name: str | None = None) -> dict:
    return dict(song_id=sid, track_id=track or f"t{sid}", track_uri=None if uri is None else f"{uri}:{sid}",
                song_name=name or f"song {sid}", artist_id=artist_id, duration_seconds=duration, is_explicit=False,
                created_at=at(-86400))


def item(qid: int, session_id: int, song_id: int, position: int, status: str = "Queued", queued: float = -600,
         started: float | None = None, ended: float | None = None, by: int = 1) -> dict:
    return dict(queue_item_id=qid, session_id=session_id, song_id=song_id, added_by_user_id=by, position=position,
                queued_at=at(queued), status=status, started_at=None if started is None else at(started),
                ended_at=None if ended is None else at(ended))


def vote(vid: int, qid: int, uid: int) -> dict:
    return dict(vote_id=vid, queue_item_id=qid, user_id=uid, vote_type="up", vote_value=1, created_at=at(-300))


def by_id(df: DataFrame, key: str = "request_id") -> dict:
    return {r[key]: r.asDict() for r in df.collect()}

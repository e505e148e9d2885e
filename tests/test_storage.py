"""Folder tables, stored types, all-or-nothing loads and odd values, from rows built here."""

from __future__ import annotations

import json
import posixpath
from datetime import datetime

import pytest
from encore.operators.lookups import queued_between
from encore.plans import transforms
from encore.session import new_run_dir
from encore.sources.requests import ingest_request_log
from encore.sources.schemas import ALL_SCHEMAS, TABLE_SCHEMAS
from encore.sources.tables import  read_table

NOON = datetime(2026, 12, 31, 12)


def small_tables(spark, votes: list[tuple]) -> str:
    """A data folder whose tables are folders of part files: two users, one open session, two queued songs."""
    folder = new_run_dir(spark, "small")
    rows = {
        "users": [(i, f"user{i}", "x", None, None, None, NOON) for i in (1, 2)],
        "artists": [(1, "a", None, NOON)],
        "songs": [(1, None, None, "s", 1, None, 60, False, NOON)],
        "sessions": [(1, "ABCDE", "n", 1, NOON, None, None, "Active")],
        "queue_items": [(i, 1, 1, 1, i, NOON, "Queued", None, None) for i in (1, 2)],
        "votes": votes,
    }
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).repartition(3).write.parquet(posixpath.join(folder, f"{name}.parquet"))
    return folder


def write_requests(spark, folder: str, votes: list[tuple]) -> None:
    """Vote requests (id, time, user, item), each in a part file of its own."""
    schema = ALL_SCHEMAS["api_requests"]
    for request_id, ts, user_id, item in votes:
        values = {"request_id": request_id, "ts": ts, "endpoint": "vote", "user_id": user_id, "session_code": "ABCDE",
                  "queue_item_id": item}
        row = tuple(values.get(f.name) for f in schema.fields)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(
            posixpath.join(folder, "api_requests.parquet"))


def test_atomic_load_takes_the_targets_place_or_leaves_it(spark):
    good = small_tables(spark, [(1, 1, 1, "up", 1, NOON), (1, 1, 1, "up", 1, NOON), (2, 1, 2, "up", 1, NOON)])
    bad = small_tables(spark, [(1, 99, 1, "up", 1, NOON)])
    target = posixpath.join(new_run_dir(spark, "target"), "votes")
    assert tuple(transforms.load_votes_atomic(spark, good, target).first()) == (3, 2, 0, True, 2)
    assert tuple(transforms.load_votes_atomic(spark, bad, target).first()) == (1, 1, 1, False, 0)
    assert spark.read.parquet(target).count() == 2
    assert tuple(transforms.load_votes_atomic(spark, good, target).first()) == (3, 2, 0, True, 2)


def test_a_part_of_another_type_is_refused(spark):
    folder = small_tables(spark, [])
    spark.sql("SELECT 5 AS vote_id").coalesce(1).write.mode("append").parquet(posixpath.join(folder, "votes.parquet"))
    with pytest.raises(Exception, match="(?i)merge|schema"):
        read_table(spark, folder, "votes")


def test_snapshot_keeps_times_without_a_zone(spark):
    out = new_run_dir(spark, "snapshot")
    transforms.load_snapshot(spark, small_tables(spark, []), out)
    assert dict(spark.read.parquet(posixpath.join(out, "users")).dtypes)["created_at"] == "timestamp_ntz"

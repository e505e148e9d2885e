"""Typed reads, snapshots, search payload flattening and request log ingest."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

import pandas as pd
import pytest

from encore.plans import transforms
from encore.sources.tables import SchemaMismatch, read_table
from tests.helpers import at


def test_read_fails_on_schema_mismatch(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-"))
    pd.DataFrame({"artist_id": [1], "artist_name": ["x"], "external_artist_id": [None],
                  "created_at": [1]}).to_parquet(folder / "artists.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(folder), "artists")


def test_load_snapshot_counts_and_keeps_existing(spark, odd):
    out = tempfile.mkdtemp(prefix="run-") + "/snap"
    first = {r.table_name: (r.rows_read, r.rows_kept) for r in transforms.load_snapshot(spark, odd, out).collect()}
    assert all(kept <= read for read, kept in first.values())
    assert first["queue_items"][1] < first["queue_items"][0]
    again = {r.table_name: r.rows_kept for r in transforms.load_snapshot(spark, odd, out).collect()}
    assert again == {k: v[1] for k, v in first.items()}


def body(items):
    return json.dumps({"tracks": {"href": "x", "items": items}})


def track(i, artists, images, ms):
    return {"id": f"id{i}", "uri": f"u{i}", "name": f"n{i}", "duration_ms": ms, "explicit": False,
            "artists": [{"name": a, "type": "artist"} for a in artists],
            "album": {"name": f"al{i}", "images": [{"url": f"img{k}", "height": 1} for k in range(images)]}}


def test_ingest_request_log(spark, odd):
    summary = {r.endpoint: r for r in transforms.ingest_request_log(spark, odd).collect()}
    raw = pd.read_parquet(Path(odd) / "api_requests.parquet")
    for endpoint, group in raw.groupby("endpoint"):
        assert summary[endpoint].rows_read == len(group)
        assert summary[endpoint].rows_kept + summary[endpoint].rows_quarantined == len(group.drop_duplicates(
            subset=["request_id"]))


def test_a_part_that_lacks_a_column_is_refused(spark, tmp_path):
    whole = spark.createDataFrame([(1, "a", "x", at(0)), (2, "b", None, at(0))],
                                  "artist_id long, artist_name string, external_artist_id string, created_at timestamp")
    folder = str(tmp_path / "artists")
    whole.write.parquet(folder)
    assert read_table(spark, str(tmp_path), "artists").count() == 2
    whole.drop("external_artist_id").write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match="external_artist_id"):
        read_table(spark, str(tmp_path), "artists")

"""Streams equal their batch counterparts, with files arriving in pieces and a restart in between."""

from __future__ import annotations

import re
import shutil
import tempfile
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from encore.operators import board, ingest
from encore.sources.requests import read_counts, request_summary, split_requests
from encore.operators.lookups import queued_between
from encore.sources.schemas import TABLE_SCHEMAS
from encore.sources.tables import load_requests, load_tables, read_queue_days, read_table, write_queue_days
from encore.streaming import apply, board as live_board, requests as live_requests, trending as live_trending
from tests.helpers import artist, at, frame, item, session, song, tables, user, vote


def split_files(src: Path, table: str, parts: int, landing: Path, repeat_first: bool = True) -> list[Path]:
    """Split a table into ``parts`` files by row position, plus a file repeating every seventh row."""
    data = pq.read_table(src / f"{table}.parquet")
    files = []
    for k in range(parts):
        idx = [i for i in range(data.num_rows) if i % parts == k]
        path = landing / f"{table}_{k}.parquet"
        pq.write_table(data.take(idx), path)
        files.append(path)
    if repeat_first:
        path = landing / f"{table}_repeat.parquet"
        pq.write_table(data.take(list(range(0, data.num_rows, 7))), path)
        files.append(path)
    return files


def stage(files: list[Path], folder: Path) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    for f in files:
        shutil.copy(f, folder / f.name)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_a_vote_rewrites_only_rows_whose_rank_changed(spark):
    """Ten songs with 9, 8, ... 0 votes; one more vote lifts the sixth past the fifth."""
    t = tables(spark, users=[user(1, "a"), user(2, "b")], artists=[artist(1, "x")], songs=[song(1, 1)], sessions=[session(1, "AAAAA")],
               queue_items=[item(n, 1, 1, n, queued=-n) for n in range(1, 11)],
               votes=[vote(100 * n + k, n, k) for n in range(1, 11) for k in range(10 - n)] + [vote(999, 1, 1)])
    before = board.ranked_queue(t)  # one voter is stored twice for the first song
    assert {r.queue_item_id: r.vote_count for r in before.collect()}[1] == 10
    moved = live_board.moved_rows(before, spark.createDataFrame([(6, 5)], "queue_item_id long, votes long"))
    assert rows(moved, "queue_item_id", "vote_count", "rank") == [(5, 5, 6), (6, 5, 5)]
    shown = board.queue_board(t.with_(participants=frame(spark, TABLE_SCHEMAS["participants"], [
        dict(participant_id=1, session_id=1, user_id=1, joined_at=at(-9), role="Host")])))
    assert shown.count() == shown.select("viewer_user_id", "queue_item_id").distinct().count() == 20


def test_a_month_reads_only_its_files(spark, sf001, tmp_path):
    items = load_tables(spark, sf001).queue_items
    path = write_queue_days(items, str(tmp_path / "queue"))
    june = read_queue_days(spark, path, date(2026, 6, 1), date(2026, 6, 30))
    assert rows(june, *items.columns) == rows(queued_between(items, "2026-06-01", "2026-06-30"), *items.columns)
    scan = june._jdf.queryExecution().executedPlan().toString()
    assert "queued_on" in scan.split("PartitionFilters")[1].split("]")[0]
    days = {r[0].split("queued_on=")[1][:10] for r in june.select("_metadata.file_path").distinct().collect()}
    assert days and all(day.startswith("2026-06") for day in days)
    assert rows(read_queue_days(spark, path), *items.columns) == rows(items, *items.columns)


def test_stream_request_ingest_equals_batch(spark, sf001):
    work = Path(tempfile.mkdtemp(prefix="run-"))
    files = split_files(Path(sf001), "api_requests", 4, work)
    source, out = work / "landing", str(work / "out")
    stage(files[2:], source)
    live_requests.stream_request_ingest(spark, str(source), out, max_files_per_trigger=1)
    stage(files[:2], source)
    summary = live_requests.stream_request_ingest(spark, str(source), out, max_files_per_trigger=1)
    raw = read_table(spark, sf001, "api_requests")
    extra = spark.read.parquet(str(files[-1])).select(*raw.columns)
    kept, bad = split_requests(raw)
    expected = request_summary(read_counts(raw.unionByName(extra)), kept, bad)
    cols = ["endpoint", "rows_read", "rows_kept", "rows_quarantined"]
    assert rows(summary, *cols) == rows(expected, *cols)
    written = spark.read.parquet(out + "/requests")
    assert written.count() == kept.count() == written.select("request_id").distinct().count()


def test_stream_enqueue_equals_batch_in_one_batch(spark, sf001):
    work = Path(tempfile.mkdtemp(prefix="run-"))
    files = split_files(Path(sf001), "api_requests", 1, work, repeat_first=False)
    source = work / "landing"
    stage(files, source)
    t = load_tables(spark, sf001)
    outcomes = apply.stream_apply(spark, str(source), t, str(work / "out"), ["enqueue"])
    log = load_requests(spark, sf001, "enqueue")
    result = ingest.enqueue(t, log, ingest.highest_ids(t, log)).applied  # stored votes name items that don't exist
    assert rows(outcomes, "request_id", "outcome") == rows(result.outcomes, "request_id", "outcome")
    state = apply.current_state(spark, t, str(work / "out"))
    for table in ("artists", "songs", "queue_items"):
        cols = getattr(t, table).columns
        assert rows(getattr(state, table), *cols) == rows(getattr(result.tables, table), *cols)


def test_stream_enqueue_in_pieces_keeps_positions_and_ids_unique(spark, sf001):
    work = Path(tempfile.mkdtemp(prefix="run-"))
    files = split_files(Path(sf001), "api_requests", 3, work)
    source, out = work / "landing", str(work / "out")
    t = load_tables(spark, sf001)
    stage(files[:2], source)
    apply.stream_apply(spark, str(source), t, out, ["enqueue"], max_files_per_trigger=1)
    stage(files[2:], source)
    outcomes = apply.stream_apply(spark, str(source), t, out, ["enqueue"], max_files_per_trigger=1)
    assert outcomes.count() == load_requests(spark, sf001, "enqueue").count()
    items = apply.current_state(spark, t, out).queue_items
    assert items.count() == items.select("queue_item_id").distinct().count()
    assert items.count() == items.select("session_id", "position").distinct().count()
    queued = outcomes.where("outcome = 'queued'").count()
    assert items.count() == t.queue_items.count() + queued


def test_batches_start_from_the_newest_snapshot(spark, sf001, monkeypatch):
    work = Path(tempfile.mkdtemp(prefix="run-"))
    files = split_files(Path(sf001), "api_requests", 3, work)
    source, out = work / "landing", str(work / "out")
    t = load_tables(spark, sf001)
    stage(files, source)
    apply.stream_apply(spark, str(source), t, out, ["enqueue"], max_files_per_trigger=1, snapshot_every=2)
    assert apply.newest_snapshot(spark, out, "queue_items", None)[0] == 2
    assert apply.newest_snapshot(spark, out, "queue_items", 1) is None
    state = apply.current_state(spark, t, out)
    plan = state.queue_items._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*_batch#\d+ >= 2", plan)
    monkeypatch.setattr(apply, "newest_snapshot", lambda *_: None)
    from_all_deltas = apply.current_state(spark, t, out)
    for table in ("artists", "songs", "queue_items"):
        columns = getattr(t, table).columns
        assert rows(getattr(state, table), *columns) == rows(getattr(from_all_deltas, table), *columns)


def test_trending_songs_are_dealt_into_tasks_by_their_number(spark):
    """A task gets a bounded part of the counts, however many there are, and only its best songs leave it."""
    counts = spark.range(6000).select(F.timestamp_seconds(F.lit(1_767_225_600) + F.col("id") % 72 * 3600).alias("hour"),
                                      (F.col("id") % 1000).alias("song_id"), F.lit(1).cast("long").alias("items"))
    counts = counts.withColumn("day", F.to_date("hour"))
    sizes = live_trending.dealt_by_day(counts, 500).groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    assert 6000 <= sizes[0] <= 12000 and sizes[1] <= 2000
    ends = counts.select(F.explode(live_trending.windows_of()).alias("window_end")).distinct()
    found = live_trending.top_of_windows(counts.unionByName(counts), ends, 3)
    totals = counts.select("song_id", F.explode(live_trending.windows_of()).alias("window_end")).groupBy("window_end", "song_id").count()
    best = {}
    for r in totals.collect():
        best.setdefault(r["window_end"], []).append((-r["count"], r["song_id"]))
    expected = sorted((end, song, rank, -n) for end, songs in best.items() for rank, (n, song) in enumerate(sorted(songs)[:3], 1))
    assert rows(found, "window_end", "song_id", "rank", "queue_count") == expected

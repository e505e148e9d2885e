"""Batch transform jobs: apply a day's requests to the snapshot and write new table versions.

Every job takes (spark, data_dir), reads the snapshot tables and the request log under data_dir,
applies one kind of request, writes the changed tables and the outcomes to a fresh run folder under
the session's checkpoint folder, and returns the outcomes read back from that folder. Input folders
are never written.
"""

from __future__ import annotations

import posixpath
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import normalize_code
from encore.operators import audience, catalog, imports, ingest, playback, quality
from encore.plans.reports import SNAPSHOT_AS_OF
from encore.session import new_run_dir
from encore.sources.schemas import TABLE_SCHEMAS
from encore.sources.tables import load_requests, load_tables, materialize, replace_folder, read_table, write_queue_days, write_version


def write_run(spark: SparkSession, job: str, result: DataFrame, changes: dict[str, DataFrame],
              run: str | None = None, base: str | None = None, whole: dict[str, DataFrame] | None = None
              ) -> DataFrame:
    """Write ``result`` and a new table version (changed rows only, see ``write_version``) under a
    new run folder; return the result read back from disk."""
    run = run or new_run_dir(spark, job)
    written = materialize(result, posixpath.join(run, "result"))
    if changes or whole:
        write_version(spark, posixpath.join(run, "version"), base or "", changes, whole)
    return written


def register_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups applied to users; one outcome per request."""
    applied = ingest.register_users(load_tables(spark, data_dir), load_requests(spark, data_dir, "signup"))
    return write_run(spark, "register_users", applied.outcomes, applied.changes, base=data_dir)


def record_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins appended for resolvable login requests; one outcome per request."""
    applied = ingest.record_logins(load_tables(spark, data_dir), load_requests(spark, data_dir, "login"))
    return write_run(spark, "record_logins", applied.outcomes, applied.changes, base=data_dir)


def create_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session creation requests applied; sessions and Host participants written."""
    applied = ingest.create_sessions(load_tables(spark, data_dir), load_requests(spark, data_dir, "create_session"))
    return write_run(spark, "create_sessions", applied.outcomes, applied.changes, base=data_dir)


def assign_session_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated codes for creation requests by known users that name no code."""
    t = load_tables(spark, data_dir)
    requests = load_requests(spark, data_dir, "create_session")
    wanting = (requests.where(F.col("session_code").isNull())
               .join(t.users.select("user_id"), "user_id", "left_semi").select("request_id", "ts"))
    named = requests.where(F.col("session_code").isNotNull()).select(normalize_code("session_code").alias("code"))
    return ingest.assign_session_codes(t, wanting, named_codes=named)


def _enqueue(spark: SparkSession, data_dir: str) -> ingest.EnqueueResult:
    return ingest.enqueue(load_tables(spark, data_dir), load_requests(spark, data_dir, "enqueue"))


def enqueue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue requests applied; artists, songs and queue_items written as new versions."""
    result = _enqueue(spark, data_dir)
    return write_run(spark, "enqueue", result.applied.outcomes, result.applied.changes, base=data_dir)


def upsert_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist resolution of every accepted enqueue request; artists written with added rows."""
    result = _enqueue(spark, data_dir)
    return write_run(spark, "upsert_artists", result.artists, {"artists": result.applied.changes["artists"]},
                     base=data_dir)


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song resolution of every accepted enqueue request; songs written with added rows."""
    result = _enqueue(spark, data_dir)
    return write_run(spark, "upsert_songs", result.songs, {"songs": result.applied.changes["songs"]}, base=data_dir)


def merge_duplicate_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists stored twice merged into one; artists written without the others, songs with their new artist."""
    result = catalog.merge_duplicate_artists(load_tables(spark, data_dir))
    return write_run(spark, "merge_duplicate_artists", result.merged, {"songs": result.songs}, base=data_dir,
                     whole={"artists": result.artists})


def cast_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote requests applied; votes written with the accepted votes appended."""
    applied = ingest.cast_votes(load_tables(spark, data_dir), load_requests(spark, data_dir, "vote"))
    return write_run(spark, "cast_votes", applied.outcomes, applied.changes, base=data_dir)


def merge_provider_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token updates merged by user; returns and writes the whole new provider_tokens table."""
    applied = ingest.merge_provider_tokens(load_tables(spark, data_dir),
                                           load_requests(spark, data_dir, "token_update"))
    run = new_run_dir(spark, "merge_provider_tokens")
    write_version(spark, posixpath.join(run, "version"), data_dir, applied.changes)
    return materialize(applied.tables.provider_tokens, posixpath.join(run, "result"))


def expire_playing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playing items whose song ended before the snapshot time, marked Played."""
    t = load_tables(spark, data_dir)
    _, expired = playback.expire_playing(t, SNAPSHOT_AS_OF)
    return write_run(spark, "expire_playing", expired,
                     {"queue_items": playback.expired_rows(t, SNAPSHOT_AS_OF)}, base=data_dir)


def expire_playing_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host-sync expiry: a song ending exactly at the snapshot time also counts as played."""
    t = load_tables(spark, data_dir)
    _, expired = playback.expire_playing(t, SNAPSHOT_AS_OF, inclusive=True)
    return write_run(spark, "expire_playing_inclusive", expired,
                     {"queue_items": playback.expired_rows(t, SNAPSHOT_AS_OF, inclusive=True)}, base=data_dir)


def start_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """After expiry at the snapshot time, the next track started in every idle open session."""
    applied = playback.start_tracks(load_tables(spark, data_dir), SNAPSHOT_AS_OF)
    return write_run(spark, "start_tracks", applied.outcomes, applied.changes, base=data_dir)


def advance_playback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's first player tick applied; queue_items written with expiries and starts."""
    applied = playback.advance_playback(load_tables(spark, data_dir), load_requests(spark, data_dir, "tick"))
    return write_run(spark, "advance_playback", applied.outcomes, applied.changes, base=data_dir)


def sync_playback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's first host sync applied; queue_items written with expiries and starts."""
    applied = playback.sync_playback(load_tables(spark, data_dir), load_requests(spark, data_dir, "sync"))
    return write_run(spark, "sync_playback", applied.outcomes, applied.changes, base=data_dir)


def replay_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player tick of the log applied in order; the final queue state written."""
    applied = playback.replay_ticks(load_tables(spark, data_dir), load_requests(spark, data_dir, "tick"))
    return write_run(spark, "replay_ticks", applied.outcomes, applied.changes, base=data_dir)


def clean_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct vote row with its load outcome; clean and quarantine tables written."""
    t = load_tables(spark, data_dir, distinct=False)
    run = new_run_dir(spark, "clean_votes")
    classified = materialize(quality.classify_votes(t.votes, t), posixpath.join(run, "result"))
    loaded = F.col("outcome") == "loaded"
    classified.where(loaded).drop("outcome").write.parquet(posixpath.join(run, "tables", "votes"))
    classified.where(~loaded).write.parquet(posixpath.join(run, "tables", "votes_quarantine"))
    return classified


def load_votes_atomic(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """All-or-nothing load of the votes extract into ``target`` (a new folder by default).

    Nothing is written if a row is rejected. Otherwise the votes are written to a new folder, which then takes
    the target's place; what stood there before is kept beside it.
    """
    t = load_tables(spark, data_dir, distinct=False)
    run = new_run_dir(spark, "load_votes_atomic")
    target = target or posixpath.join(run, "tables", "votes")
    classified = quality.classify_votes(t.votes, t)
    counts = classified.agg(F.count(F.lit(1)).alias("rows_distinct"),
                            F.count(F.when(F.col("outcome") != "loaded", 1)).alias("rows_rejected")).first()
    rows_in = t.votes.count()
    accepted = counts["rows_rejected"] == 0
    if accepted:
        loaded = posixpath.join(posixpath.dirname(target), f"{posixpath.basename(run)}-votes")
        classified.drop("outcome").write.parquet(loaded)
        replace_folder(spark, loaded, target)
    summary = spark.createDataFrame(
        [(rows_in, counts["rows_distinct"], counts["rows_rejected"], accepted,
          counts["rows_distinct"] if accepted else 0)],
        "rows_in bigint, rows_distinct bigint, rows_rejected bigint, accepted boolean, rows_loaded bigint")
    return summary


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_required(load_tables(spark, data_dir, distinct=False))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(load_tables(spark, data_dir, distinct=False))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_foreign_keys(load_tables(spark, data_dir, distinct=False))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_domains(load_tables(spark, data_dir, distinct=False))


def flatten_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored search responses as one row per returned track."""
    from encore.sources.search import flatten_tracks as flatten
    from encore.sources.tables import read_table
    return flatten(read_table(spark, data_dir, "search_responses"))


def ingest_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's request log typed, de-duplicated, quarantined and written by endpoint."""
    from encore.sources.requests import ingest_request_log as ingest_log
    from encore.sources.tables import read_table
    return ingest_log(read_table(spark, data_dir, "api_requests"), new_run_dir(spark, "ingest_request_log"))


def replace_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions set up afresh under the codes of ``session_seeds``, with owners added where they are new.

    Owners made here can't sign in before they choose a password: no hash equals the one stored.
    """
    seeds = spark.read.parquet(posixpath.join(data_dir, "session_seeds.parquet"))
    rows = seeds.select(F.col("seed_id").alias("request_id"), F.lit(SNAPSHOT_AS_OF).cast("timestamp").alias("ts"), "session_code",
                        "session_name", "owner_username", F.lit("!").alias("password_hash"))
    applied = ingest.replace_sessions(load_tables(spark, data_dir), rows)
    return write_run(spark, "replace_sessions", applied.outcomes, applied.changes, base=data_dir,
                     whole={"sessions": applied.tables.sessions})


def close_idle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open sessions without activity for a day ended, with their playing songs and present members settled."""
    applied = audience.close_idle_sessions(load_tables(spark, data_dir), SNAPSHOT_AS_OF - timedelta(days=1))
    return write_run(spark, "close_idle_sessions", applied.outcomes, applied.changes, base=data_dir)


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs brought up to date from stored search responses; the changed songs written as a new version."""
    songs, report = catalog.refresh_songs(load_tables(spark, data_dir), read_table(spark, data_dir, "search_responses"))
    return write_run(spark, "refresh_catalog", report, {"songs": songs}, base=data_dir)


def queue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The queue written by day for reports on ranges of dates; one row per day with its number of items."""
    path = write_queue_days(load_tables(spark, data_dir).queue_items, posixpath.join(new_run_dir(spark, "queue_by_day"), "queue"))
    return spark.read.parquet(path).groupBy("queued_on").agg(F.count("*").alias("items"))


def load_snapshot(spark: SparkSession, data_dir: str, out: str | None = None, overwrite: bool = False) -> DataFrame:
    """Typed read of the nine extracts, exact repeats dropped, written as a snapshot with row counts.

    ``out`` defaults to a new folder; an existing snapshot there is kept unless ``overwrite``.
    """
    from encore.sources.tables import read_table, stored_form
    out = out or new_run_dir(spark, "load_snapshot")
    mode = "overwrite" if overwrite else "ignore"
    rows = []
    for name in TABLE_SCHEMAS:
        raw = read_table(spark, data_dir, name)
        stored_form(raw.distinct()).write.mode(mode).parquet(posixpath.join(out, name))
        kept = spark.read.parquet(posixpath.join(out, name)).count()
        rows.append((name, raw.count(), kept))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_kept bigint")


def bulk_load(spark: SparkSession, data_dir: str, atomic: bool = False) -> DataFrame:
    """Prepared rows added to their tables, with an outcome for each.

    Loaded rows are written as a new version of their tables and rejected ones, with their outcome, as
    ``rejected``. With ``atomic`` a table gets its rows only if all of them are accepted.
    """
    t = load_tables(spark, data_dir)
    run = new_run_dir(spark, "bulk_load")
    rows = spark.read.parquet(posixpath.join(data_dir, "import_rows.parquet"))
    imported = {name: materialize(imports.import_table(t, rows, name, SNAPSHOT_AS_OF), posixpath.join(run, "checked", name))
                for name in TABLE_SCHEMAS}
    report = materialize(imports.import_report(rows, imported), posixpath.join(run, "result"))
    accepted = report.where(F.col("batch_ok") if atomic else F.col("outcome") == "loaded").select("import_id")
    changes = {name: df.join(accepted, "import_id", "left_semi").drop("import_id", "outcome")
               for name, df in imported.items()}
    write_version(spark, posixpath.join(run, "version"), data_dir, changes)
    (rows.join(report.where("outcome <> 'loaded'").select("import_id", "outcome"), "import_id")
     .write.parquet(posixpath.join(run, "rejected")))
    return report

"""Continuous application of request files (enqueues above all) to a snapshot, as deltas.

Each micro-batch (requests de-duplicated on request_id with streaming state) is applied with
``apply_requests`` to the current state, which is the base snapshot overlaid with the delta rows
of all earlier batches (per primary key, the row from the latest batch wins). Only the rows a
batch adds or changes are appended, tagged with the batch id, together with the batch's outcomes.
A batch replayed after a failure sees the same earlier deltas and appends the same rows again,
which the overlay absorbs, so every request is applied exactly once and nothing is overwritten.

Every so many batches the changed tables are written whole as a new snapshot. Later batches start from
it and read only the deltas written since, so a batch does not become slower the longer the stream runs.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.requestlog import apply_requests
from encore.sources.schemas import PRIMARY_KEYS, TABLE_SCHEMAS
from encore.sources.tables import Tables, path_exists
from encore.streaming.sources import read_stream, run_until_caught_up

BATCH = "_batch"


def newest_snapshot(spark: SparkSession, out: str, table: str, before_batch: int | None) -> tuple[int, str] | None:
    """The first batch that a completely written snapshot leaves out, and its folder; none after ``before_batch``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    written = path(posixpath.join(out, "snapshots", table, "*", "_SUCCESS"))
    found = written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(written) or []
    folders = [status.getPath().getParent() for status in found]
    snapshots = [(int(folder.getName().split("-")[0]), folder.toString()) for folder in folders]
    return max((s for s in snapshots if before_batch is None or s[0] <= before_batch), default=None)


def changed_tables(spark: SparkSession, out: str) -> list[str]:
    return [table for table in TABLE_SCHEMAS if path_exists(spark, posixpath.join(out, "deltas", table))]


def current_state(spark: SparkSession, base: Tables, out: str, before_batch: int | None = None) -> Tables:
    """The newest snapshot overlaid with the deltas since, of batches before ``before_batch`` (all if None)."""
    changes = {}
    for table in changed_tables(spark, out):
        deltas = spark.read.parquet(posixpath.join(out, "deltas", table))
        if before_batch is not None:
            deltas = deltas.where(F.col(BATCH) < before_batch)
        stored, snapshot = getattr(base, table), newest_snapshot(spark, out, table, before_batch)
        if snapshot:
            first_batch, folder = snapshot
            stored = spark.read.schema(TABLE_SCHEMAS[table]).parquet(folder)
            deltas = deltas.where(F.col(BATCH) >= first_batch)
        key = PRIMARY_KEYS[table]
        columns = TABLE_SCHEMAS[table].fieldNames()
        latest = (deltas.groupBy(key).agg(F.max_by(F.struct(*columns), F.col(BATCH)).alias("_row"))
                  .select("_row.*"))
        changes[table] = stored.join(latest.select(key), key, "left_anti").unionByName(latest.select(*columns))
    return base.with_(**changes) if changes else base


def write_snapshot(spark: SparkSession, base: Tables, out: str, batch_id: int) -> None:
    """Write the changed tables as they stand before ``batch_id``. A repeated attempt writes a folder of its own."""
    state = current_state(spark, base, out, batch_id)
    for table in changed_tables(spark, out):
        name = f"{batch_id}-{uuid.uuid4().hex[:8]}"
        getattr(state, table).write.parquet(posixpath.join(out, "snapshots", table, name))


def outcomes_so_far(spark: SparkSession, out: str) -> DataFrame:
    """Outcome of every request applied so far (one row per request_id)."""
    path = posixpath.join(out, "outcomes")
    if not path_exists(spark, path):
        return spark.createDataFrame([], "request_id bigint, endpoint string, outcome string, position int")
    return spark.read.parquet(path).dropDuplicates(["request_id"])


def stream_apply(spark: SparkSession, source: str, initial: Tables, out: str, endpoints: list[str],
                 files: str | None = None, max_files_per_trigger: int | None = None,
                 snapshot_every: int = 20) -> DataFrame:
    """Apply the requests of ``endpoints`` landing in ``source``; return all outcomes so far.

    After every ``snapshot_every`` batches the changed tables are written whole.
    """
    requests = (read_stream(spark, source, "api_requests", files, max_files_per_trigger)
                .where(F.col("endpoint").isin(endpoints) & F.col("request_id").isNotNull()
                       & F.col("ts").isNotNull())
                .dropDuplicates(["request_id"]))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % snapshot_every == 0:
            write_snapshot(spark, initial, out, batch_id)
        state = current_state(spark, initial, out, batch_id)
        applied = apply_requests(state, batch, endpoints)
        for table, changes in applied.changes.items():
            (changes.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(BATCH)
             .parquet(posixpath.join(out, "deltas", table)))
        applied.outcomes.write.mode("append").parquet(posixpath.join(out, "outcomes"))

    query = (requests.writeStream.foreachBatch(apply)
             .option("checkpointLocation", posixpath.join(out, "checkpoint"))
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return outcomes_so_far(spark, out)

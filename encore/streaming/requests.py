"""Exactly-once ingest of request log files as they land."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.requests import malformed, request_summary
from encore.sources.schemas import API_REQUESTS
from encore.sources.tables import path_exists
from encore.streaming.sources import batch_folder, read_stream, run_until_caught_up


def stream_request_ingest(spark: SparkSession, source: str, out: str, files: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest request files into ``out/requests`` (by endpoint) and ``out/quarantine``.

    Three queries share the source: kept requests, de-duplicated on request_id with streaming
    state and appended by endpoint through the exactly-once file sink; malformed rows,
    de-duplicated on the whole row, to the quarantine sink; and raw row counts per endpoint.
    Each keeps its own checkpoint, so stopping at any point and restarting resumes without
    losing or doubling a request. Returns the per-endpoint summary.
    """
    def stream() -> DataFrame:
        return read_stream(spark, source, "api_requests", files, max_files_per_trigger)

    checkpoints = posixpath.join(out, "checkpoints")
    kept = stream().where(~malformed()).dropDuplicates(["request_id"])
    bad = stream().where(malformed()).dropDuplicates()
    counts = stream().groupBy("endpoint").agg(F.count(F.lit(1)).alias("rows_read"))
    count_sink = posixpath.join(out, "read_counts")

    def append_counts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(batch_folder(count_sink, batch_id))

    queries = [
        kept.writeStream.format("parquet").partitionBy("endpoint").option("path", posixpath.join(out, "requests"))
        .option("checkpointLocation", posixpath.join(checkpoints, "requests")).trigger(availableNow=True).start(),
        bad.writeStream.format("parquet").option("path", posixpath.join(out, "quarantine"))
        .option("checkpointLocation", posixpath.join(checkpoints, "quarantine")).trigger(availableNow=True).start(),
        counts.writeStream.outputMode("update").foreachBatch(append_counts)
        .option("checkpointLocation", posixpath.join(checkpoints, "read_counts")).trigger(availableNow=True).start(),
    ]
    for query in queries:
        run_until_caught_up(query)
    return ingest_summary(spark, out)


def ingest_summary(spark: SparkSession, out: str) -> DataFrame:
    """Per-endpoint summary of what the ingest streams have written so far."""
    def table(name: str) -> DataFrame:
        path = posixpath.join(out, name)
        if path_exists(spark, path):
            return spark.read.parquet(path)
        return spark.createDataFrame([], API_REQUESTS)

    # Counts only grow, and a replayed batch appends the same counts again: the maximum is current.
    read = (spark.read.parquet(posixpath.join(out, "read_counts")).groupBy("endpoint")
            .agg(F.max("rows_read").alias("rows_read"))
            if path_exists(spark, posixpath.join(out, "read_counts"))
            else spark.createDataFrame([], "endpoint string, rows_read bigint"))
    return request_summary(read, table("requests"), table("quarantine"))

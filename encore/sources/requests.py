"""The web tier's request log: typed ingest with quarantine, written by endpoint in request order."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.schemas import ENDPOINTS

def malformed() -> F.Column:
    """A request row that cannot be applied: unknown endpoint, or no request_id or ts."""
    return (~F.coalesce(F.col("endpoint").isin(ENDPOINTS), F.lit(False)) | F.col("request_id").isNull()
            | F.col("ts").isNull())


def split_requests(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined) distinct requests of a raw log; exact repeats count once."""
    distinct = raw.distinct()
    bad = malformed()
    return distinct.where(~bad), distinct.where(bad)


def read_counts(raw: DataFrame) -> DataFrame:
    """endpoint, rows_read: every raw row, repeats included."""
    return raw.groupBy("endpoint").agg(F.count(F.lit(1)).alias("rows_read"))


def request_summary(read: DataFrame, kept: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per endpoint value seen: rows_read (from ``read``), rows_kept and rows_quarantined."""
    k = kept.groupBy("endpoint").agg(F.count(F.lit(1)).alias("rows_kept"))
    q = quarantined.groupBy("endpoint").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    joined = read.join(k, "endpoint", "full").join(q, "endpoint", "full")
    return joined.select("endpoint", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                       for c in ("rows_read", "rows_kept", "rows_quarantined")])


def write_by_endpoint(kept: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write kept requests partitioned by endpoint, each endpoint's files in (ts, request_id) order.

    Range partitioning on (endpoint, ts, request_id) spreads a busy endpoint over many tasks
    instead of one, and file numbers follow the order within each endpoint folder.
    """
    (kept.repartitionByRange("endpoint", "ts", "request_id")
     .sortWithinPartitions("endpoint", "ts", "request_id")
     .write.mode(mode).partitionBy("endpoint").parquet(path))


def ingest_request_log(raw: DataFrame, out: str) -> DataFrame:
    """Split, write kept (by endpoint) and quarantined requests under ``out``; return the summary."""
    kept, quarantined = split_requests(raw)
    write_by_endpoint(kept, posixpath.join(out, "requests"))
    quarantined.write.parquet(posixpath.join(out, "quarantine"))
    spark = raw.sparkSession
    written_kept = spark.read.schema(kept.schema).parquet(posixpath.join(out, "requests"))
    written_bad = spark.read.schema(quarantined.schema).parquet(posixpath.join(out, "quarantine"))
    return request_summary(read_counts(raw), written_kept, written_bad)

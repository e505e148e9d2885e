"""Session settings and the shared work folder used for snapshots, checkpoints and job outputs."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew handling.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unions that keep the partitions of their tables need equal numbers of them, which adaptive execution may change.
    "spark.sql.unionOutputPartitioning": "false",
    # Written tables keep statistics of their times, so filters on time can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(app_name: str = "encore", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_session(spark)
    return spark


def ensure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session.

    All timestamps are UTC wall-clock values; the session time zone is pinned to UTC so that
    casting, day boundaries and month boundaries do not depend on the machine's zone.
    """
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``, which on a cluster names shared storage. Only when the
    setting is absent and Spark runs in local mode does this fall back to a fresh local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="encore-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used: ``<work root>/encore/<job>/<utc time>-<random>``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return posixpath.join(work_root(spark), "encore", job, f"{stamp}-{uuid.uuid4().hex[:8]}")

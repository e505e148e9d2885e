"""Typed reads and writes of the operational tables.

Every read passes an explicit schema; a file whose columns or types differ from it fails the read
instead of being cast. Exact repeated rows (present in the queue, vote and request extracts) are
removed on load so that every operator works over distinct rows.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.session import ensure_session
from encore.sources.schemas import ALL_SCHEMAS, PRIMARY_KEYS, TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored file's columns or types differ from the fixed schema."""


def _same_type(stored: T.DataType, wanted: T.DataType) -> bool:
    # Zone-less timestamps are the stored form of our UTC timestamps.
    if isinstance(wanted, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return stored == wanted


def check_schema(stored: T.StructType, wanted: T.StructType, where: str) -> None:
    stored_fields = [(f.name, f.dataType) for f in stored.fields]
    wanted_fields = [(f.name, f.dataType) for f in wanted.fields]
    if [n for n, _ in stored_fields] != [n for n, _ in wanted_fields] or not all(
            _same_type(s, w) for (_, s), (_, w) in zip(stored_fields, wanted_fields)):
        raise SchemaMismatch(f"{where}: stored schema {stored.simpleString()} differs from "
                             f"{wanted.simpleString()}")


def table_path(root: str, name: str) -> str:
    """Tables are stored as ``<root>/<name>.parquet``, or as a ``<root>/<name>`` folder."""
    return posixpath.join(root, name if name.endswith(".parquet") else f"{name}.parquet")


# Paths whose stored schema was already checked in this process, keyed with their modification time.
_CHECKED: set[tuple[str, int]] = set()


def read_table(spark: SparkSession, root: str, name: str, *, path: str | None = None) -> DataFrame:
    """Read one table with its fixed schema; raise SchemaMismatch if the file disagrees.

    The stored schema is compared once per path and modification time, so repeated jobs over the
    same snapshot do not re-read footers.
    """
    ensure_session(spark)
    wanted = ALL_SCHEMAS[name]
    path = path or _resolve(spark, root, name)
    stamp = (path, _modified(spark, path))
    if stamp not in _CHECKED:
        # Merging reads the footers of all part files in a job and refuses parts whose types differ.
        stored = spark.read.option("mergeSchema", True).parquet(path)
        check_schema(stored.schema, wanted, path)
        check_parts(spark, stored.inputFiles(), wanted)
        _CHECKED.add(stamp)
    return spark.read.schema(wanted).parquet(path)


def check_parts(spark: SparkSession, files: list[str], wanted: T.StructType) -> None:
    """Refuse part files that lack a column, which merged schemas don't show. Tasks read the footers."""
    if len(files) < 2:
        return

    def missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch.column("value").to_pylist()):
            store, path = fs.FileSystem.from_uri(uri)
            with store.open_input_file(path) as file:
                lacking = sorted(set(names) - set(parquet.read_schema(file).names))
            yield pa.RecordBatch.from_pydict({"file": [uri] * len(lacking), "column": pa.array(lacking, pa.string())})

    names = wanted.fieldNames()
    parts = spark.createDataFrame([(file,) for file in files], "value string").repartition(min(len(files), 200))
    found = parts.mapInArrow(missing, "file string, column string").first()
    if found:
        raise SchemaMismatch(f"{found['file']}: the column {found['column']} is missing")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def replace_folder(spark: SparkSession, new: str, target: str) -> None:
    """Rename ``new`` to ``target``. A folder that stood there is renamed too, with ``-before-`` and new's name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(new).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path(target)):
        if not files.rename(path(target), path(f"{target}-before-{posixpath.basename(new)}")):
            raise OSError(f"could not move {target} aside")
    if not files.rename(path(new), path(target)):
        raise OSError(f"could not rename {new} to {target}")


def _modified(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return int(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).getModificationTime())


def _resolve(spark: SparkSession, root: str, name: str) -> str:
    for candidate in (posixpath.join(root, f"{name}.parquet"), posixpath.join(root, name)):
        if path_exists(spark, candidate):
            return candidate
    return posixpath.join(root, f"{name}.parquet")


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Drop exact repeated rows.

    In the extracts, rows sharing a primary key are exact copies, so de-duplicating on the key is
    the same as a full-row distinct, and unlike a full-row distinct it lets column pruning reach
    the scan (a job that needs two columns reads two columns). Votes and queue items are clustered
    by queue item, so the one exchange also serves the per-item tallies and vote-to-item joins.
    """
    key = PRIMARY_KEYS[name]
    if name == "votes":
        return df.repartition("queue_item_id").dropDuplicates(["queue_item_id", key])
    if name == "queue_items":
        return df.repartition("queue_item_id").dropDuplicates([key])
    return df.dropDuplicates([key])


class Tables:
    """The nine operational tables as DataFrames. Immutable: transforms return a new bundle.

    Tables may be given as DataFrames or as zero-argument loaders; a loader runs on first access,
    so a job only scans (and lists files of) the tables it uses.
    """

    __slots__ = ("_frames", "_raw")

    def __init__(self, _raw=None, **frames):
        missing = set(TABLE_SCHEMAS) - set(frames)
        if missing:
            raise TypeError(f"missing tables: {sorted(missing)}")
        object.__setattr__(self, "_frames", dict(frames))
        object.__setattr__(self, "_raw", dict(_raw or {}))

    def where(self, name: str, condition) -> DataFrame:
        """Rows of table ``name`` satisfying ``condition``.

        When the table was loaded with repeats removed, the condition is applied to the stored rows
        before de-duplication (repeats are exact copies, so the result is the same); that lets the
        filter reach the Parquet scan.
        """
        raw = object.__getattribute__(self, "_raw").get(name)
        if raw is not None:
            return distinct_rows(raw().where(condition), name)
        return getattr(self, name).where(condition)

    def stored(self, name: str) -> DataFrame:
        """Rows of table ``name`` as stored, exact repeats included: enough for a maximum or a lookup."""
        raw = object.__getattribute__(self, "_raw").get(name)
        return raw() if raw is not None else getattr(self, name)

    def __getattr__(self, name: str) -> DataFrame:
        frames = object.__getattribute__(self, "_frames")
        if name not in frames:
            raise AttributeError(name)
        value = frames[name]
        if callable(value) and not isinstance(value, DataFrame):
            value = value()
            frames[name] = value
        return value

    def __setattr__(self, name, value):
        raise AttributeError("Tables is immutable; use with_()")

    def with_(self, **changes: DataFrame) -> "Tables":
        frames = object.__getattribute__(self, "_frames")
        raw = {k: v for k, v in object.__getattribute__(self, "_raw").items() if k not in changes}
        return Tables(_raw=raw, **{**frames, **changes})

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, getattr(self, name)) for name in TABLE_SCHEMAS]


# Tables whose extracts may repeat rows exactly.
REPEATING_TABLES = {"queue_items", "votes", "api_requests"}


def load_tables(spark: SparkSession, root: str, *, distinct: bool = True) -> Tables:
    """Typed scan of the nine tables under ``root``; exact repeats removed unless distinct=False."""
    def loader(name: str):
        loaded: list[DataFrame] = []

        def load() -> DataFrame:
            # Memoised, so bundles derived with with_() share one DataFrame per unchanged table.
            if not loaded:
                df = read_table(spark, root, name)
                loaded.append(distinct_rows(df, name) if distinct and name in REPEATING_TABLES else df)
            return loaded[0]
        return load

    frames = {name: loader(name) for name in TABLE_SCHEMAS}
    raw = {}
    if distinct:
        for name in REPEATING_TABLES & set(TABLE_SCHEMAS):
            raw[name] = (lambda n: lambda: read_table(spark, root, n))(name)
    return Tables(_raw=raw, **frames)


def load_requests(spark: SparkSession, root: str, endpoint: str | None = None) -> DataFrame:
    """The request log, one row per request_id, optionally only one endpoint.

    The endpoint filter is applied before de-duplication so that it reaches the Parquet scan.
    """
    df = read_table(spark, root, "api_requests")
    if endpoint is not None:
        df = df.where(df.endpoint == endpoint)
    return df.dropDuplicates(["request_id"])


def stored_form(df: DataFrame) -> DataFrame:
    """Times as the extracts hold them: without a zone."""
    return df.select(*[F.col(f.name).cast("timestamp_ntz").alias(f.name) if isinstance(f.dataType, T.TimestampType)
                       else F.col(f.name) for f in df.schema.fields])


def write_tables(t: Tables, path: str, mode: str = "errorifexists") -> str:
    """Write every table of the bundle to ``<path>/<table>``.

    mode 'errorifexists' refuses to touch an existing snapshot, 'ignore' keeps it, 'overwrite'
    replaces it. Never overwrite a folder the bundle is being read from: write a new one.
    """
    for name, df in t.items():
        stored_form(df).write.mode(mode).parquet(posixpath.join(path, name))
    return path


def read_snapshot(spark: SparkSession, path: str) -> Tables:
    """Read a bundle written by write_tables (already distinct)."""
    def loader(name: str):
        return lambda: read_table(spark, path, name, path=posixpath.join(path, name))

    return Tables(**{name: loader(name) for name in TABLE_SCHEMAS})


def materialize(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write df as Parquet and return a DataFrame reading it back.

    Used to cut lineage: the written table survives executor loss, and everything derived from it
    afterwards reads the files instead of recomputing the plan.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a result as JSON records, keeping NULL fields as explicit nulls."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)
    return path


# Table versions written as changes.

def overlay(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``stored`` with ``changes`` applied: a changed key's row replaces the stored one, new keys are added.

    The stored side is only anti-joined on the (small) set of changed keys, which adaptive
    execution broadcasts, so the stored table is not shuffled.
    """
    columns = stored.columns
    return stored.join(changes.select(key), key, "left_anti").unionByName(changes.select(*columns))


def write_version(spark: SparkSession, path: str, base: str, changes: dict[str, DataFrame],
                  whole: dict[str, DataFrame] | None = None) -> str:
    """Write a new version of the tables under ``path`` as changes against the snapshot at ``base``.

    ``changes`` holds, per table, only rows that were added or modified (whole rows, keyed by
    primary key); ``whole`` holds tables written in full (for example after deletions). A small
    manifest records the base and how each table is stored; ``read_version`` puts them together.
    """
    whole = whole or {}
    for name, df in changes.items():
        df.write.parquet(posixpath.join(path, "changes", name))
    for name, df in whole.items():
        df.write.parquet(posixpath.join(path, "whole", name))
    manifest = [(base, name, "changes") for name in changes] + [(base, name, "whole") for name in whole]
    spark.createDataFrame(manifest, "base string, table_name string, stored_as string").coalesce(1).write.json(
        posixpath.join(path, "manifest"))
    return path


def read_version(spark: SparkSession, path: str) -> Tables:
    """The tables of a version written by ``write_version``."""
    manifest = spark.read.schema("base string, table_name string, stored_as string").json(
        posixpath.join(path, "manifest")).collect()
    if not manifest:
        raise ValueError(f"{path} holds no table version")
    t = load_tables(spark, manifest[0]["base"])
    replaced = {}
    for row in manifest:
        name = row["table_name"]
        stored = read_table(spark, path, name, path=posixpath.join(path, row["stored_as"], name))
        replaced[name] = (stored if row["stored_as"] == "whole"
                          else overlay(getattr(t, name), stored, PRIMARY_KEYS[name]))
    return t.with_(**replaced)


# The queue by day, for reports on ranges of dates.

def write_queue_days(items: DataFrame, path: str) -> str:
    """Write queue items to ``path``/queued_on=<date>, in order of time, so that a range of dates reads only its files."""
    (stored_form(items.withColumn("queued_on", F.to_date("queued_at")).repartitionByRange("queued_at")
                 .sortWithinPartitions("queued_at")).write.partitionBy("queued_on").parquet(path))
    return path


def read_queue_days(spark: SparkSession, path: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Queue items written by ``write_queue_days`` that were queued from ``start`` to ``end``, both days in full."""
    ensure_session(spark)
    items = spark.read.schema(T.StructType([*TABLE_SCHEMAS["queue_items"].fields, T.StructField("queued_on", T.DateType())])).parquet(path)
    if start is not None:
        items = items.where(F.col("queued_on") >= F.lit(start))
    if end is not None:
        items = items.where(F.col("queued_on") <= F.lit(end))
    return items.drop("queued_on")

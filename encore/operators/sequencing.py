"""Ordering helpers shared by the batch transforms: first-wins selection and gap-free numbering.

Both are written to survive a hot key holding a large share of the rows:

* ``first_in_order`` picks each key's winner with a partially aggregated ``min`` of a struct, then
  flags winners by their unique row id, so no task ever holds a whole key group.
* ``sequence`` numbers rows 1, 2, 3 ... within a partition key in a given order. Rows are split
  into buckets given by a coarse prefix of the ordering (for example the minute of a timestamp);
  rows are numbered inside each bucket and shifted by the running count of earlier buckets. Only
  one bucket has to fit a task, and the bucket-count table is small.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], row_id: str,
                   flag: str = "is_first", nulls_group: bool = False) -> DataFrame:
    """Add boolean ``flag``: true for the first row of each key group in ascending ``order``.

    ``row_id`` must be unique per row and is the last tie-break. By default rows with a NULL key
    are never first (NULLs never collide, so they claim nothing); with ``nulls_group`` NULL keys
    form one group, as in GROUP BY.
    """
    if not nulls_group:
        has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        df_keys = df.where(~has_null)
    else:
        df_keys = df
    winners = (df_keys
               .groupBy(*keys)
               .agg(F.min(F.struct(*[F.col(c) for c in [*order, row_id] if c != row_id], F.col(row_id))).alias("_w"))
               .select(F.col(f"_w.{row_id}").alias(row_id), F.lit(True).alias(flag)))
    return df.join(winners, row_id, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def time_bucket(ts: Column | str, seconds: int = 60) -> Column:
    """Monotone bucket of a timestamp: whole ``seconds``-long periods since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("long")


def minute_bucket(ts: Column | str) -> Column:
    """Monotone bucket of a timestamp: whole minutes since the epoch."""
    return time_bucket(ts, 60)


def sequence(df: DataFrame, partition: Sequence[str], order: Sequence[Column], buckets: Sequence[Column],
             out: str = "seq") -> DataFrame:
    """Number rows 1..n within ``partition`` following ``order`` (gap-free, distinct).

    ``buckets`` must be a coarse prefix of ``order``: sorting by the buckets (ascending) and then by
    ``order`` must equal sorting by ``order``. Rows are numbered inside each (partition, bucket)
    group and offset by the number of rows in earlier buckets of the same partition.
    """
    bucket_names = [f"_b{i}" for i in range(len(buckets))]
    tagged = df.withColumns({name: expr for name, expr in zip(bucket_names, buckets)})
    group = [*partition, *bucket_names]

    # Number rows inside each bucket; the bucket sizes are read off the same numbered rows, so the
    # input is shuffled once and the exchange is reused for the offsets.
    local = tagged.withColumn("_rn", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    counts = local.groupBy(*group).agg(F.max("_rn").alias("_n"))
    before = (Window.partitionBy(*partition).orderBy(*[F.col(b).asc_nulls_first() for b in bucket_names])
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, group, "inner")
            .withColumn(out, (F.col("_off") + F.col("_rn")).cast("long"))
            .drop(*bucket_names, "_rn", "_off"))


def running(df: DataFrame, partition: Sequence[str], order: Sequence[Column | str], bucket: Column, value: Column, out: str,
            how: str = "sum", before: bool = False, tasks: int | None = None) -> DataFrame:
    """Add the running sum (or maximum, ``how`` "max") of ``value`` within ``partition`` following ``order``.

    With ``before`` a row's own value doesn't count. ``bucket`` must be a coarse prefix of ``order`` and never null: as
    in ``sequence``, only one bucket has to fit a task, and the totals of earlier buckets are carried over. The buckets
    are dealt out to ``tasks`` tasks, or to the session's number of them.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    tagged = df.withColumns({"_bucket": bucket, "_value": value})
    group = [*partition, "_bucket"]
    if tasks:
        tagged = tagged.repartition(tasks, *group)
    inside = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    earlier = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (tagged.groupBy(*group).agg(agg("_value").alias("_total"))
               .select(*group, agg("_total").over(earlier).alias("_carried")))
    both = (F.coalesce("_inside", F.lit(0)) + F.coalesce("_carried", F.lit(0)) if how == "sum"
            else F.greatest("_inside", "_carried"))
    return (tagged.withColumn("_inside", agg("_value").over(inside)).join(carried, group).withColumn(out, both)
            .drop("_bucket", "_value", "_inside", "_carried"))


def max_value(df: DataFrame, column: str, default: int = 0) -> int:
    """The largest value of an id column (``default`` for an empty table), as a Python int.

    Used to allocate new ids above every existing one; it is one scalar, computed with a
    partially aggregated max.
    """
    value = df.agg(F.max(column)).first()[0]
    return default if value is None else int(value)

"""The songs queued most in the last 24 hours, hour by hour, kept current as queue items arrive.

The stream counts items per hour and song. Each micro-batch writes the counts that changed, by day, and then the top
songs of the windows that these hours belong to. So a late item corrects windows that were reported before, and only
days near the changed hours are read again. Rows are only appended: counts never fall, so the largest one is current,
and the newest batch of a window is. A batch that runs again after a failure appends equal rows, which readers drop.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.sources.tables import path_exists
from encore.streaming.sources import read_stream, run_until_caught_up

WINDOW_HOURS = 24
ROWS_IN_TASK = 50_000  # counts of an hour and song; each takes part in up to 24 windows
COUNTS = "hour timestamp, song_id bigint, items bigint, day date"
TOP = "window_end timestamp, song_id bigint, rank int, queue_count bigint"


def windows_of(hour: str = "hour") -> Column:
    """The ends of all windows that an hour lies in."""
    return F.sequence(F.timestamp_add("HOUR", F.lit(1), hour), F.timestamp_add("HOUR", F.lit(WINDOW_HOURS), hour), F.expr("INTERVAL 1 HOUR"))


def dealt_by_day(counts: DataFrame, rows_in_task: int = ROWS_IN_TASK) -> DataFrame:
    """Counts (hour, song_id, items, day) dealt into tasks by the day that windows end on (``until``) and a ``slice`` of the songs.

    An hour counts in windows of one day or two, so it is copied once at most. The number of tasks follows from the rows.
    """
    days = counts.groupBy("day").count().agg(F.sum("count"), F.max("count")).first()
    total, largest = days[0] or 0, days[1] or 0
    ends = [F.to_date(F.timestamp_add("HOUR", F.lit(hours), "hour")) for hours in (1, WINDOW_HOURS)]
    # Several slices for each task, so that chance makes no task much larger than others.
    return (counts.select("hour", "song_id", "items", F.explode(F.array_distinct(F.array(*ends))).alias("until"))
            .withColumn("slice", F.pmod(F.hash("song_id"), F.lit(1 + 4 * largest // rows_in_task)))
            .repartition(1 + 2 * total // rows_in_task, "until", "slice"))


def top_of_windows(counts: DataFrame, ends: DataFrame, k: int) -> DataFrame:
    """The ``k`` songs with the most items in each window of ``ends`` (window_end), from counts per hour and song.

    Of several counts of an hour and song the largest is current. Windows are filled and ranked where the counts were
    dealt to, so only the best songs of each slice are shuffled, not every song of every window.
    """
    cell = ["until", "slice"]
    # Hours as whole numbers since 1970, of which a day has 24.
    hour, day = F.floor(F.unix_seconds("hour") / 3600), F.unix_date("until") * 24
    inside = F.sequence(F.greatest(hour + 1, day), F.least(hour + WINDOW_HOURS, day + 23))
    wanted = ends.select(F.floor(F.unix_seconds("window_end") / 3600).alias("end"))
    totals = (dealt_by_day(counts).groupBy(*cell, "hour", "song_id").agg(F.max("items").alias("items"))
              .select(*cell, "song_id", "items", F.explode(inside).alias("end")).join(F.broadcast(wanted), "end", "left_semi")
              .groupBy(*cell, "end", "song_id").agg(F.sum("items").alias("queue_count")))

    def best(df: DataFrame, *within: str) -> DataFrame:
        order = Window.partitionBy(*within, "end").orderBy(F.desc("queue_count"), "song_id")
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    window_end = F.timestamp_seconds(F.col("end") * 3600).alias("window_end")
    return best(best(totals, *cell).drop("rank")).select(window_end, "song_id", "rank", "queue_count")


def stream_trending_songs(spark: SparkSession, source: str, out: str, k: int = 10, files: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run over every queue item file present in ``source`` (restartable from ``out``); the top songs of all windows."""
    items = read_stream(spark, source, "queue_items", files, max_files_per_trigger)
    counts = (items.select("queue_item_id", "song_id", F.date_trunc("hour", "queued_at").alias("hour"))
              .dropDuplicates(["queue_item_id"]).groupBy("hour", "song_id").agg(F.count("*").alias("items")))
    hours, top = posixpath.join(out, "hours"), posixpath.join(out, "top")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("day", F.to_date("hour")).persist()
        first, last = changed.agg(F.min("day"), F.max("day")).first()
        if first is not None:
            # In order of time, so that a task writes files for few days.
            changed.repartitionByRange("hour", "song_id").write.mode("append").partitionBy("day").parquet(hours)
            near = (spark.read.schema(COUNTS).parquet(hours)
                    .where(F.col("day").between(F.date_sub(F.lit(first), 1), F.date_add(F.lit(last), 1))))
            ends = changed.select("hour").distinct().select(F.explode(windows_of()).alias("window_end")).distinct()
            top_of_windows(near, ends, k).withColumn("batch", F.lit(batch_id)).write.mode("append").parquet(top)
        changed.unpersist()

    query = (counts.writeStream.outputMode("update").foreachBatch(refresh)
             .option("checkpointLocation", posixpath.join(out, "checkpoint")).trigger(availableNow=True).start())
    run_until_caught_up(query)
    return current_top(spark, top)


def current_top(spark: SparkSession, top: str) -> DataFrame:
    """The top songs of every window as last written."""
    if not path_exists(spark, top):
        return spark.createDataFrame([], TOP)
    written = spark.read.schema(f"{TOP}, batch bigint").parquet(top)
    newest = written.groupBy("window_end").agg(F.max("batch").alias("batch"))
    return written.join(newest, ["window_end", "batch"]).drop("batch").distinct()

"""Approximate distinct counts and percentiles, cheap enough to refresh over all sessions at once.

HyperLogLog sketches and quantile summaries merge map-side, so state per group stays small no
matter how many rows a session or artist has. Repeated rows don't change a distinct count, so these
reports read the rows as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.clock import seconds_between
from encore.sources.tables import Tables

# Distinct counts use HLL sketches with 2^14 buckets: about 0.8 % relative standard error for
# large groups, and coupon lists (practically exact) for small ones, inside a 5 % error budget.
HLL_LG_K = 14
# Quantile summary accuracy: rank error at most 1 / accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def _distinct_estimate(column: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_LG_K)).cast("double")


def approx_session_voters(t: Tables) -> DataFrame:
    """Per session with votes on existing items: estimated distinct voters."""
    votes = t.stored("votes").select("queue_item_id", "user_id").join(
        t.stored("queue_items").select("queue_item_id", "session_id"), "queue_item_id")
    return (votes.groupBy("session_id")
            .agg(_distinct_estimate("user_id").alias("voters")))


def approx_artist_listeners(t: Tables) -> DataFrame:
    """Per artist with queued songs: estimated distinct users who queued them."""
    per_song = (t.stored("queue_items").groupBy("song_id")
                .agg(F.hll_sketch_agg("added_by_user_id", HLL_LG_K).alias("users"))
                .join(t.songs.select("song_id", "artist_id"), "song_id"))
    return (per_song.groupBy("artist_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("listeners")))


def approx_wait_percentiles(t: Tables) -> DataFrame:
    """Per session: started items and approximate median and 90th percentile of the wait."""
    waits = (t.where("queue_items", F.col("queued_at").isNotNull() & F.col("started_at").isNotNull())
             .select("session_id", seconds_between("queued_at", "started_at").alias("wait")))
    q = F.percentile_approx("wait", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (waits.groupBy("session_id").agg(F.count(F.lit(1)).alias("started_items"), q.alias("_q"))
            .select("session_id", "started_items", F.col("_q")[0].alias("p50_wait_seconds"),
                    F.col("_q")[1].alias("p90_wait_seconds")))

"""Connected components of a graph given as a table of links, without gathering any of it."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import new_run_dir
from encore.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to the smallest node of its component: node, component.

    Rounds of two steps turn the links into stars. In the first every node passes the smallest of its
    neighbours on to the larger ones; in the second it links its smaller neighbours to the smallest.
    The number of rounds grows with the logarithm of the longest path. Each round is a written table.
    """
    run = new_run_dir(links.sparkSession, "components")
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = materialize(links, posixpath.join(run, "round=0"))
    turn, state = 0, None
    while True:
        new_state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new_state == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state, turn = new_state, turn + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        passed = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .distinct())
        smallest = passed.groupBy("a").agg(F.min("b").alias("least"))
        moved = (passed.join(smallest, "a").where("b <> least")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = materialize(moved.unionByName(smallest.select("a", F.col("least").alias("b"))).distinct(),
                            posixpath.join(run, f"round={turn}"))

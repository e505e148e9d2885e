"""Exact search for the vectors with the largest inner product, pruned by segment statistics.

A vector is cut into segments, and each keeps its mean and deviation. For two vectors the sum over the
segments of length * (product of means + product of deviations) is never below the inner product, so
its negative bounds their distance, the negative inner product, from below. The bound is taken with few
segments for all pairs, with more for those left, and the exact product is computed for survivors.

Queries and vectors are dealt into parts of bounded size, and every part of the queries meets every part
of the vectors in a task of its own. Neither side passes through the driver.
"""

from __future__ import annotations

import posixpath

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import new_run_dir

MATCH_SCHEMA = "query_id long, vec_id long, score long"
RESULT = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def segment_statistics(vectors: np.ndarray, n_segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that their products sum to the bound."""
    parts = []
    for part in np.array_split(vectors, min(n_segments, vectors.shape[1]), axis=1):
        root = np.sqrt(part.shape[1])
        parts += [part.mean(1) * root, part.std(1) * root]
    return np.stack(parts, axis=1)


class BestMatches:
    """The ``k`` best scores of each query so far; equal scores go to the smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int, levels: tuple[int, ...] = (4, 16)) -> None:
        self.query_ids, self.queries, self.k, self.levels = query_ids, queries, k, levels
        self.statistics = [segment_statistics(queries, n) for n in levels]
        self.ids = [np.zeros(0, np.int64)] * len(queries)
        self.scores = [np.zeros(0)] * len(queries)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        coarse, *finer = [segment_statistics(vectors, n) for n in self.levels]
        bounds = self.statistics[0] @ coarse.T
        for i, query in enumerate(self.queries):
            # Scores are whole numbers, so half a unit covers rounding in the bounds.
            least = self.scores[i][-1] - 0.5 if len(self.scores[i]) == self.k else -np.inf
            left = np.flatnonzero(bounds[i] >= least)
            for own, theirs in zip(self.statistics[1:], finer):
                left = left[theirs[left] @ own[i] >= least]
            left = left[ids[left] != self.query_ids[i]]
            if len(left):
                scores = np.concatenate([self.scores[i], vectors[left] @ query])
                found = np.concatenate([self.ids[i], ids[left]])
                best = np.lexsort((found, -scores))[:self.k]
                self.scores[i], self.ids[i] = scores[best], found[best]


def write_usable(vectors: DataFrame, path: str, scale: int) -> DataFrame:
    """Rows with an id and a vector of finite numbers only, components as ``floor(scale * x)``, read back from ``path``."""
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    (vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
     .select("vec_id", F.size("embedding").alias("length"),
             F.transform(embedding, lambda x: F.floor(x * scale).cast("double")).alias("embedding"))
     .write.parquet(path))
    return vectors.sparkSession.read.schema("vec_id long, length int, embedding array<double>").parquet(path)


def n_parts(vectors: DataFrame, part_bytes: int, least: int = 1) -> int:
    """Parts of at most about ``part_bytes``, but ``least`` of them where each still gets some thousand vectors."""
    rows, numbers = vectors.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    return max(1, -(-numbers * 8 // part_bytes), min(least, rows // 4096))


def matrix(table: pa.Table) -> np.ndarray:
    return table.column("embedding").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
                part_bytes: int = 32 << 20) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the largest inner product.

    Both hold vec_id and embedding; other columns are ignored. Components are first turned into
    ``floor(scale * x)``. Vectors that are null, empty or hold a null or non-finite component take no part,
    nor does a query's own id or a vector of another length. Returns query_id, rank (from 1), vec_id, score;
    equal scores go to the smaller vec_id. A query stored repeatedly is asked once; a repeated row of
    ``vectors`` is a match for each time it is stored. Without queries or vectors there are no rows.

    A task holds one part of each side, at most about ``part_bytes`` each.
    """
    spark = vectors.sparkSession
    run = new_run_dir(spark, "top_matches")
    stored = write_usable(vectors, posixpath.join(run, "vectors"), scale)
    asked = write_usable(queries.select("vec_id", "embedding").distinct(), posixpath.join(run, "queries"), scale)
    vector_parts = n_parts(stored, part_bytes, least=spark.sparkContext.defaultParallelism)
    query_parts = n_parts(asked, part_bytes)

    def dealt(table: DataFrame, own: str, parts: int, other: str, other_parts: int) -> DataFrame:
        # Places in written files are the same in every attempt, and they deal out repeated rows as well.
        place = F.xxhash64(F.monotonically_increasing_id())
        return (table.withColumn(own, F.pmod(place, F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)).cast("array<long>"))))

    def search(asked_part: pa.Table, stored_part: pa.Table) -> pa.Table:
        found = [pa.table({"query_id": [], "vec_id": [], "score": []}, RESULT)]
        if asked_part.num_rows and stored_part.num_rows:
            query_ids, ids = asked_part.column("vec_id").to_numpy(), stored_part.column("vec_id").to_numpy()
            query_vectors, stored_vectors = matrix(asked_part), matrix(stored_part)
            for first in range(0, len(query_ids), 4096):
                best = BestMatches(query_ids[first:first + 4096], query_vectors[first:first + 4096], k)
                for start in range(0, len(ids), 2048):
                    best.add(ids[start:start + 2048], stored_vectors[start:start + 2048])
                found.append(pa.table({
                    "query_id": np.repeat(best.query_ids, [len(x) for x in best.ids]), "vec_id": np.concatenate(best.ids),
                    "score": np.concatenate(best.scores).astype(np.int64)}, RESULT))
        return pa.concat_tables(found)

    keys = ["length", "query_part", "vector_part"]
    found = (dealt(asked, "query_part", query_parts, "vector_part", vector_parts).groupBy(*keys)
             .cogroup(dealt(stored, "vector_part", vector_parts, "query_part", query_parts).groupBy(*keys))
             .applyInArrow(search, MATCH_SCHEMA))
    found.write.parquet(posixpath.join(run, "found"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (spark.read.schema(MATCH_SCHEMA).parquet(posixpath.join(run, "found"))
            .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

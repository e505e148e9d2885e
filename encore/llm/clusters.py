"""Centroid clustering of vectors in whole numbers, with distances read from lookup tables.

Vectors are kept in blocks. A block lists the values that occur in each dimension and holds its vectors as
places in that list. Each round tabulates the squared difference of every listed value to every centroid; a
vector's distances are then sums of looked-up rows, one for each dimension. All sums are exact, so the
result doesn't depend on how vectors are dealt to tasks.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import new_run_dir
from encore.sources.tables import materialize

BLOCKS = "vec_ids array<long>, places binary, vals binary, sizes binary"


@dataclass(frozen=True)
class Clustering:
    """``clusters`` centroids, moved ``rounds`` times, over vectors of ``dimensions`` components that are multiplied
    by ``scale`` and rounded down. ``seed`` decides which vectors the centroids start from."""

    clusters: int = 40
    rounds: int = 5
    dimensions: int = 64
    scale: int = 256
    seed: int = 2
    block_rows: int = 2048


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has the right length and only finite components."""
    limit = F.lit(float("inf"))
    return F.coalesce((F.size(vector) == dimensions) & F.forall(
        vector, lambda x: F.coalesce((x < limit) & (x > -limit), F.lit(False))), F.lit(False))


def write_blocks(vectors: DataFrame, how: Clustering, path: str) -> DataFrame:
    """The usable ``vectors`` (vec_id, embedding) as blocks, written to ``path``."""

    def block(vec_ids: pa.Array, whole: np.ndarray) -> pa.RecordBatch:
        listed = [np.unique(column, return_inverse=True) for column in whole.T]
        sizes = np.array([len(values) for values, _ in listed], "<i4")
        first = np.concatenate([[0], np.cumsum(sizes[:-1])])
        places = np.stack([place + start for (_, place), start in zip(listed, first)], axis=1).astype("<i4")
        return pa.RecordBatch.from_pydict({
            "vec_ids": pa.array([vec_ids.to_pylist()], pa.list_(pa.int64())), "places": [places.tobytes()],
            "vals": [np.concatenate([v for v, _ in listed]).astype("<i8").tobytes()], "sizes": [sizes.tobytes()]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), how.block_rows):
                part = batch.slice(start, how.block_rows)
                flat = part.column("embedding").flatten().to_numpy(zero_copy_only=False)
                whole = np.floor(flat * how.scale).astype(np.int64).reshape(len(part), how.dimensions)
                yield block(part.column("vec_id"), whole)

    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return materialize(kept.where(usable(F.col("embedding"), how.dimensions)).mapInArrow(run, BLOCKS), path)


def first_centroids(vectors: DataFrame, how: Clustering) -> np.ndarray:
    """The vectors that come first by a hash of their ids; equal ids follow each other by their components."""
    chosen = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
              .where(usable(F.col("embedding"), how.dimensions))
              .select(F.sha2(F.concat(F.lit(f"{how.seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256).alias("hash"),
                      "embedding")
              .orderBy(F.asc_nulls_last("hash"), "embedding").limit(how.clusters).collect())
    return np.floor(np.array([row["embedding"] for row in chosen]) * how.scale).astype(np.int64).reshape(-1, how.dimensions)


def nearest(row: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the vectors of a block: their components, the nearest centroid (the first of equals) and its distance."""
    sizes, values = np.frombuffer(row["sizes"], "<i4"), np.frombuffer(row["vals"], "<i8")
    places = np.frombuffer(row["places"], "<i4").reshape(-1, len(sizes))
    dimension = np.repeat(np.arange(len(sizes)), sizes)
    table = (values[:, None] - centroids.T[dimension]) ** 2
    distances = np.zeros((len(places), len(centroids)), np.int64)
    for column in places.T:
        distances += table[column]
    cluster = distances.argmin(axis=1)
    return values[places], cluster, distances[np.arange(len(places)), cluster]


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays.

    A task sums up all its blocks, so what is shuffled and gathered depends on the number of centroids only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for row in (row for batch in batches for row in batch.to_pylist()):
            vectors, cluster, _ = nearest(row, centroids)
            by_cluster = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[by_cluster], return_index=True)
            sums[found] += np.add.reduceat(vectors[by_cluster], first, axis=0)
            counts += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(counts)
        n = centroids.shape[1]
        yield pa.RecordBatch.from_pydict({"cluster": np.repeat(used, n), "dimension": np.tile(np.arange(n), len(used)),
                                          "count": np.repeat(counts[used], n), "total": sums[used].ravel()})

    parts = blocks.select("places", "vals", "sizes").mapInArrow(run, "cluster long, dimension long, count long, total long")
    new = centroids.copy()
    for row in (parts.groupBy("cluster", "dimension")
                .agg(F.sum("count").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()):
        new[row["cluster"], row["dimension"]] = int(row["total"]) // row["n"]
    return new


def cluster_vectors(vectors: DataFrame, how: Clustering = Clustering()) -> DataFrame:
    """Assign each of ``vectors`` (vec_id, embedding) to a cluster.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distances summed over the cluster and
    over all), and ``centroid``, the final centroid's components. Vectors that are null, of another length, or that
    hold null or non-finite components are left out. Repeated rows each count, and so do rows without vec_id; the
    latter start a centroid only where others don't suffice. Fewer vectors than clusters give fewer clusters, an
    empty table gives no rows, and other columns play no part. Scaled components must stay below 2^27.
    """
    spark, run_dir = vectors.sparkSession, new_run_dir(vectors.sparkSession, "clusters")
    blocks = write_blocks(vectors, how, posixpath.join(run_dir, "blocks"))
    centroids = first_centroids(vectors, how)
    result = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], f"{result}, cluster_inertia long, inertia long, centroid array<long>")
    for _ in range(how.rounds):
        centroids = moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            _, cluster, distance = nearest(row, centroids)
            yield pa.RecordBatch.from_pydict({"vec_id": pa.array(row["vec_ids"], pa.int64()),
                                              "cluster": cluster.astype(np.int32), "distance": distance})

    assigned = materialize(blocks.mapInArrow(assign, result), posixpath.join(run_dir, "assigned"))
    sums = {row["cluster"]: row["total"] for row in
            assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    described = spark.createDataFrame(
        [(i, sums[i], sum(sums.values()), centroids[i].tolist()) for i in sorted(sums)],
        "of int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(described), F.col("cluster") == F.col("of")).drop("of")

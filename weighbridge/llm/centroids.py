"""Exact k-means over whole-numbered vectors, with a table of distances to fixed pivots.

Every vector's distances to a few pivots are computed once and stored beside it. In
each round, the difference between a vector's and a centroid's distance to a
pivot bounds their own distance from below, so most centroids are ruled out
without looking at the vector. Those that are left get exact integer distances.

Rounds read the stored table; a lost executor costs the tasks at hand. Sums per
cluster are added up in each task, so a large cluster is no larger a group than a
small one. Null vectors must be left out before, and all need one length. Repeated
rows count once each; fewer vectors than clusters give fewer clusters; an empty
table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.llm.components import stored
from weighbridge.llm.whitening import finite, matrix
from weighbridge.sources.tables import read_table

CLUSTERS, ROUNDS, DIMENSIONS = 16, 3, 64
RESULT = "vec_id long, cluster int, distance long"


def _squares(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = rows - point
    return np.einsum("ij,ij->i", apart, apart)


def _to_pivots(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.column_stack([_squares(rows, p) for p in pivots]).astype(float))


def pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vec_id`` and ``vector`` with ``far``, the distances to the pivots, written to shared storage."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = _to_pivots(matrix(batch.column("vector")), pivots)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("vector"), pa.array(list(far), pa.list_(pa.float64()))],
                    ["vec_id", "vector", "far"])

    return stored(vectors.mapInArrow(measure, "vec_id long, vector array<bigint>, far array<double>"), "pivot-distances")


def nearest(rows: np.ndarray, far: np.ndarray, centroids: np.ndarray,
            centroids_far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row and its squared distance; ties go to the smaller number."""
    bound = np.zeros((len(rows), len(centroids)))
    for p in range(far.shape[1]):
        np.maximum(bound, np.abs(far[:, p, None] - centroids_far[None, :, p]), out=bound)
    label = bound.argmin(1)
    best = np.zeros(len(rows), np.int64)
    for c, centroid in enumerate(centroids):
        mine = label == c
        best[mine] = _squares(rows[mine], centroid)
    first = label.copy()
    for c, centroid in enumerate(centroids):
        # the slack covers the rounding of square roots
        open_ = np.flatnonzero((bound[:, c] <= np.sqrt(best) * (1 + 1e-9) + 1e-6) & (first != c))
        distance = _squares(rows[open_], centroid)
        closer = (distance < best[open_]) | ((distance == best[open_]) & (c < label[open_]))
        best[open_[closer]], label[open_[closer]] = distance[closer], c
    return label, best


def _assignments(batches: Iterator[pa.RecordBatch], centroids: np.ndarray,
                 pivots: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    centroids_far = _to_pivots(centroids, pivots)
    for batch in batches:
        if batch.num_rows:
            rows = matrix(batch.column("vector"))
            yield batch, rows, *nearest(rows, matrix(batch.column("far")), centroids, centroids_far)


def assigned(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and the squared ``distance`` to its centroid."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, label, distance in _assignments(batches, centroids, pivots):
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(label, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    return table.mapInArrow(assign, RESULT)


def moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floored means of their vectors; empty ones stay."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, rows, label, _ in _assignments(batches, centroids, pivots):
            for c in np.unique(label):
                mine = rows[label == c]
                sums[c, 0] += len(mine)
                sums[c, 1:] += mine.sum(0)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(sums)), "sums": list(sums)})

    out = centroids.copy()
    cells = (table.mapInArrow(add, "cluster long, sums array<bigint>")
             .select("cluster", F.posexplode("sums").alias("at", "total"))
             .groupBy("cluster", "at").agg(F.sum("total").alias("total")).collect())
    totals = {(c, at): total for c, at, total in cells}
    for c in range(len(out)):
        if count := totals.get((c, 0)):
            out[c] = [totals[c, at + 1] // count for at in range(out.shape[1])]
    return out


def cluster(vectors: DataFrame, first: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Each vector's cluster and squared distance after ``rounds`` rounds, and the final centroids.

    ``vectors`` has ``vec_id`` and whole-numbered ``vector``; ``first`` are the centroids to
    start from, which also serve as the pivots.
    """
    centroids = first
    table = pivot_table(vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                                       F.col("vector").cast("array<bigint>").alias("vector")), first)
    for _ in range(rounds):
        centroids = moved(table, centroids, first)
    return stored(assigned(table, centroids, first), "clusters"), centroids


def run_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings, in steps of 1/64, with their inertia and a digest of each centroid.

    The first centroids are the vectors whose ids have the smallest hashes.
    """
    vectors = (read_table(spark, data_dir, "embeddings").where(finite("embedding") & (F.size("embedding") == DIMENSIONS))
               .select(F.col("vec_id").cast("bigint").alias("vec_id"),
                       F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector")))
    drawn = vectors.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256), "vector").limit(CLUSTERS)
    first = np.array([r.vector for r in drawn.collect()], np.int64)
    if not len(first):
        return spark.createDataFrame([], f"{RESULT}, cluster_inertia long, inertia long, centroid_sha256 string")
    found, centroids = cluster(vectors, first)
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def per_cluster(values: list) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("cluster"))

    return found.select("*", per_cluster([inertia.get(c, 0) for c in range(len(first))]).cast("bigint").alias("cluster_inertia"),
                        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
                        per_cluster(digests).alias("centroid_sha256"))

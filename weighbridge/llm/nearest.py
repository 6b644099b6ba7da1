"""Exact top-k search by inner product, with columnar branch and bound.

Vectors are dealt into blocks stored dimension by dimension. A query adds up its
scores one slice of dimensions at a time. What the remaining dimensions can still
add is bounded by the product of the remaining lengths (Cauchy-Schwarz), so
after each slice the candidates that can no longer reach the k-th best are
dropped and the survivors are compacted. The result is exact.

Queries and candidates meet block by block; each pair of blocks returns k rows per
query. Vectors that are null or hold null or non-finite components take no part;
missing trailing components count as zero. Ties go to the smaller id, and a query
never finds a row with its own id. Inner products must fit 64 bits.

Rows that repeat an id and its vector count once, as queries and as neighbours. An id
with several vectors is asked once for each, with ranks of their own, and each of its
vectors can be found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.sources.tables import read_table

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096
SLICE = 16


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """The vectors as columns, padded with zeros."""
    lists = table.column("vector").combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((width, len(lengths)), np.int64)
    column = np.repeat(np.arange(len(lengths)), lengths)
    row = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row, column] = lists.flatten().to_numpy()
    return out


def _distinct(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and vectors (as columns) of a table without repeated rows."""
    ids, columns = table.column("vec_id").to_numpy(), _matrix(table, width)
    if len(np.unique(ids)) < len(ids):
        first = np.unique(np.vstack((ids, columns)), axis=1, return_index=True)[1]
        ids, columns = ids[first], columns[:, first]
    return ids, columns


def search(columns: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int,
           rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best columns for one query.

    ``rest[s]`` holds each column's length over the dimensions from slice s on.
    """
    alive = np.flatnonzero(ids != own)
    score = np.zeros(len(alive), np.int64)
    for s, at in enumerate(range(0, len(query), SLICE)):
        score += query[at:at + SLICE] @ columns[at:at + SLICE, alive]
        left = float(np.linalg.norm(query[at + SLICE:].astype(float)))
        if len(alive) > k and left:
            slack = left * rest[s + 1][alive] * (1 + 1e-9) + 1
            least = np.partition(score - slack, len(alive) - k)[len(alive) - k]
            stays = score + slack >= least
            alive, score = alive[stays], score[stays]
    best = np.lexsort((ids[alive], -score))[:k]
    return ids[alive[best]], score[best]


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best; ``vectors`` has ``vec_id`` and ``vector``."""
    rows, queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    across, down = max(1, -(-rows // BLOCK_VECTORS)), max(1, -(-queries // BLOCK_QUERIES))
    block, batch = (F.pmod(F.xxhash64("vec_id"), F.lit(n)) for n in (across, down))
    stored = vectors.select("vec_id", "vector", F.explode(
        F.transform(F.sequence(F.lit(0), F.lit(down - 1)), lambda q: q * across + block)).alias("pair"))
    asked = vectors.where(is_query).select("vec_id", "vector", F.explode(
        F.transform(F.sequence(F.lit(0), F.lit(across - 1)), lambda c: batch * across + c)).alias("pair"))

    def compare(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if candidates.num_rows and queries.num_rows:
            width = max(int(np.diff(t.column("vector").combine_chunks().offsets.to_numpy()).max())
                        for t in (candidates, queries))
            ids, columns = _distinct(candidates, width)
            rest = [np.sqrt((columns[at:].astype(float) ** 2).sum(0)) for at in range(0, width + SLICE, SLICE)]
            asking, vectors = _distinct(queries, width)
            for own, query in zip(asking, vectors.T, strict=True):
                near, score = search(columns, ids, query, own, k, rest)
                # padding depends on the block and is not part of the vector
                vector = xxhash.xxh64_intdigest(np.trim_zeros(query, "b").tobytes()) >> 1
                found.append((np.full(len(near), own), np.full(len(near), vector, np.int64), near, score))
        columns = [np.concatenate([f[c] for f in found]) if found else np.zeros(0, np.int64) for c in range(4)]
        return pa.table(columns, names=["query_id", "query", "vec_id", "score"])

    near = stored.groupBy("pair").cogroup(asked.groupBy("pair")).applyInArrow(
        compare, "query_id long, query long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, over components in steps of 1/1024."""
    scaled = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (read_table(spark, data_dir, "embeddings").where(F.col("vec_id").isNotNull() & usable)
               .select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector")))
    return top_k(vectors, F.col("vec_id") % 100 == 0)

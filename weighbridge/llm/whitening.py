"""Whitened embeddings: the leading principal components, each scaled to unit variance.

Statistics are taken over the distinct vectors, so that copies do not pull the
components towards themselves. Spark adds up sums and then the centred products
per partition; only a matrix of dimensions x dimensions reaches the driver, which
finds the components there. Their projection travels to the tasks.

Vectors are whole numbers. Null vectors must be left out before; missing trailing
entries count as zero. Repeated rows each get their result. Directions without
variance (fewer distinct vectors than components) give no component, and an
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.llm.components import stored
from weighbridge.llm.eigen import leading
from weighbridge.sources.tables import read_table

COMPONENTS = 4
# Variance below this share of the total is rounding noise.
LEAST_SHARE = 1e-12


def finite(vector: str) -> Column:
    """True where every entry is a finite number; null for a null vector."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part(rows)``, a matrix, over all rows: added up per partition, then by cell."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(matrix(batch.column("vector")))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(total)), "cells": list(total)})

    cells = (vectors.select("vector").mapInArrow(partial, f"i long, cells array<{kind}>")
             .select("i", F.posexplode("cells").alias("j", "cell")).groupBy("i", "j").agg(F.sum("cell")).collect())
    if not cells:
        return np.zeros((0, 0))
    out = np.zeros((max(c[0] for c in cells) + 1, max(c[1] for c in cells) + 1), np.int64 if kind == "long" else float)
    for i, j, cell in cells:
        out[i, j] = cell
    return out


@dataclass
class Whitening:
    """``count`` distinct vectors with these ``sums``; ``projection`` turns a centred vector into whitened ones."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    projection: np.ndarray
    variance: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        # whole numbers first, so that far-off means cost no digits
        whole = self.sums // self.count
        return (rows - whole) - (self.sums - whole * self.count) / self.count

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Sums of (count x entry - sum) squared, exact; None beyond 64 bits."""
        apart = self.count * rows - self.sums
        fits = (apart.astype(float) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
        return [d if ok else None for d, ok in zip((apart * apart).sum(1).tolist(), fits.tolist(), strict=True)]


def fitted(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of a table of distinct vectors, or None if it has no rows."""
    totals = _added(distinct, lambda rows: np.vstack((np.full_like(rows[0], len(rows)), rows.sum(0))), "long")
    if not totals.size:
        return None
    model = Whitening(int(totals[0, 0]), totals[1], np.zeros(0), np.zeros((totals.shape[1], 0)), 0.0)

    def products(rows: np.ndarray) -> np.ndarray:
        z = model.centred(rows)
        return z.T @ z

    covariance = _added(distinct, products, "double") / model.count
    values, vectors = leading((covariance + covariance.T) / 2, components)
    real = values > LEAST_SHARE * max(np.trace(covariance), 1e-300)
    return Whitening(model.count, model.sums, values[real], vectors[:, real] / np.sqrt(values[real]),
                     float(np.trace(covariance)))


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened``, an array with one entry per component, for every row."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector")) if batch.num_rows else np.zeros((0, len(model.sums)), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(model.deviations(rows), pa.int64()),
                 pa.array(list(model.centred(rows) @ model.projection), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "vector").mapInArrow(project, "vec_id long, deviation long, whitened array<double>")


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """The largest entry by which the whitened vectors' measured covariance departs from the identity."""
    w = whitened(distinct.withColumn("vec_id", F.lit(0).cast("bigint")), model)
    pairs = [(i, j) for i in range(len(model.values)) for j in range(i + 1)]
    if not pairs:
        return 0.0
    row = w.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return max(abs(cell - (i == j)) for cell, (i, j) in zip(row, pairs, strict=True))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten every row of ``vectors`` (``vec_id`` and whole-numbered ``vector``).

    One row per vector and component: ``whitened``, the component's share of the
    variance as ``explained``, and the fit's ``n`` and ``identity_error``.
    """
    width = vectors.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    padded = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.concat(
        F.col("vector").cast("array<bigint>"),
        F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector"))).alias("vector"))
    distinct = stored(padded.select("vector").distinct(), "distinct-vectors")
    model = fitted(distinct, components) if width else None
    if model is None:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*[F.lit(float(v) / model.variance) for v in model.values]).cast("array<double>")
    return whitened(padded, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("bigint").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(identity_error(distinct, model)).alias("identity_error"))


def run_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings, in steps of 1/256, on their four leading components."""
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return whiten(read_table(spark, data_dir, "embeddings").where(finite("embedding"))
                  .select("vec_id", scaled.alias("vector")))

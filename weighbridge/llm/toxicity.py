"""Toxicity scores from a sparse linear model of hashed word n-grams.

The model is a logistic regression over the presence of single words, word
pairs and skip-grams (two words with one between them), without ASCII case or
punctuation, hashed into a fixed
number of coordinates. It is fitted by FTRL-proximal descent: every coordinate
has its own learning rate, and an L1 penalty keeps all but the telling
coordinates at exactly zero, so the fitted weights are a few thousand numbers
that travel to every task with the scoring function.

Null and empty texts have no features and get the model's base rate. Repeated
rows are scored alike. Labels that are null are ignored; a document labelled
twice counts as toxic if any label says so. Without any usable label every
score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from weighbridge.llm.columns import set_apart
from weighbridge.llm.words import WordBlock, blocks, mix
from weighbridge.sources.tables import read_table

# Labelled documents used for fitting, at most. The sample is drawn evenly by a
# hash of the id; scoring always covers every document.
FIT_DOCUMENTS = 12_000
COORDINATE_BITS = 20
# Coordinates seen in fewer documents of the sample say nothing general.
LEAST_DOCUMENTS = 10


@dataclass(frozen=True)
class SparseModel:
    """Non-zero coordinates, their weights and the intercept."""

    coordinates: np.ndarray
    weights: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << COORDINATE_BITS, np.float32)
        out[self.coordinates] = self.weights
        return out


def _features(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Text position and coordinate of every n-gram and skip-gram of a block."""
    word, owner = block.hashes(), block.owners()
    shift = np.uint64(64 - COORDINATE_BITS)
    owners, coordinates = [owner], [word >> shift]
    for gap, salt in ((1, 0x5851F42D4C957F2D), (2, 0x14057B7EF767814F)):
        pair = mix(word[:-gap] * np.uint64(salt) + word[gap:])
        within = owner[:-gap] == owner[gap:]
        owners.append(owner[:-gap][within])
        coordinates.append((pair >> shift)[within])
    return np.concatenate(owners), np.concatenate(coordinates).astype(np.int64)


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in blocks(batches):
        owner, coordinate = _features(WordBlock(texts, lower=True, punctuation=False))
        pairs = np.unique((owner.astype(np.int64) << COORDINATE_BITS) | coordinate)
        cuts = np.searchsorted(pairs, np.arange(len(texts) + 1, dtype=np.int64) << COORDINATE_BITS)
        values = pa.array((pairs & ((1 << COORDINATE_BITS) - 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), rows.column("toxic"),
             pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), values)],
            names=["doc_id", "toxic", "features"])


def ftrl(examples: list[tuple[np.ndarray, int]], alpha: float = 2.0, beta: float = 1.0,
         l1: float = 10.0, l2: float = 1.0, passes: int = 6) -> SparseModel:
    """Fit by FTRL-proximal over ``(coordinates, label)`` examples, in the given order."""
    size = 1 << COORDINATE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last coordinate is the intercept

    def weights(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == size, 0.0, l1)
        ridge = np.where(at == size, 0.0, l2)
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + ridge)

    for _ in range(passes):
        for coordinates, label in examples:
            at = np.append(coordinates, size)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            rate = (np.sqrt(n[at] + gradient * gradient) - np.sqrt(n[at])) / alpha
            z[at] += gradient - rate * w
            n[at] += gradient * gradient
    fitted = weights(np.arange(size + 1))
    kept = np.flatnonzero(fitted[:-1])
    return SparseModel(kept, fitted[kept].astype(np.float32), float(fitted[-1]))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((i, y, np.asarray(x, np.int64)) for b in batches for i, y, x in zip(
        b.column("doc_id").to_pylist(), b.column("toxic").to_pylist(),
        (b.column("features")[k].values.to_numpy() for k in range(b.num_rows)), strict=True))
    if not rows:
        return
    seen = np.zeros(1 << COORDINATE_BITS, np.int32)
    for _, _, coordinates in rows:
        seen[coordinates] += 1
    order = np.random.default_rng(11).permutation(len(rows))
    model = ftrl([(rows[k][2][seen[rows[k][2]] >= LEAST_DOCUMENTS], rows[k][1]) for k in order])
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(model.coordinates, -1)), pa.array(np.append(model.weights, model.bias).astype(np.float64))],
        names=["coordinate", "weight"])


def fit(docs: DataFrame, labels: DataFrame, usable: Column, most: int = FIT_DOCUMENTS) -> SparseModel:
    """Fit on at most ``most`` labelled documents whose ``doc_id`` is ``usable``.

    Texts become features where they lie. Only the sample, one row per id, is shuffled
    and gathered in one task; an id with several texts is fitted on one of them.
    """
    sample = (labels.where(usable & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    fitted = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
              .mapInArrow(_featurise, "doc_id long, toxic int, features array<int>")
              .groupBy("doc_id").agg(F.first("toxic").alias("toxic"), F.min("features").alias("features"))
              .coalesce(1).mapInArrow(_fit, "coordinate long, weight double").collect())
    found = {r.coordinate: r.weight for r in fitted}
    bias = found.pop(-1, -30.0)
    return SparseModel(np.array(list(found), np.int64), np.array(list(found.values()), np.float32), bias)


def score(docs: DataFrame, model: SparseModel, carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``carried`` columns and ``score`` (0 to 1) of every document, in one pass without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = model.dense()
        for rows, texts in blocks(batches):
            owner, coordinate = _features(WordBlock(texts, lower=True, punctuation=False))
            telling = np.flatnonzero(dense[coordinate])
            pairs = np.unique((owner[telling].astype(np.int64) << COORDINATE_BITS) | coordinate[telling])
            total = np.bincount(pairs >> COORDINATE_BITS, minlength=len(texts),
                                weights=dense[pairs & ((1 << COORDINATE_BITS) - 1)])
            value = 1 / (1 + np.exp(-np.clip(total + model.bias, -500, 500)))
            yield pa.RecordBatch.from_arrays([*map(rows.column, carried), pa.array(value)], names=[*carried, "score"])

    fields = [docs.schema[c] for c in carried]
    return docs.select(*(f"`{c}`" for c in dict.fromkeys((*carried, "text")))).mapInArrow(
        run, StructType([*fields, StructField("score", DoubleType())]))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model fitted on labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs, read_table(spark, data_dir, "labels"), ~_held_out())
    return score(docs, model).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that score under one half, with their own columns, whatever their names."""
    model = fit(docs, read_table(spark, data_dir, "labels"), ~_held_out())
    rows, back = set_apart(docs)
    return back(score(rows, model, tuple(rows.columns)).where("score < 0.5"))

"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Fingerprints within ``most_bits`` of each other are linked; linked documents
form groups. The fingerprint is read in parts, and every part has a
vantage-point tree: inner nodes send a fingerprint to one side by its Hamming
distance from a vantage point, and leaves are shards compared on the spot.
Bits are spread over parts so that any linked pair lies within the radius of at
least one part's tree. By the triangle inequality a search can skip a side
whose boundary is farther than the radius; a fingerprint close to a boundary
also visits the shard beyond it. So every linked pair meets in some shard. Shards that
grow large with the corpus are cut again by trees over the bits that their own tree left out.

Equal fingerprints are merged before the search, and a shard returns one link
per fingerprint to its group's first, not all pairs. Texts without words have
fingerprint zero and link like any other. A null id has a fingerprint but never
names a group. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from weighbridge.llm.columns import set_apart
from weighbridge.llm.components import connected_components, stored
from weighbridge.sources.tables import read_table

SHINGLE_WORDS = 4
MOST_BITS = 4
PARTS = 4
HASH_SEED = 42
# Fingerprints that shape the trees, at most; every fingerprint is searched.
TREE_SAMPLE = 1 << 16
SHARD_SIZE = 2000
CELL_SIZE = 8 * SHARD_SIZE  # larger shards are cut again inside their task


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's shingles of ``width`` lower-cased words."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(width, len(tokens)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], HASH_SEED) for s, e in zip(starts.tolist(), last.tolist(), strict=False)),
                         np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[k:k + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(
            axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS, carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``carried`` columns and the fingerprint (as a signed number) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t and t.encode(), width) for t in batch.column("text").to_pylist()],
                              np.uint64)
            yield pa.RecordBatch.from_arrays([*map(batch.column, carried), pa.array(values.view(np.int64))],
                                             names=[*carried, "fingerprint"])

    fields = [docs.schema[c] for c in carried]
    return docs.select(*(f"`{c}`" for c in dict.fromkeys((*carried, "text")))).mapInArrow(
        run, StructType([*fields, StructField("fingerprint", LongType())]))


@dataclass(frozen=True)
class Vantage:
    """An inner node: points up to ``limit`` bits from ``point`` lie on the near side."""

    point: np.uint64
    limit: int
    near: Vantage | int
    far: Vantage | int


def part_masks(parts: int, most_bits: int) -> list[tuple[np.uint64, int]]:
    """Bit masks and radii: a pair within ``most_bits`` is within the radius of some part."""
    bounds = [64 * k // parts for k in range(parts + 1)]
    spare = most_bits + 1 - parts
    radii = [max(0, spare // parts + (k < spare % parts)) if spare > 0 else 0 for k in range(parts)]
    return [(np.uint64((1 << b) - (1 << a)), r) for a, b, r in zip(bounds, bounds[1:], radii, strict=False)]


def grow(sample: np.ndarray, shard: float) -> Vantage | int:
    """A tree over ``sample`` whose leaves hold about ``shard`` of its points each."""
    leaves = 0

    def node(points: np.ndarray, seed: int) -> Vantage | int:
        nonlocal leaves
        if len(points) > max(shard, 8):
            picks = points[np.random.default_rng(seed).integers(0, len(points), 5)]
            best = None
            for pick in picks:
                distance = np.bitwise_count(points ^ pick)
                limit = int(np.median(distance))
                for at in (limit - 1, limit):
                    near = int((distance <= at).sum())
                    balance = min(near, len(points) - near)
                    if balance and (best is None or balance > best[0]):
                        best = (balance, pick, at, distance <= at)
            if best:
                _, pick, limit, near = best
                return Vantage(pick, limit, node(points[near], 2 * seed + 1), node(points[~near], 2 * seed + 2))
        leaves += 1
        return leaves - 1

    return node(sample, 0)


def shards(tree: Vantage | int, points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Leaves with the positions of the points that search them, and which of these live there."""
    todo = [(tree, np.arange(len(points)), np.ones(len(points), bool))]
    while todo:
        node, at, home = todo.pop()
        if not len(at):
            continue
        if isinstance(node, int):
            yield node, at, home
            continue
        distance = np.bitwise_count(points[at] ^ node.point).astype(np.int64)
        near, far = distance - radius <= node.limit, distance + radius > node.limit
        todo.append((node.near, at[near], (home & (distance <= node.limit))[near]))
        todo.append((node.far, at[far], (home & (distance > node.limit))[far]))


def cells(points: np.ndarray, home: np.ndarray, most_bits: int, shared: np.uint64) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a shard into smaller ones: positions of points, and which of them live there.

    The points of a large shard are alike in the ``shared`` bits of its tree, so trees
    over parts of the other bits tell them apart. A shard of common size stays whole.
    """
    if len(points) <= CELL_SIZE:
        yield np.arange(len(points)), home
        return
    free = [b for b in range(64) if not int(shared) >> b & 1]
    for (_, radius), bits in zip(part_masks(PARTS, most_bits), np.array_split(free, PARTS), strict=True):
        part = points & np.uint64(sum(1 << int(b) for b in bits))
        sample = part[np.random.default_rng(len(part)).permutation(len(part))[:TREE_SAMPLE]]
        for _, at, lives in shards(grow(sample, SHARD_SIZE * len(sample) / len(part)), part, radius):
            yield at, lives & home[at]


def link_shard(points: np.ndarray, home: np.ndarray, most_bits: int) -> np.ndarray:
    """For each point, the first point of its group; groups join points within ``most_bits``."""
    label = np.arange(len(points))
    residents = np.flatnonzero(home)
    step = max(1, (1 << 20) // max(1, len(residents)))
    for k in range(0, len(points), step):
        close = np.bitwise_count(points[k:k + step, None] ^ points[residents][None, :]) <= most_bits
        a, b = np.nonzero(close)
        a, b = a + k, residents[b]
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label[label] != label).any():
                label = label[label]
    return label


def links(distinct: DataFrame, most_bits: int = MOST_BITS, parts: int = PARTS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``most_bits`` of each other."""
    sample = np.array([r[0] for r in distinct.orderBy(F.xxhash64("fingerprint"), "fingerprint")
                       .limit(TREE_SAMPLE).collect()], np.int64).view(np.uint64)
    count = len(sample) if len(sample) < TREE_SAMPLE else distinct.count()
    size = SHARD_SIZE * len(sample) / max(1, count)
    forest = [(mask, radius, grow(sample & mask, size)) for mask, radius in part_masks(parts, most_bits)]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("fingerprint").to_numpy().view(np.uint64)
            for part, (mask, radius, tree) in enumerate(forest):
                found = list(shards(tree, points & mask, radius))
                if found:
                    leaf = np.concatenate([np.full(len(at), leaf, np.int64) for leaf, at, _ in found])
                    at, home = (np.concatenate([f[k] for f in found]) for k in (1, 2))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(leaf * parts + part), pa.array(points[at].view(np.int64)), pa.array(home)],
                        names=["shard", "fingerprint", "home"])

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        points = table.column("fingerprint").to_numpy().view(np.uint64)
        order = np.argsort(points)
        points, home = points[order], table.column("home").to_numpy()[order]
        found = []
        for at, lives in cells(points, home, most_bits, forest[key[0].as_py() % parts][0]):
            label = link_shard(points[at], lives, most_bits)
            moved = np.flatnonzero(label != np.arange(len(label)))
            found.append(np.stack((at[moved], at[label[moved]])))
        a, b = points[np.unique(np.concatenate(found, axis=1), axis=1)].view(np.int64)
        return pa.table({"a": a, "b": b})

    return (distinct.select("fingerprint").mapInArrow(route, "shard long, fingerprint long, home boolean")
            .groupBy("shard").applyInArrow(compare, "a long, b long"))


def _rooted(first: DataFrame, most_bits: int) -> DataFrame:
    """``first``, which has one row per fingerprint, with the ``root`` of each fingerprint's group."""
    rooted = connected_components(links(first, most_bits))
    return (first.join(rooted, first.fingerprint == rooted.node, "left")
            .select(*first.columns, F.coalesce("root", "fingerprint").alias("root")))


def clusters(docs: DataFrame, carried: tuple[str, ...]) -> DataFrame:
    """The ``carried`` columns of every document and its near-duplicate group as ``cluster``."""
    prints = stored(fingerprints(docs, carried=carried), "fingerprints")
    named = _rooted(prints.select("fingerprint").distinct(), MOST_BITS)
    return prints.join(named, "fingerprint", "left").select(*carried, F.col("root").alias("cluster"))


def groups(docs: DataFrame, width: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id of the document's group."""
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = stored(fingerprints(read, width), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    named = _rooted(first, most_bits)
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint", "left")


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    found = groups(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each near-duplicate group: one with the smallest id, or any if all ids are null.

    Rows are numbered and stored first, so ids that are null or shared do not tie rows together.
    """
    docs, back = set_apart(docs)
    rows = stored(fingerprints(docs, carried=tuple(docs.columns)).withColumn("_row", F.monotonically_increasing_id()),
                  "documents")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    first = rows.groupBy("fingerprint").agg(F.min(order).alias("first"))
    kept = _rooted(first, MOST_BITS).groupBy("root").agg(F.min("first").alias("first")).select("first._row")
    return back(rows.join(kept, "_row", "left_semi"))

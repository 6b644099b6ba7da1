"""Training sequences packed by best fit under conflicts.

Texts longer than a sequence are cut into pieces; pieces are placed, longest
first, into the open sequence (bin) with the least room that still suffices.
Bins are ordered by the room they have left and carry bitmaps of the sources and
duplicate clusters inside. A piece conflicts with a bin that already holds its
cluster, or as many pieces of its source as may share a bin; the search then goes on to
the next larger room until the tightest compatible bin is found, or opens a new one.
A source may fill twice its even share of a bin, and ``SOURCE_LIMIT`` pieces in any
case, so a corpus of few sources still fills its sequences.

Pieces are dealt evenly by id over shards that are packed side by side, so a
large source or cluster is spread over all of them. Null and empty texts are one
piece without words. A null source or cluster is a value of its own. Each repeated
row is placed on its own.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.llm.simhash import clusters
from weighbridge.sources.tables import read_table

CAPACITY = 2048
SOURCE_LIMIT = 2
SHARD_PIECES = 8192
WORD = r"[^\x20\x09-\x0D]+"


def source_limits(sizes: list[int], sources: list[int], capacity: int = CAPACITY) -> list[int]:
    """For each source, how many of its pieces may share a bin: twice its even share, or ``SOURCE_LIMIT``."""
    bins = max(1, -(-sum(sizes) // capacity))
    return np.maximum(SOURCE_LIMIT, -(-2 * np.bincount(sources) // bins)).tolist()


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int = CAPACITY,
             source_limit: int | list[int] = SOURCE_LIMIT) -> list[int]:
    """The bin of each piece, placing pieces in the given order.

    ``source_limit`` is one number for all sources or one for each.
    ``rooms`` has bit r set while a bin with r words of room exists, so the next
    room that suffices is its lowest bit from the piece's size up.
    """
    rooms, by_room = 0, defaultdict(list)
    held_clusters: list[int] = []
    held_sources: list[list[int]] = []  # the bitmap k has the sources with more than k pieces
    limits = source_limit if isinstance(source_limit, list) else [source_limit] * (max(sources, default=0) + 1)
    placed = []
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        source_bit, cluster_bit, most = 1 << source, 1 << cluster, limits[source]
        fitting = rooms >> size
        room, found = size, None
        while fitting and found is None:
            step = (fitting & -fitting).bit_length() - 1
            room += step
            found = next((b for b in by_room[room] if not held_clusters[b] & cluster_bit
                          and not (len(held_sources[b]) >= most and held_sources[b][most - 1] & source_bit)), None)
            fitting >>= step + 1
            room += found is None
        if found is None:
            found, room = len(held_clusters), capacity
            held_clusters.append(0)
            held_sources.append([])
        else:
            by_room[room].remove(found)
            if not by_room[room]:
                rooms &= ~(1 << room)
        held_clusters[found] |= cluster_bit
        layers = held_sources[found]
        turn = next((k for k, bits in enumerate(layers) if not bits & source_bit), len(layers))
        layers[turn:turn + 1] = [(layers[turn] if turn < len(layers) else 0) | source_bit]
        by_room[room - size].append(found)
        rooms |= 1 << (room - size)
        placed.append(found)
    return placed


def pack(pieces: DataFrame, shards: int, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``bin_id`` and ``position`` in the bin.

    Needs the columns ``doc_id``, ``piece``, ``n_words``, ``source`` and ``cluster``.
    """
    names = pieces.columns

    def place(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("n_words", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        codes = [table.column(c).combine_chunks().dictionary_encode("encode").indices.to_pylist()
                 for c in ("source", "cluster")]
        sizes = table.column("n_words").to_pylist()
        bins = np.array(best_fit(sizes, *codes, capacity, source_limits(sizes, codes[0], capacity)), np.int64)
        order = np.argsort(bins, kind="stable")
        first = np.searchsorted(bins[order], bins[order])
        position = np.empty(len(bins), np.int64)
        position[order] = np.arange(len(bins)) - first
        return (table.select(names).append_column("bin_id", pa.array(bins * shards + key[0].as_py()))
                .append_column("position", pa.array(position)))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "cluster"), F.lit(shards)))
            .groupBy("shard").applyInArrow(place, f"{fields}, bin_id long, position long"))


def _shards(docs: DataFrame, capacity: int) -> int:
    """As many shards as keep each near ``SHARD_PIECES``, judged by text length."""
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    return max(1, -(-(rows + (size or 0) // (6 * capacity)) // SHARD_PIECES))


def _piece_words(total: str, piece: str, capacity: int) -> Column:
    return F.least(F.lit(capacity), F.col(total) - F.col(piece) * capacity).cast("int")


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence and position of every piece of every document; near copies conflict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    counted = clusters(docs.withColumn("total", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))),
                       ("doc_id", "source", "total"))
    pieces = counted.select("doc_id", "source", "cluster", "total", F.explode(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.col("total") / CAPACITY).cast("int") - 1, F.lit(0)))).alias("piece"))
    pieces = pieces.select("doc_id", "piece", _piece_words("total", "piece", CAPACITY).alias("n_words"), "source", "cluster")
    return pack(pieces, _shards(docs, CAPACITY)).select("bin_id", "position", "doc_id", "piece", "n_words")


def pack_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packed sequences, one row per piece with its text: pieces in order make up the document.

    Exact copies conflict; near copies are expected to be gone by now.
    """
    read = docs.select("doc_id", "source", F.xxhash64("text").alias("cluster"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("total"))
    words = F.when(F.col("total") > CAPACITY, F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)))
    split = read.withColumn("words", words)
    texts = F.when(F.col("words").isNull(), F.array("text")).otherwise(F.transform(
        F.sequence(F.lit(0), F.ceil(F.col("total") / CAPACITY).cast("int") - 1),
        lambda k: F.array_join(F.slice("words", k * CAPACITY + 1, CAPACITY), "")))
    pieces = split.select("doc_id", "source", "cluster", "total", F.posexplode(texts).alias("piece", "text"))
    return pack(pieces.select("doc_id", "piece", _piece_words("total", "piece", CAPACITY).alias("n_words"), "source",
                              "cluster", "text"), _shards(docs, CAPACITY)).select(
        "bin_id", "position", "doc_id", "piece", "n_words", "text")

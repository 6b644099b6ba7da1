"""Passages that repeat earlier documents, found from fixed-block anchors.

Every document is an index of non-overlapping blocks of ``ANCHOR`` words, and
every rolling window of ``ANCHOR`` words of every document probes that index.
Any ``2 * ANCHOR`` consecutive words contain a whole block, so a passage that
repeats elsewhere is hit at least once. Around each hit, all windows of ``WINDOW``
words that contain it are compared across documents; their union extends the hit
to the whole exact repeat. A word goes when such a window also starts in a
document with a smaller id.

Documents are gathered once into chunks of bounded size. A chunk sends the
distinct hashes of its windows, packed and dealt by value over many keys, and
gets back which of them matter, so a passage or copy that fills a third of the
corpus costs each chunk one entry.

Null and empty texts have no words. A document with a null id comes after all
others. Rows that repeat an id do not remove each other's words. Words equal by
their 64-bit hashes count as equal.
"""

from __future__ import annotations

import re
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.llm.chunks import chunked, dealt, gather, word_blocks
from weighbridge.llm.columns import set_apart
from weighbridge.llm.words import words
from weighbridge.sources.tables import read_table

WINDOW = 50
ANCHOR = 25

PIECE = re.compile(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+")


def _anchors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of a chunk's anchor-sized windows, and their flags.

    Flags: 1 if an indexed block has the hash, 2 if two documents of the chunk do.
    """
    hashes, ids, indexed = [], [], []
    for block, owner_ids, _ in word_blocks(table):
        at, found = block.windows(block.hashes(), ANCHOR)
        owner = block.owners()[at]
        hashes.append(found)
        ids.append(owner_ids[owner])
        indexed.append((at - block.first[owner]) % ANCHOR == 0)
    hashes, ids, indexed = gather(hashes, np.uint64), gather(ids, np.int64), gather(indexed, bool)
    if not len(hashes):
        return hashes, np.zeros(0, np.uint8)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    del hashes
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    ids = ids[order]
    several = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)
    flags = np.maximum.reduceat(indexed[order], first).astype(np.uint8) | (several.astype(np.uint8) << 1)
    return ordered[first], flags


def repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with repeated passages cut from ``text``, and a struct ``repeats`` (``n_words``, ``n_removed``)."""
    parts, count = chunked(docs)
    bits = max(1, (count - 1).bit_length())
    keep = np.uint64(64 - bits - 30)

    def probe(key: tuple, table: pa.Table) -> pa.Table:
        hashes, flags = _anchors(table)
        packed = (((hashes >> keep) & np.uint64((1 << 30) - 1)) << np.uint64(2)).astype(np.uint32) | flags
        rows = [(k, packed[cut].tobytes()) for k, cut in dealt(hashes, bits)]
        return pa.table({"deal": pa.array([k for k, _ in rows], pa.int64()),
                         "chunk": pa.array([key[0].as_py()] * len(rows), pa.int64()),
                         "packed": pa.array([b for _, b in rows], pa.binary())})

    def match(key: tuple, table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(b, np.uint32) for b in table.column("packed").to_pylist()]
        chunk = np.repeat(np.arange(len(sent)), [len(s) for s in sent])
        packed = np.concatenate(sent)
        order = np.argsort(packed >> 2, kind="stable")
        value, chunk_of = packed[order] >> 2, chunk[order]
        first = np.flatnonzero(np.concatenate(([True], value[1:] != value[:-1])))
        flags = np.bitwise_or.reduceat(packed[order] & 3, first)
        several = (flags & 2 > 0) | (np.maximum.reduceat(chunk_of, first) != np.minimum.reduceat(chunk_of, first))
        hit = np.empty(len(packed), bool)
        hit[order] = np.repeat((flags & 1 > 0) & several, np.diff(np.append(first, len(value))))
        ends = np.cumsum([len(s) for s in sent])
        return pa.table({"chunk": table.column("chunk"), "deal": pa.array([key[0].as_py()] * len(sent), pa.int64()),
                         "hits": pa.array([np.packbits(h).tobytes() for h in np.split(hit, ends[:-1])], pa.binary())})

    def extend(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        anchors, _ = _anchors(table)
        answer = dict(zip(replies.column("deal").to_pylist(), replies.column("hits").to_pylist(), strict=True))
        hit = np.zeros(len(anchors), bool)
        for k, cut in dealt(anchors, bits):
            hit[cut] = np.unpackbits(np.frombuffer(answer[k], np.uint8), count=cut.stop - cut.start).astype(bool)
        found, ids = [], []
        for block, owner_ids, _ in word_blocks(table):
            hashes = block.hashes()
            at, probes = block.windows(hashes, ANCHOR)
            hits = np.zeros(len(block) + 1, np.int64)
            hits[at + 1] = hit[np.searchsorted(anchors, probes)]
            np.cumsum(hits, out=hits)
            at, wide = block.windows(hashes, window)
            near = hits[at + window - ANCHOR + 1] > hits[at]
            found.append(wide[near])
            ids.append(owner_ids[block.owners()[at[near]]])
        found, ids = gather(found, np.uint64), gather(ids, np.int64)
        order = np.lexsort((ids, found))
        found, ids = found[order], ids[order]
        first = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1]))) if len(found) else []
        found, ids = found[first], ids[first]
        rows = [(k, found[cut].tobytes(), ids[cut].tobytes()) for k, cut in dealt(found, bits)]
        return pa.table({"deal": pa.array([r[0] for r in rows], pa.int64()),
                         "chunk": pa.array([key[0].as_py()] * len(rows), pa.int64()),
                         "hashes": pa.array([r[1] for r in rows], pa.binary()),
                         "ids": pa.array([r[2] for r in rows], pa.binary())})

    def settle(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(b, np.uint64) for b in table.column("hashes").to_pylist()]
        hashes, ids = np.concatenate(sent), np.frombuffer(b"".join(table.column("ids").to_pylist()), np.int64)
        order = np.argsort(hashes, kind="stable")
        first = np.flatnonzero(np.concatenate(([True], hashes[order][1:] != hashes[order][:-1])))
        smallest = np.empty(len(hashes), np.int64)
        smallest[order] = np.repeat(np.minimum.reduceat(ids[order], first), np.diff(np.append(first, len(hashes))))
        ends = np.cumsum([len(s) for s in sent])[:-1]
        earlier = [h[e] for h, e in zip(sent, np.split(smallest < ids, ends), strict=True)]
        return pa.table({"chunk": table.column("chunk"), "earlier": pa.array([e.tobytes() for e in earlier], pa.binary())})

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        earlier = np.sort(np.frombuffer(b"".join(replies.column("earlier").to_pylist()), np.uint64))
        held = [(h, ids[block.owners()[at]]) for block, ids, _ in word_blocks(table)
                for at, h in [block.windows(block.hashes(), window)]]
        hashes, ids = gather([h for h, _ in held], np.uint64), gather([i for _, i in held], np.int64)
        order = np.lexsort((ids, hashes))
        gone = np.zeros(len(hashes), bool)
        if len(hashes):
            first = np.flatnonzero(np.concatenate(([True], hashes[order][1:] != hashes[order][:-1])))
            own = np.repeat(ids[order][first], np.diff(np.append(first, len(hashes))))
            elsewhere = np.zeros(len(first), bool)
            if len(earlier):
                near = np.minimum(np.searchsorted(earlier, hashes[order][first]), len(earlier) - 1)
                elsewhere = earlier[near] == hashes[order][first]
            gone[order] = (ids[order] > own) | np.repeat(elsewhere, np.diff(np.append(first, len(hashes))))
        texts, counts, removed, done = table.column("text").to_pylist(), [], [], 0
        for block, _, begin in word_blocks(table):
            at, h = block.windows(np.zeros(len(block), np.uint64), window)
            cover = np.zeros(len(block) + 1, np.int64)
            starts = at[gone[done:done + len(h)]]
            done += len(h)
            np.add.at(cover, starts, 1)
            np.add.at(cover, starts + window, -1)
            covered = np.cumsum(cover[:-1]) > 0
            before = np.concatenate(([0], np.cumsum(covered)))[block.first]
            counts.append(block.counts)
            removed.append(np.diff(before))
            for i in np.flatnonzero(removed[-1]):
                pieces = PIECE.findall(texts[begin + i].encode())
                kept = ~covered[block.first[i]:block.first[i + 1]]
                texts[begin + i] = b"".join(p for p, k in zip(pieces, kept.tolist(), strict=True) if k).decode()
        return pa.table({"doc_id": table.column("doc_id"), "text": pa.array(texts, pa.string()),
                         "rest": table.column("rest"), "n_words": pa.array(gather(counts, np.int64)),
                         "n_removed": pa.array(gather(removed, np.int64))})

    chunks = parts.groupBy("chunk")
    hits = (chunks.applyInArrow(probe, "deal long, chunk long, packed binary")
            .groupBy("deal").applyInArrow(match, "chunk long, deal long, hits binary"))
    earlier = (chunks.cogroup(hits.groupBy("chunk"))
               .applyInArrow(extend, "deal long, chunk long, hashes binary, ids binary")
               .groupBy("deal").applyInArrow(settle, "chunk long, earlier binary"))
    rest = parts.schema["rest"].dataType.simpleString()
    done = chunks.cogroup(earlier.groupBy("chunk")).applyInArrow(
        cut, f"doc_id long, text string, rest {rest}, n_words long, n_removed long")
    others = [F.col(f"rest.`{c}`").alias(c) for c in docs.columns if c not in ("doc_id", "text")]
    return done.select("doc_id", "text", *others, F.struct("n_words", "n_removed").alias("repeats"))


def run_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the words that stay."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats(docs).select(
        "doc_id", "repeats.n_words", "repeats.n_removed",
        F.sha2(F.array_join(words(F.col("text")), " "), 256).alias("kept_sha256"))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without passages that repeat earlier ones; a text left empty stays as an empty row."""
    docs, back = set_apart(docs)
    return back(repeats(docs))

"""A corpus in chunks of bounded size that exchange packed arrays.

For statistics over all words, rows of single words would swamp a shuffle. A
chunk of documents instead sends its distinct hashes as arrays, dealt by value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.llm.words import BLOCK_BYTES, WordBlock

CHUNK_BYTES = 8 << 20
LAST_ID = np.iinfo(np.int64).max


def chunked(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """``doc_id``, ``text``, the other columns as ``rest``, and a ``chunk`` dealt by id; the chunk count."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shuffles = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = max(1, shuffles, -(-total // chunk_bytes))
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select(
        F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(count)).alias("chunk"),
        F.col("doc_id").cast("long").alias("doc_id"), "text",
        (F.struct(*rest) if rest else F.struct(F.lit(None).cast("int").alias("none"))).alias("rest")), count


def word_blocks(table: pa.Table, lower: bool = False) -> Iterator[tuple[WordBlock, np.ndarray, int]]:
    """A chunk's texts in blocks: words, ids (null ids last) and the first row's position."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(table.column("text")), 0).to_numpy())
    ids = pc.fill_null(table.column("doc_id"), LAST_ID).to_numpy()
    begin = 0
    while begin < len(ids):
        end = max(begin + 1, int(np.searchsorted(sizes, (sizes[begin - 1] if begin else 0) + BLOCK_BYTES)))
        texts = [t and t.encode() for t in table.column("text").slice(begin, end - begin).to_pylist()]
        yield WordBlock(texts, lower), ids[begin:end], begin
        begin = end


def gather(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def dealt(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Cut ascending hashes by their top ``bits``."""
    top = hashes >> np.uint64(64 - bits)
    begins = np.flatnonzero(np.concatenate(([True], top[1:] != top[:-1]))) if len(top) else top
    for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(top)], strict=False):
        yield int(top[begin]), slice(begin, end)

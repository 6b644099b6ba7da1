"""Words of many texts at once, as numpy arrays inside a task.

A word is a maximal run of characters other than ASCII white space
(space and the control characters 9 to 13). Texts are joined into blocks of a
megabyte, so a task's memory follows the block size (or one text, when a
single text is longer), not the partition.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 20

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def words(text: Column) -> Column:
    """The words of a text column, in order; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), lambda w: w != "")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each range, from one running sum."""
    if values.dtype == np.uint8:
        values = BYTE_CODES[values]
    n = len(values)
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers = np.full(n, HASH_BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers, out=sums[1:])
    powers.fill(_INVERSE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    return mix((sums[ends] - sums[starts]) * powers[starts])


class WordBlock:
    """The words of a list of UTF-8 texts: bounds, owners and hashes.

    ``first[i]:first[i + 1]`` are the words of text i. ``punctuation=False``
    ends words at ASCII punctuation, too.
    """

    def __init__(self, texts: list[bytes | None], lower: bool = False, punctuation: bool = True):
        texts = [t or b"" for t in texts]
        self.data = b"\n".join(texts) + b"\n"
        if lower:
            self.data = self.data.lower()
        self.codes = np.frombuffer(self.data, np.uint8)
        gap = np.ones(len(self.codes) + 1, bool)
        gap[1:] = (_SPACE if punctuation else _SPACE | _PUNCTUATION)[self.codes]
        turns = np.flatnonzero(gap[1:] != gap[:-1])
        self.starts, self.ends = turns[::2], turns[1::2]
        begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
        self.first = np.searchsorted(self.starts, begins)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """For each word, the position of its text in the list."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return range_hashes(self.codes, self.starts, self.ends)

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Start positions and hashes of all windows of ``width`` words within one text."""
        fits = np.maximum(self.counts - width + 1, 0)
        starts = np.repeat(self.first[:-1] - np.concatenate(([0], np.cumsum(fits)[:-1])), fits)
        starts = starts + np.arange(len(starts))
        return starts, range_hashes(hashes, starts, starts + width)


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           most: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut record batches into slices of about ``most`` bytes of text."""
    for batch in batches:
        begin, size, held = 0, 0, []
        column = batch.column(text)
        for i in range(batch.num_rows):
            value = column[i].as_py()
            value = value.encode() if isinstance(value, str) else value
            held.append(value)
            size += len(value or b"")
            if size >= most or i + 1 == batch.num_rows:
                yield batch.slice(begin, i + 1 - begin), held
                begin, size, held = i + 1, 0, []

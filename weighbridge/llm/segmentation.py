"""Sampled subword segmentations without repeats, and their decoding.

A text has many segmentations into vocabulary pieces; each has a probability, the
product of its pieces' weights. The ``k`` segmentations with the largest Gumbel-perturbed
log probabilities are a sample without replacement. They are found best first: the search
starts from the set of all segmentations, whose best member is an ordinary sample; taking
it splits the rest into the sets that first differ from it at a given piece, each with its own
perturbed bound, and the set with the highest bound is opened next (A* search). A word's
lattice is summed up once per distinct word.

The inclusion score is the probability that a segmentation is among the k, given the next
best bound. Random numbers come from the row's key and the position in the text, so results
do not depend on partitions, order or retries; repeated rows get equal samples. A text with
fewer than ``k`` segmentations returns them all. Null and empty texts have one, without pieces.

Pieces act on a text's UTF-8 bytes and every byte has a piece, so decoding gives back the
text exactly. Pieces never join words.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from weighbridge.llm.words import BYTE_CODES, HASH_BASE, blocks, mix, range_hashes
from weighbridge.sources.tables import read_table

SAMPLES = 2
MODEL_FILE = "piece_bpe_32k.model"
RANK_OFFSET = 10.0  # a piece of rank r weighs 1 / (r + RANK_OFFSET), as word frequencies fall with rank
BYTE_WEIGHT = 1e-6
BUCKET_BITS = 17
LATTICE_BYTES = 1 << 18  # text whose lattices are held at once; they take some hundred times as much
DECODED_PIECES = 1 << 18  # pieces turned back into text at once, or those of one longer text
STEP, TRY = 0xD1342543DE82EF95, np.uint64(0x2545F4914F6CDD1D)


@dataclass(frozen=True)
class Vocabulary:
    """Piece bytes by id, and a table of hashes of all piece beginnings (id -1: no piece yet).

    ``opening`` has the table's first row for each value of a hash's leading bits.
    """

    pieces: list[bytes]
    keys: np.ndarray
    ids: np.ndarray
    opening: np.ndarray
    log_weights: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each hash begins a piece, and the id of the piece that it completes."""
        row = self.opening[keys >> np.uint64(64 - BUCKET_BITS)]
        behind = np.flatnonzero(self.keys[row] < keys)
        while len(behind):
            row[behind] += 1
            behind = behind[self.keys[row[behind]] < keys[behind]]
        begun = self.keys[row] == keys
        return begun, np.where(begun, self.ids[row], -1)


def vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file; special pieces are never used."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, weights, begun = [], [], {}
    for i in range(model.get_piece_size()):
        special = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        piece = b"" if special else (bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                                     else model.id_to_piece(i).replace("▁", " ").encode())
        pieces.append(piece)
        weights.append(BYTE_WEIGHT if model.is_byte(i) else 1 / (RANK_OFFSET - model.get_score(i)))
        if piece and (begun.get(piece, -1) < 0 or model.is_byte(begun[piece])):
            begun[piece] = i
        for end in range(1, len(piece)):
            begun.setdefault(piece[:end], -1)
    data = np.frombuffer(b"".join(begun), np.uint8)
    ends = np.cumsum([len(p) for p in begun])
    keys = range_hashes(data, np.concatenate(([0], ends[:-1])), ends)
    order = np.argsort(keys)
    last = np.uint64((1 << 64) - 1)  # a closing row, so that every search ends
    keys, ids = np.append(keys[order], last), np.append(np.fromiter(begun.values(), np.int64, len(begun))[order], -1)
    opening = np.searchsorted(keys, np.arange(1 << BUCKET_BITS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS))
    return Vocabulary(pieces, keys, ids, opening, np.log(weights))


def decode(pieces: list[int], known: Vocabulary) -> str:
    """The text of one list of piece ids; see :func:`decoded` for tables."""
    return b"".join(known.pieces[i] for i in pieces).decode()


class Lattices:
    """The lattices of a list of texts: one per distinct word, summed from its end.

    A place lies before each byte of a word and after its last. The edges that leave a
    place lie together, from ``opening`` on, longest piece first. An edge's ``share`` is its
    probability among them, and ``rest`` is that of the others.
    """

    def __init__(self, texts: list[bytes], known: Vocabulary):
        data = np.frombuffer(b"".join(texts), np.uint8)
        begins = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
        space = np.isin(data, np.frombuffer(b" \t\n\v\f\r", np.uint8))
        first = space.copy()
        first[1:] |= space[:-1] & (data[:-1] != 32)
        first[begins[:-1][begins[:-1] < len(data)]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        self.first = np.searchsorted(starts, begins)
        _, example, kind = np.unique(range_hashes(data, starts, ends), return_index=True, return_inverse=True)
        size = (ends - starts)[example]
        last = np.cumsum(size + 1) - 1
        self.begin = (last - size)[kind]
        left = np.repeat(last, size + 1) - np.arange(len(size) + size.sum())  # bytes up to the word's end
        place = np.flatnonzero(left)
        codes = np.zeros(len(left), np.uint64)
        codes[place] = BYTE_CODES[data[np.repeat(starts[example] + size, size) - left[place]]]
        self._add_edges(self._pieces_at(place, left, codes, known), left, known)

    @staticmethod
    def _pieces_at(at: np.ndarray, left: np.ndarray, codes: np.ndarray,
                   known: Vocabulary) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each piece length from 1, the places where such a piece begins, and the pieces."""
        found, power, total = [], 1, np.zeros(len(at), np.uint64)
        while len(at):
            total = total + codes[at + len(found)] * np.uint64(power)
            power = power * int(HASH_BASE) % (1 << 64)
            begun, piece = known.find(mix(total))
            whole = piece >= 0
            found.append((at[whole], piece[whole]))
            more = begun & (left[at] > len(found))
            at, total = at[more], total[more]
        return found

    def _add_edges(self, found: list[tuple[np.ndarray, np.ndarray]], left: np.ndarray, known: Vocabulary) -> None:
        self.count = np.zeros(len(left), np.int64)
        for at, _ in found:
            self.count[at] += 1
        by_left = np.argsort(left, kind="stable")
        filled = np.cumsum(self.count[by_left])
        self.opening = np.empty(len(left), np.int64)
        self.opening[by_left] = filled - self.count[by_left]
        edges = int(self.count.sum())
        self.start, self.end, self.piece = (np.empty(edges, np.int64) for _ in range(3))
        free = self.opening.copy()
        for length in range(len(found), 0, -1):
            at, piece = found[length - 1]
            self.start[free[at]], self.end[free[at]], self.piece[free[at]] = at, at + length, piece
            free[at] += 1
        total = np.zeros(len(left))  # log weight of all ways from a place to the word's end
        self.share, self.log_share, self.rest = np.empty(edges), np.empty(edges), np.empty(edges)
        turns = np.flatnonzero(np.diff(left[by_left])) + 1
        for places in np.split(by_left, turns)[1:]:
            a = self.opening[places[0]]
            b = self.opening[places[-1]] + self.count[places[-1]]
            group, count = self.opening[places] - a, self.count[places]
            weight = total[self.end[a:b]] + known.log_weights[self.piece[a:b]]
            most = np.maximum.reduceat(weight, group)
            part = np.exp(weight - np.repeat(most, count))
            top = part == 1
            others = np.add.reduceat(np.where(top, 0, part), group) + np.add.reduceat(top.astype(float), group) - 1
            total[places] = most + np.log1p(others)
            self.log_share[a:b] = weight - np.repeat(total[places], count)
            whole = np.repeat(1 + others, count)
            self.share[a:b] = part / whole
            # summed, not subtracted from 1, where an edge has nearly all
            self.rest[a:b] = np.where(top, np.repeat(others, count), whole - part) / whole

    def walk(self, place: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Random edges from each place to its word's end, one place after the other, and how many each has."""
        steps, taken = [], np.zeros(len(place), np.int64)
        at = np.flatnonzero(self.count[place])
        place, seed = place[at], seed[at]
        while len(at):
            chance = (mix(seed + np.uint64(len(steps) * STEP % (1 << 64))) >> np.uint64(11)).astype(float) / (1 << 53)
            edge, last = self.opening[place], self.opening[place] + self.count[place] - 1
            on = np.flatnonzero((chance >= self.share[edge]) & (edge < last))
            while len(on):
                chance[on] -= self.share[edge[on]]
                edge[on] += 1
                on = on[(chance[on] >= self.share[edge[on]]) & (edge[on] < last[on])]
            steps.append((at, edge))
            taken[at] += 1
            place = self.end[edge]
            open_ = self.count[place] > 0
            at, place, seed = at[open_], place[open_], seed[open_]
        edges, begin = np.empty(taken.sum(), np.int64), np.cumsum(taken) - taken
        for step, (at, edge) in enumerate(steps):
            edges[begin[at] + step] = edge
        return edges, taken

    def leaving(self, edge: int, excluded: frozenset[int]) -> np.ndarray:
        """The edges that leave the place where ``edge`` begins, without those excluded."""
        place = self.start[edge]
        edges = range(self.opening[place], self.opening[place] + self.count[place])
        return np.array([e for e in edges if e not in excluded], np.int64)


@dataclass
class Sample:
    """A segmentation as lattice edges, the word that each is in, and its perturbed log probability."""

    edges: np.ndarray
    words: np.ndarray
    bound: float


def distinct_samples(lattices: Lattices, draws: list[tuple[np.ndarray, np.ndarray]],
                     rng: np.random.Generator) -> tuple[list[Sample], float]:
    """The best perturbed segmentations of one text, one per draw at most, and the next bound.

    ``draws`` holds independent samples of the whole text as edges and their words.
    """
    k = len(draws)
    found, heap, turn = [Sample(*draws[0], float(rng.gumbel()))], [], count()

    def split(sample: Sample, at: int, excluded: frozenset[int]) -> None:
        """Add the sets that first differ from ``sample`` at edge ``at`` or later."""
        edges = sample.edges[at:]
        if not len(edges):
            return
        logs = lattices.log_share[sample.edges]
        rest = lattices.rest[edges]
        if excluded:
            rest[0] = lattices.share[lattices.leaving(edges[0], excluded | {int(edges[0])})].sum()
        with np.errstate(divide="ignore"):
            mass = (np.cumsum(logs) - logs)[at:] + np.log(rest)
        bounds = mass - np.log(rng.exponential(size=len(mass)) + np.exp(np.minimum(mass - sample.bound, 700)))
        wanted = min(k - len(found) + 1, len(bounds))
        for j in np.argpartition(-bounds, wanted - 1)[:wanted].tolist():
            if bounds[j] > -np.inf:
                heapq.heappush(heap, (-float(bounds[j]), next(turn), sample, at + j,
                                      (excluded if j == 0 else frozenset()) | {int(edges[j])}))

    split(found[0], 0, frozenset())
    while heap and len(found) < k:
        bound, _, parent, at, excluded = heapq.heappop(heap)
        options = lattices.leaving(parent.edges[at], excluded)
        shares = np.cumsum(lattices.share[options])
        edge = options[min(np.searchsorted(shares, rng.random() * shares[-1], "right"), len(options) - 1)]
        ways, _ = lattices.walk(lattices.end[[edge]], rng.integers(1 << 63, size=1, dtype=np.uint64))
        edges, words = draws[len(found)]
        word = parent.words[at]
        later = np.searchsorted(words, word, "right")
        found.append(Sample(np.concatenate((parent.edges[:at], [edge], ways, edges[later:])),
                            np.concatenate((parent.words[:at], np.full(len(ways) + 1, word), words[later:])), -bound))
        split(found[-1], at, excluded)
    return found, -heap[0][0] if heap else -np.inf


def segmentations(docs: DataFrame, known: Vocabulary, k: int = SAMPLES) -> DataFrame:
    """``doc_id``, ``sample`` (from 1), ``pieces``, ``log_prob`` and ``inclusion`` for up to ``k`` samples per text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, most=LATTICE_BYTES):
            lattices = Lattices([t or b"" for t in texts], known)
            first = lattices.first
            keys = mix(np.array([(i or 0) & ((1 << 64) - 1) for i in rows.column("doc_id").to_pylist()], np.uint64))
            owner = np.repeat(np.arange(len(texts)), np.diff(first))
            seed = mix(keys[owner] + (np.arange(len(owner)) - first[owner]).astype(np.uint64))
            pools = []
            for d in range(k):
                edges, sizes = lattices.walk(lattices.begin, seed + np.uint64(d) * TRY)
                pools.append((edges, np.repeat(np.arange(len(sizes)), sizes),
                              np.concatenate(([0], np.cumsum(sizes)))[first].tolist()))
            out = []
            for i in range(len(texts)):
                found, threshold = distinct_samples(
                    lattices, [(edges[cut[i]:cut[i + 1]], words[cut[i]:cut[i + 1]]) for edges, words, cut in pools],
                    np.random.default_rng(int(keys[i])))
                for s, sample in enumerate(found):
                    log = float(lattices.log_share[sample.edges].sum())
                    out.append((i, s + 1, lattices.piece[sample.edges], log,
                                float(-np.expm1(-np.exp(min(log - threshold, 700.0))))))
            offsets = np.concatenate(([0], np.cumsum([len(o[2]) for o in out]))).astype(np.int32)
            pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([o[2] for o in out]).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array([o[0] for o in out])), pa.array([o[1] for o in out], pa.int32()), pieces,
                 pa.array([o[3] for o in out]), pa.array([o[4] for o in out])],
                names=["doc_id", "sample", "pieces", "log_prob", "inclusion"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, sample int, pieces array<int>, log_prob double, inclusion double")


def with_texts(batches: Iterator[pa.RecordBatch], spelled: pa.Array, pieces: int, text: str) -> Iterator[pa.RecordBatch]:
    """Add to each batch a column ``text`` with what the lists of piece ids in column number ``pieces`` spell.

    ``spelled`` has each piece's bytes by id and a last entry for all other ids. About ``DECODED_PIECES``
    are joined at once, so memory does not follow the batch.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(pieces)), 0).to_numpy(), dtype=np.int64)
        begin = done = 0
        while begin < len(ends):
            stop = max(begin + 1, int(np.searchsorted(ends, done + DECODED_PIECES, "right")))
            part = batch.slice(begin, stop - begin)
            lists = part.column(pieces)
            ids = pc.fill_null(lists.flatten().cast(pa.int64()), -1).to_numpy()
            ids = np.where((ids >= 0) & (ids < len(spelled) - 1), ids, len(spelled) - 1)
            offsets = pa.array(np.concatenate(([0], ends[begin:stop] - done)), pa.int32())
            joined = pc.binary_join(pa.ListArray.from_arrays(offsets, spelled.take(pa.array(ids))), b"")
            texts = [None if null else whole.decode(errors="replace") for whole, null in zip(
                joined.to_pylist(), lists.is_null().to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                             names=[*part.schema.names, text])
            begin, done = stop, int(ends[stop - 1])


def decoded(encoded: DataFrame, known: Vocabulary, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """``encoded`` with the text that its column of piece ids stands for in a new column ``text``.

    No pieces make an empty text and null pieces a null text. Ids that are null or outside the
    vocabulary add nothing. Pieces that were cut out of a text may begin or end inside a character;
    such a part reads as U+FFFD.
    """
    if text in encoded.columns:
        raise ValueError(f"the column {text} exists already")
    spelled = pa.array([*known.pieces, b""], pa.binary())
    schema = StructType([*encoded.schema.fields, StructField(text, StringType())])
    position = encoded.columns.index(pieces)
    return encoded.mapInArrow(lambda batches: with_texts(batches, spelled, position, text), schema)


def run_segmentation(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Sampled segmentations of all documents, each with a digest of the text that its pieces give back.

    ``tokenizers`` defaults to the folder in TOKENIZER_DIR.
    """
    known = vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE))
    found = decoded(segmentations(read_table(spark, data_dir, "documents"), known), known)
    return found.withColumn("text_sha256", F.sha2("text", 256)).drop("text")

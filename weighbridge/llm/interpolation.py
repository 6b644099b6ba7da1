"""Language-model scores by deleted interpolation of word pairs.

The probability of a word after its predecessor mixes three maximum-likelihood
estimates: the pair's share of the predecessor's occurrences, the word's share
of all tokens, and an even share for every word and one unknown. How far each
can be trusted depends on how often the predecessor was seen, so each bucket of
context frequencies has its own mixture weights. They are learned by
expectation-maximisation on held-out counts: the pairs of one fold of the
training documents, predicted from the counts with that fold deleted.

Counts cover all training documents. Documents are gathered once into chunks of
bounded size; a chunk sends the distinct hashes of its words and pairs with
their counts, packed and dealt by value, and gets the corpus totals back, so a
very frequent pair costs each chunk one entry. Weights are fitted on a
table of rounded estimates whose size does not depend on the corpus.

Null and empty texts consist of the end token alone. A null id counts as
training. Repeated rows are scored alike. Without training text every score is
that of the even share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.llm.chunks import chunked, dealt, gather, word_blocks
from weighbridge.llm.words import mix
from weighbridge.sources.tables import read_table

BUCKETS = 12  # context frequencies 0, 1, 2-3, 4-7, ... and the rest
STEPS = 24  # rounded pair estimates: half powers of e below 1; the last is zero
ROUNDS = 50
NOT_TRAINING, TRAINING, FOLD = 0, 1, 2  # roles; the fold is training text that also tunes the weights
BEGIN, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
PAIR, ODD = np.uint64(0x5851F42D4C957F2D), np.uint64(1)


class Tokens:
    """A chunk's tokens: keys of words, predecessors and pairs, and the row each token is from.

    Every text ends with an end token and its first token follows a begin mark.
    Word keys are even and pair keys odd.
    """

    def __init__(self, table: pa.Table):
        words, befores, rows = [], [], []
        for block, _, begin in word_blocks(table, lower=True):
            word = np.insert(block.hashes(), block.first[1:], END)
            row = np.repeat(np.arange(len(block.counts)), block.counts + 1)
            before = np.roll(word, 1)
            before[np.searchsorted(row, np.arange(len(block.counts)))] = BEGIN
            words.append(word)
            befores.append(before)
            rows.append(row + begin)
        word, before = gather(words, np.uint64), gather(befores, np.uint64)
        self.row = gather(rows, np.int64)
        self.word, self.before = word & ~ODD, before & ~ODD
        self.pair = mix(before * PAIR + word) | ODD
        self.role = pc.struct_field(table.column("rest"), "role").to_numpy()[self.row]

    def totals(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys, ascending, with their counts in training text and in the fold."""
        first = self.before == BEGIN & ~ODD
        keys = np.concatenate((self.word, self.pair, self.before[first]))
        role = np.concatenate((self.role, self.role, self.role[first]))
        order = np.argsort(keys)
        keys, role = keys[order], role[order]
        at = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        return (keys[at], np.add.reduceat((role != NOT_TRAINING).astype(np.int64), at),
                np.add.reduceat((role == FOLD).astype(np.int64), at))


def _packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes before all second ones, so small numbers shrink."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(kind).ravel()


def _answered(tokens: Tokens, replies: pa.Table, bits: int, only: np.ndarray) -> tuple[np.ndarray, ...]:
    """The corpus counts of each word, predecessor and pair: one row in all, one in the fold.

    ``only`` picks the tokens of whole texts.
    """
    keys = np.sort(np.concatenate((tokens.word, tokens.pair, [BEGIN & ~ODD])))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    counts = np.zeros((2, len(keys)), np.int64)
    answer = dict(zip(replies.column("deal").to_pylist(), replies.column("counts").to_pylist(), strict=True))
    for k, cut in dealt(keys, bits):
        counts[:, cut] = _unpacked(answer[k], 2 * (cut.stop - cut.start), np.int64).reshape(2, -1)
    word, pair = (counts[:, np.searchsorted(keys, part[only])] for part in (tokens.word, tokens.pair))
    before = np.roll(word, 1, axis=1)
    begin = counts[:, np.searchsorted(keys, BEGIN & ~ODD)]
    before[:, tokens.before[only] == BEGIN & ~ODD] = begin[:, None]
    return word, before, pair


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(context + 1.0)), BUCKETS - 1).astype(np.int64)


def expectation_maximisation(bucket: np.ndarray, estimates: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Mixture weights per bucket that make the weighted events likeliest; rows sum to 1."""
    kinds = estimates.shape[1]
    mixture = np.full((BUCKETS, kinds), 1 / kinds)
    for _ in range(ROUNDS):
        share = mixture[bucket] * estimates
        share *= (weight / np.maximum(share.sum(1), 1e-300))[:, None]
        # one event spread evenly keeps every estimate in play
        mixture = np.stack([np.bincount(bucket, share[:, k], BUCKETS) + 1 / kinds for k in range(kinds)], axis=1)
        mixture /= mixture.sum(1, keepdims=True)
    return mixture


def _fit(table: pa.Table) -> pa.Table:
    """Corpus totals and mixture weights from the summed observations."""
    bucket, pair, word, weight = (table.column(c).to_numpy() for c in ("bucket", "pair", "word", "n"))
    total, distinct, fold = (int(weight[(bucket < 0) & (pair == k)].sum()) for k in range(3))
    seen = bucket >= 0
    bucket, pair, word, weight = bucket[seen], pair[seen], word[seen], weight[seen]
    estimates = np.stack([np.where(pair == STEPS - 1, 0, np.exp(-pair / 2)),
                          np.where(word < 0, 0, np.exp(word / 2)) / max(total - fold, 1),
                          np.full(len(pair), 1 / (distinct + 1))], axis=1)
    mixture = expectation_maximisation(bucket, estimates, weight.astype(float))
    return pa.table({"model": [{"total": total, "distinct": distinct, "mixture": mixture.ravel().tolist()}]},
                    schema=pa.schema([("model", pa.struct([("total", pa.int64()), ("distinct", pa.int64()),
                                                           ("mixture", pa.list_(pa.float64()))]))]))


def scores(docs: DataFrame, role: Column) -> DataFrame:
    """Per document: ``doc_id``, ``role``, token counts, ``base_score`` (add-one words) and ``score``."""
    parts, count = chunked(docs.select("doc_id", "text", role.cast("int").alias("role")))
    shuffles = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, (count - 1).bit_length())
    parts = parts.repartition(shuffles, "chunk")

    def tally(key: tuple, table: pa.Table) -> pa.Table:
        keys, counts, fold = Tokens(table).totals()
        rows = [(k, cut.stop - cut.start, _packed(np.diff(keys[cut], prepend=np.uint64(0))),
                 _packed(np.concatenate((counts[cut], fold[cut])).astype(np.uint32))) for k, cut in dealt(keys, bits)]
        return pa.table({"deal": pa.array([r[0] for r in rows], pa.int64()),
                         "chunk": pa.array([key[0].as_py()] * len(rows), pa.int64()),
                         "size": pa.array([r[1] for r in rows], pa.int64()),
                         "keys": pa.array([r[2] for r in rows], pa.binary()),
                         "counts": pa.array([r[3] for r in rows], pa.binary())})

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        sizes = table.column("size").to_pylist()
        sent = [np.cumsum(_unpacked(b, n, np.uint64), dtype=np.uint64)
                for b, n in zip(table.column("keys").to_pylist(), sizes, strict=True)]
        counts = np.concatenate([_unpacked(b, 2 * n, np.uint32).reshape(2, -1) for b, n in zip(
            table.column("counts").to_pylist(), sizes, strict=True)], axis=1).astype(np.int64)
        keys = np.concatenate(sent)
        order = np.argsort(keys, kind="stable")
        at = np.flatnonzero(np.concatenate(([True], keys[order][1:] != keys[order][:-1])))
        summed = np.add.reduceat(counts[:, order], at, axis=1)
        whole = np.empty_like(counts)
        whole[:, order] = np.repeat(summed, np.diff(np.append(at, len(keys))), axis=1)
        ends = np.cumsum([len(s) for s in sent])[:-1]
        word = (keys[order][at] & ODD == 0) & (keys[order][at] != BEGIN & ~ODD)
        stats = np.array([summed[0, word].sum(), (summed[0, word] > 0).sum(), summed[1, word].sum()])
        return pa.table({"chunk": pa.array([*table.column("chunk").to_pylist(), -1], pa.int64()),
                         "deal": pa.array([key[0].as_py()] * (len(sent) + 1), pa.int64()),
                         "counts": pa.array([*(_packed(x.ravel()) for x in np.split(whole, ends, axis=1)),
                                             stats.tobytes()], pa.binary())})

    def observe(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:  # the corpus totals
            stats = np.sum([np.frombuffer(b, np.int64) for b in replies.column("counts").to_pylist()], axis=0)
            cells, weight = np.array([[-1, k, 0] for k in range(3)]), stats
        else:
            tokens = Tokens(table)
            fold = tokens.role == FOLD
            word, context, pair = (c[0] - c[1] for c in _answered(tokens, replies, bits, fold))
            ratio = -2 * np.log(np.maximum(pair, 1) / np.maximum(context, 1))
            steps = np.where(pair > 0, np.minimum(np.rint(ratio), STEPS - 2), STEPS - 1)
            common = np.where(word > 0, np.rint(2 * np.log(np.maximum(word, 1))), -1)
            cells, weight = np.unique(np.stack((_bucket(context), steps, common), axis=1).astype(np.int64),
                                      axis=0, return_counts=True)
        return pa.table({"bucket": cells[:, 0], "pair": cells[:, 1], "word": cells[:, 2], "n": weight})

    def judge(table: pa.Table, replies: pa.Table) -> pa.Table:
        names = ["doc_id", "role", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        if not table.num_rows:
            return pa.table([pa.array([], k) for k in kinds], names=names)
        model = table.column("model")[0].as_py()
        mixture = np.array(model["mixture"]).reshape(BUCKETS, -1)
        total, distinct = model["total"], model["distinct"]
        tokens = Tokens(table)
        word, context, pair = (c[0] for c in _answered(tokens, replies, bits, np.ones(len(tokens.row), bool)))
        weights = mixture[_bucket(context)]
        mixed = (weights[:, 0] * pair / np.maximum(context, 1) + weights[:, 1] * word / max(total, 1)
                 + weights[:, 2] / (distinct + 1))
        add = lambda x: np.bincount(tokens.row, x, table.num_rows)
        values = [table.column("doc_id"), pc.struct_field(table.column("rest"), "role"),
                  np.bincount(tokens.row, minlength=table.num_rows), add(word > 0).astype(np.int64),
                  np.full(table.num_rows, total), add(np.log10((word + 1) / (total + distinct + 1))),
                  add(np.log10(mixed))]
        return pa.table(values, names=names)

    chunks = parts.groupBy("chunk")
    replies = (chunks.applyInArrow(tally, "deal long, chunk long, size long, keys binary, counts binary")
               .groupBy("deal").applyInArrow(merge, "chunk long, deal long, counts binary")
               .repartition(shuffles, "chunk"))
    fitted = (chunks.cogroup(replies.groupBy("chunk"))
              .applyInArrow(observe, "bucket long, pair long, word long, n long")
              .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n"))
              .groupBy().applyInArrow(_fit, "model struct<total:long,distinct:long,mixture:array<double>>"))
    return (parts.withColumn("model", fitted.scalar()).groupBy("chunk").cogroup(replies.groupBy("chunk"))
            .applyInArrow(judge, "doc_id long, role int, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double"))


def run_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; one document in seven, by a checksum of its id, is held out of training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    role = F.when(fold == 2, NOT_TRAINING).when(fold == 3, FOLD).otherwise(TRAINING)
    return scores(read_table(spark, data_dir, "documents"), role).select(
        "doc_id", (F.col("role") == NOT_TRAINING).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")

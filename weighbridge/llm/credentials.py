"""Secrets in texts: all rules at once, by one automaton in one pass over the bytes.

The rules' expressions, read backwards, form a single deterministic automaton. It
passes over a text once, from its end, and marks every place where a match of
some rule begins. From the leftmost mark of a rule its own small automaton then
walks to the longest end, and the rule goes on behind it. So matches are
leftmost, longest and do not overlap within a rule; rules may overlap each other.

Time grows with the length of a text, whatever it holds. A null or empty text
has no secrets; repeated rows are scanned like any other.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.llm.automaton import Automaton, backwards, compiled, parse
from weighbridge.sources.tables import read_table


class Rule(NamedTuple):
    """``pattern`` finds secrets of a kind. What ``harmless`` matches is passed over as a
    whole, so that no secret is found inside it; the longer of the two decides."""

    kind: str
    pattern: str
    harmless: str | None = None


_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""
BASE_RULES = (
    Rule("assign", _ASSIGN + "{6,}", _ASSIGN + "{1,5}"),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
# Well-known forms of keys that need no name beside them.
KEY_RULES = (
    Rule("private_key", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-----"),
    Rule("github", r"gh[opsru]_[A-Za-z0-9]+"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+"),
    Rule("url_login", r"://[A-Za-z0-9_.-]+:[A-Za-z0-9_.%+!*-]+@"),
)
RULES = BASE_RULES + KEY_RULES
SPANS = "array<struct<kind: string, start: int, end: int>>"


class Scanner:
    """The compiled rules."""

    def __init__(self, rules: Sequence[Rule]):
        self.kinds = [rule.kind for rule in rules]
        trees = [[parse(p) for p in (rule.pattern, rule.harmless) if p] for rule in rules]
        self.begins = compiled([backwards(("alt", options)) for options in trees], anywhere=True)
        self.ends = [compiled(options) for options in trees]

    def starts(self, data: bytes) -> list[tuple[int, int]]:
        """Where matches begin, rightmost first, each with its rules' bits: the one pass over all bytes."""
        moves, accepting, labels = self.begins.moves, self.begins.accepting, self.begins.labels
        state, found = self.begins.start, []
        for i, c in enumerate(data.translate(self.begins.classes)[::-1], 1):
            state = moves[state + c]
            if state >= accepting:
                found.append((len(data) - i, labels[state]))
        return found

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """``start, rule, end`` of every secret, in bytes and in this order."""
        found, free = [], [0] * len(self.kinds)
        for start, rules in reversed(self.starts(data)):
            for r, taken in enumerate(free):
                if rules >> r & 1 and start >= taken:
                    free[r], secret = _longest(self.ends[r], data, start)
                    if secret:
                        found.append((start, r, free[r]))
        return sorted(found)


def _longest(automaton: Automaton, data: bytes, start: int) -> tuple[int, bool]:
    """The end of the longest match from ``start``, and whether the first expression makes it."""
    state, end, label = automaton.start, start, 0
    for i in range(start, len(data)):
        state = automaton.moves[state + automaton.classes[data[i]]]
        if state >= automaton.accepting:
            end, label = i + 1, automaton.labels[state]
        elif state == automaton.dead:
            break
    return end, bool(label & 1)


@functools.cache
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of ``kind, start, end``, for every row of ``docs``.

    Spans count characters, the end is exclusive. They are sorted by start, then by the
    order of the rules. Other columns of ``docs`` are left out, whatever their names.
    """
    compiled_rules = scanner(tuple(rules))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            secrets = []
            for value in batch.column("text"):
                data = (value.as_py() or "").encode()
                spans = compiled_rules.spans(data)
                if spans and not data.isascii():
                    place = np.concatenate(([0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)))
                    spans = [(int(place[s]), r, int(place[e])) for s, r, e in spans]
                secrets.append([{"kind": compiled_rules.kinds[r], "start": s, "end": e} for s, r, e in spans])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(secrets, kind)], ["doc_id", "secrets"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {key}, secrets {SPANS}")


def run_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's secrets: counts and a digest of the basic rules' spans, and all spans as text."""
    kinds = [rule.kind for rule in BASE_RULES]
    secrets = F.col("secrets")

    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, kinds), F.sha2(text(F.filter(secrets, lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
        text(secrets).alias("spans"))

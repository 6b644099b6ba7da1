"""Regular expressions compiled to one minimal deterministic automaton over bytes.

An expression is read into positions (its single characters) and the positions that
may follow each. The subset construction turns sets of positions into states, equal
states are merged, and the transitions become one flat array.

Supported: literals, ``[classes]`` with ranges, ``\\xHH`` and escaped punctuation,
``(groups)``, ``(?i:groups)`` in either case, ``|``, ``?``, ``*``, ``+``, ``{m}``,
``{m,}`` and ``{m,n}``. Characters are ASCII.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np

_TOKEN = re.compile(r"\\x[0-9A-Fa-f]{2}|\\[^A-Za-z0-9]|\[(?:\\.|[^\]\\])+\]|\(\?[i:]:?|\{\d+(?:,\d*)?\}|[^\\\x80-\U0010ffff]")


def _byte(text: str) -> int:
    return int(text[2:], 16) if text.startswith("\\x") else ord(text[-1])


def _char_set(token: str, either_case: bool) -> frozenset[int]:
    if token[0] == "[" and len(token) > 1:
        parts = re.findall(r"\\x[0-9A-Fa-f]{2}|\\.|.", token[1:-1], re.S)
        if parts[0] == "^":
            raise ValueError(f"negated class {token}")
        found, i = set(), 0
        while i < len(parts):
            last = i + 2 if parts[i + 1:i + 2] == ["-"] and i + 2 < len(parts) else i
            found.update(range(_byte(parts[i]), _byte(parts[last]) + 1))
            i = last + 1
    else:
        found = {_byte(token)}
    if either_case:
        found |= {ord(c) for b in found for c in (chr(b).lower(), chr(b).upper())}
    return frozenset(found)


def parse(pattern: str) -> tuple:
    """The expression as nested ``("set", bytes)``, ``("cat" | "alt", parts)`` and ``("rep", part, least, most)``."""
    tokens = _TOKEN.findall(pattern)
    if "".join(tokens) != pattern:
        raise ValueError(f"not a supported expression: {pattern}")
    at = 0

    def choice(either_case: bool) -> tuple:
        nonlocal at
        options = [[]]
        while at < len(tokens) and tokens[at] != ")":
            token = tokens[at]
            at += 1
            if token == "|":
                options.append([])
            elif token[0] == "(":
                options[-1].append(choice(either_case or token == "(?i:"))
                at += 1
            elif token in "?*+" or (token[0] == "{" and len(token) > 1):
                bounds = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(token)
                if bounds is None:
                    least, comma, most = token[1:-1].partition(",")
                    bounds = int(least), int(most) if most else None if comma else int(least)
                options[-1].append(("rep", options[-1].pop(), *bounds))
            else:
                options[-1].append(("set", _char_set(token, either_case)))
        return ("alt", [("cat", parts) for parts in options])

    tree = choice(False)
    if at < len(tokens):
        raise ValueError(f"unbalanced group in {pattern}")
    return tree


def backwards(tree: tuple) -> tuple:
    """The expression that matches the same texts read from their ends."""
    kind, body, *bounds = tree
    if kind == "set":
        return tree
    if kind == "rep":
        return (kind, backwards(body), *bounds)
    parts = [backwards(part) for part in body]
    return (kind, parts[::-1] if kind == "cat" else parts)


@dataclass
class _Positions:
    """Characters of the expressions, and as bit sets the positions that follow each."""

    sets: list[frozenset[int]] = field(default_factory=list)
    follow: list[int] = field(default_factory=list)

    def join(self, last: int, first: int) -> None:
        for p in bits(last):
            self.follow[p] |= first

    def add(self, tree: tuple) -> tuple[bool, int, int]:
        """Whether the expression matches nothing at all, and its first and last positions."""
        kind, body, *bounds = tree
        if kind == "set":
            self.sets.append(body)
            self.follow.append(0)
            return False, 1 << len(self.sets) - 1, 1 << len(self.sets) - 1
        if kind == "alt":
            empties, firsts, lasts = zip(*map(self.add, body), strict=True)
            return any(empties), _union(firsts), _union(lasts)
        if kind == "rep":
            least, most = bounds
            copies = [body] * (most if most is not None else max(least, 1))
            parts = [self.add(part) for part in copies]
            if most is None:
                self.join(parts[-1][2], parts[-1][1])
            parts = [(empty or i >= least, first, last) for i, (empty, first, last) in enumerate(parts)]
        else:
            parts = [self.add(part) for part in body]
        empty, first, last = True, 0, 0
        for e, f, t in parts:
            self.join(last, f)
            first |= f if empty else 0
            last = t | (last if e else 0)
            empty = empty and e
        return empty, first, last


def bits(mask: int) -> list[int]:
    found = []
    while mask:
        low = mask & -mask
        found.append(low.bit_length() - 1)
        mask ^= low
    return found


def _union(masks) -> int:
    total = 0
    for mask in masks:
        total |= mask
    return total


@dataclass
class Automaton:
    """``moves[state + byte class]`` is the next state; states from ``accepting`` on end a match.

    States are offsets into ``moves``. ``labels[state]`` has a bit for every expression
    that matches there; ``dead`` is the state without a way on, or -1.
    """

    classes: bytes
    moves: list[int]
    start: int
    accepting: int
    labels: dict[int, int]
    dead: int


def compiled(trees: list[tuple], anywhere: bool = False) -> Automaton:
    """One automaton for all expressions; ``anywhere`` lets a match begin at any byte."""
    positions = _Positions()
    parts = [positions.add(tree) for tree in trees]
    begin, ends = _union(first for _, first, _ in parts), [last for _, _, last in parts]

    # bytes that no expression tells apart share a class
    holders = [sum(1 << p for p, chars in enumerate(positions.sets) if b in chars) for b in range(256)]
    masks = list(dict.fromkeys(holders))
    classes = bytes(masks.index(h) for h in holders)

    # state 0 is the beginning, before any byte
    known, waiting, rows = {-1: 0}, [-1], []
    for state in waiting:
        following = begin if state == -1 else _union(positions.follow[p] for p in bits(state)) | (begin if anywhere else 0)
        row = []
        for mask in masks:
            reached = following & mask
            if reached not in known:
                known[reached] = len(known)
                waiting.append(reached)
            row.append(known[reached])
        rows.append(row)
    moves = np.array(rows)
    labels = np.array([0 if s == -1 else sum(1 << r for r, last in enumerate(ends) if s & last) for s in waiting])

    # split groups of states until all members of a group move alike
    group, count = np.unique(labels, return_inverse=True)[1], 0
    while count != group.max() + 1:
        count = group.max() + 1
        group = np.unique(np.column_stack((group, group[moves])), axis=0, return_inverse=True)[1].ravel()
    member = np.unique(group, return_index=True)[1]
    order = np.argsort(labels[member] > 0, kind="stable")
    place = np.empty(len(order), int)
    place[order] = np.arange(len(order)) * len(masks)
    table = place[group[moves[member[order]]]]
    final = labels[member[order]]
    stuck = np.flatnonzero((table == np.arange(len(table))[:, None] * len(masks)).all(1) & (final == 0))
    return Automaton(classes, table.ravel().tolist(), int(place[group[0]]), int((final == 0).sum()) * len(masks),
                     {i * len(masks): int(label) for i, label in enumerate(final) if label},
                     int(stuck[0]) * len(masks) if len(stuck) else -1)

"""Whitening, clusters and secret scans against direct computations on small, made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from weighbridge.llm import automaton, centroids, credentials, eigen, whitening

VECTORS = "vec_id long, vector array<long>, label int, component int, n long"


def _table(spark, rows):
    return spark.createDataFrame([(i, v, 0, 0, 0) for i, v in rows], VECTORS)


@pytest.mark.parametrize("spectrum", [[5, 4, 3, 2, 1, 1], [7, 7, 7, 1, 1, 0], [3, 0, 0, 0, 0, 0], [1] * 6, [0] * 6])
def test_leading_eigenvectors(spectrum):
    basis = np.linalg.qr(np.random.default_rng(2).normal(size=(6, 6)))[0]
    matrix = basis @ np.diag(np.array(spectrum, float)) @ basis.T
    values, vectors = eigen.leading((matrix + matrix.T) / 2, 4)
    assert np.allclose(values, spectrum[:4], atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)


def test_whitened_vectors_have_unit_covariance(spark):
    dice = np.random.default_rng(3)
    # far from the origin, with copies, a repeated id and one short vector
    centre = np.array([10 ** 9] * 4 + [0])
    rows = [(i, (centre + dice.normal(size=5) * [90, 60, 40, 20, 9]).astype(int).tolist()) for i in range(200)]
    rows += [(i, rows[0][1]) for i in range(200, 400)] + [rows[7], (7, rows[8][1]), (500, [10 ** 9] * 4)]
    result = whitening.whiten(_table(spark, rows)).collect()
    full = np.array([v + [0] * (5 - len(v)) for _, v in rows])
    fit = np.unique(full, axis=0)
    assert len(result) == 4 * len(rows) and {r.n for r in result} == {len(fit)}
    assert max(r.identity_error for r in result) < 1e-6
    covariance = np.cov((fit - centre).T.astype(float), bias=True)
    shares = np.linalg.eigvalsh(covariance)[::-1][:4] / np.trace(covariance)
    assert np.allclose([next(r.explained for r in result if r.component == c) for c in range(1, 5)], shares, rtol=1e-6)
    apart = {i: sum((len(fit) * int(x) - int(s)) ** 2 for x, s in zip(v, fit.sum(0), strict=True))
             for (i, _), v in zip(rows, full, strict=True) if i != 7}
    assert all(r.deviation == (apart[r.vec_id] if apart[r.vec_id] < 2 ** 63 else None) for r in result if r.vec_id != 7)


def test_vectors_without_variance_have_no_components(spark):
    assert whitening.whiten(_table(spark, [])).count() == 0
    assert whitening.whiten(_table(spark, [(1, [2, 3]), (2, [2, 3])])).count() == 0
    line = whitening.whiten(_table(spark, [(i, [i, 2 * i]) for i in range(5)])).collect()
    assert {r.component for r in line} == {1} and line[0].explained == pytest.approx(1)


@pytest.mark.parametrize("spread", [1, 50])
def test_clusters_match_plain_rounds(spark, spread):
    dice = np.random.default_rng(spread)
    points = (dice.integers(0, 4, (600, 1)) * 30 + dice.normal(size=(600, 8)) * spread).astype(int)
    points[100:300] = points[0]
    first = np.concatenate((points[:9], points[:1], [[10 ** 6] * 8]))
    found, last = centroids.cluster(_table(spark, list(enumerate(points.tolist()))), first, rounds=3)
    centres = first.copy()
    for turn in range(4):
        distance = ((points[:, None] - centres) ** 2).sum(2)
        label = distance.argmin(1)
        if turn < 3:
            for c in np.unique(label):
                centres[c] = points[label == c].sum(0) // (label == c).sum()
    assert (last == centres).all()
    assert sorted(map(tuple, found.collect())) == list(zip(range(600), label.tolist(), distance.min(1).tolist(), strict=True))


# Made-up fragments that together form true, failing and overlapping secrets.
PIECES = ["token", "Api_key", "apiKEY", "password", "=", ":", " ", "'", '"', "AKIA", "AKIA0123456789ABCD", "0123456789abcdef",
          "deadbeef", "x", "Z9", "==", "_", "://", "me", "@", "ghp_", "xoxb-", "-----BEGIN RSA PRIVATE KEY-----", "é", "\n"]
ASSIGN = re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def _secrets(text: str | None) -> list[tuple]:
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    for r, rule in enumerate(credentials.KEY_RULES, 3):
        found += [(m.start(), r, m.end()) for m in re.finditer(rule.pattern, text)]
    return [(credentials.RULES[r].kind, start, end) for start, r, end in sorted(found)]


def test_secrets_match_one_search_per_rule(spark):
    dice = random.Random(4)
    texts = ["".join(dice.choices(PIECES, k=dice.randint(1, 14))) for _ in range(3000)]
    texts += [None, "", "token=token:abcdef", "token=" * 50_000, "0a" * 200_000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], "doc_id long, text string, kind string, secrets int")
    got = credentials.find_secrets(docs).collect()
    assert {r.doc_id: [tuple(s) for s in r.secrets] for r in got} == {i: _secrets(t) for i, t in enumerate(texts)}
    assert credentials.find_secrets(docs.limit(0)).count() == 0


@pytest.mark.parametrize("pattern", ["a(b|cd)*e?", "[a-c]{2,3}d", "(?i:ab|c){2}", r"a\.|\x62+", "a{3}|(ab?){1,}c"])
def test_the_automaton_accepts_what_the_expression_matches(pattern):
    dice = random.Random(pattern)
    for tree, turn in ((automaton.parse(pattern), 1), (automaton.backwards(automaton.parse(pattern)), -1)):
        machine = automaton.compiled([tree])
        for _ in range(3000):
            text = "".join(dice.choices("abcdeABC.", k=dice.randint(1, 7)))
            state = machine.start
            for b in text[::turn].encode():
                state = machine.moves[state + machine.classes[b]]
            assert (state >= machine.accepting) == bool(re.fullmatch(pattern, text)), text


@pytest.mark.parametrize("pattern", ["a)", r"\d+", "[^a]", "é"])
def test_unsupported_expressions_are_refused(pattern):
    with pytest.raises(ValueError):
        automaton.parse(pattern)

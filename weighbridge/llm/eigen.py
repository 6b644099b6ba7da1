"""Leading eigenvalues and eigenvectors of a symmetric matrix."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Eigenvalues closer than this share of the largest one are treated as a cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and basis: ``basis @ T @ basis.T`` is the matrix (Householder reflections)."""
    a, basis = matrix.astype(float).copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if length := np.linalg.norm(v):
            v /= length
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
            basis[:, k + 1:] -= 2 * np.outer(basis[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), basis


def count_below(diagonal: np.ndarray, squares: np.ndarray, at: float, tiny: float) -> int:
    """How many eigenvalues lie below ``at``: negative pivots of the shifted matrix (a Sturm sequence)."""
    pivot, found = 1.0, 0
    for d, e2 in zip(diagonal, squares, strict=True):
        pivot = d - at - e2 / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        found += pivot < 0
    return found


def leading(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues come from bisection, eigenvectors from inverse iteration on the
    tridiagonal form; those of close eigenvalues are made orthogonal to each other.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(1).max()) if size else 0.0
    if not scale:
        return np.zeros(min(count, size)), np.eye(size)[:, :count]
    diagonal, off, basis = tridiagonal(matrix)
    squares, tiny = np.concatenate(([0.0], off ** 2)), EPS * EPS * scale
    values, vectors = [], np.zeros((size, 0))
    start = np.random.default_rng(0)
    form = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    for k in range(min(count, size)):
        low, high = -scale, scale * (1 + 4 * EPS)
        while high - low > 2 * EPS * max(abs(low), abs(high)) + tiny:
            middle = (low + high) / 2
            if middle in (low, high):
                break
            if count_below(diagonal, squares, middle, tiny) <= size - 1 - k:
                low = middle
            else:
                high = middle
        value = (low + high) / 2
        near = [i for i, other in enumerate(values) if other - value < CLUSTER * scale]
        # a shift beside the eigenvalue keeps the system solvable
        shifted = form - (value + 4 * EPS * scale) * np.eye(size)
        vector = start.normal(size=size)
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector)
            for _ in range(2):
                vector /= np.linalg.norm(vector)
                vector -= vectors[:, near] @ (vectors[:, near].T @ vector)
            vector /= np.linalg.norm(vector)
        values.append(value)
        vectors = np.column_stack((vectors, vector))
    return np.array(values), basis @ vectors

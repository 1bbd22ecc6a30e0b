"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is first brought to tridiagonal form.  How many of its eigenvalues lie
below a number can then be read off one short recurrence, so each eigenvalue is
found by halving an interval, and only as many as are wanted.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of the tridiagonal form, and the normals of the reflections that led there."""
    a, normals = matrix.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        v /= np.linalg.norm(v) or 1.0
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        p = a[k + 1:, k + 1:] @ v
        w = 2 * (p - (v @ p) * v)
        a[k + 1:, k + 1:] -= np.outer(v, w) + np.outer(w, v)
        normals.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), normals


def below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray, tiny: float) -> np.ndarray:
    """How many eigenvalues lie below each number: the negative terms of its Sturm sequence."""
    q = diagonal[0] - at
    count = (q < 0).astype(int)
    for d, e in zip(diagonal[1:], off, strict=True):
        q = d - at - e * e / np.where(np.abs(q) < tiny, -tiny, q)
        count += q < 0
    return count


def leading_values(diagonal: np.ndarray, off: np.ndarray, k: int, size: float) -> np.ndarray:
    """The k largest eigenvalues, largest first; none exceeds ``size`` in magnitude."""
    low, high = np.full(k, -size), np.full(k, size)
    allowed = len(diagonal) - 1 - np.arange(k)  # so many lie below the one sought
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low < EPS * size / 4)):
            return middle
        above = below(diagonal, off, middle, EPS * EPS * size) <= allowed
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def leading(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues, largest first, and their unit eigenvectors as columns."""
    n = len(matrix)
    k = min(k, n)
    diagonal, off, normals = tridiagonal(matrix)
    size = 1.01 * (np.abs(diagonal) + np.append(np.abs(off), 0) + np.append(0, np.abs(off))).max(initial=0.0)
    if not size:
        return np.zeros(k), np.eye(n)[:, :k]
    values = leading_values(diagonal, off, k, size)
    form = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    start, vectors = np.random.default_rng(5), np.zeros((n, k))
    for j, value in enumerate(values):
        # close eigenvalues share a plane of directions, which only stay apart if kept at right angles
        close = vectors[:, :j][:, values[:j] - value < 1e-3 * size]
        shifted = form - (value + (j + 2) * EPS * size) * np.eye(n)
        v = start.standard_normal(n)
        for _ in range(4):
            v = np.linalg.solve(shifted, v)
            for _ in range(2):
                v /= np.linalg.norm(v)
                v -= close @ (close.T @ v)
            v /= np.linalg.norm(v)
        vectors[:, j] = v
    for at in reversed(range(len(normals))):
        v = normals[at]
        vectors[at + 1:] -= 2 * np.outer(v, v @ vectors[at + 1:])
    return values, vectors

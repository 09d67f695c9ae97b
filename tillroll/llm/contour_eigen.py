"""Largest eigenvalues of a symmetric matrix by contour integration (FEAST).

A quadrature over shifted solves around an interval filters a few vectors down to the
eigenvectors whose values lie in it. Rayleigh-Ritz takes them out, and the inertia of a
shifted matrix tells how many there have to be.
"""

from __future__ import annotations

import numpy as np

NODES = 8
_BALANCE = (1 + 17**0.5) / 8  # below it, a pair of pivots keeps the elimination stable


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are greater than ``shift``: positive pivots of the matrix less the shift."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        i = int(diagonal.argmax())
        beside = np.abs(a - np.diag(np.diag(a)))
        p, q = np.unravel_index(int(beside.argmax()), a.shape)
        if diagonal[i] >= _BALANCE * beside[p, q]:
            if diagonal[i] == 0:
                break
            above += int(a[i, i] > 0)
            keep = np.delete(np.arange(len(a)), i)
            column = a[keep, i]
            a = a[np.ix_(keep, keep)] - np.outer(column, column) / a[i, i]
        else:  # such a pair has one positive and one negative eigenvalue
            above += 1
            keep = np.delete(np.arange(len(a)), [p, q])
            columns = a[np.ix_(keep, [p, q])]
            a = a[np.ix_(keep, keep)] - columns @ np.linalg.solve(a[np.ix_([p, q], [p, q])], columns.T)
        a = (a + a.T) / 2
    return above


def _ritz(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ritz values in falling order, and their unit vectors."""
    basis, _ = np.linalg.qr(vectors)
    small = basis.T @ matrix @ basis
    values, inner = np.linalg.eigh((small + small.T) / 2)
    return values[::-1], (basis @ inner)[:, ::-1]


def _filter(matrix: np.ndarray, low: float, high: float, vectors: np.ndarray) -> np.ndarray:
    """The vectors' parts that belong to eigenvalues between ``low`` and ``high``; others almost vanish."""
    centre, radius = (low + high) / 2, (high - low) / 2
    places, weights = np.polynomial.legendre.leggauss(NODES)
    out = np.zeros_like(vectors)
    for place, weight in zip(places, weights, strict=True):
        turn = np.exp(1j * np.pi / 2 * (1 - place))
        shifted = (centre + radius * turn) * np.eye(len(matrix)) - matrix
        out += weight / 2 * np.real(radius * turn * np.linalg.solve(shifted, vectors.astype(complex)))
    return out


def largest_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues in falling order, and their unit eigenvectors as columns.

    Fewer if the matrix is smaller. Equal eigenvalues share their space in some basis.
    """
    size, scale = len(matrix), float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    k = min(k, size)
    if k == 0 or scale == 0:
        return np.zeros(k), np.eye(size)[:, :k]
    matrix = matrix / scale
    width = min(size, 2 * k + 8)
    random = np.random.default_rng(0)
    while True:
        vectors = random.standard_normal((size, width))
        for _ in range(8):
            values, vectors = _ritz(matrix, matrix @ (matrix @ vectors) + 2 * (matrix @ vectors) + vectors)
        if width == size:
            low, expected = -1.1, size
        else:
            cut = k - 1 + int(np.argmax(values[k - 1 : -1] - values[k:]))
            low = float(values[cut] + values[cut + 1]) / 2
            expected = count_above(matrix, low)
        if k <= expected <= width:
            for _ in range(30):
                values, vectors = _ritz(matrix, _filter(matrix, low, 1.1, vectors))
                inside = values > low
                off = np.abs(matrix @ vectors[:, :k] - vectors[:, :k] * values[:k]).max()
                if inside.sum() == expected and off < 50 * np.finfo(float).eps:
                    return values[:k] * scale, vectors[:, :k]
            if width == size:
                raise ArithmeticError("the eigenvalues did not converge")
        # Too many eigenvalues lie close together, or some were missed: look at more vectors.
        width = min(size, 2 * width)

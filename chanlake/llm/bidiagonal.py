"""Singular values and right singular vectors of a square matrix by way of a bidiagonal one.

The values come from quotient-difference steps with shifts (dqds), which keep small values
as accurate as large ones, the vectors from twisted factorisations. Matrices are as wide as
an embedding, so each step is a short loop on one machine.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny


def _reflector(x: np.ndarray) -> np.ndarray | None:
    """Unit vector v for which x - 2 v (v.x) has only a first entry."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(v)
    return v / length if length > 0 else None


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reflections from both sides: the diagonal a and the one above it, b, of a
    bidiagonal B, and V, so that matrix = U B V' for some orthogonal U."""
    m, width = matrix.astype(float), matrix.shape[1]
    right = np.eye(width)
    for i in range(width):
        if (v := _reflector(m[i:, i])) is not None:
            m[i:, i:] -= 2 * np.outer(v, v @ m[i:, i:])
        if i + 2 < width and (v := _reflector(m[i, i + 1:])) is not None:
            m[i:, i + 1:] -= 2 * np.outer(m[i:, i + 1:] @ v, v)
            right[:, i + 1:] -= 2 * np.outer(right[:, i + 1:] @ v, v)
    return m.diagonal().copy(), m.diagonal(1).copy(), right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float, bool]:
    """One dqds step. Also returns the last pivot and whether an earlier one is negative."""
    new_q, new_e, d, early = [], [], q[0] - shift, False
    for next_q, off in zip(q[1:], e):
        early = early or d < 0
        pivot = d + off
        new_q.append(pivot)
        if pivot == 0:  # a singular value of 0
            new_e.append(0.0)
            d = next_q - shift
            continue
        ratio = next_q / pivot
        new_e.append(off * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, d, early


def _shift(q: list[float], e: list[float]) -> float:
    """The smaller eigenvalue of the last two rows: close to the least of all, or above it."""
    a, c, off = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
    half = (a + c) / 2
    root = np.sqrt(((a - c) / 2) ** 2 + off)
    return max(0.0, float((a * c - off) / (half + root))) if half + root > 0 else 0.0


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of the bidiagonal (a, b), the largest first."""
    found, blocks = [], [((a * a).tolist(), (b * b).tolist(), 0.0)]
    while blocks:
        q, e, base = blocks.pop()
        if len(q) == 1:
            found.append(base + max(q[0], 0.0))
            continue
        cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= (10 * EPS) ** 2 * (base + min(q[i], q[i + 1])) or e[i] < TINY), None)
        if cut is not None:
            blocks += [(q[:cut + 1], e[:cut], base), (q[cut + 1:], e[cut + 1:], base)]
            continue
        if q[0] < q[-1]:  # steps converge at the end with the small values
            q, e = q[::-1], e[::-1]
        shift = _shift(q, e)
        while True:
            new_q, new_e, last, early = _step(q, e, shift)
            if shift == 0 or last >= 0 and not early:
                break
            # If only the last pivot is negative, it tells by how much the shift was too large.
            closer = shift + last
            shift = closer * (1 - 4 * EPS) if not early and 0 < closer < shift * (1 - 1e-12) else shift / 4 if shift > EPS * EPS * base + TINY else 0.0
        blocks.append((new_q, new_e, base + shift))
    return np.sort(found)[::-1]


def _twisted_vectors(a: np.ndarray, b: np.ndarray, square: float):
    """Approximate unit vectors z with B'B z = square * z, the most accurate first. Each
    joins a factorisation from the top with one from the bottom at another place."""
    n, least = len(a), EPS * EPS * (np.max(a * a) + square) + TINY
    safe = lambda x: x if abs(x) > least else least
    down, up = np.zeros(n), np.zeros(n)
    lower, upper = np.zeros(max(n - 1, 0)), np.zeros(max(n - 1, 0))
    down[0], up[-1] = -square, a[-1] ** 2 - square
    for i in range(n - 1):
        pivot = safe(a[i] ** 2 + down[i])
        lower[i], down[i + 1] = a[i] * b[i] / pivot, down[i] * (b[i] ** 2 / pivot) - square
    for i in range(n - 2, -1, -1):
        pivot = safe(b[i] ** 2 + up[i + 1])
        upper[i], up[i] = a[i] * b[i] / pivot, up[i + 1] * (a[i] ** 2 / pivot) - square
    for twist in np.argsort(np.abs(down + up + square), kind="stable"):
        z = np.zeros(n)
        z[twist] = 1
        for i in range(twist - 1, -1, -1):
            z[i] = -lower[i] * z[i + 1]
        for i in range(twist, n - 1):
            z[i + 1] = -upper[i] * z[i]
        yield z / np.linalg.norm(z)


def right_singular_vectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest singular values, squared, and their right singular vectors as
    columns. Values that are nearly equal share their vectors' space; there, each vector is
    made orthogonal to those before it."""
    a, b, right = bidiagonalise(matrix)
    squares = squared_singular_values(a, b)[:most]
    vectors = np.zeros((len(a), len(squares)))
    for k, square in enumerate(squares):
        near = vectors[:, :k][:, squares[:k] - square <= 1e-3 * square + EPS * squares[0]]
        best = 0.0
        for z in _twisted_vectors(a, b, square):
            own = z - near @ (near.T @ z)
            if (length := np.linalg.norm(own)) > best:
                best, own = length, own / length
                vectors[:, k] = own - near @ (near.T @ own)
            if best > 0.5:
                break
        vectors[:, k] /= np.linalg.norm(vectors[:, k])
    return squares, right @ vectors

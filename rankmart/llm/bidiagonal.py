"""Right singular vectors of a triangular matrix, by way of a bidiagonal one.

Householder reflections bring the matrix to bidiagonal form. Differential
quotient-difference steps with shifts (dqds) find its singular values to full
relative accuracy, as they only add, multiply and divide positive numbers. A
twisted factorisation then gives each value's direction without iteration.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
CLOSE = 1e-4    # values nearer than this share of their size get directions made orthogonal


def _reflector(x: np.ndarray) -> np.ndarray:
    """A unit vector whose reflection leaves only the first entry of ``x``."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right-hand rotation of a square matrix."""
    a, n = matrix.astype(float), len(matrix)
    right = np.eye(n)
    for k in range(n):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 1 < n:
            v = _reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One dqds step, and a bound below the smallest value left; None if the shift was too large."""
    new_q, new_e, d, inverse = [], [], q[0] - shift, 0.0
    for i in range(len(e)):
        if d <= 0:
            return None
        inverse += 1 / d
        top = d + e[i]
        ratio = q[i + 1] / top
        new_q.append(top)
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
    if d < 0:
        return None
    new_q.append(d)
    return new_q, new_e, 1 / (inverse + 1 / d) if d else 0.0


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, the largest first."""
    top = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    if not top:
        return np.zeros(len(diagonal))
    q = np.maximum((diagonal / top) ** 2, EPS ** 4).tolist()
    e = ((upper / top) ** 2).tolist()
    found, total = [], 0.0
    while q:
        if len(q) > 1 and e[-1] > EPS ** 2 * (total + q[-1]):
            if q[0] < q[-1] * 0.5:      # steps sort values downwards, so begin with the larger end
                q, e = q[::-1], e[::-1]
            plain = _step(q, e, 0.0)
            shift = plain[2] * (1 - 4 * EPS * len(q))
            moved = _step(q, e, shift)
            if moved is None:
                moved, shift = plain, 0.0
            q, e, _ = moved
            total += shift
        else:
            found.append(total + q.pop())
            if e:
                e.pop()
    return np.sort(found)[::-1] * top ** 2


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """The unit vector that the matrix scales by the root of ``value``."""
    n, tiny = len(diagonal), EPS ** 4 * max(value, EPS)
    d = np.maximum(diagonal ** 2, tiny)
    ratio = np.append(upper * diagonal[:-1] / d[:-1], 0.0)
    down, up = np.zeros(n), np.zeros(n)
    s, p = np.zeros(n), np.zeros(n)
    s[0], p[-1] = -value, d[-1] - value
    for i in range(n - 1):
        pivot = s[i] + d[i]
        down[i] = d[i] * ratio[i] / (pivot if pivot else tiny)
        s[i + 1] = down[i] * ratio[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        pivot = d[i] * ratio[i] ** 2 + p[i + 1]
        share = d[i] / (pivot if pivot else tiny)
        up[i], p[i] = ratio[i] * share, p[i + 1] * share - value
    twist = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(n)
    z[twist] = 1
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def right_singular_vectors(matrix: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values above 0, ``number`` at most, and their directions as columns."""
    diagonal, upper, right = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, upper)
    values = values[values > len(matrix) * EPS ** 2 * values.max(initial=0) * 1e4][:number]
    square = np.diag(diagonal ** 2 + np.append(0, upper) ** 2)
    square += np.diag(diagonal[:-1] * upper, 1) + np.diag(diagonal[:-1] * upper, -1)
    vectors = np.zeros((len(matrix), len(values)))
    for i, value in enumerate(values):
        near = [j for j in range(i) if values[j] - value <= CLOSE * values[j]]
        z = _twisted(diagonal, upper, value)
        if near:    # one value's factorisation can't tell its neighbours' directions apart
            z = np.random.default_rng(i).standard_normal(len(matrix))
            solve = np.linalg.inv(square - value * (1 + 8 * EPS * (i + 1)) * np.eye(len(matrix)))
            for _ in range(4):
                z = solve @ (z / np.linalg.norm(z))
                for _ in range(2):
                    z -= vectors[:, near] @ (vectors[:, near].T @ z)
        vectors[:, i] = z / np.linalg.norm(z)
    return values, right @ vectors

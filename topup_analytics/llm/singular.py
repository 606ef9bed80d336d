"""Singular values and right singular vectors through a bidiagonal matrix and its qd arrays."""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(np.float64).eps


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection sends ``x`` to a multiple of the first axis; zero if ``x`` is there already."""
    v = x.copy()
    if not v[1:].any():
        return np.zeros_like(v)
    v /= np.abs(v).max()
    v[0] += np.copysign(np.linalg.norm(v), v[0])
    return v / np.linalg.norm(v)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor of a square matrix, by Householder reflections from both sides."""
    work, size = matrix.astype(np.float64), len(matrix)
    right = np.eye(size)
    for k in range(size):
        v = _reflector(work[k:, k])
        work[k:, k:] -= 2 * np.outer(v, v @ work[k:, k:])
        if k + 1 < size:
            v = _reflector(work[k, k + 1 :])
            work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One differential qd transform with a shift, and a lower bound of the smallest value left."""
    new_q, new_e, inverse, d = [], [], 0.0, q[0] - shift
    for after, link in zip(q[1:], e):
        inverse += 1 / d if d > 0 else np.inf
        new_q.append(d + link)
        ratio = after / new_q[-1]
        new_e.append(link * ratio)
        d = d * ratio - shift
    inverse += 1 / d if d > 0 else np.inf
    return [*new_q, max(d, 0.0)], new_e, 1 / inverse


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first, by the dqds iteration.

    The diagonals of the transforms without a shift tell the sum of all inverse
    values. Its inverse never exceeds the smallest value, so shifting by it keeps
    every quantity positive and the small values as accurate as the large ones.
    """
    found: list[float] = []
    todo = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while todo:
        q, e, moved = todo.pop()
        cut = next((i for i in reversed(range(len(e))) if e[i] <= _EPS / 8 * (moved + min(q[i], q[i + 1]))), None)
        if len(q) == 1:
            found.append(q[0] + moved)
        elif cut is not None:
            todo += [(q[: cut + 1], e[:cut], moved), (q[cut + 1 :], e[cut + 1 :], moved)]
        else:
            q, e, least = _qd_step(q, e, 0.0)
            shift = least * (1 - 64 * _EPS)
            if shift > _EPS * moved and min(q) > 0 and min(e) > 0:
                q, e, _ = _qd_step(q, e, shift)
                moved += shift
            todo.append((q, e, moved))
    return np.sort(found)[::-1]


def _twisted_vectors(diagonal: np.ndarray, off: np.ndarray, value: float):
    """Solutions for an eigenvalue of a symmetric tridiagonal matrix, the surest first.

    The matrix less the value is factored from the top and from the bottom. Where
    both meet in the smallest pivot, the vector follows without a system to solve.
    """
    size, tiny = len(diagonal), np.finfo(np.float64).tiny ** 0.5
    down, up = diagonal - value, diagonal - value
    for i in range(1, size):
        down[i - 1] = down[i - 1] or tiny
        down[i] -= off[i - 1] ** 2 / down[i - 1]
        j = size - 1 - i
        up[j + 1] = up[j + 1] or tiny
        up[j] -= off[j] ** 2 / up[j + 1]
    twist = down + up - (diagonal - value)
    for k in np.argsort(np.abs(twist), kind="stable"):
        z = np.zeros(size)
        z[k] = 1.0
        for i in range(k, 0, -1):
            z[i - 1] = -off[i - 1] / down[i - 1] * z[i]
        for i in range(k, size - 1):
            z[i + 1] = -off[i] / up[i + 1] * z[i]
        yield z / np.linalg.norm(z)


def right_singular_pairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of a square matrix, and its ``count`` first right singular vectors as rows.

    Equal values have no vectors of their own: any orthogonal ones of their space are given.
    """
    a, b, right = bidiagonalise(matrix)
    values = squared_singular_values(a, b)
    diagonal, off = a**2, a[:-1] * b
    diagonal[1:] += b**2
    scale = max(np.abs(diagonal).max(initial=0), np.abs(off).max(initial=0)) or 1.0
    found = np.zeros((0, len(a)))
    for value in values[:count]:
        best = None
        for z in _twisted_vectors(diagonal / scale, off / scale, value / scale):
            for _ in range(2):
                z = z - (found @ z) @ found
            if best is None or np.linalg.norm(z) > np.linalg.norm(best):
                best = z
            if np.linalg.norm(best) > 0.3:
                break
        found = np.vstack([found, best / np.linalg.norm(best)])
    return values, found @ right.T

"""The leading eigenvalues of a symmetric matrix by slicing its spectrum.

The pivots of the LDL^T decomposition of ``V - s I`` have as many positive signs
as V has eigenvalues above s. Counting them at several shifts closes in on each
eigenvalue until it is the only one near; Rayleigh quotient iteration then
converges cubically, and a last count on both sides certifies its number.
V is first brought to tridiagonal form, which keeps the counts and makes one cost
as little as reading the diagonal.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
SHIFTS = 32  # tried at once


def tridiagonal(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of ``v``, by Householder reflections."""
    v = v.copy()
    for k in range(len(v) - 2):
        x = v[k + 1:, k].copy()
        size = -np.copysign(np.linalg.norm(x), x[0])
        x[0] -= size
        norm = np.linalg.norm(x)
        if norm == 0:
            continue
        x /= norm
        rest = v[k + 1:, k + 1:]
        p = rest @ x
        w = p - (x @ p) * x
        rest -= 2 * (np.outer(x, w) + np.outer(w, x))
        v[k + 1, k] = size
    return np.diag(v).copy(), np.diag(v, -1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive pivots of the shifted matrix."""
    least = EPS**2 * max(1e-280, np.abs(off).max(initial=0), np.abs(diagonal).max())
    pivot = diagonal[0] - shifts
    count = (pivot > 0).astype(int)
    for a, b in zip(diagonal[1:], off, strict=True):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = a - shifts - b * b / pivot
        count += pivot > 0
    return count


def _isolate(diagonal: np.ndarray, off: np.ndarray, number: int, scale: float) -> tuple[float, float]:
    """An interval with the ``number``-th largest eigenvalue, and no other one within its width on either side unless they tie."""
    low, high = -scale * (1 + 1e-9), scale * (1 + 1e-9)
    while (width := high - low) > 8 * EPS * scale:
        if width < 1e-3 * scale:
            above = count_above(diagonal, off, np.array([low - width, high + width]))
            if above[0] == number and above[1] == number - 1:
                break
        shifts = np.linspace(low, high, SHIFTS + 2)
        reached = np.flatnonzero(count_above(diagonal, off, shifts[1:-1]) >= number)
        at = reached[-1] + 1 if len(reached) else 0
        low, high = shifts[at], shifts[at + 1]
    return low, high


def leading_eigenpairs(v: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``number`` largest eigenvalues, falling, and their unit eigenvectors as columns, the largest entry positive.

    Eigenvalues that tie get orthogonal vectors of their common space. Raises
    ``ArithmeticError`` if the counts don't confirm an eigenvalue's number.
    """
    number = min(number, len(v))
    values, vectors = np.zeros(number), np.zeros((len(v), number))
    diagonal, off = tridiagonal(v)
    scale = np.abs(v).sum(axis=1).max(initial=0)
    if scale == 0:
        return values, np.eye(len(v), number)
    random = np.random.default_rng(0)
    for k in range(number):
        low, high = _isolate(diagonal, off, k + 1, scale)
        found = vectors[:, :k]
        x, shift, best = random.standard_normal(len(v)), (low + high) / 2, (np.inf, 0.0, None)
        for _ in range(40):
            x -= found @ (found.T @ x)
            try:
                x = np.linalg.solve(v - shift * np.eye(len(v)), x)
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                x = np.linalg.solve(v - (shift + 4 * EPS * scale) * np.eye(len(v)), x)
            x /= np.linalg.norm(x)
            for _ in range(2):
                x -= found @ (found.T @ x)
                x /= np.linalg.norm(x)
            quotient = x @ v @ x
            error = np.linalg.norm(v @ x - quotient * x)
            if error < best[0] / 2:
                best = (error, quotient, x.copy())
            elif best[0] < 1e-10 * scale:
                break
            shift = quotient if low <= quotient <= high else (low + high) / 2
        _, values[k], x = best
        margin = 64 * len(v) * EPS * scale
        below, above = count_above(diagonal, off, values[k] + np.array([-margin, margin]))
        if not above <= k < below:
            raise ArithmeticError(f"eigenvalue {k + 1} could not be confirmed")
        vectors[:, k] = x * np.sign(x[np.abs(x).argmax()])
    return values, vectors

"""Leading eigenvectors of a symmetric matrix by contour integration (the FEAST method).

A circle in the complex plane picks out the eigenvalues inside it: the resolvent
(z - A)^-1, integrated along the circle by quadrature, projects any vectors onto
their eigenspace.  Each interval of eigenvalues is solved on its own, and how many
it must give is known beforehand from the signs of a shifted factorisation
(Sylvester's law of inertia), so none can be missed.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues solved for at a time, quadrature points on the upper half of a circle, and passes at most.
BLOCK, POINTS, PASSES = 8, 8, 30
#: Eigenvalues below this share of the greatest one can't be told from zero.
RANK = 1e-11


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The diagonal and the squares beside it of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if (length := np.linalg.norm(v)) > 0:
            v /= length
            a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1) ** 2


def count_above(diagonal: np.ndarray, beside: np.ndarray, value: float) -> int:
    """How many eigenvalues exceed ``value``: the positive pivots of the shifted matrix."""
    count, pivot = 0, 1.0
    for d, b in zip(diagonal.tolist(), [0.0, *beside.tolist()]):
        pivot = d - value - b / pivot
        pivot = pivot if abs(pivot) > 1e-300 else -1e-300
        count += pivot > 0
    return count


def inside(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """An orthonormal basis of the ``count`` eigenvectors with eigenvalues between ``low`` and ``high``."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (1 - nodes))
    width = min(size, count + max(4, count // 2))
    while True:
        basis = np.random.default_rng(0).standard_normal((size, width))
        for _ in range(PASSES):
            if width < size:
                projected = sum(
                    w / 2 * (radius * turn * np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis)).real
                    for turn, w in zip(turns, weights)
                )
                basis = projected / np.maximum(np.linalg.norm(projected, axis=0), 1e-300)
            basis = np.linalg.qr(basis)[0]
            values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
            basis = basis @ rotation
            held = (values > low) & (values <= high)
            rest = np.linalg.norm(matrix @ basis[:, held] - basis[:, held] * values[held], axis=0)
            if held.sum() == count and rest.max(initial=0) < 1e-14 * size or width == size:
                return basis[:, held]
        width = min(size, 2 * width)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` greatest eigenvalues, falling, and their unit eigenvectors as columns.

    The matrix must have no negative eigenvalue.  Those that can't be told from
    zero are left out, so a matrix of zeros has none.
    """
    scale = float(np.trace(matrix))
    if not scale > 0:
        return np.empty(0), np.empty((len(matrix), 0))
    matrix = matrix / scale
    shape = tridiagonal(matrix)
    floor = RANK * float(np.abs(matrix).sum(axis=0).max())

    def between(low: float, high: float) -> float:
        """A value near the middle that no eigenvalue is close to."""
        for part in (0.5, 0.45, 0.55, 0.4, 0.6, 0.3, 0.7):
            middle = low + part * (high - low)
            if count_above(*shape, middle * (1 - 1e-9)) == count_above(*shape, middle * (1 + 1e-9)):
                break
        return middle

    found, high, above = [], 1.0 + 1e-6, 0
    while above < min(count, count_above(*shape, floor)):
        # Lower the interval's foot until it holds some eigenvalues, but not many.
        low, empty, full = floor, high, count_above(*shape, floor) - above
        while full > BLOCK and empty - low > 1e-12 * empty:
            middle = between(low, empty)
            held = count_above(*shape, middle) - above
            if held:
                low, full = middle, held
            else:
                empty = middle
        found.append(inside(matrix, low, high, full))
        high, above = low, above + full
    if not found:
        return np.empty(0), np.empty((len(matrix), 0))
    # One last step over all intervals makes vectors of close eigenvalues orthogonal too.
    basis = np.linalg.qr(np.hstack(found))[0]
    values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:count]
    return values[order] * scale, basis @ rotation[:, order]

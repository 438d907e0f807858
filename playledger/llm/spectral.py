"""Eigenvectors of a symmetric matrix by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor of the shifted matrix is +1 on the eigenvectors above the shift and -1 on those
below. This yields a projector whose range and null space define two smaller subproblems.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(float).eps
_POLAR_STEPS = 12
# Below this weight, an iteration is stable without a QR decomposition.
_WELL_CONDITIONED_LIMIT = 100
_MAX_SHIFTS = 40


def _halley_weights(sigma_min: float) -> tuple[float, float, float]:
    """Return the weights that map singular values in [sigma_min, 1] closest to 1 in one step."""
    gamma = np.cbrt(4 * (1 - sigma_min**2) / sigma_min**4)
    root = np.sqrt(1 + gamma)
    a = root + np.sqrt(2 - gamma + 2 * (2 - sigma_min**2) / (sigma_min**2 * root))
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal matrix nearest to a square matrix.

    Uses the QR-based dynamically weighted Halley (QDWH) iteration. The matrix must be nonzero.
    If it is singular, the singular values of its null directions stay below 1.
    """
    size, identity = len(matrix), np.eye(len(matrix))
    factor = matrix / np.linalg.norm(matrix)
    sigma_min = _EPSILON
    for _ in range(_POLAR_STEPS):
        a, b, c = _halley_weights(sigma_min)
        if c > _WELL_CONDITIONED_LIMIT:
            q = np.linalg.qr(np.vstack([np.sqrt(c) * factor, identity])).Q
            update = q[:size] @ q[size:].T / np.sqrt(c)
        else:
            update = np.linalg.solve(identity + c * factor.T @ factor, factor.T).T
        previous = factor
        factor = b / c * factor + (a - b / c) * update
        sigma_min = min(
            sigma_min * (a + b * sigma_min**2) / (1 + c * sigma_min**2), 1.0
        )
        if sigma_min > 1 - 10 * _EPSILON and np.linalg.norm(
            factor - previous
        ) < np.cbrt(_EPSILON):
            break
    return factor


def _shifts(
    matrix: np.ndarray, spread: float, rng: np.random.Generator
) -> Iterator[float]:
    """Yield an estimate of the median eigenvalue, then random shifts near the mean eigenvalue.

    The random shifts are fallbacks in case the estimate is itself an eigenvalue.
    """
    yield np.median(matrix.diagonal())
    yield from matrix.diagonal().mean() + spread / len(matrix) * rng.uniform(
        -1, 1, _MAX_SHIFTS
    )


def _split_spectrum(
    matrix: np.ndarray, spread: float, tolerance: float, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return orthonormal bases of two invariant subspaces, larger eigenvalues first."""
    size, identity = len(matrix), np.eye(len(matrix))
    for shift in _shifts(matrix, spread, rng):
        sign = polar_factor(matrix - shift * identity)
        projector = (sign + sign.T + 2 * identity) / 4
        rank = round(projector.trace())
        if not 0 < rank < size:
            continue
        basis = rng.standard_normal((size, rank))
        for _ in range(2):
            basis = np.linalg.qr(projector @ basis[:, :rank], mode="complete").Q
        upper, lower = np.hsplit(basis, [rank])
        if np.linalg.norm(lower.T @ matrix @ upper) <= tolerance:
            return [upper, lower]
    raise np.linalg.LinAlgError("no shift divides the spectrum")


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues, descending, and their unit eigenvectors as columns.

    Subspaces that contain none of them are not split further. Each eigenvector's largest-magnitude
    entry is positive. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    scaled = matrix / (np.abs(matrix).max(initial=0) or 1)
    tolerance = 10 * np.sqrt(len(matrix)) * _EPSILON * np.linalg.norm(scaled)
    rng = np.random.default_rng(0)
    stack = [(scaled, np.eye(len(matrix)))] if len(matrix) else []
    converged = []
    while stack and len(converged) < count:
        block, basis = stack.pop()
        block = (block + block.T) / 2
        spread = np.linalg.norm(block - block.diagonal().mean() * np.eye(len(block)))
        if spread <= tolerance:
            converged.extend(basis.T)
        else:
            subspaces = _split_spectrum(block, spread, tolerance, rng)
            stack.extend((q.T @ block @ q, basis @ q) for q in reversed(subspaces))

    vectors = np.array([v * np.sign(v[np.abs(v).argmax()]) for v in converged[:count]])
    vectors = vectors.reshape(len(vectors), len(matrix)).T
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    descending_order = np.argsort(-values, kind="stable")
    return values[descending_order], vectors[:, descending_order]

"""Iterative proportional fitting (IPF): scale a small summary table to match marginal totals.

Spark aggregates the fact table into this summary; IPF is the final numeric step of three models.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_TOLERANCE = 1e-12
_MAX_STEPS = 500


def fit_margins(
    seed: np.ndarray, levels: Sequence[np.ndarray], targets: Sequence[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Fit one factor per level of each axis so that the scaled cells sum to ``targets``.

    ``levels[axis][cell]`` indexes ``targets[axis]``. Seeds and targets must be positive. Returns
    the scaled cells and each axis's factors. IPF alone converges slowly when axes are correlated,
    such as age and release month, so every sweep is followed by a Newton step.
    """
    offsets = np.cumsum([0, *map(len, targets)])
    factor_indices = np.stack([start + level for start, level in zip(offsets, levels)])
    flat_targets = np.concatenate(targets).astype(float)
    log_factors = np.zeros(len(flat_targets))

    def scale_cells(log_scales: np.ndarray) -> np.ndarray:
        return seed * np.exp(log_scales[factor_indices].sum(axis=0))

    for _ in range(_MAX_STEPS):
        for start, level, target in zip(offsets, levels, targets):
            log_factors[start : start + len(target)] += np.log(
                target / np.bincount(level, scale_cells(log_factors))
            )
        cells = scale_cells(log_factors)
        hessian = np.zeros((len(flat_targets), len(flat_targets)))
        np.add.at(hessian, (factor_indices[:, None], factor_indices[None, :]), cells)
        residual = flat_targets - hessian.diagonal()
        if np.abs(residual / flat_targets).max() < _TOLERANCE:
            return cells, np.split(np.exp(log_factors), offsets[1:-1])
        norm = np.sqrt(flat_targets)
        step = (
            np.linalg.lstsq(
                hessian / np.outer(norm, norm), residual / norm, rcond=1e-13
            )[0]
            / norm
        )
        # Damp the step so no cell changes by more than a factor of e, which guarantees improvement.
        log_factors += step / max(1.0, np.abs(step[factor_indices].sum(axis=0)).max())
    raise ArithmeticError("the margins cannot be matched")


def fit_multiplicative(
    exposure: Sequence[float], observed: Sequence[float], *axes: Sequence
) -> list[dict]:
    """Fit a factor per axis value so exposure times factors matches the margins of ``observed``.

    This is the Poisson maximum-likelihood fit. All axes but the first have a geometric mean of one.
    """
    if not len(observed):
        return [{} for _ in axes]
    values, levels = zip(*(np.unique(axis, return_inverse=True) for axis in axes))
    targets = [np.bincount(level, np.asarray(observed, float)) for level in levels]
    _, factors = fit_margins(np.asarray(exposure, float), levels, targets)
    for factor in factors[1:]:
        geometric_mean = np.exp(np.log(factor).mean())
        factor /= geometric_mean
        factors[0] *= geometric_mean
    return [
        dict(zip(value.tolist(), factor.tolist()))
        for value, factor in zip(values, factors)
    ]

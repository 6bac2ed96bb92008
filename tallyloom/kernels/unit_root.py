"""Augmented Dickey-Fuller regression using QR factors that can be merged block by block.

The columns are the intercept, the time trend, the lagged differences, the lagged level and,
finally, the response (the first difference). Because the lagged level is the last regressor, its
t-statistic can be read directly from the triangular R factor.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A column is linearly dependent on earlier ones if its relative residual norm is at most this.
DEPENDENCE_TOLERANCE = 1e-12


def block_factor(values: np.ndarray, first_position: int, lag_order: int) -> np.ndarray:
    """Return a block's flattened R factor. The first ``lag_order + 1`` values only supply lags."""
    if len(values) < lag_order + 2:
        return np.zeros(0)
    diffs = sliding_window_view(np.diff(values), lag_order + 1)
    positions = first_position + lag_order + 1 + np.arange(len(diffs))
    # Large levels with small differences lose precision, so subtract a base and restore it later.
    base = values[lag_order]
    levels = values[lag_order:-1] - base
    columns = [np.ones(len(diffs)), positions, diffs[:, :-1], levels, diffs[:, -1]]
    factor = np.linalg.qr(np.column_stack(columns), mode="r")
    factor[0, -2] += base * factor[0, 0]
    return factor.ravel()


def merged_factor(stacked: np.ndarray, lag_order: int) -> np.ndarray:
    """Merge concatenated R factors into a single flattened R factor."""
    if not len(stacked):
        return stacked
    return np.linalg.qr(stacked.reshape(-1, lag_order + 4), mode="r").ravel()


def level_statistic(
    flat_factor: np.ndarray, point_count: int, lag_order: int
) -> float | None:
    """Return the lagged level's t-statistic, or None for collinear regressors or a perfect fit."""
    factor = flat_factor.reshape(-1, lag_order + 4)
    dof = point_count - 2 * lag_order - 4
    if dof < 1:
        return None
    residual_norms = np.abs(np.diag(factor))
    if (residual_norms <= DEPENDENCE_TOLERANCE * np.linalg.norm(factor, axis=0)).any():
        return None
    return float(
        np.sign(factor[-2, -2]) * factor[-2, -1] / residual_norms[-1] * math.sqrt(dof)
    )

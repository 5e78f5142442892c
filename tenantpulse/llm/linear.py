"""Small linear models on hashed features, trained with numpy."""

from __future__ import annotations

import numpy as np


def train_svm(rows: np.ndarray, positive: np.ndarray, penalty: float = 1e-4,
              steps: int = 300) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; the
    last weight is the bias. Rows have length 1, both classes weigh the same.
    Accelerated gradient descent, whose step follows from the rows' length."""
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    sign = np.where(positive, 1.0, -1.0).astype(rows.dtype)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    weights = np.zeros(rows.shape[1], rows.dtype)
    ahead, momentum = weights, 1.0
    for _ in range(steps):
        slack = np.maximum(0, 1 - sign * (rows @ ahead))
        slope = penalty * ahead - 2 * (rows.T @ (share * sign * slack).astype(rows.dtype))
        moved = ahead - slope / (4 + penalty)
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / after * (moved - weights)
        weights, momentum = moved, after
    return weights


def probability(margin: np.ndarray, slope: float = 4.0) -> np.ndarray:
    """A margin as a number from 0 to 1, where 0 becomes one half."""
    return 1 / (1 + np.exp(-np.clip(slope * margin, -50, 50)))

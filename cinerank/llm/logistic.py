"""Small dense models fitted on the driver from bounded samples."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights and, last, the intercept of a ridge-penalised logistic regression, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_squared_hinge(x: np.ndarray, sign: np.ndarray, weight: np.ndarray, ridge: float = 1.0,
                      steps: int = 50) -> np.ndarray:
    """Weights and, last, the intercept of a linear support vector machine with squared hinge loss."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w, active = np.zeros(x.shape[1]), None
    for _ in range(steps):
        inside = sign * (x @ w) < 1  # only these rows support the margin
        if active is not None and (inside == active).all():
            break
        active = inside
        a, c = x[active], weight[active]
        w = np.linalg.solve((a * c[:, None]).T @ a + np.diag(penalty), a.T @ (c * sign[active]))
    return w

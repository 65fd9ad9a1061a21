"""Small logistic regression on the driver over bounded feature tables."""

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None,
                 l2: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Coefficients (bias last) by Newton's method with a ridge penalty.

    With no rows the result is all zero; with one class only, the penalty keeps it finite.
    """
    if len(y) == 0:
        return np.zeros(x.shape[1] + 1)
    a = np.hstack([x, np.ones((len(x), 1))])
    w = np.ones(len(y)) if weight is None else weight
    beta = np.zeros(a.shape[1])
    ridge = np.eye(a.shape[1]) * l2 * max(1.0, w.sum() / 100)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ beta, -30, 30)))
        grad = a.T @ (w * (y - p)) - ridge @ beta
        step = np.linalg.solve((a * (w * p * (1 - p))[:, None]).T @ a + ridge, grad)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta


def predict_logistic(beta: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ beta[:-1] + beta[-1], -30, 30)))

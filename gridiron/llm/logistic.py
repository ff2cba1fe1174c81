"""Multinomial logistic regression for bounded training sets."""

from __future__ import annotations

import numpy as np


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(rows: np.ndarray, targets: np.ndarray, penalty: float = 1e-4, steps: int = 200, rate: float = 1.0) -> np.ndarray:
    """Weights (features + 1 for the bias, classes) from rows and target probabilities, by Adam on all rows."""
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    rows, targets = rows.astype(np.float32), targets.astype(np.float32)
    weights = np.zeros((rows.shape[1], targets.shape[1]), np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        gradient = rows.T @ (softmax(rows @ weights) - targets) / len(rows) + penalty * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= rate * 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def predict(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Class probabilities."""
    return softmax(rows @ weights[:-1] + weights[-1]).astype(float)

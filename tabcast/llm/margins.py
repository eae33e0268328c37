"""Linear classifiers for a bounded training sample, fitted by Newton's method."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
"""A function mapping signed margins to losses and their first and second derivatives."""

_MAX_ITERATIONS = 50
_TOLERANCE = 1e-6
_ROWS_PER_BATCH = 2048


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (L2-SVM) loss and its first and second derivatives."""
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first and second derivatives."""
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * sigmoid(margins)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_linear(
    features: np.ndarray, is_positive: np.ndarray, loss_fn: Loss, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimize total loss plus ``l2_penalty / 2`` times their squared norm."""
    signs = np.where(is_positive, 1.0, -1.0)

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        margins = signs * (features @ weights[:-1].astype(features.dtype) + weights[-1])
        losses, slopes, curvatures = loss_fn(margins)
        return (
            losses.sum() + l2_penalty / 2 * weights @ weights,
            signs * slopes,
            curvatures,
        )

    weights = np.zeros(features.shape[1] + 1)
    for _ in range(_MAX_ITERATIONS):
        objective, slopes, curvatures = evaluate(weights)
        gradient = l2_penalty * weights
        hessian = l2_penalty * np.eye(len(weights))
        support = np.flatnonzero(curvatures)
        for rows in np.array_split(support, len(support) // _ROWS_PER_BATCH + 1):
            batch = np.column_stack([features[rows], np.ones(len(rows))])
            gradient += slopes[rows] @ batch
            batch *= np.sqrt(curvatures[rows, None])
            hessian += batch.T @ batch
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step <= _TOLERANCE * objective:
            break
        while evaluate(weights - step)[0] > objective:
            step /= 2
        weights = weights - step
    return weights[:-1], float(weights[-1])

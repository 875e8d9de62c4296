"""Logistic regression on a bounded sample of sparse rows.

The sample fits on one machine, where training is faster than running a Spark job per iteration.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np

_NEWTON_STEPS = 20
_SOLVER_STEPS = 40
_TOLERANCE = 1e-3


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Convert logits, including infinite values, to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    l2_penalty: float,
) -> np.ndarray:
    """Fit an L2-regularized model with Newton's method. Return ``n_features`` weights followed by the intercept."""

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[columns], len(labels)) + weights[-1]

    def multiply_transpose(vector: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(columns, values * vector[rows], n_features), vector.sum()
        )

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, compute_logits(weights) * (1 - 2 * labels)).sum()
            + l2_penalty * weights @ weights / 2
        )

    def multiply_hessian(variances: np.ndarray, direction: np.ndarray) -> np.ndarray:
        return (
            multiply_transpose(variances * compute_logits(direction))
            + l2_penalty * direction
        )

    weights = np.zeros(n_features + 1)
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(compute_logits(weights))
        current_loss = compute_loss(weights)
        gradient = multiply_transpose(probabilities - labels) + l2_penalty * weights
        step = _solve_conjugate_gradient(
            partial(multiply_hessian, probabilities * (1 - probabilities)), gradient
        )
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` with the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_SOLVER_STEPS):
        squared_error = residual @ residual
        if squared_error <= _TOLERANCE * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = squared_error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / squared_error * direction
    return solution

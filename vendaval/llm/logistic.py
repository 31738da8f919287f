"""Sparse logistic regression on soft labels, for a sample that fits in a single process."""

from __future__ import annotations

import logging
from collections.abc import Callable

import numpy as np

log = logging.getLogger(__name__)

_MAX_STEPS = 200
_TOLERANCE = 1e-3


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_logistic(
    row: np.ndarray,
    column: np.ndarray,
    value: np.ndarray,
    targets: np.ndarray,
    ridge: np.ndarray,
) -> np.ndarray:
    """Fit weights for a sparse matrix in COO format, with a per-column `ridge` penalty.

    Uses Newton's method with preconditioned conjugate gradients and a backtracking line search.
    """

    def matvec(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row, value * weights[column], len(targets))

    def rmatvec(row_values: np.ndarray, entries: np.ndarray = value) -> np.ndarray:
        return np.bincount(column, entries * row_values[row], len(ridge))

    def loss(weights: np.ndarray) -> float:
        margins = matvec(weights)
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + ridge @ weights**2 / 2

    weights = np.zeros(len(ridge))
    for _ in range(_MAX_STEPS):
        probs = sigmoid(matvec(weights))
        curvature = probs * (1 - probs)
        neg_gradient = rmatvec(targets - probs) - ridge * weights
        step = _solve_conjugate_gradient(
            lambda vector: rmatvec(curvature * matvec(vector)) + ridge * vector,
            rmatvec(curvature, value**2) + ridge,
            neg_gradient,
        )
        if neg_gradient @ step < _TOLERANCE:
            return weights
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    log.warning("The classifier had not converged after %d steps", _MAX_STEPS)
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve `matvec(x) = rhs` for a positive definite matrix with this `diagonal`."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(len(rhs)):
        if error <= initial_error / 100:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        error, prev_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    return solution

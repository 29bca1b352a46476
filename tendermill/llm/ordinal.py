"""Cumulative-link ordinal regression (McCullagh, 1980) with sparse, non-negative weights.

All grades share one score ``w . x``: the probability that a grade exceeds k is ``sigmoid(score - threshold[k])``.
"""

from typing import NamedTuple

import numpy as np

_MAX_STEPS = 2000
_TOLERANCE = 1e-7
_INITIAL_FEATURE_COUNT = 64


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, row_count: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], row_count)

    def transposed_times(self, vector: np.ndarray, column_count: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], column_count)

    def renumbered(self, column_map: np.ndarray) -> "SparseRows":
        """Return the matrix with its columns reindexed, dropping those mapped to a negative index."""
        columns = column_map[self.columns]
        mask = columns >= 0
        return SparseRows(
            self.rows[mask].astype(np.intp), columns[mask], self.values[mask]
        )


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability that a grade lies above each threshold."""
    return np.exp(-np.logaddexp(0, thresholds - scores))


def _loss_and_gradients(
    scores: np.ndarray,
    thresholds: np.ndarray,
    grades: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple:
    """Return the weighted negative log-likelihood and its gradients with respect to the scores and thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = edges[grades], edges[grades + 1]
    width_term = -np.expm1(lower - upper)
    losses = (
        np.logaddexp(0, lower - scores)
        + np.logaddexp(0, scores - upper)
        - np.log(width_term)
    )
    lower_grad = sample_weights * (
        1 / width_term - exceedance_probabilities(scores, lower)
    )
    upper_grad = sample_weights * (
        1 - 1 / width_term - exceedance_probabilities(scores, upper)
    )
    edge_grad = np.bincount(grades, lower_grad, len(edges)) + np.bincount(
        grades + 1, upper_grad, len(edges)
    )
    return sample_weights @ losses, -(lower_grad + upper_grad), edge_grad[1:-1]


def _minimize(
    features: SparseRows,
    grades: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run accelerated projected gradient descent on the weights, the first threshold and the threshold increments."""
    n_features = len(weights)
    squares = np.bincount(
        features.columns, features.values**2 * sample_weights[features.rows], n_features
    )
    curvature = np.concatenate([squares, np.ones(len(thresholds))])
    lower_bounds = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(len(thresholds) - 1, 1e-3)]
    )

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        scores = features.times(point[:n_features], len(grades))
        loss, score_grad, threshold_grad = _loss_and_gradients(
            scores, np.cumsum(point[n_features:]), grades, sample_weights
        )
        gradients = [
            features.transposed_times(score_grad, n_features) + penalty,
            np.cumsum(threshold_grad[::-1])[::-1],
        ]
        return loss + penalty * point[:n_features].sum(), np.concatenate(gradients)

    current = lookahead = np.concatenate([weights, np.diff(thresholds, prepend=0)])
    step_size, momentum_steps = 1.0, 0
    for _ in range(_MAX_STEPS):
        value, gradient = objective(lookahead)
        while True:
            point = np.maximum(
                lookahead - step_size * gradient / curvature, lower_bounds
            )
            distance = curvature @ (point - lookahead) ** 2
            if (
                objective(point)[0]
                <= value
                + gradient @ (point - lookahead)
                + distance / (2 * step_size)
                + 1e-15
            ):
                break
            step_size /= 2
        momentum_steps = (
            0
            if (curvature * (lookahead - point)) @ (point - current) > 0
            else momentum_steps + 1
        )
        current, lookahead = point, np.maximum(
            point + momentum_steps / (momentum_steps + 3) * (point - current),
            lower_bounds,
        )
        if distance / step_size < _TOLERANCE * value:
            break
        step_size *= 1.2
    return current[:n_features], np.cumsum(current[n_features:])


def fit_ordinal(
    blocks: list[SparseRows],
    column_count: int,
    grades: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and ascending thresholds that minimize the loss plus ``penalty`` times the weights' L1 norm.

    ``blocks`` hold the entries of one feature matrix, ``grades`` must include every value from 0 to their maximum, and
    ``sample_weights`` must sum to 1. Most weights end up zero, so only an active set of columns is optimized. The set
    grows until no column outside it has a gradient that outweighs the penalty.
    """
    cumulative_probs = np.cumsum(np.bincount(grades, sample_weights))[:-1]
    weights = np.zeros(column_count)
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    active = np.zeros(0, np.intp)
    scores = np.zeros(len(grades))
    while len(thresholds):
        score_grad = _loss_and_gradients(scores, thresholds, grades, sample_weights)[1]
        gradient = penalty + sum(
            block.transposed_times(score_grad, column_count) for block in blocks
        )
        candidates = np.setdiff1d(np.flatnonzero(gradient < -0.01 * penalty), active)
        if not len(candidates):
            break
        active = np.concatenate(
            [
                active,
                candidates[
                    np.argsort(gradient[candidates])[
                        : max(_INITIAL_FEATURE_COUNT, len(active))
                    ]
                ],
            ]
        )
        column_map = np.full(column_count, -1)
        column_map[active] = np.arange(len(active))
        features = SparseRows(
            *map(
                np.concatenate, zip(*(block.renumbered(column_map) for block in blocks))
            )
        )
        weights[active], thresholds = _minimize(
            features, grades, sample_weights, penalty, weights[active], thresholds
        )
        scores = features.times(weights[active], len(grades))
    return weights, thresholds

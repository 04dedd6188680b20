"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features, fitted with L-BFGS."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from haulhouse.llm.ragged import Ragged

_MIN_Z_SCORE = 3
_WEIGHT_PRUNING_THRESHOLD = 0.02
_NUM_REFITS = 5

_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 300


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix: ``columns`` holds each row's feature indices and ``values`` the matching entries."""

    columns: Ragged
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        non_empty = self.columns.lengths > 0
        sums = np.zeros(len(non_empty))
        sums[non_empty] = np.add.reduceat(
            weights[self.columns.values] * self.values,
            self.columns.offsets[:-1][non_empty],
        )
        return sums

    def transposed_times(self, factors: np.ndarray, num_features: int) -> np.ndarray:
        """Return the transposed matrix-vector product ``X.T @ factors``."""
        return np.bincount(
            self.columns.values,
            np.repeat(factors, self.columns.lengths) * self.values,
            num_features,
        )

    def scaled(self, factors: np.ndarray) -> "SparseRows":
        """Scale each feature by its factor, dropping features whose factor is 0 and reindexing the rest."""
        is_active = factors != 0
        active_entries = np.flatnonzero(is_active[self.columns.values])
        columns = self.columns.values[active_entries]
        reindexed = self.columns.regroup(
            np.cumsum(is_active)[columns] - 1, active_entries
        )
        return SparseRows(reindexed, self.values[active_entries] * factors[columns])


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability that each row's grade exceeds each threshold: ``sigmoid(score - threshold)``."""
    return _sigmoid(scores[:, None] - thresholds)


def fit(
    rows: SparseRows,
    num_features: int,
    ranks: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple:
    """Fit shared weights and ascending thresholds by penalized maximum likelihood. ``ranks`` are zero-based.

    Only significant features get a weight, and each is normalized by its RMS over the rows where it occurs.
    Each refit relaxes the L2 penalty on features with large weights and prunes those with near-zero weights.
    This approximates the lasso, so a few rare words can contribute while the rest cannot overfit.
    """
    counts = np.bincount(rows.columns.values, minlength=num_features)
    inverse_rms = np.sqrt(
        counts
        / np.maximum(
            np.bincount(rows.columns.values, rows.values**2, num_features), _TOLERANCE
        )
    )
    adaptive_scales = _select_significant_features(rows, num_features, ranks).astype(
        float
    )
    for _ in range(_NUM_REFITS):
        active_features = np.flatnonzero(adaptive_scales)
        scaled_rows = rows.scaled(inverse_rms * adaptive_scales)
        initial_point = np.zeros(len(active_features) + ranks.max(initial=0))
        solution = _minimize_lbfgs(
            partial(
                objective,
                scaled_rows,
                len(active_features),
                ranks,
                sample_weights,
                penalty,
            ),
            initial_point,
        )
        weights = np.zeros(num_features)
        weights[active_features] = (
            solution[: len(active_features)] * adaptive_scales[active_features]
        )
        adaptive_scales = np.sqrt(np.abs(weights)) * (
            np.abs(weights) > _WEIGHT_PRUNING_THRESHOLD
        )
    return weights * inverse_rms, _gaps_to_thresholds(solution[len(active_features) :])


def _select_significant_features(
    rows: SparseRows, num_features: int, ranks: np.ndarray
) -> np.ndarray:
    """Flag features whose mean in some grade differs from the higher grades' by over ``_MIN_Z_SCORE`` standard errors."""
    squared_rows = SparseRows(rows.columns, rows.values**2)

    def estimate_mean_and_variance(
        row_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        mean, mean_square = (
            matrix.transposed_times(row_mask / row_mask.sum(), num_features)
            for matrix in (rows, squared_rows)
        )
        return mean, np.maximum(mean_square - mean**2, 0) / row_mask.sum()

    is_significant = np.zeros(num_features, bool)
    for rank in range(ranks.max(initial=0)):
        (rank_mean, rank_variance), (higher_mean, higher_variance) = map(
            estimate_mean_and_variance, (ranks == rank, ranks > rank)
        )
        is_significant |= np.abs(rank_mean - higher_mean) > _MIN_Z_SCORE * np.sqrt(
            rank_variance + higher_variance
        )
    return is_significant


def objective(
    rows: SparseRows,
    num_features: int,
    ranks: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
    point: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the penalized negative log-likelihood and its gradient.

    ``point`` holds the weights, the first threshold and the log gaps between consecutive thresholds.
    This parameterization keeps the thresholds ordered throughout the optimization.
    """
    weights = point[:num_features]
    gaps = point[num_features:]
    bounds = np.concatenate([[-np.inf], _gaps_to_thresholds(gaps), [np.inf]])
    scores = rows.times(weights)
    lower = bounds[ranks] - scores
    upper = bounds[ranks + 1] - scores
    # Factor sigmoid(upper) - sigmoid(lower) into a product for numerical stability far from the thresholds.
    losses = (
        np.logaddexp(0, -upper)
        + np.logaddexp(0, lower)
        - np.log(-np.expm1(lower - upper))
    )
    interval_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    grad_lower = sample_weights * (_sigmoid(lower) + interval_term)
    grad_upper = -sample_weights * (_sigmoid(-upper) + interval_term)

    grad_bounds = np.bincount(ranks, grad_lower, len(bounds)) + np.bincount(
        ranks + 1, grad_upper, len(bounds)
    )
    grad_gaps = np.cumsum(grad_bounds[-2:0:-1], dtype=float)[::-1]
    grad_gaps[1:] *= np.exp(gaps[1:])
    grad_weights = penalty * weights - rows.transposed_times(
        grad_lower + grad_upper, num_features
    )
    return sample_weights @ losses + penalty / 2 * weights @ weights, np.concatenate(
        [grad_weights, grad_gaps]
    )


def _gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _minimize_lbfgs(
    objective_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective_fn(point)
    for _ in range(_MAX_ITERATIONS):
        step = -_compute_lbfgs_step(gradient, history)
        with np.errstate(all="ignore"):
            while (
                not (trial := objective_fn(point + step))[0]
                <= loss + 1e-4 * gradient @ step
            ):
                step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        point, (loss, gradient) = point + step, trial
        if improvement <= _TOLERANCE * loss:
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    return point


def _compute_lbfgs_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion over ``history``."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction

"""Cumulative-link (proportional odds) regression on sparse features.

One weight vector gives each row a score, and P(grade > g) = sigmoid(score - thresholds[g]). Since
all grades share the weights and the thresholds are increasing, these probabilities never cross.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tenant_lake.llm.arrays import row_sums

LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-5


@dataclass(frozen=True)
class SparseRows:
    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = weights.astype(np.float32, copy=False)[self.columns] * self.values
        return row_sums(products, self.offsets).astype(np.float64)

    def column_sums(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        products = (
            np.repeat(row_weights.astype(np.float32), np.diff(self.offsets))
            * self.values
        )
        sums = np.zeros(n_features, np.float32)
        np.add.at(sums, self.columns, products)
        return sums


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal regression model. ``thresholds[g]`` separates ``grades[g]`` and ``grades[g + 1]``."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of each grade for each row."""
        tail_probs = _sigmoid(
            rows.times(self.weights)[:, None] - _pad_thresholds(self.thresholds)
        )
        return tail_probs[:, :-1] - tail_probs[:, 1:]


def fit_ordinal(
    rows: SparseRows,
    ratings: np.ndarray,
    n_features: int,
    penalty: float,
    max_iterations: int,
) -> OrdinalModel:
    """Maximise the likelihood of the ratings under a Gaussian prior on the weights.

    Features whose frequency differs more between grades get a wider prior (Wang and Manning,
    ACL 2012), so a few discriminative words can outweigh hundreds of uninformative ones. The
    thresholds stay ordered because they are parameterised as the first threshold and the log gaps.
    """
    grades, labels = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(n_features, np.float32), np.zeros(0))
    scales = _max_log_count_ratios(rows, labels, n_features)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        increments = np.append(params[n_features], np.exp(params[n_features + 1 :]))
        return params[:n_features] * scales, np.cumsum(increments)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scores = rows.times(weights)
        bounds = _pad_thresholds(thresholds)
        logit_above = scores - bounds[labels + 1]
        logit_below = bounds[labels] - scores
        gaps = np.diff(thresholds)
        inner_counts = np.bincount(labels)[1:-1]
        loss = (np.logaddexp(0, logit_above) + np.logaddexp(0, logit_below)).sum()
        loss -= inner_counts @ np.log(-np.expm1(-gaps))
        loss += penalty / 2 * params[:n_features] @ params[:n_features]
        prob_above = _sigmoid(logit_above)
        prob_below = _sigmoid(logit_below)
        weight_grad = (
            rows.column_sums(prob_above - prob_below, n_features) * scales
            + penalty * params[:n_features]
        )
        threshold_grad = (
            np.bincount(labels, prob_below)[1:] - np.bincount(labels, prob_above)[:-1]
        )
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1]
        increment_grad[1:] = (increment_grad[1:] - inner_counts / np.expm1(gaps)) * gaps
        return loss, np.append(weight_grad, increment_grad)

    best_params = _minimize_lbfgs(
        objective, np.zeros(n_features + len(grades) - 1), max_iterations
    )
    weights, thresholds = unpack_params(best_params)
    return OrdinalModel(grades, weights.astype(np.float32), thresholds)


def _max_log_count_ratios(
    rows: SparseRows, labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Return each feature's largest absolute one-vs-rest log-count ratio across grades."""
    entry_labels = np.repeat(labels.astype(np.int16), np.diff(rows.offsets))
    totals = np.bincount(rows.columns, minlength=n_features)
    max_log_ratios = np.zeros(n_features)
    for label, prior in enumerate(np.bincount(labels) / len(labels)):
        counts = np.bincount(rows.columns[entry_labels == label], minlength=n_features)
        smoothing = 1 / min(prior, 1 - prior)
        ratios = (counts / prior + smoothing) / (
            (totals - counts) / (1 - prior) + smoothing
        )
        max_log_ratios = np.maximum(max_log_ratios, np.abs(np.log(ratios)))
    return max_log_ratios


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_iterations):
        step = -_lbfgs_step(gradient, history)
        with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
            while (
                not (trial := objective(params + step))[0]
                <= loss + 1e-4 * gradient @ step
            ):
                step /= 2
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        params, improvement, (loss, gradient) = params + step, loss - trial[0], trial
        if improvement <= TOLERANCE * loss:
            break
    return params


def _lbfgs_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))

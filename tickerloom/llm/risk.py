"""Non-negative risk minimisation for positive-unlabelled (PU) learning with a linear model.

Let R+ and R- be the mean logistic losses for the positive and negative labels, and p the class
prior. The risk is p R+(positive) + max(0, R-(unlabelled) - p R-(positive)), the maximum of two
convex functions. Newton's method only needs a few sums over the rows to minimise it, so the data
can come from either an in-memory matrix or Spark.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Variance of the Gaussian prior on each weight except the last (the bias).
WEIGHT_VARIANCE = 1.0
# Stop when the predicted risk reduction of a step falls below this threshold.
TOLERANCE = 1e-6
MAX_EVALUATIONS, BISECTIONS = 100, 30
JITTER = 1e-9


class Loss(NamedTuple):
    """The value, gradient and Hessian of a loss function at a given weight vector."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def plus(self, other: "Loss", factor: float) -> "Loss":
        return Loss(*(left + factor * right for left, right in zip(self, other)))

    def after(self, step: np.ndarray) -> float:
        return self.value + step @ (self.gradient + self.hessian @ step / 2)


def compute_loss_sums(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a flat array of the row count and summed negative-label loss, gradient and Hessian."""
    logits = features @ weights
    probs = 0.5 + 0.5 * np.tanh(logits / 2)
    scaled = features * np.sqrt(probs * (1 - probs))[:, None]
    count_and_loss = [len(features), np.logaddexp(0, logits).sum()]
    return np.concatenate(
        [count_and_loss, probs @ features, (scaled.T @ scaled).ravel()]
    )


def mean_loss(sums: np.ndarray, n_weights: int) -> Loss:
    means = sums / max(sums[0], 1)
    return Loss(
        means[1],
        means[2 : 2 + n_weights],
        means[2 + n_weights :].reshape(n_weights, -1),
    )


def make_loss_fn(features: np.ndarray) -> Callable[[np.ndarray], Loss]:
    """Return a function that evaluates R- on the given feature matrix."""
    return lambda weights: mean_loss(compute_loss_sums(features, weights), len(weights))


def minimise_risk(
    positives: np.ndarray,
    unlabelled_loss_fn: Callable[[np.ndarray], Loss],
    prior: float | None,
    initial_weights: np.ndarray | None = None,
) -> tuple[np.ndarray, float]:
    """Return the best weights and their risk, including the L2 penalty.

    `unlabelled_loss_fn` evaluates R- on the unlabelled rows. If `prior` is None, this is standard
    logistic regression of positive against unlabelled rows.
    """
    n_weights = positives.shape[1]
    precision = np.append(np.ones(n_weights - 1), 0) / (
        WEIGHT_VARIANCE * max(len(positives), 1)
    )

    def compute_risk_terms(weights: np.ndarray) -> tuple[Loss, Loss]:
        """Return the penalised positive-class risk and the estimated negative-class risk."""
        penalty = Loss(
            precision @ weights**2 / 2, precision * weights, np.diag(precision + JITTER)
        )
        pos_risk = penalty.plus(
            make_loss_fn(-positives)(weights), 1 if prior is None else prior
        )
        return pos_risk, unlabelled_loss_fn(weights).plus(
            make_loss_fn(positives)(weights), -(prior or 0)
        )

    best_weights = np.zeros(n_weights) if initial_weights is None else initial_weights
    best_risk = np.inf
    step = np.zeros(n_weights)
    for _ in range(MAX_EVALUATIONS):
        pos_risk, neg_risk = compute_risk_terms(best_weights + step)
        if (risk := pos_risk.value + max(neg_risk.value, 0)) < best_risk:
            best_weights = best_weights + step
            best_risk = risk
            best_terms = (pos_risk, neg_risk)
            step = _newton_step(*best_terms)
        else:
            step = step / 2
        if (
            best_risk - best_terms[0].after(step) - max(best_terms[1].after(step), 0)
            < TOLERANCE
        ):
            break
    return best_weights, float(best_risk)


def _newton_step(pos_risk: Loss, neg_risk: Loss) -> np.ndarray:
    """Compute a Newton step, weighting `neg_risk` by the largest factor <= 1 that keeps it >= 0."""
    low, high = 0.0, 1.0
    for _ in range(BISECTIONS):
        objective = pos_risk.plus(neg_risk, factor := (low + high) / 2)
        step = -np.linalg.solve(objective.hessian, objective.gradient)
        low, high = (factor, high) if neg_risk.after(step) > 0 else (low, factor)
    return step

"""Logistic regression for small, in-memory datasets."""

import numpy as np

_MAX_STEPS = 200


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    n_positive: np.ndarray,
    n_negative: np.ndarray,
    l2_penalty: float,
    prior_mean: np.ndarray | None = None,
) -> np.ndarray:
    """Fit weights that minimise log loss, given each row's positive and negative label counts.

    ``l2_penalty`` shrinks the weights towards ``prior_mean``, which is returned for empty input.
    """
    prior_mean = (
        np.zeros(features.shape[1])
        if prior_mean is None
        else np.asarray(prior_mean, float)
    )

    def objective(weights: np.ndarray) -> float:
        logits = features @ weights
        loss = n_positive @ np.logaddexp(0, -logits) + n_negative @ np.logaddexp(
            0, logits
        )
        return loss + l2_penalty * np.sum((weights - prior_mean) ** 2) / 2

    weights, counts = prior_mean, n_positive + n_negative
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * probs - n_positive) + l2_penalty * (
            weights - prior_mean
        )
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        current_loss = objective(weights)
        if gradient @ step <= 1e-9 * max(current_loss, 1):
            return weights
        while objective(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    raise ArithmeticError(f"The logistic fit did not converge in {_MAX_STEPS} steps.")

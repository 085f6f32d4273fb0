"""Logistic regression for calibrating a small set of features to log-odds."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, strength: float
) -> np.ndarray:
    """Fit MAP weights under a Gaussian prior using Newton's method with step halving.

    ``strength`` is the prior's precision. Empty input returns the prior.
    """

    def loss(weights: np.ndarray) -> float:
        margins = np.where(labels, 1, -1) * (features @ weights)
        return (
            np.logaddexp(0, -margins).sum()
            + strength * np.square(weights - prior).sum() / 2
        )

    weights = prior.astype(float)
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + strength * (weights - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + strength * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights

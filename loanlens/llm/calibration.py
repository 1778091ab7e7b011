"""Probability calibration and decision threshold selection for classifier scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp

_PRIOR_STRENGTH = 0.01
_MAX_NEWTON_ITERATIONS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def calibrate_score(score: Column, slope: float, intercept: float) -> Column:
    """Convert a raw score to a probability using a fitted sigmoid."""
    return 1 / (1 + exp(-(slope * score + intercept)))


def fit_sigmoid(
    scores: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
    prior: tuple[float, float] = (1.0, 0.0),
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept from held-out class counts at each score.

    Smoothed targets keep the fit finite when the classes are separable. Returns `prior` if there
    are no examples.
    """
    design = np.column_stack([scores, np.ones(len(scores))])
    counts = positives + negatives
    targets = positives * (1 - 1 / (positives.sum() + 2)) + negatives / (
        negatives.sum() + 2
    )
    weights = np.zeros(2)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probabilities = sigmoid(design @ weights)
        gradient = design.T @ (counts * probabilities - targets) + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (design.T * counts * probabilities * (1 - probabilities)) @ design
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(2), gradient)
        weights -= step / max(1.0, np.abs(design @ step).max(initial=0) / 4)
    return float(weights[0]), float(weights[1])


def best_threshold(probabilities: np.ndarray, labels: np.ndarray, beta: float) -> float:
    """Return the threshold (in 0.01 steps) with the highest F-beta, or the middle one if tied."""
    thresholds = np.arange(1, 100) / 100
    predictions = probabilities >= thresholds[:, None]
    true_positives = (predictions & labels).sum(axis=1)
    scaled_f_beta = true_positives / np.maximum(
        beta**2 * labels.sum() + predictions.sum(axis=1), 1
    )
    best_thresholds = thresholds[scaled_f_beta == scaled_f_beta.max()]
    return float(best_thresholds[len(best_thresholds) // 2])

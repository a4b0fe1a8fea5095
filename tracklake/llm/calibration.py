"""Convert raw classifier scores to probabilities with Platt scaling."""

import math

import numpy as np

_PRECISION = 1e-7


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_line(
    inputs: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by Newton's method, halving any step that increases the loss."""

    def loss(params: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, inputs @ params) - targets * (inputs @ params)
        )

    params, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > _PRECISION:
        probabilities = logistic(inputs @ params)
        hessian = inputs.T * (
            weights * probabilities * (1 - probabilities)
        ) @ inputs + 1e-12 * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (weights * (targets - probabilities))
        )
        while (
            np.abs(step).max() > _PRECISION
            and loss(params + step) > loss(params) + 1e-12
        ):
            step /= 2
        params += step
    return params


def calibrate(
    scores: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept of the log odds of label 1, reweighting the sample to match ``class_sizes``.

    Scores are clipped to the two class medians before fitting, since one outlier with the opposite label would
    flatten the whole curve. Uninformative scores fall back to the smoothed base rate of label 1.
    """
    sample_counts = np.bincount(labels, minlength=2)
    low, high = (
        (np.median(scores[labels == label]) for label in range(2))
        if sample_counts.all()
        else (0, 0)
    )
    if high <= low:
        return 0.0, math.log((class_sizes[1] + 1) / (class_sizes[0] + 1))
    inputs = np.column_stack(
        [(scores.clip(low, high) - low) / (high - low), np.ones(len(scores))]
    )
    targets = np.where(
        labels,
        (sample_counts[1] + 1) / (sample_counts[1] + 2),
        1 / (sample_counts[0] + 2),
    )
    scaled_slope, scaled_intercept = _fit_line(
        inputs, targets, (class_sizes / class_sizes.sum() / sample_counts)[labels]
    )
    slope = float(scaled_slope / (high - low))
    return slope, float(scaled_intercept - slope * low)

"""Logistic calibration for converting a classifier's raw margins into probabilities."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_RIDGE = 0.1
_MAX_STEPS = 100


@dataclass(frozen=True)
class Calibration:
    intercept: float
    slopes: tuple[float, ...]

    def probability(self, *margins: Column) -> Column:
        terms = (
            slope * margin for slope, margin in zip(self.slopes, margins, strict=True)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def calibrate(examples: Sequence[Sequence[float]], num_margins: int = 1) -> Calibration:
    """Fit a logistic regression to rows of (margins..., positive count, negative count).

    Weak L2 regularization keeps the slopes finite when the classes are perfectly separable.
    Single-class input gives a constant probability on that class's side of 0.5, and empty input
    gives exactly 0.5.
    """
    if not examples:
        return Calibration(0.0, (0.0,) * num_margins)
    data = np.array(sorted(map(tuple, examples)), float)
    features = data[:, :num_margins]
    positives = data[:, -2]
    negatives = data[:, -1]
    counts = positives + negatives

    mean = np.average(features, axis=0, weights=counts)
    scale = np.sqrt(np.average((features - mean) ** 2, axis=0, weights=counts))
    scale[scale < 1e-12] = 1
    design_matrix = np.column_stack([np.ones(len(data)), (features - mean) / scale])

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        penalty = _RIDGE * weights @ weights / 2
        return counts @ np.logaddexp(0, logits) - positives @ logits + penalty

    weights = np.zeros(num_margins + 1)
    for _ in range(_MAX_STEPS):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        hessian = design_matrix.T * (counts * probs * (1 - probs)) @ design_matrix
        gradient = design_matrix.T @ (counts * probs - positives) + _RIDGE * weights
        step = np.linalg.solve(hessian + _RIDGE * np.eye(num_margins + 1), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    slopes = weights[1:] / scale
    return Calibration(float(weights[0] - slopes @ mean), tuple(slopes.tolist()))

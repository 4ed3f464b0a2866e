"""Logistic regression for the small samples that classifiers are fitted on."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Logistic(NamedTuple):
    """A logistic model over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> Logistic:
        mean, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-6)
        z = np.c_[(x - mean) / scale, np.ones(len(x))]
        weights = np.zeros(z.shape[1])
        keep = np.r_[np.full(x.shape[1], penalty), 1e-3]
        for _ in range(25):  # Newton steps
            p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
            hessian = (z * (p * (1 - p) + 1e-9)[:, None]).T @ z + np.diag(keep)
            step = np.linalg.solve(hessian, z.T @ (p - y) + keep * weights)
            weights = weights - step
            if np.abs(step).max() < 1e-6:
                break
        return cls(mean, scale, weights)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1], -30, 30)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logit(x)))

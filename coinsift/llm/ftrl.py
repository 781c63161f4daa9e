"""Logistic regression on sparse hashed features using FTRL-Proximal (McMahan et al., 2013)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# A training example: unique feature indices, feature values, label and sample weight.
Example = tuple[np.ndarray, np.ndarray, int, float]


def logistic(margin: np.ndarray | float) -> np.ndarray:
    """Convert a margin to a probability using an overflow-safe sigmoid."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimizer and its hyperparameters.

    The per-feature learning rate is `alpha / (beta + sqrt(sum of squared gradients))`, so rare
    features keep learning after common ones have converged. A weight is exactly zero while the
    magnitude of its `z` accumulator is at most `l1`.
    """

    alpha: float = 20.0
    beta: float = 0.3
    l1: float = 0.5
    l2: float = 0.0

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Compute the model weights from the accumulators."""
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.beta + sqrt_n) / self.alpha + self.l2)

    def fit(
        self, examples: Iterable[Example], num_features: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on `examples` in order and return the indices and values of non-zero weights."""
        z, sqrt_n = np.zeros((2, num_features), np.float32)
        for indices, values, label, sample_weight in examples:
            prev_z, prev_sqrt_n = z[indices], sqrt_n[indices]
            weights = self.weights(prev_z, prev_sqrt_n)
            gradient = (
                np.float32(sample_weight * (logistic(weights @ values) - label))
                * values
            )
            new_sqrt_n = np.sqrt(prev_sqrt_n * prev_sqrt_n + gradient * gradient)
            z[indices] = (
                prev_z + gradient - (new_sqrt_n - prev_sqrt_n) / self.alpha * weights
            )
            sqrt_n[indices] = new_sqrt_n
        active_indices = np.flatnonzero((z > self.l1) | (z < -self.l1))
        return active_indices, self.weights(z[active_indices], sqrt_n[active_indices])

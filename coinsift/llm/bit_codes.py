"""Binary quantization of unit vectors with an error bound (RaBitQ: Gao and Long, 2024).

Each vector's residual from its centroid is randomly rotated, and only the sign bits are stored.
Two scalars correct for the quantization loss: the residual's norm (`radius`) and its cosine
similarity to the sign vector (`alignment`). The resulting inner product estimate is unbiased, and
its error decreases with the square root of the number of bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Shorter vectors are padded to this many dimensions before rotation to tighten the error bounds.
MIN_BITS = 256


def random_rotation(dimensions: int, seed: int = 0) -> np.ndarray:
    """Return a random matrix with orthonormal rows that maps `dimensions` to a multiple of 64."""
    num_bits = max(MIN_BITS, -(-dimensions // 64) * 64)
    return np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_bits, dimensions))
    )[0].T


@dataclass(frozen=True)
class BinaryCodes:
    """Quantized vectors, each stored as a row of packed sign `bits`, a `radius` and `alignment`."""

    bits: np.ndarray
    radius: np.ndarray
    alignment: np.ndarray

    @classmethod
    def of(cls, residuals: np.ndarray, rotation: np.ndarray) -> BinaryCodes:
        """Quantize vectors given as `residuals` from their centroids."""
        rotated = residuals @ rotation
        radius = np.linalg.norm(residuals, axis=1)
        sign_projection = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
        alignment = np.divide(
            sign_projection, radius, out=np.ones_like(radius), where=radius > 0
        )
        return cls(np.packbits(rotated > 0, axis=1), radius, np.minimum(alignment, 1))

    def estimate(
        self, queries: np.ndarray, centroid: np.ndarray, rotation: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated inner product and a standard error bound per query-vector pair."""
        residuals = queries - centroid
        num_bits = rotation.shape[1]
        signs = (2.0 * np.unpackbits(self.bits, axis=1) - 1) / np.sqrt(num_bits)
        scale = self.radius / self.alignment
        # For a unit vector, the residual-centroid inner product depends only on their norms.
        residual_dot_centroid = (1 - centroid @ centroid - self.radius**2) / 2
        exact_terms = (queries @ centroid)[:, None] + residual_dot_centroid
        error_scale = scale * np.sqrt((1 - self.alignment**2) / (num_bits - 1))
        errors = np.outer(np.linalg.norm(residuals, axis=1), error_scale)
        return exact_terms + residuals @ rotation @ signs.T * scale, errors

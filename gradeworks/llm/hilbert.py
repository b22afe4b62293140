"""Map vectors to indices on multiple randomly rotated and shifted Hilbert curves."""

from typing import NamedTuple

import numpy as np

AXES = 10
BITS = 6

# Maximum shift of a curve's grid, as a fraction of the data range.
_MAX_SHIFT = 0.5


class HilbertCurves(NamedTuple):
    """Per-curve parameters: a low-dimensional projection, the projected mean and standard deviation, and a grid shift."""

    max_norm: float
    projections: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each vector, with one row per curve."""
        z_scores = (
            _project_to_unit_sphere(vectors, is_query, self.max_norm) @ self.projections
            - self.centres
        ) / self.spreads
        # Approximate the normal CDF to distribute points evenly over the grid.
        cdf_values = 0.5 + 0.5 * np.tanh(0.85 * z_scores)
        cells = ((cdf_values + self.shifts) / (1 + _MAX_SHIFT) * 2**BITS).astype(
            np.uint8
        )
        return hilbert_keys(cells.reshape(-1, AXES), BITS).reshape(
            len(self.projections), -1
        )


def generate_random_curves(
    sample: np.ndarray, max_norm: float, n_curves: int, seed: int
) -> HilbertCurves:
    """Generate random Hilbert curves, centred and scaled using a sample of the vectors."""
    rng = np.random.default_rng(seed)
    points = _project_to_unit_sphere(sample, np.zeros(len(sample), bool), max_norm)
    projections = rng.standard_normal((n_curves, points.shape[1], AXES))
    if points.shape[1] >= AXES:
        projections = np.linalg.qr(projections).Q
    projected = points @ projections
    means = projected.mean(axis=1, keepdims=True)
    stds = projected.std(axis=1, keepdims=True) + 1e-12
    return HilbertCurves(
        max_norm, projections, means, stds, rng.uniform(0, _MAX_SHIFT, means.shape)
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell (Skilling, 2004). Axis count times ``bits`` must not exceed 63."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code, so XOR each with the previously decoded bit.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _project_to_unit_sphere(
    vectors: np.ndarray, is_query: np.ndarray, max_norm: float
) -> np.ndarray:
    """Return unit vectors with an extra dimension, reducing maximum inner product search to nearest neighbour search."""
    norms = np.hypot.reduce(vectors, axis=1, keepdims=True, initial=0)
    scale = np.where(is_query[:, None], norms, np.maximum(norms, max_norm))
    return np.hstack([vectors / scale, np.sqrt(1 - (norms / scale) ** 2)])

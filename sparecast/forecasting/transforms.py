"""Preprocessing transforms for a week-by-series matrix.

Each returns the transformed matrix and an inverse transform to apply to forecasts. Clipping and smoothing
are lossy, so they use the identity as their inverse.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from sparecast.operators.outliers import IQR_MULTIPLIER

InverseTransform = Callable[[np.ndarray], np.ndarray]
Transformed = tuple[np.ndarray, InverseTransform]

ROLLING_WEEKS = 4


def unchanged(forecast: np.ndarray) -> np.ndarray:
    """Return the forecast unchanged. Used as the inverse of transforms that preserve the original scale."""
    return forecast


def quantiles(values: np.ndarray, *probabilities: float) -> list[np.ndarray]:
    """Compute linearly interpolated quantiles per series. A single sort is faster than `np.quantile` on short series."""
    sorted_values = np.sort(values, axis=0)
    last_idx = len(values) - 1
    positions = (divmod(probability * last_idx, 1) for probability in probabilities)
    return [
        sorted_values[int(idx)]
        + (sorted_values[min(int(idx) + 1, last_idx)] - sorted_values[int(idx)])
        * fraction
        for idx, fraction in positions
    ]


def _signed_log(values: np.ndarray) -> Transformed:
    return np.copysign(np.log1p(abs(values)), values), lambda forecast: np.copysign(
        np.expm1(abs(forecast)), forecast
    )


def _difference(values: np.ndarray) -> Transformed:
    return values[1:] - values[:-1], lambda forecast: values[-1] + forecast.cumsum(
        axis=0
    )


def _rescale(values: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> Transformed:
    scale = np.where(scale > 0, scale, 1.0)
    return (values - centre) / scale, lambda forecast: forecast * scale + centre


def _standardize(values: np.ndarray) -> Transformed:
    return _rescale(values, values.mean(axis=0), values.std(axis=0))


def _minmax(values: np.ndarray) -> Transformed:
    return _rescale(values, values.min(axis=0), np.ptp(values, axis=0))


def _clip(values: np.ndarray) -> Transformed:
    q1, q3 = quantiles(values, 0.25, 0.75)
    return (
        np.minimum(
            np.maximum(values, q1 - IQR_MULTIPLIER * (q3 - q1)),
            q3 + IQR_MULTIPLIER * (q3 - q1),
        ),
        unchanged,
    )


def _rolling_mean(values: np.ndarray) -> Transformed:
    sums = values.copy()
    for lag in range(1, ROLLING_WEEKS):
        sums[lag:] += values[:-lag]
    return (
        sums / np.minimum(np.arange(1.0, len(values) + 1), ROLLING_WEEKS)[:, None],
        unchanged,
    )


TRANSFORMS: dict[str, Callable[[np.ndarray], Transformed]] = {
    "log": _signed_log,
    "diff": _difference,
    "standard": _standardize,
    "minmax": _minmax,
    "clipped": _clip,
    "rolling": _rolling_mean,
}

"""Base forecasting models. Each maps a week-by-series matrix to a step-by-series matrix of forecasts.

Models fall back to repeating the last value when the history is too short.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np

from sparecast.forecasting.transforms import quantiles

Model = Callable[[np.ndarray, int], np.ndarray]


def _constant_forecast(level: np.ndarray, horizon: int) -> np.ndarray:
    return level[None].repeat(horizon, axis=0)


def zero(history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast zero demand."""
    return np.zeros((horizon, history.shape[1]))


def last(history: np.ndarray, horizon: int) -> np.ndarray:
    """Repeat the last observed value (naive forecast)."""
    return _constant_forecast(history[-1], horizon)


def _window_level(
    statistic: Callable, weeks: int | None, history: np.ndarray, horizon: int
) -> np.ndarray:
    weeks = weeks or len(history)
    if len(history) < weeks:
        return last(history, horizon)
    return _constant_forecast(statistic(history[-weeks:]), horizon)


def _recent_mean(weeks: int, history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast the mean of the last `weeks` weeks, or of the full history if it is shorter."""
    return _constant_forecast(history[-weeks:].mean(axis=0), horizon)


def _seasonal_naive(period: int, history: np.ndarray, horizon: int) -> np.ndarray:
    if len(history) < period:
        return last(history, horizon)
    return history[np.arange(horizon) % period - period]


def _seasonal_mean(period: int, history: np.ndarray, horizon: int) -> np.ndarray:
    if len(history) < period:
        return last(history, horizon)
    cycle = [
        history[(len(history) + step) % period :: period].mean(axis=0)
        for step in range(min(period, horizon))
    ]
    return np.array(cycle)[np.arange(horizon) % period]


def _trend(weeks: int | None, history: np.ndarray, horizon: int) -> np.ndarray:
    weeks = weeks or len(history)
    if len(history) < max(weeks, 2):
        return last(history, horizon)
    level = history[-weeks:].mean(axis=0)
    time = np.arange(weeks + horizon)[:, None] - (weeks - 1) / 2
    past, future = time[:weeks], time[weeks:]
    slope = ((history[-weeks:] - level) * past).sum(axis=0) / (past * past).sum()
    return level + slope * future


def _exponential_smoothing(
    alpha: float, history: np.ndarray, horizon: int
) -> np.ndarray:
    """Apply simple exponential smoothing, initialized with the first value and unrolled into one weighted sum."""
    weights = alpha * (1 - alpha) ** np.arange(len(history))[::-1, None]
    return _constant_forecast(
        history[0] + ((history - history[0]) * weights).sum(axis=0), horizon
    )


# Tunable models and their parameter values, with the default first. A window of None uses the full history.
_TUNABLE_MODELS = {
    "mean": (
        partial(_window_level, lambda window: window.mean(axis=0)),
        (13, 4, 26, 52, None),
    ),
    "median": (
        partial(_window_level, lambda window: quantiles(window, 0.5)[0]),
        (13, 4, 26, 52, None),
    ),
    "seasonal_naive": (_seasonal_naive, (4, 13, 26, 52)),
    "seasonal_mean": (_seasonal_mean, (4, 13, 26, 52)),
    "trend": (_trend, (None, 26, 52)),
    "ses": (_exponential_smoothing, (0.3, 0.1, 0.5, 0.8)),
}

# The variants of each candidate model by name, such as `mean`, `mean:26` and `mean:all`.
FAMILIES: dict[str, dict[str, Model]] = {
    "zero": {"zero": zero},
    "last": {"last": last},
} | {
    family: {
        family if value == values[0] else f"{family}:{value or 'all'}": partial(
            model, value
        )
        for value in values
    }
    for family, (model, values) in _TUNABLE_MODELS.items()
}
CANDIDATE_MODELS = tuple(FAMILIES)
BASE_MODELS = {
    name: model for variants in FAMILIES.values() for name, model in variants.items()
}
BASE_MODELS["recent_mean"] = partial(_recent_mean, 13)

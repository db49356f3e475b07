"""Running named models on one matrix of training histories."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from sparecast.forecasting.models import BASE_MODELS, zero
from sparecast.forecasting.transforms import (
    TRANSFORMS,
    Transformed,
    quantiles,
    unchanged,
)
from sparecast.functions.measures import TOLERANCE
from sparecast.settings import Bounds

TRANSFORM_SEPARATOR = ">"
BLEND_SEPARATOR = "+"
MAX_TRANSFORMS = 15


def chained(transforms: Sequence[str], model: str) -> str:
    """The name of a base model with transforms in front of it."""
    return TRANSFORM_SEPARATOR.join([*transforms, model])


def check_model(name: str) -> None:
    """Refuse an unknown name before any task is started."""
    for member in name.split(BLEND_SEPARATOR):
        *steps, base = member.split(TRANSFORM_SEPARATOR)
        if base not in BASE_MODELS:
            raise ValueError(
                f"unknown model {base!r}; choose from {sorted(BASE_MODELS)}"
            )
        if not set(steps) <= set(TRANSFORMS):
            raise ValueError(
                f"unknown transform in {member!r}; choose from {sorted(TRANSFORMS)}"
            )
        if len(steps) > MAX_TRANSFORMS:
            raise ValueError(f"{member!r} has more than {MAX_TRANSFORMS} transforms")


def _interval_offsets(changes: np.ndarray, horizon: int, bounds: Bounds) -> np.ndarray:
    """How far forecast and bounds lie from the forecast: quantiles of past changes, growing as in a random walk."""
    down, up = quantiles(changes, *bounds.quantiles)
    one_step = np.array([np.zeros_like(down), np.minimum(down, 0), np.maximum(up, 0)])
    return one_step[:, None] * np.sqrt(np.arange(1, horizon + 1))[:, None]


class Fit:
    """Forecasts from one week-by-series matrix. Models share the transforms and statistics they have in common."""

    def __init__(self, history: np.ndarray, horizon: int, bounds: Bounds = Bounds()):
        self.history = history
        self.horizon = horizon
        self.bounds = bounds
        # The week-to-week changes; a single 0 for a history of one week.
        self.changes = (
            np.diff(history, axis=0) if len(history) > 1 else np.zeros_like(history)
        )
        self._interval = _interval_offsets(self.changes, horizon, bounds)
        margin = bounds.margin * history.std(axis=0)
        self._lowest = history.min(axis=0) - margin
        self._highest = history.max(axis=0) + margin
        self._by_chain: dict[tuple[str, ...], Transformed] = {(): (history, unchanged)}

    def point(self, model: str) -> np.ndarray:
        """The raw step-by-series forecast of a single model, in units."""
        *steps, base = model.split(TRANSFORM_SEPARATOR)
        with np.errstate(over="ignore", invalid="ignore"):
            values, undo = self._transformed(tuple(steps))
            forecast = undo(
                (BASE_MODELS[base] if values.size else zero)(values, self.horizon)
            )
        # Undoing stacked logarithms can overflow.
        finite = np.isfinite(forecast)
        return (
            forecast if finite.all() else np.where(finite, forecast, self.history[-1])
        )

    def finished(self, model: str) -> np.ndarray:
        """Forecast, lower and upper bound of a model or blend, stacked: within range and never negative."""
        if BLEND_SEPARATOR in model:
            return np.mean(
                [self.finished(member) for member in model.split(BLEND_SEPARATOR)],
                axis=0,
            )
        return self.limited(self.point(model) + self._interval)

    def finished_together(self, models: Sequence[str]) -> np.ndarray:
        """`finished` of several models, by bound, model, step and series. Single models are limited in one pass."""
        if any(BLEND_SEPARATOR in model for model in models):
            return np.stack([self.finished(model) for model in models], axis=1)
        return self.limited(
            np.array([self.point(model) for model in models]) + self._interval[:, None]
        )

    def limited(self, forecasts: np.ndarray) -> np.ndarray:
        """Forecasts or bounds, kept near the training range and floored at zero."""
        limited = np.maximum(forecasts, np.maximum(self._lowest, 0.0))
        np.minimum(limited, np.maximum(self._highest, 0.0), out=limited)
        limited *= limited >= TOLERANCE
        return limited

    def _transformed(self, steps: tuple[str, ...]) -> Transformed:
        if steps not in self._by_chain:
            values, undo_earlier = self._transformed(steps[:-1])
            # Differencing can use up a short history; what remains is then forecast as 0.
            values, undo_last = (
                TRANSFORMS[steps[-1]](values) if values.size else (values, unchanged)
            )
            self._by_chain[steps] = values, lambda forecast: undo_earlier(
                undo_last(forecast)
            )
        return self._by_chain[steps]

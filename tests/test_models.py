"""The arithmetic that runs inside tasks, against plain formulas."""

from __future__ import annotations

import statistics
import tracemalloc
from functools import reduce
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparecast.forecasting.blending import solve_min_mse_weights
from sparecast.forecasting.fitting import MAX_TRANSFORMS, Fit, chained, check_model
from sparecast.forecasting.models import BASE_MODELS
from sparecast.forecasting.transforms import TRANSFORMS
from sparecast.forecasting.validation import METRICS, _loss_sums
from sparecast.settings import Bounds

history_strategy = st.lists(
    st.integers(-20, 200) | st.sampled_from([0, 99_999]), min_size=1, max_size=70
)
transform_chain_strategy = st.lists(
    st.sampled_from(list(TRANSFORMS)), max_size=MAX_TRANSFORMS
)
models = st.builds(
    chained, transform_chain_strategy, st.sampled_from(list(BASE_MODELS))
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def create_fit(history, horizon=6):
    return Fit(np.array(history, float)[:, None], horizon)


def compute_reference_forecast(model, y, step):
    family, _, parameter = model.partition(":")
    if family == "ses":
        return reduce(
            lambda level, value: level + float(parameter) * (value - level), y
        )
    weeks = len(y) if parameter == "all" else int(parameter)
    if len(y) < weeks:
        return y[-1]
    if family == "seasonal_naive":
        return y[-weeks:][(step - 1) % weeks]
    if family == "seasonal_mean":
        return statistics.mean(
            value for t, value in enumerate(y, 1) if (len(y) + step - t) % weeks == 0
        )
    if family == "trend":
        slope, intercept = statistics.linear_regression(range(1, weeks + 1), y[-weeks:])
        return intercept + slope * (weeks + step)
    return getattr(statistics, family)(y[-weeks:])


def test_one_step_from_a_short_rising_history():
    expected = {
        "zero": 0,
        "last": 30,
        "mean": 30,
        "mean:all": 20,
        "trend": 40,
        "ses:0.5": 22.5,
        "diff>last": 40,
    }
    assert {
        model: create_fit([10, 20, 30], 1).point(model).item() for model in expected
    } == expected


@deterministic_settings
@given(history_strategy)
def test_tuned_models_equal_their_formulas(history):
    for model in (name for name in BASE_MODELS if ":" in name):
        expected = [
            compute_reference_forecast(model, history, step) for step in range(1, 7)
        ]
        assert create_fit(history).point(model).ravel() == pytest.approx(
            expected, abs=1e-6
        ), model


@deterministic_settings
@given(
    history_strategy,
    st.lists(st.sampled_from(["log", "standard", "minmax"]), max_size=3),
)
def test_invertible_transforms_are_undone(history, chain):
    assert create_fit(history).point(chained(chain, "last")) == pytest.approx(
        history[-1], rel=1e-6, abs=1e-4
    )


@deterministic_settings
@given(history_strategy, models)
def test_finished_forecasts_are_ordered_and_near_the_training_range(history, model):
    forecast, lower, upper = create_fit(history).finished(model)
    assert (
        (0 <= lower).all() and (lower <= forecast).all() and (forecast <= upper).all()
    )
    assert (upper <= max(max(history) + 3 * statistics.pstdev(history), 0) + 1e-6).all()


@deterministic_settings
@given(st.integers(0, 500), st.integers(1, 60), models)
def test_a_constant_series_continues_unchanged(level, weeks, model):
    assert (create_fit([level] * weeks).finished(model) == level).all()


def test_a_forecast_is_limited_to_three_deviations_beyond_the_range():
    assert list(create_fit([2, 4], 3).finished("trend")[0].ravel()) == [6, 7, 7]
    assert list(create_fit([4, 2], 2).finished("trend")[0].ravel()) == [0, 0]


def test_level_and_margin_are_settings():
    history = np.array([[0.0], [10], [0], [20], [20]])
    assert list(
        Fit(history, 1, Bounds(level=1 / 3)).finished("last").ravel()
    ) == pytest.approx([20, 20, 30])
    assert list(
        Fit(history, 1, Bounds(level=0.8, margin=0)).finished("last").ravel()
    ) == pytest.approx([20, 13, 20])


def test_a_blend_is_the_mean_of_its_members():
    assert create_fit([10, 20, 30], 1).finished("last+trend")[0].item() == 35


@pytest.mark.parametrize(
    "name", ["prophecy", "sqrt>mean", "mean+", "log>" * 16 + "mean"]
)
def test_unknown_models_are_refused(name):
    with pytest.raises(ValueError):
        check_model(name)


@pytest.mark.parametrize("seed", range(5))
def test_blend_weights_beat_every_blend_on_a_grid(seed):
    errors = np.random.default_rng(seed).normal(size=(3, 40)) * [[1], [3], [50]] + seed
    errors = np.vstack([errors, errors[0]])
    products = errors @ errors.T / 40
    weights = solve_min_mse_weights(products)
    grid = (
        np.array([blend for blend in product(range(21), repeat=4) if sum(blend) == 20])
        / 20
    )
    assert (weights >= 0).all() and weights.sum() == pytest.approx(1)
    assert weights @ products @ weights <= ((grid @ products) * grid).sum(
        axis=1
    ).min() * (1 + 1e-6)


def test_scoring_more_models_takes_no_more_memory_and_changes_no_loss():
    weeks = np.random.default_rng(0).poisson(2, (75, 200)).astype(float)

    def scored(names):
        tracemalloc.start()
        try:
            return (
                _loss_sums(Fit(weeks[:60], 15), weeks[60:], names, METRICS),
                tracemalloc.get_traced_memory()[1],
            )
        finally:
            tracemalloc.stop()

    (_, few_bytes), (losses, all_bytes) = scored(list(BASE_MODELS)[:7]), scored(
        list(BASE_MODELS)
    )
    assert all_bytes < 1.5 * few_bytes
    assert (
        losses == np.concatenate([scored([name])[0] for name in BASE_MODELS], axis=1)
    ).all()

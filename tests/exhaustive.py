"""Simple, unoptimized reference implementations of the planning operators."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from itertools import accumulate, pairwise, product

import numpy as np

from sparecast.forecasting.fitting import Fit
from sparecast.forecasting.models import CANDIDATE_MODELS


def enumerate_segmentations(num_weeks: int, min_weeks: int) -> Iterator[list[int]]:
    """Yield the segment start indices for every valid segmentation of `num_weeks` weeks."""
    yield [0]
    for last_start in range(min_weeks, num_weeks - min_weeks + 1):
        yield from (
            [*starts, last_start]
            for starts in enumerate_segmentations(last_start, min_weeks)
        )


def find_best_segmentation_brute_force(
    values: np.ndarray, min_weeks: int, penalty: float
) -> list[int]:
    split_penalty = penalty * math.log(len(values)) * values.var()
    candidates = [
        (
            sum(
                values[start:end].var() * (end - start) + split_penalty
                for start, end in pairwise([*starts, len(values)])
            )
            - split_penalty,
            starts,
        )
        for starts in enumerate_segmentations(len(values), min_weeks)
    ]
    return min(
        starts[::-1]
        for cost, starts in candidates
        if cost <= min(candidates)[0] * (1 + 1e-9)
    )[::-1]


def find_best_segmentation_recursive(values: list[int], min_weeks: int) -> list[int]:
    """Find the minimum-cost segmentation of a long series using memoized recursion and exact fractions."""
    prefix_sums, prefix_sq_sums = (
        [0, *accumulate(value**power for value in values)] for power in (1, 2)
    )

    def compute_sse(start: int, end: int) -> Fraction:
        return (
            prefix_sq_sums[end]
            - prefix_sq_sums[start]
            - Fraction((prefix_sums[end] - prefix_sums[start]) ** 2, end - start)
        )

    @cache
    def solve_prefix(end: int) -> tuple[Fraction, list[int]]:
        split_points = range(min_weeks, end - min_weeks + 1)
        candidates = [
            (
                solve_prefix(start)[0] + split_penalty + compute_sse(start, end),
                [start, *solve_prefix(start)[1]],
            )
            for start in split_points
        ]
        return min([(compute_sse(0, end), [0]), *candidates])

    split_penalty = (
        Fraction(2 * math.log(len(values))) * compute_sse(0, len(values)) / len(values)
    )
    return solve_prefix(len(values))[1][::-1]


def simulate_weekly_inventory(weeks: list[list[int]]) -> list[list[int]]:
    """Return supply, units served and closing stock, given each week's demand and order-up-to level."""
    stock, results = 0, []
    for demand, target in weeks:
        supply = max(target - stock, 0)
        served = min(demand, stock + supply)
        stock += supply - served
        results.append([supply, served, stock])
    return results


def reconcile_forecasts(
    summing_matrix: np.ndarray, forecasts: np.ndarray
) -> np.ndarray:
    """Reconcile each node's forecast by non-negative weighted least squares, with a dense solve per active set."""
    weights = 1 / np.sqrt(summing_matrix.sum(axis=1))
    solutions = []
    for is_free in map(list, product([False, True], repeat=summing_matrix.shape[1])):
        values = np.linalg.lstsq(
            summing_matrix[:, is_free] * weights[:, None], forecasts * weights
        )[0]
        if (values >= 0).all():
            solutions.append(summing_matrix[:, is_free] @ values)
    return min(
        solutions, key=lambda solution: np.linalg.norm((solution - forecasts) * weights)
    )


def select_best_forecast(history: np.ndarray, horizon: int) -> tuple[str, np.ndarray]:
    """Return the model with the lowest MAE over up to 11 cross-validation folds, along with its forecast."""

    def forecast(train_weeks: int, model: str) -> np.ndarray:
        return Fit(history[:train_weeks, None].astype(float), horizon).finished(model)[
            0, :, 0
        ]

    folds = range(len(history) - horizon, horizon - 1, -horizon)[:11]
    errors = {
        model: np.mean(
            [
                abs(
                    history[train_weeks : train_weeks + horizon]
                    - forecast(train_weeks, model)
                )
                for train_weeks in folds
            ]
        )
        for model in (CANDIDATE_MODELS if folds else ())
    }
    best_model = min(
        (
            model
            for model, error in errors.items()
            if error <= min(errors.values()) + 1e-9
        ),
        default="last",
    )
    return best_model, forecast(len(history), best_model)

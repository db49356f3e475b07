"""Tests for interval calibration, level shift detection and seasonality on synthetic series with known properties."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparecast.forecasting.calibration import (
    calibrated_forecasts,
    conformal_margins,
    coverage_by_dealer,
    with_coverage_flags,
)
from sparecast.forecasting.level_shifts import (
    SegmentCosts,
    find_change_points,
    find_level_shifts,
    compute_prefix_costs,
    score_level_shifts,
    trim_to_last_segment,
)
from sparecast.forecasting.predict import point_forecasts
from sparecast.forecasting.seasonality import (
    decompose,
    network_series,
    seasonal_parts,
    weekly_components,
)
from sparecast.forecasting.splits import split_at
from sparecast.settings import Bounds, DateRange, Run
from tests.exhaustive import find_best_segmentation_brute_force
from tests.tables import (
    ORIGIN,
    day,
    create_demand_df,
    collect_sorted_rows,
    create_series_df,
)

LAST_SIX_WEEKS = Run("R", ORIGIN - timedelta(weeks=6), 6, "2024-01")


def create_six_week_holdout(spark, histories):
    histories_by_key = {
        ("7", f"{index:04}"): [int(units) for units in history]
        for index, history in enumerate(histories)
    }
    return split_at(
        create_series_df(spark, histories_by_key, 6), [LAST_SIX_WEEKS]
    ).withColumn("model", F.lit("mean+ses"))


@pytest.mark.parametrize("level", [0.7, 0.9])
def test_calibrated_intervals_match_nominal_coverage_when_standard_intervals_are_too_wide(
    spark, level
):
    rng = np.random.default_rng(1)
    histories = 200 + rng.laplace(size=(800, 110)) * rng.uniform(3, 30, (800, 1))
    coverage_df = with_coverage_flags(
        calibrated_forecasts(create_six_week_holdout(spark, histories), Bounds(level))
    )
    report = coverage_by_dealer(coverage_df).first()
    assert report.tested_weeks == 4800 and report.coverage == pytest.approx(
        level, abs=0.025
    )
    assert (
        1 - report.old_coverage < (1 - level) / 3
        and report.mean_width < report.old_mean_width / 2
    )


def test_calibration_ignores_holdout_and_keeps_original_bounds_for_series_without_folds(
    spark,
):
    train_history = np.random.default_rng(2).poisson(9, 60).tolist()
    series_df = create_six_week_holdout(
        spark, [train_history + [0] * 6, train_history + [900] * 6, train_history[:17]]
    )
    forecasts_df = calibrated_forecasts(series_df)
    zero_holdout_df, high_holdout_df, short_df = (
        forecasts_df.where(f"part_no = '000{index}'") for index in range(3)
    )
    assert collect_sorted_rows(
        zero_holdout_df.drop("part_no", "order_qty")
    ) == collect_sorted_rows(high_holdout_df.drop("part_no", "order_qty"))
    assert collect_sorted_rows(
        short_df, "lower_qty", "upper_qty"
    ) == collect_sorted_rows(short_df, "old_lower_qty", "old_upper_qty")
    assert set(collect_sorted_rows(forecasts_df, "error_count")) == {(54,), (0,)}


@pytest.mark.parametrize(
    ("count", "level", "margin"),
    [(9, 0.7, 7), (6, 0.7, 5), (99, 0.07, 7), (2, 0.7, np.inf)],
)
def test_conformal_margin_uses_exact_rank(count, level, margin):
    assert conformal_margins(np.arange(count, 0, -1)[:, None], level) == [margin]


@search_settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([-3, 0, 0, 1, 1, 8])] * 3), min_size=1, max_size=14
    ),
    st.integers(2, 4),
    st.sampled_from([0.1, 0.5, 2]),
)
def test_change_points_match_brute_force_including_ties(weeks, min_weeks, penalty):
    history = np.array(weeks, float)
    for values, change_point_mask in zip(
        history.T, find_change_points(history, min_weeks, penalty).T
    ):
        assert [
            0,
            *np.flatnonzero(change_point_mask),
        ] == find_best_segmentation_brute_force(values, min_weeks, penalty)


@pytest.mark.parametrize("min_weeks", [1, 5, 13])
def test_pruning_preserves_optimal_costs_with_min_segment_length(min_weeks):
    rng = np.random.default_rng(min_weeks)
    history = rng.poisson(rng.choice([0, 1, 9], (15, 200)).repeat(4, axis=0)).astype(
        float
    )
    penalty = rng.uniform(0, 20, 200)
    expected = {0: np.zeros(200)}
    for end in [*range(min_weeks, 61 - min_weeks), 60]:
        starts = [start for start in expected if start <= end - min_weeks]
        expected[end] = (
            np.min(
                [
                    expected[start] + history[start:end].var(axis=0) * (end - start)
                    for start in starts
                ],
                axis=0,
            )
            + penalty
        )
    prefix_costs, _ = compute_prefix_costs(SegmentCosts(history), penalty, min_weeks)
    np.testing.assert_allclose(prefix_costs[list(expected)], list(expected.values()))


def test_cost_evaluations_scale_linearly_with_frequent_shifts_and_are_independent_per_series():
    def count_evaluations(*histories):
        return compute_prefix_costs(
            SegmentCosts(np.column_stack(histories)), np.full(len(histories), 20.0), 13
        )[1]

    stationary = np.random.default_rng(5).normal(size=1200)
    shifting = stationary + 9 * (np.arange(1200) // 30 % 2)
    assert (
        count_evaluations(shifting)
        < 5 * count_evaluations(shifting[:300])
        < count_evaluations(stationary) / 10
    )
    assert count_evaluations(shifting, stationary) == count_evaluations(
        shifting
    ) + count_evaluations(stationary)


def test_training_starts_after_last_level_shift(spark):
    launched = [0] * 50 + [9, 11] * 18
    retired = [0] * 20 + [30] * 40 + [0] * 26
    stationary = [4, 6] * 43
    returns_only = [-2] * 86
    too_short = [0] * 12 + [9] * 19
    shifts_df = find_level_shifts(
        create_six_week_holdout(
            spark, [launched, retired, stationary, returns_only, too_short]
        )
    )
    week_ends = [ORIGIN - timedelta(weeks=85 - week) for week in range(86)]
    scores = score_level_shifts(shifts_df).orderBy("part_no").collect()
    assert [row.breaks for row in scores] == [
        [week_ends[50]],
        [week_ends[20], week_ends[60]],
        [],
        [],
        [],
    ]
    assert [row[-4:] for row in scores[:2]] == [
        (week_ends[50], 10, 1, 6.25),
        (week_ends[60], 0, 0, 15),
    ]
    assert scores[3][-4:] == (week_ends[0], 0, 2, 2)
    forecasts_df = point_forecasts(
        trim_to_last_segment(shifts_df.where("part_no < '0003'")), ["mean:all"]
    )
    assert set(collect_sorted_rows(forecasts_df, "part_no", "forecast_qty")) == {
        ("0000", 10),
        ("0001", 0),
        ("0002", 5),
    }


def test_detects_seasonal_periods_despite_trend_noise_and_spikes(spark):
    rng = np.random.default_rng(3)
    weeks = np.arange(183)
    noisy_trends = {
        period: 50 + weeks // 4 + rng.poisson(6, 183) for period in (2, 5, 13, 26, 52)
    }
    histories = {
        ("7", str(period)): base + 40 * (weeks % period < period / 2)
        for period, base in noisy_trends.items()
    }
    for history in histories.values():
        history[100] += 5000
    histories |= {
        ("7", "noise"): rng.poisson(20, 183),
        ("7", "line"): 3 * weeks,
        ("7", "short"): np.array([1, 5]),
    }
    decomposed_df = decompose(
        create_series_df(
            spark, {key: history.tolist() for key, history in histories.items()}, 1
        )
    )
    expected = {str(period): period for period in noisy_trends} | dict.fromkeys(
        ["noise", "line", "short"]
    )
    assert dict(collect_sorted_rows(decomposed_df, "part_no", "period")) == expected

    weekly_pdf = weekly_components(decomposed_df).toPandas()
    assert (
        weekly_pdf.trend_qty + weekly_pdf.seasonal_qty + weekly_pdf.remainder_qty
        == weekly_pdf.order_qty
    ).all()
    assert (
        weekly_pdf.query("order_qty > 5000").remainder_qty > 4900
    ).all() and weekly_pdf.seasonal_qty.abs().max() < 50


def test_next_peak_follows_seasonal_cycle(spark):
    history = [[10, 20, 40, 20, 10, 0, 0][week % 7] for week in range(75)]
    (part,) = seasonal_parts(
        decompose(
            create_series_df(spark, {("7", "a"): history, ("7", "b"): [3] * 75}, 1)
        )
    ).collect()
    assert (part.period, part.swing_qty, part.next_peak) == (
        7,
        40,
        ORIGIN + timedelta(weeks=5),
    )


def test_network_series_rejects_partial_weeks(spark):
    with pytest.raises(ValueError, match="Sunday"):
        network_series(
            create_demand_df(spark, []), DateRange(day("2024-01-02"), ORIGIN)
        )

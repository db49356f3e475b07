"""Tests for outlier detection, weekly series and train/test splits, using hand-computed expected values."""

from __future__ import annotations

from datetime import timedelta

import pytest

from sparecast.forecasting.splits import Split, fold_lengths
from sparecast.operators.demand import demand_history
from sparecast.operators.outliers import find_outliers, remove_outliers, series_fences
from sparecast.operators.panel import Panel
from sparecast.settings import DateRange, Run
from tests.tables import (
    ORIGIN,
    day,
    create_demand_df,
    collect_sorted_rows,
    create_series_df,
)

DECEMBER = DateRange.of_month("2023-12")
SALES = [
    ("a", 3, 1),
    ("a", 4, 2),
    ("a", 25, 4),
    ("b", 4, 9),
    ("b", 25, 4),
    ("c", 4, -1),
    ("c", 25, -2),
]


def create_december_demand_df(spark, extra_rows=()):
    rows = [
        ("7", part, f"2023-12-{day_of_month:02}", qty)
        for part, day_of_month, qty in SALES
    ]
    return create_demand_df(spark, [*rows, *extra_rows])


def test_removes_only_values_strictly_outside_iqr_fences(spark):
    values = {
        "spike": [1, 2, 3, 100],
        "fence": [1, 2, 3, 4, 7],
        "flat": [5, 5, 5, 5, 6, None],
        "pair": [1, 999],
    }
    rows = [
        ("7", part, f"2023-12-1{index}", qty)
        for part in values
        for index, qty in enumerate(values[part])
    ]
    history_df = demand_history(create_demand_df(spark, rows), DECEMBER)
    assert ("7", "spike", 4, 1.75, 27.25, -36.5, 65.5) in collect_sorted_rows(
        series_fences(history_df)
    )
    assert collect_sorted_rows(find_outliers(history_df), "part_no", "order_qty") == [
        ("flat", 6),
        ("spike", 100),
    ]
    assert remove_outliers(history_df).count() == len(rows) - 3
    assert collect_sorted_rows(find_outliers(history_df, reach=3), "part_no") == [
        ("flat",)
    ]


@pytest.mark.parametrize(
    ("fill", "histories"),
    [
        ("mean", {"a": [1, 2, 0, 0, 4], "b": [6, 9, 0, 0, 4], "c": [-1, -1, 0, 0, -2]}),
        ("zero", {"a": [1, 2, 0, 0, 4], "b": [0, 9, 0, 0, 4], "c": [0, -1, 0, 0, -2]}),
    ],
)
def test_imputes_only_weeks_with_dealer_activity(spark, fill, histories):
    panel = Panel.from_demand(create_december_demand_df(spark), DECEMBER)
    assert (
        dict(collect_sorted_rows(panel.series(fill), "part_no", "history")) == histories
    )
    weekly_rows = collect_sorted_rows(
        panel.rows(fill), "part_no", "week_end", "order_qty"
    )
    assert [qty for _, _, qty in weekly_rows] == [
        qty for history in histories.values() for qty in history
    ]


def test_panel_excludes_dates_after_last_week(spark):
    future_rows = [
        (dealer, part, f"2024-01-{index:02}", 70)
        for dealer in "78"
        for part in "az"
        for index in range(1, 20)
    ]
    with_future, without_future = (
        Panel.from_demand(create_december_demand_df(spark, rows), DECEMBER)
        for rows in (future_rows, ())
    )
    assert collect_sorted_rows(with_future.rows()) == collect_sorted_rows(
        without_future.rows()
    )


def test_panel_end_date_must_be_sunday(spark):
    with pytest.raises(ValueError, match="Sunday"):
        Panel.from_demand(
            create_december_demand_df(spark), DateRange(last=day("2023-12-30"))
        )


def test_fold_training_window_is_at_least_as_long_as_test_window():
    assert list(fold_lengths(100, 15)) == [85, 70, 55, 40, 25]
    assert list(fold_lengths(12, 6)) == [6]
    assert list(fold_lengths(11, 6)) == []
    assert len(fold_lengths(500, 6)) == 11


@pytest.fixture
def counting(spark):
    """Return a ten-week series with values 1 to 10 and a run that holds out the last two weeks."""
    return create_series_df(spark, {("7", "a"): range(1, 11)}, 2), [
        Run("R", ORIGIN - timedelta(weeks=2), 2, "2024-01")
    ]


def test_holdout_split_separates_training_and_test_weeks(counting):
    split = Split.holdout(*counting, max_weeks=2)
    assert collect_sorted_rows(split.training_rows(), "week_end", "order_qty") == [
        ("2024-01-07", 7),
        ("2024-01-14", 8),
    ]
    assert collect_sorted_rows(split.test_rows(), "week_end", "order_qty") == [
        ("2024-01-21", 9),
        ("2024-01-28", 10),
    ]


def test_folds_step_back_from_origin_with_disjoint_test_windows(counting):
    split = Split.folds(*counting)
    assert collect_sorted_rows(split.test_rows(), "fold", "order_qty") == [
        (0, 7),
        (0, 8),
        (1, 5),
        (1, 6),
        (2, 3),
        (2, 4),
    ]
    expected_training = [
        (fold, qty)
        for fold, weeks in enumerate((6, 4, 2))
        for qty in range(1, weeks + 1)
    ]
    assert (
        collect_sorted_rows(split.training_rows(), "fold", "order_qty")
        == expected_training
    )

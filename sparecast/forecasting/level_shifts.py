"""Detect level shifts, such as a part's launch or retirement, and train only on the weeks since the last one.

Series are segmented by optimal partitioning (Jackson et al., 2005). A segment's cost is its sum of squared deviations
from its mean, and each change point adds a penalty that noise alone rarely outweighs. The dynamic program is exact and
vectorized over a block of series. PELT pruning (Killick, Fearnhead and Eckley, 2012) drops each series' candidate
starts that can no longer be optimal, so the work is quadratic in segment length rather than in history length.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.forecasting.batches import map_series
from sparecast.forecasting.splits import truncate_history
from sparecast.functions.calendar import add_weeks, weeks_between
from sparecast.functions.measures import TOLERANCE, array_mean
from sparecast.settings import SERIES_KEY

MIN_SEGMENT_WEEKS = 13


class SegmentCosts:
    """Prefix sums over a week-by-series matrix, for computing any segment's cost in constant time."""

    def __init__(self, history: np.ndarray):
        self.weeks, self.series = history.shape
        values = np.vstack([history[:1], history]) - history[0]
        self._sums = values.cumsum(axis=0).ravel()
        self._squares = (values * values).cumsum(axis=0).ravel()

    def deviations(
        self, starts: np.ndarray, ends: np.ndarray | int, columns: np.ndarray
    ) -> np.ndarray:
        """Return the sum of squared deviations from the mean over weeks [start, end) of each given column."""
        first = starts * self.series + columns
        last = ends * self.series + columns
        lengths = np.maximum(ends - starts, 1)
        totals = self._sums[last] - self._sums[first]
        return (
            (self._squares[last] - self._squares[first]) * lengths - totals * totals
        ) / lengths


def compute_prefix_costs(
    segments: SegmentCosts, split_penalty: np.ndarray, min_weeks: int
) -> tuple[np.ndarray, int]:
    """Return each prefix's minimum cost, including the next split's penalty, and the number of segments evaluated.

    Splitting a segment never increases its squared deviations. A candidate start that costs at least as much as
    starting a new segment can therefore never do better, and is pruned once that new segment reaches `min_weeks`.
    """
    weeks = segments.weeks
    series_indices = np.arange(segments.series)
    prefix_costs = np.full((weeks + 1, segments.series), np.inf)
    num_evaluated = 0
    prefix_costs[0] = 0
    starts, columns, last_ends = np.empty((3, 0), np.int64)
    pending_starts = [*range(weeks - min_weeks, min_weeks - 1, -1), 0]
    for end in [*range(min_weeks, weeks - min_weeks + 1), weeks]:
        if not (is_active := last_ends >= end).all():
            starts = starts[is_active]
            columns = columns[is_active]
            last_ends = last_ends[is_active]
        while pending_starts and pending_starts[-1] <= end - min_weeks:
            starts = np.append(
                starts, np.full_like(series_indices, pending_starts.pop())
            )
            last_ends = np.append(last_ends, np.full_like(series_indices, weeks))
            columns = np.append(columns, series_indices)
        costs = prefix_costs[starts, columns] + segments.deviations(
            starts, end, columns
        )
        np.minimum.at(prefix_costs[end], columns, costs)
        prefix_costs[end] += split_penalty
        np.minimum(
            last_ends,
            end + min_weeks - 1,
            out=last_ends,
            where=costs >= prefix_costs[end][columns],
        )
        num_evaluated += len(costs)
    return prefix_costs, num_evaluated


def find_change_points(
    history: np.ndarray, min_weeks: int = MIN_SEGMENT_WEEKS, penalty: float = 2.0
) -> np.ndarray:
    """Return a week-by-series boolean mask marking the start of every segment except the first.

    Segments span at least `min_weeks` weeks, and a change point costs `penalty` * ln(weeks) times the series' variance.
    Ties within rounding tolerance are broken by the longest last segment, then the one before it, and so on.
    """
    weeks, num_series = history.shape
    is_change_point = np.zeros((weeks + 1, num_series), bool)
    if weeks < 2 * min_weeks:
        return is_change_point[:-1]
    segments = SegmentCosts(history)
    split_penalty = penalty * math.log(weeks) * history.var(axis=0)
    prefix_costs, _ = compute_prefix_costs(segments, split_penalty, min_weeks)

    # Backtracking rechecks every candidate start, since a pruned one may still tie.
    starts = np.r_[0, min_weeks : weeks - min_weeks + 1]
    ends = np.full(num_series, weeks)
    cost_budget = (prefix_costs[weeks] - split_penalty) * (1 + TOLERANCE)
    while len(active := np.flatnonzero(ends)):
        costs = segments.deviations(starts[:, None], ends[active], active)
        totals = np.where(
            starts[:, None] <= ends[active] - min_weeks,
            prefix_costs[starts][:, active] + costs,
            np.inf,
        )
        earliest = (
            totals <= np.maximum(cost_budget[active], totals.min(axis=0))
        ).argmax(axis=0)
        cost_budget[active] -= (
            costs[earliest, np.arange(len(active))] + split_penalty[active]
        )
        ends[active] = starts[earliest]
        is_change_point[ends[active], active] = ends[active] > 0
    return is_change_point[:-1]


def find_level_shifts(
    series: DataFrame, min_weeks: int = MIN_SEGMENT_WEEKS, penalty: float = 2.0
) -> DataFrame:
    """Add `breaks`: the Sundays on which `history` shifts to a new level, in ascending order. Requires no shuffle."""
    if min_weeks < 1 or penalty < 0:
        raise ValueError(
            "a stretch needs at least one week, and the penalty cannot be negative"
        )

    def mark_change_points(history, _):
        yield {"begins": find_change_points(history, min_weeks, penalty)}

    marked = map_series(
        series, mark_change_points, "begins array<boolean>", series.columns
    )
    break_dates = F.transform(
        "begins", lambda is_break, week: F.when(is_break, add_weeks("first_week", week))
    )
    return marked.withColumn("breaks", F.array_compact(break_dates)).drop("begins")


def trim_to_last_segment(segmented: DataFrame) -> DataFrame:
    """Truncate each history from `find_level_shifts` to its last segment, for use as training data by any model."""
    return truncate_history(
        segmented, weeks_between(F.try_element_at("breaks", F.lit(-1)), "origin") + 1
    )


def score_level_shifts(segmented: DataFrame) -> DataFrame:
    """Forecast each series by its last segment's mean, and report its holdout MAE and that of the full-history mean."""
    level = F.greatest(array_mean("history"), F.lit(0.0))

    def compute_mae(forecast_col: str) -> Column:
        return array_mean(
            F.transform("actual", lambda actual: F.abs(actual - F.col(forecast_col)))
        )

    forecasts = trim_to_last_segment(
        segmented.withColumn("overall_qty", level)
    ).withColumn("forecast_qty", level)
    return forecasts.select(
        *SERIES_KEY,
        "origin",
        "breaks",
        F.col("first_week").alias("train_start"),
        "forecast_qty",
        compute_mae("forecast_qty").alias("holdout_mae"),
        compute_mae("overall_qty").alias("full_history_mae"),
    )

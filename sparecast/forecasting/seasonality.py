"""Detect seasonal parts and decompose their weekly demand into trend, seasonal and remainder components.

Dealer-level demand is too sparse to show seasonality, so it is summed over the network first. The sum uses map-side
partial aggregation, after which each part is a single row regardless of its number of dealers or order lines.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.forecasting.batches import map_series
from sparecast.forecasting.transforms import TRANSFORMS
from sparecast.functions.calendar import add_weeks, week_end, weeks_between
from sparecast.functions.measures import TOLERANCE
from sparecast.operators.demand import demand_history
from sparecast.operators.panel import collect_sales, fill_gaps, with_zero_gaps
from sparecast.settings import SEASONAL_HISTORY, DateRange, require_sunday
from sparecast.sizing import task_count

# About three standard errors of the autocorrelation of noise over three and a half years.
MIN_CORRELATION = 0.22
# Non-seasonal series use a centered one-year moving median as their trend.
_DEFAULT_HALF_WINDOW = 26


def network_series(
    demand: DataFrame, date_range: DateRange = SEASONAL_HISTORY
) -> DataFrame:
    """Return one row per part, with its network-wide weekly `history` over `date_range`. Keeps outliers and returns."""
    first_week = date_range.first + timedelta(days=6)
    require_sunday(first_week, "the end of the first seven days")
    require_sunday(date_range.last, "the last day")
    age = weeks_between(week_end("order_date"), F.lit(date_range.last)).alias("age")
    weekly = (
        demand_history(demand, date_range)
        .groupBy("part_no", age)
        .agg(F.sum("order_qty").cast("bigint").alias("units"))
    )
    parts = (
        weekly.repartition(task_count(demand.sparkSession), "part_no")
        .groupBy("part_no")
        .agg(collect_sales())
    )
    return fill_gaps(
        with_zero_gaps(
            parts.withColumn("first_week", F.lit(first_week)), date_range.last
        )
    )


def detect_seasonal_periods(
    history: np.ndarray, min_correlation: float = MIN_CORRELATION
) -> tuple[np.ndarray, np.ndarray]:
    """Return each series' seasonal period and the autocorrelation at that lag, both 0 if it is not seasonal.

    Series are first clipped for outliers and linearly detrended. Any smooth series is autocorrelated at short lags, so
    only lags after the first negative autocorrelation count, up to half the history. Ties go to the shortest lag.
    """
    weeks, num_series = history.shape
    if weeks < 4:
        return np.zeros(num_series, np.int64), np.zeros(num_series)
    clipped = TRANSFORMS["clipped"](history)[0]
    time = np.arange(weeks)[:, None] - (weeks - 1) / 2
    residuals = (
        clipped
        - clipped.mean(axis=0)
        - time * (time * clipped).sum(axis=0) / (time * time).sum()
    )
    products = np.array(
        [
            (residuals[lag:] * residuals[: weeks - lag]).sum(axis=0)
            for lag in range(weeks // 2 + 1)
        ]
    )
    correlations = products / np.where(products[0] < TOLERANCE, np.inf, products[0])
    is_negative = correlations < 0
    eligible = np.where(is_negative.cumsum(axis=0) > is_negative, correlations, -np.inf)
    is_seasonal = eligible.max(axis=0) > min_correlation
    return eligible.argmax(axis=0) * is_seasonal, np.where(
        is_seasonal, eligible.max(axis=0), 0.0
    )


def moving_median(history: np.ndarray, half_window: int) -> np.ndarray:
    """Return the centered moving median over `half_window` weeks on each side, truncating the window at the edges."""
    weeks = np.arange(len(history))
    padded = np.pad(
        history.T, ((0, 0), (half_window, half_window)), constant_values=np.inf
    )
    sorted_windows = np.sort(
        sliding_window_view(padded, 2 * half_window + 1, axis=1), axis=2
    )
    counts = (
        np.minimum(weeks + half_window, weeks[-1])
        - np.maximum(weeks - half_window, 0)
        + 1
    )
    return (
        sorted_windows[:, weeks, (counts - 1) // 2]
        + sorted_windows[:, weeks, counts // 2]
    ).T / 2


def decompose(series: DataFrame, min_correlation: float = MIN_CORRELATION) -> DataFrame:
    """Add each series' `period` and `correlation` (null if not seasonal), and its `trend` and `season` arrays.

    The trend is a moving median over one period. The seasonal component is the median detrended value of all weeks in
    the same phase. Using medians keeps one-off large orders in the remainder.
    """

    def decompose_batch(history, _):
        periods, correlations = detect_seasonal_periods(history, min_correlation)
        trend = np.empty_like(history)
        season = np.zeros_like(history)
        for period in np.unique(periods):
            period_mask = periods == period
            trend[:, period_mask] = moving_median(
                history[:, period_mask], period // 2 or _DEFAULT_HALF_WINDOW
            )
            detrended = history[:, period_mask] - trend[:, period_mask]
            for phase in range(period):
                season[phase::period, period_mask] = np.median(
                    detrended[phase::period], axis=0
                )
        yield {
            "period": periods,
            "correlation": correlations,
            "trend": trend,
            "season": season,
        }

    schema = "period int, correlation double, trend array<double>, season array<double>"
    seasonal_cols = {
        name: F.when(F.col("period") > 0, F.col(name))
        for name in ("period", "correlation")
    }
    return map_series(series, decompose_batch, schema, series.columns).withColumns(
        seasonal_cols
    )


def weekly_components(decomposed: DataFrame) -> DataFrame:
    """Return one row per part and week, with trend, seasonal and remainder components that sum to `order_qty`."""
    weekly = decomposed.select("*", F.posexplode("history").alias("week", "order_qty"))
    trend = F.get("trend", "week")
    season = F.get("season", "week")
    return weekly.select(
        "part_no",
        add_weeks("first_week", F.col("week")).alias("week_end"),
        "period",
        "order_qty",
        trend.alias("trend_qty"),
        season.alias("seasonal_qty"),
        (F.col("order_qty") - trend - season).alias("remainder_qty"),
    )


def seasonal_parts(decomposed: DataFrame) -> DataFrame:
    """Return each seasonal part's period, autocorrelation, peak-to-trough amplitude and next peak week to stock for."""
    last_cycle = F.slice("season", -F.col("period"), F.col("period"))
    weeks_to_peak = F.array_position(last_cycle, F.array_max("season")).cast("int")
    return decomposed.filter("period IS NOT NULL").select(
        "part_no",
        "period",
        "correlation",
        (F.array_max("season") - F.array_min("season")).alias("swing_qty"),
        add_weeks("origin", weeks_to_peak).alias("next_peak"),
    )

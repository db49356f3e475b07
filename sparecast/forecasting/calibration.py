"""Conformal prediction intervals (Vovk et al., 2005), calibrated on each series' errors at earlier origins.

The standard interval assumes a random walk, so it is too wide for mean-reverting series and too narrow for series that
rarely change. The conformal interval assumes only that the next error is exchangeable with the previous n. It then
exceeds the k-th smallest with probability at most 1 - k / (n + 1), for any model and distribution. Calibration runs
within each partition, without a shuffle.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.forecasting.batches import map_series
from sparecast.forecasting.fitting import Fit
from sparecast.forecasting.predict import FORECAST_COLUMNS, explode_weeks
from sparecast.forecasting.splits import MAX_FOLDS
from sparecast.forecasting.validation import fold_fits, forecast_errors
from sparecast.settings import SERIES_KEY, Bounds

# Bounds often equal weekly demand up to floating-point error. Differences below this are treated as zero.
_RANK_TOLERANCE = 1e-6
_ARRAY_COLUMNS = (*FORECAST_COLUMNS, "old_lower_qty", "old_upper_qty")


def conformal_margins(errors: np.ndarray, level: float) -> np.ndarray:
    """Return the value at rank ceil(`level` * (n + 1)) in each column of n absolute errors, or inf if rank > n."""
    rank = math.ceil(Fraction(str(level)) * (len(errors) + 1))
    return (
        np.sort(errors, axis=0)[rank - 1]
        if rank <= len(errors)
        else np.full(errors.shape[1], np.inf)
    )


def calibrated_forecasts(
    series: DataFrame, bounds: Bounds = Bounds(), max_folds: int = MAX_FOLDS
) -> DataFrame:
    """Return weekly forecasts from each row's `model`, with bounds calibrated on that series' validation errors.

    Each fold is forecast using only its training weeks, and `error_count` is the number of pooled errors. Bounds are
    clipped to the training range plus a margin and floored at zero. Series with no folds fall back to the standard
    bounds, which are also returned as `old_lower_qty` and `old_upper_qty`. The held-out `actual` values are used only
    to populate `order_qty`, which is null where unknown.
    """

    def calibrate(history, group_values):
        model = group_values["model"]
        horizon = group_values["horizon"]
        fit = Fit(history, horizon, bounds)
        forecast, *standard_bounds = fit.finished(model)
        errors = [
            forecast_errors(*fold, [model])[0]
            for fold in fold_fits(history, horizon, max_folds, bounds)
        ]
        lower, upper = standard_bounds
        if errors:
            margins = conformal_margins(abs(np.vstack(errors)), bounds.level)
            lower = np.minimum(fit.limited(forecast - margins), forecast)
            lower = lower * (lower >= _RANK_TOLERANCE)
            upper = np.maximum(fit.limited(forecast + margins), forecast)
        yield {
            "error_count": len(errors) * horizon,
            **dict(zip(_ARRAY_COLUMNS, [forecast, lower, upper, *standard_bounds])),
        }

    result_ddl = ", ".join(
        ["error_count int", *(f"{name} array<double>" for name in _ARRAY_COLUMNS)]
    )
    arrays_df = map_series(
        series,
        calibrate,
        result_ddl,
        [*SERIES_KEY, "origin", "actual"],
        ["model", "horizon"],
    )
    weekly_df = explode_weeks(arrays_df, [*_ARRAY_COLUMNS, "actual"])
    return weekly_df.withColumn("order_qty", F.col("actual").cast("bigint")).drop(
        "actual"
    )


def with_coverage_flags(calibrated_df: DataFrame) -> DataFrame:
    """Flag whether weekly demand is within the calibrated bounds (`inside`) and the standard bounds (`was_inside`)."""

    def is_within_bounds(lower_col: str, upper_col: str) -> Column:
        return F.col("order_qty").between(
            F.col(lower_col) - _RANK_TOLERANCE, F.col(upper_col) + _RANK_TOLERANCE
        )

    return calibrated_df.withColumns(
        {
            "inside": is_within_bounds("lower_qty", "upper_qty"),
            "was_inside": is_within_bounds("old_lower_qty", "old_upper_qty"),
        }
    )


def coverage_by_dealer(flagged_df: DataFrame) -> DataFrame:
    """Compute the coverage and mean width of the calibrated and standard intervals per dealer and origin."""
    return flagged_df.groupBy("dealer_id", "origin").agg(
        F.count("order_qty").alias("tested_weeks"),
        F.avg(F.col("inside").cast("double")).alias("coverage"),
        F.avg(F.col("was_inside").cast("double")).alias("old_coverage"),
        F.expr("avg(upper_qty - lower_qty) AS mean_width"),
        F.expr("avg(old_upper_qty - old_lower_qty) AS old_mean_width"),
    )

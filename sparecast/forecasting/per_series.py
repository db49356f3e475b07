"""Per-series model selection and tuning. Requires no shuffle, regardless of dealer size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.forecasting.batches import map_series
from sparecast.forecasting.models import CANDIDATE_MODELS
from sparecast.forecasting.predict import assigned_forecast_arrays
from sparecast.forecasting.validation import fold_fits, forecast_errors
from sparecast.functions.measures import TOLERANCE, array_mean, denoise
from sparecast.settings import SERIES_KEY

SMOOTHING_WEIGHTS = np.arange(1, 100) / 100


def with_best_models(
    series: DataFrame,
    models: Sequence[str] = CANDIDATE_MODELS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Assign each series the `model` with the lowest `validation_mae` over its `fold_count` folds.

    Ties are broken by model name in ascending order. Series with no folds fall back to `last`.
    """
    models = sorted(models)

    def cross_validate(history, params):
        folds = fold_fits(history, params["horizon"])
        fold_maes = [
            abs(forecast_errors(fit, actual, models)).mean(axis=1)
            for fit, actual in folds
        ]
        maes = np.mean(fold_maes, axis=0) if fold_maes else history[:0]
        yield {"fold_count": len(fold_maes), "maes": maes}

    passthrough_cols = [*keep, *SERIES_KEY, "origin", "horizon", "history", "actual"]
    validated = map_series(
        series,
        cross_validate,
        "fold_count int, maes array<double>",
        passthrough_cols,
        ["horizon"],
    )
    near_best = F.transform("maes", lambda mae: mae <= F.array_min("maes") + TOLERANCE)
    return validated.withColumn(
        "winner", (F.array_position(near_best, True) - 1).cast("int")
    ).withColumns(
        {
            "model": F.coalesce(F.get(F.lit(models), "winner"), F.lit("last")),
            "validation_mae": denoise(F.get("maes", "winner")),
        }
    )


def pick_best_models(
    series: DataFrame, models: Sequence[str] = CANDIDATE_MODELS
) -> DataFrame:
    """Return the models selected by `with_best_models`, each with its MAE on the `actual` holdout weeks."""
    selected = with_best_models(series, models)
    forecasts = assigned_forecast_arrays(
        selected, keep=["fold_count", "validation_mae", "actual"]
    )
    abs_errors = F.transform(
        "actual", lambda actual, step: F.abs(actual - F.col("forecast_qty")[step])
    )
    scored = forecasts.select(
        *SERIES_KEY,
        "origin",
        "fold_count",
        "model",
        "validation_mae",
        array_mean(abs_errors).alias("holdout_mae"),
    )
    return scored.withColumn("holdout_mae", denoise(F.col("holdout_mae")))


def tune_smoothing(series: DataFrame) -> DataFrame:
    """Return each series' smoothing weight with the lowest one-step-ahead SSE, and the resulting final level."""

    def search_alpha(history, _):
        levels = history[:1].repeat(len(SMOOTHING_WEIGHTS), axis=0)
        sse = np.zeros_like(levels)
        for observed in history[1:]:
            errors = observed - levels
            sse += errors * errors
            levels += errors * SMOOTHING_WEIGHTS[:, None]
        best = sse.argmin(axis=0), np.arange(history.shape[1])
        yield {
            "week_count": len(history),
            "alpha": SMOOTHING_WEIGHTS[best[0]],
            "sse": sse[best],
            "next_qty": levels[best],
        }

    return map_series(
        series,
        search_alpha,
        "week_count int, alpha double, sse double, next_qty double",
        SERIES_KEY,
    )

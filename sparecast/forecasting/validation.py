"""Rolling-origin validation: ten accuracy metrics per model, combined into a weighted score.

Models are compared within groups defined by `group_keys`, such as dealer and origin, whose series share a calendar.
Each task computes partial loss sums and Spark merges them, so a group never has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparecast.forecasting.batches import reduce_series
from sparecast.forecasting.fitting import BLEND_SEPARATOR, TRANSFORM_SEPARATOR, Fit
from sparecast.forecasting.models import CANDIDATE_MODELS
from sparecast.forecasting.splits import MAX_FOLDS, fold_lengths, with_histories
from sparecast.functions.measures import TOLERANCE
from sparecast.settings import Bounds, MetricWeights

METRICS = (
    "smape",
    "mae",
    "rmse",
    "made",
    "mage",
    "mle",
    "imle",
    "spl",
    "containment",
    "contour",
)
# Models are scored in batches. Above this many forecast values, the intermediate arrays no longer fit in the CPU cache.
_MAX_SCORED_CELLS = 12_000


def _zero_rounding_noise(difference: np.ndarray) -> np.ndarray:
    """Set floating-point rounding noise to 0, in place."""
    difference *= abs(difference) > TOLERANCE
    return difference


def fold_fits(
    history: np.ndarray,
    horizon: int,
    num_folds: int = MAX_FOLDS,
    bounds: Bounds = Bounds(),
) -> Iterator[tuple[Fit, np.ndarray]]:
    """Yield `(fit, actual)` for each fold, latest first. Each fit uses only that fold's training weeks."""
    for training_weeks in fold_lengths(len(history), horizon, num_folds):
        yield Fit(history[:training_weeks], horizon, bounds), history[
            training_weeks : training_weeks + horizon
        ]


def forecast_errors(fit: Fit, actual: np.ndarray, models: Sequence[str]) -> np.ndarray:
    """Return actuals minus post-processed forecasts, indexed by model, step and series."""
    return actual - np.stack([fit.finished(model)[0] for model in models])


def _pinball_loss(actual: np.ndarray, bound: np.ndarray, quantile: float) -> np.ndarray:
    """Compute the pinball loss of a prediction interval bound at the given quantile."""
    loss = _zero_rounding_noise(actual - bound)
    negative_error = np.minimum(loss, 0.0)
    loss *= quantile
    loss -= negative_error
    return loss


def _changes(values: np.ndarray, last_observed: np.ndarray) -> np.ndarray:
    """Compute week-over-week differences, starting from `last_observed`, the final training week."""
    changes = np.empty_like(values)
    np.subtract(values[..., 0, :], last_observed, out=changes[..., 0, :])
    np.subtract(values[..., 1:, :], values[..., :-1, :], out=changes[..., 1:, :])
    return changes


def _loss_sums(
    fit: Fit, actual: np.ndarray, models: Sequence[str], metrics: Sequence[str]
) -> np.ndarray:
    """Sum losses across series, indexed by metric, model and step. `mage` stays signed until all series are summed."""
    lower_q, upper_q = fit.bounds.quantiles
    actual_change = _changes(actual, fit.history[-1])
    abs_actual = abs(actual)
    is_increase = actual_change > 0
    is_decrease = actual_change < 0
    mean_abs_change = abs(fit.changes).mean(axis=0)
    pinball_weight = 0.5 / np.where(mean_abs_change > 0, mean_abs_change, 1)

    def sum_batch_losses(model_batch: Sequence[str]) -> list[np.ndarray]:
        forecast, lower, upper = fit.finished_together(model_batch)
        error = _zero_rounding_noise(actual - forecast)
        change = _zero_rounding_noise(_changes(forecast, fit.history[-1]))
        abs_error = abs(error)
        loss_fns = {
            "smape": lambda: 200
            * abs_error
            / np.maximum(abs_actual + forecast, TOLERANCE),
            "mae": lambda: abs_error,
            "rmse": lambda: np.sqrt((error * error).mean(axis=1, keepdims=True)).repeat(
                fit.horizon, axis=1
            ),
            "made": lambda: abs(_zero_rounding_noise(actual_change - change)),
            "mage": lambda: error,
            "mle": lambda: np.where(error > 0, abs_error, np.log1p(abs_error)),
            "imle": lambda: np.where(error < 0, abs_error, np.log1p(abs_error)),
            "spl": lambda: (
                _pinball_loss(actual, lower, lower_q)
                + _pinball_loss(actual, upper, upper_q)
            )
            * pinball_weight,
            "containment": lambda: (actual - lower >= -TOLERANCE)
            & (actual - upper <= TOLERANCE),
            "contour": lambda: ((change > 0) == is_increase)
            & ((change < 0) == is_decrease),
        }
        return [loss_fns[name]().sum(axis=2) for name in metrics]

    batch_size = max(1, _MAX_SCORED_CELLS // actual.size)
    return np.concatenate(
        [
            sum_batch_losses(models[i : i + batch_size])
            for i in range(0, len(models), batch_size)
        ],
        axis=1,
    )


def validate(
    series: DataFrame,
    group_keys: Sequence[str],
    num_folds: int = MAX_FOLDS,
    metrics: Sequence[str] = METRICS,
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Compute per-group metrics and the forecast count (`tested`) for each model in the array column `models`.

    `dealer_series` is the number of series in a row's group. Groups with too little history for a fold are omitted.
    With e = actual - forecast, averaged over test weeks, series and folds:

    * `smape`, `mae` and `rmse`; the RMSE square root is taken per series and fold
    * `made`: error of the week-over-week changes; `contour`: fraction of changes with the correct sign
    * `mage`: error of the group's weekly total
    * `mle`: |e| for under-forecasts, ln(1+|e|) otherwise; `imle`: the reverse
    * `spl`: pinball loss of the interval bounds, divided by the series' mean absolute change in training
    * `containment`: fraction of actuals within the prediction interval
    """

    def sum_losses(history, shared):
        models = shared["models"]
        series_count = history.shape[1]
        fits = fold_fits(history, shared["horizon"], num_folds, bounds)
        fold_losses = [_loss_sums(fit, actual, models, metrics) for fit, actual in fits]
        if not fold_losses:
            return
        sums, weeks_per_row = np.concatenate(fold_losses, axis=2), 1
        if series_count == shared["dealer_series"]:
            # This task holds the entire group, so its weekly totals are complete and can be aggregated locally.
            sums, weeks_per_row = abs(sums).sum(axis=2, keepdims=True), sums.shape[2]
        yield {
            "model": np.repeat(np.array(models, dtype=object), sums.shape[2]),
            "test_week": np.tile(np.arange(sums.shape[2]), len(models)),
            "weeks": weeks_per_row,
            "tested": weeks_per_row * series_count,
            **{name: values.ravel() for name, values in zip(metrics, sums)},
        }

    schema = ", ".join(
        [
            "model string, test_week int, weeks int, tested bigint",
            *(f"{m} double" for m in metrics),
        ]
    )
    mean_exprs = {name: f"sum({name}) / sum(tested)" for name in METRICS} | {
        "mage": "sum(abs(mage)) / sum(weeks)"
    }
    return (
        reduce_series(
            series,
            sum_losses,
            schema,
            by=group_keys,
            extra=["models", "horizon", "dealer_series"],
        )
        .groupBy(*group_keys, "model", "test_week", "weeks")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in ("tested", *metrics)))
        .groupBy(*group_keys, "model")
        .agg(
            *(F.expr(f"{mean_exprs[name]} AS {name}") for name in metrics),
            F.sum("tested").alias("tested"),
        )
    )


def rank_models(
    metrics_df: DataFrame,
    group_keys: Sequence[str],
    weights: MetricWeights = MetricWeights(),
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Add each model's `score` (lower is better) and its rank within the group as `position`.

    Each loss is normalized by the group's smallest positive loss for that metric before weighting. Runtime is
    approximated by the number of steps in a model, so that rankings do not depend on the hardware.
    """
    loss_exprs = {name: name for name in METRICS} | {
        "containment": f"abs(containment - {bounds.level})",
        "contour": "(1 - contour)",
        "runtime": f"(1 + length(model) - length(translate(model, '{TRANSFORM_SEPARATOR}{BLEND_SEPARATOR}', '')))",
    }
    partition_by = f"PARTITION BY {', '.join(group_keys)}"
    terms = ["0D"]
    for name, weight in weights._asdict().items():
        if weight:
            positive_loss = f"CASE WHEN {loss_exprs[name]} > {TOLERANCE} THEN {loss_exprs[name]} END"
            terms.append(
                f"{float(weight)}D * coalesce({positive_loss} / min({positive_loss}) OVER ({partition_by}), 0)"
            )
    scored_df = metrics_df.withColumn("score", F.expr(" + ".join(terms)))
    return scored_df.withColumn(
        "position",
        F.expr(f"row_number() OVER ({partition_by} ORDER BY round(score, 6), model)"),
    )


def rank_candidates(
    series: DataFrame,
    group_keys: Sequence[str],
    models: Sequence[str] = CANDIDATE_MODELS,
) -> DataFrame:
    """Validate the same models on all series, sparse or dense, and rank them within each group."""
    return rank_models(
        validate(
            with_histories(series).withColumn("models", F.lit(list(models))), group_keys
        ),
        group_keys,
    )


def shortlist(
    ranked_df: DataFrame, group_keys: Sequence[str], fraction: float = 0.5
) -> DataFrame:
    """Add a `shortlisted` flag that is true for the top `fraction` of each group's models."""
    model_count = F.count("*").over(Window.partitionBy(*group_keys))
    return ranked_df.withColumn(
        "shortlisted", F.col("position") <= F.ceil(model_count * fraction)
    )


def blend_top_models(
    ranked_df: DataFrame, group_keys: Sequence[str], top_n: int = 3
) -> DataFrame:
    """Return the ensemble `model` that averages each group's `top_n` models, with their names joined in rank order."""
    members = F.sort_array(F.collect_list(F.struct("position", "model")))["model"]
    return (
        ranked_df.filter(F.col("position") <= top_n)
        .groupBy(*group_keys)
        .agg(F.array_join(members, BLEND_SEPARATOR).alias("model"))
    )

"""Blend each dealer's candidate models by averaging the top models or fitting weights to validation errors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.forecasting.batches import reduce_series
from sparecast.forecasting.models import CANDIDATE_MODELS
from sparecast.forecasting.predict import assign_models, assigned_forecasts
from sparecast.forecasting.search import DEALER_ORIGIN
from sparecast.forecasting.validation import (
    blend_top_models,
    fold_fits,
    forecast_errors,
    rank_candidates,
)
from sparecast.functions.measures import denoise

# The solver enumerates every subset of the models, so its cost grows exponentially.
_MAX_BLENDED_MODELS = 12
# Ridge regularization makes the optimum unique, and thus deterministic, when models are interchangeable.
_RIDGE = 1e-9


def with_best_blend(
    series: DataFrame, models: Sequence[str] = CANDIDATE_MODELS, top_k: int = 3
) -> DataFrame:
    """Set `model` to the average of the dealer's `top_k` models, or `last` if the dealer has no validation fold."""
    return assign_models(
        series,
        blend_top_models(
            rank_candidates(series, DEALER_ORIGIN, models), DEALER_ORIGIN, top_k
        ),
    )


def forecast_best_blend(
    series: DataFrame, models: Sequence[str] = CANDIDATE_MODELS, top_k: int = 3
) -> DataFrame:
    """Forecast with the blends selected by `with_best_blend`."""
    return assigned_forecasts(with_best_blend(series, models, top_k))


def solve_min_mse_weights(error_products: np.ndarray) -> np.ndarray:
    """Return non-negative weights that sum to 1 and minimize w'Pw, where P holds the mean error cross-products.

    The optimum equals the unconstrained optimum for some subset of the models, so solving all subsets in one
    batch and selecting the best feasible solution is exact.
    """
    rmse = np.sqrt(np.diag(error_products))
    has_zero_error = rmse < 1e-6
    if has_zero_error.any():
        return has_zero_error / has_zero_error.sum()
    num_models = len(rmse)
    subsets = (np.arange(1, 2**num_models)[:, None] >> np.arange(num_models)) & 1
    correlations = error_products / np.outer(rmse, rmse)
    systems = correlations * subsets[:, :, None] * subsets[
        :, None, :
    ] + _RIDGE * np.eye(num_models)
    solutions = np.linalg.solve(systems, (subsets / rmse)[:, :, None])[:, :, 0] / rmse
    # Before normalization, each solution sums to the reciprocal of its MSE.
    precision = np.where((solutions >= 0).all(axis=1), solutions.sum(axis=1), 0)
    best_index = precision.argmax()
    return abs(solutions[best_index]) / precision[best_index]


def _solve_blends(flat_products: pd.Series) -> pd.DataFrame:
    blends = []
    for flat_matrix in flat_products:
        error_products = flat_matrix.reshape(round(len(flat_matrix) ** 0.5), -1)
        weights = solve_min_mse_weights(error_products)
        blends.append(
            (
                np.diag(error_products),
                weights,
                max(weights @ error_products @ weights, 0.0),
            )
        )
    return pd.DataFrame(blends, columns=["model_mse", "weight", "blend_mse"])


def fit_blend_weights(
    series: DataFrame, models: Sequence[str] = CANDIDATE_MODELS
) -> DataFrame:
    """Fit blend weights that minimize validation MSE, returning one row per dealer, origin and model.

    A blend's squared error depends only on the summed cross-products of its models' errors. Spark aggregates
    these over all series, leaving a small optimization problem per dealer.
    """
    if len(models) > _MAX_BLENDED_MODELS:
        raise ValueError(f"at most {_MAX_BLENDED_MODELS} models can be blended")

    def sum_error_products(history, group_values):
        fold_errors = [
            forecast_errors(fit, actual, models)
            for fit, actual in fold_fits(history, group_values["horizon"])
        ]
        if fold_errors:
            errors = np.hstack(fold_errors).reshape(len(models), -1)
            yield {
                "cells": errors.shape[1],
                "products": (errors @ errors.T).reshape(-1, 1),
            }

    means_sql = ", ".join(
        f"sum(products[{index}]) / sum(cells)" for index in range(len(models) ** 2)
    )
    solve_udf = F.pandas_udf(
        _solve_blends, "model_mse array<double>, weight array<double>, blend_mse double"
    )
    sorted_series = series.sortWithinPartitions(*DEALER_ORIGIN, "part_no")
    blends = (
        reduce_series(
            sorted_series,
            sum_error_products,
            "cells bigint, products array<double>",
            DEALER_ORIGIN,
            ["horizon"],
        )
        .groupBy(*DEALER_ORIGIN)
        .agg(F.expr(f"array({means_sql}) AS products"))
        .select(*DEALER_ORIGIN, solve_udf("products").alias("blend"))
    )
    return blends.select(
        "*", F.posexplode(F.lit(list(models))).alias("index", "model")
    ).select(
        *DEALER_ORIGIN,
        "model",
        denoise(F.get("blend.model_mse", "index")).alias("model_mse"),
        F.get("blend.weight", "index").alias("weight"),
        denoise(F.col("blend.blend_mse")).alias("blend_mse"),
    )

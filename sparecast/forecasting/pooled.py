"""A pooled regression model for all series in the network, trained with Spark MLlib.

The target is future demand minus a series' last value, and the features are its monthly, quarterly and yearly levels
minus that same value. Since all of these are differences and there is no intercept, one set of coefficients fits parts
at any demand scale.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.forecasting.batches import map_series
from sparecast.functions.calendar import add_weeks
from sparecast.settings import SERIES_KEY

_LEVEL_WEEKS = (4, 13, 52)


def _interquartile_mean(values: np.ndarray) -> np.ndarray:
    """Return the mean of the middle 50% of the values, which is robust to outliers."""
    trim = len(values) // 4
    return np.sort(values, axis=0)[trim : len(values) - trim].mean(axis=0)


def _build_features(history: np.ndarray) -> np.ndarray:
    """Return each level minus the last value, or zeros if the last month was constant (e.g. at a closed dealer)."""
    has_changed = np.ptp(history[-_LEVEL_WEEKS[0] :], axis=0) > 0
    return (
        np.array(
            [
                _interquartile_mean(history[-weeks:]) - history[-1]
                for weeks in _LEVEL_WEEKS
            ]
        )
        * has_changed
    )


def training_examples(series: DataFrame) -> DataFrame:
    """Build one example per window of `horizon` weeks, so each week except a series' first is a target exactly once."""

    def generate_examples(history, params):
        for end in range(len(history), 1, -params["horizon"]):
            cutoff = max(end - params["horizon"], 1)
            last = history[cutoff - 1]
            features = _build_features(history[:cutoff])
            # Weight examples inversely to series scale so that a few high-volume parts do not dominate the fit.
            weight = (end - cutoff) / (1 + abs(last) + abs(features).max(axis=0))
            yield {
                "features": features,
                "label": history[cutoff:end].mean(axis=0) - last,
                "weight": weight,
            }

    examples = map_series(
        series,
        generate_examples,
        "features array<double>, label double, weight double",
        keep=[],
        by=["horizon"],
    )
    # Without an intercept, an example whose features are all 0 has no effect on the fit.
    informative = examples.filter(
        "array_min(features) != 0 OR array_max(features) != 0"
    )
    return informative.withColumn("features", array_to_vector(F.col("features")))


def train_pooled_model(series: DataFrame) -> PipelineModel:
    """Fit the model on every series' `history`. If there are no informative examples, it predicts no change."""
    examples = training_examples(series).persist()
    try:
        if examples.count() == 0:
            stage = SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")
        else:
            stage = LinearRegression(
                solver="normal", fitIntercept=False, weightCol="weight"
            )
        return Pipeline(stages=[stage]).fit(examples)
    finally:
        examples.unpersist()


def pooled_forecasts(model: PipelineModel, series: DataFrame) -> DataFrame:
    """Return the model's forecast per series and week, with the last observed value and the `actual` holdout value."""

    def extract_features(history, _):
        yield {"features": _build_features(history)}

    series = series.withColumn("last_qty", F.element_at("history", -1))
    passthrough_cols = [*SERIES_KEY, "origin", "horizon", "actual", "last_qty"]
    featurized = map_series(
        series, extract_features, "features array<double>", passthrough_cols
    )
    predictions = model.transform(
        featurized.withColumn("features", array_to_vector(F.col("features")))
    ).select(
        *passthrough_cols,
        F.greatest(F.col("last_qty") + F.col("prediction"), F.lit(0.0)).alias(
            "predicted_qty"
        ),
    )
    return predictions.withColumn(
        "step", F.explode(F.sequence(F.lit(1), "horizon"))
    ).select(
        *SERIES_KEY,
        add_weeks("origin", F.col("step")).alias("week_end"),
        F.try_element_at("actual", F.col("step")).alias("order_qty"),
        "last_qty",
        "predicted_qty",
    )

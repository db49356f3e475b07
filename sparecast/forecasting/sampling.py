"""Estimate a dealer's forecast error from a priority sample of its series (Duffield et al., 2007).

Most of the volume and error come from a few parts that a uniform sample usually misses. Here a series' inclusion
probability grows with its size, and its error is weighted by the inverse probability, so estimated totals are unbiased.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.forecasting.batches import map_series
from sparecast.forecasting.fitting import check_model
from sparecast.forecasting.models import CANDIDATE_MODELS
from sparecast.forecasting.splits import with_histories
from sparecast.forecasting.validation import fold_fits, forecast_errors
from sparecast.functions.calendar import weeks_between
from sparecast.functions.measures import array_sum
from sparecast.operators.ranking import top_n_per_group
from sparecast.settings import SERIES_KEY

_HASH_BUCKETS = 1 << 53


def priority_sample(
    series: DataFrame,
    group_cols: Sequence[str],
    weight: Column,
    size: int,
    seed: int = 0,
) -> DataFrame:
    """Sample at most `size` series per group, each with an `inclusion_weight` to multiply its values by.

    A series' priority is its `weight`, which must be positive, divided by a uniform value hashed from its key, group
    and the seed. The sample is therefore independent of row order and other groups. Groups of at most `size` series are
    kept in full, with weight 1. Each task emits only its top series, which avoids skew from large groups.
    """
    if size < 2:
        raise ValueError("a sample needs at least two series")
    uniform = (
        F.pmod(F.xxhash64(F.lit(seed), *group_cols, *SERIES_KEY), _HASH_BUCKETS) + 1
    ) / _HASH_BUCKETS
    validated_weight = F.when(weight > 0, weight).otherwise(
        F.raise_error("a series' weight must be positive")
    )
    weighted = series.withColumn("_weight", validated_weight).withColumn(
        "_priority", F.col("_weight") / uniform
    )
    top_series = top_n_per_group(
        weighted, group_cols, [F.desc("_priority"), *map(F.col, SERIES_KEY)], size + 1
    )
    threshold = F.max(F.when(F.col("position") > size, F.col("_priority"))).over(
        Window.partitionBy(*group_cols)
    )
    sampled = top_series.withColumn(
        "inclusion_weight", F.greatest(threshold / F.col("_weight"), F.lit(1.0))
    )
    return sampled.filter(F.col("position") <= size).drop(
        "position", "_weight", "_priority"
    )


def estimate_validation_errors(
    sparse: DataFrame,
    size: int = 200,
    models: Sequence[str] = CANDIDATE_MODELS,
    seed: int = 0,
) -> DataFrame:
    """Estimate the validation MAE over all series per dealer, origin and model, from a sample of `size` series.

    Returns `sampled_series`, `mae` and its `standard_error`, which is 0 when every series is sampled. Series are
    weighted by the absolute deviation of their sales through the origin from their gap fill value. Only sampled series
    are gap-filled and forecast. Dealers with too little history for a fold are omitted.
    """
    for model in models:
        check_model(model)

    def cross_validate(history, params):
        errors = [
            abs(forecast_errors(*fold, models)).mean(axis=1)
            for fold in fold_fits(history, params["horizon"])
        ]
        if errors:
            yield from (
                {"model": model, "error": error}
                for model, error in zip(models, sum(errors) / len(errors))
            )

    group_cols = ["dealer_id", "origin"]
    holdout_weeks = F.size("traded") - 1 - weeks_between("first_week", "origin")
    train_sales = F.filter("sales", lambda sale: sale["age"] >= holdout_weeks)
    total_deviation = array_sum(
        F.transform(train_sales, lambda sale: F.abs(sale["units"] - F.col("gap_qty")))
    )
    sampled = with_histories(
        priority_sample(sparse, group_cols, total_deviation + 1, size, seed)
    )
    passthrough_cols = [*group_cols, "dealer_series", "inclusion_weight"]
    errors = map_series(
        sampled,
        cross_validate,
        "model string, error double",
        passthrough_cols,
        ["horizon"],
    )
    error_share = F.col("error") / F.col("dealer_series")
    weight = F.col("inclusion_weight")
    return errors.groupBy(*group_cols, "model").agg(
        F.count("*").alias("sampled_series"),
        F.sum(error_share * weight).alias("mae"),
        F.sqrt(F.sum(error_share * error_share * weight * (weight - 1))).alias(
            "standard_error"
        ),
    )

"""Weekly forecast accuracy metrics and the reports derived from them.

Each run is evaluated on one month. Actuals are filtered by order date and forecasts by week-ending Sunday, so the
first week may be partial. Only weeks with both a forecast and a sale are scored, which overstates accuracy when
forecast demand does not occur; `strict_accuracy` includes those weeks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.calendar import (
    month_label,
    week_end,
    weeks_between,
    in_date_range,
)
from sparecast.functions.measures import look_up, mape, percent, smape, total
from sparecast.operators.demand import filter_to_forecast_period, weekly_demand
from sparecast.operators.ranking import top_n_per_group
from sparecast.operators.segmentation import CLASSES, UNCLASSIFIED, class_code
from sparecast.settings import BACKTEST_RUNS, SERIES_KEY, WEEK_KEY, DateRange, Run
from sparecast.sources.scratch import materialize

DEALER_MONTH_KEY = ("dealer_id", "month")
_SCORED_WEEK_KEY = [*WEEK_KEY, "month"]


def weekly_actuals(
    demand: DataFrame, runs: Sequence[Run] = BACKTEST_RUNS, whole_weeks: bool = False
) -> DataFrame:
    """Aggregate daily demand in the runs' evaluation months by series, week and month.

    With `whole_weeks`, each day is assigned to the month of its week-ending Sunday, consistent with forecasts.
    """
    date_col = "week_end" if whole_weeks else "order_date"
    return (
        demand.withColumn("week_end", week_end("order_date"))
        .filter(
            reduce(
                or_,
                (
                    in_date_range(date_col, DateRange.of_month(run.month))
                    for run in runs
                ),
            )
        )
        .groupBy(*WEEK_KEY, month_label(date_col).alias("month"))
        .agg(F.sum("order_qty").alias("order_qty"))
    )


def forecasts_to_score(
    forecasts: DataFrame, runs: Sequence[Run] = BACKTEST_RUNS
) -> DataFrame:
    """Filter each run's forecasts to weeks ending in its evaluation month, and add the `month` column."""
    if len({run.month for run in runs}) < len(runs):
        raise ValueError("each run must be scored on a month of its own")
    month = look_up(F.col("run"), {run.name: run.month for run in runs})
    return forecasts.withColumn("month", month).filter(
        month_label("week_end") == F.col("month")
    )


def monthly_forecasts(forecasts: DataFrame) -> DataFrame:
    """Count forecast weeks and sum units by dealer, run, part and month of the week-ending Sunday."""
    return forecasts.groupBy(
        "dealer_id", "run", "part_no", month_label("week_end").alias("month")
    ).agg(
        F.count("*").cast("int").alias("week_count"),
        F.sum("predicted_qty").alias("predicted_qty"),
    )


def match_weeks(
    forecasts: DataFrame,
    actuals: DataFrame,
    extra_keys: Sequence[str] = (),
    keep_unsold: bool = False,
) -> DataFrame:
    """Inner join actuals and forecasts by part-week. `extra_keys` lists additional join keys.

    With `keep_unsold`, forecast weeks without sales are also retained, with an actual of 0.
    """
    if keep_unsold:
        return _join_weeks(actuals, forecasts, "right", extra_keys).fillna(
            0, ["order_qty"]
        )
    return _join_weeks(actuals, forecasts, "inner", extra_keys)


def _join_weeks(
    actuals: DataFrame, forecasts: DataFrame, how: str, extra_keys: Sequence[str] = ()
) -> DataFrame:
    join_keys = [*extra_keys, *_SCORED_WEEK_KEY]
    # Force a sort-merge join: Spark estimates one row per sheet, not per cell, and would broadcast the forecasts.
    return actuals.join(
        forecasts.select(*join_keys, "predicted_qty").hint("merge"), join_keys, how
    )


def with_errors(df: DataFrame) -> DataFrame:
    """Add the percentage errors of `predicted_qty` against `order_qty`."""
    actual = F.col("order_qty")
    forecast = F.col("predicted_qty")
    return df.withColumns(
        {"mape": mape(actual, forecast), "smape": smape(actual, forecast)}
    )


def score_months(matched: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Compute errors on each part's monthly total. Weekly over- and under-forecasts can cancel out."""
    return with_errors(
        matched.groupBy(*extra_keys, *SERIES_KEY, "month").agg(
            F.sum("order_qty").alias("order_qty"),
            F.sum("predicted_qty").alias("predicted_qty"),
        )
    )


def with_classes(df: DataFrame, segments: DataFrame) -> DataFrame:
    """Add each part's three class columns, which are null for unclassified parts."""
    return df.join(segments.select(*SERIES_KEY, *CLASSES), list(SERIES_KEY), "left")


def mean_errors() -> list[Column]:
    """Return aggregate expressions for mean MAPE and sMAPE, weighting parts equally regardless of volume."""
    return [F.avg("mape").alias("mean_mape"), F.avg("smape").alias("mean_smape")]


def summarize_scores(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate scored part counts, actual units and mean errors by `keys`."""
    return scores.groupBy(*keys).agg(
        F.count("*").alias("scored_parts"),
        F.sum("order_qty").alias("order_qty"),
        *mean_errors(),
    )


def errors_by_month(scores: DataFrame) -> DataFrame:
    """Compute mean errors per dealer and month over all scored parts."""
    return scores.groupBy(*DEALER_MONTH_KEY).agg(
        F.count("*").alias("scored_parts"), *mean_errors()
    )


def errors_by_class_code(classified: DataFrame) -> DataFrame:
    """Aggregate parts, units and mean errors by dealer, month and class pair, grouping unclassified parts together."""
    labeled = classified.withColumn("class_code", class_code()).fillna(
        UNCLASSIFIED, ["class_code", "part_type"]
    )
    return labeled.groupBy(*DEALER_MONTH_KEY, "class_code", "part_type").agg(
        F.count("*").alias("scored_parts"),
        *(F.sum(name).alias(name) for name in ("order_qty", "predicted_qty")),
        *mean_errors(),
    )


def interval_coverage(
    forecasts: DataFrame, demand: DataFrame, panel_weeks: DataFrame
) -> DataFrame:
    """Measure how often raw weekly demand is below, within or above the prediction interval, per dealer and origin.

    `panel_containment` is the coverage rate for the cleaned, imputed weeks that the models are trained on.
    """
    actuals = weekly_demand(filter_to_forecast_period(demand, forecasts))
    imputed = panel_weeks.select(*WEEK_KEY, F.col("order_qty").alias("panel_qty"))
    joined = (
        forecasts.join(actuals, list(WEEK_KEY), "left")
        .join(imputed, list(WEEK_KEY), "left")
        .fillna(0, ["order_qty"])
    )
    actual = F.col("order_qty")
    lower = F.col("lower_qty")
    upper = F.col("upper_qty")
    return joined.groupBy("dealer_id", "origin").agg(
        F.count("*").alias("interval_count"),
        F.sum(actual).alias("order_qty"),
        F.count_if(actual < lower).alias("below_count"),
        F.count_if(actual > upper).alias("above_count"),
        (F.count_if(actual.between(lower, upper)) / F.count("*")).alias("containment"),
        (F.count_if(F.col("panel_qty").between(lower, upper)) / F.count("*")).alias(
            "panel_containment"
        ),
        F.avg(upper - lower).alias("mean_width"),
    )


def _cross_tab(
    classified: DataFrame, class_col: str, measures: Sequence[str], agg_func: Callable
) -> DataFrame:
    """Build `<class>_<measure>` columns with conditional aggregation, which needs one shuffle versus two for a pivot."""
    agg_exprs = [
        agg_func(F.when(F.col(class_col) == label, F.col(measure))).alias(
            f"{label.lower()}_{measure}"
        )
        for measure in measures
        for label in CLASSES[class_col]
    ]
    return (
        classified.filter(F.col(class_col).isNotNull())
        .groupBy(*DEALER_MONTH_KEY)
        .agg(*agg_exprs)
    )


def errors_by_class(classified: DataFrame, class_col: str) -> DataFrame:
    """Compute mean errors per dealer and month, pivoted on `abc_class`, `fms_class` or `part_type`."""
    return _cross_tab(classified, class_col, ("mape", "smape"), F.avg)


def volume_by_value_class(classified: DataFrame, threshold: float = 10) -> DataFrame:
    """Sum actual and predicted units per dealer, month and ABC class, for parts where both exceed `threshold`."""
    high_volume = classified.filter(
        (F.col("order_qty") > threshold) & (F.col("predicted_qty") > threshold)
    )
    return _cross_tab(high_volume, "abc_class", ("order_qty", "predicted_qty"), F.sum)


def top_absolute_errors(
    scores: DataFrame, segments: DataFrame, n: int = 10
) -> DataFrame:
    """Return the `n` parts with the largest absolute error per dealer and month, with their part type."""
    errors = scores.withColumn("miss_qty", F.col("predicted_qty") - F.col("order_qty"))
    top_errors = top_n_per_group(
        errors, DEALER_MONTH_KEY, [F.abs("miss_qty").desc(), F.col("part_no")], n
    )
    return with_classes(top_errors, segments).select(
        *DEALER_MONTH_KEY,
        "position",
        "part_no",
        "part_type",
        "order_qty",
        "predicted_qty",
        "miss_qty",
    )


def active_parts(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Count parts with positive actuals and parts with positive forecasts per dealer, month and week.

    Both inputs have one row per part at this grain, so row counts equal distinct part counts.
    """
    keys = (*DEALER_MONTH_KEY, "week_end")
    actual_parts = actuals.filter("order_qty > 0").select(
        *keys, F.lit(True).alias("sold")
    )
    forecast_parts = forecasts.filter("predicted_qty > 0").select(
        *keys, F.lit(False).alias("sold")
    )
    return (
        actual_parts.unionByName(forecast_parts)
        .groupBy(*keys)
        .agg(
            F.count_if("sold").alias("actual_parts"),
            F.count_if(~F.col("sold")).alias("forecast_parts"),
        )
    )


def weekly_totals(
    forecasts: DataFrame, actuals: DataFrame, segments: DataFrame
) -> DataFrame:
    """Sum actual and predicted units per dealer and week for matched and classified parts, plus total demand."""
    joined = _join_weeks(actuals, forecasts, "left")
    is_matched = F.col("predicted_qty").isNotNull()
    is_classified = is_matched & F.col("part_type").isNotNull()
    return (
        with_classes(joined, segments)
        .groupBy(*DEALER_MONTH_KEY, "week_end")
        .agg(
            F.count_if(is_matched).alias("matched_parts"),
            total(F.when(is_matched, F.col("order_qty"))).alias("order_qty"),
            total("predicted_qty").alias("predicted_qty"),
            total(F.when(is_classified, F.col("order_qty"))).alias(
                "classified_order_qty"
            ),
            total(F.when(is_classified, F.col("predicted_qty"))).alias(
                "classified_predicted_qty"
            ),
            total("order_qty").alias("all_order_qty"),
        )
        .filter("matched_parts > 0")
        .drop("month")
    )


def scoring_coverage(
    forecasts: DataFrame, actuals: DataFrame, segments: DataFrame
) -> DataFrame:
    """Aggregate part-weeks and units by dealer, month and `outcome` to show what the accuracy reports cover.

    `scored` rows are always included, and `unclassified` rows are included except in per-class reports. The reports
    exclude `unsold` (a forecast without a sale), `unforecast` (a sale without a forecast) and `month_end` (a sale
    after the month's last Sunday).
    """
    joined = _join_weeks(actuals, forecasts, "full")
    outcome = (
        F.when(F.col("order_qty").isNull(), "unsold")
        .when(month_label("week_end") != F.col("month"), "month_end")
        .when(F.col("predicted_qty").isNull(), "unforecast")
        .when(F.col("part_type").isNull(), "unclassified")
        .otherwise("scored")
    )
    return (
        with_classes(joined, segments)
        .groupBy(*DEALER_MONTH_KEY, outcome.alias("outcome"))
        .agg(
            F.count("*").alias("part_weeks"),
            *(total(name).alias(name) for name in ("order_qty", "predicted_qty")),
        )
    )


def strict_accuracy(
    forecasts: DataFrame, demand: DataFrame, runs: Sequence[Run] = BACKTEST_RUNS
) -> DataFrame:
    """Score all forecasts against raw demand by dealer, run and horizon, treating missing actuals as 0."""
    forecasts = materialize(forecasts)
    actual = F.coalesce("order_qty", F.lit(0.0))
    abs_error = F.abs(actual - F.col("predicted_qty"))
    origin = look_up(F.col("run"), {run.name: run.origin for run in runs})
    return (
        forecasts.join(
            weekly_demand(filter_to_forecast_period(demand, forecasts)),
            list(WEEK_KEY),
            "left",
        )
        .groupBy("dealer_id", "run", "week_end")
        .agg(
            weeks_between(origin, "week_end").alias("weeks_ahead"),
            F.count("*").alias("forecast_parts"),
            F.sum(actual).alias("order_qty"),
            F.sum("predicted_qty").alias("predicted_qty"),
            F.avg(abs_error).alias("mae"),
            percent(F.sum(abs_error), F.sum(F.abs(actual))).alias("wape"),
        )
    )

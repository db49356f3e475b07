"""Validate, clip and evaluate forecasts from an external planning system."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.functions.calendar import weeks_between
from sparecast.functions.cells import iso_or_compact_date, plain_number
from sparecast.functions.measures import array_mean, array_sum, look_up, smape
from sparecast.operators.accuracy import DEALER_MONTH_KEY
from sparecast.operators.demand import filter_to_forecast_period
from sparecast.settings import BACKTEST_RUNS, SERIES_KEY, Bounds, Run
from sparecast.sizing import ensure_min_parallelism
from sparecast.sources.scratch import materialize

FORECAST_KEY = (*SERIES_KEY, "origin", "week_end")
_DATES = ("origin", "week_end")
_QUANTITIES = ("predicted_qty", "lower_qty", "upper_qty")


def parse_planner_rows(raw_df: DataFrame) -> DataFrame:
    """Parse raw rows into typed columns, keeping the raw values in `cells` and setting `reason` on invalid rows."""
    parsed = ensure_min_parallelism(raw_df).select(
        *SERIES_KEY,
        *(iso_or_compact_date(F.col(name)).alias(name) for name in _DATES),
        *(plain_number(F.col(name)).alias(name) for name in _QUANTITIES),
        F.struct(*raw_df.columns).alias("cells"),
    )
    missing_key_errors = [
        F.when(F.coalesce(name, F.lit("")) == "", f"missing_{name}")
        for name in SERIES_KEY
    ]
    parse_errors = [
        F.when(F.col(name).isNull(), f"bad_{name}")
        for name in (*_DATES, "predicted_qty")
    ]
    return parsed.withColumn("reason", F.coalesce(*missing_key_errors, *parse_errors))


def _aggregate_by_key(valid_df: DataFrame) -> DataFrame:
    """Aggregate to one row per key, setting `unanimous` if all its rows have the same quantities (null-safe)."""
    consistency_checks = [
        (F.count(name) == 0)
        | ((F.count(name) == F.count("*")) & (F.min(name) == F.max(name)))
        for name in _QUANTITIES
    ]
    return valid_df.groupBy(*FORECAST_KEY).agg(
        *(F.min(name).alias(name) for name in _QUANTITIES),
        reduce(and_, consistency_checks).alias("unanimous"),
    )


def accepted_forecasts(parsed: DataFrame) -> DataFrame:
    """Deduplicate valid rows by dealer, part, origin and week, dropping keys with conflicting values."""
    return (
        _aggregate_by_key(parsed.filter("reason IS NULL"))
        .filter("unanimous")
        .drop("unanimous")
    )


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the raw values and `reason` for each row rejected by `accepted_forecasts`."""
    valid_df = parsed.filter("reason IS NULL")
    # Rebalancing the few conflicting keys adds a shuffle, but lets AQE split a skewed join partition.
    conflict_keys = (
        _aggregate_by_key(valid_df)
        .filter("NOT unanimous")
        .select(*FORECAST_KEY)
        .hint("rebalance")
    )
    conflicts = valid_df.join(conflict_keys, list(FORECAST_KEY), "semi").withColumn(
        "reason", F.lit("conflicting_values")
    )
    return (
        parsed.filter("reason IS NOT NULL")
        .unionByName(conflicts)
        .select("cells.*", "reason")
    )


def count_rejections(parsed: DataFrame) -> DataFrame:
    """Count rejected rows per dealer and reason, for reporting to the planning system's owners."""
    return (
        rejected_rows(parsed)
        .groupBy("dealer_id", "reason")
        .agg(F.count("*").alias("row_count"))
    )


def clip_to_history(
    forecasts: DataFrame, series: DataFrame, margin: float = Bounds.margin
) -> DataFrame:
    """Clip each forecast to its part's historical range as of the origin, widened by `margin` standard deviations.

    Results are floored at 0, which is the only bound for a part without history. Forecast weeks are grouped by
    series and origin so that each range is computed once.
    """
    origins = forecasts.groupBy(*SERIES_KEY, "origin").agg(
        F.collect_list(F.struct("week_end", "predicted_qty")).alias("weeks")
    )
    observed_weeks = F.greatest(weeks_between("first_week", "origin") + 1, F.lit(0))
    # Force a sort-merge join: Spark estimates one element per array and would otherwise broadcast the histories.
    histories = series.select(*SERIES_KEY, "first_week", "history").hint("merge")
    with_history = (
        origins.join(histories, list(SERIES_KEY), "left").withColumn(
            "known", F.slice("history", 1, observed_weeks)
        )
        # Subtract the first value to keep the variance numerically stable for large, nearly constant series.
        .withColumn(
            "shifted",
            F.transform("known", lambda qty: (qty - F.col("known")[0]).cast("double")),
        )
    )
    variance = array_mean(F.transform("shifted", lambda qty: qty * qty)) - F.pow(
        array_mean("shifted"), 2
    )
    tolerance = F.sqrt(F.greatest(variance, F.lit(0.0))) * margin
    bounds = with_history.withColumn("reach", tolerance).select(
        *SERIES_KEY,
        "origin",
        "weeks",
        F.coalesce(F.array_size("known"), F.lit(0)).alias("history_weeks"),
        (F.array_min("known") - F.col("reach")).alias("lowest"),
        (F.array_max("known") + F.col("reach")).alias("highest"),
    )
    clipped_qty = F.greatest(F.least("predicted_qty", "highest"), "lowest", F.lit(0.0))
    return bounds.select("*", F.inline("weeks")).select(
        *FORECAST_KEY,
        "history_weeks",
        "predicted_qty",
        clipped_qty.alias("bounded_qty"),
    )


def compare_with_saved(
    forecasts: DataFrame, matched: DataFrame, runs: Sequence[Run] = BACKTEST_RUNS
) -> DataFrame:
    """Compare planner and saved forecast accuracy per dealer and month, on matched part-weeks present in both."""
    planner_forecasts = forecasts.select(
        *FORECAST_KEY, F.col("predicted_qty").cast("bigint").alias("planner_qty")
    )
    part_totals = (
        matched.withColumn(
            "origin", look_up(F.col("month"), {run.month: run.origin for run in runs})
        )
        .join(planner_forecasts, list(FORECAST_KEY))
        .groupBy(*SERIES_KEY, "month")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("order_qty", "predicted_qty", "planner_qty")
            )
        )
    )
    actual = F.col("order_qty")
    saved = F.col("predicted_qty")
    planner = F.col("planner_qty")
    return part_totals.groupBy(*DEALER_MONTH_KEY).agg(
        F.count("*").alias("compared_parts"),
        F.avg(smape(actual, saved)).alias("saved_smape"),
        F.avg(smape(actual, planner)).alias("planner_smape"),
        F.count_if(F.abs(actual - saved) < F.abs(actual - planner)).alias("saved_wins"),
        F.count_if(F.abs(actual - planner) < F.abs(actual - saved)).alias(
            "planner_wins"
        ),
    )


def interval_quality(forecasts: DataFrame, demand: DataFrame) -> DataFrame:
    """Measure how often raw demand fell below, within and above the prediction intervals, per dealer and origin.

    Planner weeks need not end on a Sunday, so each interval is compared with the seven days ending on its `week_end`.
    """
    valid_df = materialize(forecasts.filter("lower_qty <= upper_qty"))
    sales = (
        filter_to_forecast_period(demand.filter("order_qty IS NOT NULL"), valid_df)
        .groupBy(*SERIES_KEY)
        .agg(F.collect_list(F.struct("order_date", "order_qty")).alias("days"))
    )
    days_in_week = F.filter(
        "days", lambda day: F.datediff("week_end", day["order_date"]).between(0, 6)
    )
    actual = F.zeroifnull(array_sum(days_in_week["order_qty"], "double"))
    intervals = valid_df.join(sales, list(SERIES_KEY), "left").withColumn(
        "order_qty", actual
    )
    is_below = F.col("order_qty") < F.col("lower_qty")
    is_above = F.col("order_qty") > F.col("upper_qty")
    return intervals.groupBy("dealer_id", "origin").agg(
        F.count("*").alias("interval_count"),
        F.count_if(is_below).alias("below_count"),
        F.count_if(is_above).alias("above_count"),
        (F.count_if(~is_below & ~is_above) / F.count("*")).alias("containment"),
        F.avg(F.col("upper_qty") - F.col("lower_qty")).alias("mean_width"),
    )

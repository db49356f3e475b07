"""Outlier detection on each part's daily demand using Tukey's fences.

Functions expect the output of `demand.demand_history`. A series has at most one row per day, so window size is
bounded by the date range regardless of the number of order lines. Missing days are not treated as zero demand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.operators.keys import salted_join
from sparecast.settings import SERIES_KEY

IQR_MULTIPLIER = 1.5


def fence_columns(reach: float = IQR_MULTIPLIER) -> dict[str, Column]:
    """Return lower and upper fence expressions from `q1` and `q3`, with `reach` as the IQR multiplier."""
    margin = (F.col("q3") - F.col("q1")) * reach
    return {"lower_fence": F.col("q1") - margin, "upper_fence": F.col("q3") + margin}


def quartile_columns(quartiles: Column) -> dict[str, Column]:
    """Unpack a quartile array into `q1`, `median` and `q3` columns."""
    return {name: quartiles[index] for index, name in enumerate(("q1", "median", "q3"))}


def is_inlier() -> Column:
    """Return a predicate that checks whether `order_qty` is within the fences, inclusive."""
    return F.col("order_qty").between(F.col("lower_fence"), F.col("upper_fence"))


def _exact_quartiles() -> Column:
    return F.percentile("order_qty", [0.25, 0.5, 0.75])


def series_fences(history: DataFrame, reach: float = IQR_MULTIPLIER) -> DataFrame:
    """Compute the day count, exact quartiles and fences for each series."""
    return (
        history.groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("day_count"), _exact_quartiles().alias("quartiles"))
        .withColumns(quartile_columns(F.col("quartiles")))
        .withColumns(fence_columns(reach))
        .drop("quartiles", "median")
    )


def with_fences(history: DataFrame, reach: float = IQR_MULTIPLIER) -> DataFrame:
    """Add per-series quartiles and fences to each row. Downstream per-series steps reuse this shuffle."""
    return (
        history.withColumn(
            "quartiles", _exact_quartiles().over(Window.partitionBy(*SERIES_KEY))
        )
        .withColumns(quartile_columns(F.col("quartiles")))
        .withColumns(fence_columns(reach))
        .drop("quartiles")
    )


def flag_inliers(history: DataFrame, reach: float = IQR_MULTIPLIER) -> DataFrame:
    """Add an `is_inlier` flag to each row."""
    return with_fences(history, reach).select(
        *history.columns, is_inlier().alias("is_inlier")
    )


def remove_outliers(history: DataFrame, reach: float = IQR_MULTIPLIER) -> DataFrame:
    """Drop rows outside their series' fences. Fences are not recomputed after removal."""
    return with_fences(history, reach).filter(is_inlier()).select(*history.columns)


def find_outliers(history: DataFrame, reach: float = IQR_MULTIPLIER) -> DataFrame:
    """Return rows outside their series' fences, along with the fence values."""
    return (
        with_fences(history, reach)
        .filter(~is_inlier())
        .select(*history.columns, "lower_fence", "upper_fence")
    )


def box_statistics(history: DataFrame) -> DataFrame:
    """Compute box plot statistics per series. Whiskers end at the outermost inliers, but never inside the box."""
    inlier_qty = F.when(is_inlier(), F.col("order_qty"))
    return (
        with_fences(history)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("day_count"),
            F.least(F.min(inlier_qty), F.first("q1")).alias("whisker_low"),
            *(F.first(name).alias(name) for name in ("q1", "median", "q3")),
            F.greatest(F.max(inlier_qty), F.first("q3")).alias("whisker_high"),
            F.count_if(~is_inlier()).alias("outlier_count"),
        )
    )


def pivot_outliers(outliers: DataFrame) -> DataFrame:
    """Pivot each dealer's outliers into a part-by-date matrix.

    Dates vary by dealer, so column labels and values are stored as parallel arrays (`dates` and `quantities`).
    """
    part_outliers = outliers.groupBy(*SERIES_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("order_date", "order_qty"))).alias(
            "by_date"
        )
    )
    dealer_dates = outliers.groupBy("dealer_id").agg(
        F.sort_array(F.collect_set("order_date")).alias("days")
    )
    return salted_join(part_outliers, dealer_dates, ["dealer_id"]).select(
        *SERIES_KEY,
        F.col("days").cast("array<string>").alias("dates"),
        F.transform("days", lambda day: F.try_element_at("by_date", day)).alias(
            "quantities"
        ),
    )

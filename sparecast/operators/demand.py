"""Daily and weekly demand aggregation from order lines and headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.functions.calendar import utc_day, week_end, in_date_range
from sparecast.functions.measures import total, whole_units
from sparecast.operators.keys import may_have_hot_keys
from sparecast.settings import DAY_KEY, ORDER_KEY, SERIES_KEY, DateRange
from sparecast.sizing import hint_shuffle_hash_if_small, repartition_by_input_size


def order_dates(headers: DataFrame) -> DataFrame:
    """Deduplicate headers to one row per order and date, recording the header count in `copies`.

    The count is used as a multiplier, avoiding join fan-out for orders with many lines and many duplicate headers.
    """
    return (
        headers.dropna(subset=ORDER_KEY)
        .groupBy(*ORDER_KEY, "order_date")
        .agg(F.count("*").alias("copies"))
    )


def join_order_dates(lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Enrich each line with its order's dealer and date, the `copies` multiplier and the resulting `units`.

    A line counts once per matching header. An unmatched line counts once, with a null dealer and date.
    Both join inputs come directly from a shuffle, so adaptive query execution (AQE) can split skewed partitions.
    """
    return lines.join(
        hint_shuffle_hash_if_small(dates), list(ORDER_KEY), "left"
    ).withColumns(
        {
            "dealer_id": F.expr("CASE WHEN copies IS NOT NULL THEN dealer_id END"),
            "copies": F.expr("coalesce(copies, 1)"),
            "units": F.expr("quantity * coalesce(copies, 1)"),
        }
    )


def aggregate_daily_demand(dated_lines: DataFrame) -> DataFrame:
    """Sum units per dealer, part and day, then round. The result is null if all line quantities are null."""
    return dated_lines.groupBy(*DAY_KEY).agg(
        whole_units(F.sum("units")).alias("order_qty")
    )


def repartition_by_series(df: DataFrame) -> DataFrame:
    """Repartition by series at half the usual partition size, as each task holds daily sums, windows and weekly sums."""
    return repartition_by_input_size(df, SERIES_KEY, density=2)


def daily_demand(
    lines: DataFrame, headers: DataFrame, by_series: bool = False
) -> DataFrame:
    """Compute ordered units per dealer, part and day.

    Set `by_series` when `demand_history` and per-series steps run downstream. Large inputs are then aggregated in the
    size-bounded partitions those steps use, so join tasks hold no aggregation state. The option is ignored if a
    skewed series may have too many lines for one task.
    """
    dated_lines = join_order_dates(lines, order_dates(headers))
    repartitioned = repartition_by_series(dated_lines) if by_series else dated_lines
    if repartitioned is dated_lines or may_have_hot_keys(lines, SERIES_KEY):
        return aggregate_daily_demand(dated_lines)
    # Recompute `units` after the shuffle: its two factors are cheaper to shuffle than the wide decimal product.
    return aggregate_daily_demand(
        repartitioned.withColumn("units", F.col("quantity") * F.col("copies"))
    )


def filter_by_orders(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Filter lines or headers to the given orders. The rebalance hint lets Spark split skewed partitions."""
    return df.join(
        orders.select(*ORDER_KEY).distinct().hint("rebalance"), list(ORDER_KEY), "semi"
    )


def weekly_arrivals(dated_lines: DataFrame) -> DataFrame:
    """Total dated lines and unrounded units per dealer and week, overall and for late arrivals after `week_end`."""
    is_late = utc_day("synced_at") > F.col("week_end")
    return (
        dated_lines.filter(F.col("order_date").isNotNull())
        .withColumn("week_end", week_end("order_date"))
        .groupBy("dealer_id", "week_end")
        .agg(
            F.sum("copies").alias("line_count"),
            total("units").alias("quantity"),
            total(F.when(is_late, F.col("copies"))).alias("late_count"),
            total(F.when(is_late, F.col("units"))).alias("late_quantity"),
        )
    )


def demand_history(demand: DataFrame, date_range: DateRange) -> DataFrame:
    """Filter daily demand to rows in `date_range` with a non-null dealer, part and quantity."""
    return demand.filter(in_date_range("order_date", date_range)).filter(
        "dealer_id IS NOT NULL AND part_no IS NOT NULL AND order_qty IS NOT NULL"
    )


def filter_to_forecast_period(demand: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Filter daily demand to the range of forecast weeks. The predicate is pushed down to the order header scan."""
    # Use epoch days, as subtracting from a forecast date could underflow Python's date range.
    bounds = forecasts.agg(
        F.unix_date(F.min("week_end")) - 6, F.unix_date(F.max("week_end"))
    ).first()
    return demand.filter(
        F.col("order_date").between(
            *(F.date_from_unix_date(F.lit(day)) for day in bounds)
        )
    )


def weekly_demand(demand: DataFrame) -> DataFrame:
    """Sum units per dealer, part and Monday-to-Sunday week. Weeks with no input rows are omitted."""
    return demand.groupBy(*SERIES_KEY, week_end("order_date").alias("week_end")).agg(
        total("order_qty").alias("order_qty")
    )

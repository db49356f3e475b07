"""Weekly demand rate forecasts for slow-moving parts, without imputing weeks that have no sales.

Croston's method (1972) smooths demand size and inter-demand interval separately. It overestimates all but smooth
demand, so the other patterns get the Syntetos-Boylan (2005) bias correction. Only weeks with a sale are needed,
so the panel's gaps are never filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.calendar import weeks_between
from sparecast.functions.measures import array_sum, denoise
from sparecast.operators.panel import Panel
from sparecast.settings import LATEST_RUN, SERIES_KEY, Run

# Classification thresholds, in hundredths: average demand interval (ADI) and squared coefficient of variation (CV^2).
RARE_INTERVAL, UNEVEN_VARIATION = 132, 49


def forecast_rates(
    panel: Panel, run: Run = LATEST_RUN, smoothing: float = 0.1
) -> DataFrame:
    """Return `demand_weeks`, `pattern`, weekly `forecast_qty` and `holdout_mae` for each series started by the origin.

    The pattern is `smooth`, `intermittent` (high ADI), `erratic` (high CV^2), `lumpy` (both) or `none`. The MAE covers
    the run's horizon up to the end of the panel, including returns and weeks without sales.
    """
    if not 0 < smoothing <= 1 or run.origin > panel.last_week:
        raise ValueError(
            "smoothing must be above 0 and at most 1, and the origin within the panel"
        )
    weeks = weeks_between("first_week", F.lit(run.origin)) + 1
    horizon = min(run.horizon, (panel.last_week - run.origin).days // 7)
    sales = F.expr(
        "transform(sales, sale -> struct(size(traded) - sale.age AS week, sale.units AS units))"
    )
    series = panel.compact.filter(F.col("first_week") <= run.origin).select(
        *SERIES_KEY,
        weeks.alias("weeks"),
        F.filter(
            sales, lambda sale: (sale["week"] <= weeks) & (sale["units"] > 0)
        ).alias("demands"),
        F.filter(sales, lambda sale: (sale["week"] - weeks).between(1, horizon))[
            "units"
        ].alias("withheld"),
    )
    classified = series.withColumn("demand_weeks", F.size("demands")).withColumn(
        "pattern", _classify_demand_pattern()
    )
    correction = F.when(F.col("pattern") == "smooth", 1.0).otherwise(1 - smoothing / 2)
    forecast = F.when(
        F.col("demand_weeks") > 0, _croston_rate(smoothing) * correction
    ).otherwise(0.0)
    rate = F.col("forecast_qty")
    abs_error_sum = array_sum(
        F.transform("withheld", lambda units: F.abs(units - rate)), "double"
    )
    mae = F.try_divide(
        abs_error_sum + (horizon - F.size("withheld")) * rate, F.lit(horizon)
    )
    return classified.withColumn("forecast_qty", forecast).select(
        *SERIES_KEY,
        "demand_weeks",
        "pattern",
        "forecast_qty",
        denoise(mae).alias("holdout_mae"),
    )


def _classify_demand_pattern() -> Column:
    """Classify demand by ADI and CV^2, using integer arithmetic to avoid rounding errors at the thresholds."""
    count = F.col("demand_weeks")
    dtype = "decimal(38,0)"
    units = F.col("demands.units").cast(f"array<{dtype}>")
    total = array_sum(units, dtype)
    sum_squares = array_sum(F.transform(units, lambda size: size * size), dtype)
    high_adi = 100 * F.col("weeks") >= RARE_INTERVAL * count
    high_cv2 = 100 * count * sum_squares >= (100 + UNEVEN_VARIATION) * total * total
    pattern = F.when(count == 0, "none").when(high_adi & high_cv2, "lumpy")
    return (
        pattern.when(high_adi, "intermittent")
        .when(high_cv2, "erratic")
        .otherwise("smooth")
    )


def _croston_rate(smoothing: float) -> Column:
    def make_state(size: Column, interval: Column, week: Column) -> Column:
        return F.struct(size, interval, week).cast(
            "struct<size: double, interval: double, week: int>"
        )

    def update_state(state: Column, sale: Column) -> Column:
        size = state["size"] + smoothing * (sale["units"] - state["size"])
        interval = state["interval"] + smoothing * (
            sale["week"] - state["week"] - state["interval"]
        )
        return make_state(size, interval, sale["week"])

    first_sale = F.get("demands", 0)
    remaining_sales = F.slice("demands", 2, F.size("demands"))
    initial_state = make_state(
        first_sale["units"], first_sale["week"], first_sale["week"]
    )
    return F.aggregate(
        remaining_sales,
        initial_state,
        update_state,
        lambda state: state["size"] / state["interval"],
    )

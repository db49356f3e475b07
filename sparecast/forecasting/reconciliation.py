"""Reconcile independent series, dealer, part and network forecasts so that all hierarchy levels add up.

The result is the non-negative weighted least-squares fit to the base forecasts, with each node weighted by the inverse
of its series count (structural scaling; Athanasopoulos et al., 2017). Dealers and parts form a grouped hierarchy rather
than a tree, so a top-down pass cannot solve it.

At the optimum, every total has an *offset*: its reconciled minus its base quantity, divided by its series count. Each
series' reconciled forecast is its base forecast minus the offsets of its three totals, floored at zero. Only the
offsets need solving for, so the series table is read but never rewritten. Each iteration joins the offsets to the
series, aggregates the resulting forecasts, and moves each offset towards the value they imply. This is gradient ascent
on the dual problem, whose curvature lies between 1 and 4 for any network. With Polyak momentum, each iteration
therefore reduces the error to about a third, regardless of data size or skew.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from sparecast.forecasting.models import CANDIDATE_MODELS
from sparecast.forecasting.per_series import with_best_models
from sparecast.forecasting.predict import assigned_forecast_arrays, explode_weeks
from sparecast.forecasting.splits import expand_by_run, with_histories
from sparecast.operators.keys import null_safe_join, salted_join
from sparecast.operators.panel import Panel, collect_sales, with_zero_gaps
from sparecast.settings import LATEST_RUN, SERIES_KEY, Run
from sparecast.sources.scratch import write_scratch_table

# Optimal step size and momentum for curvature between 1 and 4.
_STEP, _MOMENTUM = 4 / 9, 1 / 9
_MAX_STEPS = 100
_IS_SERIES = "dealer_id IS NOT NULL AND part_no IS NOT NULL"

_log = logging.getLogger(__name__)


def reconciled_forecasts(
    panel: Panel,
    run: Run = LATEST_RUN,
    models: Sequence[str] = CANDIDATE_MODELS,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Return `base_qty`, from the node's best `model`, and `reconciled_qty` for each node and week of the run.

    A node's `level` is `series`, `dealer`, `part` or `network`, and the keys it aggregates over are null. Weeks without
    a sale count as zero. `order_qty` is the holdout demand, and is null after the panel's last week.
    """
    if run.origin > panel.last_week:
        raise ValueError(
            f"the panel ends on {panel.last_week}, before the origin {run.origin}"
        )
    nodes = with_histories(expand_by_run(build_hierarchy(panel, run), [run]))
    selected = with_best_models(nodes, models, keep=["series_count"])
    forecasts = assigned_forecast_arrays(
        selected, keep=["series_count", "actual"]
    ).drop("lower_qty", "upper_qty")
    base = write_scratch_table(
        forecasts.withColumnRenamed("forecast_qty", "base_qty"), "base-forecasts"
    )
    weekly = explode_weeks(
        reconcile(base, run.horizon, tolerance),
        ["base_qty", "reconciled_qty", "actual"],
    )
    demand = F.col("actual").cast("bigint").alias("order_qty")
    return weekly.select(
        _hierarchy_level().alias("level"),
        *SERIES_KEY,
        "week_end",
        "series_count",
        "model",
        demand,
        "base_qty",
        "reconciled_qty",
    )


def build_hierarchy(panel: Panel, run: Run) -> DataFrame:
    """Return the sparse series starting on or before the run's origin, and their totals, each with a `series_count`."""
    series = (
        panel.sparse("zero")
        .filter(F.col("first_week") <= run.origin)
        .drop("block", "dealer_series")
    )
    entries = series.select(
        *SERIES_KEY, "first_week", F.posexplode("sales").alias("entry", "sale")
    )
    weekly = _group_by_hierarchy_levels(entries.select("*", "sale.*"), "age").agg(
        F.sum("units").alias("units"),
        F.expr("count_if(entry = 0) AS begun"),
        F.min("first_week").alias("first_week"),
    )
    totals = weekly.groupBy(*SERIES_KEY).agg(
        collect_sales(),
        F.sum("begun").alias("series_count"),
        F.min("first_week").alias("first_week"),
    )
    return series.withColumn("series_count", F.lit(1)).unionByName(
        with_zero_gaps(totals, panel.last_week)
    )


def reconcile(nodes: DataFrame, horizon: int, tolerance: float = 1e-4) -> DataFrame:
    """Add `reconciled_qty` to materialized nodes: all series and totals, with a `series_count` and a `base_qty` array.

    Reconciled totals are the sums of their series. Iteration stops when the duality gap proves that the series are
    jointly within `tolerance` of the optimum. Only that scalar is collected to the driver.
    """

    def map_weeks(week_expr: Callable[[int], Column]) -> Column:
        return F.array(*map(week_expr, range(horizon)))

    def apply_offsets(offsets: DataFrame) -> DataFrame:
        """Return the series with the `reconciled_qty` implied by these offsets."""
        dealers, parts, network = (
            offsets.filter(_hierarchy_level() == level)
            for level in ("dealer", "part", "network")
        )
        joined = salted_join(
            series,
            dealers.selectExpr("dealer_id", "offsets AS of_dealer"),
            ["dealer_id"],
        )
        joined = joined.join(
            parts.selectExpr("part_no", "offsets AS of_part"), "part_no"
        )
        joined = joined.withColumn("of_network", network.select("offsets").scalar())
        adjusted = map_weeks(
            lambda i: F.expr(
                f"base_qty[{i}] - of_dealer[{i}] - of_part[{i}] - of_network[{i}]"
            )
        )
        return joined.select(
            *series.columns,
            map_weeks(lambda i: F.greatest(adjusted[i], F.lit(0.0))).alias(
                "reconciled_qty"
            ),
        )

    def with_sums(totals: DataFrame, reconciled: DataFrame) -> DataFrame:
        sums = _group_by_hierarchy_levels(reconciled).agg(
            map_weeks(lambda i: F.sum(F.col("reconciled_qty")[i])).alias(
                "reconciled_qty"
            )
        )
        return null_safe_join(totals, sums, SERIES_KEY, "inner")

    def update_offsets(offsets: DataFrame) -> DataFrame:
        """Return the next offsets, with each total's share of the squared `distance` bound for the current ones."""
        implied = map_weeks(
            lambda i: F.expr(f"(reconciled_qty[{i}] - base_qty[{i}]) / series_count")
        )
        current = F.col("offsets")
        previous = F.col("earlier")
        residuals = [implied[i] - current[i] for i in range(horizon)]
        return with_sums(offsets, apply_offsets(offsets)).select(
            *SERIES_KEY,
            "series_count",
            "base_qty",
            map_weeks(
                lambda i: current[i]
                + _STEP * residuals[i]
                + _MOMENTUM * (current[i] - previous[i])
            ).alias("offsets"),
            current.alias("earlier"),
            (
                F.col("series_count")
                * sum(residual * residual for residual in residuals)
            ).alias("distance"),
        )

    series = nodes.filter(_IS_SERIES)
    totals = nodes.filter(f"NOT ({_IS_SERIES})")
    offsets = totals.withColumns(
        dict.fromkeys(["offsets", "earlier"], F.lit([0.0] * horizon))
    )
    for step in range(_MAX_STEPS):
        next_offsets = write_scratch_table(update_offsets(offsets), "offsets")
        distance = math.sqrt(next_offsets.agg(F.sum("distance")).first()[0] or 0)
        _log.info(
            "after %d steps the plan is within %.2g of the optimum", step, distance
        )
        if distance <= tolerance:
            reconciled = apply_offsets(offsets)
            return reconciled.unionByName(with_sums(totals, reconciled))
        offsets = next_offsets
    raise ArithmeticError(
        f"rounding keeps the plan {distance:.2g} from the optimum; allow a larger tolerance"
    )


def _group_by_hierarchy_levels(series: DataFrame, *extra_keys: str) -> GroupedData:
    """Group by dealer, part and network in one pass. Partial aggregation avoids skew from large dealers."""
    return series.groupingSets(
        [["dealer_id", *extra_keys], ["part_no", *extra_keys], [*extra_keys]],
        *SERIES_KEY,
        *extra_keys,
    )


def _hierarchy_level() -> Column:
    has_dealer, has_part = (F.col(key).isNotNull() for key in SERIES_KEY)
    return (
        F.when(has_dealer & has_part, "series")
        .when(has_dealer, "dealer")
        .when(has_part, "part")
        .otherwise("network")
    )

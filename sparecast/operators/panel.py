"""Gap-filled weekly time series for forecasting.

All of a dealer's series share one calendar, from the dealer's first week with demand to the panel's last week.
Weeks in which the dealer had no sales are set to 0. Weeks in which it sold only other parts are gaps, imputed
with the part's mean truncated to an integer (`fill="mean"`) or with 0 (`fill="zero"`).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.calendar import add_weeks, weeks_between
from sparecast.functions.measures import total
from sparecast.operators.demand import (
    demand_history,
    repartition_by_series,
    weekly_demand,
)
from sparecast.operators.keys import salted_join
from sparecast.operators.outliers import flag_inliers, remove_outliers
from sparecast.settings import HISTORY, SERIES_KEY, DateRange, require_sunday
from sparecast.sizing import hint_shuffle_hash_if_small, task_count
from sparecast.sources.scratch import materialize, write_scratch_table

FILL_STRATEGIES = ("mean", "zero")
# Target number of series per dealer block: large enough to vectorize, small enough to parallelize.
BLOCK_SIZE = 256
# Align a series' `sales` (indexed by `age` in weeks) to the dealer calendar, padding missing weeks with nulls.
_OBSERVED_WEEKS_SQL = """
    concat(
        array_repeat(NULL, size(traded) - 1 - sales[0].age),
        flatten(transform(sales, (sale, i) ->
            concat(array(sale.units), array_repeat(NULL, sale.age - 1 - coalesce(get(sales, i + 1).age, -1)))
        ))
    )
"""


def _gap_fill_value(fill: str) -> Column:
    if fill not in FILL_STRATEGIES:
        raise ValueError(f"fill must be one of {FILL_STRATEGIES}, got {fill!r}")
    return F.col("mean_qty") if fill == "mean" else F.lit(0).cast("bigint")


def _week_value(observed: Column, traded: Column, gap_qty: Column) -> Column:
    return F.coalesce(observed, F.when(traded, gap_qty).otherwise(0))


def _fill_weeks_batch(
    ages: pa.Array, units: pa.Array, traded: pa.Array, gap_qty: pa.Array
) -> pa.Array:
    """Compute `_week_value` for a batch of series, vectorized to avoid Spark's interpreted per-week evaluation."""
    lengths = traded.value_lengths().to_numpy()
    offsets = np.append(0, lengths.cumsum())
    values = gap_qty.to_numpy().repeat(lengths) * traded.flatten().to_numpy(
        zero_copy_only=False
    )
    last_indices = (offsets[1:] - 1).repeat(ages.value_lengths().to_numpy())
    values[last_indices - ages.flatten().to_numpy()] = units.flatten().to_numpy()
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values, pa.int64())
    )


def fill_gaps(sparse: DataFrame) -> DataFrame:
    """Densify each `Panel.sparse` row into a `history` array of weekly quantities, oldest first."""
    history = F.arrow_udf(_fill_weeks_batch, "array<bigint>")(
        "sales.age", "sales.units", "traded", "gap_qty"
    )
    return sparse.withColumn("history", history).drop("sales", "traded", "gap_qty")


def collect_sales() -> Column:
    """Return an aggregate expression that collects weekly `age` and `units` into a sparse `sales` array."""
    return F.expr("sort_array(collect_list(struct(age, units)), false) AS sales")


def with_zero_gaps(series: DataFrame, last_week: date) -> DataFrame:
    """Convert rows with `sales` and `first_week` to sparse series through `last_week`, with a fill value of 0."""
    num_weeks = weeks_between("first_week", F.lit(last_week)) + 1
    return series.withColumns(
        {
            "origin": F.lit(last_week),
            "traded": F.array_repeat(F.lit(True), num_weeks),
            "gap_qty": _gap_fill_value("zero"),
        }
    )


def _join_calendars_by_block(series: DataFrame, calendars: DataFrame) -> DataFrame:
    """Hash-partition the series into blocks and join each block to its dealer's calendar.

    The block count lookup holds only the few multi-block dealers, so Spark can usually join it without a shuffle.
    Sales are shuffled as two primitive arrays, which are half the size of an array of structs.
    """
    block_counts = calendars.withColumn(
        "blocks", F.ceil(F.col("dealer_series") / BLOCK_SIZE)
    )
    repartitioned = (
        salted_join(
            series,
            block_counts.filter("blocks > 1").select("dealer_id", "blocks"),
            ["dealer_id"],
            "left",
        )
        .withColumn("block", F.expr("pmod(xxhash64(part_no), coalesce(blocks, 1))"))
        .withColumn(
            "sales", F.expr("named_struct('age', sales.age, 'units', sales.units)")
        )
        .drop("blocks")
        .repartition(task_count(series.sparkSession), "dealer_id", "block")
        .withColumn(
            "sales",
            F.arrays_zip(
                F.col("sales.age").alias("age"), F.col("sales.units").alias("units")
            ),
        )
    )
    block_calendars = block_counts.withColumn(
        "block", F.expr("explode(sequence(0L, blocks - 1))")
    )
    joined = repartitioned.join(
        hint_shuffle_hash_if_small(block_calendars), ["dealer_id", "block"]
    )
    return joined.select(*series.columns, *calendars.drop("dealer_id").columns, "block")


@dataclass(frozen=True)
class Panel:
    """Weekly demand stored as one sparse row per series. Gaps are filled on output to avoid shuffling imputed weeks."""

    compact: DataFrame
    last_week: date

    @classmethod
    def from_demand(
        cls, demand: DataFrame, date_range: DateRange = HISTORY, bucketed: bool = False
    ) -> Panel:
        """Build a panel from daily demand in `date_range`, removing outliers. Data outside the range has no effect.

        Series are repartitioned to bound task size, unless the demand is already `bucketed` by series.
        """
        history = demand_history(demand, date_range)
        partitioned = history if bucketed else repartition_by_series(history)
        return cls.from_inliers(remove_outliers(partitioned), date_range.last)

    @classmethod
    def from_inliers(cls, inliers: DataFrame, last_week: date) -> Panel:
        """Build a panel from already cleaned daily demand, through the week ending on `last_week`."""
        require_sunday(last_week, "the panel's last week")
        weekly = weekly_demand(inliers.filter(F.col("order_date") <= last_week)).select(
            *SERIES_KEY,
            weeks_between("week_end", F.lit(last_week)).alias("age"),
            F.col("order_qty").cast("bigint").alias("units"),
        )
        series = materialize(
            weekly.groupBy(*SERIES_KEY).agg(
                collect_sales(),
                F.expr("sum(units) div count(*) AS mean_qty"),
            )
        )
        calendars = (
            series.selectExpr("dealer_id", "posexplode(sales.age) AS (entry, age)")
            .groupBy("dealer_id")
            .agg(
                F.expr("collect_set(age) AS ages"),
                F.expr("count_if(entry = 0) AS dealer_series"),
            )
            .select(
                "dealer_id",
                "dealer_series",
                add_weeks(F.lit(last_week), -F.array_max("ages")).alias("first_week"),
                F.expr(
                    "transform(sequence(array_max(ages), 0, -1), age -> array_contains(ages, age)) AS traded"
                ),
            )
        )
        return cls(
            _join_calendars_by_block(
                series, write_scratch_table(calendars, "calendars")
            ),
            last_week,
        )

    def sales(self) -> DataFrame:
        """Return one row per series and observed week."""
        weeks = self.compact.select(
            *SERIES_KEY, F.inline("sales").alias("age", "order_qty")
        )
        return weeks.select(
            *SERIES_KEY,
            add_weeks(F.lit(self.last_week), -F.col("age")).alias("week_end"),
            "order_qty",
        )

    def rows(self, fill: str = "mean") -> DataFrame:
        """Return one row per series and week, with the `source` of its quantity: `observed`, `mean` or `zero`."""
        weeks = self.compact.withColumn(
            "observed", F.expr(_OBSERVED_WEEKS_SQL)
        ).selectExpr("*", "posexplode_outer(observed) AS (offset, observed_qty)")
        observed = F.col("observed_qty")
        traded = F.get("traded", "offset")
        return weeks.select(
            *SERIES_KEY,
            add_weeks("first_week", F.col("offset")).alias("week_end"),
            _week_value(observed, traded, _gap_fill_value(fill)).alias("order_qty"),
            F.when(observed.isNotNull(), "observed")
            .when(traded, fill)
            .otherwise("zero")
            .alias("source"),
        )

    def weeks_after(self, origin: date, fill: str = "mean") -> DataFrame:
        """Return the same quantities as `rows` for weeks ending after `origin`, without exploding earlier weeks."""
        num_weeks = len(range(0, (self.last_week - origin).days, 7))
        latest_sales = F.slice(
            "sales", F.greatest(F.size("sales") - num_weeks + 1, F.lit(1)), num_weeks
        )
        weeks = self.compact.withColumn(
            "by_age", F.map_from_entries(latest_sales)
        ).select(
            "*",
            F.posexplode(F.slice(F.reverse("traded"), 1, num_weeks)).alias(
                "age", "has_traded"
            ),
        )
        return weeks.select(
            *SERIES_KEY,
            add_weeks(F.lit(self.last_week), -F.col("age")).alias("week_end"),
            _week_value(
                F.try_element_at("by_age", "age"),
                F.col("has_traded"),
                _gap_fill_value(fill),
            ).alias("order_qty"),
        )

    def sparse(self, fill: str = "mean") -> DataFrame:
        """Return `series` in sparse form, for joins and sampling that run before gap filling."""
        origin = F.lit(self.last_week).alias("origin")
        gap_qty = _gap_fill_value(fill).alias("gap_qty")
        metadata_cols = (*SERIES_KEY, "block", "dealer_series", "first_week")
        return self.compact.select(*metadata_cols, origin, "sales", "traded", gap_qty)

    def series(self, fill: str = "mean") -> DataFrame:
        """Return one row per series, with its `history` from `first_week` through `origin`, and its `block`."""
        return fill_gaps(self.sparse(fill))


def reconcile_cleaning(demand: DataFrame, date_range: DateRange = HISTORY) -> DataFrame:
    """Reconcile each dealer's raw demand with the panel total, reporting removed outliers and imputed quantities."""
    flagged = materialize(flag_inliers(demand_history(demand, date_range)))
    units = F.col("order_qty").cast("bigint")
    is_outlier = ~F.col("is_inlier")
    raw_totals = flagged.groupBy("dealer_id").agg(
        F.count_distinct("part_no").alias("series_count"),
        F.count("*").alias("raw_rows"),
        total(units).alias("raw_qty"),
        F.count_if(is_outlier).alias("outlier_rows"),
        total(F.when(is_outlier, units)).alias("outlier_qty"),
    )
    is_imputed = F.col("source") == "mean"
    panel_totals = (
        Panel.from_inliers(flagged.filter("is_inlier"), date_range.last)
        .rows()
        .groupBy("dealer_id")
        .agg(
            F.count_if(is_imputed).alias("filled_rows"),
            total(F.when(is_imputed, units)).alias("filled_qty"),
            total(units).alias("panel_qty"),
        )
    )
    return raw_totals.join(panel_totals, "dealer_id")

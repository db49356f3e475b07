"""Compare quantities billed to dealers with customer demand to show where stock accumulates or is depleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparecast.functions.calendar import month_label
from sparecast.functions.measures import total
from sparecast.operators.billing import filter_lines_in_scope, filter_known_dealers
from sparecast.operators.demand import demand_history
from sparecast.operators.keys import salted_join
from sparecast.operators.segmentation import UNCLASSIFIED
from sparecast.settings import SERIES_KEY, BillingScope
from sparecast.sources.scratch import materialize


def stock_balance(
    billing: DataFrame,
    demand: DataFrame,
    dealers: DataFrame,
    segments: DataFrame,
    scope: BillingScope = BillingScope(),
) -> DataFrame:
    """Compute `billed_qty`, `demand_qty` and their exact running difference `balance_qty` per dealer, part and month.

    Only known dealers with demand in the period are included, as there is no customer data for the others. The running
    sum covers a single series, so each window partition is bounded by the number of months.
    """

    def select_quantity(df: DataFrame, alias: str) -> DataFrame:
        quantity = F.col("order_qty").cast("decimal(28,2)").alias(alias)
        return df.select(
            *SERIES_KEY, month_label("order_date").alias("month"), quantity
        )

    billed = select_quantity(filter_lines_in_scope(billing, scope), "billed")
    ordered = select_quantity(demand_history(demand, scope.period), "ordered")
    agg_exprs = total("billed").alias("billed_qty"), total("ordered").alias(
        "demand_qty"
    )
    monthly_totals = materialize(
        billed.unionByName(ordered, allowMissingColumns=True)
        .groupBy(*SERIES_KEY, "month")
        .agg(*agg_exprs, F.count("ordered").alias("days"))
    )
    active_dealers = filter_known_dealers(
        monthly_totals.filter("days > 0").select("dealer_id").distinct(), dealers
    )
    with_segments = salted_join(monthly_totals, active_dealers, ["dealer_id"]).join(
        segments, list(SERIES_KEY), "left"
    )
    cumulative_window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    return with_segments.select(
        *SERIES_KEY,
        "month",
        F.coalesce("part_type", F.lit(UNCLASSIFIED)).alias("part_type"),
        "billed_qty",
        "demand_qty",
        F.sum(F.col("billed_qty") - F.col("demand_qty"))
        .over(cumulative_window)
        .alias("balance_qty"),
    )

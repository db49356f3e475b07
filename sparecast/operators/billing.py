"""Manufacturer-to-dealer billing aggregations. Monetary amounts stay decimal, so sums and ties are exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.calendar import in_date_range
from sparecast.functions.measures import percent, total
from sparecast.operators.ranking import top_n_per_group
from sparecast.settings import SERIES_KEY, BillingScope
from sparecast.sources.scratch import materialize


def _line_checks(scope: BillingScope) -> dict[str, Column]:
    """Return the predicates a billing line must satisfy, keyed by exclusion reason in order of precedence."""
    return {
        "outside_dates": in_date_range("order_date", scope.period),
        "other_order_type": F.col("order_type").isNotNull()
        & F.col("order_type").isin(*scope.order_types),
        "missing_part": F.col("part_no").isNotNull(),
    }


def filter_lines_in_scope(
    billing: DataFrame, scope: BillingScope = BillingScope()
) -> DataFrame:
    """Filter to billing lines with an in-scope date and order type and a non-null part number."""
    for predicate in _line_checks(scope).values():
        billing = billing.filter(predicate)
    return billing


def part_totals(billing: DataFrame) -> DataFrame:
    """Aggregate line count (`order_count`), billed `value` and units (`qty`) by dealer and part."""
    return billing.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("order_count"),
        total("billing_amount").alias("value"),
        total("order_qty").alias("qty"),
    )


def filter_known_dealers(df: DataFrame, dealers: DataFrame) -> DataFrame:
    """Keep rows whose dealer is in the dealer master. Duplicate master records do not cause fan-out."""
    return df.join(dealers.select("dealer_id"), "dealer_id", "semi")


def summarize_billing(
    billing: DataFrame, dealers: DataFrame, scope: BillingScope = BillingScope()
) -> DataFrame:
    """Compute the totals used for segmentation. Pre-aggregation reduces the join input to one row per dealer-part."""
    return filter_known_dealers(
        part_totals(filter_lines_in_scope(billing, scope)), dealers
    )


def dealer_totals(summary: DataFrame) -> DataFrame:
    """Compute each dealer's part count, line count, billed value and percentage of total network value."""
    totals = materialize(
        summary.groupBy("dealer_id").agg(
            F.count("*").alias("part_count"),
            F.sum("order_count").alias("order_count"),
            F.sum("value").alias("value"),
        )
    )
    return totals.withColumn(
        "network_pct", percent(F.col("value"), totals.agg(F.sum("value")).scalar())
    )


def rank_top_parts(summary: DataFrame, n: int = 10) -> DataFrame:
    """Return each dealer's top `n` parts, ranked separately by billed value and by line count."""
    exploded = summary.withColumn("measure", F.explode(F.lit(["value", "order_count"])))
    sort_key = F.when(F.col("measure") == "value", F.col("value")).otherwise(
        F.col("order_count")
    )
    top_parts = top_n_per_group(
        exploded, ["dealer_id", "measure"], [sort_key.desc(), F.col("part_no")], n
    )
    return top_parts.select(
        "dealer_id", "measure", "position", "part_no", "value", "order_count"
    )


def audit_exclusions(
    billing: DataFrame, dealers: DataFrame, scope: BillingScope = BillingScope()
) -> DataFrame:
    """Aggregate line count and value by dealer and outcome: `kept` or the first applicable exclusion reason."""
    exclusion_reasons = [
        F.when(~predicate, reason) for reason, predicate in _line_checks(scope).items()
    ]
    outcomes = billing.groupBy(
        "dealer_id", F.coalesce(*exclusion_reasons, F.lit("kept")).alias("outcome")
    ).agg(F.count("*").alias("line_count"), total("billing_amount").alias("value"))
    known_dealers = (
        dealers.select("dealer_id").distinct().withColumn("known", F.lit(True))
    )
    outcome = F.when(F.col("known"), F.col("outcome")).otherwise("unknown_dealer")
    return (
        outcomes.join(known_dealers, "dealer_id", "left")
        .groupBy("dealer_id", outcome.alias("outcome"))
        .agg(F.sum("line_count").alias("line_count"), F.sum("value").alias("value"))
    )


def list_outlets(dealers: DataFrame, outlet_id: str | None = None) -> DataFrame:
    """Count distinct dealers per outlet ID and name variant, optionally filtered to one outlet."""
    if outlet_id is not None:
        dealers = dealers.filter(F.col("outlet_id") == outlet_id)
    return dealers.groupBy("outlet_id", "outlet_name").agg(
        F.count_distinct("dealer_id").alias("dealer_count")
    )

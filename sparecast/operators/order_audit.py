"""Data quality checks for order lines that get a null dealer or date, or are double-counted, in the header join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.functions.measures import total
from sparecast.settings import ORDER_KEY
from sparecast.sizing import hint_shuffle_hash_if_small

_MEASURES = ("line_count", "quantity", "surplus_quantity")


def suspect_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return lines that do not match exactly one dated header, with their `status` and `header_count`."""
    header_counts = (
        headers.dropna(subset=ORDER_KEY)
        .groupBy(*ORDER_KEY)
        .agg(
            F.count("*").alias("header_count"),
            F.count("order_date").alias("dated_count"),
        )
        # AQE splits skewed order line partitions only if this join input also comes directly from a shuffle.
        .hint("rebalance")
    )
    status = (
        F.when(F.expr(" OR ".join(f"{key} IS NULL" for key in ORDER_KEY)), "null_key")
        .when(F.col("header_count").isNull(), "no_header")
        .when(F.col("header_count") > 1, "repeated_header")
        .when(F.col("dated_count") == 0, "undated_header")
    )
    return (
        lines.join(hint_shuffle_hash_if_small(header_counts), list(ORDER_KEY), "left")
        .select(
            *lines.columns,
            status.alias("status"),
            F.coalesce("header_count", F.lit(0)).alias("header_count"),
        )
        .filter(F.col("status").isNotNull())
    )


def status_totals(lines: DataFrame, flagged_lines: DataFrame) -> DataFrame:
    """Aggregate line count, units and double-counted units by dealer and status.

    The `matched` totals are computed as all lines minus flagged lines, avoiding a second join on the largest table.
    """
    surplus_qty = F.col("quantity") * F.greatest(F.col("header_count") - 1, F.lit(0))
    flagged_totals = flagged_lines.groupBy("dealer_id", "status").agg(
        F.count("*").alias("line_count"),
        total("quantity").alias("quantity"),
        total(surplus_qty).alias("surplus_quantity"),
    )
    signed_lines = lines.select(
        "dealer_id", "quantity", F.lit(1).alias("sign")
    ).unionByName(
        flagged_lines.select("dealer_id", "quantity", F.lit(-1).alias("sign"))
    )
    matched_totals = (
        signed_lines.groupBy("dealer_id")
        .agg(
            F.sum("sign").alias("line_count"),
            total(F.col("quantity") * F.col("sign")).alias("quantity"),
        )
        .filter("line_count > 0")
        .withColumns({"status": F.lit("matched"), "surplus_quantity": F.lit(0)})
    )
    return flagged_totals.unionByName(matched_totals).select(
        "dealer_id", "status", *_MEASURES
    )

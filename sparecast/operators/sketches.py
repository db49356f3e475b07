"""Network-wide estimates from mergeable sketches with bounded memory usage."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.functions.calendar import week_end
from sparecast.operators.keys import frequent_values
from sparecast.operators.outliers import fence_columns, quartile_columns
from sparecast.operators.segmentation import (
    CLASS_THRESHOLDS,
    CLASSES,
    classify_by_thresholds,
)
from sparecast.settings import SERIES_KEY
from sparecast.sources.scratch import materialize


def estimate_abc_classes(summary: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Assign ABC classes using approximate quantiles with a relative rank error of at most `rank_error`."""
    values = materialize(summary.select(*SERIES_KEY, F.col("value").cast("double")))
    estimates = values.approxQuantile(
        "value", [pct / 100 for pct in CLASS_THRESHOLDS], rank_error
    )
    edges = {
        f"edge_{pct}": F.lit(estimates[index] if estimates else None).cast("double")
        for index, pct in enumerate(CLASS_THRESHOLDS)
    }
    return values.withColumns(
        {
            **edges,
            "abc_class": classify_by_thresholds(
                F.col("value"), list(edges.values()), CLASSES["abc_class"]
            ),
        }
    )


def estimate_active_parts(history: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct parts sold per dealer and week; a null dealer or week marks a rollup row.

    Rollups merge the dealer-week HyperLogLog sketches, so demand is scanned and shuffled once. The standard
    error is about 1.04 / sqrt(2 ** precision_bits), or 0.8% by default.
    """
    weekly_sketches = (
        history.filter("order_qty > 0").groupBy(
            "dealer_id", week_end("order_date").alias("week_end")
        )
        # Hash the part number first, because the sketch ignores empty strings.
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("part_no"), precision_bits).alias("parts"),
        )
    )
    return weekly_sketches.cube("dealer_id", "week_end").agg(
        F.sum("rows").alias("demand_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("parts")).alias("active_parts"),
    )


def estimate_part_quartiles(history: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate the quartiles and outlier fences of each part's daily demand across all dealers."""
    quartiles = F.percentile_approx(
        "order_qty", [0.25, 0.5, 0.75], math.ceil(1 / rank_error)
    )
    return (
        history.groupBy("part_no")
        .agg(F.count("*").alias("demand_rows"), quartiles.alias("quartiles"))
        .withColumns(quartile_columns(F.col("quartiles")))
        .withColumns(fence_columns())
        .drop("quartiles")
    )


def estimate_fast_movers(
    lines: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find parts on at least `min_share` of all order lines, with counts accurate to `max_error` of the total."""
    return frequent_values(lines, "part_no", min_share, max_error).select(
        "part_no",
        F.col("total").alias("total_lines"),
        F.col("count").alias("line_count"),
    )

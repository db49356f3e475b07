"""Classify each dealer's parts by value (ABC) and order frequency (FMS), and derive the part type from both.

The two ABC methods assign their labels in opposite order:

* `quantile` ranks parts across all dealers. A is the *lowest* 80% by value, C the top 5%.
* `pareto` ranks parts within each dealer. A is the *highest*: the first 80% of the dealer's value.

The input is the output of `billing.summarize_billing`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.functions.measures import percent
from sparecast.operators.quantiles import Quantile, exact_quantiles
from sparecast.operators.ranking import running_totals
from sparecast.settings import SERIES_KEY
from sparecast.sources.scratch import materialize

ABC_METHODS = ("quantile", "pareto")
CLASSES = {
    "abc_class": ("A", "B", "C"),
    "fms_class": ("F", "M", "S"),
    "part_type": ("Runner", "Repeater", "Stranger"),
}
# Report label for parts without a classification.
UNCLASSIFIED = "Unclassified"
# Upper bounds of the first and second class, in percent.
CLASS_THRESHOLDS = (80, 95)
# Class codes (ABC letter, then FMS letter) of the first two part types; all others are Strangers.
RUNNER_CODES = ("AF", "AM", "BF")
REPEATER_CODES = ("BM", "CF")


def class_code(
    abc: Column | str = "abc_class", fms: Column | str = "fms_class"
) -> Column:
    """Concatenate the ABC and FMS classes into a code such as `AF`; null if either is null."""
    return F.concat(abc, fms)


def part_type(code: Column) -> Column:
    """Map a class code to Runner, Repeater or Stranger."""
    return (
        F.when(code.isin(*RUNNER_CODES), "Runner")
        .when(code.isin(*REPEATER_CODES), "Repeater")
        .otherwise("Stranger")
    )


def classify_by_thresholds(
    measure: Column, thresholds: Sequence[Column], labels: Sequence[str]
) -> Column:
    """Return the label of the first threshold that `measure` does not exceed, defaulting to the last label."""
    cases = [
        F.when(measure <= threshold, label)
        for threshold, label in zip(thresholds, labels)
    ]
    return F.coalesce(*cases, F.lit(labels[-1]))


def _materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize the summary so that the multiple ranking passes do not rescan the billing lines."""
    return materialize(summary.select(*SERIES_KEY, "order_count", "value"))


def _rank_parts(summary: DataFrame, measure: str) -> DataFrame:
    return running_totals(
        summary, ["dealer_id"], [F.desc(measure), F.col("part_no")], F.col(measure)
    )


def _class_by_share(class_col: str) -> Column:
    """Classify by cumulative share, cross-multiplying so that rounding never pushes exactly 80% over the threshold."""
    total = F.when(F.col("group_total") > 0, F.col("group_total"))
    return classify_by_thresholds(
        F.col("running_total") * 100,
        [total * pct for pct in CLASS_THRESHOLDS],
        CLASSES[class_col],
    )


def _class_by_edges(edges: Sequence[Quantile]) -> Column:
    return classify_by_thresholds(
        F.col("value"), [F.lit(edge.floor) for edge in edges], CLASSES["abc_class"]
    )


def _share_columns(measure: str, name: str) -> list[Column]:
    return [
        percent(F.col(measure), F.col("group_total")).alias(name),
        percent(F.col("running_total"), F.col("group_total")).alias(f"cum_{name}"),
    ]


def value_curve(summary: DataFrame) -> DataFrame:
    """Compute each part's share and cumulative share of its dealer's value, ranked by descending value."""
    ranked = _rank_parts(_materialize_summary(summary), "value")
    return ranked.select(
        *SERIES_KEY, "position", "value", *_share_columns("value", "value_pct")
    )


def frequency_curve(summary: DataFrame) -> DataFrame:
    """Compute each part's FMS class, share and cumulative share of its dealer's lines, most frequent first."""
    return _rank_parts(_materialize_summary(summary), "order_count").select(
        *SERIES_KEY,
        "position",
        "order_count",
        *_share_columns("order_count", "order_pct"),
        _class_by_share("fms_class").alias("fms_class"),
    )


def _with_fms_class(summary: DataFrame) -> DataFrame:
    """Add the fast/medium/slow class. The cumulative share includes the part itself, so a dealer's only part is slow."""
    return _rank_parts(summary, "order_count").select(
        *summary.columns, _class_by_share("fms_class").alias("fms_class")
    )


def _with_pareto_class(summary: DataFrame, name: str = "abc_class") -> DataFrame:
    """Add the ABC class by contribution to dealer value. If a dealer's total is not positive, all its parts are C."""
    return _rank_parts(summary, "value").select(
        *summary.columns, _class_by_share("abc_class").alias(name)
    )


def _with_quantile_class(summary: DataFrame, name: str = "abc_class") -> DataFrame:
    """Add the ABC class by exact network-wide quantiles of value. Ties get the same class."""
    return summary.withColumn(
        name, _class_by_edges(exact_quantiles(summary, "value", CLASS_THRESHOLDS))
    )


def segment(summary: DataFrame, abc_method: str = "quantile") -> DataFrame:
    """Return each part's `order_count` and `value` with its `abc_class`, `fms_class` and `part_type`."""
    if abc_method not in ABC_METHODS:
        raise ValueError(f"abc_method must be one of {ABC_METHODS}, got {abc_method!r}")
    with_abc_class = (
        _with_quantile_class if abc_method == "quantile" else _with_pareto_class
    )
    classified = _with_fms_class(with_abc_class(_materialize_summary(summary)))
    return classified.withColumn("part_type", part_type(class_code()))


def value_edges(summary: DataFrame) -> DataFrame:
    """Return the upper bin edge, row count and value statistics of each non-empty quantile class."""
    values = materialize(summary.select("value"))
    edges = exact_quantiles(values, "value", CLASS_THRESHOLDS)
    inner_edges = [
        F.when(F.col("abc_class") == label, F.lit(edge.value).cast("double"))
        for label, edge in zip(CLASSES["abc_class"], edges)
    ]
    return (
        values.withColumn("abc_class", _class_by_edges(edges))
        .groupBy("abc_class")
        .agg(
            F.coalesce(*inner_edges, F.max("value").cast("double")).alias("upper_edge"),
            F.count("*").alias("row_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("value").alias("total_value"),
        )
    )


def class_mix(summary: DataFrame) -> DataFrame:
    """Compute the distribution of each dealer's parts, lines and value across the nine class codes."""
    mix = (
        segment(summary)
        .groupBy("dealer_id", class_code().alias("class_code"), "part_type")
        .agg(
            F.count("*").alias("part_count"),
            F.sum("order_count").alias("order_count"),
            F.sum("value").alias("value"),
        )
    )
    return mix.withColumn(
        "value_pct",
        percent(F.col("value"), F.sum("value").over(Window.partitionBy("dealer_id"))),
    )


def compare_abc_methods(summary: DataFrame) -> DataFrame:
    """Aggregate parts and value per dealer and ABC class pair, counting parts whose type differs between methods."""
    by_quantile = _with_quantile_class(_materialize_summary(summary), "quantile_class")
    classified = _with_fms_class(_with_pareto_class(by_quantile, "pareto_class"))
    type_differs = part_type(class_code("quantile_class")) != part_type(
        class_code("pareto_class")
    )
    return classified.groupBy("dealer_id", "quantile_class", "pareto_class").agg(
        F.count("*").alias("part_count"),
        F.sum("value").alias("value"),
        F.count_if(type_differs).alias("retyped_parts"),
    )


def segment_changes(stored_segments: DataFrame, new_segments: DataFrame) -> DataFrame:
    """Return the segments that are new or differ from the stored ones, with their previous code and type."""
    previous = stored_segments.select(
        *SERIES_KEY,
        class_code().alias("old_code"),
        F.col("part_type").alias("old_type"),
    )
    return (
        new_segments.select(*SERIES_KEY, *CLASSES)
        .join(previous, list(SERIES_KEY), "left")
        .filter(~class_code().eqNullSafe(F.col("old_code")))
    )

"""Queries for billing totals and per-dealer part segmentation."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from sparecast.functions.calendar import arrived_between, epoch_micros
from sparecast.operators import billing, segmentation, sketches
from sparecast.plans.segments import refresh_segments, store_segments
from sparecast.queries.common import Network, cast_decimals_to_double
from sparecast.settings import BillingScope

INITIAL_SEGMENTATION_CUTOFF = datetime(2023, 12, 1, tzinfo=timezone.utc)


def segment_parts(
    spark: SparkSession, data_dir: str, scope: BillingScope = BillingScope()
) -> DataFrame:
    """Classify and store each dealer's parts as Runner, Repeater or Stranger by network-wide value and order frequency."""
    network = Network(spark, data_dir)
    return store_segments(
        network.inputs.billing_lines,
        network.inputs.dealer_master,
        network.warehouse,
        scope,
    )


def segment_parts_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store Pareto-based segments, where class A covers the top 80% of each dealer's billed value."""
    network = Network(spark, data_dir)
    inputs = network.inputs
    return store_segments(
        inputs.billing_lines,
        inputs.dealer_master,
        network.warehouse,
        abc_method="pareto",
    )


def segments_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build segments from billing posted before December 2023, refresh with the rest, and return the changes."""
    network = Network(spark, data_dir)
    lines = network.inputs.billing_lines
    dealers = network.inputs.dealer_master
    initial_lines = lines.filter(
        arrived_between("posted_at", before=epoch_micros(INITIAL_SEGMENTATION_CUTOFF))
    )
    store_segments(initial_lines, dealers, network.warehouse)
    return refresh_segments(lines, dealers, network.warehouse)


def billing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, billed value and units per known dealer and part over the segmentation period."""
    return cast_decimals_to_double(Network(spark, data_dir).billing_summary())


def dealer_billing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dealer's part count, line count, billed value and share of the network total."""
    return cast_decimals_to_double(
        billing.dealer_totals(Network(spark, data_dir).billing_summary())
    )


def value_contribution_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each part's share and cumulative share of its dealer's billed value."""
    return cast_decimals_to_double(
        segmentation.value_curve(Network(spark, data_dir).billing_summary())
    )


def order_frequency_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each part's share and cumulative share of its dealer's lines, and its FMS (fast/medium/slow) class."""
    return segmentation.frequency_curve(Network(spark, data_dir).billing_summary())


def abc_value_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact value thresholds between network-wide ABC classes, with each class's size and value."""
    return cast_decimals_to_double(
        segmentation.value_edges(Network(spark, data_dir).billing_summary())
    )


def approx_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes using approximate value thresholds to avoid a global sort."""
    return sketches.estimate_abc_classes(Network(spark, data_dir).billing_summary())


def segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each dealer's parts, lines and value across the nine class codes."""
    return cast_decimals_to_double(
        segmentation.class_mix(Network(spark, data_dir).billing_summary())
    )


def abc_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and value of parts whose class differs between the two ABC methods."""
    return cast_decimals_to_double(
        segmentation.compare_abc_methods(Network(spark, data_dir).billing_summary())
    )


def top_parts_per_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's top ten parts by value and by line count."""
    return cast_decimals_to_double(
        billing.rank_top_parts(Network(spark, data_dir).billing_summary())
    )


def outlet_directory(
    spark: SparkSession, data_dir: str, outlet_id: str | None = None
) -> DataFrame:
    """List outlet IDs, names and dealer counts from the dealer master, optionally filtered to one outlet."""
    return billing.list_outlets(
        Network(spark, data_dir).inputs.dealer_master, outlet_id
    )


def billing_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all billing lines as included in or excluded from segmentation, with exclusion reasons."""
    inputs = Network(spark, data_dir).inputs
    return cast_decimals_to_double(
        billing.audit_exclusions(inputs.billing_lines, inputs.dealer_master)
    )

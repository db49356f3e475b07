"""Queries that build, audit, look up and explore daily demand."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from sparecast.functions.calendar import arrived_between, epoch_micros
from sparecast.operators import outliers, sketches, stock, trends
from sparecast.operators.demand import demand_history
from sparecast.operators.keys import drop_non_unique_keys
from sparecast.plans.bucketed import BucketedOrders
from sparecast.plans.demand import (
    IncrementalDemandLoader,
    audit_orders,
    read_dealer_demand,
)
from sparecast.plans.exploration import explore_demand
from sparecast.queries.common import Network, cast_decimals_to_double
from sparecast.settings import ORDER_KEY, DateRange, ExplorationCutoffs
from sparecast.sizing import task_count, estimate_shuffle_partitions

INITIAL_LOAD_CUTOFF = datetime(2024, 2, 1, tzinfo=timezone.utc)
FIRST_MERGE_CUTOFF = datetime(2024, 3, 1, tzinfo=timezone.utc)


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the units ordered per dealer, part and day, partitioned by dealer."""
    return Network(spark, data_dir).store_demand().demand.read()


def daily_demand_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders synced before February 2024, merge the rest in two batches, and return the changed days."""
    network = Network(spark, data_dir)
    lines = network.inputs.order_lines
    headers = network.inputs.order_headers
    loader = IncrementalDemandLoader(network.warehouse)
    loader.load(lines, headers, before=INITIAL_LOAD_CUTOFF)
    loader.merge(lines, headers, before=FIRST_MERGE_CUTOFF)
    loader.merge(lines, headers)
    return loader.net_changes()


def bucketed_daily_demand(
    spark: SparkSession, data_dir: str, tables: str = "sparecast_bucketed"
) -> DataFrame:
    """Load orders into bucketed tables in two batches, then compute daily demand with a shuffle-free join.

    Overwrites the catalog tables `<tables>_lines` and `<tables>_dates`. Their data files are session-scoped.
    """
    network = Network(spark, data_dir)
    cutoff = epoch_micros(INITIAL_LOAD_CUTOFF)
    lines = network.inputs.order_lines
    headers = network.inputs.order_headers
    is_initial = arrived_between("synced_at", before=cutoff)
    is_incremental = arrived_between("synced_at", since=cutoff)
    num_buckets = max(task_count(spark), estimate_shuffle_partitions(lines))
    orders = BucketedOrders(
        spark, tables, num_buckets, network.warehouse.path("bucketed")
    )
    orders.overwrite(lines.filter(is_initial), headers.filter(is_initial))
    orders.deliver(
        lines.filter(is_incremental),
        headers.filter(is_incremental),
        f"from-{INITIAL_LOAD_CUTOFF:%Y-%m}",
    )
    return orders.daily_demand()


def order_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that the join duplicates or leaves without a dealer or date, and total all lines by status."""
    network = Network(spark, data_dir)
    return cast_decimals_to_double(
        audit_orders(
            network.inputs.order_lines, network.inputs.order_headers, network.warehouse
        )
    )


def unambiguous_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order headers whose order key appears exactly once."""
    return drop_non_unique_keys(
        Network(spark, data_dir).inputs.order_headers, ORDER_KEY
    )


def dealer_demand_lookup(
    spark: SparkSession,
    data_dir: str,
    dealer_id: str = "0700",
    after: date = date(2024, 1, 20),
) -> DataFrame:
    """Read a dealer's recent demand from its partition of the demand table."""
    return read_dealer_demand(Network(spark, data_dir).store_demand(), dealer_id, after)


def part_demand_lookup(
    spark: SparkSession, data_dir: str, part_no: str = "LU1000450"
) -> DataFrame:
    """Return a part's latest five days of demand for each dealer that sells it."""
    return trends.latest_days(Network(spark, data_dir).demand(), part_no)


def demand_exploration(
    spark: SparkSession,
    data_dir: str,
    dealer_id: str | None = None,
    cutoffs: ExplorationCutoffs = ExplorationCutoffs(),
) -> DataFrame:
    """Run the exploration job on stored demand and return its daily, weekly and monthly trends."""
    return explore_demand(
        Network(spark, data_dir).store_demand(), dealer_id, cutoffs
    ).trends


def monthly_demand_by_part_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly demand per dealer and part type (Runner, Repeater, Stranger or unclassified)."""
    network = Network(spark, data_dir)
    return trends.monthly_trend_by_type(
        network.demand(), network.segments(), ExplorationCutoffs().monthly
    )


def billing_vs_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units billed to each dealer, units ordered by its customers and the balance, per part and month."""
    network = Network(spark, data_dir)
    billing = network.inputs.billing_lines
    dealers = network.inputs.dealer_master
    return cast_decimals_to_double(
        stock.stock_balance(billing, network.demand(), dealers, network.segments())
    )


def demand_inliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand history with each part's outlier days removed."""
    return Network(spark, data_dir).inliers()


def demand_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles and outlier fences of each part's demand history."""
    return outliers.series_fences(Network(spark, data_dir).history())


def refreshed_demand_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier fences for orders synced before February 2024, then refresh incrementally from changed days."""
    network = Network(spark, data_dir)
    lines = network.inputs.order_lines
    headers = network.inputs.order_headers
    loader = IncrementalDemandLoader(network.warehouse)
    loader.load(lines, headers, before=INITIAL_LOAD_CUTOFF)
    loader.fences()
    loader.merge(lines, headers)
    return loader.fences()


def demand_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each part's recent daily demand."""
    return outliers.box_statistics(Network(spark, data_dir).recent_history())


def demand_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent days on which a part's demand fell outside its outlier fences."""
    return outliers.find_outliers(Network(spark, data_dir).recent_history())


def outlier_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each dealer's recent outliers into a part-by-date matrix."""
    return outliers.pivot_outliers(demand_outliers(spark, data_dir))


def approx_active_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of parts sold per dealer and week, with totals over both dimensions."""
    return sketches.estimate_active_parts(
        demand_history(Network(spark, data_dir).demand(), DateRange())
    )


def approx_part_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and outlier fences of each part's daily demand across all dealers."""
    return sketches.estimate_part_quartiles(Network(spark, data_dir).history())


def approx_fast_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parts that appear on at least 0.5% of all order lines, with approximate counts."""
    return sketches.estimate_fast_movers(Network(spark, data_dir).inputs.order_lines)

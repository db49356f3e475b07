"""Additive daily demand aggregates (tallies) that support incremental updates.

Rounded quantities are not additive, so each day tracks three measures that are: the exact quantity, the line count,
and the count of lines with a non-null quantity. A day exists if it has at least one line, and its quantity is null
if all its lines have a null quantity.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.calendar import arrived_between
from sparecast.functions.measures import total, whole_units
from sparecast.operators.demand import join_order_dates, order_dates
from sparecast.operators.keys import (
    add_by_key,
    flag_possible_matches,
    filter_possible_matches,
)
from sparecast.settings import DAY_KEY, ORDER_KEY, SERIES_KEY

TALLY_MEASURES = ("exact_qty", "line_count", "measured_count")
# Maximum number of lines per series to aggregate in a single task.
MAX_SERIES_LINES = 10_000_000


def demand_tallies(
    lines: DataFrame,
    headers: DataFrame,
    partitioner: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute the tallies per dealer, part and day.

    An optional `partitioner` repartitions them by series or by day. The aggregation reuses that shuffle, unless a
    series may have more than `MAX_SERIES_LINES` lines, in which case the lines are aggregated before repartitioning.
    """
    dated_lines = join_order_dates(lines, order_dates(headers))
    if partitioner is None:
        return aggregate_daily_tallies(dated_lines)
    skewed_buckets = (
        lines.groupBy(F.pmod(F.xxhash64(*SERIES_KEY), 4096))
        .count()
        .filter(f"count > {MAX_SERIES_LINES}")
    )
    return (
        aggregate_daily_tallies(partitioner(dated_lines))
        if skewed_buckets.isEmpty()
        else partitioner(aggregate_daily_tallies(dated_lines))
    )


def aggregate_daily_tallies(dated_lines: DataFrame) -> DataFrame:
    """Compute `demand_tallies` from lines already joined to their order dates."""
    return dated_lines.groupBy(*DAY_KEY).agg(
        total("units").alias("exact_qty"),
        F.sum("copies").alias("line_count"),
        total(F.when(F.col("units").isNotNull(), F.col("copies"))).alias(
            "measured_count"
        ),
    )


def _order_qty(prefix: str = "") -> Column:
    return F.when(
        F.col(f"{prefix}measured_count") > 0, whole_units(f"{prefix}exact_qty")
    )


def with_order_qty(tallies: DataFrame) -> DataFrame:
    """Add `order_qty`, matching what `daily_demand` returns for the underlying lines."""
    return tallies.withColumn("order_qty", _order_qty())


def add_tallies(first: DataFrame, second: DataFrame) -> DataFrame:
    """Sum two tally DataFrames by dealer, part and day."""
    return add_by_key(first, second, DAY_KEY, TALLY_MEASURES)


def add_few_tallies(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `add_tallies` to a small set of changes, avoiding a shuffle of nearly all unaffected rows."""
    flagged = flag_possible_matches(stored, changes, DAY_KEY)
    unchanged = flagged.filter("NOT may_match").select(*DAY_KEY, *TALLY_MEASURES)
    return unchanged.unionByName(add_tallies(flagged.filter("may_match"), changes))


def _negate_tallies(tallies: DataFrame) -> DataFrame:
    return tallies.withColumns({name: -F.col(name) for name in TALLY_MEASURES})


def compute_tally_deltas(
    lines: DataFrame, headers: DataFrame, since: int, before: int
) -> DataFrame:
    """Compute the deltas to `demand_tallies` from the rows synced in an interval (epoch microseconds).

    New lines are joined to all headers, and old lines only to the deltas from new headers. This avoids double
    counting and needs no intermediate state.
    """
    is_old = arrived_between("synced_at", before=since)
    is_new = arrived_between("synced_at", since, before)
    synced_headers = headers.filter(is_old | is_new)
    new_lines = join_order_dates(lines.filter(is_new), order_dates(synced_headers))
    affected_lines = lines.filter(is_old).join(
        _compute_date_deltas(synced_headers, is_new), list(ORDER_KEY)
    )
    adjustments = affected_lines.withColumns(
        {
            "dealer_id": F.expr("CASE WHEN copies > 0 THEN dealer_id END"),
            "units": F.expr("quantity * copies"),
        }
    )
    return aggregate_daily_tallies(new_lines.unionByName(adjustments)).filter(
        " OR ".join(f"{name} != 0" for name in TALLY_MEASURES)
    )


def _compute_date_deltas(headers: DataFrame, is_new: Column) -> DataFrame:
    """Compute the `copies` added by new headers. An order's first header also retracts its null-date copy."""
    orders = headers.groupBy(*ORDER_KEY).agg(F.bool_and(is_new).alias("had_no_header"))
    retractions = orders.filter("had_no_header").select(
        *ORDER_KEY, F.lit(-1).alias("copies")
    )
    return order_dates(headers.filter(is_new)).unionByName(
        retractions, allowMissingColumns=True
    )


def classify_demand_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Classify each day's net change as `insert`, `update` or `delete`. `stored` must already include `changes`."""
    combined = filter_possible_matches(stored, changes, DAY_KEY).select(
        *DAY_KEY, *TALLY_MEASURES, F.lit(True).alias("is_stored")
    )
    combined = combined.unionByName(
        _negate_tallies(changes).select(
            *DAY_KEY, *TALLY_MEASURES, F.lit(False).alias("is_stored")
        )
    )
    daily_totals = combined.groupBy(*DAY_KEY).agg(
        *(F.sum(name).alias(f"old_{name}") for name in TALLY_MEASURES),
        *(
            total(F.when(F.col("is_stored"), F.col(name))).alias(f"new_{name}")
            for name in TALLY_MEASURES
        ),
    )
    change_type = (
        F.when(F.expr("old_line_count = 0 AND new_line_count > 0"), "insert")
        .when(F.expr("old_line_count > 0 AND new_line_count = 0"), "delete")
        .when(F.expr("old_qty IS DISTINCT FROM new_qty"), "update")
    )
    return (
        daily_totals.withColumns(
            {"old_qty": _order_qty("old_"), "new_qty": _order_qty("new_")}
        )
        .select(*DAY_KEY, change_type.alias("change"), "old_qty", "new_qty")
        .filter("change IS NOT NULL")
    )

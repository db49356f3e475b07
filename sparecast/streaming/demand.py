"""Streaming jobs that update demand tables by joining order lines to a complete, static table of order headers.

A line whose header was missing when the job started keeps a null dealer and date. If headers can also arrive late,
use `matching.match_orders` or the batch `IncrementalDemandLoader`.

All state lives in the stored tables. Each micro-batch runs as a regular batch query, so adaptive query execution
(AQE) handles skewed order keys as they appear, and it appends only its own totals.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.operators.demand import demand_history, weekly_arrivals
from sparecast.operators.keys import add_by_key
from sparecast.operators.outliers import is_inlier, series_fences
from sparecast.operators.tallies import (
    add_few_tallies,
    aggregate_daily_tallies,
    with_order_qty,
)
from sparecast.settings import DAY_KEY, SERIES_KEY, DateRange
from sparecast.sources.scratch import materialize
from sparecast.sources.table import Partitioning
from sparecast.sources.updates import MergeOnReadTable
from sparecast.sources.warehouse import (
    BY_MONTH,
    DEMAND_SCHEMA,
    TALLY_SCHEMA,
    Warehouse,
    schema_ddl,
)
from sparecast.streaming.jobs import StreamJob, apply_batch
from sparecast.streaming.order_book import OrderBook

_DEALER_WEEK_KEY = ("dealer_id", "week_end")
_TREND_SCHEMA = (
    "dealer_id string, week_end date, "
    "line_count bigint, quantity decimal(38,2), late_count bigint, late_quantity decimal(38,2)"
)


def maintain_daily_demand(
    lines: DataFrame, headers: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build a job that aggregates all streamed order lines into the daily demand table used for planning."""
    date_store = OrderBook.store(headers, warehouse.section("order_books/daily_demand"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_batch(
            warehouse.tallied_demand,
            with_order_qty(aggregate_daily_tallies(date_store.date(batch_df))),
            batch_id,
        )

    return StreamJob(
        "daily_demand",
        warehouse,
        lines.writeStream.foreachBatch(write_batch),
        warehouse.demand.read,
    )


def maintain_weekly_trend(
    lines: DataFrame, headers: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build a job that totals lines and quantities per dealer and week, and those arriving after the week closed."""
    date_store = OrderBook.store(headers, warehouse.section("order_books/weekly_trend"))
    merge_fn = partial(
        add_by_key,
        keys=_DEALER_WEEK_KEY,
        amounts=("line_count", "quantity", "late_count", "late_quantity"),
    )
    by_year = Partitioning("year", "week_end", F.year)
    table = MergeOnReadTable(
        warehouse.spark,
        warehouse.path("weekly_trend"),
        _TREND_SCHEMA,
        _DEALER_WEEK_KEY,
        by_year,
        merge_fn,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_batch(table, weekly_arrivals(date_store.date(batch_df)), batch_id)

    return StreamJob(
        "weekly_trend",
        warehouse,
        lines.writeStream.foreachBatch(write_batch),
        table.read,
    )


def get_or_create_fences(
    demand: DataFrame, date_range: DateRange, warehouse: Warehouse
) -> DataFrame:
    """Return the outlier fences for alerting, persisting them on first use so they are stable across restarts."""
    fences = series_fences(demand_history(demand, date_range)).select(
        *SERIES_KEY, "lower_fence", "upper_fence"
    )
    table = warehouse.table("alert_fences", schema_ddl(fences))
    if not table.is_complete():
        table.overwrite(fences)
    return table.read()


def maintain_outlier_alerts(
    lines: DataFrame,
    headers: DataFrame,
    fences: DataFrame,
    cutoff_date: date,
    warehouse: Warehouse,
) -> StreamJob:
    """Build a job that maintains one alert per series and day after `cutoff_date` with demand outside the fences.

    Subsequent lines, however late, update the alert's quantity or delete it if demand returns within the fences.
    """
    date_store = OrderBook.store(
        headers.filter(F.col("order_date") > cutoff_date),
        warehouse.section("order_books/outlier_alerts"),
    )
    daily_tallies = MergeOnReadTable(
        warehouse.spark,
        warehouse.path("alert_days"),
        TALLY_SCHEMA,
        DAY_KEY,
        BY_MONTH,
        add_few_tallies,
    )
    schema = f"{DEMAND_SCHEMA}, lower_fence double, upper_fence double"
    alerts = warehouse.table("outlier_alerts", schema, DAY_KEY, BY_MONTH)
    is_null_or_inlier = F.col("order_qty").isNull() | is_inlier()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(
            aggregate_daily_tallies(date_store.date(batch_df).dropna(subset=DAY_KEY))
        )
        apply_batch(daily_tallies, updates, batch_id)
        if batch_id == 0:
            alerts.overwrite(
                with_order_qty(updates)
                .join(fences, list(SERIES_KEY))
                .filter(~is_null_or_inlier)
            )
        elif (affected_partitions := daily_tallies.read_around(updates)) is not None:
            totals = with_order_qty(
                affected_partitions.join(updates, list(DAY_KEY), "semi")
            )
            alerts.upsert(
                materialize(totals.join(fences, list(SERIES_KEY))),
                delete_if=is_null_or_inlier,
            )

    return StreamJob(
        "outlier_alerts",
        warehouse,
        lines.writeStream.foreachBatch(write_batch),
        alerts.read,
    )

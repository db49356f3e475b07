"""Tests for streaming jobs across micro-batches: late data, restarts and replays."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from sparecast.sources.table import Table
from sparecast.sources.updates import MergeOnReadTable
from sparecast.streaming import matching
from sparecast.streaming.billing import maintain_billing_summary
from sparecast.streaming.demand import (
    maintain_daily_demand,
    maintain_outlier_alerts,
    maintain_weekly_trend,
)
from sparecast.streaming.feeds import LandingZone
from sparecast.streaming.matching import match_orders
from tests.faults import stopped_at
from tests.tables import (
    list_parquet_files,
    day,
    create_demand_df,
    create_df,
    collect_sorted_rows,
)

ORDER_DATE = "2024-02-07"
FENCES_SCHEMA = (
    "dealer_id string, part_no string, lower_fence double, upper_fence double"
)


@pytest.fixture
def landing(spark, warehouse):
    return LandingZone(spark, warehouse.path("landing"))


@pytest.fixture
def headers(spark):
    return create_df(spark, "order_headers", [("7", "B1", 1, ORDER_DATE, ORDER_DATE)])


def deliver(landing, table_name, *rows):
    landing.deliver(table_name, create_df(landing.spark, table_name, rows))


def create_order_line(quantity, synced_at=ORDER_DATE, order=1):
    return "7", "B1", order, "a", quantity, synced_at


@pytest.mark.parametrize(
    "step",
    [(Table, "_write"), (Table, "_set_marker"), (MergeOnReadTable, "update", 1, True)],
    ids=["writing", "written", "published"],
)
def test_daily_demand_counts_batch_exactly_once_after_failure(
    landing, headers, warehouse, step
):
    def restart_and_collect():
        job = maintain_daily_demand(landing.stream("order_lines"), headers, warehouse)
        job.catch_up()
        return collect_sorted_rows(job.stored())

    deliver(landing, "order_lines", create_order_line(1.25))
    assert restart_and_collect() == [("7", "a", ORDER_DATE, 1)]
    deliver(
        landing,
        "order_lines",
        create_order_line(10.25),
        create_order_line(None, order=2),
    )
    with stopped_at(*step):
        restart_and_collect()
    assert restart_and_collect() == [
        (None, "a", None, None),
        ("7", "a", ORDER_DATE, 12),
    ]


def test_stream_fails_if_another_job_overwrote_table(landing, headers, warehouse):
    job = maintain_daily_demand(landing.stream("order_lines"), headers, warehouse)
    deliver(landing, "order_lines", create_order_line(1))
    job.catch_up()
    warehouse.demand.overwrite(warehouse.demand.read().checkpoint())
    deliver(landing, "order_lines", create_order_line(1))
    with pytest.raises(Exception, match="another job has written"):
        job.catch_up()


def test_new_stream_does_not_overwrite_demand_from_batch_job(
    spark, landing, headers, warehouse
):
    warehouse.demand.overwrite(create_demand_df(spark, [("8", "b", ORDER_DATE, 4)]))
    deliver(landing, "order_lines", create_order_line(1))
    with pytest.raises(Exception, match="another job has written"):
        maintain_daily_demand(
            landing.stream("order_lines"), headers, warehouse
        ).catch_up()
    assert collect_sorted_rows(warehouse.read_demand()) == [("8", "b", ORDER_DATE, 4)]


def test_micro_batches_only_append_files_and_are_visible_before_compaction(
    spark, landing, warehouse
):
    headers = create_df(
        spark,
        "order_headers",
        [
            ("7", "B1", 1, "2024-01-31", ORDER_DATE),
            ("7", "B1", 2, ORDER_DATE, ORDER_DATE),
        ],
    )
    job = maintain_daily_demand(landing.stream("order_lines"), headers, warehouse)
    file_snapshots = []
    for order_id in (1, 2, 1):
        deliver(landing, "order_lines", create_order_line(1, order=order_id))
        job.catch_up()
        file_snapshots.append(list_parquet_files(warehouse.demand.path))
    assert set() < file_snapshots[0] < file_snapshots[1] < file_snapshots[2]
    expected = [("7", "a", "2024-01-31", 2), ("7", "a", ORDER_DATE, 1)]
    assert collect_sorted_rows(warehouse.read_demand("7")) == expected
    warehouse.demand.compact()
    assert (
        collect_sorted_rows(warehouse.read_demand()) == expected
        and warehouse.demand.label() == "batch-2"
    )


def test_late_order_line_updates_closed_week(landing, headers, warehouse):
    job = maintain_weekly_trend(landing.stream("order_lines"), headers, warehouse)
    for quantity, synced_at in (
        (1.5, "2024-02-11T23:59:59"),
        (4, "2024-02-12T00:00:00"),
    ):
        deliver(landing, "order_lines", create_order_line(quantity, synced_at))
        job.catch_up()
    assert collect_sorted_rows(job.stored()) == [("7", "2024-02-11", 2, 5.5, 1, 4)]


def test_outlier_alert_is_raised_updated_and_cleared(
    spark, landing, headers, warehouse
):
    fences = create_df(spark, FENCES_SCHEMA, [("7", "a", 1, 9)])
    job = maintain_outlier_alerts(
        landing.stream("order_lines"), headers, fences, day("2024-01-31"), warehouse
    )
    alerts = []
    for quantity in (10, 5, -6):
        deliver(landing, "order_lines", create_order_line(quantity))
        if quantity == 5:
            with stopped_at(Table, "upsert"):
                job.catch_up()
        job.catch_up()
        alerts.append(collect_sorted_rows(job.stored(), "order_qty"))
    assert alerts == [[(10,)], [(15,)], []]


def test_billing_batch_replay_is_idempotent(spark, landing, warehouse):
    dealers = create_df(spark, "dealer_master", [("7", "7", "Outlet 7")] * 2)
    job = maintain_billing_summary(landing.stream("billing_lines"), dealers, warehouse)
    sale = ("a", "2023-01-01", "ZSTK", 2.5, 1, "2024-03-17")
    deliver(landing, "billing_lines", ("7", *sale), ("unlisted", *sale))
    job.catch_up()
    deliver(landing, "billing_lines", ("7", *sale))
    with stopped_at(MergeOnReadTable, "update", after=True):
        job.catch_up()
    job.catch_up()
    assert collect_sorted_rows(job.stored()) == [("7", "a", 2, 5, 2)]


def test_state_partitions_scale_with_cores_when_shuffle_partitions_unset(
    spark, warehouse
):
    session = spark.newSession()
    config_key = "spark.sql.shuffle.partitions"
    session.conf.unset(config_key)
    landing = LandingZone(session, warehouse.path("landing"))
    dealers = create_df(session, "dealer_master", [])
    deliver(landing, "billing_lines")
    query = maintain_billing_summary(
        landing.stream("billing_lines"), dealers, replace(warehouse, spark=session)
    ).start()
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == 2 * spark.sparkContext.defaultParallelism
    )
    assert session.conf.get(config_key, None) is None


def test_order_match_window_is_exactly_720_hours(spark, landing, warehouse):
    def restart_and_collect():
        job = match_orders(
            landing.stream("order_lines"), landing.stream("order_headers"), warehouse
        )
        job.catch_up()
        return collect_sorted_rows(job.stored(), "sale_order_id")

    # This 30-day window spans a daylight saving time transition in the session time zone.
    window_start = "2023-09-10T00:00"
    window_end = "2023-10-10T00:00"
    after_window = "2023-10-10T00:00:00.000001"
    lines = [create_order_line(1, window_start, order_id) for order_id in (1, 1, 2)]
    deliver(landing, "order_lines", *lines)
    assert restart_and_collect() == []
    deliver(
        landing,
        "order_headers",
        ("7", "B1", 1, ORDER_DATE, window_end),
        ("7", "B1", 2, ORDER_DATE, after_window),
    )
    deliver(landing, "order_headers", ("7", "B1", 8, ORDER_DATE, "2024-01-01"))
    deliver(landing, "order_lines", create_order_line(1, "2024-01-01", order=9))
    with stopped_at(matching, "pair_up"):
        restart_and_collect()
    assert restart_and_collect() == [(1,), (1,)]


def test_old_rows_are_rescanned_only_for_very_late_data(
    landing, warehouse, monkeypatch
):
    def pair_up_spy(line_side, header_side, max_wait):
        scanned_order_ids.update(
            order_id
            for (order_id,) in collect_sorted_rows(header_side, "sale_order_id")
        )
        return original_pair_up(line_side, header_side, max_wait)

    scanned_order_ids = set()
    original_pair_up = matching.pair_up
    monkeypatch.setattr(matching, "pair_up", pair_up_spy)
    job = match_orders(
        landing.stream("order_lines"), landing.stream("order_headers"), warehouse
    )
    for order_id, synced_at in ((1, "2023-06-01"), (2, "2024-01-01")):
        scanned_order_ids.clear()
        deliver(landing, "order_headers", ("7", "B1", order_id, ORDER_DATE, synced_at))
        deliver(landing, "order_lines", create_order_line(1, synced_at, order_id))
        job.catch_up()
    assert scanned_order_ids == {2}
    deliver(landing, "order_lines", create_order_line(5, "2023-06-01"))
    job.catch_up()
    assert collect_sorted_rows(job.stored(), "sale_order_id", "quantity") == [
        (1, 1),
        (1, 5),
        (2, 1),
    ]

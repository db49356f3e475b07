"""Tests for orders stored in bucketed catalog tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparecast.operators import keys
from sparecast.operators.demand import daily_demand
from sparecast.plans.bucketed import BucketedOrders
from sparecast.sources.inputs import Inputs
from tests.faults import stopped_at
from tests.tables import list_parquet_files, collect_sorted_rows


@pytest.fixture
def tables(spark, warehouse):
    return BucketedOrders(spark, "orders_under_test", 4, warehouse.path("bucketed"))


@pytest.fixture
def orders(spark, awkward_dir):
    inputs = Inputs.from_folder(spark, awkward_dir)
    return inputs.order_lines, inputs.order_headers


@pytest.fixture
def trusting_file_order(spark):
    spark.conf.set("spark.sql.legacy.bucketedTableScan.outputOrdering", True)
    yield
    spark.conf.unset("spark.sql.legacy.bucketedTableScan.outputOrdering")


def split_orders_by_hash(orders):
    return [
        [df.filter(F.pmod(F.hash(*df.columns), 2) == remainder) for df in orders]
        for remainder in (0, 1)
    ]


def test_joins_lines_to_headers_across_batches_without_shuffle(tables, orders):
    first_batch, second_batch = split_orders_by_hash(orders)
    tables.overwrite(*first_batch)
    tables.deliver(*orders, "second")
    tables.deliver(*second_batch, "second")

    demand_df = tables.daily_demand()
    assert collect_sorted_rows(demand_df) == collect_sorted_rows(daily_demand(*orders))
    above_join, _, below_join = (
        demand_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("SortMergeJoin")
    )
    assert above_join.count("Exchange") == 1 and "Exchange" not in below_join
    assert (
        below_join.count("Bucketed: true") == 2
        and len(list_parquet_files(tables.folder)) == 2 * 2 * tables.buckets
    )


def test_batch_is_visible_only_after_both_tables_are_written(tables, orders):
    first_batch, second_batch = split_orders_by_hash(orders)
    tables.overwrite(*first_batch)
    with stopped_at(BucketedOrders, "_insert", 2):
        tables.deliver(*second_batch, "second")
    assert tables.deliveries() == ["first"] and collect_sorted_rows(
        tables.daily_demand()
    ) == collect_sorted_rows(daily_demand(*first_batch))
    tables.deliver(*second_batch, "second")
    assert collect_sorted_rows(tables.daily_demand()) == collect_sorted_rows(
        daily_demand(*orders)
    )


def test_accepts_lines_only_or_headers_only_batches_and_overwrite_drops_previous_batches(
    tables, orders
):
    lines_df, headers_df = orders
    tables.overwrite(lines_df, headers_df, "stale")
    tables.overwrite(lines_df, headers_df.limit(0), "01")
    tables.deliver(lines_df.limit(0), headers_df, "1")
    assert tables.deliveries() == ["01", "1"] and collect_sorted_rows(
        tables.daily_demand()
    ) == collect_sorted_rows(daily_demand(*orders))


def test_tables_compacted_into_more_buckets_join_without_sort(
    spark, tables, orders, warehouse, trusting_file_order
):
    first_batch, second_batch = split_orders_by_hash(orders)
    tables.overwrite(*first_batch)
    tables.deliver(*orders, "again")
    rebucketed = BucketedOrders(
        spark, "larger_orders_under_test", 6, warehouse.path("larger")
    )
    tables.consolidate(rebucketed)
    plan = rebucketed.dated_lines()._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Sort [" not in plan and "Exchange" not in plan
    assert len(list_parquet_files(rebucketed.folder)) == 2 * rebucketed.buckets

    rebucketed.deliver(*second_batch, "later")
    assert collect_sorted_rows(rebucketed.daily_demand()) == collect_sorted_rows(
        daily_demand(*(df.union(df) for df in orders))
    )
    with pytest.raises(ValueError, match="another name"):
        tables.consolidate(tables)


def test_hot_order_key_does_not_skew_buckets(spark, tables):
    key_exprs = [
        "'7' AS dealer_id",
        "'B1' AS branch_id",
        "if(id % 2 = 0, 0, id) AS sale_order_id",
    ]
    lines_df = spark.range(20_000).selectExpr(
        *key_exprs, "string(id % 9) AS part_no", "0.25 AS quantity"
    )
    headers_df = spark.range(20_000).selectExpr(
        *key_exprs, "date'2024-01-01' AS order_date"
    )
    tables.overwrite(lines_df, headers_df)
    partition_sizes = [
        size
        for _, size in tables.dated_lines()
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 2700
    assert collect_sorted_rows(tables.daily_demand()) == collect_sorted_rows(
        daily_demand(lines_df, headers_df)
    )


def test_rejects_sql_injection_in_names(spark, tables):
    # These names are synthetic SQL injection payloads.
    with pytest.raises(ValueError, match="holds only"):
        BucketedOrders(spark, "orders; DROP TABLE demand", 4)
    with pytest.raises(ValueError, match="holds only"):
        tables.deliver(spark.range(1), spark.range(1), "x') --")


@pytest.mark.parametrize(("most_rows", "shuffles"), [(1_000_000, 1), (1, 2)])
def test_batch_is_shuffled_once_unless_order_key_is_skewed(
    tables, orders, monkeypatch, most_rows, shuffles
):
    def record_plan_and_insert(self, kind, df, batch_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_insert(self, kind, df, batch_id)

    plans = []
    original_insert = BucketedOrders._insert
    monkeypatch.setattr(BucketedOrders, "_insert", record_plan_and_insert)
    monkeypatch.setattr(keys, "MAX_KEY_ROWS", most_rows)
    tables.overwrite(*orders)
    assert [plan.count("Exchange") for plan in plans] == [shuffles] * 2
    assert len(list_parquet_files(tables.folder)) == 2 * tables.buckets
    assert collect_sorted_rows(tables.daily_demand()) == collect_sorted_rows(
        daily_demand(*orders)
    )

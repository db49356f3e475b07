"""Tests for the physical plan properties that let jobs scale to large and skewed tables."""

from __future__ import annotations

import re
from contextlib import contextmanager
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from sparecast import sizing
from sparecast.forecasting.blending import forecast_best_blend
from sparecast.forecasting.validation import validate
from sparecast.operators.demand import daily_demand, demand_history
from sparecast.operators.keys import frequent_values, salted_join
from sparecast.operators.order_audit import suspect_lines
from sparecast.operators.outliers import remove_outliers
from sparecast.operators.panel import BLOCK_SIZE, Panel
from sparecast.operators.tallies import (
    add_few_tallies,
    add_tallies,
    classify_demand_changes,
    demand_tallies,
    compute_tally_deltas,
    with_order_qty,
)
from sparecast.queries import accuracy, demand, forecasts, panel, segments
from sparecast.queries.common import Network
from sparecast.settings import HISTORY
from sparecast.streaming import matching
from sparecast.streaming.demand import maintain_outlier_alerts
from sparecast.streaming.feeds import LandingZone, replay
from sparecast.streaming.order_book import OrderBook
from tests.compare import assert_same_rows, run_sql_definition
from tests.tables import (
    list_parquet_files,
    day,
    create_demand_df,
    create_df,
    collect_sorted_rows,
    settings,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Adaptive query execution (AQE) thresholds, scaled down from gigabyte-sized data to fit the test tables.
LOW_SKEW_THRESHOLDS_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


def get_final_plan(df):
    """Run the query and return its final AQE plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def get_shuffle_columns(df):
    """Yield the column names of each shuffle exchange in the plan."""
    plan = df._jdf.queryExecution().executedPlan()
    stack = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            yield list(node.schema().fieldNames())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]


@contextmanager
def checkpointed_steps():
    """Capture the DataFrames checkpointed within the block, since checkpointing truncates the result's lineage."""
    steps = []
    original_checkpoint = DataFrame.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame,
            "checkpoint",
            lambda df: steps.append(df) or original_checkpoint(df),
        )
        yield steps


def get_shuffle_row_counts(df):
    """Run the query and return the number of rows written by each shuffle."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    counts = []
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return counts


def get_max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.fixture
def hot_orders(spark):
    """Return skewed order lines and headers, with half of the rows belonging to one order."""
    key_exprs = [
        "'7' AS dealer_id",
        "'B1' AS branch_id",
        "if(id % 2 = 0, 0, id % 500) AS sale_order_id",
    ]
    lines_df = spark.range(0, 40_000, 1, 8).selectExpr(
        *key_exprs, "string(hash(id) % 9) AS part_no", "hash(id) AS quantity"
    )
    headers_df = spark.range(0, 1000, 1, 8).selectExpr(
        *key_exprs, "date'2022-01-01' + int(sale_order_id) AS order_date"
    )
    return lines_df, headers_df


@pytest.mark.parametrize("job", [daily_demand, suspect_lines])
def test_hot_order_triggers_skew_join(spark, hot_orders, job):
    with settings(spark, LOW_SKEW_THRESHOLDS_CONF):
        assert "skew=true" in get_final_plan(job(*hot_orders))


def test_tally_deltas_use_skew_join_for_hot_order_with_late_header(spark, hot_orders):
    lines_df, headers_df = (
        df.withColumn("synced_at", F.timestamp_micros(F.lit(micros)))
        for micros, df in enumerate(hot_orders)
    )
    with settings(spark, LOW_SKEW_THRESHOLDS_CONF), checkpointed_steps() as steps:
        assert (
            "skew=true"
            in get_final_plan(
                compute_tally_deltas(lines_df, headers_df, since=1, before=2)
            )
            and not steps
        )


def test_merge_does_not_shuffle_unchanged_rows(spark):
    key_exprs = [
        "nullif(string(id % 5), '0') AS dealer_id",
        "string(id) AS part_no",
        "date'2024-01-01' AS order_date",
    ]
    tally_exprs = ["1.25 AS exact_qty", "1L AS line_count", "1L AS measured_count"]
    stored_df, changes_df = (
        spark.range(*id_range).selectExpr(*key_exprs, *tally_exprs)
        for id_range in [(0, 5000), (4980, 5020)]
    )
    with settings(spark, NO_BROADCAST_CONF):
        merged_df = add_few_tallies(stored_df, changes_df)
        assert sum(get_shuffle_row_counts(merged_df)) < 500
        assert collect_sorted_rows(merged_df) == collect_sorted_rows(
            add_tallies(stored_df, changes_df)
        )
        classified_df = classify_demand_changes(merged_df.checkpoint(), changes_df)
        assert sum(get_shuffle_row_counts(classified_df)) < 500
        assert (
            collect_sorted_rows(classified_df, "change")
            == [("insert",)] * 20 + [("update",)] * 20
        )


@pytest.mark.parametrize("stream", ["matching", "alerts"])
def test_hot_order_first_seen_in_second_batch_triggers_skew_join(
    spark, hot_orders, warehouse, monkeypatch, stream
):
    lines_df, headers_df = (
        df.withColumn("synced_at", F.timestamp_seconds(F.lit(0))) for df in hot_orders
    )
    lines_df = lines_df.withColumn("quantity", F.col("quantity").cast("decimal(12,2)"))
    headers_df = headers_df.distinct()
    landing = LandingZone(spark, warehouse.path("landing"))
    original_pair_up = matching.pair_up
    with settings(spark, LOW_SKEW_THRESHOLDS_CONF), checkpointed_steps() as steps:
        monkeypatch.setattr(
            matching, "pair_up", lambda *args: original_pair_up(*args).checkpoint()
        )
        landing.deliver("order_headers", headers_df)
        if stream == "matching":
            job = matching.match_orders(
                landing.stream("order_lines"),
                landing.stream("order_headers"),
                warehouse,
            )
        else:
            fences_df = create_df(
                spark,
                "dealer_id string, part_no string, lower_fence double, upper_fence double",
                [],
            )
            job = maintain_outlier_alerts(
                landing.stream("order_lines"),
                headers_df,
                fences_df,
                day("2021-01-01"),
                warehouse,
            )
        for batch_df in (lines_df.filter("sale_order_id = 1"), lines_df):
            steps.clear()
            landing.deliver("order_lines", batch_df)
            job.catch_up()
        assert "skew=true" in get_final_plan(steps[0])


def test_frequent_values_preserves_input_partitions_and_error_bound(spark):
    values_df = spark.range(0, 60_000, 1, 40).selectExpr("if(id % 3 = 0, 0, id) AS id")
    frequent_df = frequent_values(values_df, "id", 0.1, 0.01)
    (row,), plan = frequent_df.collect(), get_final_plan(frequent_df)
    assert "Coalesce" not in plan and plan.count("Exchange") == 2
    assert (row.id, row.total) == (0, 60_000) and abs(row["count"] - 20_000) <= 600


def test_task_count_has_lower_bound_on_cluster_with_few_initial_executors():
    stub_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master="yarn", defaultParallelism=2)
    )
    assert sizing.task_count(stub_session) == 200


def test_salted_join_spreads_hot_dealer_across_partitions(spark):
    parts_df = spark.range(4000).selectExpr(
        "if(id < 3900, '7', '8') AS dealer_id", "string(id) AS part_no"
    )
    with settings(
        spark,
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        assert (
            get_max_partition_share(
                salted_join(
                    parts_df, parts_df.select("dealer_id").distinct(), ["dealer_id"]
                )
            )
            < 0.4
        )


def test_hot_dealer_series_are_spread_across_partitions(spark):
    demand_df = create_demand_df(
        spark, [("7", part, "2024-03-04", 1) for part in range(30 * BLOCK_SIZE)]
    )
    assert get_max_partition_share(Panel.from_demand(demand_df).series()) < 0.3


def test_panel_shuffles_sales_only_once(spark, awkward_dir):
    assert (
        sum(
            "sales" in columns
            for columns in get_shuffle_columns(
                Network(spark, awkward_dir).panel().sparse()
            )
        )
        == 1
    )


def test_gap_filling_is_batched_and_matches_weekly_rows(spark, awkward_dir):
    weekly_panel = Network(spark, awkward_dir).panel()
    assert "zip_with" not in get_final_plan(weekly_panel.series())
    exploded_df = weekly_panel.series().selectExpr(
        "*", "posexplode(history) AS (week, order_qty)"
    )
    filled_df = exploded_df.selectExpr(
        "dealer_id", "part_no", "first_week + 7 * week AS week_end", "order_qty"
    )
    assert collect_sorted_rows(filled_df) == collect_sorted_rows(
        weekly_panel.rows().drop("source")
    )


def test_hot_dealer_is_written_by_multiple_tasks(spark, warehouse):
    demand_rows = [("7", hash((part,)), "2024-03-04", 1) for part in range(8000)] + [
        ("8", "a", "2024-03-04", 1)
    ]
    with settings(spark, LOW_SKEW_THRESHOLDS_CONF):
        warehouse.demand.overwrite(
            create_demand_df(spark, demand_rows).repartition(8).checkpoint()
        )
    assert len(list_parquet_files(f"{warehouse.demand.path}/dealer_key=7")) > 1
    assert len(list_parquet_files(f"{warehouse.demand.path}/dealer_key=8")) == 1


def test_table_read_caps_file_listing_tasks_when_parallelism_is_unset(spark, warehouse):
    sc = spark.sparkContext
    num_dealers = 2 * sc.defaultParallelism + 40
    warehouse.demand.overwrite(
        create_demand_df(
            spark, [(dealer, "a", "2024-03-04", 1) for dealer in range(num_dealers)]
        )
    )
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        with settings(spark, {sizing.LISTING_PARALLELISM_KEY: "1"}):
            spark.conf.unset(sizing.LISTING_PARALLELISM_KEY)
            warehouse.demand.read()
            assert spark.conf.get(sizing.LISTING_PARALLELISM_KEY, None) is None
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup("listing")
    assert (
        tracker.getStageInfo(tracker.getJobInfo(job_id).stageIds[0]).numTasks
        == 2 * sc.defaultParallelism
    )


def test_shuffled_hash_join_is_used_only_for_small_header_tables(
    spark, hot_orders, monkeypatch
):
    with settings(
        spark,
        NO_BROADCAST_CONF
        | {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0"},
    ):
        assert "ShuffledHashJoin" in get_final_plan(daily_demand(*hot_orders))
        monkeypatch.setattr(sizing, "estimated_bytes", lambda df: 1 << 40)
        assert "SortMergeJoin" in get_final_plan(daily_demand(*hot_orders))


def test_full_table_demand_update_is_merged_in_one_shuffle(
    spark, hot_orders, warehouse
):
    tallies_df = demand_tallies(*hot_orders).withColumn(
        "exact_qty", F.lit(0.3).cast("decimal(38,2)")
    )
    demand_df = with_order_qty(tallies_df).checkpoint()
    warehouse.tallied_demand.overwrite(demand_df)
    warehouse.tallied_demand.update(demand_df)
    with settings(spark, NO_BROADCAST_CONF):
        assert len(list(get_shuffle_columns(warehouse.demand.read()))) == 1
        assert (
            collect_sorted_rows(warehouse.demand.read(), "order_qty")
            == [(1,)] * demand_df.count()
        )


def test_order_date_lookup_prunes_months_for_small_batch(spark, hot_orders, warehouse):
    batch_df = create_df(spark, "order_lines", [("7", "B1", 3, "a", 1, "2024-01-01")])
    date_store = OrderBook.store(hot_orders[1], warehouse)
    assert collect_sorted_rows(
        date_store.dates_for(batch_df), "sale_order_id", "copies"
    ) == [(3, 2)]
    assert set(
        re.findall(r"20\d\d-\d\d", get_final_plan(date_store.dates_for(batch_df)))
    ) == {"2022-01", "2022-02", "2022-03"}


def test_sheet_aggregation_partitions_scale_with_input_size(
    spark, awkward_dir, monkeypatch
):
    sheets_df = Network(spark, awkward_dir).inputs.forecast_sheets
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        sizing, "_GROUPED_PER_TASK", sizing.file_bytes(sheets_df) // num_cores
    )
    totals_df = accuracy.monthly_forecast_totals(spark, awkward_dir)
    assert totals_df.rdd.getNumPartitions() >= 4 * num_cores
    assert_same_rows(
        totals_df.toArrow(), run_sql_definition("monthly_forecast_totals", awkward_dir)
    )


def test_series_cleaning_partitions_scale_with_input_size(
    spark, awkward_dir, monkeypatch
):
    demand_df = Network(spark, awkward_dir).demand()
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        sizing, "_GROUPED_PER_TASK", sizing.file_bytes(demand_df) // num_tasks
    )
    with checkpointed_steps() as steps:
        result_df = forecasts.candidate_forecasts(spark, awkward_dir)
    assert steps[0].rdd.getNumPartitions() >= num_tasks
    assert_same_rows(
        result_df.toArrow(), run_sql_definition("candidate_forecasts", awkward_dir)
    )


def test_lines_are_aggregated_by_day_before_shuffling_by_series(hot_orders):
    plan = get_final_plan(
        remove_outliers(demand_history(daily_demand(*hot_orders), HISTORY))
    )
    shuffle_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    ]
    assert shuffle_keys[:2] == [
        ["dealer_id", "part_no"],
        ["dealer_id", "part_no", "order_date"],
    ]


@pytest.mark.parametrize(
    ("analysis", "pushed", "unread"),
    [
        (
            segments.billing_summary,
            "GreaterThanOrEqual(order_date,2021-12-31)",
            "posted_at",
        ),
        (
            demand.demand_inliers,
            "GreaterThanOrEqual(order_date,2022-01-01)",
            "synced_at",
        ),
        (
            accuracy.strict_accuracy_by_horizon,
            "GreaterThanOrEqual(order_date,2023-11-27)",
            "synced_at",
        ),
        (
            accuracy.planner_interval_quality,
            "LessThanOrEqual(order_date,2024-03-06)",
            "synced_at",
        ),
        (demand.part_demand_lookup, "EqualTo(part_no,LU1000450)", "synced_at"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, analysis, pushed, unread
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(analysis(spark, awkward_dir))
    assert pushed in plan and unread not in plan


@pytest.mark.parametrize(
    "analysis", [segments.top_parts_per_dealer, accuracy.worst_forecast_parts]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, awkward_dir, analysis):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_final_plan(analysis(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "analysis",
    [
        accuracy.accuracy_by_abc,
        accuracy.constrain_planner_forecasts,
        accuracy.planner_interval_quality,
        accuracy.scoring_rule_comparison,
        demand.billing_vs_demand,
        demand.outlier_matrix,
        forecasts.best_model_per_series,
        forecasts.ensemble_forecast,
        forecasts.intermittent_demand_forecast,
        forecasts.leakage_comparison,
        panel.cleaning_impact,
        panel.weekly_matrix_export,
        segments.abc_method_comparison,
        segments.segments_refresh,
    ],
)
def test_plans_avoid_cartesian_products_broadcasts_single_partitions_and_row_udfs(
    spark, awkward_dir, analysis
):
    with settings(spark, NO_BROADCAST_CONF), checkpointed_steps() as steps:
        result_df = analysis(spark, awkward_dir)
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in steps] + [
            get_final_plan(result_df)
        ]
    assert not re.search(
        "CartesianProduct|Broadcast|SinglePartition|BatchEvalPython", "".join(plans)
    )


def test_interval_quality_reuses_backtest_training_panel(spark, awkward_dir):
    with checkpointed_steps() as steps:
        forecasts.backtest_interval_quality(spark, awkward_dir)
    assert sum("sales" in df.columns for df in steps) == 1


@pytest.mark.parametrize("fill", ["mean", "zero"])
def test_weeks_after_origin_match_filtered_full_panel(spark, awkward_dir, fill):
    weekly_panel = Network(spark, awkward_dir).panel()
    for origin in map(day, ("2020-01-05", "2023-11-26", "2024-03-06", "2024-03-17")):
        expected_df = (
            weekly_panel.rows(fill).filter(F.col("week_end") > origin).drop("source")
        )
        assert collect_sorted_rows(
            weekly_panel.weeks_after(origin, fill)
        ) == collect_sorted_rows(expected_df)


def test_matching_writes_int64_timestamps_and_restores_session_conf(
    spark, awkward_dir, warehouse
):
    inputs = Network(spark, awkward_dir).inputs
    landing = LandingZone(spark, warehouse.path("landing"))
    job = matching.match_orders(
        landing.stream("order_lines"), landing.stream("order_headers"), warehouse
    )
    replay(
        job,
        landing,
        {"order_lines": inputs.order_lines, "order_headers": inputs.order_headers},
        batches=2,
    )
    columns = [
        column
        for path in list_parquet_files(warehouse.root)
        for column in pq.ParquetFile(path).schema
    ]
    assert {
        column.physical_type for column in columns if column.name.endswith("synced_at")
    } == {"INT64"}
    assert spark.conf.get("spark.sql.parquet.outputTimestampType", None) is None


@pytest.mark.parametrize(
    "analysis", [forecasts.candidate_forecasts, forecasts.candidate_metrics]
)
def test_daily_aggregation_and_cleaning_share_size_bounded_partitions(
    spark, awkward_dir, monkeypatch, analysis
):
    demand_df = Network(spark, awkward_dir).demand()
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        sizing, "_GROUPED_PER_TASK", sizing.file_bytes(demand_df) // num_tasks
    )
    with checkpointed_steps() as steps:
        result_df = analysis(spark, awkward_dir)
    (post_join_columns,) = (
        columns
        for columns in get_shuffle_columns(steps[0])
        if {"part_no", "order_date"} <= set(columns)
    )
    assert (
        "quantity" in post_join_columns and steps[0].rdd.getNumPartitions() >= num_tasks
    )
    assert_same_rows(
        result_df.toArrow(), run_sql_definition(analysis.__name__, awkward_dir)
    )


def test_demand_by_series_falls_back_to_pre_aggregation_for_skewed_series(
    spark, awkward_dir, monkeypatch
):
    network = Network(spark, awkward_dir)
    monkeypatch.setattr(sizing, "_GROUPED_PER_TASK", 1)
    monkeypatch.setattr("sparecast.operators.keys.MAX_KEY_ROWS", 1)
    assert list(get_shuffle_columns(network.demand(by_series=True))) == list(
        get_shuffle_columns(network.demand())
    )

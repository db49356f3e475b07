"""End-to-end tests for the planning cycle and CLI, from input tables to stored reports."""

from __future__ import annotations

import shlex
from dataclasses import replace

import pyarrow.compute as pc
import pytest

from sparecast.cli import parse_arguments, run_command
from sparecast.sources.inputs import Inputs
from sparecast.streaming.feeds import LandingZone
from tests.compare import assert_same_rows, run_sql_definition
from tests.tables import list_parquet_files, collect_sorted_rows


def command(spark, command_line):
    return run_command(spark, parse_arguments(shlex.split(command_line)))


def test_reads_from_and_writes_to_catalog_tables(spark, awkward_dir, warehouse):
    spark.sql("CREATE DATABASE sales")
    for name in ("billing_lines", "dealer_master"):
        spark.read.parquet(f"{awkward_dir}/{name}.parquet").write.saveAsTable(
            f"sales.{name}"
        )
    options = "--database sales --abc-method pareto --save-as sales.classes"
    command(spark, f"segment --warehouse '{warehouse.root}' {options}")
    assert_same_rows(
        spark.table("sales.classes").toArrow(),
        run_sql_definition("segment_parts_pareto", awkward_dir),
    )


def test_merge_demand_runs_initial_then_incremental_load(spark, awkward_dir, warehouse):
    merge_command = (
        f"merge-demand --inputs {awkward_dir} --warehouse '{warehouse.root}'"
    )
    assert command(spark, f"{merge_command} --before 2024-02-01").isEmpty()
    assert_same_rows(
        command(spark, merge_command).toArrow(),
        run_sql_definition("daily_demand_merge", awkward_dir),
    )
    result_df = command(
        spark, f"look-up 0700 --warehouse '{warehouse.root}' --after 2024-01-20"
    )
    assert_same_rows(
        result_df.toArrow(), run_sql_definition("dealer_demand_lookup", awkward_dir)
    )


def test_stream_processes_landing_zone_backlog(spark, awkward_dir, warehouse, tmp_path):
    LandingZone(spark, str(tmp_path)).deliver(
        "order_lines", Inputs.from_folder(spark, awkward_dir).order_lines
    )
    options = (
        f"--inputs {awkward_dir} --warehouse '{warehouse.root}' --landing {tmp_path}"
    )
    command(spark, f"stream daily_demand {options}")
    assert_same_rows(
        warehouse.read_demand().toArrow(),
        run_sql_definition("daily_demand", awkward_dir),
    )


def test_published_weekly_forecast_is_immutable(spark, awkward_dir, warehouse):
    options = f"--inputs {awkward_dir} --warehouse '{warehouse.root}'"
    initial_rows = collect_sorted_rows(
        command(spark, f"reforecast 2024-01-28 {options}")
    )
    initial_files = list_parquet_files(warehouse.root)
    assert set(
        collect_sorted_rows(
            command(spark, f"reforecast 2024-02-11 {options}"), "origin"
        )
    ) == {("2024-02-11",)}
    later_files = list_parquet_files(warehouse.root)
    assert (
        collect_sorted_rows(command(spark, f"reforecast 2024-01-28 {options}"))
        == initial_rows
    )
    assert initial_files < later_files == list_parquet_files(warehouse.root)


def test_consolidate_orders_preserves_demand(spark, awkward_dir):
    demand_df = command(
        spark, f"bucket-orders outgrown 2024-w10 --inputs {awkward_dir} --buckets 2"
    )
    assert collect_sorted_rows(
        command(spark, "consolidate-orders outgrown regrown --buckets 3")
    ) == collect_sorted_rows(demand_df)


@pytest.mark.parametrize(
    "text",
    [
        "demand --warehouse w",
        "demand --warehouse w --inputs i --database d",
        "backtest --warehouse w --runs M1,2024-01-29,6,2024-02",
        "backtest --warehouse w --weights luck=1",
        "analyze everything --inputs i",
    ],
)
def test_rejects_invalid_cli_arguments(text):
    with pytest.raises(SystemExit):
        parse_arguments(text.split())

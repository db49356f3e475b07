"""Tests for input schema validation, table storage, CSV sheets and scratch directories."""

from __future__ import annotations

import csv
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sparecast.queries import accuracy, streams
from sparecast.sources.inputs import SchemaError, enforce_schema
from sparecast.sources.planner_csv import read_inferred_csv
from sparecast.sources.scratch import shared_scratch_folder
from sparecast.sources.sheets import parse_sheets, read_sheet_files, unpack_sheets
from sparecast.sources.table import IncompleteTable, Table
from sparecast.sources.warehouse import BY_DEALER
from tests.awkward import DEALERS
from tests.compare import assert_same_rows, run_sql_definition
from tests.faults import stopped_at
from tests.tables import (
    list_parquet_files,
    create_df,
    collect_sorted_rows,
    write_inputs,
)

STOCK_SCHEMA = "dealer_id string, part_no string, units int"
WEEKLY_UNITS_SCHEMA = "dealer_id string, part_no string, week_end date, units bigint"


@pytest.fixture
def stock(spark, warehouse):
    table = warehouse.table("stock", STOCK_SCHEMA, ("dealer_id", "part_no"), BY_DEALER)
    table.overwrite(
        create_df(
            spark,
            STOCK_SCHEMA,
            [("7", "a", 1), ("7", None, 2), ("8", "a", 3), (None, "a", 4)],
        ),
        "first",
    )
    return table


def test_enforce_schema_rejects_missing_columns_and_lossy_types(spark):
    with pytest.raises(
        SchemaError, match="dealer_id is int, not string; outlet_name is missing"
    ):
        enforce_schema(
            create_df(spark, "dealer_id int, outlet_id string", []), "dealer_master"
        )


def test_enforce_schema_widens_numeric_types_and_drops_extra_columns(spark):
    schema = "note string, SALE_ORDER_ID int, dealer_id string, branch_id string, order_date date, synced_at timestamp"
    assert (
        enforce_schema(create_df(spark, schema, []), "order_headers").dtypes
        == create_df(spark, "order_headers", []).dtypes
    )


def test_partitioning_by_dealer_preserves_ids(spark, stock):
    df = create_df(
        spark,
        STOCK_SCHEMA,
        [(dealer, "a", 1) for dealer in (*DEALERS, None, "9" * 300)],
    )
    stock.overwrite(df)
    assert collect_sorted_rows(stock.read()) == collect_sorted_rows(df)
    assert collect_sorted_rows(stock.read_key("")) == [("", "a", 1)]


@pytest.mark.parametrize(
    "limit", [10, 1], ids=["partitions by name", "partitions by join"]
)
def test_upsert_updates_inserts_and_deletes_by_key(spark, stock, monkeypatch, limit):
    monkeypatch.setattr("sparecast.sources.table._MAX_NAMED_PARTITIONS", limit)
    untouched_files = list_parquet_files(f"{stock.path}/dealer_key=8")
    changes_df = create_df(
        spark,
        STOCK_SCHEMA,
        [("7", None, 20), ("9", "a", None), (None, "a", 0), ("6", "absent", 0)],
    )
    for _ in range(2):
        stock.upsert(changes_df, delete_if=F.col("units") == 0, label="second")
        stored_df = spark.read.parquet(stock.path).drop("dealer_key")
        assert collect_sorted_rows(stored_df) == [
            ("7", None, 20),
            ("7", "a", 1),
            ("8", "a", 3),
            ("9", "a", None),
        ]
    assert stock.label() == "second"
    assert list_parquet_files(f"{stock.path}/dealer_key=8") == untouched_files
    assert not list(Path(stock.path).glob("_staged/*"))
    assert len(list(Path(stock.path).glob("_markers/0*"))) == 1


@pytest.fixture
def billed(spark, warehouse):
    table = replace(warehouse.per_billed_part("stock", STOCK_SCHEMA), max_pending=3)
    table.overwrite(
        create_df(spark, STOCK_SCHEMA, [(dealer, "a", 0) for dealer in range(2000)]),
        "first",
    )
    return table


def test_small_update_does_not_rewrite_existing_files(spark, billed):
    existing_files = list_parquet_files(billed.path)
    billed.update(
        create_df(spark, STOCK_SCHEMA, [(dealer, "a", 1) for dealer in range(50)]),
        "second",
    )
    (new_file,) = list_parquet_files(billed.path) - existing_files
    assert (
        existing_files < list_parquet_files(billed.path)
        and spark.read.parquet(str(new_file)).count() == 50
    )
    assert collect_sorted_rows(billed.read().groupBy("units").count()) == [
        (0, 1950),
        (1, 50),
    ]
    assert (
        collect_sorted_rows(billed.read_key("7")) == [("7", "a", 1)]
        and billed.label() == "second"
    )


def test_pending_updates_are_compacted_and_uncommitted_update_is_ignored(spark, billed):
    billed.update(
        create_df(spark, STOCK_SCHEMA, [("7", "a", 1), ("7", None, 1)]), "second"
    )
    with stopped_at(Table, "_set_marker"):
        billed.update(create_df(spark, STOCK_SCHEMA, [("7", "stopped", 9)]), "never")
    assert billed.label() == "second" and billed.read().count() == 2001
    for units in (None, 3):
        billed.update(create_df(spark, STOCK_SCHEMA, [("7", None, units)]), "last")
    parquet_df = spark.read.parquet(billed.path).filter("dealer_id = '7'")
    for df in (parquet_df, billed.read_key("7")):
        assert collect_sorted_rows(df, "part_no", "units") == [(None, 3), ("a", 1)]
    assert billed.label() == "last"


def test_read_rejects_mismatched_bucket_count(warehouse, billed):
    with pytest.raises(IncompleteTable, match="not laid out by dealer_bucket_of_64"):
        replace(warehouse, dealer_buckets=64).per_billed_part(
            "stock", STOCK_SCHEMA
        ).read_key("7")


def test_read_rejects_partially_written_table(spark, stock):
    with stopped_at(Table, "_set_marker"):
        stock.overwrite(create_df(spark, STOCK_SCHEMA, [("7", "a", 9)]))
    with pytest.raises(IncompleteTable):
        stock.read()


def test_recover_restores_partition_lost_during_upsert(spark, stock):
    with stopped_at(Table, "_write"):
        stock.upsert(create_df(spark, STOCK_SCHEMA, [("7", "a", 9)]), label="second")
    create_df(spark, STOCK_SCHEMA, []).write.parquet(
        f"{stock.path}/dealer_key=7", mode="overwrite"
    )
    with pytest.raises(IncompleteTable):
        stock.read()
    stock.recover()
    assert collect_sorted_rows(stock.read_key("7")) == [("7", None, 2), ("7", "a", 9)]
    assert stock.label() == "second"


def test_sheet_file_names_on_disk_are_not_url_decoded(spark, tmp_path):
    for dealer, units in (("A%41", 1), ("AA", 2)):
        (tmp_path / f"forecast_{dealer}_M1.csv").write_text(f",a\n2024-01-07,{units}\n")
    forecasts_df = parse_sheets(read_sheet_files(spark, str(tmp_path)))
    assert collect_sorted_rows(forecasts_df, "dealer_id", "predicted_qty") == [
        ("A%41", 1),
        ("AA", 2),
    ]


def test_wide_sheet_keeps_cells_aligned_with_headers_across_column_chunks(spark):
    numbers = ",".join(map(str, range(1234)))
    csv_text = f",{numbers}\n2024-01-07,{numbers},9\n2024-01-14,0"
    sheet_df = create_df(spark, "forecast_sheets", [("forecast_7_M1.csv", csv_text)])
    assert collect_sorted_rows(parse_sheets(sheet_df), "predicted_qty", "part_no") == [
        (n, str(n)) for n in (0, *range(1234))
    ]


@pytest.mark.parametrize(
    "analysis",
    [
        accuracy.load_saved_forecasts,
        accuracy.score_saved_forecasts,
        streams.stream_sheet_scoring,
    ],
)
def test_sheet_queries_handle_names_exceeding_file_name_limit(
    spark, tmp_path, analysis
):
    dealers = ("店" * 100, "9" * 300, "A%41", "AA")
    order_date = "2023-12-06"
    file_names = [
        "記" * 90 + ".txt",
        *(f"forecast_{dealer}_M1.csv" for dealer in dealers),
    ]
    input_dir = write_inputs(
        tmp_path,
        forecast_sheets=[
            (name, f",a\n2023-12-10,{units}") for units, name in enumerate(file_names)
        ],
        order_lines=[(dealer, "B1", 1, "a", 2, order_date) for dealer in dealers],
        order_headers=[(dealer, "B1", 1, order_date, order_date) for dealer in dealers],
    )
    actual = analysis(spark, input_dir).toArrow()
    assert actual.num_rows == len(dealers)
    assert_same_rows(actual, run_sql_definition(analysis.__name__, input_dir))


def test_unpack_sheets_prevents_path_traversal(spark, tmp_path):
    # Synthetic file names that attempt path traversal.
    file_names = ("forecast_../../7_M1.csv", "a/../../outside.csv", "/outside.csv")
    output_dir = tmp_path / "inner" / "sheets"
    unpack_sheets(
        create_df(
            spark,
            "forecast_sheets",
            [(name, ",007\r\n2024-01-07,2.9") for name in file_names],
        ),
        str(output_dir),
    )
    assert {path.parent for path in tmp_path.rglob("*.csv")} == {output_dir}
    assert collect_sorted_rows(
        parse_sheets(read_sheet_files(spark, str(output_dir)))
    ) == [("../../7", "M1", "007", "2024-01-07", 2)]


def test_scratch_folder_uses_checkpoint_dir_and_falls_back_to_warehouse_dir(
    spark, monkeypatch
):
    assert shared_scratch_folder(spark).startswith(
        f"{spark.conf.get('spark.checkpoint.dir')}/"
    )
    original_get = type(spark.conf).get
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda *args: None if "spark.checkpoint.dir" in args else original_get(*args),
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert shared_scratch_folder(spark).startswith(
        f"{spark.conf.get('spark.sql.warehouse.dir')}/"
    )


def test_csv_schema_is_inferred_from_all_files_and_ids_stay_strings(spark, tmp_path):
    for name, line in {
        "a": "0700,12E07,2024-02-04,3,1",
        "b": "700,00450,2024-02-11,2.5,",
    }.items():
        (tmp_path / f"{name}.csv").write_text(
            f"Dealer,Part no.,Week,Units,Run\n{line}\n"
        )
    df = read_inferred_csv(spark, str(tmp_path), ["Dealer", "Part no."])
    assert [dtype for _, dtype in df.dtypes] == [
        "string",
        "string",
        "date",
        "double",
        "int",
    ]
    assert {(*row[:2], *row[3:]) for row in df.collect()} == {
        ("0700", "12E07", 3, 1),
        ("700", "00450", 2.5, None),
    }
    with pytest.raises(ValueError, match="no columns"):
        read_inferred_csv(spark, str(tmp_path), ["dealer_id"])

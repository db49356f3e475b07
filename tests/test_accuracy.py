"""Tests for scoring saved and external forecasts on hand-computed cases. The invalid CSV rows are synthetic."""

from __future__ import annotations

import pytest

from sparecast.operators import accuracy
from sparecast.operators.planner import clip_to_history
from sparecast.plans.planner import import_planner_export
from tests.tables import (
    create_demand_df,
    create_df,
    collect_sorted_rows,
    create_series_df,
)

SHEET = (
    ",007\n2024-02-04,14.9\n2024-02-11,8\n2024-02-18,11.2\n2024-02-25,6\n2024-03-03,9\n"
)
SALES = {
    "2024-01-31": 5,
    "2024-02-02": 10,
    "2024-02-14": 10,
    "2024-02-15": 300,
    "2024-02-27": 7,
    "2024-03-01": 8,
}
PLANNER_HEADER = "dealer_id,part_no,origin,week_end,predicted_qty,lower_qty,upper_qty"


@pytest.fixture
def demand(spark):
    return create_demand_df(
        spark, [("7", "007", sale_date, qty) for sale_date, qty in SALES.items()]
    )


def test_volumes_require_order_and_predicted_qty_above_threshold(spark):
    schema = "dealer_id string, month string, abc_class string, order_qty double, predicted_qty bigint"
    parts = [("A", 11, 11), ("A", 10, 11), ("B", 11, 10), (None, 50, 50)]
    volumes_df = accuracy.volume_by_value_class(
        create_df(spark, schema, [("7", "2024-02", *part) for part in parts])
    )
    assert collect_sorted_rows(volumes_df) == [
        ("7", "2024-02", 11, None, None, 11, None, None)
    ]


def test_planner_rows_are_accepted_or_rejected_with_a_reason(
    spark, warehouse, tmp_path
):
    lines = [
        "0700,copy,2024-01-28,2024-02-04,5,n/a,9",
        "0700,copy,20240128,20240204,5.0,,9",
        "700,copy,2024-01-28,2024-02-04,-1,,",
        "0700,torn,2024-01-28,2024-02-04,5,,",
        "0700,torn,2024-01-28,2024-02-04,5,4,",
        '0700,comma,2024-01-28,2024-02-04,"12,5",,',
        "0700,leap,2024-01-28,2024-02-30,5,,",
        ",nobody,2024-01-28,2024-02-04,5,,",
    ]
    (tmp_path / "export.csv").write_text("\n".join([PLANNER_HEADER, *lines]))
    import_planner_export(str(tmp_path / "export.csv"), warehouse, view="planned")
    accepted_df = spark.sql(
        "SELECT * FROM planned WHERE dealer_id = :id", args={"id": "0700"}
    )
    assert collect_sorted_rows(accepted_df) == [
        ("0700", "copy", "2024-01-28", "2024-02-04", 5, None, 9)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(warehouse.path("planner/rejected")),
        "part_no",
        "predicted_qty",
        "reason",
    ) == [
        ("comma", "12,5", "bad_predicted_qty"),
        ("leap", "5", "bad_week_end"),
        ("nobody", "5", "missing_dealer_id"),
        ("torn", "5", "conflicting_values"),
        ("torn", "5", "conflicting_values"),
    ]


def test_planner_import_raises_on_reordered_columns(warehouse, tmp_path):
    header = PLANNER_HEADER.replace("lower_qty,upper_qty", "upper_qty,lower_qty")
    (tmp_path / "export.csv").write_text(f"{header}\n7,a,2024-01-28,2024-02-04,5,9,1")
    with pytest.raises(Exception, match="CSV header does not conform"):
        import_planner_export(str(tmp_path / "export.csv"), warehouse)


def test_planner_forecasts_are_clipped_using_history_up_to_their_origin(spark):
    schema = "dealer_id string, part_no string, origin date, week_end date, predicted_qty double"
    rows = [
        ("a", "2024-02-04", 50),
        ("a", "2024-02-11", -9),
        ("a", "2024-02-18", 6.5),
        ("new", "2024-02-04", 50),
    ]
    forecasts_df = create_df(
        spark,
        schema,
        [("7", part, "2024-01-21", week, qty) for part, week, qty in rows],
    )
    clipped_df = clip_to_history(
        forecasts_df, create_series_df(spark, {("7", "a"): [2, 4, 1000]}, 1)
    )
    assert [row[-3:] for row in collect_sorted_rows(clipped_df)] == [
        (2, 50, 7),
        (2, -9, 0),
        (2, 6.5, 6.5),
        (0, 50, 50),
    ]

"""Tests for column expressions and settings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparecast.functions import calendar, cells, measures
from sparecast.settings import Bounds, DateRange, Run, SearchSettings
from tests.awkward import DEALERS, PARTS
from tests.tables import day, create_df, collect_sorted_rows


def assert_maps(spark, column_func, data_type, expected):
    df = create_df(spark, f"index int, value {data_type}", enumerate(expected))
    results = [
        result
        for _, result in collect_sorted_rows(
            df.select("index", column_func(F.col("value")).alias("result"))
        )
    ]
    assert dict(zip(expected, results)) == expected


def test_week_end_returns_sunday(spark):
    expected = {
        "2023-12-03": "2023-12-03",
        "2023-12-04": "2023-12-10",
        "2024-01-01": "2024-01-07",
        None: None,
    }
    assert_maps(spark, calendar.week_end, "date", expected)


def test_month_label_uses_calendar_year_at_year_end(spark):
    assert_maps(
        spark,
        calendar.month_label,
        "date",
        {"2023-12-31": "2023-12", "2024-12-30": "2024-12"},
    )


def test_utc_day_truncates_timestamp_to_utc_date(spark):
    expected = {
        "2024-01-07T23:59:59.999999": "2024-01-07",
        "2024-01-08": "2024-01-08",
        "1969-12-31T12:00": "1969-12-31",
    }
    assert_maps(spark, calendar.utc_day, "timestamp", expected)


def test_whole_units_rounds_half_away_from_zero(spark):
    assert_maps(
        spark,
        measures.whole_units,
        "decimal(12,2)",
        {0.5: 1, 2.5: 3, -2.5: -3, 2.49: 2, None: None},
    )


def test_percentage_errors_are_null_for_zero_denominator(spark):
    df = create_df(spark, "a double, f double", [(0, 0), (0, 3), (10, 0), (-10, 30)])
    errors_df = df.withColumns(
        {"mape": measures.mape(df.a, df.f), "smape": measures.smape(df.a, df.f)}
    )
    assert collect_sorted_rows(errors_df) == [
        (-10, 30, 400, 200),
        (0, 0, None, None),
        (0, 3, None, 200),
        (10, 0, 100, 200),
    ]


# The malformed values below are synthetic test data.
def test_parses_only_valid_iso_or_compact_dates(spark):
    invalid_values = [
        "2023-02-29",
        "20230229",
        "2024-1-7",
        "2024-1-07",
        " 2024-01-07",
        "2024-01-07\n",
        "2024",
        "",
        "２0240107",
    ]
    expected = {
        "2024-02-29": "2024-02-29",
        "20240229": "2024-02-29",
        **dict.fromkeys(invalid_values),
    }
    assert_maps(spark, cells.iso_or_compact_date, "string", expected)


def test_parses_only_plain_decimal_numbers(spark):
    invalid_values = [
        "n/a",
        "NaN",
        "12,5",
        "-",
        "1e3",
        "+1",
        "1.",
        ".5",
        " 1",
        "1\n",
        "１",
        "1" * 16,
        "1d",
    ]
    assert_maps(
        spark,
        cells.plain_number,
        "string",
        {"007": 7, "-2.50": -2.5, **dict.fromkeys(invalid_values)},
    )


def test_forecast_quantities_are_truncated_toward_zero(spark):
    expected = {
        "2.9": 2,
        "-2.9": -2,
        "3.5e-06": 0,
        "1.2E+2": 120,
        "1e15": None,
        "1e999": None,
        "inf": None,
        "": None,
    }
    assert_maps(
        spark,
        lambda col: F.when(cells.is_quantity(col), cells.truncated_units(col)),
        "string",
        expected,
    )


def test_csv_quoting_round_trips(spark):
    values = (*PARTS, '"', '""')
    assert_maps(
        spark,
        lambda col: cells.csv_unquote(cells.csv_quote(col)),
        "string",
        dict(zip(values, values)),
    )


def test_path_keys_are_unique_on_case_insensitive_filesystems(spark):
    ids_df = create_df(
        spark,
        "id string",
        [(name,) for name in (*DEALERS, None, "~null", "..", "9" * 300)],
    )
    keys = dict(
        collect_sorted_rows(ids_df.withColumn("key", cells.path_key(ids_df.id)))
    )
    assert keys["0700"] == "0700"
    assert len({key.lower() for key in keys.values()}) == len(keys)
    assert all(len(key) < 70 and not set(key) & set("/. '%*") for key in keys.values())


def test_month_date_range_covers_full_month():
    assert DateRange.of_month("2024-02") == DateRange(
        day("2024-02-01"), day("2024-02-29")
    )
    assert DateRange.of_month("2023-12") == DateRange.after(
        day("2023-11-30"), day("2023-12-31")
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: DateRange(day("2024-01-02"), day("2024-01-01")),
        lambda: Run("monday", day("2024-01-29"), 6, "2024-02"),
        lambda: Run("no weeks", day("2024-01-28"), 0, "2024-02"),
        lambda: Run("no month", day("2024-01-28"), 6, "February"),
        lambda: Bounds(level=70),
        lambda: SearchSettings(generations=0),
        lambda: SearchSettings(shortlist_share=0),
    ],
)
def test_rejects_invalid_settings(make):
    with pytest.raises(ValueError):
        make()

"""Tests for billing totals, ABC/FMS classification and segmentation using hand-computed cases."""

from __future__ import annotations

from decimal import Decimal
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparecast.operators.billing import list_outlets, summarize_billing
from sparecast.operators.quantiles import exact_quantiles
from sparecast.operators.ranking import running_totals
from sparecast.operators.segmentation import part_type, segment, value_edges
from sparecast.settings import BillingScope, DateRange
from tests.tables import day, create_df, collect_sorted_rows


def create_summary_df(spark, rows):
    return create_df(
        spark,
        "dealer_id string, part_no string, order_count bigint, value decimal(18,2)",
        rows,
    )


def create_billing_df(spark, rows):
    """Create billing lines within the default period from (dealer, part, amount) tuples."""
    lines = [
        (dealer, part, "2023-01-01", "ZSTK", amount, 1, "2023-01-02")
        for dealer, part, amount in rows
    ]
    return create_df(spark, "billing_lines", lines)


def master(spark, *dealers):
    return create_df(
        spark,
        "dealer_master",
        [(dealer, dealer, f"Outlet {dealer}") for dealer in dealers],
    )


def get_part_classes_by_dealer(segments_df, class_column):
    """Map each dealer to its concatenated class labels, ordered by part number."""
    classes = {}
    for dealer, _, label in collect_sorted_rows(
        segments_df, "dealer_id", "part_no", class_column
    ):
        classes[dealer] = classes.get(dealer, "") + label
    return classes


def test_default_and_pareto_abc_methods_rank_in_opposite_order(spark):
    values = [10, 20, 30, 40, 50, 60, 70, 80, 900, 1000]
    summary_df = create_summary_df(
        spark, [("d", index, 1, value) for index, value in enumerate(values)]
    )
    assert collect_sorted_rows(value_edges(summary_df), "abc_class", "upper_edge") == [
        ("A", 244),
        ("B", 955),
        ("C", 1000),
    ]
    assert get_part_classes_by_dealer(segment(summary_df), "abc_class") == {
        "d": "AAAAAAAABC"
    }
    assert get_part_classes_by_dealer(segment(summary_df, "pareto"), "abc_class") == {
        "d": "CCCCCBBBBA"
    }


def test_duplicate_bin_edges_leave_class_b_empty(spark):
    summary_df = create_summary_df(
        spark, [("d", f"{index:02}", 1, 5 if index == 29 else 1) for index in range(30)]
    )
    assert get_part_classes_by_dealer(segment(summary_df), "abc_class") == {
        "d": "A" * 29 + "C"
    }


def test_fms_classes_use_inclusive_bounds_and_break_ties_by_part(spark):
    counts = {
        "bounds": [50, 30, 15, 5],
        "ties": [40, 40, 10, 10],
        "single": [9],
        "many": [1] * 75,
    }
    rows = [
        (dealer, f"{index:02}", count, 1)
        for dealer in counts
        for index, count in enumerate(counts[dealer])
    ]
    classes = get_part_classes_by_dealer(
        segment(create_summary_df(spark, rows)), "fms_class"
    )
    assert classes == {
        "bounds": "FFMS",
        "ties": "FFMS",
        "single": "S",
        "many": "F" * 60 + "M" * 11 + "S" * 4,
    }


def test_part_type_maps_all_class_codes(spark):
    codes_df = create_df(
        spark,
        "code string",
        [(abc + fms,) for abc in "ABC" for fms in "FMS"] + [(None,)],
    )
    types = dict(
        collect_sorted_rows(codes_df.withColumn("type", part_type(codes_df.code)))
    )
    non_default_types = {
        "AF": "Runner",
        "AM": "Runner",
        "BF": "Runner",
        "BM": "Repeater",
        "CF": "Repeater",
    }
    assert types == dict.fromkeys(types, "Stranger") | non_default_types


def test_rejects_unknown_abc_method(spark):
    with pytest.raises(ValueError, match="abc_method"):
        segment(create_summary_df(spark, []), "alphabetical")


def test_duplicate_dealer_master_rows_do_not_double_count_billing(spark):
    billing_df = create_billing_df(
        spark,
        [
            ("7", "a", None),
            ("7", "a", None),
            ("7", None, 5),
            ("007", "a", 5),
            (None, "a", 5),
        ],
    )
    assert collect_sorted_rows(
        summarize_billing(billing_df, master(spark, "7", "7", None))
    ) == [("7", "a", 2, 0, 2)]


def test_billing_period_and_order_types_are_configurable(spark):
    dates = ("2020-01-31", "2020-02-01", "2020-02-29", "2020-03-01")
    lines = [
        ("7", f"{order_type} {date}", date, order_type, 1, 1, date)
        for order_type in ("ZSTK", "YWTY")
        for date in dates
    ]
    scope = BillingScope(DateRange(day("2020-02-01"), day("2020-02-29")), ("YWTY",))
    summary_df = summarize_billing(
        create_df(spark, "billing_lines", lines), master(spark, "7"), scope
    )
    assert collect_sorted_rows(summary_df, "part_no") == [
        ("YWTY 2020-02-01",),
        ("YWTY 2020-02-29",),
    ]


def test_list_outlets_filters_to_single_outlet(spark):
    assert collect_sorted_rows(list_outlets(master(spark, "7", "7", "007"), "7")) == [
        ("7", "Outlet 7", 1)
    ]


@pytest.mark.parametrize("max_rows", [10, 10_000], ids=["sliced", "windowed"])
def test_running_totals_match_python_reference(spark, max_rows):
    rng = Random(1)
    rows = [
        (rng.choice(["hot"] * 9 + list("abcd")), index, rng.randint(-3, 9))
        for index in range(600)
    ]
    df = create_df(spark, "dealer string, part int, amount bigint", rows)
    expected = []
    for dealer in {row[0] for row in rows}:
        sorted_rows = sorted(
            (row for row in rows if row[0] == dealer), key=lambda row: (-row[2], row[1])
        )
        running_sums = list(accumulate(row[2] for row in sorted_rows))
        expected += [
            (*row, index + 1, running_sums[index], running_sums[-1])
            for index, row in enumerate(sorted_rows)
        ]
    totals_df = running_totals(
        df, ["dealer"], [F.desc("amount"), F.col("part")], F.col("amount"), max_rows
    )
    assert collect_sorted_rows(totals_df) == sorted(expected)


@pytest.mark.parametrize("size", [1, 2, 21, 500])
def test_exact_quantiles_match_numpy(spark, size):
    rng = Random(size)
    cents = (
        rng.choice([100, rng.randint(-500, 9000), 10**17 + rng.randrange(300)])
        for _ in range(size)
    )
    values = [Decimal(amount) / 100 for amount in cents]
    df = create_df(
        spark, "value decimal(18,2)", [(value,) for value in [*values, None]]
    )
    percents = [0, 50, 80, 95, 100]
    for percent, quantile in zip(
        percents, exact_quantiles(df, "value", percents, splits=4)
    ):
        assert float(quantile.value) == pytest.approx(
            np.percentile(np.array(values, float), percent)
        )
        assert quantile.floor == max(
            value for value in values if value <= quantile.value
        )
        assert quantile.floor == sorted(values)[(size - 1) * percent // 100]

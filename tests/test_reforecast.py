"""Tests for maintaining daily demand incrementally between weekly forecast runs."""

from __future__ import annotations

import random
from sparecast.operators import tallies
from sparecast.operators.demand import daily_demand
from tests.tables import create_df, collect_sorted_rows

ARRIVALS = ["2024-01-10", "2024-02-01", "2024-02-08"]


def generate_random_orders(spark, seed):
    """Generate order lines and headers with nulls, duplicates and out-of-order arrival times."""
    rng = random.Random(seed)

    def generate_rows(count, *choices):
        column_choices = (
            ["7", "07", None],
            ["B1", "B2", None],
            range(40),
            *choices,
            ARRIVALS,
        )
        return [tuple(map(rng.choice, column_choices)) for _ in range(count)]

    lines_df = create_df(
        spark,
        "order_lines",
        generate_rows(900, ["a", "b", None], [-1, 0, 0.25, 3, None]),
    )
    return lines_df, create_df(
        spark,
        "order_headers",
        generate_rows(400, ["2023-12-31", "2024-01-05", "2024-01-16", None]),
    )


def test_skewed_series_is_aggregated_before_repartitioning(spark, monkeypatch):
    def repartition_by_part(df):
        repartitioned_counts.append(df.count())
        return df.repartition("part_no")

    orders = generate_random_orders(spark, 1)
    repartitioned_counts = []
    monkeypatch.setattr(tallies, "MAX_SERIES_LINES", 10)
    daily_rows = collect_sorted_rows(
        tallies.demand_tallies(*orders, repartition_by_part)
    )
    assert daily_rows == collect_sorted_rows(
        tallies.demand_tallies(*orders)
    ) and repartitioned_counts == [len(daily_rows)]

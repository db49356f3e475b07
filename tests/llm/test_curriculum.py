"""Tests for mixing data sources according to weight schedules."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparecast.llm.curriculum import (
    explode_in_training_order,
    schedule_quantile,
    schedule_documents,
    source_targets,
)
from tests.llm import brute_force
from tests.llm.corpora import CLASHING_COLUMNS, to_multiset, create_documents_df
from tests.tables import settings

DOCS_SCHEMA = "doc_id long, text string, source string"


def create_schedules_df(spark, **weights):
    rows = [
        (source, [float(weight) for weight in schedule])
        for source, schedule in weights.items()
    ]
    return spark.createDataFrame(rows, "source string, weights array<double>")


@pytest.mark.parametrize(
    "weights", [[1, 1], [0, 2], [3, 0], [1, 0, 0, 4, 2], [0, 0, 1]], ids=str
)
def test_schedule_quantile_inverts_cdf(spark, weights):
    quantile = schedule_quantile(
        F.lit([float(weight) for weight in weights]), F.col("id") / 20
    )
    times = np.linspace(0, 1, 100_001)
    cumulative = np.interp(times, np.linspace(0, 1, len(weights)), weights).cumsum()
    for step, actual in spark.range(1, 21).select("id", quantile).collect():
        assert np.interp(actual, times, cumulative) / cumulative[-1] == pytest.approx(
            step / 20, abs=1e-4
        )


def test_source_mix_follows_schedules_throughout_training(spark):
    docs_df = create_documents_df(
        spark,
        [(n, f"a b {n}", "early" if n % 3 else "late") for n in range(3000)],
        DOCS_SCHEMA,
    )
    ordered_df = explode_in_training_order(
        schedule_documents(
            docs_df, create_schedules_df(spark, early=[1, 0], late=[0, 1]), volume=1.0
        )
    )
    samples = ordered_df.collect()
    late_fractions = (
        np.array([row.source == "late" for row in samples]).reshape(10, -1).mean(axis=1)
    )
    np.testing.assert_allclose(late_fractions, np.arange(0.05, 1, 0.1), atol=0.01)
    assert [row.epoch for row in samples if row.source == "late"] == [0] * 1000 + [
        1
    ] * 500
    assert (
        "rangepartitioning"
        in ordered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert all(samples[0][name] == "extra" for name in CLASHING_COLUMNS)


@pytest.mark.parametrize("volume", [0, 0.5, 1.9, 5])
def test_redistributes_excess_budget_from_capped_sources(spark, volume):
    sizes = {
        "a": 10,
        "b": 100,
        "c": 1000,
        "d": 5000,
        "empty": 0,
        "muted": 70,
        "unlisted": 50,
    }
    weights = {"a": 5, "b": 1, "c": 3, "d": 0.5, "empty": 2, "muted": 0}
    schedules_df = create_schedules_df(
        spark, **{source: [0, 2 * weight] for source, weight in weights.items()}
    )
    targets_df = source_targets(
        spark.createDataFrame(sizes.items(), "source string, source_size long"),
        schedules_df,
        volume,
        2,
    )
    expected = brute_force.compute_capped_targets(
        sizes, weights | {"unlisted": 0}, volume, 2
    )
    assert dict(targets_df.select("source", "target").collect()) == pytest.approx(
        expected
    )


def test_training_order_depends_only_on_seed(spark):
    def run_schedule(rows, seed=0):
        return to_multiset(
            schedule_documents(
                create_documents_df(spark, rows, DOCS_SCHEMA),
                create_schedules_df(spark, a=[1, 2], b=[2, 2]),
                seed=seed,
            )
        )

    rows = [
        (doc_id % 90 or None, "x " * (doc_id % 6), "aab"[doc_id % 3])
        for doc_id in range(200)
    ]
    baseline = run_schedule(rows)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert run_schedule(rows[::-1]) == baseline != run_schedule(rows, seed=1)


@pytest.mark.parametrize("weights", [[1], [1, -1], [1, float("nan")]], ids=str)
def test_rejects_invalid_schedule(spark, weights):
    with pytest.raises(ValueError, match="source 'a' needs one schedule"):
        schedule_documents(
            create_documents_df(spark, [(1, "x", "a")], DOCS_SCHEMA),
            create_schedules_df(spark, a=weights),
        )


def test_duplicate_rows_are_spread_evenly_across_training_order(spark):
    docs_df = create_documents_df(
        spark,
        [(n, f"a {n}", "a") if n % 3 else (None, "same row", "a") for n in range(3000)],
        DOCS_SCHEMA,
    )
    samples = explode_in_training_order(
        schedule_documents(docs_df, create_schedules_df(spark, a=[1, 1]), volume=1.0)
    ).collect()
    duplicate_fractions = (
        np.array([row.doc_id is None for row in samples]).reshape(10, -1).mean(axis=1)
    )
    np.testing.assert_allclose(duplicate_fractions, 1 / 3, atol=0.1)

"""Queries that build, split, sample and export the weekly series used to train forecasting models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.forecasting.predict import transformed_weeks
from sparecast.forecasting.search import sample_series
from sparecast.forecasting.splits import Split
from sparecast.operators.demand import weekly_demand
from sparecast.operators.panel import Panel, reconcile_cleaning
from sparecast.queries.common import Network
from sparecast.settings import (
    BACKTEST_RUNS,
    HISTORY_CUTOFF,
    SERIES_KEY,
    WEEK_KEY,
    DateRange,
    SearchSettings,
)
from sparecast.sources.catalog import register_view
from sparecast.sources.matrices import MatrixFolder
from sparecast.sources.scratch import materialize

HOLDOUT_TRAINING_WEEKS = 48


def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dense weekly series with missing weeks imputed with the part's mean."""
    return Network(spark, data_dir).panel().rows()


def weekly_panel_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dense weekly series with missing weeks filled with zero."""
    panel_df = Network(spark, data_dir).panel().rows(fill="zero")
    return panel_df.select(
        *WEEK_KEY, "order_qty", (F.col("source") == "observed").alias("observed")
    )


def leak_free_training_panel(
    spark: SparkSession, data_dir: str, origin: date = BACKTEST_RUNS[0].origin
) -> DataFrame:
    """Build the panel as of a backtest origin, so no later data leaks into outlier fences or means."""
    training_range = DateRange.after(HISTORY_CUTOFF, origin)
    return Panel.from_demand(Network(spark, data_dir).demand(), training_range).rows()


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the units removed as outliers and added by imputation, per dealer."""
    return reconcile_cleaning(Network(spark, data_dir).demand())


def weekly_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each dealer's cleaned weekly demand as a week-by-part CSV file, and read the files back."""
    network = Network(spark, data_dir)
    matrix_folder = MatrixFolder(
        spark, network.warehouse.path("weekly_demand_files"), "demand"
    )
    matrix_folder.write(weekly_demand(network.inliers()), "order_qty")
    return matrix_folder.read("order_qty")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every series into 48 training weeks and the holdout weeks of each run, and return their totals.

    The training and holdout rows are written to `holdout/training` and `holdout/withheld`.
    """
    network = Network(spark, data_dir)
    split = Split.holdout(network.panel().series(), max_weeks=HOLDOUT_TRAINING_WEEKS)
    network.warehouse.section("holdout").publish_all(
        training=split.training_rows(), withheld=split.test_rows()
    )
    totals = split.summary().drop("train_end")
    return totals.withColumnsRenamed(
        {"test_weeks": "holdout_weeks", "test_qty": "holdout_qty"}
    )


def validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each run's training series into rolling-origin validation folds and return their totals.

    Folds overlap heavily, so storing them would duplicate the panel several times. Instead, the series are stored
    once and the fold rows are exposed as the SQL views `fold_training_rows` and `fold_test_rows`.
    """
    network = Network(spark, data_dir)
    split = Split.folds(
        network.warehouse.publish("weekly_series", network.panel().series())
    )
    register_view(split.training_rows(), "fold_training_rows")
    register_view(split.test_rows(), "fold_test_rows")
    return split.summary().drop("train_start", "test_weeks")


def search_series_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic sample of up to 200 series per dealer used for model search."""
    # Outlier removal never drops an entire series, so the history has the same series keys as the panel.
    series = materialize(
        Network(spark, data_dir).history().select(*SERIES_KEY).distinct()
    )
    series_counts = series.groupBy("dealer_id").agg(F.count("*").alias("dealer_series"))
    sample = sample_series(series, ["dealer_id"], SearchSettings().sample_size)
    return sample.join(series_counts, "dealer_id").select(
        "dealer_id", "slot", "dealer_series", "part_no"
    )


def series_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each transform available to model search to the training weeks."""
    return transformed_weeks(Network(spark, data_dir).latest_split())

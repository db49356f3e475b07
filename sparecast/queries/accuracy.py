"""Accuracy analyses for saved forecast sheets and external planner forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparecast.operators import accuracy, planner
from sparecast.plans.experiments import compare_scoring_rules
from sparecast.plans.planner import import_planner_export
from sparecast.plans.reports import score_sheet_folder
from sparecast.queries.common import Network
from sparecast.settings import BACKTEST_RUNS, Run
from sparecast.sources.planner_csv import write_planner_csv
from sparecast.sources.sheets import parse_sheets, read_sheet_files


def load_saved_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the week-by-part forecast files into a single long-format DataFrame."""
    return parse_sheets(
        read_sheet_files(spark, Network(spark, data_dir).unpack_sheets())
    )


def monthly_forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate saved weekly forecasts to monthly units per dealer, run and part."""
    return accuracy.monthly_forecasts(Network(spark, data_dir).saved_forecasts())


def score_saved_forecasts(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = BACKTEST_RUNS
) -> DataFrame:
    """Score each part's monthly total in the saved forecast files against cleaned demand."""
    network = Network(spark, data_dir)
    return score_sheet_folder(network.unpack_sheets(runs), network.demand(), runs=runs)


def part_week_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join saved forecasts to actual demand and compute the error per part and week."""
    return accuracy.with_errors(Network(spark, data_dir).matched_weeks())


def accuracy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean errors of saved forecasts per dealer and month."""
    return accuracy.errors_by_month(Network(spark, data_dir).scores())


def accuracy_by_fms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean errors per dealer, month and FMS class (fast, medium or slow)."""
    return accuracy.errors_by_class(
        Network(spark, data_dir).classified_scores(), "fms_class"
    )


def accuracy_by_part_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean errors per dealer, month and part type (Runner, Repeater or Stranger)."""
    return accuracy.errors_by_class(
        Network(spark, data_dir).classified_scores(), "part_type"
    )


def accuracy_by_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean errors per dealer, month and ABC class."""
    return accuracy.errors_by_class(
        Network(spark, data_dir).classified_scores(), "abc_class"
    )


def volume_by_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum actual and predicted units of higher-volume parts per dealer, month and ABC class."""
    return accuracy.volume_by_value_class(Network(spark, data_dir).classified_scores())


def active_parts_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parts with actual demand and the parts with forecast demand per week."""
    network = Network(spark, data_dir)
    return accuracy.active_parts(network.forecasts_to_score(), network.actuals())


def weekly_forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum predicted and actual units per dealer and week, for matched parts and for classified parts."""
    network = Network(spark, data_dir)
    return accuracy.weekly_totals(
        network.forecasts_to_score(), *network.alongside_segments(network.actuals)
    )


def worst_forecast_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten parts with the largest absolute forecast error per dealer and month."""
    network = Network(spark, data_dir)
    return accuracy.top_absolute_errors(*network.alongside_segments(network.scores))


def strict_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score saved forecasts by horizon in weeks, including outliers and zero-demand weeks."""
    network = Network(spark, data_dir)
    return accuracy.strict_accuracy(network.saved_forecasts(), network.demand())


def scoring_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare saved forecast errors when scoring includes full weeks, outliers and zero-demand weeks."""
    network = Network(spark, data_dir)
    return compare_scoring_rules(network.saved_forecasts(), network.demand())


def scoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the demand and saved forecasts excluded from the accuracy reports, by reason."""
    network = Network(spark, data_dir)
    return accuracy.scoring_coverage(
        network.forecasts_to_score(), *network.alongside_segments(network.actuals)
    )


def load_planner_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the planner's CSV export, quarantine rejected rows and register a SQL view."""
    network = Network(spark, data_dir)
    export_path = network.warehouse.path("planner_export")
    write_planner_csv(network.inputs.planner_forecasts, export_path)
    return import_planner_export(export_path, network.warehouse, multiline=True)


def planner_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected planner rows per dealer and reason."""
    return planner.count_rejections(
        planner.parse_planner_rows(Network(spark, data_dir).inputs.planner_forecasts)
    )


def constrain_planner_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip planner forecasts to bounds derived from each part's demand history."""
    network = Network(spark, data_dir)
    return planner.clip_to_history(
        network.planner_forecasts(), network.panel().series()
    )


def planner_vs_saved_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of planner and saved forecasts on the same parts and weeks."""
    network = Network(spark, data_dir)
    return planner.compare_with_saved(
        network.planner_forecasts(), network.matched_weeks()
    )


def planner_interval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the coverage of the planner's 70% prediction intervals against actual weekly demand."""
    network = Network(spark, data_dir)
    return planner.interval_quality(network.planner_forecasts(), network.demand())

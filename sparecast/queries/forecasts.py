"""Queries for forecasting, model validation, ensembling and model selection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.concurrency import run_concurrently
from sparecast.forecasting import (
    blending,
    intermittent,
    per_series,
    predict,
    sampling,
    validation,
)
from sparecast.forecasting.fitting import chained
from sparecast.forecasting.models import CANDIDATE_MODELS
from sparecast.forecasting.splits import expand_by_run
from sparecast.operators import accuracy
from sparecast.operators.bootstrap import paired_differences
from sparecast.operators.panel import Panel
from sparecast.operators.segmentation import segment
from sparecast.plans import experiments, forecasts
from sparecast.plans.cycle import PlanningCycle
from sparecast.plans.exploration import explore_demand
from sparecast.plans.reforecast import Reforecast
from sparecast.plans.reports import report_accuracy
from sparecast.plans.segments import store_segments
from sparecast.queries.common import Network
from sparecast.settings import (
    BACKTEST_RUNS,
    HISTORY_CUTOFF,
    LAST_WEEK,
    LATEST_RUN,
    WEEK_KEY,
    DateRange,
    Training,
)
from sparecast.sources.catalog import save_table
from sparecast.sources.scratch import materialize

DRIFT_CHAIN = ("clipped", "rolling", "log", "diff")


def candidate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the six weeks after the latest origin with each of the eight candidate models."""
    return predict.point_forecasts(Network(spark, data_dir).latest_split()).drop(
        "origin"
    )


def transformed_forecast(
    spark: SparkSession, data_dir: str, chain: Sequence[str] = DRIFT_CHAIN
) -> DataFrame:
    """Forecast each transformed series with its recent mean, then invert the transforms and floor at 0."""
    raw = predict.point_forecasts(
        Network(spark, data_dir).latest_split(), [chained(chain, "recent_mean")]
    )
    return raw.select(
        *WEEK_KEY, F.greatest("forecast_qty", F.lit(0.0)).alias("forecast_qty")
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate forecasts with 70% prediction intervals, clipped near the training range and floored at 0."""
    return predict.interval_forecasts(Network(spark, data_dir).latest_split()).drop(
        "origin"
    )


def fill_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dealer's forecasts and error under mean imputation and zero filling of missing weeks."""
    return experiments.compare_fills(Network(spark, data_dir).panel())


def leakage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much holdout leakage into outlier fences and means inflates each dealer's backtest accuracy."""
    return experiments.compare_leakage(materialize(Network(spark, data_dir).history()))


def candidate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten accuracy metrics per dealer and candidate model across all series and rolling origins."""
    series = (
        Network(spark, data_dir)
        .latest_split()
        .withColumn("models", F.lit(list(CANDIDATE_MODELS)))
    )
    return validation.validate(series, ["dealer_id"]).drop("tested")


def sampled_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's validation MAE per dealer from a size-weighted sample of 200 series."""
    sparse_series = expand_by_run(
        Network(spark, data_dir).panel().sparse(), [LATEST_RUN]
    )
    return sampling.estimate_validation_errors(sparse_series, size=200).drop("origin")


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each dealer's candidate models by weighted score and shortlist the top half."""
    ranked = validation.rank_models(candidate_metrics(spark, data_dir), ["dealer_id"])
    return validation.shortlist(ranked, ["dealer_id"]).select(
        "dealer_id", "model", "score", "position", "shortlisted"
    )


def ensemble_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series with the unweighted mean of its dealer's top three candidate models."""
    blended = blending.forecast_best_blend(
        expand_by_run(Network(spark, data_dir).panel().sparse(), [LATEST_RUN])
    )
    return blended.select(
        *WEEK_KEY, F.col("model").alias("members"), *predict.FORECAST_COLUMNS
    )


def ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ensemble weights that minimize each dealer's squared validation error."""
    return blending.fit_blend_weights(Network(spark, data_dir).latest_split()).drop(
        "origin"
    )


def best_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best candidate model per series and evaluate it on the holdout weeks."""
    return per_series.pick_best_models(Network(spark, data_dir).latest_split()).drop(
        "origin"
    )


def smoothing_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the simple exponential smoothing parameter for each series."""
    return per_series.tune_smoothing(Network(spark, data_dir).panel().series())


def intermittent_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each part's demand intermittency and variability, weekly Croston forecast and holdout error."""
    return intermittent.forecast_rates(Network(spark, data_dir).panel())


def pooled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a pooled model on all dealers' series, save and reload it, and evaluate it on the holdout weeks."""
    network = Network(spark, data_dir)
    return forecasts.backtest_pooled_model(
        network.demand(by_series=True), network.warehouse
    )


def model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the leaderboard of every model, parameter and transform chain evaluated per dealer and origin."""
    network = Network(spark, data_dir)
    return forecasts.store_leaderboard(
        network.demand(by_series=True), network.warehouse
    )


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    dealer_id: str | None = None,
    after: date = HISTORY_CUTOFF,
) -> DataFrame:
    """Backtest weekly part forecasts from three origins with per-dealer model selection, and export them as CSV."""
    training = Training(DateRange.after(after, LAST_WEEK))
    return forecasts.run_backtest(
        Network(spark, data_dir).store_demand(), dealer_id, training
    )


def backtest_interval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure holdout coverage of the backtest's 70% prediction intervals against raw demand and panel values."""
    warehouse = Network(spark, data_dir).store_demand()
    demand = warehouse.read_demand()
    panel = Panel.from_demand(demand)
    holdout = panel.weeks_after(min(run.origin for run in BACKTEST_RUNS))
    return accuracy.interval_coverage(
        forecasts.run_backtest(warehouse, panel=panel), demand, holdout
    )


def weekly_reforecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run seven weekly forecasts on the rows synced as of each origin, and pair each with the prior week's forecast."""
    network = Network(spark, data_dir)
    job = Reforecast(network.warehouse)
    for week in range((LAST_WEEK - LATEST_RUN.origin).days // 7 + 1):
        job.run(
            network.inputs.order_lines,
            network.inputs.order_headers,
            LATEST_RUN.origin + timedelta(weeks=week),
        )
    return job.history()


def future_forecast(
    spark: SparkSession, data_dir: str, last_week: date = LAST_WEEK, horizon: int = 15
) -> DataFrame:
    """Forecast each part for `horizon` weeks after `last_week` and export one CSV file per dealer."""
    network = Network(spark, data_dir)
    training = Training(DateRange.after(HISTORY_CUTOFF, last_week))
    return forecasts.forecast_future(
        network.demand(by_series=True), network.warehouse, training, horizon
    )


def forecast_accuracy_report(
    spark: SparkSession, data_dir: str, dealer_id: str | None = None
) -> DataFrame:
    """Run the backtest end to end and score its exported files per part and month, with segmentation classes."""
    network = Network(spark, data_dir)
    inputs = network.inputs
    warehouse = network.warehouse
    run_concurrently(
        spark,
        lambda: store_segments(inputs.billing_lines, inputs.dealer_master, warehouse),
        lambda: forecasts.run_backtest(network.store_demand(), dealer_id),
    )
    return report_accuracy(warehouse, dealer_id)


def catalog_handoff(
    spark: SparkSession,
    data_dir: str,
    dealer_id: str | None = None,
    parts: Sequence[str] | None = None,
    demand_table: str = "sparecast_handoff_demand",
    segments_table: str = "sparecast_handoff_segments",
) -> DataFrame:
    """Run the backtest, report and exploration jobs on two named catalog tables, and return errors by class code.

    The tables are first overwritten with daily demand and Pareto-based segments. Their data files are
    session-scoped.
    """
    network = Network(spark, data_dir)
    warehouse = replace(
        network.warehouse, demand_table=demand_table, segments_table=segments_table
    )
    storage = warehouse.section("catalog")
    run_concurrently(
        spark,
        lambda: save_table(network.demand(), demand_table, path=storage.path("demand")),
        lambda: save_table(
            segment(network.billing_summary(), "pareto"),
            segments_table,
            path=storage.path("segments"),
        ),
    )
    run_concurrently(
        spark,
        lambda: forecasts.run_backtest(warehouse, dealer_id),
        lambda: explore_demand(warehouse, dealer_id, parts=parts),
    )
    return accuracy.errors_by_class_code(report_accuracy(warehouse, dealer_id))


def history_window_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare backtest accuracy by part type across three training window lengths."""
    network = Network(spark, data_dir)
    return experiments.compare_histories(
        *network.alongside_segments(network.history), network.warehouse
    )


def history_window_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in mean SMAPE for each shorter training window, per dealer and overall, with a 95% CI."""
    network = Network(spark, data_dir)
    scores = experiments.score_histories(
        materialize(network.history()), network.warehouse
    )
    return paired_differences(scores, "scenario", baseline="after_2021_12_31")


def planning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the planning cycle through the demand step, resume it to completion, and return row counts per dealer."""
    network = Network(spark, data_dir)
    PlanningCycle(network.inputs, network.warehouse, "standard").run(through="demand")
    resumed_cycle = PlanningCycle(network.inputs, network.warehouse, "standard")
    resumed_cycle.run()
    return resumed_cycle.row_counts()

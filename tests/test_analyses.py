"""Tests for every standard analysis on sample, edge-case and empty datasets.

Analyses with a SQL definition must match its output. The rest are checked against their invariants.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from sparecast.queries.definitions import has_sql, build_sql
from sparecast.queries.index import standard_analyses
from sparecast.settings import (
    BACKTEST_RUNS,
    HISTORY,
    LAST_WEEK,
    LATEST_RUN,
    SearchSettings,
)
from tests.compare import assert_same_rows, run_sql_definition, run_sql
from tests.tables import write_inputs

ANALYSES = standard_analyses()
SERIES_KEYS = ["dealer_id", "part_no"]
SERIES_WEEK_KEYS = [*SERIES_KEYS, "week_end"]

parametrize_datasets = pytest.mark.parametrize(
    "network", ["sample", "awkward"], indirect=True
)


class AnalysisResults:
    """Run and cache the analyses for one input folder. They run concurrently, as each is too small to use all cores."""

    def __init__(self, spark, folder, names, pool):
        self.folder = folder
        self._run = lambda name: pool.submit(
            lambda: ANALYSES[name](spark, folder).toArrow()
        )
        self._jobs = {name: self._run(name) for name in names}

    def arrow(self, name):
        if name not in self._jobs:
            self._jobs[name] = self._run(name)
        return self._jobs[name].result()

    def result(self, name) -> pd.DataFrame:
        return self.arrow(name).to_pandas()

    def defined(self, name) -> pd.DataFrame:
        return run_sql_definition(name, self.folder).to_pandas()


@pytest.fixture(scope="module")
def network(request, spark, tmp_path_factory):
    folder = {
        "sample": lambda: str(request.getfixturevalue("sample_data") / "sf0.01"),
        "awkward": lambda: request.getfixturevalue("awkward_dir"),
        "empty": lambda: write_inputs(tmp_path_factory.mktemp("empty")),
    }[request.param]()
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "analysis" in item.fixturenames
    )
    names = [
        params["analysis"]
        for params in selected_params
        if params.get("network") == request.param
    ]
    pool = ThreadPoolExecutor(6)
    yield AnalysisResults(spark, folder, reversed(names), pool)
    pool.shutdown(cancel_futures=True)


def joined(left: pd.DataFrame, right: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """Join one-to-one and assert identical, non-empty key sets. Overlapping columns get a `_sql` suffix on the right."""
    merged = left.merge(
        right, on=keys, how="outer", suffixes=("", "_sql"), validate="one_to_one"
    )
    assert len(merged) == len(left) == len(right) > 0
    return merged


def assert_near_quantile(
    values: pd.Series, estimate: float, quantile: float, relative_error: float
) -> None:
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1


def assert_within_training_range(
    forecasts: pd.DataFrame, training: pd.DataFrame
) -> None:
    history = training.groupby(SERIES_KEYS)["order_qty"]
    margin = 3 * history.std(ddof=0)
    bounds = pd.DataFrame(
        {"lowest": history.min() - margin, "highest": history.max() + margin}
    ).clip(lower=0)
    rows = forecasts.join(bounds, on=SERIES_KEYS)
    assert rows.notna().all(axis=None)
    assert (rows.lower_qty >= rows.lowest - 1e-6).all() and (
        rows.upper_qty <= rows.highest + 1e-6
    ).all()
    assert (
        (rows.lower_qty < rows.predicted_qty + 1)
        & (rows.predicted_qty <= rows.upper_qty)
    ).all()
    assert (rows.groupby("dealer_id")["model"].nunique() == 1).all()


@pytest.mark.parametrize("analysis", ANALYSES)
@pytest.mark.parametrize("network", ["sample", "awkward", "empty"], indirect=True)
def test_analysis_runs_and_matches_sql_definition(network, analysis):
    rows = network.arrow(analysis)
    if has_sql(analysis):
        assert_same_rows(rows, run_sql_definition(analysis, network.folder))


@parametrize_datasets
def test_approx_abc_thresholds_are_within_tolerance(network):
    rows = joined(
        network.result("approx_abc_classes"),
        network.defined("billing_summary"),
        SERIES_KEYS,
    )
    (p80,), (p95,) = rows.edge_80.unique(), rows.edge_95.unique()
    assert rows.value.equals(rows.value_sql)
    assert_near_quantile(rows.value, p80, 0.8, 0.001)
    assert_near_quantile(rows.value, p95, 0.95, 0.001)
    assert list(rows.abc_class) == [
        "ABC"[int(value > p80) + int(value > p95)] for value in rows.value
    ]


@parametrize_datasets
def test_approx_active_part_counts_are_within_tolerance(network):
    sales = network.defined("dated_demand").dropna().query("order_qty > 0")
    keys = ["dealer_id", "week_end"]
    cube_rows = pd.concat(
        sales.assign(**dict.fromkeys(null_keys))
        for null_keys in ([], keys[:1], keys[1:], keys)
    )
    exact = (
        cube_rows.astype(str)
        .groupby(keys)["part_no"]
        .agg(["size", "nunique"])
        .reset_index()
    )
    rows = joined(
        network.result("approx_active_parts").astype(dict.fromkeys(keys, str)),
        exact,
        keys,
    )
    assert rows.demand_rows.equals(rows["size"])
    assert (
        (rows.active_parts - rows["nunique"]).abs()
        <= np.maximum(0.05 * rows["nunique"], 2)
    ).all()


@parametrize_datasets
def test_approx_part_quartiles_are_within_tolerance(network):
    daily_qty_by_part = dict(
        list(network.defined("history_days").groupby("part_no")["order_qty"])
    )
    estimates = network.result("approx_part_quartiles")
    assert sorted(estimates.part_no) == sorted(daily_qty_by_part)
    for part in estimates.itertuples():
        assert part.demand_rows == len(daily_qty_by_part[part.part_no])
        for quantile, estimate in (
            (0.25, part.q1),
            (0.5, part.median),
            (0.75, part.q3),
        ):
            assert_near_quantile(
                daily_qty_by_part[part.part_no], estimate, quantile, 0.01
            )
        assert (
            part.upper_fence - part.q3
            == part.q1 - part.lower_fence
            == 1.5 * (part.q3 - part.q1)
        )


@parametrize_datasets
def test_fast_movers_include_frequent_parts_and_exclude_rare_parts(network):
    counts = (
        run_sql("SELECT part_no FROM order_lines", network.folder)
        .to_pandas()
        .part_no.value_counts()
    )
    movers = network.result("approx_fast_movers").set_index("part_no")
    total = counts.sum()
    assert (
        set(counts.index[counts >= 0.005 * total])
        <= set(movers.index)
        <= set(counts.index[counts >= 0.004 * total])
    )
    assert (movers.total_lines == total).all()
    assert ((movers.line_count - counts[movers.index]).abs() <= 0.001 * total).all()


@parametrize_datasets
def test_search_sample_has_distinct_series_in_consecutive_slots(network):
    sample = network.result("search_series_sample")
    for dealer, parts in (
        network.defined("weekly_panel").groupby("dealer_id")["part_no"].unique().items()
    ):
        dealer_sample = sample[sample.dealer_id == dealer]
        assert sorted(dealer_sample.slot) == list(range(1, min(len(parts), 200) + 1))
        assert dealer_sample.part_no.is_unique and set(dealer_sample.part_no) <= set(
            parts
        )
        assert (dealer_sample.dealer_series == len(parts)).all()


@parametrize_datasets
def test_blend_weights_minimize_mse(network):
    folds = (
        network.defined("fold_forecasts")
        .query("fold >= 0")
        .eval("error = order_qty - forecast_qty")
    )
    blends = (
        network.result("ensemble_weights")
        .set_index(["dealer_id", "model"])
        .sort_index()
    )
    assert set(blends.index.get_level_values("dealer_id")) == set(folds.dealer_id)
    for dealer, rows in folds.groupby("dealer_id"):
        errors = rows.pivot(
            index=["part_no", "week_end"], columns="model", values="error"
        )
        blend = blends.loc[dealer]
        blend_errors = errors @ blend.weight
        assert (blend.weight >= 0).all() and blend.weight.sum() == pytest.approx(1)
        np.testing.assert_allclose(blend.model_mse, (errors**2).mean(), atol=1e-9)
        np.testing.assert_allclose(blend.blend_mse, (blend_errors**2).mean(), atol=1e-9)
        # MSE is convex in the weights, so they are optimal if shifting weight to any single model does not reduce it.
        assert (
            errors.mul(blend_errors, axis=0).mean()
            >= (blend_errors**2).mean() * 0.999 - 1e-9
        ).all()


@parametrize_datasets
def test_smoothing_alpha_minimizes_sse_over_grid(network):
    def fit_ses(history, alpha):
        level, sse = history[0] + 0 * alpha, 0 * alpha
        for value in history[1:]:
            sse = sse + (value - level) ** 2
            level = level + alpha * (value - level)
        return sse, level

    histories = (
        network.defined("weekly_panel")
        .sort_values("week_end")
        .groupby(SERIES_KEYS)["order_qty"]
        .agg(list)
    )
    for series in joined(
        network.result("smoothing_tuning"), histories.reset_index(), SERIES_KEYS
    ).itertuples():
        assert series.week_count == len(series.order_qty)
        assert (series.sse, series.next_qty) == pytest.approx(
            fit_ses(series.order_qty, series.alpha)
        )
        assert (
            series.sse
            <= fit_ses(series.order_qty, np.arange(1, 100) / 100)[0].min() + 1e-9
        )


@parametrize_datasets
def test_pooled_model_beats_naive_baseline_on_holdout(network):
    panel = network.defined("weekly_panel")
    baseline = (
        panel[panel.week_end == LATEST_RUN.origin]
        .set_index(SERIES_KEYS)["order_qty"]
        .rename("last_qty")
    )
    holdout = panel[panel.week_end > LATEST_RUN.origin].join(
        baseline, on=SERIES_KEYS, how="inner"
    )
    rows = joined(network.result("pooled_forecast"), holdout, SERIES_WEEK_KEYS)
    assert rows.order_qty.equals(rows.order_qty_sql) and rows.last_qty.equals(
        rows.last_qty_sql
    )
    assert np.isfinite(rows.predicted_qty).all() and (rows.predicted_qty >= 0).all()
    assert ((rows.order_qty - rows.predicted_qty) ** 2).mean() < (
        (rows.order_qty - rows.last_qty) ** 2
    ).mean()


@parametrize_datasets
def test_backtest_covers_holdout_and_beats_naive_baseline(network):
    panel = network.defined("weekly_panel")
    forecasts = network.result("forecast_backtest")
    run_results = []
    for run in BACKTEST_RUNS:
        run_forecasts = forecasts[forecasts.origin == run.origin]
        assert_within_training_range(run_forecasts, panel[panel.week_end <= run.origin])
        baseline = (
            panel[panel.week_end == run.origin]
            .set_index(SERIES_KEYS)["order_qty"]
            .rename("last_qty")
        )
        run_results.append(
            joined(
                run_forecasts,
                panel[panel.week_end > run.origin].join(
                    baseline, on=SERIES_KEYS, how="inner"
                ),
                SERIES_WEEK_KEYS,
            )
        )
    rows = pd.concat(run_results)
    assert len(rows) == len(forecasts)
    assert (rows.order_qty - rows.predicted_qty).abs().mean() < (
        rows.order_qty - rows.last_qty
    ).abs().mean()


@parametrize_datasets
def test_backtest_uses_models_selected_by_standalone_search(network):
    leaderboard = network.result("model_search")
    keys = ["dealer_id", "origin"]
    assert (leaderboard.groupby(keys)["chosen"].sum() == 1).all()
    single_model_ranks = leaderboard.dropna(subset="generation").groupby(keys)[
        "position"
    ]
    assert (single_model_ranks.count() == np.ceil(single_model_ranks.size() / 2)).all()
    backtest_models = network.result("forecast_backtest")[
        [*keys, "model"]
    ].drop_duplicates()
    selected_models = leaderboard[leaderboard.chosen]
    assert len(selected_models.merge(backtest_models)) == len(selected_models)


@parametrize_datasets
def test_search_stops_early_only_when_best_model_is_unchanged(network):
    leaderboard = (
        network.result("model_search")
        .dropna(subset="generation")
        .sort_values(["screen_score", "model"])
    )
    searches = leaderboard.groupby(["dealer_id", "origin"])["generation"].agg(
        ["first", "max"]
    )
    assert (
        (searches["first"] < searches["max"])
        | (searches["max"] == SearchSettings().generations)
    ).all()


@parametrize_datasets
def test_future_forecast_covers_all_series_with_plausible_total(network):
    panel = network.defined("weekly_panel")
    forecasts = network.result("future_forecast")
    recent_history = panel[panel.week_end > LAST_WEEK - pd.Timedelta(weeks=15)]
    future_weeks = pd.DataFrame(
        {"week_end": pd.date_range(LAST_WEEK, periods=16, freq="W").date[1:]}
    )
    joined(
        forecasts,
        panel[SERIES_KEYS].drop_duplicates().merge(future_weeks, how="cross"),
        SERIES_WEEK_KEYS,
    )
    assert_within_training_range(forecasts, panel)
    assert 0.5 <= forecasts.predicted_qty.sum() / recent_history.order_qty.sum() <= 2


@parametrize_datasets
def test_accuracy_report_matches_backtest_errors(network):
    forecasts = network.result("forecast_backtest")
    forecasts["month"] = forecasts.origin.map(
        {run.origin: run.month for run in BACKTEST_RUNS}
    )
    weekly = forecasts[forecasts.week_end.astype(str).str[:7] == forecasts.month].merge(
        network.defined("month_actuals")
    )
    totals = weekly.groupby([*SERIES_KEYS, "month"], as_index=False)[
        ["order_qty", "predicted_qty"]
    ].sum()
    abs_error = (totals.order_qty - totals.predicted_qty).abs()
    abs_actual = totals.order_qty.abs()
    totals = totals.assign(
        mape=100 * abs_error / abs_actual.where(abs_actual > 0),
        smape=200 * abs_error / (abs_actual + totals.predicted_qty),
    )
    expected = totals.merge(network.defined("segment_parts"), how="left")
    rows = joined(
        network.result("forecast_accuracy_report"), expected, [*SERIES_KEYS, "month"]
    )
    for name in ("order_qty", "predicted_qty", "mape", "smape"):
        np.testing.assert_allclose(rows[name], rows[f"{name}_sql"])
    for name in ("abc_class", "fms_class", "part_type"):
        assert rows[name].fillna("").equals(rows[f"{name}_sql"].fillna(""))


@parametrize_datasets
def test_catalog_handoff_aggregates_accuracy_by_part_class(network, spark):
    scores = network.result("forecast_accuracy_report").drop(
        columns=["abc_class", "fms_class", "part_type"]
    )
    scores = scores.merge(network.defined("segment_parts_pareto"), how="left")
    scores = scores.assign(class_code=scores.abc_class + scores.fms_class)
    keys = ["dealer_id", "month", "class_code", "part_type"]
    measures = {
        "scored_parts": ("part_no", "size"),
        "order_qty": ("order_qty", "sum"),
        "predicted_qty": ("predicted_qty", "sum"),
        "mean_mape": ("mape", "mean"),
        "mean_smape": ("smape", "mean"),
    }
    expected = (
        scores.fillna(dict.fromkeys(keys[2:], "Unclassified"))
        .groupby(keys, as_index=False)
        .agg(**measures)
    )
    rows = joined(network.result("catalog_handoff"), expected, keys)
    assert not [
        database
        for database in spark.catalog.listDatabases()
        if "handoff" in database.name
    ]
    assert len(spark.catalog.listTables(pattern="*handoff*")) == 2
    for name in measures:
        np.testing.assert_allclose(rows[name], rows[f"{name}_sql"])


@parametrize_datasets
def test_interval_quality_matches_backtest_coverage_and_width(network):
    actuals = (
        network.defined("dated_demand")
        .groupby(SERIES_WEEK_KEYS, as_index=False)["order_qty"]
        .sum()
    )
    imputed = network.defined("weekly_panel").rename(columns={"order_qty": "panel_qty"})
    weekly = (
        network.result("forecast_backtest")
        .merge(actuals, how="left")
        .fillna({"order_qty": 0})
        .merge(imputed)
    )
    measures = {
        "interval_count": ("order_qty", "size"),
        "order_qty": ("order_qty", "sum"),
        "below_count": ("order_qty < lower_qty", "sum"),
        "above_count": ("order_qty > upper_qty", "sum"),
        "containment": ("lower_qty <= order_qty <= upper_qty", "mean"),
        "panel_containment": ("lower_qty <= panel_qty <= upper_qty", "mean"),
        "mean_width": ("upper_qty - lower_qty", "mean"),
    }
    keys = [weekly.dealer_id, weekly.origin]
    expected = pd.DataFrame(
        {
            name: weekly.eval(expr).groupby(keys).agg(func)
            for name, (expr, func) in measures.items()
        }
    )
    rows = joined(
        network.result("backtest_interval_quality"),
        expected.reset_index(),
        ["dealer_id", "origin"],
    )
    for name in measures:
        np.testing.assert_allclose(rows[name], rows[f"{name}_sql"])


@parametrize_datasets
def test_weekly_reforecast_is_point_in_time_correct(network, tmp_path):
    def create_snapshot_runner(offset_weeks):
        """Return a SQL runner over orders synced by the offset origin, with dates shifted back to the first origin."""
        folder = write_inputs(tmp_path / str(offset_weeks))
        cutoff = LATEST_RUN.origin + timedelta(weeks=offset_weeks, days=1)
        date_shift_clause = f"REPLACE (order_date - {7 * offset_weeks} AS order_date)"
        for table, clause in (
            ("order_lines", ""),
            ("order_headers", date_shift_clause),
        ):
            snapshot = run_sql(
                f"SELECT * {clause} FROM {table} WHERE synced_at < '{cutoff} 00:00:00+00'",
                network.folder,
            )
            pq.write_table(snapshot, f"{folder}/{table}.parquet")
        start_date = str(HISTORY.first - timedelta(weeks=offset_weeks))
        return lambda name: run_sql(
            build_sql(name).replace(str(HISTORY.first), start_date), folder
        ).to_pandas()

    versions = network.result("weekly_reforecast")
    assert sorted(set(versions.origin)) == [
        LATEST_RUN.origin + timedelta(weeks=week) for week in range(7)
    ]
    best_models = (
        create_snapshot_runner(0)("candidate_scores")
        .query("position == 1")
        .set_index("dealer_id")["model"]
    )
    for week in (0, 6):
        expected = create_snapshot_runner(week)("forecast_intervals")
        expected = expected[
            expected.model == expected.dealer_id.map(best_models).fillna("last")
        ]
        expected = expected.assign(week_end=expected.week_end + timedelta(weeks=week))
        version = versions[versions.origin == LATEST_RUN.origin + timedelta(weeks=week)]
        rows = joined(version, expected, [*SERIES_WEEK_KEYS, "model"])
        for name in ("forecast_qty", "lower_qty", "upper_qty"):
            np.testing.assert_allclose(rows[name], rows[f"{name}_sql"], atol=1e-9)
    previous_versions = versions.assign(origin=versions.origin + timedelta(weeks=1))
    merged = versions.merge(
        previous_versions,
        on=[*SERIES_WEEK_KEYS, "origin"],
        how="left",
        suffixes=("", "_before"),
    )
    np.testing.assert_array_equal(merged.previous_qty, merged.forecast_qty_before)


@parametrize_datasets
def test_history_comparison_baseline_matches_accuracy_report(network):
    keys = ["dealer_id", "month", "part_type"]
    measures = {
        "scored_parts": ("part_no", "size"),
        "order_qty": ("order_qty", "sum"),
        "mean_mape": ("mape", "mean"),
        "mean_smape": ("smape", "mean"),
    }
    report = (
        network.result("forecast_accuracy_report")
        .groupby(keys, as_index=False)
        .agg(**measures)
    )
    scenarios = dict(
        list(network.result("history_window_comparison").groupby("scenario"))
    )
    assert set(scenarios) == {"after_2021_12_31", "after_2022_10_01", "last_48_weeks"}
    for scenario, names in (
        ("after_2021_12_31", measures),
        ("last_48_weeks", ("scored_parts", "order_qty")),
    ):
        rows = joined(scenarios[scenario], report, keys)
        for name in names:
            np.testing.assert_allclose(rows[name], rows[f"{name}_sql"])


@parametrize_datasets
def test_shorter_history_recomputes_outlier_fences_and_actuals(network):
    def run_sql_from_october(name):
        assert "2022-01-01" in build_sql(name)
        return run_sql(
            build_sql(name).replace("2022-01-01", "2022-10-02"), network.folder
        ).to_pandas()

    first_week = (
        run_sql_from_october("inlier_days")
        .groupby("dealer_id")["week_end"]
        .min()
        .rename("first_week")
    )
    actuals = (
        run_sql_from_october("month_actuals")
        .join(first_week, on="dealer_id")
        .merge(network.defined("segment_parts"))
    )
    origins = actuals.month.map({run.month: run.origin for run in BACKTEST_RUNS})
    scored = actuals[
        (actuals.week_end.astype(str).str[:7] == actuals.month)
        & (actuals.first_week <= origins)
    ]
    keys = ["dealer_id", "month", "part_type"]
    measures = {
        "scored_parts": ("part_no", "nunique"),
        "order_qty": ("order_qty", "sum"),
    }
    expected = scored.groupby(keys, as_index=False).agg(**measures)
    rows = joined(
        network.result("history_window_comparison").query(
            "scenario == 'after_2022_10_01'"
        ),
        expected,
        keys,
    )
    assert rows.scored_parts.equals(rows.scored_parts_sql) and rows.order_qty.equals(
        rows.order_qty_sql
    )


@parametrize_datasets
def test_resumed_planning_cycle_row_counts_match_standalone_jobs(network):
    outputs = {
        "segment_rows": network.defined("segment_parts"),
        "demand_rows": network.defined("daily_demand"),
        "forecast_rows": network.result("forecast_backtest"),
        "accuracy_rows": network.result("forecast_accuracy_report"),
    }
    expected = pd.DataFrame(
        {name: rows.dealer_id.value_counts() for name, rows in outputs.items()}
    )
    counts = network.result("planning_run").set_index("dealer_id")
    pd.testing.assert_frame_equal(
        counts.sort_index(), expected.fillna(0).astype("int64").sort_index()
    )


@parametrize_datasets
def test_sampled_errors_are_exact_for_small_dealers_and_within_tolerance_for_large(
    network,
):
    estimates = network.result("sampled_validation_errors")
    exact = network.result("candidate_metrics")
    rows = joined(estimates, exact, ["dealer_id", "model"])
    assert (abs(rows.mae - rows.mae_sql) <= 4 * rows.standard_error + 1e-9).all()
    assert (rows.sampled_series <= 200).all() and (
        rows.query("sampled_series < 200").standard_error == 0
    ).all()


@parametrize_datasets
def test_overall_history_window_difference_is_weighted_mean_across_dealers(network):
    rows = network.result("history_window_significance")
    assert set(rows.scenario) == {"after_2022_10_01", "last_48_weeks"}
    for _, group in rows.groupby("scenario"):
        (overall,), dealers = group[group.dealer_id.isna()].itertuples(), group.dropna(
            subset="dealer_id"
        )
        assert (
            overall.pair_count == dealers.pair_count.sum()
            and overall.lower <= overall.difference <= overall.upper
        )
        assert overall.difference == pytest.approx(
            np.average(dealers.difference, weights=dealers.pair_count)
        )
    scored_count = network.result("forecast_accuracy_report").smape.count()
    assert (
        0.95 * scored_count
        <= rows.query("scenario == 'last_48_weeks'").pair_count.max()
        <= scored_count
    )

"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sparecast.forecasting.level_shifts import MIN_SEGMENT_WEEKS
from sparecast.forecasting.models import CANDIDATE_MODELS
from sparecast.forecasting.transforms import TRANSFORMS
from sparecast.operators.billing import list_outlets
from sparecast.operators.panel import FILL_STRATEGIES
from sparecast.operators.segmentation import ABC_METHODS
from sparecast.plans import planning
from sparecast.plans.bucketed import BucketedOrders
from sparecast.plans.cycle import JOBS, PlanningCycle
from sparecast.plans.demand import (
    IncrementalDemandLoader,
    audit_orders,
    read_dealer_demand,
    store_demand,
)
from sparecast.plans.exploration import explore_demand
from sparecast.plans.forecasts import forecast_future, run_backtest, store_leaderboard
from sparecast.plans.planner import import_planner_export
from sparecast.plans.reforecast import Reforecast
from sparecast.plans.reports import report_accuracy, score_sheet_folder
from sparecast.plans.segments import refresh_segments, store_segments
from sparecast.queries.index import standard_analyses
from sparecast.session import build_session
from sparecast.settings import (
    BACKTEST_RUNS,
    HISTORY_CUTOFF,
    LAST_WEEK,
    LATEST_RUN,
    SEASONAL_HISTORY,
    BillingScope,
    Bounds,
    DateRange,
    ExplorationCutoffs,
    MetricWeights,
    Run,
    SearchSettings,
    Training,
)
from sparecast.sources.catalog import save_table
from sparecast.sources.inputs import Inputs
from sparecast.sources.planner_csv import read_inferred_csv
from sparecast.sources.warehouse import Warehouse
from sparecast.streaming.feeds import LandingZone
from sparecast.streaming.standard import STREAMS, StandardStreams


def run_spec(text: str) -> Run:
    """Parse a run in `NAME,ORIGIN,WEEKS,MONTH` format."""
    name, origin, weeks, month = text.split(",")
    return Run(name, date.fromisoformat(origin), int(weeks), month)


def weight_spec(text: str) -> tuple[str, float]:
    """Parse a metric weight in `NAME=WEIGHT` format."""
    name, weight = text.split("=")
    if name not in MetricWeights._fields:
        raise ValueError(f"unknown metric {name!r}")
    return name, float(weight)


def _date_option(default: date | None, help_text: str) -> dict:
    return {
        "type": date.fromisoformat,
        "default": default,
        "metavar": "DAY",
        "help": help_text,
    }


_OPTIONS = {
    "--inputs": {
        "metavar": "FOLDER",
        "help": "folder with the input tables as <name>.parquet",
    },
    "--database": {
        "help": "catalog database with the input tables, instead of --inputs"
    },
    "--warehouse": {
        "metavar": "FOLDER",
        "required": True,
        "help": "folder in which the jobs keep their tables",
    },
    "--demand-table": {
        "metavar": "TABLE",
        "help": "read demand from this catalog table, not from the warehouse",
    },
    "--segments-table": {
        "metavar": "TABLE",
        "help": "read classes from this catalog table, not from the warehouse",
    },
    "--dealer-buckets": {
        "type": int,
        "default": Warehouse.dealer_buckets,
        "help": "directories of billing's tables",
    },
    "--parts": {
        "nargs": "+",
        "metavar": "PART",
        "help": "box statistics for only these parts",
    },
    "--wait-hours": {
        "type": int,
        "default": StandardStreams.wait_hours,
        "help": "how long a partner is awaited",
    },
    "--dealer": {"metavar": "ID", "help": "only this dealer"},
    "--outlet": {"metavar": "ID", "help": "only this outlet"},
    "--first-day": _date_option(
        BillingScope.period.first, "first day of billing to count"
    ),
    "--last-day": _date_option(
        BillingScope.period.last, "last day of billing to count"
    ),
    "--order-types": {
        "nargs": "+",
        "default": BillingScope.order_types,
        "metavar": "CODE",
        "help": "codes of sales",
    },
    "--abc-method": {
        "choices": ABC_METHODS,
        "default": ABC_METHODS[0],
        "help": "how parts are classed by value",
    },
    "--refresh": {
        "action": "store_true",
        "help": "upsert into the stored table and list what changed",
    },
    "--before": {
        "type": datetime.fromisoformat,
        "metavar": "UTC",
        "help": "only rows synced before this time",
    },
    "--after": _date_option(HISTORY_CUTOFF, "only demand after this day"),
    "--monthly-after": _date_option(
        ExplorationCutoffs.monthly, "cutoff of the monthly trend"
    ),
    "--weekly-after": _date_option(
        ExplorationCutoffs.weekly, "cutoff of the weekly trend"
    ),
    "--outliers-after": _date_option(
        ExplorationCutoffs.outliers, "cutoff of box statistics, outliers and alerts"
    ),
    "--last-week": _date_option(LAST_WEEK, "the Sunday on which the history ends"),
    "--runs": {
        "nargs": "+",
        "type": run_spec,
        "metavar": "RUN",
        "help": "backtest runs like M3,2024-01-28,6,2024-02",
    },
    "--run": {
        "type": run_spec,
        "default": LATEST_RUN,
        "help": "the run to plan, like M3,2024-01-28,6,2024-02",
    },
    "--first-monday": _date_option(
        SEASONAL_HISTORY.first, "the Monday on which the history begins"
    ),
    "--min-weeks": {
        "type": int,
        "default": MIN_SEGMENT_WEEKS,
        "help": "the shortest time that counts as a level",
    },
    "--buckets": {
        "type": int,
        "required": True,
        "help": "buckets of each table; the same for every delivery",
    },
    "--horizon": {
        "type": int,
        "default": 15,
        "metavar": "WEEKS",
        "help": "weeks to forecast",
    },
    "--fill": {
        "choices": FILL_STRATEGIES,
        "default": Training.fill,
        "help": "what a week without a sale holds",
    },
    "--max-weeks": {
        "type": int,
        "metavar": "WEEKS",
        "help": "train on only this many latest weeks",
    },
    "--generations": {
        "type": int,
        "default": SearchSettings.generations,
        "help": "most generations to search",
    },
    "--models": {
        "nargs": "+",
        "choices": CANDIDATE_MODELS,
        "help": "search only these base models",
    },
    "--transforms": {
        "nargs": "*",
        "choices": tuple(TRANSFORMS),
        "help": "try only these transforms, or none",
    },
    "--sample-size": {
        "type": int,
        "default": SearchSettings.sample_size,
        "help": "series per dealer to search on",
    },
    "--weights": {
        "nargs": "+",
        "type": weight_spec,
        "default": (),
        "help": "other metric weights, like mae=4",
    },
    "--interval": {
        "type": float,
        "default": Bounds.level,
        "help": "nominal level of the forecasts' intervals",
    },
    "--margin": {
        "type": float,
        "default": Bounds.margin,
        "help": "deviations allowed beyond the training range",
    },
    "--multiline": {
        "action": "store_true",
        "help": "allow line breaks within quoted cells",
    },
    "--text-columns": {
        "nargs": "+",
        "default": (),
        "metavar": "COLUMN",
        "help": "ids, which stay as written",
    },
    "--through": {"choices": JOBS, "default": JOBS[-1], "help": "stop after this job"},
    "--landing": {
        "metavar": "FOLDER",
        "required": True,
        "help": "folder with one sub-folder of new files per table",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with one batch per interval, such as '10 minutes'",
    },
    "--show": {
        "type": int,
        "default": 10,
        "metavar": "ROWS",
        "help": "result rows to print",
    },
    "--save-as": {
        "metavar": "TABLE",
        "help": "also overwrite this catalog table with the result",
    },
    "--partition-by": {
        "nargs": "+",
        "default": (),
        "metavar": "COLUMN",
        "help": "partitions of that table",
    },
    "--format": {
        "default": "parquet",
        "help": "format of that table, such as delta where it is installed",
    },
    "tables": {"help": "the name of the two catalog tables, without _lines and _dates"},
    "target": {
        "help": "the name of the two catalog tables to overwrite, which get --buckets buckets"
    },
    "delivery": {"help": "a name for these rows; giving it again replaces them"},
    "dealer": {"help": "the dealer's id, exactly as stored"},
    "origin": {
        "type": date.fromisoformat,
        "help": "the Sunday through which synced rows count",
    },
    "path": {"help": "the CSV files' folder"},
    "cycle": {"help": "the cycle's name; giving it again resumes the cycle"},
    "stream": {"choices": STREAMS},
    "analysis": {
        "choices": sorted(standard_analyses()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}
_INPUT_OPTIONS = "--inputs --database"
_DEMAND_OPTIONS = "--warehouse --demand-table"
_BILLING_OPTIONS = "--first-day --last-day --order-types --dealer-buckets"
_HISTORY_OPTIONS = "--after --last-week"
_SEARCH_OPTIONS = "--fill --max-weeks --generations --models --transforms --sample-size --weights --interval --margin"
_OUTPUT_OPTIONS = "--show --save-as --partition-by --format"


@dataclass(frozen=True)
class _CommandContext:
    """Builds job inputs and settings from the Spark session and parsed CLI options."""

    spark: SparkSession
    options: Namespace

    @cached_property
    def inputs(self) -> Inputs:
        if self.options.database:
            return Inputs.from_catalog(self.spark, self.options.database)
        return Inputs.from_folder(self.spark, self.options.inputs)

    @property
    def warehouse(self) -> Warehouse:
        option_names = {"demand_table", "segments_table", "dealer_buckets"} & vars(
            self.options
        ).keys()
        return Warehouse(
            self.spark,
            self.options.warehouse,
            **{name: getattr(self.options, name) for name in option_names},
        )

    @property
    def scope(self) -> BillingScope:
        return BillingScope(
            DateRange(self.options.first_day, self.options.last_day),
            tuple(self.options.order_types),
        )

    @property
    def history(self) -> DateRange:
        return DateRange.after(self.options.after, self.options.last_week)

    @property
    def training(self) -> Training:
        return Training(self.history, self.options.fill, self.options.max_weeks)

    @property
    def runs(self) -> tuple[Run, ...]:
        return tuple(self.options.runs or BACKTEST_RUNS)

    @property
    def search(self) -> SearchSettings:
        options = self.options
        return SearchSettings(
            generations=options.generations,
            sample_size=options.sample_size,
            models=None if options.models is None else tuple(options.models),
            transforms=(
                None if options.transforms is None else tuple(options.transforms)
            ),
            weights=MetricWeights(**dict(options.weights)),
            bounds=Bounds(options.interval, options.margin),
        )


def _segment(call: _CommandContext) -> DataFrame:
    """Classify every dealer's parts by value and order frequency."""
    job = refresh_segments if call.options.refresh else store_segments
    inputs = call.inputs
    return job(
        inputs.billing_lines,
        inputs.dealer_master,
        call.warehouse,
        call.scope,
        call.options.abc_method,
    )


def _rebuild_demand(call: _CommandContext) -> DataFrame:
    """Rebuild the daily demand table from all orders."""
    store_demand(call.inputs.order_lines, call.inputs.order_headers, call.warehouse)
    return call.warehouse.demand.read()


def _merge_demand(call: _CommandContext) -> DataFrame:
    """Merge newly synced orders into the demand table, and list the days changed since the initial load."""
    loader = IncrementalDemandLoader(call.warehouse)
    update = loader.merge if loader.is_loaded() else loader.load
    update(call.inputs.order_lines, call.inputs.order_headers, call.options.before)
    return loader.net_changes()


def _update_outlier_fences(call: _CommandContext) -> DataFrame:
    """Update each part's outlier fences with the changes from merge-demand."""
    return IncrementalDemandLoader(call.warehouse).fences(call.history)


def _bucket_orders(call: _CommandContext) -> DataFrame:
    """Write a batch of orders to bucketed catalog tables, and return daily demand across all batches."""
    orders = BucketedOrders(call.spark, call.options.tables, call.options.buckets)
    write = orders.deliver if orders.exist() else orders.overwrite
    write(call.inputs.order_lines, call.inputs.order_headers, call.options.delivery)
    return orders.daily_demand()


def _consolidate_orders(call: _CommandContext) -> DataFrame:
    """Compact all batches of bucketed orders into target tables with one file per bucket, and return daily demand."""
    options = call.options
    source, target = (
        BucketedOrders(call.spark, name, options.buckets)
        for name in (options.tables, options.target)
    )
    source.consolidate(target)
    return target.daily_demand()


def _audit_orders(call: _CommandContext) -> DataFrame:
    """Quarantine the order lines that do not match exactly one dated header."""
    return audit_orders(
        call.inputs.order_lines, call.inputs.order_headers, call.warehouse
    )


def _list_outlets(call: _CommandContext) -> DataFrame:
    """List the outlets in the dealer master."""
    return list_outlets(call.inputs.dealer_master, call.options.outlet)


def _look_up_demand(call: _CommandContext) -> DataFrame:
    """Fetch one dealer's stored demand."""
    return read_dealer_demand(call.warehouse, call.options.dealer, call.options.after)


def _explore(call: _CommandContext) -> DataFrame:
    """Store demand trends, box plot statistics and outliers."""
    options = call.options
    cutoffs = ExplorationCutoffs(
        options.monthly_after, options.weekly_after, options.outliers_after
    )
    return explore_demand(call.warehouse, options.dealer, cutoffs, options.parts).trends


def _search(call: _CommandContext) -> DataFrame:
    """Search models per dealer and run, and store the leaderboard."""
    options = call.options
    demand = call.warehouse.read_demand(options.dealer)
    results = call.warehouse.results_for(options.dealer)
    return store_leaderboard(demand, results, call.training, call.runs, call.search)


def _backtest(call: _CommandContext) -> DataFrame:
    """Forecast the stored demand from past origins, and export the forecasts."""
    return run_backtest(
        call.warehouse, call.options.dealer, call.training, call.runs, call.search
    )


def _report(call: _CommandContext) -> DataFrame:
    """Score the backtest output files, and store the accuracy reports."""
    return report_accuracy(call.warehouse, call.options.dealer, call.history, call.runs)


def _forecast(call: _CommandContext) -> DataFrame:
    """Forecast the weeks after the history ends, and export the forecasts."""
    options = call.options
    demand = call.warehouse.read_demand(options.dealer)
    results = call.warehouse.results_for(options.dealer)
    return forecast_future(demand, results, call.training, options.horizon, call.search)


def _reforecast(call: _CommandContext) -> DataFrame:
    """Publish a weekly forecast from the rows synced so far, reusing the models from the first reforecast run."""
    job = Reforecast(call.warehouse, call.options.after)
    return job.run(
        call.inputs.order_lines, call.inputs.order_headers, call.options.origin
    )


def _calibrate(call: _CommandContext) -> DataFrame:
    """Calibrate each part's prediction interval on its past forecast errors, and report coverage."""
    options = call.options
    demand = call.warehouse.read_demand(options.dealer)
    results = call.warehouse.results_for(options.dealer)
    bounds = Bounds(options.interval, options.margin)
    return planning.calibrate_intervals(
        demand, results, call.training, call.runs, bounds
    )


def _reconcile(call: _CommandContext) -> DataFrame:
    """Forecast at series, dealer, part and network level, and reconcile the forecasts into a coherent plan."""
    return planning.reconcile_levels(
        call.warehouse.read_demand(), call.warehouse, call.history, call.options.run
    )


def _replenish(call: _CommandContext) -> DataFrame:
    """Simulate replenishment from the backtest forecasts, and report fulfilled demand and remaining stock."""
    return planning.backtest_replenishment(call.warehouse, call.options.dealer)


def _detect_level_shifts(call: _CommandContext) -> DataFrame:
    """Detect launches, retirements and other level shifts in each part's demand."""
    options = call.options
    demand = call.warehouse.read_demand(options.dealer)
    results = call.warehouse.results_for(options.dealer)
    return planning.detect_level_shifts(
        demand, results, call.history, call.runs, options.min_weeks
    )


def _decompose_seasonality(call: _CommandContext) -> DataFrame:
    """Decompose each part's network-wide demand into trend, seasonal and residual components."""
    date_range = DateRange(call.options.first_monday, call.options.last_week)
    return planning.decompose_seasons(
        call.warehouse.read_demand(), call.warehouse, date_range
    )


def _score_sheets(call: _CommandContext) -> DataFrame:
    """Score a folder of saved forecast sheets against the stored demand."""
    return score_sheet_folder(
        call.options.path, call.warehouse.read_demand(), call.history, call.runs
    )


def _import_planner(call: _CommandContext) -> DataFrame:
    """Validate and store an external planning system's CSV export."""
    return import_planner_export(
        call.options.path, call.warehouse, multiline=call.options.multiline
    )


def _import_csv(call: _CommandContext) -> DataFrame:
    """Read any CSV export with schema inference; use --save-as to publish it to SQL users."""
    return read_inferred_csv(
        call.spark, call.options.path, call.options.text_columns, call.options.multiline
    )


def _run_cycle(call: _CommandContext) -> DataFrame:
    """Run the segmentation, demand, backtest and report jobs, skipping those already completed in this cycle."""
    name = call.options.cycle
    cycle = PlanningCycle(
        call.inputs,
        call.warehouse,
        name,
        call.scope,
        call.training,
        call.runs,
        call.search,
    )
    cycle.run(call.options.through)
    return cycle.row_counts()


def _stream(call: _CommandContext) -> DataFrame:
    """Incrementally update a table from files arriving in the landing zone."""
    options = call.options
    landing = LandingZone(call.spark, options.landing)
    settings = (
        call.scope,
        call.history,
        call.runs,
        options.outliers_after,
        options.wait_hours,
    )
    job = getattr(
        StandardStreams(call.inputs, landing, call.warehouse, *settings), options.stream
    )()
    job.start(options.every).awaitTermination()
    return job.stored()


def _analyze(call: _CommandContext) -> DataFrame:
    """Run one of the standard analyses with its default settings."""
    return standard_analyses()[call.options.analysis](call.spark, call.options.inputs)


_COMMANDS: dict[str, tuple[Callable[[_CommandContext], DataFrame], str]] = {
    "segment": (
        _segment,
        f"{_INPUT_OPTIONS} --warehouse {_BILLING_OPTIONS} --abc-method --refresh",
    ),
    "demand": (_rebuild_demand, f"{_INPUT_OPTIONS} --warehouse"),
    "merge-demand": (_merge_demand, f"{_INPUT_OPTIONS} --warehouse --before"),
    "fences": (_update_outlier_fences, f"--warehouse {_HISTORY_OPTIONS}"),
    "bucket-orders": (_bucket_orders, f"tables delivery {_INPUT_OPTIONS} --buckets"),
    "consolidate-orders": (_consolidate_orders, "tables target --buckets"),
    "audit-orders": (_audit_orders, f"{_INPUT_OPTIONS} --warehouse"),
    "outlets": (_list_outlets, f"{_INPUT_OPTIONS} --outlet"),
    "look-up": (_look_up_demand, f"dealer {_DEMAND_OPTIONS} --after"),
    "explore": (
        _explore,
        f"{_DEMAND_OPTIONS} --dealer --parts --monthly-after --weekly-after --outliers-after",
    ),
    "search": (
        _search,
        f"{_DEMAND_OPTIONS} --dealer {_HISTORY_OPTIONS} --runs {_SEARCH_OPTIONS}",
    ),
    "backtest": (
        _backtest,
        f"{_DEMAND_OPTIONS} --dealer {_HISTORY_OPTIONS} --runs {_SEARCH_OPTIONS}",
    ),
    "report": (
        _report,
        f"{_DEMAND_OPTIONS} --segments-table --dealer-buckets --dealer {_HISTORY_OPTIONS} --runs",
    ),
    "forecast": (
        _forecast,
        f"{_DEMAND_OPTIONS} --dealer {_HISTORY_OPTIONS} --horizon {_SEARCH_OPTIONS}",
    ),
    "reforecast": (_reforecast, f"origin {_INPUT_OPTIONS} --warehouse --after"),
    "calibrate": (
        _calibrate,
        f"{_DEMAND_OPTIONS} --dealer {_HISTORY_OPTIONS} --runs --fill --max-weeks --interval --margin",
    ),
    "reconcile": (_reconcile, f"{_DEMAND_OPTIONS} {_HISTORY_OPTIONS} --run"),
    "replenish": (
        _replenish,
        f"{_DEMAND_OPTIONS} --segments-table --dealer-buckets --dealer",
    ),
    "level-shifts": (
        _detect_level_shifts,
        f"{_DEMAND_OPTIONS} --dealer {_HISTORY_OPTIONS} --runs --min-weeks",
    ),
    "seasons": (
        _decompose_seasonality,
        f"{_DEMAND_OPTIONS} --first-monday --last-week",
    ),
    "score-sheets": (
        _score_sheets,
        f"path {_DEMAND_OPTIONS} {_HISTORY_OPTIONS} --runs",
    ),
    "import-planner": (_import_planner, "path --warehouse --multiline"),
    "import-csv": (_import_csv, "path --text-columns --multiline"),
    "cycle": (
        _run_cycle,
        f"cycle {_INPUT_OPTIONS} --warehouse --through {_BILLING_OPTIONS} {_HISTORY_OPTIONS} --runs {_SEARCH_OPTIONS}",
    ),
    "stream": (
        _stream,
        f"stream {_INPUT_OPTIONS} --warehouse --landing --every {_BILLING_OPTIONS} {_HISTORY_OPTIONS} --runs --outliers-after --wait-hours",
    ),
    "analyze": (_analyze, "analysis --inputs"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, exiting before Spark starts if they are invalid."""
    parser = ArgumentParser(
        prog="sparecast", description="Spare-parts demand planning on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        for flag in f"{flags} {_OUTPUT_OPTIONS}".split():
            subparser.add_argument(flag, **_OPTIONS[flag])
    options = parser.parse_args(argv)
    if "inputs" in options and bool(options.inputs) == bool(
        getattr(options, "database", None)
    ):
        parser.error(
            f"{options.command} needs the input tables from one place: --inputs or --database"
        )
    return options


def run_command(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a command's job and return the result, optionally saving it to the catalog."""
    job, _ = _COMMANDS[options.command]
    result = job(_CommandContext(spark, options))
    return (
        save_table(result, options.save_as, options.partition_by, options.format)
        if options.save_as
        else result
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("sparecast").setLevel(logging.INFO)
    result = run_command(build_session(f"sparecast {options.command}"), options)
    if options.show:
        quoted_columns = [f"`{name.replace('`', '``')}`" for name in result.columns]
        result.orderBy(*quoted_columns).show(options.show)

"""Intermediate results shared by the standard analyses."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.concurrency import run_concurrently
from sparecast.forecasting.splits import split_at
from sparecast.operators import accuracy
from sparecast.operators.billing import summarize_billing
from sparecast.operators.demand import daily_demand, demand_history
from sparecast.operators.outliers import remove_outliers
from sparecast.operators.panel import Panel
from sparecast.operators.planner import accepted_forecasts, parse_planner_rows
from sparecast.operators.segmentation import segment
from sparecast.plans.demand import store_demand
from sparecast.settings import (
    BACKTEST_RUNS,
    HISTORY,
    LATEST_RUN,
    DateRange,
    ExplorationCutoffs,
    Run,
)
from sparecast.sources.inputs import Inputs
from sparecast.sources.scratch import materialize
from sparecast.sources.sheets import parse_sheets, unpack_sheets
from sparecast.sources.warehouse import Warehouse


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for reporting."""
    return df.withColumns(
        {
            name: F.col(name).cast("double")
            for name, dtype in df.dtypes
            if "decimal" in dtype
        }
    )


class Network:
    """A dealer network's input tables and the datasets derived from them with default settings."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.inputs = Inputs.from_folder(spark, data_dir)

    @cached_property
    def warehouse(self) -> Warehouse:
        """A scratch warehouse, initially empty and private to this analysis."""
        return Warehouse.scratch(self.spark, "warehouse")

    def store_demand(self) -> Warehouse:
        """Run the demand job and return the warehouse containing the demand table."""
        store_demand(self.inputs.order_lines, self.inputs.order_headers, self.warehouse)
        return self.warehouse

    def unpack_sheets(self, runs: Sequence[Run] = BACKTEST_RUNS) -> str:
        """Extract the archived forecast sheets to files and return the output directory."""
        sheets_dir = self.warehouse.path("saved_sheets")
        unpack_sheets(self.inputs.forecast_sheets, sheets_dir, runs)
        return sheets_dir

    def billing_summary(self) -> DataFrame:
        """Return exact billing totals per known dealer and part."""
        return summarize_billing(self.inputs.billing_lines, self.inputs.dealer_master)

    def segments(self) -> DataFrame:
        """Return the segmentation classes of each billed part."""
        return segment(self.billing_summary())

    def alongside_segments(self, build_df: Callable[[], DataFrame]) -> list[DataFrame]:
        """Materialize `build_df()` concurrently with segmentation's short passes and return `[df, segments]`."""
        return run_concurrently(
            self.spark, lambda: materialize(build_df()), self.segments
        )

    def demand(self, by_series: bool = False) -> DataFrame:
        """Return all daily demand. Set `by_series` when the result will be used to build a panel."""
        return daily_demand(
            self.inputs.order_lines, self.inputs.order_headers, by_series
        )

    def history(self) -> DataFrame:
        """Return the complete demand rows within the forecasting history window."""
        return demand_history(self.demand(), HISTORY)

    def recent_history(self) -> DataFrame:
        """Return the complete demand rows after the outlier reporting cutoff."""
        return demand_history(
            self.demand(), DateRange.after(ExplorationCutoffs().outliers)
        )

    def inliers(self) -> DataFrame:
        """Return the demand history with outlier days removed."""
        return remove_outliers(self.history())

    def panel(self) -> Panel:
        """Build the panel of weekly series used to train forecasting models."""
        return Panel.from_demand(self.demand(by_series=True))

    def latest_split(self) -> DataFrame:
        """Split the series at the latest backtest origin."""
        return split_at(self.panel().series(), [LATEST_RUN])

    def saved_forecasts(self) -> DataFrame:
        """Parse the forecasts from the archived sheets."""
        return parse_sheets(self.inputs.forecast_sheets)

    def forecasts_to_score(self) -> DataFrame:
        """Return the saved forecasts that fall in their run's month."""
        return accuracy.forecasts_to_score(self.saved_forecasts())

    def actuals(self) -> DataFrame:
        """Return cleaned weekly demand for the scored months."""
        return accuracy.weekly_actuals(self.inliers())

    def matched_weeks(self) -> DataFrame:
        """Return the part-weeks that have both a saved forecast and an actual."""
        return accuracy.match_weeks(self.forecasts_to_score(), self.actuals())

    def scores(self) -> DataFrame:
        """Compute saved forecast errors per part and month."""
        return accuracy.score_months(self.matched_weeks())

    def classified_scores(self) -> DataFrame:
        """Join the scores to each part's segmentation classes."""
        return accuracy.with_classes(*self.alongside_segments(self.scores))

    def planner_forecasts(self) -> DataFrame:
        """Return the external planner forecasts that pass validation."""
        return accepted_forecasts(parse_planner_rows(self.inputs.planner_forecasts))

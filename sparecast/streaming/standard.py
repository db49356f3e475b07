"""Factory for the standard streaming jobs, configured with a landing zone, input tables and a warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from sparecast.operators.demand import daily_demand
from sparecast.plans.reports import cleaned_actuals
from sparecast.settings import (
    BACKTEST_RUNS,
    HISTORY,
    BillingScope,
    DateRange,
    ExplorationCutoffs,
    Run,
)
from sparecast.sources.inputs import Inputs
from sparecast.sources.warehouse import Warehouse
from sparecast.streaming.billing import maintain_billing_summary
from sparecast.streaming.demand import (
    get_or_create_fences,
    maintain_daily_demand,
    maintain_outlier_alerts,
    maintain_weekly_trend,
)
from sparecast.streaming.feeds import LandingZone
from sparecast.streaming.jobs import StreamJob
from sparecast.streaming.matching import match_orders
from sparecast.streaming.sheets import score_arriving_sheets

STREAMS = (
    "daily_demand",
    "weekly_trend",
    "outlier_alerts",
    "order_pairs",
    "billing_summary",
    "sheet_scores",
)


@dataclass(frozen=True)
class StandardStreams:
    """One factory method per name in `STREAMS`. Jobs stream from `landing` and join to static tables in `inputs`."""

    inputs: Inputs
    landing: LandingZone
    warehouse: Warehouse
    scope: BillingScope = BillingScope()
    history: DateRange = HISTORY
    runs: tuple[Run, ...] = BACKTEST_RUNS
    alerts_after: date = ExplorationCutoffs.outliers
    wait_hours: int = 720

    def daily_demand(self) -> StreamJob:
        """Build the job that updates the daily demand table."""
        return maintain_daily_demand(
            self.landing.stream("order_lines"),
            self.inputs.order_headers,
            self.warehouse,
        )

    def weekly_trend(self) -> StreamJob:
        """Build the job that updates weekly totals per dealer."""
        return maintain_weekly_trend(
            self.landing.stream("order_lines"),
            self.inputs.order_headers,
            self.warehouse,
        )

    def outlier_alerts(self) -> StreamJob:
        """Build the job that flags outliers after `alerts_after`, using fences from history up to that date."""
        lines = self.landing.stream("order_lines")
        headers = self.inputs.order_headers
        baseline_range = DateRange(self.history.first, self.alerts_after)
        fences = get_or_create_fences(
            daily_demand(self.inputs.order_lines, headers),
            baseline_range,
            self.warehouse,
        )
        return maintain_outlier_alerts(
            lines, headers, fences, self.alerts_after, self.warehouse
        )

    def order_pairs(self) -> StreamJob:
        """Build the job that joins the order line and order header streams."""
        lines = self.landing.stream("order_lines")
        headers = self.landing.stream("order_headers")
        return match_orders(lines, headers, self.warehouse, self.wait_hours)

    def billing_summary(self) -> StreamJob:
        """Build the job that updates the billing totals used for segmentation."""
        billing = self.landing.stream("billing_lines")
        return maintain_billing_summary(
            billing, self.inputs.dealer_master, self.warehouse, self.scope
        )

    def sheet_scores(self) -> StreamJob:
        """Build the job that scores incoming forecast sheets against a demand snapshot taken at startup."""
        demand = daily_demand(self.inputs.order_lines, self.inputs.order_headers)
        actuals = self.warehouse.publish(
            "sheet_actuals", cleaned_actuals(demand, self.history, self.runs)
        )
        return score_arriving_sheets(
            self.landing.folder("forecast_sheets"), actuals, self.warehouse, self.runs
        )

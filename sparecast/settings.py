"""Business parameters of the planning cycle. Defaults match the standard cycle."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

SERIES_KEY = ("dealer_id", "part_no")
# The order ID comes first because sorting is faster with a high-cardinality leading column.
ORDER_KEY = ("sale_order_id", "dealer_id", "branch_id")
DAY_KEY = (*SERIES_KEY, "order_date")
WEEK_KEY = (*SERIES_KEY, "week_end")


def require_sunday(day: date, description: str) -> None:
    """Raise ValueError unless `day` is a Sunday. Weeks run Monday to Sunday and are identified by their end date."""
    if day.isoweekday() != 7:
        raise ValueError(f"{description} must be a Sunday, got {day:%A %Y-%m-%d}")


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`. None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"date range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def after(cls, cutoff: date, last: date | None = None) -> DateRange:
        """Return the range that starts the day after `cutoff`."""
        return cls(cutoff + timedelta(days=1), last)

    @classmethod
    def of_month(cls, month: str) -> DateRange:
        """Return the range covering a month given as `yyyy-MM`."""
        month_start = date.fromisoformat(f"{month}-01")
        next_month_start = (month_start + timedelta(days=31)).replace(day=1)
        return cls(month_start, next_month_start - timedelta(days=1))


# Billing codes of regular sales, as opposed to returns, warranty and samples.
SALE_ORDER_TYPES = (
    "ZCCP",
    "ZSIF",
    "ZSTK",
    "ZVOR",
    "ZHST",
    "ZBLK",
    "ZRED",
    "ZYEW",
    "ZGRN",
)


@dataclass(frozen=True)
class BillingScope:
    """Filters that select the billing lines used for segmentation."""

    period: DateRange = DateRange(date(2021, 12, 31), date(2024, 3, 1))
    order_types: tuple[str, ...] = SALE_ORDER_TYPES


@dataclass(frozen=True)
class Run:
    """A forecast run that trains on data through `origin`, predicts `horizon` weeks and is evaluated on `month`."""

    name: str
    origin: date
    horizon: int
    month: str

    def __post_init__(self) -> None:
        require_sunday(self.origin, f"the origin of run {self.name}")
        if self.horizon < 1:
            raise ValueError(f"run {self.name} needs a horizon of at least one week")
        DateRange.of_month(self.month)


BACKTEST_RUNS = (
    Run("M1", date(2023, 11, 26), 15, "2023-12"),
    Run("M2", date(2023, 12, 31), 10, "2024-01"),
    Run("M3", date(2024, 1, 28), 6, "2024-02"),
)
LATEST_RUN = BACKTEST_RUNS[-1]

HISTORY_CUTOFF = date(2021, 12, 31)
LAST_WEEK = date(2024, 3, 10)
HISTORY = DateRange.after(HISTORY_CUTOFF, LAST_WEEK)
# Complete weeks only, covering at least three yearly seasonal cycles.
SEASONAL_HISTORY = DateRange(date(2020, 9, 7), LAST_WEEK)


@dataclass(frozen=True)
class ExplorationCutoffs:
    """Exclusive start dates for the exploratory analysis views."""

    monthly: date = date(2020, 9, 1)
    weekly: date = date(2023, 9, 1)
    outliers: date = date(2024, 1, 31)


@dataclass(frozen=True)
class Bounds:
    """The nominal coverage `level` of a prediction interval, and the `margin` allowed beyond the training range.

    `margin` is measured in standard deviations of the training values.
    """

    level: float = 0.7
    margin: float = 3.0

    def __post_init__(self) -> None:
        if not 0 < self.level < 1 or self.margin < 0:
            raise ValueError(
                "the level must lie between 0 and 1, and the margin cannot be negative"
            )

    @property
    def quantiles(self) -> tuple[float, float]:
        """The lower and upper quantiles of the prediction interval."""
        return round((1 - self.level) / 2, 12), round((1 + self.level) / 2, 12)


class MetricWeights(NamedTuple):
    """Weights of the validation metrics and runtime in a model's score."""

    smape: float = 5
    mae: float = 2
    rmse: float = 2
    made: float = 0.5
    mage: float = 1
    mle: float = 0
    imle: float = 0
    spl: float = 3
    containment: float = 0
    contour: float = 1
    runtime: float = 0.05


@dataclass(frozen=True)
class SearchSettings:
    """Search budget and scoring criteria for per-dealer model selection.

    The search starts from the base `models` and may prepend `transforms`; None allows all of them. A dealer's search
    runs for at most `generations`, and stops early when a generation leaves the best model unchanged.
    """

    generations: int = 15
    sample_size: int = 200
    parents: int = 3
    models: tuple[str, ...] | None = None
    transforms: tuple[str, ...] | None = None
    max_transforms: int = 15
    shortlist_share: float = 0.5
    earlier_origins: int = 10
    blend_size: int = 3
    fallback_model: str = "last"
    weights: MetricWeights = MetricWeights()
    bounds: Bounds = Bounds()

    def __post_init__(self) -> None:
        if min(self.generations, self.sample_size, self.parents, self.blend_size) < 1:
            raise ValueError(
                "generations, sample_size, parents and blend_size must be at least 1"
            )
        if not 0 < self.shortlist_share <= 1:
            raise ValueError("shortlist_share must be above 0 and at most 1")


@dataclass(frozen=True)
class Training:
    """Training data settings: the date range to clean, the imputation method and the maximum lookback in weeks."""

    days: DateRange = HISTORY
    fill: str = "mean"
    max_weeks: int | None = None

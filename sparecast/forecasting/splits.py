"""Train/test splits of time series at past forecast origins, for backtesting and rolling-origin validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.calendar import add_weeks, weeks_between
from sparecast.functions.measures import array_sum
from sparecast.operators.panel import fill_gaps
from sparecast.settings import BACKTEST_RUNS, SERIES_KEY, Run

# The latest fold and ten earlier ones.
MAX_FOLDS = 11


def split_at(series: DataFrame, runs: Sequence[Run] = BACKTEST_RUNS) -> DataFrame:
    """Split series at each run's `origin`, returning one row per run and series that has started by then.

    `history` ends at the origin, and `actual` holds up to `horizon` subsequent weeks, where available.
    """
    return _split_history(expand_by_run(series, runs), _weeks_through_origin())


def expand_by_run(series: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Explode each series into one row per run with its `origin` and `horizon`, skipping origins before `first_week`."""
    if len({run.origin for run in runs}) < len(runs):
        raise ValueError("each run must have an origin of its own")
    run_structs = F.array(
        *(
            F.struct(
                F.lit(run.origin).alias("origin"), F.lit(run.horizon).alias("horizon")
            )
            for run in runs
        )
    )
    return (
        series.drop("origin", "horizon")
        .select("*", F.inline(run_structs))
        .filter("first_week <= origin")
    )


def with_histories(series: DataFrame) -> DataFrame:
    """Gap-fill sparse series, split them at `origin` and apply `max_weeks`. Dense series are returned unchanged.

    Dense histories are many times larger, so this is the last step before model fitting.
    """
    if "history" in series.columns:
        return series
    split_df = _split_history(fill_gaps(series), _weeks_through_origin())
    return (
        truncate_history(split_df, F.col("max_weeks")).drop("max_weeks")
        if "max_weeks" in series.columns
        else split_df
    )


def _weeks_through_origin() -> Column:
    return weeks_between("first_week", "origin") + 1


def _split_history(series: DataFrame, training_weeks: Column) -> DataFrame:
    return series.withColumns(
        {
            "actual": F.slice("history", training_weeks + 1, F.col("horizon")),
            "history": F.slice("history", 1, training_weeks),
        }
    )


def limit_history(series: DataFrame, max_weeks: int | None) -> DataFrame:
    """Keep the last `max_weeks` weeks of each history, or all if None. Sparse series store the limit to apply later."""
    if max_weeks is not None and max_weeks < 1:
        raise ValueError("a history needs at least one week")
    limit = F.lit(max_weeks).cast("int")
    if "history" not in series.columns:
        return series.withColumn("max_weeks", limit)
    return series if max_weeks is None else truncate_history(series, limit)


def truncate_history(series: DataFrame, max_weeks: Column) -> DataFrame:
    """Keep the last `max_weeks` weeks of each dense history, or all if null."""
    excess_weeks = F.greatest(F.size("history") - max_weeks, F.lit(0))
    return series.withColumns(
        {
            "first_week": add_weeks("first_week", excess_weeks),
            "history": F.slice("history", excess_weeks + 1, F.size("history")),
        }
    )


def fold_lengths(num_weeks: int, horizon: int, num_folds: int = MAX_FOLDS) -> range:
    """Return each fold's training length in weeks, latest first. Every fold trains on at least `horizon` weeks."""
    return range(num_weeks - horizon, horizon - 1, -horizon)[:num_folds]


def split_into_folds(series: DataFrame, num_folds: int = MAX_FOLDS) -> DataFrame:
    """Return one row per series and `fold` (see `fold_lengths`), with the fold's `history` and `actual`."""
    training_weeks = F.size("history") - (F.col("fold") + 1) * F.col("horizon")
    folds_df = series.withColumn(
        "fold", F.explode(F.sequence(F.lit(0), F.lit(num_folds - 1)))
    )
    return _split_history(
        folds_df.filter(training_weeks >= F.col("horizon")), training_weeks
    )


@dataclass(frozen=True)
class Split:
    """A train/test split exposed as separate long-format DataFrames, for use with any model."""

    series: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def holdout(
        cls,
        series: DataFrame,
        runs: Sequence[Run] = BACKTEST_RUNS,
        max_weeks: int | None = None,
    ) -> Split:
        """Create a holdout split per run, training on at most `max_weeks` weeks up to and including its origin."""
        return cls(
            limit_history(split_at(series, runs), max_weeks), (*SERIES_KEY, "origin")
        )

    @classmethod
    def folds(
        cls,
        series: DataFrame,
        runs: Sequence[Run] = BACKTEST_RUNS,
        num_folds: int = MAX_FOLDS,
    ) -> Split:
        """Create rolling-origin folds per run, stepping back from its origin one horizon at a time."""
        return cls(
            split_into_folds(split_at(series, runs), num_folds),
            (*SERIES_KEY, "origin", "fold"),
        )

    def training_rows(self) -> DataFrame:
        """Return one row per key and training week."""
        return self._weekly_rows("history", F.col("first_week"))

    def test_rows(self) -> DataFrame:
        """Return one row per key and test week."""
        return self._weekly_rows("actual", add_weeks("first_week", F.size("history")))

    def summary(self) -> DataFrame:
        """Return the training date range and the train and test week counts and total quantities for each key."""
        return self.series.select(
            *self.keys,
            F.col("first_week").alias("train_start"),
            add_weeks("first_week", F.size("history") - 1).alias("train_end"),
            F.size("history").alias("train_weeks"),
            array_sum("history").alias("train_qty"),
            F.size("actual").alias("test_weeks"),
            array_sum("actual").alias("test_qty"),
        )

    def _weekly_rows(self, array_column: str, start_week: Column) -> DataFrame:
        exploded_df = self.series.select(
            *self.keys,
            start_week.alias("start"),
            F.posexplode(array_column).alias("offset", "order_qty"),
        )
        return exploded_df.select(
            *self.keys,
            add_weeks("start", F.col("offset")).alias("week_end"),
            "order_qty",
        )

"""Transform and forecast every series. Forecasts cover the `horizon` weeks after each row's `origin`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.forecasting.batches import map_series
from sparecast.forecasting.fitting import Fit, check_model
from sparecast.forecasting.models import CANDIDATE_MODELS
from sparecast.forecasting.splits import with_histories
from sparecast.forecasting.transforms import TRANSFORMS
from sparecast.functions.calendar import add_weeks
from sparecast.functions.measures import denoise
from sparecast.settings import SERIES_KEY, Bounds

FORECAST_COLUMNS = ("forecast_qty", "lower_qty", "upper_qty")
_FORECAST_ARRAYS_SCHEMA = ", ".join(
    f"{name} array<double>" for name in FORECAST_COLUMNS
)
_SERIES_ORIGIN_KEY = (*SERIES_KEY, "origin")


def explode_weeks(forecasts: DataFrame, array_cols: Sequence[str]) -> DataFrame:
    """Explode arrays into one row per week after `origin`. The first sets the length; shorter ones are null-padded."""
    other_cols = [name for name in forecasts.columns if name not in array_cols]
    exploded = forecasts.select(
        "*", F.posexplode(array_cols[0]).alias("step", "_value")
    )
    week = add_weeks("origin", F.col("step") + 1).alias("week_end")
    return exploded.select(
        *other_cols,
        week,
        *(denoise(F.get(name, "step")).alias(name) for name in array_cols),
    )


def transformed_weeks(series: DataFrame) -> DataFrame:
    """Return one row per series and week, with each transform of the original values as `<transform>_qty`."""

    def apply_transforms(history, _):
        yield {name: transform(history)[0] for name, transform in TRANSFORMS.items()}

    schema = ", ".join(f"{name} array<double>" for name in TRANSFORMS)
    arrays = map_series(
        series.withColumn("weeks", F.size("history")),
        apply_transforms,
        schema,
        [*_SERIES_ORIGIN_KEY, "weeks"],
    )
    # Index backwards from the origin to align differenced series, which are one week shorter, with the rest.
    weekly = arrays.withColumn(
        "back", F.explode(F.sequence("weeks", F.lit(1), F.lit(-1)))
    )
    return weekly.select(
        *SERIES_KEY,
        add_weeks("origin", 1 - F.col("back")).alias("week_end"),
        *(
            denoise(F.try_element_at(name, -F.col("back"))).alias(f"{name}_qty")
            for name in TRANSFORMS
        ),
    )


def point_forecasts(
    series: DataFrame,
    models: Sequence[str] = CANDIDATE_MODELS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the raw `forecast_qty` per series, individual model and week. Values may be negative."""
    for model in models:
        check_model(model)

    def forecast(history, params):
        fit = Fit(history, params["horizon"])
        return ({"model": model, "forecast_qty": fit.point(model)} for model in models)

    schema = "model string, forecast_qty array<double>"
    arrays = map_series(
        series, forecast, schema, [*keep, *_SERIES_ORIGIN_KEY], ["horizon"]
    )
    return explode_weeks(arrays, ["forecast_qty"])


def interval_forecasts(
    series: DataFrame,
    models: Sequence[str] = CANDIDATE_MODELS,
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Return non-negative forecasts and intervals per series, model and week, bounded near the training range."""
    for model in models:
        check_model(model)

    def forecast(history, params):
        fit = Fit(history, params["horizon"], bounds)
        return (
            {"model": model, **dict(zip(FORECAST_COLUMNS, fit.finished(model)))}
            for model in models
        )

    arrays = map_series(
        series,
        forecast,
        f"model string, {_FORECAST_ARRAYS_SCHEMA}",
        _SERIES_ORIGIN_KEY,
        ["horizon"],
    )
    return explode_weeks(arrays, FORECAST_COLUMNS)


def assign_models(
    series: DataFrame, selections: DataFrame, fallback: str = "last"
) -> DataFrame:
    """Add each series' history and its `model`, looked up in `selections` by dealer and any other key columns.

    Selections are joined on the existing dealer blocks to avoid shuffling the series. Gaps are filled after the join.
    """
    check_model(fallback)
    lookup_key = F.struct(*selections.drop("model").columns)
    model_map = F.map_from_entries(F.collect_list(F.struct(lookup_key, "model")))
    by_dealer = selections.groupBy("dealer_id").agg(model_map.alias("picks"))
    by_block = (
        series.select("dealer_id", "block").distinct().join(by_dealer, "dealer_id")
    )
    model = F.coalesce(F.try_element_at("picks", lookup_key), F.lit(fallback))
    joined = series.join(by_block, ["dealer_id", "block"], "left")
    return with_histories(joined.withColumn("model", model).drop("picks"))


def assigned_forecast_arrays(
    series: DataFrame, keep: Sequence[str] = (), bounds: Bounds = Bounds()
) -> DataFrame:
    """Forecast each row with its assigned `model`, returning the forecast and interval bounds as array columns."""

    def forecast(history, params):
        yield dict(
            zip(
                FORECAST_COLUMNS,
                Fit(history, params["horizon"], bounds).finished(params["model"]),
            )
        )

    return map_series(
        series,
        forecast,
        _FORECAST_ARRAYS_SCHEMA,
        [*keep, *_SERIES_ORIGIN_KEY, "model"],
        ["model", "horizon"],
    )


def assigned_forecasts(
    series: DataFrame, keep: Sequence[str] = (), bounds: Bounds = Bounds()
) -> DataFrame:
    """Return the output of `assigned_forecast_arrays` exploded into one row per week."""
    return explode_weeks(
        assigned_forecast_arrays(series, keep, bounds), FORECAST_COLUMNS
    )


def explode_integer_forecasts(forecasts: DataFrame) -> DataFrame:
    """Explode forecast arrays into one row per week, replacing `forecast_qty` with a truncated `predicted_qty`."""
    weekly = explode_weeks(forecasts, FORECAST_COLUMNS).withColumns(
        {name: _round_float_noise(F.col(name)) for name in FORECAST_COLUMNS}
    )
    truncated = weekly.withColumn("forecast_qty", F.col("forecast_qty").cast("bigint"))
    return truncated.withColumnRenamed("forecast_qty", "predicted_qty")


def integer_forecasts_by_week(forecasts: DataFrame) -> DataFrame:
    """Return the same quantities as `explode_integer_forecasts` in one `by_week` map per series and origin."""
    weeks = F.transform("forecast_qty", lambda _, step: add_weeks("origin", step + 1))
    units = F.transform(
        "forecast_qty", lambda value: _round_float_noise(value).cast("bigint")
    )
    return forecasts.select(
        *_SERIES_ORIGIN_KEY, F.map_from_arrays(weeks, units).alias("by_week")
    )


def _round_float_noise(value: Column) -> Column:
    """Round to nine decimals so that a 3 computed as 2.9999999999999996 is not truncated to 2."""
    return F.rint(value * 1e9) / 1e9

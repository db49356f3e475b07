"""Totals, percentages and forecast error metrics. Division by zero returns null, never infinity or NaN."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point results closer to zero than this are rounding noise.
TOLERANCE = 1e-9


def total(amount: Column | str) -> Column:
    """Sum a column, treating nulls as 0 so that the result is never null."""
    return F.coalesce(F.sum(amount), F.lit(0))


def whole_units(quantity: Column | str) -> Column:
    """Round an exact quantity to whole units, with ties rounded away from zero."""
    return F.round(quantity, 0).cast("double")


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`."""
    return F.try_divide(numerator.cast("double") * 100, denominator.cast("double"))


def mape(actual: Column, forecast: Column) -> Column:
    """Return the absolute error as a percentage of the actual."""
    return percent(F.abs(actual - forecast), F.abs(actual))


def smape(actual: Column, forecast: Column) -> Column:
    """Return the symmetric absolute percentage error, from 0 to 200."""
    return percent(F.abs(actual - forecast) * 2, F.abs(actual) + F.abs(forecast))


def denoise(value: Column) -> Column:
    """Replace values within `TOLERANCE` of zero with 0."""
    return F.when(F.abs(value) <= TOLERANCE, 0.0).otherwise(value)


def array_sum(values: Column | str, data_type: str = "bigint") -> Column:
    """Sum an array's elements using an accumulator of type `data_type`."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array's elements, or null for an empty array."""
    return F.try_divide(array_sum(values, "double"), F.size(values))


def look_up(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up `key` in a small literal map, returning null if it is missing."""
    literals = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*literals), key)

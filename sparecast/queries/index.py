"""Registry of the standard analyses."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sparecast.queries import (
    accuracy,
    demand,
    forecasts,
    panel,
    planning,
    segments,
    streams,
)


def standard_analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (segments, demand, panel, forecasts, planning, accuracy, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

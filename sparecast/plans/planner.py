"""Job that ingests forecasts from an external planning system."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparecast.operators.planner import (
    accepted_forecasts,
    rejected_rows,
    parse_planner_rows,
)
from sparecast.sources.catalog import register_view
from sparecast.sources.planner_csv import read_planner_csv
from sparecast.sources.scratch import materialize
from sparecast.sources.warehouse import Warehouse

PLANNER_VIEW = "accepted_planner_forecasts"


def import_planner_export(
    path: str, warehouse: Warehouse, view: str = PLANNER_VIEW, multiline: bool = False
) -> DataFrame:
    """Write a CSV export's accepted and rejected rows to `planner/` and register the accepted rows as a SQL view."""
    parsed = materialize(
        parse_planner_rows(read_planner_csv(warehouse.spark, path, multiline))
    )
    tables = warehouse.section("planner").publish_all(
        accepted=accepted_forecasts(parsed), rejected=rejected_rows(parsed)
    )
    return register_view(tables["accepted"], view)

"""Streaming job that scores forecast sheets as they arrive in a landing directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.functions.measures import look_up
from sparecast.operators import accuracy
from sparecast.settings import BACKTEST_RUNS, Run
from sparecast.sources.files import Folder, restore_original_names
from sparecast.sources.sheets import (
    SHEET_KEY,
    identify_sheets,
    parse_sheets,
    stream_sheet_files,
)
from sparecast.sources.warehouse import Warehouse
from sparecast.streaming.jobs import StreamJob

_SCORES_SCHEMA = (
    "dealer_id string, run string, month string, forecast_rows bigint, scored_parts bigint, "
    "mean_mape double, mean_smape double"
)


def summarize_sheets(
    files: DataFrame, actuals: DataFrame, runs: Sequence[Run] = BACKTEST_RUNS
) -> DataFrame:
    """Return the forecast count, scored part count and mean errors for each sheet, including empty sheets."""
    forecasts = parse_sheets(files, runs)
    row_counts = forecasts.groupBy(*SHEET_KEY).agg(F.count("*").alias("forecast_rows"))
    matched = accuracy.match_weeks(
        accuracy.forecasts_to_score(forecasts, runs), actuals
    )
    return (
        identify_sheets(files, runs)
        .select(
            *SHEET_KEY,
            look_up(F.col("run"), {run.name: run.month for run in runs}).alias("month"),
        )
        # Deduplicate: the file source repeats a batch's files if any file name contains a glob character.
        .distinct()
        .join(row_counts, list(SHEET_KEY), "left")
        .join(
            accuracy.errors_by_month(accuracy.score_months(matched)),
            list(accuracy.DEALER_MONTH_KEY),
            "left",
        )
        .fillna(0, ["forecast_rows", "scored_parts"])
        .select(
            *SHEET_KEY,
            "month",
            "forecast_rows",
            "scored_parts",
            "mean_mape",
            "mean_smape",
        )
    )


def score_arriving_sheets(
    folder: str,
    actuals: DataFrame,
    warehouse: Warehouse,
    runs: Sequence[Run] = BACKTEST_RUNS,
) -> StreamJob:
    """Build a job that appends each new sheet's accuracy metrics to `sheet_scores`.

    Sheets must be fully written before being moved into `folder`. Each micro-batch overwrites its own partition, so
    replays are idempotent.
    """
    spark = warehouse.spark
    path = warehouse.path("sheet_scores")
    Folder(spark, path).create()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            scores = summarize_sheets(
                restore_original_names(batch_df, folder), actuals, runs
            )
            scores.write.parquet(f"{path}/batch={batch_id}", mode="overwrite")
        finally:
            batch_df.unpersist()

    def read_output() -> DataFrame:
        return spark.read.schema(_SCORES_SCHEMA).parquet(path).drop("batch")

    writer = stream_sheet_files(spark, folder).writeStream.foreachBatch(write_batch)
    return StreamJob("sheet_scores", warehouse, writer, read_output)

"""Landing zone file sources, and helpers that backfill a streaming job by replaying historical data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.concurrency import run_concurrently
from sparecast.functions.calendar import arrived_between
from sparecast.settings import BACKTEST_RUNS, Run
from sparecast.sizing import use_microsecond_timestamps
from sparecast.sources.files import watch_folder
from sparecast.sources.inputs import SCHEMAS
from sparecast.sources.sheets import unpack_sheets
from sparecast.streaming.jobs import StreamJob

# Ingestion timestamp column for each table, set by the receiving system.
ARRIVAL_COLUMNS = {
    "order_lines": "synced_at",
    "order_headers": "synced_at",
    "billing_lines": "posted_at",
}


@dataclass(frozen=True)
class LandingZone:
    """A directory for incoming Parquet files, with one subdirectory per input table."""

    spark: SparkSession
    root: str

    def folder(self, table: str) -> str:
        """Return the table's landing directory."""
        return f"{self.root}/{table}"

    def stream(self, table: str) -> DataFrame:
        """Read the table as a stream with its declared schema, plus a `row_index` to distinguish duplicate rows."""
        df = (
            watch_folder(self.spark, self.folder(table))
            .schema(SCHEMAS[table])
            .parquet(self.folder(table))
        )
        return df.select("*", "_metadata.row_index")

    def deliver(self, table: str, df: DataFrame) -> None:
        """Append the DataFrame to the table's landing directory."""
        df.write.parquet(self.folder(table), mode="append")


def replay(
    job: StreamJob,
    landing: LandingZone,
    history: Mapping[str, DataFrame],
    batches: int = 3,
) -> DataFrame:
    """Replay full tables through a job in arrival order, in similarly sized batches, and return its output.

    All tables are split at the same timestamps. The job stops after each batch and resumes for the next.
    """
    arrival_times = (
        df.select(F.unix_micros(ARRIVAL_COLUMNS[table]).alias("at"))
        for table, df in history.items()
    )
    probabilities = [batch / batches for batch in range(1, batches)]
    boundaries = {
        int(quantile)
        for quantile in reduce(DataFrame.unionByName, arrival_times).approxQuantile(
            "at", probabilities, 0.01
        )
    }
    for start, end in pairwise([None, *sorted(boundaries), None]):
        batch_dfs = {
            table: df.filter(arrived_between(ARRIVAL_COLUMNS[table], start, end))
            for table, df in history.items()
        }
        with use_microsecond_timestamps(landing.spark):
            run_concurrently(
                landing.spark,
                *(
                    partial(landing.deliver, table, df)
                    for table, df in batch_dfs.items()
                ),
            )
        job.catch_up()
    return job.stored()


def replay_forecast_sheets(
    job: StreamJob, folder: str, archive: DataFrame, runs: Sequence[Run] = BACKTEST_RUNS
) -> DataFrame:
    """Unpack archived sheets into the job's source directory one run at a time, and return the job's output.

    The job stops after each run and resumes for the next.
    """
    for run in runs:
        unpack_sheets(archive, folder, [run])
        job.catch_up()
    return job.stored()

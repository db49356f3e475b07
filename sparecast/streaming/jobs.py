"""Shared helpers for starting streaming jobs and writing micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sparecast.sizing import use_state_partitions
from sparecast.sources.updates import MergeOnReadTable
from sparecast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and its sink. `stored` returns the output written so far.

    Progress and state are checkpointed under the job's `name`, in the same warehouse as the output table.
    """

    name: str
    warehouse: Warehouse
    writer: DataStreamWriter
    stored: Callable[[], DataFrame]

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a processing-time trigger such as `10 minutes`, or `availableNow` by default."""
        writer = (
            self.writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else self.writer.trigger(availableNow=True)
        )
        with use_state_partitions(self.warehouse.spark):
            return writer.start(
                checkpointLocation=self.warehouse.path(f"checkpoints/{self.name}")
            )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start().awaitTermination()


def apply_batch(table: MergeOnReadTable, batch_df: DataFrame, batch_id: int) -> None:
    """Apply a micro-batch to a table exactly once, using the table's label to detect replays."""
    table.recover()
    batch_label = f"batch-{batch_id}"
    committed_label = table.label()
    if batch_id == 0 and committed_label is None:
        table.overwrite(batch_df, batch_label)
    elif committed_label == f"batch-{batch_id - 1}":
        table.update(batch_df, batch_label)
    elif committed_label == batch_label:
        # A stateful query commits its state only if the micro-batch is fully consumed.
        batch_df.write.format("noop").mode("append").save()
    else:
        raise RuntimeError(
            f"another job has written {table.path}; start the stream in a new warehouse"
        )

"""Streaming aggregation of billing lines into the totals used for segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparecast.operators.billing import (
    filter_lines_in_scope,
    filter_known_dealers,
    part_totals,
)
from sparecast.settings import BillingScope
from sparecast.sources.warehouse import Warehouse, schema_ddl
from sparecast.streaming.jobs import StreamJob, apply_batch


def maintain_billing_summary(
    billing: DataFrame,
    dealers: DataFrame,
    warehouse: Warehouse,
    scope: BillingScope = BillingScope(),
) -> StreamJob:
    """Build a job that maintains exact totals per known dealer and part, ready for `segmentation.segment`.

    The aggregation has no watermark, so late data is never dropped.
    """
    totals = part_totals(filter_lines_in_scope(billing, scope))
    table = warehouse.per_billed_part("billing_summary", schema_ddl(totals))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Consuming the micro-batch commits its state, so it must be read fully and only once. Staging it also
        # enables adaptive query execution (AQE), which Spark disables in stateful streaming queries.
        staged_df = warehouse.publish("billing_summary_last_batch", batch_df)
        apply_batch(table, filter_known_dealers(staged_df, dealers), batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(write_batch)
    return StreamJob("billing_summary", warehouse, writer, table.read)

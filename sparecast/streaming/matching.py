"""Join streaming order lines to streaming order headers, regardless of arrival order.

A native stream-stream join would send all lines of an order to one task and drop rows older than its watermark.
Instead, rows are buffered in an `OrderArchive`, and each micro-batch is joined only to the partitions containing its
orders. Adaptive query execution (AQE) handles skewed order keys as they appear, and late rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.functions.calendar import arrived_between
from sparecast.functions.measures import total
from sparecast.settings import ORDER_KEY
from sparecast.sizing import hint_shuffle_hash_if_small, use_microsecond_timestamps
from sparecast.sources.files import Folder
from sparecast.sources.order_archive import OrderArchive, order_rows
from sparecast.sources.warehouse import Warehouse
from sparecast.streaming.jobs import StreamJob

_PAIRS_SCHEMA = (
    "sale_order_id bigint, dealer_id string, branch_id string, order_date date, part_no string, "
    "quantity decimal(12,2), line_synced_at timestamp, header_synced_at timestamp"
)
_MICROS_PER_HOUR = 3_600_000_000


def match_orders(
    lines: DataFrame,
    headers: DataFrame,
    warehouse: Warehouse,
    wait_hours: int = 720,
    grace_hours: int = 24,
) -> StreamJob:
    """Build a job that appends each line-header pair synced within `wait_hours` to `order_pairs`, exactly once.

    The watermark lags the slower stream by `grace_hours`. Once it is more than `wait_hours` past a batch, that batch
    moves from `order_matching/waiting` to `order_matching/expired`, where a retention policy can be applied. Rows
    older than the watermark are recorded in `order_matching/late_rows` and still joined to any data left in `expired`.
    `wait_hours` and `grace_hours` must not change across restarts.
    """
    if wait_hours < 1 or grace_hours < 0:
        raise ValueError(
            "wait_hours must be positive, and grace_hours cannot be negative"
        )
    spark = warehouse.spark
    wait_micros = wait_hours * _MICROS_PER_HOUR
    grace_micros = grace_hours * _MICROS_PER_HOUR
    path = warehouse.path("order_pairs")
    state = warehouse.section("order_matching")
    config_dir = Folder(spark, state.path("hours"))
    config_marker = f"wait-{wait_hours}-grace-{grace_hours}"
    if config_dir.names() != [config_marker] and (
        config_dir.names() or Folder(spark, path).names()
    ):
        raise ValueError(
            "this warehouse's orders were matched with other hours; start the stream in a new one"
        )
    config_dir.touch(config_marker)
    Folder(spark, path).create()
    waiting, expired = (
        OrderArchive(spark, state.path(name)) for name in ("waiting", "expired")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        watermark = _expire_batches(
            waiting, Folder(spark, state.root), batch_id, wait_micros, grace_micros
        )
        new_df = waiting.file(batch_df, batch_id)
        buffered_df = waiting.around_batch(batch_id, wait_micros)
        if (
            watermark is not None
            and not (
                late_df := new_df.filter(arrived_between("synced_at", before=watermark))
            ).isEmpty()
        ):
            late_df.write.parquet(
                state.path(f"late_rows/batch={batch_id}"), mode="overwrite"
            )
            buffered_df = buffered_df.unionByName(
                expired.around(late_df, batch_id, wait_micros)
            )
        pairs = pair_up(
            new_df, new_df.unionByName(buffered_df), wait_micros
        ).unionByName(pair_up(buffered_df, new_df, wait_micros))
        with use_microsecond_timestamps(spark):
            pairs.write.parquet(f"{path}/batch={batch_id}", mode="overwrite")

    def read_output() -> DataFrame:
        return spark.read.schema(_PAIRS_SCHEMA).parquet(path).drop("batch")

    return StreamJob(
        "order_pairs",
        warehouse,
        order_rows(lines, headers).writeStream.foreachBatch(write_batch),
        read_output,
    )


def _expire_batches(
    waiting: OrderArchive,
    state_dir: Folder,
    batch_id: int,
    wait_micros: int,
    grace_micros: int,
) -> int | None:
    """Expire batches outside the join window and return the watermark, or None until both streams have data.

    Only earlier batches are considered, so a replayed batch computes the same watermark.
    """
    batch_max_times = (
        waiting.index(batch_id)
        .groupBy("batch")
        .agg(F.max("last_line"), F.max("last_header"))
        .collect()
    )
    stream_max_times = [
        max((row[i] for row in batch_max_times if row[i] is not None), default=None)
        for i in (1, 2)
    ]
    if None in stream_max_times:
        return None
    watermark = min(stream_max_times) - grace_micros
    active_batches = {
        batch
        for batch, *max_times in batch_max_times
        if any(ts is not None and ts + wait_micros >= watermark for ts in max_times)
    }
    for batch, name in waiting.batches().items():
        if batch < batch_id and batch not in active_batches:
            state_dir.move(f"waiting/{name}", f"expired/{name}")
    return watermark


def pair_up(
    line_side: DataFrame, header_side: DataFrame, wait_micros: int
) -> DataFrame:
    """Join lines in `line_side` to headers in `header_side` by order key, if synced at most `wait_micros` apart."""
    lines = line_side.filter("is_line").select(
        *ORDER_KEY, "part_no", "quantity", F.expr("synced_at AS line_synced_at")
    )
    headers = header_side.filter("NOT is_line").select(
        *ORDER_KEY, "order_date", F.expr("synced_at AS header_synced_at")
    )
    gap_micros = F.abs(
        F.unix_micros("line_synced_at") - F.unix_micros("header_synced_at")
    )
    return lines.join(hint_shuffle_hash_if_small(headers), list(ORDER_KEY)).filter(
        gap_micros <= wait_micros
    )


def summarize_pairs(pairs: DataFrame) -> DataFrame:
    """Aggregate pair count, quantity and the count of lines synced before their header, by dealer and order date."""
    return pairs.groupBy("dealer_id", "order_date").agg(
        F.count("*").alias("pair_count"),
        total("quantity").alias("quantity"),
        F.count_if(F.col("line_synced_at") < F.col("header_synced_at")).alias(
            "line_first_count"
        ),
    )

"""Running totals and top-N selection that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.sizing import task_count
from sparecast.sources.scratch import materialize

# Maximum number of rows per group to sort in a single task.
MAX_WINDOW_ROWS = 100_000


def running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    amount: Column,
    max_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add each row's 1-based `position`, its `running_total` of `amount`, and the `group_total`.

    A plain window sorts each group in one task, so it is used only if no group has more than `max_rows` rows.
    Otherwise the rows are evenly range-partitioned, summed within each partition, and offset by the totals of
    their group's preceding partitions.

    `rows` is scanned more than once and should be materialized. `group` must have no nulls and `order` no ties.
    """
    amounts = rows.withColumn("_amount", amount)
    if rows.groupBy(*group).count().filter(f"count > {max_rows}").isEmpty():
        return _window_totals(amounts, group, order).drop("_amount")

    partitioned = amounts.repartitionByRange(
        task_count(rows.sparkSession), *group, *order
    )
    # Range boundaries are sampled, so materialize to keep partition IDs stable across both uses below.
    with_partition_id = materialize(
        partitioned.withColumn("_slice", F.spark_partition_id())
    )
    partition_key = [*group, "_slice"]
    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = with_partition_id.groupBy(*partition_key).agg(
        F.zeroifnull(F.sum(F.count("*")).over(preceding_window)).alias("_rows_before"),
        F.zeroifnull(F.sum(F.sum("_amount")).over(preceding_window)).alias(
            "_amount_before"
        ),
        F.sum(F.sum("_amount")).over(group_window).alias("_all_slices"),
    )
    return _window_totals(
        with_partition_id.join(offsets, partition_key), partition_key, order
    ).select(
        *rows.columns,
        F.expr("_rows_before + position AS position"),
        F.expr("_amount_before + running_total AS running_total"),
        F.expr("_all_slices AS group_total"),
    )


def _window_totals(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order)
    amount_sum = F.sum("_amount")
    frame_start = Window.unboundedPreceding
    return rows.withColumns(
        {
            "position": F.row_number().over(window).cast("bigint"),
            "running_total": amount_sum.over(
                window.rowsBetween(frame_start, Window.currentRow)
            ),
            "group_total": amount_sum.over(
                window.rowsBetween(frame_start, Window.unboundedFollowing)
            ),
        }
    )


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based rank in `position`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), Spark applies the limit in every task
    before the shuffle, so a skewed group shuffles only `n` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= n)

"""Performance tuning based on data and cluster size. None of it affects results."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_DEFAULT_SHUFFLE_PARTITIONS = 200
# All sizes are compressed bytes on disk. The data is about ten times larger in memory.
_SORT_BYTES_PER_TASK = 16 << 20
_HASH_BYTES_PER_TASK = 8 << 20
_SCAN_BYTES_PER_TASK = 2 << 20
# Equivalent to a few hundred thousand order rows, which a task can comfortably sort and group in memory.
_GROUPED_PER_TASK = 4 << 20
_MAX_TASKS = 100_000
# The size Spark reports for a table with no size statistics.
_UNKNOWN_BYTES = (1 << 63) - 1


def task_count(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound stages, which size-based tuning would under-parallelize.

    Uses the session's shuffle partition count if set, and otherwise scales with the core count. On a cluster, more
    executors may still register, so the computed count is never below Spark's default.
    """
    configured = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) or ""
    sc = spark.sparkContext
    if configured.isdigit():
        return int(configured)
    return max(
        2 * sc.defaultParallelism,
        0 if sc.master.startswith("local") else _DEFAULT_SHUFFLE_PARTITIONS,
    )


def use_state_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Use `task_count` shuffle partitions for streams started in this context, unless already configured.

    Spark's default of 200 suits neither one machine nor a large cluster, and the state store's partition count is
    fixed on the first run.
    """
    return _use_default_conf(spark, _SHUFFLE_PARTITIONS_KEY, task_count(spark))


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit partition discovery in this context to two tasks per core, unless already configured.

    By default Spark launches one task per directory, and the launch overhead far exceeds the listing time.
    """
    return _use_default_conf(
        spark, LISTING_PARALLELISM_KEY, 2 * spark.sparkContext.defaultParallelism
    )


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Use input splits small enough to sort in memory for scans in this context, unless already configured."""
    return _use_default_conf(
        spark, "spark.sql.files.maxPartitionBytes", _SORT_BYTES_PER_TASK
    )


def use_microsecond_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Write Parquet timestamps as microseconds in this context, unless a type is already configured.

    Spark's default, INT96, is slower to write and read, and has no statistics for data skipping.
    """
    return _use_default_conf(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )


@contextmanager
def _use_default_conf(
    spark: SparkSession, name: str, value: int | str
) -> Iterator[None]:
    if spark.conf.get(name, None):
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by `explain("cost")`. Uses file sizes and triggers no job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def file_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files, ignoring unknown sizes. Join inputs are summed, not multiplied."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    sizes = (
        int(source.stats().sizeInBytes())
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def estimate_shuffle_partitions(*inputs: DataFrame, density: int = 1) -> int:
    """Return a partition count that keeps partition size constant as the input grows, with at least one per core.

    `density` is the number of rows per byte in the input files, relative to order lines.
    """
    partitions_by_size = sum(map(file_bytes, inputs)) * density // _GROUPED_PER_TASK
    return max(
        inputs[0].sparkSession.sparkContext.defaultParallelism,
        min(partitions_by_size, _MAX_TASKS),
    )


def repartition_by_input_size(
    rows: DataFrame, keys: Sequence[str], density: int = 1
) -> DataFrame:
    """Repartition large inputs by `keys`, sized by `estimate_shuffle_partitions`. Small inputs are unchanged.

    Adaptive query execution sizes partitions by compressed bytes and never exceeds the session's partition count.
    """
    partitions = estimate_shuffle_partitions(rows, density=density)
    return (
        rows.repartition(partitions, *keys)
        if partitions > rows.sparkSession.sparkContext.defaultParallelism
        else rows
    )


def hint_shuffle_hash_if_small(rows: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint if the input is small enough. Assumes the data is not skewed.

    This avoids sorting both sides. The hash table cannot spill, so Spark chooses the strategy for larger inputs.
    """
    fits_in_memory = estimated_bytes(rows) <= _HASH_BYTES_PER_TASK * task_count(
        rows.sparkSession
    )
    return rows.hint("shuffle_hash") if fits_in_memory else rows


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a freshly read input before expensive per-row work if it is too small to use every core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimated_bytes(df) < _SCAN_BYTES_PER_TASK * num_cores
        else df
    )

"""Bucketed order tables that can be joined without a shuffle."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.concurrency import run_concurrently
from sparecast.operators.demand import (
    join_order_dates,
    order_dates,
    aggregate_daily_demand,
)
from sparecast.operators.keys import may_have_hot_keys
from sparecast.settings import ORDER_KEY

_TABLE_SUFFIXES = ("lines", "dates")

Reduction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BucketedOrders:
    """The catalog tables `<name>_lines` and `<name>_dates`, bucketed and sorted by order and partitioned by delivery.

    Rows are shuffled once, on write. Every later join of the two tables, in this library or in external SQL, is a
    bucketed join. AQE cannot split a skewed bucket, so each delivery is pre-aggregated: lines to a total per order
    and part, and headers to a count of copies per order and date. Regardless of its input size, an order then has
    at most one row per part.

    Choose `buckets` so that each holds at most a few gigabytes, and `consolidate` into more once they exceed that. If
    `folder` is set, the tables are external tables at that location. Otherwise they are managed tables.
    """

    spark: SparkSession
    name: str
    buckets: int
    folder: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+(\.\w+)*", self.name, re.ASCII) or self.buckets < 1:
            raise ValueError(
                "the name holds only letters, digits, '_' and '.', and there is at least one bucket"
            )

    def exist(self) -> bool:
        """Return whether both tables exist in the catalog."""
        return all(
            self.spark.catalog.tableExists(f"{self.name}_{suffix}")
            for suffix in _TABLE_SUFFIXES
        )

    def deliveries(self) -> list[str]:
        """List the deliveries present in both tables. A lines-only delivery would look like orders without headers."""
        lines, dates = (
            self.spark.sql(f"SHOW PARTITIONS {self.name}_{suffix}").collect()
            for suffix in _TABLE_SUFFIXES
        )
        return sorted(
            partition.removeprefix("delivery=")
            for (partition,) in set(lines) & set(dates)
        )

    def overwrite(
        self, lines: DataFrame, headers: DataFrame, delivery: str = "first"
    ) -> None:
        """Overwrite both tables with a single delivery."""
        self._store(
            _validate_delivery(delivery), lines, headers, order_dates, anew=True
        )

    def deliver(self, lines: DataFrame, headers: DataFrame, delivery: str) -> None:
        """Insert or overwrite a delivery's partition. This is idempotent, so an interrupted write can be retried.

        A new delivery becomes visible only once it is written to both tables.
        """
        self._store(
            _validate_delivery(delivery), lines, headers, order_dates, anew=False
        )

    def consolidate(
        self, target: BucketedOrders, delivery: str = "consolidated"
    ) -> None:
        """Compact all deliveries into one and overwrite `target` with it, leaving the source tables unchanged.

        Every delivery adds a file to each bucket, and Spark re-sorts multi-file buckets for every join. The target can
        have any number of buckets and gets one sorted file per bucket, whose order Spark uses if the session sets
        `spark.sql.legacy.bucketedTableScan.outputOrdering`. The original deliveries cannot be replaced in the target.
        """
        if target.name.lower() == self.name.lower() or (
            target.folder and target.folder == self.folder
        ):
            raise ValueError("consolidate into tables with another name and folder")
        target._store(
            _validate_delivery(delivery), *self._read(), _aggregate_dates, anew=True
        )

    def dated_lines(self) -> DataFrame:
        """Apply `join_order_dates` to all deliveries without a shuffle. Lines match headers from any delivery."""
        lines, dates = self._read()
        return join_order_dates(lines.hint("merge"), dates)

    def daily_demand(self) -> DataFrame:
        """Compute `daily_demand` over all deliveries. Only the partial daily aggregates are shuffled."""
        return aggregate_daily_demand(self.dated_lines())

    def _read(self) -> list[DataFrame]:
        is_complete = F.col("delivery").isin(self.deliveries())
        return [
            self.spark.table(f"{self.name}_{suffix}")
            .filter(is_complete)
            .drop("delivery")
            for suffix in _TABLE_SUFFIXES
        ]

    def _store(
        self,
        delivery: str,
        lines: DataFrame,
        headers: DataFrame,
        to_dates: Reduction,
        anew: bool,
    ) -> None:
        reductions = partial(self._in_buckets, lines, _aggregate_lines), partial(
            self._in_buckets, headers, to_dates
        )
        tables = list(zip(_TABLE_SUFFIXES, run_concurrently(self.spark, *reductions)))
        if anew:
            run_concurrently(
                self.spark,
                *(partial(self._create, suffix, df) for suffix, df in tables),
            )
        run_concurrently(
            self.spark,
            *(partial(self._insert, suffix, df, delivery) for suffix, df in tables),
        )

    def _in_buckets(self, df: DataFrame, reduction: Reduction) -> DataFrame:
        """Aggregate and repartition to one partition per bucket, in a single shuffle unless keys may be skewed."""
        if may_have_hot_keys(df, ORDER_KEY):
            return reduction(df).repartition(self.buckets, *ORDER_KEY)
        return reduction(df.repartition(self.buckets, *ORDER_KEY))

    def _create(self, suffix: str, df: DataFrame) -> None:
        """Recreate an empty table from the schema of `df`. Only an insert registers an empty delivery's partition."""
        writer = (
            df.limit(0)
            .withColumn("delivery", F.lit(""))
            .write.option("partitionOverwriteMode", "static")
        )
        location = {"path": f"{self.folder}/{suffix}"} if self.folder else {}
        bucketed_writer = (
            writer.partitionBy("delivery")
            .bucketBy(self.buckets, *ORDER_KEY)
            .sortBy(*ORDER_KEY)
        )
        bucketed_writer.saveAsTable(
            f"{self.name}_{suffix}", "parquet", "overwrite", **location
        )

    def _insert(self, suffix: str, df: DataFrame, delivery: str) -> None:
        """Write a DataFrame that has one partition per bucket, so that a delivery adds one file to each bucket."""
        target = f"{self.name}_{suffix} PARTITION (delivery = '{delivery}')"
        # The writer's own sort hashes both keys in every comparison, but needs few comparisons on pre-sorted input.
        # The always-true filter stops the optimizer from eliminating this cheaper sort as redundant.
        sorted_df = df.sortWithinPartitions(*ORDER_KEY).filter(
            F.spark_partition_id() >= 0
        )
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {target} SELECT * FROM {{rows}}", rows=sorted_df
        )


def _aggregate_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*ORDER_KEY, "part_no").agg(F.sum("quantity").alias("quantity"))


def _aggregate_dates(dates: DataFrame) -> DataFrame:
    return dates.groupBy(*ORDER_KEY, "order_date").agg(F.sum("copies").alias("copies"))


def _validate_delivery(delivery: str) -> str:
    if not re.fullmatch(r"[\w-]+", delivery, re.ASCII):
        raise ValueError(
            f"a delivery's name holds only letters, digits, '_' and '-', got {delivery!r}"
        )
    return delivery

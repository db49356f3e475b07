"""Plain Parquet tables that support overwrite and merge, with commit markers to prevent reading partial writes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparecast.functions.cells import path_key
from sparecast.operators.keys import null_safe_join
from sparecast.sizing import limit_listing_parallelism
from sparecast.sources.files import Folder

# Up to this many partitions are selected with an IN filter, which enables partition pruning. More use a semi join.
_MAX_NAMED_PARTITIONS = 10_000


class IncompleteTable(RuntimeError):
    """Raised when a table was never written or its last write has not finished."""


@dataclass(frozen=True)
class Partitioning:
    """A partition column `name`, computed by applying `derive` to the key column `source`.

    The source column stays in the data files, so its values are never parsed from directory names.
    """

    name: str
    source: str
    derive: Callable[[Column], Column] = lambda value: value

    def column(self, source: Column | None = None) -> Column:
        """Return the partition value for each row, or for `source` if given. It is non-null and path- and SQL-safe."""
        value = self.derive(F.col(self.source) if source is None else source)
        return path_key(value.cast("string")).alias(self.name)


class _CommitMarker(NamedTuple):
    """The parsed name of the empty marker file renamed on each commit. `staged` names a folder yet to be published."""

    number: str
    label: str
    staged: str


@dataclass(frozen=True)
class Table:
    """A single-writer Parquet table at `path`. Merging requires `keys` and `partitioning`.

    A write can have a label, such as its batch ID. Data and label are committed atomically, so a restarted job
    can use the label to determine what it has already processed.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...] = ()
    partitioning: Partitioning | None = None

    def label(self) -> str | None:
        """Return the label of the latest write, or None if the table is not readable."""
        marker = self._last_marker()
        return marker.label if marker and not marker.staged else None

    def is_complete(self) -> bool:
        """Return whether the table exists and is readable."""
        return self.label() is not None

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self._current(self._scan(self.path))

    def read_key(self, value: str | None) -> DataFrame:
        """Read the rows whose partition source column equals `value`, or all rows if `value` is None.

        Only the matching partition directory is listed and scanned.
        """
        if value is None:
            return self.read()
        partitioning = self.partitioning
        (partition_value,) = (
            self.spark.range(1, numPartitions=1)
            .select(partitioning.column(F.lit(value)))
            .first()
        )
        partition_dir = f"{partitioning.name}={partition_value}"
        paths = (
            [f"{self.path}/{partition_dir}"]
            if Folder(self.spark, self.path).holds(partition_dir)
            else []
        )
        return self._current(self._scan(*paths)).filter(
            F.col(partitioning.source) == F.lit(value)
        )

    def read_around(self, changes_df: DataFrame) -> DataFrame | None:
        """Read at least the partitions affected by `changes_df`, or return None if there are no changes."""
        existing_df = self._partitions_of(changes_df)
        return None if existing_df is None else self._current(existing_df)

    def overwrite(
        self, df: DataFrame, label: str = "", in_ranges: bool = False
    ) -> None:
        """Overwrite the table. Set `in_ranges` if `df` is range-partitioned by key, to sort it without a shuffle."""
        self._write(df, "static", in_ranges)
        if self.partitioning:
            Folder(self.spark, self.path).touch(f"_by_{self.partitioning.name}")
        self._set_marker(label)

    def relabel(self, label: str) -> None:
        """Update the label without changing the data."""
        self._require_complete()
        self._set_marker(label)

    def upsert(
        self, changes_df: DataFrame, delete_if: Column | None = None, label: str = ""
    ) -> None:
        """Insert or replace rows using null-safe key matching. This operation is idempotent."""

        def apply_upsert(existing_df: DataFrame) -> DataFrame:
            unchanged_df = null_safe_join(
                existing_df, changes_df.select(*self.keys), self.keys, "anti"
            )
            return unchanged_df.unionByName(changes_df.select(*existing_df.columns))

        self.merge(changes_df, apply_upsert, delete_if, label)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        delete_if: Column | None = None,
        label: str = "",
    ) -> None:
        """Rewrite only the partitions affected by `changes_df`, applying `merge_fn` to their existing rows.

        Dynamic partition overwrite deletes a partition before moving in its replacement, so the merged rows are staged
        first. If the job fails midway, `recover` republishes them. Merged rows matching `delete_if` are dropped.
        `changes_df` is read more than once and should be materialized.
        """
        self.recover()
        existing_df = self._partitions_of(changes_df)
        if existing_df is None:
            self.relabel(label)
            return
        staging_id = uuid.uuid4().hex
        is_deleted = F.lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        merged_df = merge_fn(existing_df.select(*self._columns()))
        merged_df.withColumn("_deleted", is_deleted).write.parquet(
            f"{self._staging}/{staging_id}"
        )
        self._set_marker(label, staging_id)
        self.recover()
        Folder(self.spark, self._staging).discard(staging_id)

    def recover(self) -> None:
        """Complete a pending merge, if any, by publishing its staged rows."""
        marker = self._last_marker()
        if not marker or not marker.staged:
            return
        staged_df = self.spark.read.schema(f"{self.schema}, _deleted boolean").parquet(
            f"{self._staging}/{marker.staged}"
        )
        self._write(staged_df.filter("NOT _deleted"), "dynamic")
        # Dynamic overwrite skips partitions with no output rows, so truncate fully deleted partitions explicitly.
        partitions_df = staged_df.groupBy(self.partitioning.column()).agg(
            F.bool_and("_deleted").alias("emptied")
        )
        for partition_value, _ in partitions_df.filter("emptied").toLocalIterator():
            empty_df = staged_df.select(*self._columns()).limit(0)
            empty_df.write.parquet(
                f"{self.path}/{self.partitioning.name}={partition_value}",
                mode="overwrite",
            )
        self._set_marker(marker.label)

    @property
    def _staging(self) -> str:
        return f"{self.path}/_staged"

    def _partitions_of(self, changes_df: DataFrame) -> DataFrame | None:
        """Return the existing rows in the partitions affected by `changes_df`, or None if there are no changes."""
        partition_col = self.partitioning.name
        affected_df = changes_df.select(self.partitioning.column()).distinct()
        quoted_values = [
            f"'{value}'" for (value,) in affected_df.take(_MAX_NAMED_PARTITIONS + 1)
        ]
        if not quoted_values:
            return None
        df = self._scan(self.path)
        if len(quoted_values) > _MAX_NAMED_PARTITIONS:
            return df.join(affected_df.hint("rebalance"), partition_col, "semi")
        return df.filter(f"{partition_col} IN ({', '.join(quoted_values)})")

    def _current(self, existing_df: DataFrame) -> DataFrame:
        return existing_df.select(*self._columns())

    def _scanned_schema(self) -> str:
        return self.schema

    def _scan(self, *paths: str) -> DataFrame:
        self._require_complete()
        if not self.partitioning:
            return self.spark.read.schema(self._scanned_schema()).parquet(*paths)
        if not Folder(self.spark, self.path).holds(f"_by_{self.partitioning.name}"):
            raise IncompleteTable(
                f"{self.path} is not laid out by {self.partitioning.name}; write it anew"
            )
        with limit_listing_parallelism(self.spark):
            return self.spark.read.schema(
                f"{self._scanned_schema()}, {self.partitioning.name} string"
            ).parquet(*paths)

    def _write(
        self, df: DataFrame, overwrite_mode: str, in_ranges: bool = False
    ) -> None:
        df = df.select(*self._columns())
        partition_cols = []
        if self.partitioning:
            partition_cols = [self.partitioning.name]
            df = df.select("*", self.partitioning.column())
            if in_ranges:
                df = df.sortWithinPartitions(*partition_cols, *self.keys)
            else:
                # Rebalance to write one file per small partition and split skewed partitions across tasks.
                df = df.hint("rebalance", *partition_cols)
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*partition_cols).parquet(self.path)

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _require_complete(self) -> None:
        if not self.is_complete():
            raise IncompleteTable(
                f"{self.path} is missing or half-written; run the job that writes it"
            )

    def _markers(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_markers")

    def _last_marker(self) -> _CommitMarker | None:
        names = self._markers().names()
        return _CommitMarker(*names[-1].split("+")) if names else None

    def _set_marker(self, label: str, staging_id: str = "") -> None:
        if not re.fullmatch(r"[\w-]*", label, re.ASCII):
            raise ValueError(
                f"a label holds only letters, digits, '_' and '-', got {label!r}"
            )
        previous = self._last_marker()
        name = "+".join(
            _CommitMarker(
                f"{int(previous.number) + 1 if previous else 0:010d}", label, staging_id
            )
        )
        if previous:
            self._markers().move("+".join(previous), name)
        else:
            self._markers().touch(name)

"""Merge-on-read tables for frequent updates across many partitions, where a merge would rewrite most of the table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.operators.keys import null_safe_join
from sparecast.sources.files import Folder
from sparecast.sources.table import Table


@dataclass(frozen=True)
class MergeOnReadTable(Table):
    """A table that appends updates as delta files, so write cost depends only on the size of the update.

    Reads apply pending updates by calling `add` with the existing and updated rows, or by keeping the latest row per
    key if `add` is not set. `working_columns` are visible to `add` but hidden from readers. Once `max_pending` updates
    accumulate, they are compacted into the base files.
    """

    add: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    working_columns: str = ""
    max_pending: int = 24

    def label(self) -> str | None:
        pending = self._pending()
        return pending[-1].label() if pending else super().label()

    def relabel(self, label: str) -> None:
        pending = self._pending()
        (pending[-1] if pending else super()).relabel(label)

    def merge(self, *args, **kwargs) -> None:
        self.recover()
        self.compact()
        super().merge(*args, **kwargs)

    def update(self, df: DataFrame, label: str = "") -> None:
        """Append an update and commit it atomically with its label."""
        self.recover()
        self._require_complete()
        self._update(len(self._pending())).overwrite(df.hint("rebalance"), label)
        if len(self._pending()) >= self.max_pending:
            self.compact()

    def compact(self) -> None:
        """Merge pending updates into the affected partitions. Query results are unchanged."""
        if pending := self._pending():
            base_table = Table(
                self.spark,
                self.path,
                self._scanned_schema(),
                self.keys,
                self.partitioning,
            )
            updates_df = self._rows_of(pending)
            base_table.merge(
                updates_df,
                lambda df: self._apply(df, updates_df),
                label=pending[-1].label(),
            )

    def _current(self, existing_df: DataFrame) -> DataFrame:
        pending = self._pending()
        return super()._current(
            self._apply(existing_df, self._rows_of(pending)) if pending else existing_df
        )

    def _scanned_schema(self) -> str:
        return (
            f"{self.schema}, {self.working_columns}"
            if self.working_columns
            else self.schema
        )

    def _apply(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        if self.add:
            return self.add(existing_df, updates_df.drop("_update"))
        latest_values = (
            F.max_by(name, "_update").alias(name)
            for name in self._columns()
            if name not in self.keys
        )
        latest_df = updates_df.groupBy(*self.keys).agg(*latest_values)
        unchanged_df = null_safe_join(
            existing_df, updates_df.select(*self.keys), self.keys, "anti"
        )
        return unchanged_df.select(*latest_df.columns).unionByName(latest_df)

    def _rows_of(self, pending: list[Table]) -> DataFrame:
        update_dfs = (
            update.read().withColumn("_update", F.lit(index))
            for index, update in enumerate(pending)
        )
        return reduce(DataFrame.unionByName, update_dfs)

    def _pending(self) -> list[Table]:
        """Return the updates committed since the base files were last written."""
        if super().label() is None:
            return []
        updates = [
            self._update(index)
            for index in range(len(Folder(self.spark, self._updates_folder()).names()))
        ]
        return updates if not updates or updates[-1].is_complete() else updates[:-1]

    def _update(self, index: int) -> Table:
        return Table(
            self.spark, f"{self._updates_folder()}/{index}", self._scanned_schema()
        )

    def _updates_folder(self) -> str:
        return f"{self.path}/_updates/after-{self._last_marker().number}"

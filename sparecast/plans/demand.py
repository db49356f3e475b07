"""Jobs that build, update, query and audit the daily demand table."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.concurrency import run_concurrently
from sparecast.functions.calendar import arrived_between, epoch_micros
from sparecast.operators import histograms
from sparecast.operators.demand import daily_demand
from sparecast.operators.keys import filter_possible_matches
from sparecast.operators.order_audit import status_totals, suspect_lines
from sparecast.operators.tallies import (
    add_few_tallies,
    classify_demand_changes,
    demand_tallies,
    compute_tally_deltas,
    with_order_qty,
)
from sparecast.settings import DAY_KEY, HISTORY, ORDER_KEY, DateRange
from sparecast.sizing import task_count, estimate_shuffle_partitions
from sparecast.sources.files import Folder
from sparecast.sources.order_archive import OrderArchive, order_rows
from sparecast.sources.scratch import materialize, write_scratch_table
from sparecast.sources.table import IncompleteTable, Table
from sparecast.sources.warehouse import BY_DEALER, TALLY_SCHEMA, Warehouse


def store_demand(lines: DataFrame, headers: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the demand table, including rows without a dealer."""
    warehouse.demand.overwrite(daily_demand(lines, headers))


def read_dealer_demand(warehouse: Warehouse, dealer_id: str, after: date) -> DataFrame:
    """Read one dealer's demand after a date, without scanning other dealers' files."""
    return warehouse.read_demand(dealer_id).filter(F.col("order_date") > after)


def audit_orders(
    lines: DataFrame, headers: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write lines with header match problems to `order_quarantine`, and return the totals per dealer and status."""
    return status_totals(
        lines, warehouse.publish("order_quarantine", suspect_lines(lines, headers))
    )


class IncrementalDemandLoader:
    """Incrementally updates the demand table with the order rows that arrived since the last merge.

    The table stores exact, additive tallies alongside each day's rounded quantity. Each write is labelled with its
    arrival-time high watermark, which makes merges idempotent: a duplicate batch is detected, and an interrupted
    merge is either completed or rerun, never applied twice. A late-arriving row may belong to an existing order, so
    merged rows are kept in an `OrderArchive`, from which each batch reads only the partitions containing its orders.
    """

    _LABEL = "synced-before-"

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.tallied_demand
        # Stored under the table's directory so that they are deleted when the table is replaced.
        self._changes = f"{self._table.path}/_changes"
        self._orders = OrderArchive(warehouse.spark, f"{self._table.path}/_orders")

    def is_loaded(self) -> bool:
        """Return whether the demand table was initialized by `load` and can be merged into."""
        self._table.recover()
        return (self._table.label() or "").startswith(self._LABEL) and bool(
            self._orders.batches()
        )

    def load(
        self, lines: DataFrame, headers: DataFrame, before: datetime | None = None
    ) -> None:
        """Run the initial load from the rows synced before the given time, or from all rows if omitted."""
        watermark = _resolve_high_watermark(lines, headers, before)
        is_synced = arrived_between("synced_at", before=watermark)
        num_partitions = max(
            task_count(self._table.spark), estimate_shuffle_partitions(lines, headers)
        )

        def partition_by_range(df: DataFrame) -> DataFrame:
            """Co-locate a small dealer's rows and split a large dealer's, matching the desired file layout."""
            return df.repartitionByRange(num_partitions, *DAY_KEY)

        tallies = demand_tallies(
            lines.filter(is_synced), headers.filter(is_synced), partition_by_range
        )
        self._table.overwrite(with_order_qty(tallies), in_ranges=True)
        # A merge uses its starting watermark as its batch ID, so the initial load takes the preceding ID.
        self._orders.file(
            order_rows(lines, headers).filter(is_synced), batch=watermark - 1
        )
        self._table.relabel(f"{self._LABEL}{watermark}")

    def merge(
        self, lines: DataFrame, headers: DataFrame, before: datetime | None = None
    ) -> None:
        """Merge the rows synced since the last merge and before the given time, or all remaining rows if omitted.

        `lines` and `headers` only need to contain those rows. Only the partitions of dealers whose demand changes
        are rewritten.
        """
        since = self._mark()
        watermark = _resolve_high_watermark(lines, headers, before)
        if watermark <= since:
            return
        changes_path = f"{self._changes}/since={since}"
        new_rows = order_rows(lines, headers).filter(
            arrived_between("synced_at", since, watermark)
        )

        def write_changes() -> None:
            archived_rows = filter_possible_matches(
                self._orders.around(new_rows, before_batch=since), new_rows, ORDER_KEY
            )
            rows = new_rows.unionByName(
                write_scratch_table(archived_rows, "revisited-orders")
            )
            synced_lines = rows.filter("is_line").drop("order_date")
            synced_headers = rows.filter("NOT is_line")
            compute_tally_deltas(
                synced_lines, synced_headers, since, watermark
            ).write.parquet(changes_path, mode="overwrite")

        run_concurrently(
            self._table.spark,
            write_changes,
            lambda: self._orders.file(new_rows, batch=since),
        )
        changes = self._table.spark.read.schema(TALLY_SCHEMA).parquet(changes_path)
        self._table.merge(
            changes,
            lambda stored: with_order_qty(add_few_tallies(stored, changes)),
            delete_if=F.col("line_count") == 0,
            label=f"{self._LABEL}{watermark}",
        )

    def net_changes(self) -> DataFrame:
        """Return each day's net change since the initial load as an `insert`, `update` or `delete`."""
        return self._changed_days(F.lit(True))

    def fences(self, date_range: DateRange = HISTORY) -> DataFrame:
        """Compute each series' exact outlier fences over a date range from incrementally maintained histograms.

        Only the first call scans all days. Later calls retract and re-add just the days changed since the last call.
        """
        path = f"{self._table.path}/_histograms/{date_range.first}-to-{date_range.last}"
        histogram_table = Table(
            self._table.spark,
            path,
            histograms.HISTOGRAM_SCHEMA,
            histograms.BIN_KEY,
            BY_DEALER,
        )
        histogram_table.recover()
        histogram_watermark = histogram_table.label()
        watermark = str(self._mark())
        if histogram_watermark is None:
            histogram_table.overwrite(
                histograms.day_histograms(self._table.read(), date_range), watermark
            )
        elif histogram_watermark != watermark:
            changed_days = self._changed_days(
                F.col("since") >= int(histogram_watermark)
            )
            deltas = materialize(histograms.histogram_changes(changed_days, date_range))
            histogram_table.merge(
                deltas,
                lambda bins: histograms.add_histograms(bins, deltas),
                F.col("day_count") == 0,
                watermark,
            )
        return histograms.histogram_fences(histogram_table.read())

    def _changed_days(self, batch_filter: Column) -> DataFrame:
        spark = self._table.spark
        merged_filter = batch_filter & (F.col("since") < self._mark())
        Folder(spark, self._changes).create()
        changes = (
            spark.read.schema(f"{TALLY_SCHEMA}, since bigint")
            .parquet(self._changes)
            .filter(merged_filter)
        )
        affected = self._table.read_around(changes)
        return classify_demand_changes(
            self._table.read().limit(0) if affected is None else affected, changes
        )

    def _mark(self) -> int:
        if not self.is_loaded():
            raise IncompleteTable(
                f"{self._table.path} has no arrival mark; load it before merging"
            )
        return int(self._table.label().removeprefix(self._LABEL))


def _resolve_high_watermark(
    lines: DataFrame, headers: DataFrame, before: datetime | None
) -> int:
    """Return the exclusive high watermark in epoch microseconds: `before` if given, else the latest `synced_at` + 1."""
    if before is not None:
        return epoch_micros(before)
    sync_times = lines.select("synced_at").unionByName(headers.select("synced_at"))
    return sync_times.agg(F.zeroifnull(F.unix_micros(F.max("synced_at")) + 1)).first()[
        0
    ]

"""Warehouse storage for job outputs, plus the schemas and partitioning of shared tables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.concurrency import run_concurrently
from sparecast.functions.calendar import month_label
from sparecast.operators.tallies import add_few_tallies, add_tallies, with_order_qty
from sparecast.settings import DAY_KEY, SERIES_KEY
from sparecast.sizing import file_bytes
from sparecast.sources.inputs import enforce_schema
from sparecast.sources.scratch import new_scratch_path
from sparecast.sources.table import Partitioning, Table
from sparecast.sources.updates import MergeOnReadTable

BY_DEALER = Partitioning("dealer_key", "dealer_id")
BY_MONTH = Partitioning("month", "order_date", month_label)

DEMAND_SCHEMA = "dealer_id string, part_no string, order_date date, order_qty double"
_TALLY_COLUMNS_DDL = "exact_qty decimal(38,2), line_count bigint, measured_count bigint"
TALLY_SCHEMA = (
    f"dealer_id string, part_no string, order_date date, {_TALLY_COLUMNS_DDL}"
)
SEGMENT_SCHEMA = "dealer_id string, part_no string, abc_class string, fms_class string, part_type string"
BACKTEST_SCHEMA = (
    "dealer_id string, part_no string, origin date, week_end date, "
    "predicted_qty bigint, lower_qty double, upper_qty double, model string"
)
ACCURACY_SCHEMA = (
    "dealer_id string, part_no string, month string, order_qty double, abc_class string, fms_class string, "
    "part_type string, predicted_qty bigint, mape double, smape double"
)


def schema_ddl(df: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def _merge_demand_tallies(stored: DataFrame, tallies: DataFrame) -> DataFrame:
    """Merge new tallies into the stored ones. Filtering to the changed days is only faster for small updates."""
    merge_fn = (
        add_few_tallies if 4 * file_bytes(tallies) < file_bytes(stored) else add_tallies
    )
    return with_order_qty(merge_fn(stored, tallies))


@dataclass(frozen=True)
class Warehouse:
    """Named tables and directories under a single root path.

    If `demand_table` or `segments_table` names a catalog table, planning uses it as a read-only replacement for the
    warehouse table. Billing covers many small dealers, so its tables hash them into `dealer_buckets` partitions.
    """

    spark: SparkSession
    root: str
    demand_table: str | None = None
    segments_table: str | None = None
    dealer_buckets: int = 16

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory, for ad hoc runs."""
        return cls(spark, new_scratch_path(spark, purpose))

    def path(self, name: str) -> str:
        """Return the path of a table or directory."""
        return f"{self.root}/{name}"

    def section(self, name: str) -> Warehouse:
        """Return a warehouse rooted at a subdirectory, for grouping related tables."""
        return replace(self, root=self.path(name))

    def results_for(self, dealer_id: str | None) -> Warehouse:
        """Return a job's output warehouse, isolating single-dealer runs so they never overwrite network results."""
        return (
            self
            if dealer_id is None
            else self.section(f"single_dealer/id-{quote(dealer_id, safe='')}")
        )

    def table(
        self,
        name: str,
        schema: str,
        keys: tuple[str, ...] = (),
        partitioning: Partitioning | None = None,
    ) -> Table:
        """Return a handle to a warehouse table, which may not exist yet."""
        return Table(self.spark, self.path(name), schema, keys, partitioning)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with the DataFrame and read it back."""
        table = self.table(name, schema_ddl(df))
        table.overwrite(df)
        return table.read()

    def publish_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Publish several independent tables concurrently."""
        tasks = (partial(self.publish, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *tasks)))

    def read_demand(self, dealer_id: str | None = None) -> DataFrame:
        """Read the daily demand used for planning, optionally filtered to one dealer."""
        return self._read(self.demand_table, self.demand, dealer_id)

    def read_segments(self, dealer_id: str | None = None) -> DataFrame:
        """Read the part segments used in reports, optionally filtered to one dealer."""
        return self._read(self.segments_table, self.segments(), dealer_id)

    def _read(
        self, catalog_name: str | None, default_table: Table, dealer_id: str | None
    ) -> DataFrame:
        if catalog_name is None:
            return default_table.read_key(dealer_id)
        df = enforce_schema(
            self.spark.table(catalog_name), catalog_name, default_table.schema
        )
        return df if dealer_id is None else df.filter(F.col("dealer_id") == dealer_id)

    @property
    def demand(self) -> MergeOnReadTable:
        """Daily demand per dealer and part, partitioned by dealer and maintained by a batch or streaming job."""
        path = self.path("demand")
        return MergeOnReadTable(
            self.spark,
            path,
            DEMAND_SCHEMA,
            DAY_KEY,
            BY_DEALER,
            _merge_demand_tallies,
            _TALLY_COLUMNS_DDL,
        )

    @property
    def tallied_demand(self) -> MergeOnReadTable:
        """The demand table including its exact tally columns, as written by merges and the streaming job."""
        return replace(
            self.demand, schema=f"{TALLY_SCHEMA}, order_qty double", working_columns=""
        )

    def per_billed_part(self, name: str, schema: str) -> MergeOnReadTable:
        """Return a last-write-wins table keyed by dealer and part."""
        num_buckets = self.dealer_buckets
        partitioning = Partitioning(
            f"dealer_bucket_of_{num_buckets}",
            "dealer_id",
            lambda id_: F.pmod(F.xxhash64(id_), num_buckets),
        )
        return MergeOnReadTable(
            self.spark, self.path(name), schema, SERIES_KEY, partitioning
        )

    def segments(self, abc_method: str = "quantile") -> MergeOnReadTable:
        """Return the table of segments per dealer and part. Each ABC method has a separate table."""
        return self.per_billed_part(f"segments_{abc_method}", SEGMENT_SCHEMA)

    @property
    def backtest(self) -> Table:
        """Weekly forecasts generated from historical forecast origins."""
        return self.table("backtest", BACKTEST_SCHEMA)

    @property
    def accuracy(self) -> Table:
        """Backtest error metrics per dealer, part and month."""
        return self.table("accuracy", ACCURACY_SCHEMA)

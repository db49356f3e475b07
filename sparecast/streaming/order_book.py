"""Order date lookup table, partitioned by month so each batch of lines reads only the partitions it needs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.operators.demand import join_order_dates, filter_by_orders, order_dates
from sparecast.settings import ORDER_KEY
from sparecast.sizing import estimated_bytes
from sparecast.sources.order_archive import ORDERS_PER_PAGE
from sparecast.sources.table import Table
from sparecast.sources.warehouse import BY_MONTH, Warehouse, schema_ddl


def _distinct_order_pages(orders: DataFrame, *extra_cols) -> DataFrame:
    page = F.expr(f"sale_order_id div {ORDERS_PER_PAGE}").alias("sale_order_id")
    return orders.select(page, "dealer_id", "branch_id", *extra_cols).distinct()


@dataclass(frozen=True)
class OrderBook:
    """`order_dates` partitioned by month, with an `index` mapping each order ID range (page) to its months."""

    dates: Table
    index: DataFrame

    @classmethod
    def store(cls, headers: DataFrame, warehouse: Warehouse) -> OrderBook:
        """Write the lookup table and its index from a snapshot of the headers."""
        dates_df = order_dates(headers)
        dates_table = warehouse.table(
            "order_dates", schema_ddl(dates_df), partitioning=BY_MONTH
        )
        dates_table.overwrite(dates_df)
        month = F.trunc("order_date", "month").alias("order_date")
        return cls(
            dates_table,
            warehouse.publish(
                "order_index", _distinct_order_pages(dates_table.read(), month)
            ),
        )

    def dates_for(self, lines: DataFrame) -> DataFrame:
        """Return a superset of the order dates for `lines`, pre-filtered for small batches to reduce the shuffle."""
        dates_df = self.dates.read_around(
            self.index.join(_distinct_order_pages(lines), list(ORDER_KEY), "semi")
        )
        if dates_df is None:
            return self.dates.read().limit(0)
        return (
            filter_by_orders(dates_df, lines)
            if estimated_bytes(lines) * 10 < estimated_bytes(dates_df)
            else dates_df
        )

    def date(self, lines: DataFrame) -> DataFrame:
        """Join lines to their stored order dates using `join_order_dates`."""
        return join_order_dates(lines, self.dates_for(lines))

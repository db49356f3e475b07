"""The six input tables, validated against their declared schemas on load."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StructType,
)

SCHEMAS = {
    "order_lines": (
        "dealer_id string, branch_id string, sale_order_id bigint, part_no string, "
        "quantity decimal(12,2), synced_at timestamp"
    ),
    "order_headers": "dealer_id string, branch_id string, sale_order_id bigint, order_date date, synced_at timestamp",
    "billing_lines": (
        "dealer_id string, part_no string, order_date date, order_type string, "
        "billing_amount decimal(18,2), order_qty decimal(12,2), posted_at timestamp"
    ),
    "dealer_master": "dealer_id string, outlet_id string, outlet_name string",
    "forecast_sheets": "file_name string, csv_text string",
    "planner_forecasts": (
        "dealer_id string, part_no string, origin string, week_end string, "
        "predicted_qty string, lower_qty string, upper_qty string"
    ),
}


class SchemaError(ValueError):
    """Raised when an input column is missing or has an incompatible type."""


def _can_upcast(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        return (
            actual.scale <= expected.scale
            and actual.precision - actual.scale <= expected.precision - expected.scale
        )
    if isinstance(actual, NumericType) and isinstance(expected, DoubleType):
        return True
    return actual == expected or (
        isinstance(actual, IntegralType) and isinstance(expected, LongType)
    )


def enforce_schema(df: DataFrame, name: str, schema: str | None = None) -> DataFrame:
    """Validate `df` and cast it to `schema`, which defaults to the declared schema of input `name`.

    Narrower numeric types are upcast and extra columns are dropped. Any other mismatch raises SchemaError. For
    example, a numeric dealer ID has already lost the leading zero that distinguishes two dealers.
    """
    expected = StructType.fromDDL(schema or SCHEMAS[name])
    actual = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in expected:
        if field.name not in actual:
            errors.append(f"{field.name} is missing")
        elif not _can_upcast(actual[field.name], field.dataType):
            errors.append(
                f"{field.name} is {actual[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return df.to(expected)


class Inputs:
    """The input tables, each loaded lazily on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Inputs:
        """Load tables from `<folder>/<name>.parquet`, which may be a file or a directory."""
        return cls(lambda name: spark.read.parquet(f"{folder}/{name}.parquet"))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Inputs:
        """Load tables or views named `<database>.<name>` from the session's catalog."""
        return cls(lambda name: spark.table(f"{database}.{name}"))

    def check(self, *names: str) -> None:
        """Validate the named tables eagerly, so an invalid input fails the job before it writes anything."""
        for name in names:
            getattr(self, name)

    def _table(self, name: str) -> DataFrame:
        return enforce_schema(self._open_table(name), name)

    @cached_property
    def order_lines(self) -> DataFrame:
        """One row per line of a customer's order at an outlet."""
        return self._table("order_lines")

    @cached_property
    def order_headers(self) -> DataFrame:
        """One row per order submission, with the order date. An order can be submitted more than once."""
        return self._table("order_headers")

    @cached_property
    def billing_lines(self) -> DataFrame:
        """One row per line that the manufacturer billed to a dealer."""
        return self._table("billing_lines")

    @cached_property
    def dealer_master(self) -> DataFrame:
        """Master data for dealers and the outlets that serve them."""
        return self._table("dealer_master")

    @cached_property
    def forecast_sheets(self) -> DataFrame:
        """An archive of saved week-by-part forecast files, one row per file."""
        return self._table("forecast_sheets")

    @cached_property
    def planner_forecasts(self) -> DataFrame:
        """Forecasts exported by an external planning system, with all columns as strings."""
        return self._table("planner_forecasts")

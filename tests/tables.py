"""Helpers for building small test tables and collecting results as plain Python values."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sparecast.sources.inputs import SCHEMAS
from sparecast.sources.warehouse import DEMAND_SCHEMA

day = date.fromisoformat
ORIGIN = day("2024-01-28")

# Maps each Spark SQL type to its Arrow type and a converter for string or numeric input.
_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "double": (pa.float64(), float),
    "array<bigint>": (pa.list_(pa.int64()), list),
    "decimal(12,2)": (pa.decimal128(12, 2), lambda value: Decimal(str(value))),
    "decimal(18,2)": (pa.decimal128(18, 2), lambda value: Decimal(str(value))),
    "date": (pa.date32(), lambda value: day(str(value))),
    "timestamp": (
        pa.timestamp("us", "UTC"),
        lambda value: parse_utc_timestamp(str(value)),
    ),
}


def parse_utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _to_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    rows, columns = list(rows), {}
    for index, (name, sql_type) in enumerate(
        field.split() for field in schema.split(", ")
    ):
        arrow_type, convert = _TYPES[sql_type]
        columns[name] = pa.array(
            [None if row[index] is None else convert(row[index]) for row in rows],
            arrow_type,
        )
    return pa.table(columns)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(_to_arrow_table(SCHEMAS.get(schema, schema), rows))


def create_demand_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a demand DataFrame from (dealer, part, day, quantity) rows."""
    return create_df(spark, DEMAND_SCHEMA, rows)


def create_series_df(
    spark: SparkSession,
    histories: Mapping[tuple[str, str], Sequence[int]],
    horizon: int,
) -> DataFrame:
    """Create a DataFrame with one weekly time series per dealer and part, each ending on `ORIGIN`."""
    series_counts = Counter(dealer for dealer, _ in histories)
    rows = [
        (
            dealer,
            part,
            0,
            series_counts[dealer],
            ORIGIN - timedelta(weeks=len(history) - 1),
            ORIGIN,
            horizon,
            history,
        )
        for (dealer, part), history in histories.items()
    ]
    key_schema = "dealer_id string, part_no string, block bigint, dealer_series bigint"
    return create_df(
        spark,
        f"{key_schema}, first_week date, origin date, horizon int, history array<bigint>",
        rows,
    )


def write_inputs(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    directory.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, ())), directory / f"{name}.parquet"
        )
    return str(directory)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with dates converted to strings."""
    rows = df.select(*columns or df.columns).collect()
    normalized_rows = [
        tuple(str(value) if type(value) is date else value for value in row)
        for row in rows
    ]
    return sorted(
        normalized_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def list_parquet_files(directory: str) -> set[Path]:
    """Return all Parquet files under a directory. Spark never reuses a file name for a new file."""
    return set(Path(directory).rglob("*.parquet"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

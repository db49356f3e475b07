"""Helpers for comparing Spark results against the reference SQL definitions, run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from sparecast.queries.definitions import build_sql
from sparecast.sources.inputs import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement against the input tables in `data_dir`."""
    connection = duckdb.connect()
    try:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))
    finally:
        connection.close()


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition and return its result."""
    return run_sql(build_sql(name), data_dir)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    sort_cols = [
        field.name
        for field in actual.schema
        if field.type != pa.float64() and not pa.types.is_list(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_cols])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_timestamp(actual_col.type) or pa.types.is_list(actual_col.type):
            expected_col = expected_col.cast(actual_col.type)
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, expected {expected_col.type}"
        if actual_col.type == pa.float64():
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} differs in its nulls"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"

"""Apply NumPy functions to series rows, one Arrow batch at a time.

Within a batch, series with the same length and `by` values are stacked into a matrix. No shuffle is required and
groups may span batches, so memory is bounded by the batch size regardless of dealer size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Takes a (week, series) matrix and the column values shared by the group. Yields dicts keyed by column name, where
# each value is a scalar, a vector with one element per output row, or a matrix with one column per output row's array.
Compute = Callable[[np.ndarray, dict[str, Any]], Iterable[dict[str, Any]]]

# Wider matrices do not fit in the CPU cache.
_MAX_MATRIX_SERIES = 400


def map_series(
    series: DataFrame,
    compute: Compute,
    result_ddl: str,
    keep: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per series and `compute` result, with the `keep` columns followed by those in `result_ddl`."""
    return _apply(series, compute, result_ddl, keep, by, extra=(), per_series=True)


def reduce_series(
    series: DataFrame,
    compute: Compute,
    result_ddl: str,
    by: Sequence[str],
    extra: Sequence[str] = (),
) -> DataFrame:
    """Compute partial sums for each `by` group. The caller must apply the final aggregation in Spark.

    `extra` lists additional columns passed to `compute`; they must be constant within each group.
    """
    return _apply(series, compute, result_ddl, by, by, extra, per_series=False)


def _apply(
    series: DataFrame,
    compute: Compute,
    result_ddl: str,
    keep: Sequence[str],
    by: Sequence[str],
    extra: Sequence[str],
    per_series: bool,
) -> DataFrame:
    series = series.select(*dict.fromkeys([*keep, *by, *extra, "history"]))
    schema = StructType(
        [series.schema[name] for name in keep] + StructType.fromDDL(result_ddl).fields
    )
    arrow_schema = to_arrow_schema(schema)
    result_fields = list(arrow_schema)[len(keep) :]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _group_batches(batch, by):
                matrix = (
                    group["history"]
                    .flatten()
                    .to_numpy()
                    .reshape(len(group), -1)
                    .T.astype(np.float64, order="C")
                )
                group_values = {name: group[name][0].as_py() for name in (*by, *extra)}
                for result in compute(matrix, group_values):
                    num_rows = max(
                        value.shape[-1]
                        for value in result.values()
                        if isinstance(value, np.ndarray)
                    )
                    passthrough = (
                        group.select(keep)
                        if per_series
                        else group.select(keep).take(np.zeros(num_rows, np.int32))
                    )
                    columns = [
                        _to_arrow_array(result[field.name], field.type, num_rows)
                        for field in result_fields
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [*passthrough.columns, *columns], schema=arrow_schema
                    )

    return series.mapInArrow(process_batches, schema)


def _group_batches(
    batch: pa.RecordBatch, by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    groups = defaultdict(list)
    key_arrays = [
        batch["history"].value_lengths(),
        *(batch[name].dictionary_encode("encode").indices for name in by),
    ]
    for row_index, key in enumerate(
        zip(*(array.to_numpy().tolist() for array in key_arrays))
    ):
        groups[key].append(row_index)
    for row_indices in groups.values():
        for start in range(0, len(row_indices), _MAX_MATRIX_SERIES):
            yield batch.take(row_indices[start : start + _MAX_MATRIX_SERIES])


def _to_arrow_array(value: Any, data_type: pa.DataType, num_rows: int) -> pa.Array:
    if not isinstance(value, np.ndarray):
        return pa.repeat(pa.scalar(value, data_type), num_rows)
    if value.ndim == 1:
        return pa.array(value, data_type)
    offsets = np.arange(num_rows + 1, dtype=np.int32) * len(value)
    return pa.ListArray.from_arrays(
        offsets, pa.array(value.T.ravel(), data_type.value_type), type=data_type
    )

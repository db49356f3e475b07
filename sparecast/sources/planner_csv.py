"""Read and write the CSV exports of an external planning system."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from sparecast.sizing import ensure_min_parallelism
from sparecast.sources.inputs import SCHEMAS

# RFC 4180 with a header row. Whitespace is not trimmed because IDs must be preserved exactly.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_planner_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a planner export with all columns as strings. Schema inference would turn dealer `0700` into 700.

    Files whose header does not match the schema are rejected. `multiline` allows line breaks in quoted fields,
    but makes files unsplittable, so each is read by a single task.
    """
    reader = spark.read.schema(SCHEMAS["planner_forecasts"])
    return reader.options(enforceSchema=False, multiLine=multiline, **_CSV_OPTIONS).csv(
        path
    )


def read_inferred_csv(
    spark: SparkSession,
    path: str,
    string_columns: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read any CSV export, taking column names from the header and inferring types in an extra pass over all rows.

    `string_columns` are read as strings. List every ID column there, or `0700` becomes 700 and part `12E07` is parsed
    as scientific notation. Files with inconsistent headers are rejected.
    """
    options = {"enforceSchema": False, "multiLine": multiline, **_CSV_OPTIONS}
    inferred_schema = spark.read.options(inferSchema=True, **options).csv(path).schema
    schema = StructType()
    if missing_columns := set(string_columns) - set(inferred_schema.names):
        raise ValueError(
            f"{path} has no columns {sorted(missing_columns)}, only {inferred_schema.names}"
        )
    for field in inferred_schema:
        schema.add(
            field.name, StringType() if field.name in string_columns else field.dataType
        )
    return spark.read.schema(schema).options(**options).csv(path)


def write_planner_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new folder in the planner's CSV format."""
    ensure_min_parallelism(df).write.options(
        quoteAll="true", emptyValue="", **_CSV_OPTIONS
    ).csv(path)

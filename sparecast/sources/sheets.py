"""Saved forecast sheets: wide-format CSV files with one row per week and one column per part.

Each file has different columns, so Spark's CSV reader cannot read a folder of them. Instead, each file is read
as text and split into column chunks that are distributed across the cluster. Cells are matched to headers by position.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from sparecast.functions.cells import is_quantity, iso_date, truncated_units
from sparecast.settings import BACKTEST_RUNS, Run
from sparecast.sizing import repartition_by_input_size, task_count
from sparecast.sources.files import (
    Folder,
    source_file_name,
    write_name_mapping,
    watch_folder,
    restore_original_names,
    write_named_files,
)

SHEET_KEY = ("dealer_id", "run")
_SUNDAY = 1
_MAX_SLICE_LENGTH = 1 << 30
_STRIP_WIDTH = 500
# Approximate number of cells that use the same storage as one order line.
_CELL_DENSITY = 4


def _load_whole_text_files(
    reader: DataFrameReader | DataStreamReader, spark: SparkSession, folder: str
) -> DataFrame:
    recursive = Folder(spark, folder).mounted_path() is None
    files_df = reader.text(
        folder,
        wholetext=True,
        pathGlobFilter="{*.csv,part-*}",
        recursiveFileLookup=recursive,
    )
    return files_df.select(
        source_file_name().alias("file_name"), F.col("value").alias("csv_text")
    )


def read_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each CSV file in the folder as one row of `file_name` and `csv_text`."""
    return restore_original_names(
        _load_whole_text_files(spark.read, spark, folder), folder
    )


def stream_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each new file once, in the `read_sheet_files` format. Call `restore_original_names` on each batch."""
    return _load_whole_text_files(watch_folder(spark, folder), spark, folder)


def unpack_sheets(
    archive_df: DataFrame, folder: str, runs: Sequence[Run] = BACKTEST_RUNS
) -> None:
    """Extract the sheets for `runs` from an archive table of `file_name` and `csv_text` into a folder.

    File names are sanitized to prevent path traversal. Empty content is written as a single newline because Spark
    skips zero-byte files.
    """
    files_df = archive_df.filter(
        F.col("file_name").rlike(_sheet_name_pattern(runs))
    ).select(
        "file_name",
        F.coalesce(F.nullif("csv_text", F.lit("")), F.lit("\n")).alias("text"),
    )
    write_name_mapping(files_df, folder)
    write_named_files(
        files_df.withColumns({"line": F.lit(0), "strip": F.lit(0)}), folder
    )


def _sheet_name_pattern(runs: Sequence[Run]) -> str:
    return (
        rf"(?s)\Aforecast_(.+)_({'|'.join(re.escape(run.name) for run in runs)})\.csv\z"
    )


def identify_sheets(
    files_df: DataFrame, runs: Sequence[Run] = BACKTEST_RUNS
) -> DataFrame:
    """Filter to files named `forecast_<dealer_id>_<run>.csv` for the given runs, and extract the dealer and run."""
    pattern = _sheet_name_pattern(runs)
    return files_df.filter(F.col("file_name").rlike(pattern)).select(
        F.regexp_extract("file_name", pattern, 1).alias("dealer_id"),
        F.regexp_extract("file_name", pattern, 2).alias("run"),
        "csv_text",
    )


def array_tail(array: Column | str) -> Column:
    """Drop the first element of an array, such as a header line or a leading date cell."""
    return F.slice(array, 2, _MAX_SLICE_LENGTH)


def melt(
    sheets_df: DataFrame, keys: Sequence[str], part_numbers: Column, lines: Column
) -> DataFrame:
    """Unpivot wide sheets into rows of `keys`, `part_no`, `week_end` and the raw `cell` text.

    `part_numbers` is a sheet's array of column names and `lines` its array of data lines. Lines that do not start with
    a Sunday date, empty cells and cells beyond the header are dropped. Each column name and cell is shuffled once.
    """
    rows = F.filter(
        F.transform(lines, lambda line: F.split(line, ",")),
        lambda cells: F.dayofweek(iso_date(cells[0])) == _SUNDAY,
    )
    split_df = sheets_df.select(
        *keys, part_numbers.alias("part_no"), rows.alias("rows")
    )
    offset = F.col("skipped")

    def slice_row(cells: Column) -> Column:
        text = F.array_join(F.slice(cells, offset + 2, _STRIP_WIDTH), ",")
        return F.struct(iso_date(cells[0]).alias("week_end"), text.alias("text"))

    chunks_df = (
        split_df.withColumn(
            "skipped",
            F.explode_outer(
                F.sequence(F.lit(0), F.size("part_no"), F.lit(_STRIP_WIDTH))
            ),
        )
        .withColumns(
            {
                "part_no": F.slice("part_no", offset + 1, _STRIP_WIDTH),
                "rows": F.transform("rows", slice_row),
            }
        )
        .repartition(task_count(sheets_df.sparkSession), *keys, "skipped")
    )
    part_cell_pairs = F.arrays_zip(
        "part_no", F.slice(F.split("text", ","), 1, F.size("part_no")).alias("cell")
    )
    weeks_df = chunks_df.select(*keys, "part_no", F.inline_outer("rows"))
    return weeks_df.select(*keys, F.inline(part_cell_pairs), "week_end").filter(
        "cell != ''"
    )


def parse_sheets(files_df: DataFrame, runs: Sequence[Run] = BACKTEST_RUNS) -> DataFrame:
    """Parse saved sheets into one forecast per dealer, run, part and week, truncated to whole units.

    The files use no quoting. Unnamed columns are skipped, and repeated part and week pairs within a file are
    deduplicated by keeping the maximum value.
    """
    all_lines = F.split(F.replace("csv_text", F.lit("\r\n"), F.lit("\n")), "\n")
    sheets_df = identify_sheets(files_df, runs).select(
        *SHEET_KEY, all_lines.alias("all_lines")
    )
    cells_df = melt(
        sheets_df,
        SHEET_KEY,
        array_tail(F.split(F.col("all_lines")[0], ",")),
        array_tail("all_lines"),
    )
    valid_df = cells_df.filter((F.col("part_no") != "") & is_quantity(F.col("cell")))
    partition_keys = (*SHEET_KEY, "part_no")
    units_df = valid_df.select(
        *partition_keys, "week_end", truncated_units(F.col("cell")).alias("units")
    )
    return (
        repartition_by_input_size(units_df, partition_keys, _CELL_DENSITY)
        .groupBy(*partition_keys, "week_end")
        .agg(F.max("units").alias("predicted_qty"))
    )

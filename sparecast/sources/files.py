"""File operations that Spark's readers and writers lack: marker files and custom output file names."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from sparecast.functions.cells import percent_decode
from sparecast.sizing import task_count

# Printable ASCII, excluding path separators, wildcards and the prefixes of hidden files (. _) and hashed names (~).
_SAFE_NAME_PATTERN = r"\A(?![._~])[ -~&&[^/\\:*?\[\]{}]]+\z"
# File systems allow 255 bytes per name. Leave room for Spark's prefix and escape sequences.
_MAX_ENCODED_NAME_LENGTH = 240
_NAME_MAPPING_DIR = "_names"


class Folder:
    """A folder on any Hadoop-compatible file system configured for the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_of(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def mounted_path(self) -> Path | None:
        """Return the local file system path, or None for remote storage such as HDFS or an object store."""
        uri = self._files.makeQualified(self._path).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    def qualified_path(self) -> str:
        """Return the fully qualified path, including the scheme, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path)

    def create_for_this_run(self) -> None:
        """Create the folder and mark it for deletion on application exit. Does nothing if it already exists."""
        if not self._files.exists(self._path):
            self.create()
            self._files.deleteOnExit(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._path_of(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        return [
            entry.getPath().getName()
            for entry in self._files.globStatus(self._path_of(self._path, "*")) or ()
        ]

    def touch(self, name: str) -> None:
        """Create an empty file. Creation is atomic, so the file can serve as a completion marker."""
        self._files.create(self._path_of(self._path, name)).close()

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. `new_name` may include a subfolder."""
        target = self._path_of(self._path, new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._path_of(self._path, name), target):
            raise OSError(f"cannot move {name} to {target.toString()}")

    def discard(self, name: str) -> None:
        """Delete an entry recursively. Use only for temporary files that the caller has just written."""
        self._files.delete(self._path_of(self._path, name), True)


def watch_folder(spark: SparkSession, folder: str) -> DataStreamReader:
    """Create a landing folder and return a stream reader. Raises `maxFileAge` to include files over a week old."""
    Folder(spark, folder).create()
    return spark.readStream.option("maxFileAge", "36500d")


def write_named_files(chunks_df: DataFrame, folder: str) -> None:
    """Write or overwrite one file per `file_name`, concatenating `text` ordered by `line` and `strip`.

    Chunks are streamed, so no file has to fit in memory. In a mounted folder, which all executors must share, the
    exact file name is used. On other file systems, Spark writes a single part file under `file_name=<name>/`.
    Unsafe names are replaced with hashed names, which must first be recorded with `write_name_mapping`.
    """
    target = Folder(chunks_df.sparkSession, folder)
    target.create()
    df = chunks_df.withColumn("file_name", _safe_file_name()).repartition(
        task_count(chunks_df.sparkSession), "file_name"
    )
    if local_path := target.mounted_path():
        _write_to_mount(df, local_path)
        return
    sorted_chunks = F.sort_array(F.collect_list(F.struct("strip", "text")))["text"]
    line_text = F.regexp_replace(F.array_join(sorted_chunks, ""), r"\n\z", "").alias(
        "text"
    )
    lines_df = (
        df.groupBy("file_name", "line")
        .agg(line_text)
        .sortWithinPartitions("file_name", "line")
        .drop("line")
    )
    lines_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("file_name").text(folder)


def write_name_mapping(files_df: DataFrame, folder: str) -> None:
    """Append hashed file names and their originals to the folder's mapping table."""
    names_df = files_df.select(
        _safe_file_name().alias("file_name"), F.col("file_name").alias("true_name")
    )
    if not (mapping_df := names_df.filter("file_name != true_name")).isEmpty():
        mapping_df.write.parquet(f"{folder}/{_NAME_MAPPING_DIR}/table", mode="append")


def restore_original_names(files_df: DataFrame, folder: str) -> DataFrame:
    """Restore each hashed `file_name` from the folder's mapping table. Unmapped names are unchanged."""
    spark = files_df.sparkSession
    if not Folder(spark, folder).holds(_NAME_MAPPING_DIR):
        return files_df
    mapping_df = (
        spark.read.schema("file_name string, true_name string")
        .parquet(f"{folder}/{_NAME_MAPPING_DIR}/table")
        .distinct()
    )
    joined_df = files_df.join(mapping_df, "file_name", "left")
    return joined_df.withColumn("file_name", F.coalesce("true_name", "file_name")).drop(
        "true_name"
    )


def archive_files(files_df: DataFrame, folder: str, subfolder: str) -> None:
    """Move the listed files, written by `write_named_files`, into an archive subfolder."""
    spark = files_df.sparkSession
    parent = Folder(spark, folder)
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    for (name,) in files_df.select(_safe_file_name()).toLocalIterator():
        entry = (
            name
            if parent.mounted_path()
            else catalog_utils.getPartitionPathString("file_name", name)
        )
        if parent.holds(entry):
            parent.move(entry, f"{subfolder}/{entry}")


def _safe_file_name() -> Column:
    name = F.col("file_name")
    is_safe = name.rlike(_SAFE_NAME_PATTERN) & (
        F.length(F.url_encode(name)) <= _MAX_ENCODED_NAME_LENGTH
    )
    extension = F.regexp_extract(name, r"(\.[a-z]{1,8})?\z", 0)
    return F.when(is_safe, name).otherwise(
        F.concat(F.lit("~"), F.sha2(name, 256), extension)
    )


def source_file_name() -> Column:
    """Return each row's source file name, using the partition value from `write_named_files` if there is one."""
    path = percent_decode(F.col("_metadata.file_path"))
    partition_value = percent_decode(
        F.regexp_extract(path, r"/file_name=([^/]+)/[^/]+\z", 1)
    )
    return F.when(partition_value != "", partition_value).otherwise(
        F.substring_index(path, "/", -1)
    )


def _write_to_mount(partitioned_df: DataFrame, folder: Path) -> None:
    """Write each file to a temporary path and rename it atomically, so retried and speculative tasks are safe."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["file_name"].to_pylist(), batch["text"])
        )
        for name, file_rows in groupby(rows, key=itemgetter(0)):
            temp_path = folder / f".{uuid.uuid4().hex}.tmp"
            with temp_path.open("wb") as stream:
                stream.writelines(text.as_buffer() for _, text in file_rows)
            temp_path.replace(folder / name)
            yield pa.record_batch({"file_name": [name]})

    sorted_df = partitioned_df.sortWithinPartitions(
        "file_name", "line", "strip"
    ).select("file_name", "text")
    sorted_df.mapInArrow(write_partition, "file_name string").write.format("noop").mode(
        "append"
    ).save()

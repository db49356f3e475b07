"""Write pages as WARC, make whole-file gzip archives splittable, and read them in parallel.

An archive compressed as a single gzip stream can only be read sequentially by one task. `normalize_archives` does
this once, rewriting each record as a separate gzip member and storing the offsets in a sidecar index. Any task can
then seek to any record. Every step streams files one record at a time.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import posixpath
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sparecast.functions.cells import percent_decode
from sparecast.llm.expressions import sanitized_text
from sparecast.llm.frames import id_sort_key, stored
from sparecast.llm.task_files import open_file, publish
from sparecast.llm.warc_records import (
    Capture,
    DamagedArchive,
    format_record,
    parse_fields,
    parse_record,
    read_header,
    read_body_chunks,
)
from sparecast.sizing import task_count, ensure_min_parallelism
from sparecast.sources.files import Folder

INDEX_SUFFIX = ".idx"
# Broadcast threshold for the duplicate-page lookup table (digests, ids and URLs).
MAX_BROADCAST_BYTES = 32 << 20

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 8 << 20
_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 1,
) -> DataFrame:
    """Write one WARC record per page to a new folder, as one gzip stream per task, and return each file's `path`.

    Among pages with identical `html` of at least `min_revisit_bytes`, the one with the smallest id is written as a
    response and the rest as revisits of it. Rows tied for the smallest id, such as duplicate rows, are all responses.
    Null ids sort last, null `html` is treated as empty, and a null `url` or id round-trips as null. Payloads are never
    truncated, empty input produces no files, and other columns are ignored.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    folder = target.qualified_path()
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            format_record(
                Capture(**page), payload.as_py(), date, original and Capture(**original)
            )
            for batch in batches
            for page, original, payload in zip(
                batch["page"].to_pylist(),
                batch["original"].to_pylist(),
                batch["payload"],
            )
        )
        if first_record := next(records, None):
            path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
            with publish(path) as file, gzip.GzipFile(
                "", "wb", level, file, mtime=0
            ) as stream:
                stream.write(first_record)
                stream.writelines(records)
            yield pa.record_batch({"path": [path]})

    return stored(
        _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
            write_partition, "path string"
        ),
        "archive-list",
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every `.warc.gz` file under the folder."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(folder)
    )
    return files.select(percent_decode(F.col("_metadata.file_path")).alias("path"))


def normalize_archives(
    archives: DataFrame, folder: str, level: int = 6, salvage: bool = False
) -> DataFrame:
    """Rewrite each file listed in `path` to `folder` with one gzip member per record and a sidecar index.

    Each file is decompressed once, by a single task. Headers and content blocks are preserved byte for byte, and
    multi-member files are handled the same way. The index has one JSON line per record and is committed after its
    archive. Writes are idempotent: retries and reruns produce the same file names and contents.

    Returns each `source` with its new `archive`, its number of `records`, and any `damage`. A corrupt file raises an
    error unless `salvage` is set, in which case the records before the corruption are kept and the error is reported.
    Duplicate paths are processed once.
    """
    folder = Folder(archives.sparkSession, folder).qualified_path()

    def normalize_file(source: str) -> dict[str, object]:
        stem = posixpath.basename(source).removesuffix(".warc.gz").lstrip("._")
        name = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
        report = {"source": source, "archive": name, "records": 0, "damage": None}
        with publish(f"{folder}/{name}{INDEX_SUFFIX}") as index, publish(
            f"{folder}/{name}"
        ) as archive:
            try:
                with open_file(source) as file, gzip.GzipFile(
                    fileobj=file, mode="rb"
                ) as stream:
                    for member, entry in _iter_gzip_members(stream, level):
                        location = {
                            "archive": name,
                            "offset": archive.tell(),
                            "length": len(member),
                        }
                        archive.write(member)
                        index.write(json.dumps(location | entry).encode() + b"\n")
                        report["records"] += 1
            except (DamagedArchive, EOFError, gzip.BadGzipFile, zlib.error) as error:
                if not salvage:
                    raise DamagedArchive(
                        f"{source}, after {report['records']} records: {error}"
                    ) from error
                report["damage"] = str(error)
        return report

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [normalize_file(path) for path in batch["path"].to_pylist()],
                _REPORT_SCHEMA,
            )

    paths = archives.select("path").dropna().distinct()
    partitioned = paths.repartition(max(paths.count(), 1))
    return stored(
        partitioned.mapInArrow(normalize_partition, from_arrow_schema(_REPORT_SCHEMA)),
        "archive-report",
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    where: Column | None = None,
    split_bytes: int = 1 << 20,
) -> DataFrame:
    """Read records from the normalized archives in a folder, using the offsets in their indexes.

    Splits of `split_bytes` are distributed across tasks regardless of file size. `where` filters the index by
    `record_type`, `record_id` or `url`, so only matching records are read. A revisit has a null `payload` but reports
    the size and digest of the payload it refers to.
    """
    source = Folder(spark, folder)
    source.create()
    folder = source.qualified_path()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        index_entries = (entry for batch in batches for entry in batch.to_pylist())
        for name, entries in groupby(index_entries, itemgetter("archive")):
            with open_file(f"{folder}/{name}") as archive:
                for _, split in groupby(
                    entries, lambda entry: entry["offset"] // split_bytes
                ):
                    for offset, record in _read_split(archive, list(split)):
                        records.append(
                            {"archive": name, "offset": offset, **parse_record(record)}
                        )
                        buffered_bytes += len(record)
                        if buffered_bytes >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                            records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    index = (
        spark.read.schema(_INDEX_SCHEMA)
        .options(pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST")
        .json(folder)
    )
    entries = (index if where is None else index.where(where)).select(
        "archive", "offset", "length"
    )
    partitioned = entries.repartition(
        task_count(spark), "archive", F.floor(F.col("offset") / split_bytes)
    )
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each `page` and `payload` with the `original` it revisits, if any. Aggregates digests, not payloads."""
    rows = ensure_min_parallelism(
        pages.select(
            F.col("page_id").cast("long"),
            F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
            sanitized_text("html").cast("binary").alias("payload"),
        )
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    groups = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    digest_counts = groups.agg(
        F.min(id_sort_key("page_id", "url")).alias("first"),
        F.count("*").alias("copies"),
    )
    duplicates = stored(
        digest_counts.where("copies > 1").drop("copies"), "repeated-pages"
    )
    size_bytes = (
        duplicates.agg(F.sum(F.zeroifnull(F.octet_length("first.url")) + 100)).first()[
            0
        ]
        or 0
    )
    joined = rows.join(
        F.broadcast(duplicates) if size_bytes <= MAX_BROADCAST_BYTES else duplicates,
        "digest",
        "left",
    )
    is_revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("first.page_id")
    )
    original = F.when(is_revisit, F.struct("first.page_id", "first.url"))
    return joined.select(
        F.struct("page_id", "url").alias("page"), "payload", original.alias("original")
    )


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[bytes, dict[str, str | None]]]:
    """Yield each record of a decompressed stream as a gzip member, along with its index fields."""
    while header := read_header(stream):
        fields = parse_fields(header)
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        compressed = [
            compressor.compress(header),
            *map(compressor.compress, read_body_chunks(stream, fields)),
        ]
        member = b"".join([*compressed, compressor.flush()])
        column_to_field = {
            "record_type": "warc-type",
            "record_id": "warc-record-id",
            "url": "warc-target-uri",
        }
        yield member, {
            column: fields.get(field) for column, field in column_to_field.items()
        }


def _read_split(
    archive: pa.NativeFile, entries: list[dict]
) -> Iterator[tuple[int, bytes]]:
    """Fetch a split's gzip members in a single range read and decompress each one."""
    start = entries[0]["offset"]
    buffer = memoryview(
        archive.read_at(entries[-1]["offset"] + entries[-1]["length"] - start, start)
    )
    for entry in entries:
        pos = entry["offset"] - start
        yield entry["offset"], zlib.decompress(
            buffer[pos : pos + entry["length"]], _GZIP_WBITS
        )

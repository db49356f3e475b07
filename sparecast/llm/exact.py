"""Streaming exact deduplication of documents, using only built-in Spark functions.

One stream hashes each new document. A second keeps a permanent entry per digest on disk in the RocksDB state store: the
id of the first document with that digest and its *locator* (file path and row index). Texts are never stored in the
state. When a later document matches an entry, both texts are fetched by locator and compared in full, so a hash
collision never merges distinct documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sparecast.llm.frames import is_broadcastable, id_sort_key, enable_skew_join, stored
from sparecast.sizing import use_state_partitions
from sparecast.sources.files import Folder, watch_folder

# Maximum number of source files to read by explicit path per batch. Above this, the whole source is scanned.
MAX_NAMED_FILES = 10_000

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise RocksDB preallocates megabytes of disk per partition, even for nearly empty ones.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_LOCATOR_TYPE = "struct<file: string, row: long>"
_ARRIVALS_SCHEMA = f"doc_id long, locator {_LOCATOR_TYPE}, text_sha256 string"
_DECISIONS_SCHEMA = f"{_ARRIVALS_SCHEMA}, first_id long, first_locator {_LOCATOR_TYPE}, colliding_text string, batch long"


def normalized_text(name: str = "text") -> Column:
    """Collapse ASCII whitespace runs to one space and treat null as empty. Single spaces need no replacement."""
    return F.regexp_replace(F.coalesce(name, F.lit("")), r"\s(?:\s++|(?<! ))", " ")


@dataclass(frozen=True)
class ExactDeduplicator:
    """Deduplicates the Parquet file or folder `source`, storing its state and decisions under `folder`.

    Source files must not be moved or modified, since locators reference them. The hashing stream reads about
    `batch_bytes` of source data per micro-batch. The lookup stream processes about `lookup_bytes` of digests (two
    million digests by default) per micro-batch and commits the state. After a stop or executor failure, the streams
    resume from `folder`, replay at most one batch and record each row's decision exactly once. The state key is the
    first `digest_bytes` bytes of the text's SHA-256; a shorter key shrinks the state without affecting the result.

    Texts are duplicates if their full `normalized_text` is equal, so null and empty texts are duplicates of each
    other. Rows are identified by locator: exactly one row per group is kept, even with duplicate rows or ids, and a
    row with a null id is kept only if its group has no non-null id. An empty source returns no rows, and other columns
    are ignored.
    """

    spark: SparkSession
    source: str
    folder: str
    schema: StructType | str = "doc_id long, text string"
    digest_bytes: int = 16
    batch_bytes: int = 32 << 30
    lookup_bytes: int = 128 << 20

    def start(self, interval: str) -> list[StreamingQuery]:
        """Start both streams with a processing-time trigger `interval`, such as `10 minutes`."""
        return [
            self._start_hashing(processingTime=interval),
            self._start_lookups(processingTime=interval),
        ]

    def catch_up(self) -> None:
        """Process all rows that have arrived since the last run, then stop."""
        self._start_hashing(availableNow=True).awaitTermination()
        self._start_lookups(availableNow=True).awaitTermination()

    def decisions(self) -> DataFrame:
        """Return each processed row's `locator`, with the `first_id` and `first_locator` from its state entry.

        On a hash collision, `colliding_text` holds the row's own normalized text.
        """
        Folder(self.spark, f"{self.folder}/decisions").create()
        decisions = self.spark.read.schema(_DECISIONS_SCHEMA).parquet(
            f"{self.folder}/decisions"
        )
        # Rows redelivered by the file stream (see `_decide`) get the same decision in every batch.
        return decisions.groupBy(*decisions.drop("batch").columns).agg(
            F.min("batch").alias("batch")
        )

    def groups(self) -> DataFrame:
        """Return each processed row with its duplicate group's minimum id as `keep_id`, `group_size` and a `kept` flag."""
        members = self.decisions().withColumn(
            "group", F.struct("first_locator", "colliding_text")
        )
        sort_key = id_sort_key("doc_id", "locator")
        groups = members.groupBy("group").agg(
            F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
        )
        return members.join(enable_skew_join(groups), "group").select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (sort_key == F.col("keeper")).alias("kept"),
            "text_sha256",
            "locator",
        )

    def unique_documents(self) -> DataFrame:
        """Return the deduplicated rows with all columns in the schema."""
        return self._fetch(
            stored(self.groups().filter("kept").select("locator"), "kept")
        ).select("document.*")

    def _start_hashing(self, **trigger: str | bool) -> StreamingQuery:
        reader = self.spark.readStream.schema(self.schema)
        docs = reader.options(
            maxBytesPerTrigger=self.batch_bytes, maxFileAge="36500d"
        ).parquet(_as_glob(self.source))
        digest = F.sha2(normalized_text(), 256).alias("text_sha256")
        writer = docs.select(
            F.col("doc_id").cast("long"), _locator(docs), digest
        ).writeStream.trigger(**trigger)
        return writer.start(
            f"{self.folder}/arrivals",
            "parquet",
            checkpointLocation=f"{self.folder}/progress",
        )

    def _start_lookups(self, **trigger: str | bool) -> StreamingQuery:
        arrivals_path = f"{self.folder}/arrivals"
        reader = watch_folder(self.spark, arrivals_path).option(
            "maxBytesPerTrigger", self.lookup_bytes
        )
        hashed = reader.schema(_ARRIVALS_SCHEMA).parquet(arrivals_path)
        arrivals = hashed.withColumn(
            "digest", F.unhex(F.left("text_sha256", F.lit(2 * self.digest_bytes)))
        )
        # In a stream, `current_timestamp` is the micro-batch timestamp, so later batches never change an entry.
        timestamped = arrivals.withColumn("seen_at", F.current_timestamp())
        sort_key = F.struct(
            "seen_at", id_sort_key("doc_id", "locator").alias("document")
        )
        entries = timestamped.groupBy("digest").agg(
            F.min(sort_key)["document"].alias("first")
        )
        writer = arrivals.unionByName(
            entries, allowMissingColumns=True
        ).writeStream.outputMode("update")
        with use_state_partitions(self.spark), _override_conf(
            self.spark, _ROCKSDB_STATE_CONF
        ):
            return (
                writer.foreachBatch(self._decide)
                .trigger(**trigger)
                .start(checkpointLocation=f"{self.folder}/state")
            )

    def _decide(self, batch: DataFrame, batch_id: int) -> None:
        """Write the deduplication decisions for a micro-batch, verifying every digest match byte for byte."""
        lookups = stored(batch, "digest-lookups", self.spark)
        entries = lookups.filter("first IS NOT NULL").selectExpr(
            "digest", "first.doc_id AS first_id", "first.locator AS first_locator"
        )
        # A file stream redelivers a batch's files if any of their paths contains a wildcard character.
        arrivals = lookups.filter("first IS NULL").drop("first").distinct()
        resolved = stored(
            arrivals.join(entries, "digest").drop("digest"), "digest-answers"
        )
        candidates = resolved.filter("locator != first_locator").select(
            "locator", "first_locator"
        )
        first_seen = candidates.select(
            F.col("first_locator").alias("locator")
        ).distinct()
        text = normalized_text("document.text")
        candidate_texts = self._fetch(candidates).select(
            "locator", "first_locator", text.alias("colliding_text")
        )
        first_texts = self._fetch(first_seen).select(
            F.col("locator").alias("first_locator"), text.alias("first_text")
        )
        text_pairs = candidate_texts.join(
            enable_skew_join(first_texts), "first_locator"
        )
        collisions = text_pairs.filter("colliding_text != first_text").select(
            "locator", "colliding_text"
        )
        decisions = resolved.join(collisions, "locator", "left")
        decisions.write.mode("overwrite").parquet(
            f"{self.folder}/decisions/batch={batch_id}"
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Add the `document` at each row's `locator`. Reads only the referenced files, unless there are too many."""
        files = locators.select("locator.file").distinct().take(MAX_NAMED_FILES + 1)
        paths = (
            [unquote(row.file) for row in files]
            if len(files) <= MAX_NAMED_FILES
            else [self.source]
        )
        docs = self.spark.read.schema(self.schema).parquet(*map(_escape_glob, paths))
        rows = docs.select(_locator(docs), F.struct("*").alias("document"))
        if is_broadcastable(locators):
            # Prefilter with a broadcast semi join so the join below does not shuffle unneeded texts.
            hashes = F.broadcast(locators.select(F.xxhash64("locator").alias("wanted")))
            rows = rows.join(
                hashes, F.xxhash64("locator") == F.col("wanted"), "left_semi"
            )
        return rows.join(locators, "locator")


def _locator(docs: DataFrame) -> Column:
    metadata = docs.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    ).alias("locator")


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _as_glob(path: str) -> str:
    """Return a glob that matches only this path. Without a glob, a streaming source must be a directory."""
    parent, slash, name = _escape_glob(path.rstrip("/")).rpartition("/")
    return parent + slash + "{" + name.replace(",", r"\,") + "}"


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings. Streams started in the block keep the overridden values."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

"""Shared DataFrame helpers for the corpus operators: keying rows, materializing results and joining them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.llm.expressions import sanitized_text
from sparecast.operators.ranking import running_totals
from sparecast.sources.scratch import new_scratch_path

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Broadcast threshold for rows of one or two integers: about 100 MB as a hash table.
MAX_BROADCAST_ROWS = 2_000_000


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only `DOCUMENT_KEY` and the full `text`, so input columns cannot collide with an operator's columns."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        sanitized_text().alias("text"),
    )


def id_sort_key(id_column: str, *tie_breakers: str) -> Column:
    """Build a struct sort key that orders rows by id, nulls last, and can be aggregated with `min`."""
    return F.struct(
        F.col(id_column).isNull().alias("lacks_id"), id_column, *tie_breakers
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Join `results` to `docs` on `DOCUMENT_KEY` as one struct column. Return the DataFrame and that column's name."""
    result_column = unique_column_name(docs, "finding")
    result = F.col(result_column)
    join_condition = F.col("doc_id").eqNullSafe(result["doc_id"]) & (
        F.xxhash64("text") == result["text_hash"]
    )
    return (
        docs.join(
            results.select(F.struct("*").alias(result_column)), join_condition, how
        ),
        result_column,
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace `text` and update `n_chars` if that column exists. Rows with null text keep their `n_chars`."""
    updated = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated
    return updated.withColumn(
        "n_chars", F.coalesce(F.length("text"), F.col("n_chars").try_cast("long"))
    )


def stored(
    rows: DataFrame, purpose: str, reader: SparkSession | None = None
) -> DataFrame:
    """Materialize `rows` as Parquet in shared scratch storage, so they survive executor loss and have a known size."""
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def enable_skew_join(aggregated: DataFrame) -> DataFrame:
    """Add a rebalance hint so that AQE can split skewed join keys, which it only does directly after a shuffle."""
    return aggregated.hint("rebalance")


def is_broadcastable(keys: DataFrame) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast, assuming one or two integers per row."""
    return keys.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast a materialized DataFrame of one or two integer columns if it is small; otherwise the join shuffles."""
    return F.broadcast(keys) if is_broadcastable(keys) else keys


def with_duplicate_index(docs: DataFrame, index_column: str) -> DataFrame:
    """Add a zero-based index within each group of rows with the same id and text. The index is null for unique rows.

    Hash partitioning on content alone cannot spread duplicates across tasks. The index is independent of row order
    and partitioning. Only duplicate rows are materialized, and if all ids are unique, only the id column is scanned.
    """

    def find_duplicate_keys(key: Column) -> DataFrame:
        return docs.groupBy(key.alias("key")).count().filter("count > 1").select("key")

    if find_duplicate_keys(F.col("doc_id")).count() == 0:
        return docs.withColumn(index_column, F.lit(None).cast("long"))

    doc_hash = F.xxhash64("doc_id", "text")
    duplicate_keys = broadcast_if_small(
        stored(find_duplicate_keys(doc_hash), "repeated-keys")
    )
    keyed = docs.select(doc_hash.alias("key"), F.struct("*").alias("row"))
    # A retried task may generate different row ids, so materialize them before they are used twice.
    row_id = F.monotonically_increasing_id()
    duplicates = stored(
        keyed.join(duplicate_keys, "key", "left_semi").withColumn("serial", row_id),
        "repeated-rows",
    )
    sort_keys = duplicates.select(
        "key", "serial", F.xxhash64(F.col("row").cast("string")).alias("content")
    )
    ranked = running_totals(
        sort_keys, ["key"], [F.col("content"), F.col("serial")], F.lit(1)
    )
    indexed = duplicates.join(
        ranked.selectExpr("serial", "position - 1 AS copy"), "serial"
    )
    rows = keyed.join(duplicate_keys, "key", "left_anti").unionByName(
        indexed, allowMissingColumns=True
    )
    return rows.select("row.*", F.col("copy").alias(index_column))

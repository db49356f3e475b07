"""Join and deduplication helpers for null, duplicate or skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.sizing import task_count

# Bloom filter size in 64-bit words. The false positive rate stays below 10% with ten million keys.
_BLOOM_FILTER_WORDS = 1 << 20
# Maximum number of rows per key to aggregate in a single task.
MAX_KEY_ROWS = 5_000_000
_KEY_HASH_BUCKETS = 4096


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: str = "part_no",
    num_salts: int = 16,
) -> DataFrame:
    """Join to a lookup table with one row per key (such as a dealer), salting the join key to mitigate skew.

    The lookup grows with the dealer network, so it has no broadcast hint; Spark broadcasts it only if it is small
    enough. Otherwise, hashing `salt_by` distributes each key's rows across `num_salts` partitions, which AQE can
    split further because both join inputs come directly from a shuffle.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), num_salts).cast("int")
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def may_have_hot_keys(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return False only if no key exceeds `MAX_KEY_ROWS` rows. Only hash bucket counts are shuffled."""
    return (
        not rows.groupBy(F.pmod(F.xxhash64(*keys), _KEY_HASH_BUCKETS))
        .count()
        .filter(f"count > {MAX_KEY_ROWS}")
        .isEmpty()
    )


def frequent_values(
    rows: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Find values that occur in at least `share` of the non-null rows, using a single-pass frequent-items sketch.

    Each estimated `count` is accurate to within `error * total`. There are no false negatives, and no value with a
    relative frequency below `share - 2 * error` is returned.
    """
    threshold = share - error
    if not 0 < error < threshold:
        raise ValueError("error must be positive and less than half of share")
    # The sketch's error is bounded by 3.5 * row count / number of tracked items.
    top_k = math.ceil(1 / (threshold - error))
    max_items_tracked = math.ceil(3.5 / error)
    max_items_tracked = max(max_items_tracked, top_k)
    # Each input split produces a sketch. Merge them in groups first so no single task has to merge them all.
    merge_group = F.spark_partition_id() % task_count(rows.sparkSession)
    estimate_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    return (
        rows.filter(F.col(column).isNotNull())
        .select(column, merge_group.alias("group"))
        .groupBy("group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate({column}, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy(F.lit(True))
        .agg(F.sum("rows").alias("total"), F.expr(estimate_sql).alias("leaders"))
        .select(F.inline("leaders").alias(column, "count"), "total")
        .filter(F.col("count") >= F.col("total") * threshold)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def flag_possible_matches(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `may_match`, which is true for every row whose keys occur in `lookup`, with a low false positive rate.

    Broadcasts a size-bounded Bloom filter to avoid shuffling `rows`; too many keys only raise the false positive
    rate. Null is treated as a distinct key value.
    """
    key_hash = F.xxhash64(
        *(F.col(key).cast(rows.schema[key].dataType) for key in keys)
    ).alias("_digest")
    word_index = F.pmod("_digest", _BLOOM_FILTER_WORDS)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = (
        lookup.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bitmask).alias("_bits"))
    )
    probed = (
        rows.select("*", key_hash)
        .withColumn("_word", word_index)
        .join(F.broadcast(bloom_filter), "_word", "left")
    )
    return probed.select(
        *rows.columns,
        F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask).alias("may_match"),
    )


def filter_possible_matches(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `rows` to the keys in `lookup` without shuffling them. The result may include false positives."""
    return (
        flag_possible_matches(rows, lookup, keys).filter("may_match").drop("may_match")
    )


def add_by_key(
    first: DataFrame, second: DataFrame, keys: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Union two DataFrames and sum the `amounts` columns by key, treating null as a distinct key value."""
    combined = first.select(*keys, *amounts).unionByName(second.select(*keys, *amounts))
    return combined.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in amounts))


def drop_non_unique_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only rows with a unique key. All rows with a duplicate key are dropped, as none is known to be correct.

    Uses an aggregate rather than a window, so partial aggregation reduces hot keys before the shuffle.
    """
    value_aggs = [
        F.first(name).alias(name) for name in rows.columns if name not in keys
    ]
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_copies"), *value_aggs)
        .filter("_copies = 1")
        .select(*rows.columns)
    )

"""Scalable exact quantiles by iterative histogram refinement.

Spark's `percentile` collects every distinct value in one task, and a global sort shuffles every row. This module
instead uses a histogram to find the buckets containing the target ranks, then splits them until each holds a single
distinct value. That takes two or three passes, each collecting only a bounded number of bucket counts to the driver.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Sequence
from decimal import Decimal
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Quantile(NamedTuple):
    """An interpolated quantile and the largest observed value that does not exceed it."""

    value: Decimal | None
    floor: Decimal | None


class _Bucket(NamedTuple):
    low: Decimal
    high: Decimal
    rows: int


def exact_quantiles(
    df: DataFrame, column: str, percentiles: Sequence[int], splits: int = 10_000
) -> list[Quantile]:
    """Compute quantiles of a decimal column, linearly interpolated at position p(n-1).

    Both fields of each quantile are None if the column has no non-null values.
    `df` is scanned several times and should be materialized.
    """
    values = df.select(F.col(column).alias("value")).dropna()
    # Log-scale buckets 1% wide suit values of any magnitude, and no decimal type spans more than 18,000 of them.
    histogram = _build_histogram(
        values, F.expr("floor(signum(value) * log1p(abs(value)) * 100)")
    )
    if not histogram:
        return [Quantile(None, None) for _ in percentiles]
    row_count = sum(bucket.rows for bucket in histogram)
    positions = [
        divmod((row_count - 1) * percentile, 100) for percentile in percentiles
    ]
    ranks = [
        rank
        for lower_rank, weight_pct in positions
        for rank in (lower_rank, lower_rank + (weight_pct > 0))
    ]

    while buckets_to_split := {
        bucket
        for bucket in _find_buckets_by_rank(histogram, ranks)
        if bucket.low < bucket.high
    }:
        sub_bucket_key = F.coalesce(
            *(_sub_bucket_index(bucket, splits) for bucket in buckets_to_split)
        )
        histogram = sorted(
            {*histogram, *_build_histogram(values, sub_bucket_key)} - buckets_to_split
        )

    rank_values = [bucket.low for bucket in _find_buckets_by_rank(histogram, ranks)]
    return [
        Quantile(lower + (upper - lower) * weight_pct / 100, lower)
        for (_, weight_pct), lower, upper in zip(
            positions, rank_values[::2], rank_values[1::2]
        )
    ]


def _build_histogram(values: DataFrame, bucket_key: Column) -> list[_Bucket]:
    """Return one bucket per key, sorted by value. Rows with a null bucket key are excluded."""
    buckets = (
        values.filter(bucket_key.isNotNull())
        .groupBy(bucket_key)
        .agg(F.min("value"), F.max("value"), F.count("*"))
    )
    return sorted(_Bucket(*row[1:]) for row in buckets.collect())


def _sub_bucket_index(bucket: _Bucket, splits: int) -> Column:
    """Assign the bucket's values to equal-width sub-buckets. Its minimum and maximum are always separated."""
    value = F.col("value")
    low = F.lit(bucket.low)
    high = F.lit(bucket.high)
    index = F.floor((value - low).cast("double") / (high - low).cast("double") * splits)
    return F.when(
        value.between(low, high), F.struct(low.alias("bucket"), index.alias("part"))
    )


def _find_buckets_by_rank(
    histogram: Sequence[_Bucket], ranks: Iterable[int]
) -> list[_Bucket]:
    cumulative_counts = list(accumulate(bucket.rows for bucket in histogram))
    return [histogram[bisect(cumulative_counts, rank)] for rank in ranks]

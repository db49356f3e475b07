"""Connected components: a distributed algorithm for graphs of any size, and union-find for edges within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.llm.arrays import run_starts
from sparecast.llm.frames import enable_skew_join, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component. Edges must have `high` > `low`.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star. The number of
    iterations is logarithmic in the path length, and neither step collects a node's neighbours in a single task.
    """
    edges = stored(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)).distinct(), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return enable_skew_join(
        edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges.join(_min_neighbours(edges, "high"), "high").select(
        new_high.alias("high"), F.expr("lowest AS low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees_df.filter("is_high = 1 AND links > 1").count() == 0


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each node pair in place. Before and after, `roots` maps each node to its set's smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def unconnected_pairs(
    groups: np.ndarray, nodes: np.ndarray, roots: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of node pairs that share a group but initially have different roots.

    Each batch pairs every node with one more node from a later set. Larger sets are sorted first to reduce the
    number of batches.
    """
    order = np.lexsort((roots[nodes], -np.bincount(roots)[roots[nodes]], groups))
    groups, nodes = groups[order], nodes[order]
    left_idx = np.arange(len(nodes))
    right_idx = _run_ends(groups, roots[nodes])
    group_end = _run_ends(groups)
    while (in_group := right_idx < group_end[left_idx]).any():
        left_idx = left_idx[in_group]
        right_idx = right_idx[in_group]
        yield np.stack([nodes[left_idx], nodes[right_idx]])
        right_idx += 1


def _run_ends(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of equal rows."""
    run_lengths = np.diff(run_starts(*columns), append=len(columns[0]))
    return np.repeat(run_lengths.cumsum(), run_lengths)

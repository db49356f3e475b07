"""An R-tree over one task's integer vectors, with best-first search for inner products within a score range.

The tree is bulk-loaded with Sort-Tile-Recursive (Leutenegger, Lopez and Edgington, 1997). A bounding box bounds each
coordinate of its points, and hence each term of their inner product with a query; summing these bounds gives a score
interval. A subtree is pruned if its interval is outside the query's ranges or strictly below the k-th best score.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np

from sparecast.llm.arrays import run_starts

LEAF_CAPACITY = 128
FANOUT = 16
NO_SCORE = np.iinfo(np.int64).min
# Relative padding for bounding boxes, large enough to absorb any rounding error in their score intervals.
_BOUND_TOLERANCE = 1e-9


class Points(NamedTuple):
    """Labelled integer vectors, one per row."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Points:
        """Return the points at the given indices."""
        return Points(*(column[indices] for column in self))


class Node(NamedTuple):
    """The minimum bounding box and label range of each child. A child is a node or a slice of the points (a leaf)."""

    low: np.ndarray
    high: np.ndarray
    first_label: np.ndarray
    last_label: np.ndarray
    children: list[Node | slice]

    def take(self, indices: np.ndarray) -> Node:
        """Return a node containing the children at the given indices."""
        return Node(
            *(column[indices] for column in self[:-1]),
            [self.children[child] for child in indices],
        )

    def score_intervals(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each vector (row) and child bounding box (column)."""
        centre = (self.high + self.low) / 2
        radius = (self.high - self.low) / 2
        midpoint = vectors @ centre.T
        margin = abs(vectors) @ (radius + _BOUND_TOLERANCE * (abs(centre) + radius)).T
        return midpoint - margin, midpoint + margin

    def may_have(self, labels: np.ndarray, same_label: bool) -> np.ndarray:
        """Return whether each child (column) may contain each label (row), or a different one if not `same_label`."""
        if same_label:
            return (self.first_label <= labels[:, None]) & (
                labels[:, None] <= self.last_label
            )
        return (self.first_label != labels[:, None]) | (
            self.last_label != labels[:, None]
        )


def sort_tile_order(vectors: np.ndarray, capacity: int = LEAF_CAPACITY) -> np.ndarray:
    """Return indices ordering vectors into tiles of `capacity`: sort by one axis, split into slabs, then recurse."""
    axes = np.argsort(-np.ptp(vectors, axis=0), kind="stable")

    def iter_tiles(indices: np.ndarray, level: int) -> Iterator[np.ndarray]:
        num_tiles = ceil(len(indices) / capacity)
        if num_tiles == 1 or level == len(axes):
            yield indices
            return
        sorted_indices = indices[
            np.argsort(vectors[indices, axes[level]], kind="stable")
        ]
        slab_size = capacity * ceil(
            num_tiles / ceil(num_tiles ** (1 / (len(axes) - level)))
        )
        for start in range(0, len(sorted_indices), slab_size):
            yield from iter_tiles(sorted_indices[start : start + slab_size], level + 1)

    return np.concatenate(list(iter_tiles(np.arange(len(vectors)), 0)))


def build_tree(points: Points) -> Node:
    """Build an R-tree from points already in `sort_tile_order`, tiling each level's boxes by their centres."""
    starts = np.arange(0, len(points.ids), LEAF_CAPACITY)
    point_boxes = Node(points.vectors, points.vectors, points.labels, points.labels, [])
    level = _build_parent_node(
        point_boxes, starts, [slice(start, start + LEAF_CAPACITY) for start in starts]
    )
    while len(level.children) > 1:
        order = sort_tile_order(level.low + level.high, FANOUT)
        starts = np.arange(0, len(order), FANOUT)
        level = _build_parent_node(
            level.take(order),
            starts,
            [level.take(order[start : start + FANOUT]) for start in starts],
        )
    return level


def _build_parent_node(
    boxes: Node, starts: np.ndarray, children: list[Node | slice]
) -> Node:
    reducers = (np.minimum, np.maximum, np.minimum, np.maximum)
    return Node(
        *(reducer.reduceat(column, starts) for reducer, column in zip(reducers, boxes)),
        children,
    )


class TopKCandidates:
    """The top `size` points found so far for each query (row) and score range (column).

    Candidates are ranked by descending score, then ascending id. Once a list is full, the lower bound of its range
    is raised to its lowest score.
    """

    def __init__(self, floors: np.ndarray, ceilings: np.ndarray, size: int):
        self.floors = floors.copy()
        self.ceilings = ceilings
        self.scores = np.full((floors.size, size), NO_SCORE)
        self.ids = np.zeros((floors.size, size), np.int64)

    def meet(
        self, query_idx: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        """Return whether each query's score interval overlaps each of its score ranges."""
        return (upper[:, None] >= self.floors[query_idx]) & (
            lower[:, None] <= self.ceilings[query_idx]
        )

    def offer(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Insert each scored point into any of its query's top-k lists that it qualifies for."""
        hit_idx, range_idx = np.nonzero(self.meet(query_idx, scores, scores))
        list_idx = query_idx[hit_idx] * self.floors.shape[1] + range_idx
        scores = scores[hit_idx]
        ids = ids[hit_idx]
        improves = (scores > self.scores[list_idx, -1]) | (ids < self.ids[list_idx, -1])
        changed = np.unique(list_idx[improves])
        size = self.scores.shape[1]
        list_idx = np.append(changed.repeat(size), list_idx[improves])
        scores = np.append(self.scores[changed], scores[improves])
        ids = np.append(self.ids[changed], ids[improves])
        order = np.lexsort((ids, ~scores, list_idx))
        top_idx = order[run_starts(list_idx[order])[:, None] + np.arange(size)]
        self.scores[changed], self.ids[changed] = scores[top_idx], ids[top_idx]
        self.floors.flat[changed] = np.maximum(
            self.floors.flat[changed], self.scores[changed, -1]
        )


def search_tree(
    root: Node, points: Points, queries: Points, top_k: TopKCandidates, same_label: bool
) -> int:
    """Fill `top_k` with the best matches for each query and return the number of scores computed.

    Matches have the query's label if `same_label` is true, and a different label otherwise. Queries share one priority
    queue, so a single matrix product evaluates a node for all queries that have not pruned it. A query never matches
    the point with its own id.
    """
    unbounded = np.full(len(queries.ids), np.inf)
    tiebreaker = count()
    num_scored = 0
    queue = [
        (
            0.0,
            next(tiebreaker),
            root,
            np.arange(len(queries.ids)),
            -unbounded,
            unbounded,
        )
    ]
    while queue:
        _, _, node, active, lower, upper = heapq.heappop(queue)
        active = active[top_k.meet(active, lower, upper).any(axis=1)]
        if not len(active):
            continue
        if isinstance(node, slice):
            num_scored += _scan_leaf(
                points.take(node), queries, active, top_k, same_label
            )
            continue
        lower, upper = node.score_intervals(queries.vectors[active].astype(np.float64))
        for child, eligible in enumerate(
            node.may_have(queries.labels[active], same_label).T
        ):
            if eligible.any():
                entry = (
                    node.children[child],
                    active[eligible],
                    lower[eligible, child],
                    upper[eligible, child],
                )
                heapq.heappush(
                    queue, (-upper[eligible, child].max(), next(tiebreaker), *entry)
                )
    return num_scored


def _scan_leaf(
    leaf: Points,
    queries: Points,
    active: np.ndarray,
    top_k: TopKCandidates,
    same_label: bool,
) -> int:
    scores = _inner_products(queries.vectors[active], leaf.vectors)
    floor = top_k.floors[active].min(axis=1, keepdims=True)
    ceiling = top_k.ceilings[active].max(axis=1, keepdims=True)
    row, point = np.nonzero((scores >= floor) & (scores <= ceiling))
    query = active[row]
    eligible = ((queries.labels[query] == leaf.labels[point]) == same_label) & (
        queries.ids[query] != leaf.ids[point]
    )
    if eligible.any():
        top_k.offer(
            query[eligible], scores[row, point][eligible], leaf.ids[point][eligible]
        )
    return scores.size


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using much faster floating point when no rounding can occur."""
    if int(abs(left).max()) * int(abs(right).max()) * left.shape[1] < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T

"""Tests for building and searching the packed R-tree, and for mining triplets across shards and blocks."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparecast.llm import hard_negatives
from sparecast.llm.hard_negatives import VectorIndex, mine_hard_negatives
from sparecast.llm.rtree import (
    LEAF_CAPACITY,
    NO_SCORE,
    Points,
    TopKCandidates,
    build_tree,
    search_tree,
    sort_tile_order,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    generate_edge_case_embeddings,
    to_multiset,
    create_documents_df,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_tile_ordered_points(
    count: int, dimensions: int, max_abs_value: int
) -> Points:
    rng = np.random.default_rng(count)
    vectors = rng.integers(-max_abs_value, max_abs_value + 1, (count, dimensions))
    return Points(rng.permutation(count), rng.integers(3, size=count), vectors).take(
        sort_tile_order(vectors)
    )


def create_embeddings_df(spark, rows):
    def as_floats(vector):
        return vector and [None if x is None else float(x) for x in vector]

    return create_documents_df(
        spark,
        [(vec_id, as_floats(vector), label) for vec_id, vector, label in rows],
        EMBEDDINGS_SCHEMA,
    )


def test_packs_grid_into_square_tiles():
    grid = np.random.default_rng(1).permutation(
        [(x, y) for x in range(16) for y in range(16)]
    )
    tiles = grid[sort_tile_order(grid, capacity=16)].reshape(16, 16, 2)
    assert (np.ptp(tiles, axis=1) == 3).all()


def test_bounding_boxes_are_minimal_and_bound_scores():
    points = generate_tile_ordered_points(5000, 3, 1000)
    queries = generate_tile_ordered_points(20, 3, 1000).vectors

    def check_subtree(node) -> np.ndarray:
        if isinstance(node, slice):
            return points.vectors[node]
        child_vectors, (lower, upper) = [
            check_subtree(child) for child in node.children
        ], node.score_intervals(queries)
        for child, vectors in enumerate(child_vectors):
            assert (node.low[child] == vectors.min(axis=0)).all() and (
                node.high[child] == vectors.max(axis=0)
            ).all()
            assert (
                (lower[:, child] <= vectors @ queries.T)
                & (vectors @ queries.T <= upper[:, child])
            ).all()
        return np.concatenate(child_vectors)

    assert to_multiset(check_subtree(build_tree(points)).tolist()) == to_multiset(
        points.vectors.tolist()
    )


@pytest.mark.parametrize(
    ("dimensions", "reach"), [(1, 3), (2, 2), (3, 1000), (40, 100), (2, 2**30)]
)
@pytest.mark.parametrize("same_label", [True, False])
def test_search_matches_full_scan_with_ties_and_scores_beyond_float_precision(
    dimensions, reach, same_label
):
    points = generate_tile_ordered_points(3000, dimensions, reach)
    queries = points.take(slice(0, None, 100))
    scale = reach**2
    lower = np.tile([-dimensions * scale, scale // 4, 1], (30, 1))
    upper = np.tile([2**62, scale // 2, 0], (30, 1))
    top_k = TopKCandidates(lower, upper, 4)
    search_tree(build_tree(points), points, queries, top_k, same_label)
    for row, (query, window) in enumerate(np.ndindex(lower.shape)):
        scores = points.vectors @ queries.vectors[query]
        eligible = ((points.labels == queries.labels[query]) == same_label) & (
            points.ids != queries.ids[query]
        )
        eligible &= (lower[query, window] <= scores) & (scores <= upper[query, window])
        actual = [
            (-score, vec_id)
            for score, vec_id in zip(top_k.scores[row], top_k.ids[row])
            if score != NO_SCORE
        ]
        assert actual == sorted(zip(-scores[eligible], points.ids[eligible]))[:4]


@pytest.mark.parametrize(
    ("floor", "ceiling", "leaves"),
    [(-(2**62), 2**62, 3), (0, 100_000, 60), (2**40, 2**41, 0)],
)
def test_prunes_boxes_outside_score_window_or_below_top_k(floor, ceiling, leaves):
    points = generate_tile_ordered_points(400 * LEAF_CAPACITY, 2, 1000)
    query = Points(np.array([-1]), np.array([7]), np.array([[300, 400]]))
    top_k = TopKCandidates(np.array([[floor]]), np.array([[ceiling]]), 3)
    assert (
        search_tree(build_tree(points), points, query, top_k, same_label=False)
        <= leaves * LEAF_CAPACITY
    )


def test_triplets_are_independent_of_shard_and_block_layout(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TASK_CELLS", 100_000)
    rows = [*generate_edge_case_embeddings(), (0, [9.0], -1)]
    triplets_df = mine_hard_negatives(
        create_embeddings_df(spark, rows),
        F.col("vec_id") % 5 == 0,
        2,
        4,
        window_percent=(0, 100),
    )
    expected = brute_force.hard_negatives(
        rows, every=5, positives=2, negatives=4, window=(0, 100)
    )
    assert len(expected) > 500 and to_multiset(triplets_df) == to_multiset(expected)


def test_score_window_is_inclusive_and_empty_for_positives_scoring_below_zero(spark):
    scores = {
        1: (100, 0),
        2: (-10, 0),
        3: (96, 1),
        4: (95, 1),
        5: (50, 1),
        6: (49, 1),
        7: (-7, 1),
        8: (1e30, 0),
    }
    rows = [
        (0, [1], 0),
        *((vec_id, [score], label) for vec_id, (score, label) in scores.items()),
    ]
    triplets_df = mine_hard_negatives(
        create_embeddings_df(spark, rows), F.col("vec_id") == 0, scale=1
    )
    assert to_multiset(triplets_df) == to_multiset(
        [(0, 1, 1, 4, 100, 95), (0, 1, 2, 5, 100, 50)]
    )


def test_heavily_duplicated_vector_does_not_skew_shards(spark):
    rng = random.Random(3)
    rows = [
        (i, rng.randrange(5), [rng.randrange(99), 1]) if i % 3 else (i, 2, [7, 7])
        for i in range(6000)
    ]
    index = VectorIndex.build(
        spark.createDataFrame(rows, "vec_id long, label long, vector array<long>"),
        shards=12,
    )
    shard_sizes = [size for _, size in index.points.groupBy("shard").count().collect()]
    assert sum(shard_sizes) == 6000 and max(shard_sizes) < 800


def test_later_search_waves_prune_candidates_using_earlier_results(spark, monkeypatch):
    def spy_search_wave(*args, original=VectorIndex._search_wave):
        candidates_df = original(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(VectorIndex, "_search_wave", spy_search_wave)
    monkeypatch.setattr(hard_negatives, "TASK_CELLS", 1000)
    rng, candidate_counts = random.Random(4), []
    rows = [
        (vec_id, [rng.gauss(0, 1) for _ in range(24)], rng.randrange(2))
        for vec_id in range(1500)
    ]
    triplets_df = mine_hard_negatives(
        create_embeddings_df(spark, rows),
        F.col("vec_id") % 50 == 0,
        1,
        3,
        window_percent=(0, 95),
    )
    assert to_multiset(triplets_df) == to_multiset(
        brute_force.hard_negatives(rows, positives=1, window=(0, 95))
    )
    # Searching the 60 shards independently would return 120 rows for each of the 30 anchors.
    assert sum(candidate_counts) < 50 * 30


def test_rejects_score_window_above_100_percent(spark):
    with pytest.raises(ValueError, match="window_percent"):
        mine_hard_negatives(
            create_embeddings_df(spark, []), F.lit(True), window_percent=(50, 120)
        )

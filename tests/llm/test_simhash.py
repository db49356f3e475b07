"""Tests for the grid range join, connected components and SimHash near-duplicate removal."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparecast.llm import simhash
from sparecast.llm.components import connected_components, unconnected_pairs
from sparecast.llm.simhash import (
    CountGrids,
    drop_near_duplicates,
    compute_fingerprints,
    link_fingerprints,
)
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, create_documents_df, generate_text


def flip_bits(value: int, bits) -> int:
    """Flip the given bit positions and return the result as a signed 64-bit integer."""
    return ((value ^ sum(1 << bit for bit in bits)) + 2**63) % 2**64 - 2**63


@settings(deadline=None)
@given(
    st.integers(-(2**63), 2**63 - 1),
    st.sets(st.integers(0, 63), min_size=1, max_size=12),
    st.sampled_from([2, 4, 8]),
)
def test_points_within_manhattan_distance_share_a_cell(value, bits, segment_bits):
    pair = np.array([value, flip_bits(value, bits)])
    distance = int(abs(np.subtract(*CountGrids(0, segment_bits).embed(pair))).sum())
    assert distance <= len(bits)
    entries = CountGrids(distance, segment_bits).enter_cells(
        [pa.record_batch({"fingerprint": pair})]
    )
    cells = pa.Table.from_batches(entries)["cell"]
    assert len(cells.unique()) < len(cells)


def test_unrelated_fingerprints_rarely_share_a_cell():
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    entries = pa.Table.from_batches(
        CountGrids().enter_cells([pa.record_batch({"fingerprint": fingerprints})])
    )
    _, cell_sizes = np.unique(entries["cell"], return_counts=True)
    assert (cell_sizes * (cell_sizes - 1)).sum() < len(fingerprints) ** 2 / 300_000


@pytest.mark.parametrize(
    ("grids", "block_points"),
    [(CountGrids(), 1000), (CountGrids(), 7), (CountGrids(6, 8), 40)],
)
def test_link_fingerprints_yields_same_components_as_brute_force(
    spark, grids, block_points
):
    rng = random.Random(3)
    centres = [0, -1, *(rng.getrandbits(64) for _ in range(4))]
    fingerprints = {
        flip_bits(rng.choice(centres), rng.sample(range(64), rng.randrange(2, 9)))
        for _ in range(600)
    }
    edges = link_fingerprints(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"),
        grids,
        block_points,
    ).collect()
    pairs_in_range = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= grids.max_distance
    ]
    expected = brute_force.find_connected_components(fingerprints, pairs_in_range)
    assert brute_force.find_connected_components(fingerprints, edges) == expected
    assert len(centres) < len(set(expected.values())) < len(fingerprints)


@settings(deadline=None)
@given(
    st.sets(st.tuples(st.integers(0, 3), st.integers(0, 11))),
    st.lists(st.integers(0, 4), min_size=12, max_size=12),
)
def test_yields_each_unconnected_pair_once_per_group(members, roots):
    groups, nodes = np.array([*members], int).reshape(-1, 2).T
    candidate_pairs = [
        sorted(pair)
        for pairs in unconnected_pairs(groups, nodes, np.array(roots))
        for pair in pairs.T
    ]
    same_group_pairs = [
        (a, b)
        for (group_a, a), (group_b, b) in combinations(sorted(members), 2)
        if group_a == group_b
    ]
    assert to_multiset(candidate_pairs) == to_multiset(
        (a, b) for a, b in same_group_pairs if roots[a] != roots[b]
    )


def test_links_dense_cluster_among_outliers_with_few_comparisons(monkeypatch):
    def spy_unconnected_pairs(*arrays):
        for pairs in unconnected_pairs(*arrays):
            pair_counts.append(pairs.shape[1])
            yield pairs

    monkeypatch.setattr(simhash, "unconnected_pairs", spy_unconnected_pairs)
    rng, pair_counts = random.Random(5), []
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 16)
    cluster = {
        flip_bits(centre, rng.sample(variable_bits, rng.randrange(3, 7)))
        for _ in range(2500)
    }
    fingerprints = [*cluster, *(flip_bits(rng.getrandbits(64), []) for _ in range(10))]
    tile = pa.record_batch(
        {
            "cell": [0] * len(fingerprints),
            "tile": [0] * len(fingerprints),
            "fingerprint": fingerprints,
        }
    )
    (edges,) = CountGrids().link_in_tiles([tile])
    assert to_multiset(zip(*edges.to_pydict().values())) == to_multiset(
        (member, min(cluster)) for member in cluster - {min(cluster)}
    )
    assert sum(pair_counts) < 50 * len(fingerprints)


def test_long_chain_and_large_star_graphs_each_resolve_to_one_root(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(1000, 4000))]
    roots_df = connected_components(
        spark.createDataFrame(
            [sorted(edge)[::-1] for edge in edges], "high long, low long"
        )
    )
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert to_multiset(roots_df) == to_multiset(
        item for item in expected.items() if item[0] != item[1]
    )


def test_fingerprints_handle_short_texts_ties_and_unusual_whitespace(spark):
    texts = ["One", "one\vTWO\fthree", "a b c", "É é x y", " \n", "x " * 70_000 + "y"]
    rows = compute_fingerprints(
        create_documents_df(spark, list(enumerate(texts))), shingle_words=2
    ).collect()
    expected = {
        doc_id: brute_force.simhash(text, 2) for doc_id, text in enumerate(texts)
    }
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == expected


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    first, second, third = (
        generate_text(random.Random(seed), 900) for seed in range(3)
    )
    expected_rows = [
        (1, first, "a"),
        (1, second, "a"),
        (None, third, "a"),
        (5, None, "a"),
    ]
    duplicate_rows = [
        (1, first, "b"),
        expected_rows[0],
        expected_rows[2],
        (2, first.upper() + " more"),
        (None, second),
        (6, " "),
    ]
    schema = "doc_id long, text string, source string"
    deduplicated_df = drop_near_duplicates(
        create_documents_df(
            spark, [(*row, "a")[:3] for row in duplicate_rows + expected_rows], schema
        )
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        create_documents_df(spark, expected_rows, schema)
    )

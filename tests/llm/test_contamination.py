"""Tests for detecting benchmark contamination in training documents."""

from __future__ import annotations

import random

import pytest

from sparecast.llm import contamination, frames
from sparecast.llm.contamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, create_documents_df

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    ("window", "gram", "bitmap_words"), [(13, 8, 1 << 16), (6, 1, 1), (5, 5, 64)]
)
def test_finds_all_shared_windows_for_any_ngram_and_bitmap_size(
    spark, monkeypatch, window, gram, bitmap_words
):
    monkeypatch.setattr(contamination, "_MAX_BITMAP_WORDS", bitmap_words)
    rng = random.Random(window)
    # The last two words collide: they differ only in a character that the word hash ignores.
    words = ["No,", "no", "É", "beginning1theending", "beginning2theending"]
    docs = [
        (doc_id % 25, " ".join(rng.choices(words, k=rng.randrange(80))))
        for doc_id in range(30)
    ]
    items = [
        (item_id % 9, " ".join(text.split()[3 : 7 + item_id]))
        for item_id, (_, text) in enumerate(docs[:20])
    ]
    docs += [(None, docs[12][1]), docs[15], (40, None), (41, ""), (42, "no " * 5000)]
    items += [(None, docs[25][1]), (20, None), (21, "?!"), (22, "NO " * 14)]

    results = find_contamination(
        create_documents_df(spark, docs),
        create_documents_df(spark, items, ITEMS_SCHEMA),
        window,
        gram,
    ).collect()
    hit_positions = [[i for span in row.spans for i in range(*span)] for row in results]
    actual = [
        (row.doc_id, row.n_words, positions, row.item_ids)
        for row, positions in zip(results, hit_positions)
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force.compute_contamination(docs, items, window)
    )
    assert all(
        prev.end < curr.start
        for row in results
        for prev, curr in zip(row.spans, row.spans[1:])
    )


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_drops_documents_with_at_least_five_percent_overlap(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    item_words = [f"w{i}" for i in range(13)]
    contaminated_rows = [
        (doc_id, " ".join(item_words) + " x" * 247) for doc_id in (1, 1, None)
    ]
    clean_rows = [
        (1, " ".join(item_words) + " x" * 248),
        (2, " ".join(item_words[:12])),
        (None, None),
    ]
    filtered_df = drop_contaminated(
        create_documents_df(spark, contaminated_rows + clean_rows),
        create_documents_df(spark, [(7, " ".join(item_words))], ITEMS_SCHEMA),
    )
    assert to_multiset(filtered_df) == to_multiset(
        create_documents_df(spark, clean_rows)
    )


def test_empty_benchmark_flags_no_contamination(spark):
    (row,) = find_contamination(
        create_documents_df(spark, [(1, "two words")]),
        create_documents_df(spark, [], ITEMS_SCHEMA),
    ).collect()
    assert (row.n_words, row.n_hit, row.spans, row.item_ids, row.contaminated) == (
        2,
        0,
        [],
        [],
        False,
    )

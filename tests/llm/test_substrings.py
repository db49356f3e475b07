"""Tests for winnowing, the column-wise Burrows-Wheeler transform and the substring deduplication built on them."""

from __future__ import annotations

import os
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparecast.llm import substrings
from sparecast.llm.arrays import flatten_texts, concat_ranges
from sparecast.llm.bwt import build_transform, prefix_classes
from sparecast.llm.substrings import remove_repeated_substrings
from sparecast.llm.winnowing import winnow
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, create_documents_df, generate_text

corpus_strategy = st.lists(
    st.text("ab\0é", min_size=3, max_size=12).map(str.encode), min_size=1, max_size=12
)


@settings(deadline=None, max_examples=60)
@given(corpus_strategy, st.sampled_from([1, 3, 16, 1000]))
def test_bwt_matches_naive_suffix_sort_for_any_block_size(
    tmp_path_factory, strings, block_rows
):
    temp_dir, strings = tmp_path_factory.mktemp("passes"), sorted(
        strings, key=len, reverse=True
    )
    suffixes = sorted(
        (text[offset:], text_index, offset)
        for text_index, text in enumerate(strings)
        for offset in range(len(text) + 1)
    )
    data, bounds = flatten_texts(pa.array(strings))
    transform = build_transform(data, bounds, str(temp_dir), block_rows)

    assert list(transform.symbol) == [
        strings[text_index][offset - 1] + 1 if offset else 0
        for _, text_index, offset in suffixes
    ]
    adjacent_suffixes = zip([(b"",), *suffixes], suffixes)
    assert list(transform.common) == [
        len(os.path.commonprefix([previous[0], current[0]]))
        for previous, current in adjacent_suffixes
    ]
    windows = [
        text[offset : offset + 3] for text in strings for offset in range(len(text) - 2)
    ]
    classes = prefix_classes(transform, np.diff(bounds), 3)
    assert (
        len(set(zip(windows, classes, strict=True)))
        == len(set(windows))
        == len(set(classes))
    )
    assert not list(temp_dir.iterdir())


@pytest.mark.parametrize(("gram", "window"), [(1, 1), (3, 3), (3, 7), (5, 12)])
def test_winnowing_covers_each_window_once_with_consistent_labels(gram, window):
    rng = random.Random(1)
    texts = [
        bytes(rng.choices(b"ab", k=size))
        for size in (0, 5, 40_000, 0, 2, 30_000, 12, 11, 0)
    ]
    data, bounds = flatten_texts(pa.array(texts))
    runs = winnow(data, bounds, gram, window).cut(4)
    starts = concat_ranges(runs.start, runs.end - runs.start)
    labels = np.repeat(runs.label, runs.end - runs.start)
    assert list(starts) == [
        offset
        for start, end in zip(bounds, bounds[1:])
        for offset in range(start, end - window + 1)
    ]
    contents = [data[offset : offset + window].tobytes() for offset in starts]
    assert len(set(zip(contents, labels))) == len(set(contents))


@pytest.mark.parametrize(
    ("width", "copies"), [(50, 50), (50, 2000), (7, 2000), (1, 50), (254, 1000)]
)
def test_result_is_independent_of_chunking_and_partitioning(
    spark, monkeypatch, width, copies
):
    for limit_name in ("CHUNK_BYTES", "BUCKET_BYTES"):
        monkeypatch.setattr(substrings, limit_name, (20 * copies, 80 * copies))
    monkeypatch.setattr(substrings, "COLLECTION_PIECES", 150)
    monkeypatch.setattr(substrings, "_CHUNKS_PER_STOP", 2)
    rng = random.Random(width)
    shared_text = generate_text(rng, 300, "de")
    passages = (
        shared_text[rng.randrange(1000) :][: rng.randrange(600)] for _ in range(50)
    )
    rows = [
        (rng.randrange(-5, 40), generate_text(rng, 8) + passage + generate_text(rng, 8))
        for passage in passages
    ]
    rows += [
        (
            100 + i,
            generate_text(rng, 4, "el") + shared_text[:width] + generate_text(rng, 4),
        )
        for i in range(copies)
    ]
    rows += [rows[0], (None, shared_text), (50, None), (51, "")]
    rows += [(52, "a" * 3000), (53, "ab" * 200 + "a" * 300), (54, "ba" * 99)]
    cleaned_df = remove_repeated_substrings(create_documents_df(spark, rows), width)
    assert to_multiset(cleaned_df) == to_multiset(
        brute_force.without_repeated_substrings(rows, width)
    )


def test_match_must_reach_minimum_length_within_one_earlier_document(spark):
    source_text = generate_text(random.Random(2), 60)
    texts = [
        source_text[:49],
        source_text[49:120],
        source_text[:98],
        f"<{source_text[70:120]}>",
        source_text[150:210] * 2,
    ]
    cleaned_rows = remove_repeated_substrings(
        create_documents_df(spark, list(enumerate(texts, 1)))
    ).collect()
    removed_spans = {
        row.doc_id: [tuple(span) for span in row.removed] for row in cleaned_rows
    }
    assert removed_spans == {1: [], 2: [], 3: [], 4: [(1, 51)], 5: []}


def test_duplicate_rows_are_processed_once_and_preserved_in_output(spark, monkeypatch):
    def spy_clean_distinct(docs_df, *args, original=substrings._clean_distinct):
        assert to_multiset(docs_df.select("doc_id", "text")) == to_multiset(set(rows))
        return original(docs_df, *args)

    monkeypatch.setattr(substrings, "_clean_distinct", spy_clean_distinct)
    shared_text = generate_text(random.Random(3), 40)
    rows = [(3, shared_text), (2, "other")] + [
        (1, shared_text),
        (2, f"<{shared_text}>"),
        (None, shared_text),
        (None, None),
        (4, ""),
    ] * 200
    cleaned_df = remove_repeated_substrings(create_documents_df(spark, rows))
    assert to_multiset(cleaned_df) == to_multiset(
        brute_force.without_repeated_substrings(rows, 50)
    )


def test_segments_of_a_frequent_line_scale_linearly_without_skew(spark, monkeypatch):
    def spy_by_route(segments_df, num_tasks, original=substrings._by_route):
        distinct_df = original(segments_df, num_tasks)
        route_sizes = [
            size for _, size in distinct_df.groupBy("route").count().collect()
        ]
        run_stats.append((segments_df.count(), max(route_sizes)))
        return distinct_df

    monkeypatch.setattr(substrings, "_by_route", spy_by_route)
    rng, run_stats = random.Random(4), []
    line = generate_text(rng, 25)
    words = ["".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(20_000)]
    rows = [
        (doc_id, f"\n{line}\n".join(" ".join(rng.sample(words, 8)) for _ in range(2)))
        for doc_id in range(5000)
    ]
    for input_rows in (rows[:1000], rows):
        cleaned_df = remove_repeated_substrings(create_documents_df(spark, input_rows))
        assert to_multiset(cleaned_df) == to_multiset(
            brute_force.without_repeated_substrings(input_rows, 50)
        )
    (small_run_count, _), (large_run_count, max_route_size) = run_stats
    assert (
        large_run_count == pytest.approx(5 * small_run_count, rel=0.2)
        and max_route_size < 1000
    )

"""Tests for removing duplicate runs of lines."""

from __future__ import annotations

import random

import pytest

from sparecast.llm import lines
from sparecast.llm.lines import (
    line_digests,
    line_fingerprints,
    remove_repeated_lines,
    match_originals,
    find_duplicate_runs,
)
from tests.llm import brute_force
from tests.llm.corpora import CLASHING_COLUMNS, to_multiset, create_documents_df


@pytest.mark.parametrize(("min_lines", "window"), [(1, 4), (2, 4), (4, 6), (5, 4)])
def test_removes_exactly_the_duplicate_runs_of_at_least_min_lines(
    spark, min_lines, window
):
    rng = random.Random(min_lines)
    texts = [
        "\n".join(
            rng.choices(["a", " a\r", "b", "c", "d", "", "\t"], k=rng.randrange(40))
        )
        for _ in range(40)
    ]
    cleaned_df = remove_repeated_lines(
        create_documents_df(spark, list(enumerate(texts))), min_lines, window=window
    )
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(
        enumerate(brute_force.without_repeated_lines(texts, min_lines))
    )


def test_preserves_columns_and_updates_character_counts(spark):
    rows = [
        (1, "a\nb\nc", 5),
        (1, "a\nb\nc", 5),
        (2, "é\na\n\nb\nc\nz", 10),
        (None, "a\nb\nc", 5),
        (3, None, None),
    ]
    docs_df = create_documents_df(spark, rows, "doc_id long, text string, n_chars long")
    cleaned_df = remove_repeated_lines(docs_df)
    assert cleaned_df.columns == [*docs_df.columns, "n_lines", "n_lines_removed"]
    expected = [(1, "a\nb\nc", 5, 3, 0)] * 2 + [
        (2, "é\nz", 3, 6, 4),
        (None, "", 0, 3, 3),
        (3, None, None, 0, 0),
    ]
    assert to_multiset(cleaned_df) == to_multiset(
        (*row[:3], *["extra"] * len(CLASHING_COLUMNS), *row[3:]) for row in expected
    )


def test_long_text_is_winnowed_by_half_and_deduplicated(spark):
    text = "\n".join(map(str, range(50_000)))
    assert (
        24_000
        < line_fingerprints(
            line_digests(create_documents_df(spark, [(1, text)])), 3
        ).count()
        < 26_000
    )
    assert (
        remove_repeated_lines(create_documents_df(spark, [(1, f"{text}\n{text}")]))
        .first()
        .text
        == text
    )


def test_finds_entire_duplicate_run_from_sparse_fingerprints(spark):
    run = "\n".join(f"line {number}" for number in range(200))
    digests_df = line_digests(
        create_documents_df(spark, [(1, f"a\n{run}\nb"), (2, f"c\nd\n{run}\ne")])
    )
    assert line_fingerprints(digests_df, 4).filter("doc_id = 2").count() < 100
    actual = {
        (row.doc_id, number)
        for row in find_duplicate_runs(digests_df, 4).collect()
        for number in row.numbers
    }
    assert actual == {(2, number) for number in range(2, 202)}


def test_fingerprint_collisions_do_not_remove_lines(spark, monkeypatch):
    monkeypatch.setattr(lines, "FINGERPRINT_BYTES", 0)
    rows = [
        (doc_id, "\n".join(f"line {doc_id} {number}" for number in range(30)))
        for doc_id in range(30)
    ]
    assert to_multiset(
        remove_repeated_lines(create_documents_df(spark, rows), min_lines=1).select(
            "doc_id", "text"
        )
    ) == to_multiset(rows)


def test_matches_only_originals_containing_all_cleaned_lines(spark):
    original_rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "a\nb"),
        (3, "same"),
        (4, "a\nb"),
        (4, "a\nc"),
        (None, "a\nb"),
    ]
    cleaned_rows = [
        (1, "a\nc"),
        (2, "a\nother"),
        (3, "same"),
        (4, "a"),
        (None, "a"),
        (5, "a"),
    ]
    matched_df = match_originals(
        create_documents_df(spark, cleaned_rows),
        create_documents_df(spark, original_rows),
    )
    assert [row.doc_id for row in matched_df.collect()] == [1]

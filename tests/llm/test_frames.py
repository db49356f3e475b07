"""Tests for indexing duplicate rows and handling name collisions with result columns."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from sparecast.llm import frames
from sparecast.llm.frames import with_duplicate_index
from sparecast.llm.language import identify_language, train_language_model
from sparecast.llm.lines import remove_repeated_lines
from sparecast.llm.personal_data import find_personal_data
from tests.llm.corpora import RESULT_COLUMNS, to_multiset, create_documents_df

DOCS_SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize(
    "limit", [0, 1000], ids=["shuffled and sliced", "broadcast and whole"]
)
def test_duplicate_index_is_contiguous_and_preserves_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", limit)
    monkeypatch.setattr(
        frames, "running_totals", partial(frames.running_totals, max_rows=limit)
    )
    rows = [(None, None, None)] * 300 + [
        (1, "a", "web"),
        (1, "a", "books"),
        (1, "b", "web"),
        (2, "a", "web"),
    ]
    docs_df = create_documents_df(spark, rows, DOCS_SCHEMA)
    indexed_rows = with_duplicate_index(docs_df, "number").collect()
    expected = [
        *((None, None, n) for n in range(300)),
        (1, "a", 0),
        (1, "a", 1),
        (1, "b", None),
        (2, "a", None),
    ]
    assert to_multiset(
        (row.doc_id, row.text, row.number) for row in indexed_rows
    ) == to_multiset(expected)
    assert to_multiset(row[:-1] for row in indexed_rows) == to_multiset(docs_df)


@pytest.mark.parametrize(
    ("operator", "results"),
    [
        (remove_repeated_lines, {"n_lines", "n_lines_removed"}),
        (
            lambda docs_df: identify_language(docs_df, train_language_model(docs_df)),
            {"lang_pred", "score"},
        ),
        (find_personal_data, {"spans"}),
    ],
    ids=["lines", "language", "personal data"],
)
def test_operator_overwrites_only_its_own_result_columns(spark, operator, results):
    docs_df = create_documents_df(
        spark, [(1, "some text", "en")], "doc_id long, text string, lang string"
    )
    row = operator(
        docs_df.withColumns(dict.fromkeys(RESULT_COLUMNS, F.lit("extra")))
    ).first()
    assert {name for name in RESULT_COLUMNS if row[name] != "extra"} == results

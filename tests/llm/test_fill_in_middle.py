"""Tests for the fill-in-the-middle (FIM) transformation and its inverse."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import astuple

import pytest

from sparecast.llm.fill_in_middle import Sentinels, fill_in_middle, restored_text
from tests.llm import brute_force
from tests.llm.corpora import CLASHING_COLUMNS, to_multiset, create_documents_df

RESULT_COLUMNS = ["n_code_points", "form", "prefix_chars", "middle_chars", "output"]


@pytest.mark.parametrize(
    "sentinels",
    [Sentinels(), Sentinels("<|before|>", "‸", "[after]")],
    ids=["short", "long"],
)
def test_outputs_match_reference_and_round_trip(spark, sentinels):
    # Mix sentinel fragments with characters of every UTF-8 byte length.
    rng = random.Random(1)
    fragments = [*"a<>PSM\0\né€😀", "<P", "S>", "é", "[after", "]"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    texts += ["<", "P>", "<S>", "a‸", None, "é😀a" * 400_000, "b" * 700_000]
    rows = [
        *enumerate(texts, -50),
        (7, texts[57]),
        (None, "no id"),
        (2**63 - 1, "the largest id"),
    ]
    fim_df = fill_in_middle(
        create_documents_df(spark, rows), seed=5, sentinels=sentinels
    )
    actual_df = fim_df.select(
        "doc_id", *RESULT_COLUMNS, restored_text(sentinels=sentinels)
    )
    tokens = astuple(sentinels)
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, *brute_force.apply_fill_in_middle(doc_id, text, 5, tokens), text or "")
        for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("unit", "pattern"), [("word", r"(?a)\S+\s*|\s+"), ("line", r".+\n?|\n")]
)
def test_word_and_line_splits_match_reference_and_round_trip(spark, unit, pattern):
    rng = random.Random(2)
    fragments = [*"aé😀 \t\n\xa0", "\r\n", "word"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(2000)]
    rows = list(enumerate([*texts, None, "é line\n" * 100_000, "b" * 400_000]))
    actual_df = fill_in_middle(create_documents_df(spark, rows), unit=unit).select(
        "doc_id", *RESULT_COLUMNS, restored_text()
    )
    assert to_multiset(actual_df) == to_multiset(
        (
            doc_id,
            *brute_force.apply_fill_in_middle(doc_id, text, unit=pattern),
            text or "",
        )
        for doc_id, text in rows
    )


@pytest.mark.parametrize(("rate", "spm"), [(0, 50), (50, 50), (100, 0), (100, 100)])
def test_forms_are_sampled_at_configured_rates(spark, rate, spm):
    docs_df = create_documents_df(
        spark, [(doc_id, "some text") for doc_id in range(2000)]
    )
    form_counts = Counter(
        form for (form,) in fill_in_middle(docs_df, rate, spm).select("form").collect()
    )
    assert form_counts["plain"] == pytest.approx(20 * (100 - rate), rel=0.1)
    assert form_counts["spm"] == pytest.approx(rate * spm / 5, rel=0.1)


def test_output_not_matching_its_form_restores_to_null(spark):
    # These outputs are synthetic and deliberately corrupted.
    cases = {
        ("<P>a<S>c<M>b", "psm"): "abc",
        ("<P>a<S>c<M>b", "spm"): None,
        ("<S>c<P>a<M>b", "spm"): "abc",
        ("<S>c<P>a<M>b", "other"): None,
        ("<P>a<S>c", "psm"): None,
        ("x<P>a<S>c<M>b", "psm"): None,
        ("<P>a<S>c<M>b<M>", "psm"): None,
        ("<P><S><M>", "psm"): "",
        ("<P>a", "plain"): "<P>a",
        (None, "plain"): "",
        ("a", None): None,
    }
    outputs_df = create_documents_df(
        spark, list(cases), "output string, form string"
    ).coalesce(1)
    assert [text for (text,) in outputs_df.select(restored_text()).collect()] == list(
        cases.values()
    )


def test_overwrites_only_result_columns(spark):
    docs_df = create_documents_df(
        spark, [(1, "text", "stale")], "doc_id long, text string, form string"
    )
    fim_df = fill_in_middle(docs_df, rate_percent=0)
    assert set(fim_df.columns) == {*docs_df.columns, *RESULT_COLUMNS}
    assert fim_df.first()[: len(docs_df.columns)] == (
        1,
        "text",
        "plain",
        *["extra"] * len(CLASHING_COLUMNS),
    )


@pytest.mark.parametrize(
    "marks",
    [("<a>", "<a>", "<b>"), ("", "m", "s"), ("||", "m", "s"), ("ab", "bc", "s")],
    ids=str,
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="told apart"):
        Sentinels(*marks)


def test_parquet_input_can_be_filtered_on_result_columns(spark, tmp_path):
    create_documents_df(spark, [(1, "<P>"), (2, "some text")]).write.parquet(
        f"{tmp_path}/docs"
    )
    fim_df = fill_in_middle(
        spark.read.parquet(f"{tmp_path}/docs").repartition(2), rate_percent=100
    )
    assert to_multiset(
        fim_df.filter("form != 'plain'").select("doc_id", restored_text())
    ) == to_multiset([(2, "some text")])

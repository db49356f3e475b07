"""Tests for naive Bayes language identification."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest

from sparecast.llm import language
from sparecast.llm.language import (
    NgramFeatures,
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from sparecast.llm.queries import (
    corpus_language_model,
    is_held_out,
    language_id,
    read_table,
)
from tests.llm.corpora import (
    SYLLABLES,
    to_multiset,
    create_documents_df,
    generate_text,
    read_rows,
)

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(1)
    return [
        (doc_id, generate_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return train_language_model(
        create_documents_df(spark, labelled, LABELLED_DOCS_SCHEMA)
    )


def test_scores_match_reference_naive_bayes(spark):
    def get_ngrams(text):
        padded = " " + "".join(
            f"{word} " for word in re.findall(r"[^\W\d]+", text.lower())
        )
        return [
            padded[i : i + size]
            for size in (1, 2)
            for i in range(len(padded) - size + 1)
        ]

    rows = [(1, "Ab, ba ÉA", "x"), (2, "aab", "x"), (3, "bb 12 cb", "y")]
    rows += [(4, "cc", None), (5, None, "z"), (6, "1", "z")]
    counts = {
        label: Counter(
            ngram
            for _, text, lang in rows
            if lang == label
            for ngram in get_ngrams(text)
        )
        for label in "xy"
    }
    vocab = set(counts["x"] | counts["y"])

    def compute_likelihood(text, label):
        total = counts[label].total() + 0.1 * len(vocab)
        return (
            math.prod(
                (counts[label][ngram] + 0.1) / total
                for ngram in get_ngrams(text)
                if ngram in vocab
            )
            ** 0.5
        )

    model = train_language_model(
        create_documents_df(spark, rows, LABELLED_DOCS_SCHEMA),
        NgramFeatures(longest=2, bits=20),
    )
    for row in identify_language(
        create_documents_df(spark, list(enumerate(["ab", "cb!", "é b", "q"]))), model
    ).collect():
        joint = {
            "x": 2 * compute_likelihood(row.text, "x"),
            "y": compute_likelihood(row.text, "y"),
        }
        coverage = mean(
            ngram in vocab for ngram in get_ngrams(row.text) if len(ngram) == 1
        )
        assert row.lang_pred == max(joint, key=joint.get)
        assert row.score == pytest.approx(
            coverage * max(joint.values()) / sum(joint.values())
        )


def test_classifies_long_text_without_truncation(spark, model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 20_000, 'en')} {generate_text(rng, 90_000, 'de')} {generate_text(rng, 20_000, 'en')}"
    rows = [(1, "αβ"), (2, text), (3, "thing")]
    assert [
        row.lang_pred
        for row in identify_language(create_documents_df(spark, rows), model).collect()
    ] == ["el", "de", "en"]


def test_filters_out_texts_without_letters_or_in_unknown_script(spark, model):
    valid_rows = [(1, "thing on"), (1, "thing on"), (None, "schung")]
    docs_df = create_documents_df(
        spark, [*valid_rows, (2, None), (3, ""), (4, "12 € 😀"), (5, "漢字")]
    )
    assert to_multiset(filter_by_language_score(docs_df, model)) == to_multiset(
        create_documents_df(spark, valid_rows)
    )


def test_tie_predicts_first_label_and_empty_model_predicts_undetermined(spark):
    for rows, expected in (
        ([(1, "a", "y"), (2, "a", "x")], ("x", 0.5)),
        ([], ("und", 0)),
    ):
        model = train_language_model(
            create_documents_df(spark, rows, LABELLED_DOCS_SCHEMA)
        )
        assert (
            identify_language(create_documents_df(spark, [(1, "a")]), model).first()[
                -2:
            ]
            == expected
        )


def test_excludes_held_out_documents_from_training(spark, labelled):
    held_out_ids = {
        row.doc_id
        for row in create_documents_df(spark, labelled, LABELLED_DOCS_SCHEMA)
        .filter(is_held_out())
        .collect()
    }
    altered_rows = [
        (row[0], "other words", "xx") if row[0] in held_out_ids else row
        for row in labelled
    ]
    baseline_model, altered_model = (
        corpus_language_model(create_documents_df(spark, rows, LABELLED_DOCS_SCHEMA))
        for rows in (labelled, altered_rows)
    )
    assert held_out_ids and baseline_model.languages == altered_model.languages
    assert (baseline_model.log_probabilities == altered_model.log_probabilities).all()


def test_query_matches_reference_naive_bayes_with_same_hash_buckets(spark, sample_data):
    def hash_ngrams(text):
        padded = " " + "".join(
            f"{word} " for word in re.findall(r"[a-z\x80-\U0010FFFF]+", text.lower())
        )
        for i in range(len(padded)):
            hash_value = 0
            for size, character in enumerate(padded[i : i + 4], 1):
                hash_value = (
                    ((hash_value ^ hash_value >> 15) + ord(character))
                    * 0x9E3779B1
                    % 2**32
                )
                yield size, hash_value >> 14

    data_dir = str(sample_data / "sf0.001")
    docs = [
        row
        for row in read_rows(data_dir, "documents", "doc_id", "text", "lang")
        if any(map(str.isalpha, row[1]))
    ]
    ngrams_by_doc = {doc_id: Counter(hash_ngrams(text)) for doc_id, text, _ in docs}
    counts, priors = defaultdict(Counter), Counter()
    for doc_id, _, lang in docs:
        if lang and zlib.crc32(b"%d" % doc_id) % 4 != 2:
            priors[lang] += 1
            counts[lang].update(
                bucket for _, bucket in ngrams_by_doc[doc_id].elements()
            )
    vocab = set().union(*counts.values())
    totals = {
        lang: lang_counts.total() + 0.1 * len(vocab)
        for lang, lang_counts in counts.items()
    }

    model = corpus_language_model(read_table(spark, data_dir, "documents"))
    expected = np.zeros_like(model.log_probabilities)
    for bucket in vocab:
        expected[bucket] = [
            math.log((counts[lang][bucket] + 0.1) / totals[lang])
            for lang in model.languages
        ]
    np.testing.assert_allclose(model.log_probabilities, expected, rtol=1e-5)

    predicted = {row.doc_id: row for row in language_id(spark, data_dir).collect()}
    for doc_id, doc_ngrams in ngrams_by_doc.items():
        log_likelihood = sum(
            n * expected[bucket].astype(float) for (_, bucket), n in doc_ngrams.items()
        )
        log_joint = log_likelihood / 4 + np.log(
            [priors[lang] for lang in model.languages]
        )
        coverage = mean(
            bucket in vocab for size, bucket in doc_ngrams.elements() if size == 1
        )
        assert predicted[doc_id].lang_pred == model.languages[log_joint.argmax()]
        assert predicted[doc_id].score == pytest.approx(
            coverage / np.exp(log_joint - log_joint.max()).sum(), rel=1e-4
        )


def test_300_languages_fit_within_model_size_limit(spark):
    rows = [
        (i, f"{chr(0x4E00 + i) * 5} and {chr(0x5E00 + i)}", f"l{i}") for i in range(300)
    ]
    docs_df = create_documents_df(spark, rows, LABELLED_DOCS_SCHEMA)
    model = train_language_model(docs_df)
    assert model.log_probabilities.size <= language.MAX_MODEL_CELLS
    assert all(
        row.lang_pred == row.lang for row in identify_language(docs_df, model).collect()
    )


def test_rejects_model_too_large_to_broadcast(spark, labelled, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 2 * language.MIN_BUCKETS)
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(create_documents_df(spark, labelled, LABELLED_DOCS_SCHEMA))

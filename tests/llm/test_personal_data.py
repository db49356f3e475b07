"""Finding and masking personal data. Every number, address and key here is made up or a published test value."""

from __future__ import annotations

import random

from sparecast.llm.personal_data import Recognizer, find_personal_data, masked_text
from sparecast.llm.queries import COUNTED_PII_TYPES
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df


def detect_and_mask_pii(spark, texts, **options):
    detected_df = find_personal_data(
        create_documents_df(spark, list(enumerate(texts))), **options
    )
    return detected_df.withColumn("masked", masked_text()).collect()


def test_non_backtracking_patterns_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        *"a_@.-+( )😀é",
        "b.c",
        "@d.e",
        "1",
        "00",
        "255",
        "256",
        "1.2.",
        "4111 1111",
        "1111",
        "+49 30",
        "0" * 13,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    rows = detect_and_mask_pii(spark, texts)
    assert {span.kind for row in rows for span in row.spans} == set(COUNTED_PII_TYPES)
    assert [[span[:3] for span in row.spans] for row in rows] == [
        brute_force.find_pii_spans(text) for text in texts
    ]


def test_validates_pattern_matches_with_checksums(spark):
    cases = {
        "4111-1111-1111-1111, 4111-1111-1111-1112": "[CARD], 4111-1111-1111-1112",
        "GB82WEST12345698765432 GB82WEST12345698765433": "[IBAN] GB82WEST12345698765433",
        "BE68 5390 0754 7034 BIC X": "[IBAN] BIC X",
        "😀 10.0.0.255 10.0.0.256 0010.0.0.1": "😀 [IP] 10.0.0.256 [IP]",
        "ann@10.0.0.1.example.org!": "[EMAIL]!",
        "Nothing but 42 words.": "Nothing but 42 words.",
        "": "",
        None: None,
    }
    assert [row.masked for row in detect_and_mask_pii(spark, cases)] == list(
        cases.values()
    )


def test_context_words_adjust_confidence_score(spark):
    card = "4111111111111111"
    texts = [
        card,
        f"My VISA: {card}",
        f"{card} is a serial",
        f"visa{' x' * 30} {card}",
        f"visage {card}",
    ]
    assert [row.spans[0].score for row in detect_and_mask_pii(spark, texts)] == [
        0.8,
        1.0,
        0.6,
        0.8,
        0.8,
    ]


def test_low_confidence_patterns_require_a_context_word(spark):
    cases = {
        "SSN 123-45-6789 or 666-45-6789": "SSN [SSN] or 666-45-6789",
        "Call (202) 555-0100": "Call [LOCAL_PHONE]",
        "Call +1 (202) 555-0100": "Call [PHONE]",
        'token = "0123456789abcdef0123456789"': 'token = "[SECRET]"',
        "123-45-6789, (202) 555-0100, 0123456789abcdef0123456789": None,
    }
    assert [row.masked for row in detect_and_mask_pii(spark, cases)] == [
        masked or text for text, masked in cases.items()
    ]


def test_context_window_extends_across_adjacent_matches(spark):
    key = "0123456789abcdef0123456789"
    cases = {
        "SSN 123-45-6789 and 234-56-7890": "SSN [SSN] and [SSN]",
        "123-45-6789 and 234-56-7890 (SSN)": "[SSN] and [SSN] (SSN)",
        "SSN 666-45-6789 or 234-56-7890": "SSN 666-45-6789 or [SSN]",
        "SSN" + " 123-45-6789," * 4: "SSN [SSN], [SSN], [SSN], 123-45-6789,",
        "Call (202) 555-0100 or (202) 555-0101": "Call [LOCAL_PHONE] or [LOCAL_PHONE]",
        f"token {key} {key}": "token [SECRET] [SECRET]",
    }
    assert [row.masked for row in detect_and_mask_pii(spark, cases)] == list(
        cases.values()
    )


def test_context_window_is_40_characters_per_side_at_any_offset(spark):
    cases = {}
    for offset in range(45):
        for distance in (40, 41):
            padding = "\n666-45-6789".ljust(distance - len("SSN"), "😀")
            cases[f"{'€' * offset}SSN{padding}123-45-6789"] = distance == 40
            cases[f"{'€' * offset}123-45-6789{padding}SSN"] = distance == 40
    assert [bool(row.spans) for row in detect_and_mask_pii(spark, cases)] == list(
        cases.values()
    )


def test_supports_custom_recognizers(spark):
    badge_recognizer = Recognizer(
        "badge", "#[a-z]+", "#", lambda match: match != "#none", 0.6, ()
    )
    assert (
        detect_and_mask_pii(spark, ["#none #ann"], recognizers=[badge_recognizer])[
            0
        ].masked
        == "#none [BADGE]"
    )


def test_long_texts_avoid_stack_overflow_and_quadratic_runtime(spark):
    adversarial_texts = [
        "1" * 500_000,
        "1 " * 250_000,
        "a" * 500_000 + "@",
        "+1" + " " * 500_000,
    ]
    *adversarial_rows, long_domain_row, many_emails_row = detect_and_mask_pii(
        spark, [*adversarial_texts, "a@b" + ".c" * 200_000, "é a@b.cd" * 30_000]
    )
    assert not any(row.spans for row in adversarial_rows)
    assert (
        long_domain_row.masked == "[EMAIL]"
        and many_emails_row.masked == "é [EMAIL]" * 30_000
    )


def test_physical_plan_has_no_python_udfs(spark):
    masked_df = find_personal_data(
        spark.range(9).selectExpr("string(id) AS text")
    ).select(masked_text())
    assert "Python" not in masked_df._jdf.queryExecution().executedPlan().toString()

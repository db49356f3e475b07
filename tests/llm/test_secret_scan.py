"""Tests for secret detection by regex rules and token efficiency. All keys and passwords are synthetic."""

from __future__ import annotations

import base64
import hashlib
import random
import string
import uuid

import pytest

from sparecast.llm.personal_data import masked_text
from sparecast.llm.secret_scan import (
    PASSWORD,
    RANDOM,
    Rule,
    TokenEfficiency,
    find_secrets,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    to_multiset,
    create_documents_df,
    generate_text,
)

ALPHANUMERIC = string.ascii_letters + string.digits


def spans(spark, texts, **options):
    spans_df = (
        find_secrets(create_documents_df(spark, list(enumerate(texts))), **options)
        .orderBy("doc_id")
        .select("spans")
    )
    return [[tuple(span[:3]) for span in row.spans] for row in spans_df.collect()]


def random_key(rng: random.Random, length: int, alphabet: str = ALPHANUMERIC) -> str:
    return "".join(rng.choices(alphabet, k=length))


def test_regex_rules_match_reference_implementation_on_random_input(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "APIKEY",
        "ſecret",
        "toKen",
        "AKIA",
        "0123abcd",
        "ABCDEFG",
        "x.y",
    ]
    fragments += [*"=:'\" \n😀é", " = ", '": "', "token=", "secret: "]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)
    ] + [None]
    expected = [brute_force.find_secret_spans(text) for text in texts]
    assert {kind for doc_spans in expected for kind, _, _ in doc_spans} == {
        "assign",
        "access",
        "hex",
    }
    assert [
        [span for span in doc_spans if span[0] != RANDOM]
        for doc_spans in spans(spark, texts)
    ] == expected


@pytest.mark.parametrize(
    ("alphabet", "length", "caught"),
    [
        pytest.param(ALPHANUMERIC, 20, 290, id="base62"),
        pytest.param(ALPHANUMERIC + "+/", 40, 290, id="base64"),
        pytest.param(ALPHANUMERIC[26:], 26, 290, id="base36"),
        # Lowercase-only keys tokenize most efficiently, so about 5% are misclassified as ordinary text.
        pytest.param(string.ascii_lowercase, 48, 280, id="letters"),
        pytest.param(string.ascii_lowercase, 24, 230, id="as short as a word"),
        pytest.param(string.ascii_uppercase, 24, 280, id="capitals"),
    ],
)
def test_detects_random_keys_without_a_keyword(spark, alphabet, length, caught):
    rng = random.Random(length)
    detected_spans = spans(
        spark, [f"😀 see {random_key(rng, length, alphabet)}." for _ in range(300)]
    )
    assert (
        sum(doc_spans == [(RANDOM, 6, 6 + length)] for doc_spans in detected_spans)
        >= caught
    )


def test_detects_passwords_with_special_characters_as_a_single_span(spark):
    rng, alphabet = random.Random(6), ALPHANUMERIC + "!@#$%^&*"
    passwords = [
        f"{random_key(rng, 6, alphabet)}q7#Z{random_key(rng, 6, alphabet)}"
        for _ in range(300)
    ]
    assert (
        spans(spark, [f"😀 use '{password}'." for password in passwords])
        == [[(PASSWORD, 7, 23)]] * 300
    )


def test_special_characters_and_long_words_cause_no_false_positives(spark):
    non_secrets = [
        "xK7qZ9vB2mW4@example.org",
        "Q3%20A1%2C%20b7%20Z9x",
        "%Y%m%d_%H%M%S_%f",
        "Research&Development2024",
        "Kraftfahrzeughaftpflichtversicherung arbeidsongeschiktheidsverzekering BUNDESVERFASSUNGSGERICHT",
        f"{string.ascii_letters}{string.digits}+/ {string.ascii_uppercase}234567",
        "aB1" + "!" * 300_000,
    ]
    assert not any(spans(spark, non_secrets, rules=()))


def test_ignores_digests_and_identifiers_despite_low_token_efficiency(spark):
    digest = hashlib.sha256(b"made up")
    non_secrets = [
        digest.hexdigest().upper(),
        hashlib.sha512(b"made up").hexdigest(),
        f"sha256-{base64.b64encode(digest.digest()).decode()}",
        f"data:image/png;base64,{base64.b64encode(digest.digest() * 9).decode()}",
        f"user_{uuid.UUID(bytes=digest.digest()[:16])}",
        "01HQX7ZK3VJ9W2TGB5NCR8DYMF",
        "SSL_OP_NO_TLS_1_2_X_Y",
    ]
    assert not any(
        spans(
            spark,
            [*non_secrets, f"org/commit/{hashlib.sha1(b'made up').hexdigest()}"],
            rules=(),
        )
    )
    assert all(
        spans(
            spark,
            non_secrets,
            rules=(),
            test=TokenEfficiency(harmless=(), max_chars_per_token=2),
        )
    )


def test_chars_per_token_threshold_excludes_function_names_and_prose(spark):
    function_names = [
        "getElementsByTagNameNS",
        "parseXMLHttpRequest2Json",
        "convertUtf8ToBase64String",
    ]
    assert not any(
        spans(
            spark,
            [*function_names, "-" * 80, generate_text(random.Random(2), 5000, "de")],
        )
    )
    assert all(
        spans(spark, function_names, test=TokenEfficiency(max_chars_per_token=99))
    )


def test_detects_key_prefixed_with_ordinary_words(spark):
    text = f"production_payment_service_credentials/{random_key(random.Random(3), 24)}"
    assert spans(spark, [text]) == [[(RANDOM, 0, len(text))]]


def test_detection_depends_on_tokenizer_vocabulary(spark, tmp_path):
    byte_vocab_path = tmp_path / "bytes.tiktoken"
    byte_vocab_path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(bytes([rank])), rank) for rank in range(256)
        )
    )
    docs_df = create_documents_df(spark, [(1, "getElementsByTagNameNS")])
    assert find_secrets(
        docs_df, test=TokenEfficiency(str(byte_vocab_path))
    ).first().spans == [(RANDOM, 0, 22, 1.0)]


def test_scans_long_texts_and_values_without_truncation(spark):
    rng = random.Random(4)
    repeated_secrets = "é token=made.up.value " * 20_000
    long_key = random_key(rng, 500_000, string.ascii_letters)
    detected_spans = spans(
        spark,
        [
            repeated_secrets,
            long_key,
            "Ab" * 200_000 + " ",
            "a_" * 200_000,
            "token" + " " * 300_000,
        ],
    )
    assert detected_spans[:2] == [
        brute_force.find_secret_spans(repeated_secrets),
        [(RANDOM, 0, len(long_key))],
    ] and detected_spans[3:] == [[], []]


def test_preserves_input_columns_and_supports_masking(spark):
    text = f"pin 1234 and {random_key(random.Random(5), 30)}!"
    docs_df = create_documents_df(
        spark, [(None, text, "stale")] * 2, "doc_id long, text string, spans string"
    )
    detected_df = find_secrets(docs_df, [Rule("pin", r"(?<=pin )[0-9]+")])
    assert detected_df.columns == docs_df.columns
    masked_df = detected_df.withColumn("text", masked_text()).drop("spans")
    assert to_multiset(masked_df) == to_multiset(
        [(None, "pin [PIN] and [RANDOM]!", *["extra"] * len(CLASHING_COLUMNS))] * 2
    )


def test_parquet_documents_can_be_filtered_on_detected_secrets(spark, tmp_path):
    create_documents_df(
        spark, [(1, "plain words"), (2, random_key(random.Random(7), 30))]
    ).write.parquet(f"{tmp_path}/docs")
    parquet_df = spark.read.parquet(f"{tmp_path}/docs")
    for docs_df in (parquet_df, parquet_df.repartition(2)):
        assert to_multiset(
            find_secrets(docs_df).filter("size(spans) > 0").select("doc_id")
        ) == to_multiset([(2,)])

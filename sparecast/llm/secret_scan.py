"""Detect credentials in text using regex rules and token efficiency (characters per token).

A byte-pair encoding (BPE) vocabulary has long tokens for common sequences, so words and names average three or four
characters per token, while random strings average about 1.4. Digests and generated ids are also random but are not
secrets, so they are stripped from a candidate before it is scored.

All matching uses built-in Spark functions. Only the few candidates, never the full texts, are tokenized in Python.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.llm.arrays import lengths_to_offsets
from sparecast.llm.expressions import let, prefix_scan, sanitized_text
from sparecast.llm.frames import unique_column_name

RANDOM, PASSWORD = "random", "password"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# The vocabulary is broadcast to every executor. The largest public ones are a few megabytes.
MAX_VOCABULARY_BYTES = 64 << 20
# Pre-tokenization pattern that splits the text before BPE merges are applied.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in the length of a run of letters, so long values are tokenized in chunks of this size.
_ENCODE_CHUNK_CHARS = 1024


@dataclass(frozen=True)
class Rule:
    """Flags a match of `pattern` as a secret of `kind` if capture `group` has at least `min_chars` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# MD5, SHA-1 and SHA-2 hex digests, subresource integrity values, and base64 data URLs.
DIGEST_PATTERNS = (
    r"(?:0x)?(?:\p{XDigit}{32}|\p{XDigit}{40}|\p{XDigit}{56}|\p{XDigit}{64}|\p{XDigit}{96}|\p{XDigit}{128})",
    r"sha(?:1|256|384|512)-[A-Za-z0-9+/]{27,86}",
    r";base64,.*",
)
# UUIDs, ULIDs, database object ids, numbers, encoding alphabets, and words or names in any casing.
IDENTIFIER_PATTERNS = (
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    r"0[0-9A-HJKMNP-TV-Z]{25}",
    r"[0-9a-f]{24}",
    r"[0-9]+",
    r"(?:0123456789|234567|abcdefghijklmnopqrstuv(?:wxyz)?|ABCDEFGHIJKLMNOPQRSTUV(?:WXYZ)?){1,3}",
    r"(?:[A-Za-z][a-z]{0,21}|[A-Z]{2,22})(?:[A-Z][a-z]{2,21}){0,12}[0-9]{0,4}",
)
# The character set and required features of generated passwords: mixed case, a digit, and symbols between alphanumeric
# characters, excluding URL percent-encoding.
_PASSWORD_CHARACTER = r"[A-Za-z0-9!@#$%^&*?~+_-]"
_PASSWORD_FEATURE_PATTERNS = (
    r"[0-9]",
    r"[A-Z]",
    r"[a-z]",
    r"[A-Za-z0-9](?!%[0-9A-F]{2})[!@#$%^&*?~]++[A-Za-z0-9]",
)


@dataclass(frozen=True)
class TokenEfficiency:
    """Settings for random string detection. `vocabulary` is a tiktoken rank file, by default one in `TOKENIZER_DIR`.

    A candidate is a run of at least `min_chars` standard or URL-safe base64 characters. Segments delimited by `+/_-`
    that match the `harmless` allowlist are stripped. The candidate is considered random if at least `min_rest_chars`
    characters remain and their characters-per-token ratio is below `max_chars_per_token`.

    Symbols would split a generated password into segments too short to score. A run of at least `min_password_chars`
    with mixed case, a digit and an inner symbol is therefore also a candidate and is scored whole, unless it continues
    into a hostname.
    """

    vocabulary: str | None = None
    max_chars_per_token: float = 1.9
    min_chars: int = 20
    min_rest_chars: int = 16
    harmless: tuple[str, ...] = DIGEST_PATTERNS + IDENTIFIER_PATTERNS
    min_password_chars: int = 14

    def read_vocabulary(self) -> bytes:
        """Read the rank file, which only needs to exist on the driver."""
        if not (self.vocabulary or os.environ.get("TOKENIZER_DIR")):
            raise ValueError(
                "name a tiktoken rank file as vocabulary, or set TOKENIZER_DIR"
            )
        path = Path(
            self.vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if path.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        return path.read_bytes()

    def password_pattern(self) -> str:
        """Build a regex matching whole passwords only. Lookaheads apply only at a run's start, keeping it linear."""
        charset = _PASSWORD_CHARACTER
        lookaheads = "".join(
            f"(?={charset}*{feature})" for feature in _PASSWORD_FEATURE_PATTERNS
        )
        return rf"(?<!{charset})(?={charset}{{{self.min_password_chars}}}){lookaheads}{charset}++(?!\.[A-Za-z])"

    def unexplained(self, candidate: Column) -> Column:
        """Strip allowlisted segments and their surrounding separators from a candidate."""
        allowlist = "|".join(self.harmless) or "(?!)"
        return F.btrim(
            F.regexp_replace(
                candidate, rf"(?<![A-Za-z0-9])(?:{allowlist})(?:[+/_=-]+|\z)", ""
            ),
            F.lit("+/_=-"),
        )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    test: TokenEfficiency = TokenEfficiency(),
) -> DataFrame:
    """Add or replace a `spans` column with each secret's `kind`, `start` and `end`, and its value's `chars_per_token`.

    Each rule's matches are leftmost and non-overlapping; a match whose value is too short is dropped, not rescanned.
    Rule matches are kept regardless of their ratio. `test` adds `random` and `password` spans, which may overlap others.
    Offsets are zero-based, count code points and cover the whole match, with an exclusive end. Spans are sorted by
    start, then rule order, and can be redacted with `personal_data.masked_text`.

    Only `text` is read, in full and row by row, so ids, duplicates and other columns have no effect. Empty input gives
    empty output, and a null or empty text has no spans. Runtime is linear in text length.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(test.read_vocabulary())

    @F.arrow_udf("array<double>")
    def compute_ratios(values: pa.Array) -> pa.Array:
        ratios = [
            chars_per_token(value.as_py(), _load_encoding(vocabulary.value))
            for value in values.flatten()
        ]
        offsets = lengths_to_offsets(values.value_lengths().to_numpy()).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(ratios, pa.float64()))

    def find_rule_matches(text: Column, order: int, rule: Rule) -> Column:
        def with_value(match: Column) -> Column:
            return match.withField(
                "value", F.regexp_extract(match["value"], rule.pattern, rule.group)
            )

        matches = _extract_match_spans(text, rule.pattern, order, rule.kind)
        captures = F.transform(matches, with_value) if rule.group else matches
        return F.filter(
            captures, lambda match: F.length(match["value"]) >= rule.min_chars
        )

    def find_random_candidates(text: Column) -> Column:
        runs = _extract_match_spans(
            text,
            rf"(?:;base64,)?[A-Za-z0-9+/_-]{{{test.min_chars},}}={{0,2}}",
            len(rules),
            RANDOM,
        )
        stripped_runs = F.transform(
            runs, lambda run: run.withField("value", test.unexplained(run["value"]))
        )
        return F.filter(
            stripped_runs, lambda run: F.length(run["value"]) >= test.min_rest_chars
        )

    def find_candidates(text: Column) -> Column:
        rule_matches = (
            find_rule_matches(text, *indexed_rule) for indexed_rule in enumerate(rules)
        )
        passwords = _extract_match_spans(
            text, test.password_pattern(), len(rules) + 1, PASSWORD
        )
        return F.sort_array(
            F.concat(*rule_matches, find_random_candidates(text), passwords)
        )

    def to_secret_span(candidate: Column, ratio: Column) -> Column:
        fields = (candidate[field].alias(field) for field in ("kind", "start", "end"))
        is_secret = (candidate["order"] < len(rules)) | (
            ratio < test.max_chars_per_token
        )
        return F.when(is_secret, F.struct(*fields, ratio.alias("chars_per_token")))

    temp_col = unique_column_name(docs, "candidates")
    candidates = docs.withColumn(temp_col, let(sanitized_text(), find_candidates))
    # Marking the UDF nondeterministic stops Spark from inlining the scan into a later filter on `spans`, where it fails.
    scored = candidates.withColumn(
        "spans", compute_ratios.asNondeterministic()(F.col(temp_col)["value"])
    )
    return scored.withColumn(
        "spans", F.array_compact(F.zip_with(temp_col, "spans", to_secret_span))
    ).drop(temp_col)


def chars_per_token(value: str, encoding: tiktoken.Encoding) -> float:
    """Return the average number of characters per token, or 0 for an empty string."""
    num_tokens = sum(
        len(encoding.encode_ordinary(value[i : i + _ENCODE_CHUNK_CHARS]))
        for i in range(0, len(value), _ENCODE_CHUNK_CHARS)
    )
    return len(value) / max(num_tokens, 1)


@lru_cache(maxsize=2)
def _load_encoding(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    return tiktoken.Encoding(
        "secret-scan", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _extract_match_spans(text: Column, pattern: str, order: int, kind: str) -> Column:
    """Extract each match as `value`, deriving `start` and `end` from the cumulative lengths of matches and gaps."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def to_span(match: Column, end: Column) -> Column:
            start = end - F.length(match)
            labels = (F.lit(order).alias("order"), F.lit(kind).alias("kind"))
            return F.struct(
                start.alias("start"), *labels, end.alias("end"), match.alias("value")
            )

        ends = prefix_scan(
            F.transform(
                matches, lambda match, i: F.length(F.get(gaps, i)) + F.length(match)
            ),
            add,
        )
        return F.zip_with(matches, ends, to_span)

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_or_empty)

"""Finding and masking personal data, with Spark's own functions only.

For each kind of data, a regular expression proposes spans, a validator such as the Luhn or mod-97 checksum confirms
them, and words nearby raise or lower their score. The patterns never backtrack over more than one run of characters,
so their time is linear in the text even on megabytes of digits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.llm.expressions import let, prefix_scan, sanitized_text

# Context window size on each side of a match, and the score adjustments for positive and negative context words.
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.35, -0.2
# Context words that suggest a number or address is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "dummy",
    "invoice",
    "isbn",
    "order",
    "placeholder",
    "sample",
    "serial",
    "tracking",
    "version",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. `clue` is a cheap prefilter regex that must match whenever `pattern` does."""

    kind: str
    pattern: str
    clue: str
    is_valid: Callable[[Column], Column]
    score: float
    context_words: tuple[str, ...]


def passes_luhn(number: Column) -> Column:
    """Check whether the digits in `number` pass the Luhn checksum."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (position % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    weighted_digits = F.transform(
        F.split(F.reverse(_extract_digits(number)), ""), weight_digit
    )
    return (
        F.aggregate(weighted_digits, F.lit(0), lambda total, value: total + value) % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Validate an IBAN's ISO 7064 check digits: with the first four characters moved to the end, mod 97 must be 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        as_letter = remainder * 100 + code - ord("A") + 10
        as_digit = remainder * 10 + code - ord("0")
        return F.when(code >= ord("A"), as_letter).otherwise(as_digit) % 97

    compact = F.replace(account, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _digit_count_between(text: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(_extract_digits(text)).between(min_digits, max_digits)


def _is_card_number(number: Column) -> Column:
    return F.when(_digit_count_between(number, 13, 19), passes_luhn(number)).otherwise(
        False
    )


def _is_ipv4_address(address: Column) -> Column:
    return F.forall(
        F.split(address, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


# Single Euro Payments Area (SEPA) country codes, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE VA",
    23: "GI",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    31: "MT",
}
_IBAN_PATTERNS = [
    *(
        f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, codes in IBAN_COUNTRIES.items()
    ),
    "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?",
]
_PHONE_CONTEXT_WORDS = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "telephone",
    "teléfono",
    "téléphone",
)

# The first five recognizers pass the default threshold in any context. The rest require a positive context word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda address: F.lit(True),
        0.85,
        ("contact", "correo", "courriel", "email", "mail"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9]\.",
        _is_ipv4_address,
        0.75,
        ("address", "client", "host", "ip"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9]",
        _is_card_number,
        0.8,
        (
            "amex",
            "card",
            "carte",
            "credit",
            "debit",
            "kreditkarte",
            "mastercard",
            "tarjeta",
            "visa",
        ),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+",
        lambda text: _digit_count_between(text, 9, 15),
        0.75,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        rf"\b(?:{'|'.join(_IBAN_PATTERNS)})\b",
        "[A-Z][0-9]",
        passes_mod_97,
        0.9,
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        "[0-9]-",
        lambda number: ~number.rlike("^(?:000|666|9)|-00-|0000$"),
        0.4,
        ("social security", "ssn"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+][ ().-]{0,2})\(?[0-9](?:[ ().-]{0,2}[0-9])++",
        "[0-9]",
        lambda number: _digit_count_between(number, 9, 11)
        & ~number.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        "[0-9]",
        lambda key: key.rlike("[0-9]") & key.rlike("[A-Za-z]"),
        0.3,
        ("apikey", "bearer", "key", "password", "secret", "token"),
    ),
)
# Every valid match of the built-in recognizers contains at least one of these characters.
_PREFILTER_PATTERN = "[0-9@]"


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add or replace `spans` with each match's `kind`, `start`, `end` and `score`, ordered by recognizer and start.

    Offsets are zero-based code point positions, and `end` is exclusive. Matches of the same kind are leftmost and
    non-overlapping; substrings of a match that fails validation are not retried. Spans of different kinds may overlap.

    Each row's full `text` is processed independently, so ids, duplicates and other columns have no effect, and empty
    input gives empty output. Null or empty text yields no spans.
    """

    def detect_spans(text: Column) -> Column:
        spans = F.concat(*(_find_spans(text, recognizer) for recognizer in recognizers))
        confident_spans = F.filter(spans, lambda span: span["score"] >= min_score)
        passes_prefilter = (
            text.rlike(_PREFILTER_PATTERN)
            if set(recognizers) <= set(RECOGNIZERS)
            else F.lit(True)
        )
        return F.when(passes_prefilter, confident_spans).otherwise(F.array())

    return docs.withColumn("spans", let(sanitized_text(), detect_spans))


def masked_text() -> Column:
    """Mask the `spans` in `text` with placeholders such as `[EMAIL]`. Overlapping spans share the first placeholder."""

    def apply_masks(state: Column) -> Column:
        characters = state["characters"]
        spans = state["spans"]
        running_max_ends = state["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def mask_span(span: Column, i: Column) -> Column:
            masked_until = F.zeroifnull(F.get(running_max_ends, i - 1))
            segment = F.concat(
                slice_text(masked_until, span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(span["start"] >= masked_until, segment)

        suffix = slice_text(F.element_at(running_max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, mask_span), ""), suffix)

    sorted_spans = F.array_sort(
        "spans", lambda left, right: left["start"] - right["start"]
    )
    state = F.struct(
        F.split(sanitized_text(), "").alias("characters"),
        sorted_spans.alias("spans"),
        prefix_scan(sorted_spans["end"], F.greatest).alias("reach"),
    )
    return F.when(F.size("spans") > 0, let(state, apply_masks)).otherwise(F.col("text"))


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return the validated matches as scored spans. Offsets are cumulative sums of the gap and match lengths."""

    def build_spans(matches: Column, parts: Column) -> Column:
        gaps, blocks = parts["gaps"], parts["blocks"]
        end_offsets = prefix_scan(
            F.transform(
                matches, lambda match, i: F.length(F.get(gaps, i)) + F.length(match)
            ),
            add,
        )

        def build_span(end: Column, i: Column) -> Column:
            match = F.get(matches, i)
            start = end - F.length(match)
            context = F.concat_ws(
                " ",
                _context_window(blocks, start - CONTEXT_CHARS),
                _context_window(blocks, end),
            )
            score_delta = SUPPORT * _contains_keyword(
                context, recognizer.context_words
            ) + DOUBT * _contains_keyword(context, NEGATIVE_CONTEXT_WORDS)
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                start.alias("start"),
                end.alias("end"),
                F.round(F.least(recognizer.score + score_delta, F.lit(1.0)), 6).alias(
                    "score"
                ),
            )
            return F.when(recognizer.is_valid(match), span)

        return F.array_compact(F.transform(end_offsets, build_span))

    def build_spans_if_matched(matches: Column) -> Column:
        blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CONTEXT_CHARS}}}"), 0)
        parts = F.struct(
            F.split(text, recognizer.pattern).alias("gaps"), blocks.alias("blocks")
        )
        return F.when(
            F.size(matches) > 0,
            let(parts, lambda bound_parts: build_spans(matches, bound_parts)),
        ).otherwise(F.array())

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return F.when(
        text.rlike(recognizer.clue), let(matches, build_spans_if_matched)
    ).otherwise(F.array())


def _context_window(blocks: Column, start: Column) -> Column:
    """Return up to `CONTEXT_CHARS` characters from `start`, clipped to the text, which is given in blocks of that size.

    Taking a substring of the full text would scan from the beginning each time, which is quadratic over many matches.
    """
    clamped_start = F.greatest(start, F.lit(0))
    block_index = (clamped_start / CONTEXT_CHARS).cast("int")
    block_pair = F.concat_ws(
        "", F.get(blocks, block_index), F.get(blocks, block_index + 1)
    )
    return F.substr(
        block_pair,
        clamped_start % CONTEXT_CHARS + 1,
        start + CONTEXT_CHARS - clamped_start,
    )


def _contains_keyword(context: Column, keywords: Sequence[str]) -> Column:
    """Return 1 if the context contains any keyword as a whole word (case-insensitive), otherwise 0."""
    alternation = "|".join(rf"\Q{keyword}\E" for keyword in keywords) or "(?!)"
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})").cast("int")

"""Extract a web page's main text by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive scores and tags get negative scores. The probability that each token kind belongs to the article is
estimated from labelled pages: a word scores that probability, and a tag scores its logarithm. Paragraph words therefore
score close to one and tags between paragraphs close to zero, while menu words score close to zero and menu tags are
heavily penalized. A single linear scan finds the span with the highest total.

A token's kind includes its *zone* (see `page_zones`). The class and id names that indicate boilerplate, such as menus
and ads, are learned from the same pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.llm.expressions import sanitized_text
from sparecast.llm.frames import stored
from sparecast.llm.html_tokens import INLINE_TAGS, PROSE_TAGS, Element, Token, tokenize
from sparecast.llm.page_zones import (
    BOILERPLATE_NAMES,
    NameWeights,
    find_zones_without_names,
    find_zones,
    with_ancestors,
)
from sparecast.sizing import ensure_min_parallelism

# Tags that get their own weights. All remaining tags share the "other" bucket.
_KNOWN_TAGS = PROSE_TAGS | frozenset(
    "body div hr section table tbody td th thead tr".split()
)
# A block with fewer words than this is classified as short, unless it is mostly links.
_SHORT_BLOCK = 10
# Strength of the prior for each token kind, as a pseudo-count of labelled tokens.
_PRIOR_TOKENS = 20
_WHITE_SPACE = re.compile(r"\s(?:\s+|(?<! ))")

# Observations from a labelled page: (token kind or class/id name, count, whether it is inside the article).
_Observations = Iterator[tuple[str, int, bool]]


@dataclass(frozen=True)
class TokenWeights:
    """Labelled token counts per token kind, as (count inside the article, total count).

    A kind combines a few low-cardinality features, so there are at most a few thousand kinds regardless of the input.
    """

    counts: Mapping[str, tuple[int, int]] = field(default_factory=dict)
    names: NameWeights = field(default_factory=NameWeights)

    def weight(self, kind: str) -> float:
        """Return the score of a single word or tag of this kind."""
        inside_count, total_count = self.counts.get(kind, (0, 0))
        probability = (inside_count + _PRIOR_TOKENS * _assumed_share(kind)) / (
            total_count + _PRIOR_TOKENS
        )
        return probability if kind.startswith("word") else math.log(probability)


def extract_main_text(pages_df: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add or replace the `text` column with the highest-scoring span of each page's `html`.

    Boilerplate within the span, such as an ad or form, is dropped unless most words of its kind are labelled as article
    text. Character references are decoded, whitespace is collapsed, and blocks are joined with a single space. Each
    row's full `html` is processed independently, so ids, duplicates and other columns have no effect, and empty input
    gives empty output. Null, empty and boilerplate-only pages yield an empty string. Ties go to the earliest span.
    """

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        get_weight = cache(weights.weight)
        has_boilerplate_name = cache(weights.names.mark_furniture)
        texts = []
        for html in htmls:
            tokens = list(tokenize(html.as_py()))
            zones = find_zones(tokens, has_boilerplate_name)
            scored_tokens = list(
                zip(tokens, map(get_weight, _token_kinds(tokens, zones)))
            )
            best_span = scored_tokens[
                max_sum_span(
                    score * _token_length(token) for token, score in scored_tokens
                )
            ]
            texts.append(
                _tokens_to_text(
                    token
                    for token, score in best_span
                    if score > 0.5 or not _is_boilerplate(token, zones)
                )
            )
        return pa.array(texts, pa.string())

    return pages_df.withColumn("text", extract(sanitized_text("html")))


def max_sum_span(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum span using Kadane's algorithm, or an empty slice if no score is positive."""
    best_span = slice(0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for i, score in enumerate(scores):
        if total <= 0:
            start, total = i, 0.0
        total += score
        if total > best_total:
            best_span, best_total = slice(start, i + 1), total
    return best_span


def fit_token_weights(labelled_df: DataFrame, max_names: int = 50_000) -> TokenWeights:
    """Fit weights for token kinds and class/id names from pages with `html` and a `main_text` label.

    Name weights are fitted first because they determine the zones. Only the `max_names` most frequent names get their
    own weights, which bounds the data sent to tasks. Token kinds are counted twice per page, with and without the
    markup's semantic hints, so the weights generalize to both types of site. Pages whose `main_text` is null, empty or
    not found in the HTML are ignored. The input is scanned twice.
    """
    examples_df = labelled_df.select(
        sanitized_text("html").alias("html"),
        sanitized_text("main_text").alias("main_text"),
    )
    top_names_df = (
        _count_features(examples_df, NameWeights(), _observe_names)
        .orderBy(F.desc("seen"), "feature")
        .limit(max_names)
    )
    name_weights = NameWeights(
        {
            name: (inside_count, total_count)
            for name, inside_count, total_count in top_names_df.collect()
        }
    )
    kind_counts = _count_features(
        examples_df, name_weights, _observe_token_kinds
    ).collect()
    return TokenWeights(
        {
            kind: (inside_count, total_count)
            for kind, inside_count, total_count in kind_counts
        },
        name_weights,
    )


def label_by_markup(pages_df: DataFrame, max_pages: int = 5000) -> DataFrame:
    """Generate weak labels: return each `html` that has an `article` element, with that element's text as `main_text`.

    If more than `max_pages` distinct pages qualify, roughly that many are sampled by hash, never exceeding the limit.
    """

    @F.arrow_udf("string")
    def extract_article_text(htmls: pa.Array) -> pa.Array:
        def extract_from_page(html: str) -> str:
            tokens = list(tokenize(html))
            zones = find_zones(tokens, NameWeights().mark_furniture)
            return _tokens_to_text(
                token
                for token in tokens
                if token.tag or zones[token.element] == "article"
            )

        return pa.array(
            [extract_from_page(html.as_py()) for html in htmls], pa.string()
        )

    articles_df = pages_df.select(sanitized_text("html").alias("html")).filter(
        F.col("html").rlike(r"(?i)<article[\s>]")
    )
    hash_bucket = F.pmod(F.xxhash64("html"), F.lit(max(articles_df.count(), 1)))
    sample_df = stored(
        articles_df.filter(hash_bucket < max_pages).distinct(), "labelled-pages"
    )
    max_hash = (
        sample_df.select(F.xxhash64("html").alias("hash"))
        .orderBy("hash")
        .limit(max_pages)
        .agg(F.max("hash"))
        .first()[0]
    )
    return ensure_min_parallelism(
        sample_df.filter(F.xxhash64("html") <= F.lit(max_hash))
    ).withColumn("main_text", extract_article_text("html"))


def _count_features(
    examples_df: DataFrame,
    name_weights: NameWeights,
    observe: Callable[..., _Observations],
) -> DataFrame:
    """Count each `feature` that `observe` emits for the labelled pages, in total (`seen`) and `inside` the article."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inside_counts, total_counts = Counter(), Counter()
            for html, main_text in zip(batch["html"], batch["main_text"]):
                tokens = list(tokenize(html.as_py()))
                zones = find_zones(tokens, name_weights.mark_furniture)
                if matched := _align(tokens, zones, main_text.as_py()):
                    for feature, count, is_inside in observe(tokens, zones, matched):
                        total_counts[feature] += count
                        inside_counts[feature] += count * is_inside
            if total_counts:
                yield pa.record_batch(
                    {
                        "feature": [*total_counts],
                        "inside": [*inside_counts.values()],
                        "seen": [*total_counts.values()],
                    }
                )

    partial_counts_df = examples_df.mapInArrow(
        count_batches, "feature string, inside long, seen long"
    )
    return partial_counts_df.groupBy("feature").agg(
        F.sum("inside").alias("inside"), F.sum("seen").alias("seen")
    )


def _observe_token_kinds(
    tokens: list[Token], zones: Mapping[Element, str], matched: list[int]
) -> _Observations:
    article_span = range(matched[0], matched[-1])
    text_indices = set(matched)
    for zone_map in (zones, find_zones_without_names(tokens)):
        for i, (token, kind) in enumerate(zip(tokens, _token_kinds(tokens, zone_map))):
            yield kind, _token_length(token), i in (
                article_span if token.tag else text_indices
            )


def _observe_names(
    tokens: list[Token], zones: Mapping[Element, str], matched: list[int]
) -> _Observations:
    """Emit each class/id name once, flagged as inside if any element with that name contains article text."""
    containers = with_ancestors(tokens[i].element for i in matched)
    common_ancestors = with_ancestors([tokens[matched[0]].element]) & with_ancestors(
        [tokens[matched[-1]].element]
    )
    inside_by_name: dict[str, bool] = {}
    for element in zones:
        # Skip boilerplate names on the article's wrappers: a layout named after its sidebar is not itself a sidebar.
        for name in (
            element.names - BOILERPLATE_NAMES
            if element in common_ancestors
            else element.names
        ):
            inside_by_name[name] = (
                inside_by_name.get(name, False) or element in containers
            )
    return ((name, 1, is_inside) for name, is_inside in inside_by_name.items())


def _token_kinds(tokens: list[Token], zones: Mapping[Element, str]) -> Iterator[str]:
    """Yield each token's kind, the feature key used to look up its weight."""
    for block in _split_blocks(tokens):
        block_tokens = tokens[block.start : block.stop]
        total_words = sum(token.words for token in block_tokens)
        link_words = sum(token.words for token in block_tokens if token.element.in_link)
        block_type = (
            "link"
            if 2 * link_words > total_words
            else "short" if total_words < _SHORT_BLOCK else "long"
        )
        for tag, _, element, _ in block_tokens:
            zone = zones[element]
            if tag:
                yield f"tag {zone} {tag if tag.lstrip('/') in _KNOWN_TAGS else 'other'}"
            else:
                yield f"word {zone} {element.block if element.block in _KNOWN_TAGS and zone != 'core' else 'other'} {block_type}"


def _token_length(token: Token) -> int:
    return 1 if token.tag else token.words


def _is_boilerplate(token: Token, zones: Mapping[Element, str]) -> bool:
    return not token.tag and zones[token.element] in ("furniture", "inset")


def _assumed_share(kind: str) -> float:
    """Return the prior probability that a token of this kind belongs to the article."""
    token_type, zone, tag, *block_type = kind.split()
    if zone in ("outside", "furniture") or (token_type, zone) == ("word", "inset"):
        return 0.001
    if zone in ("article", "inset"):
        return 0.99
    if block_type == ["link"]:
        return 0.1 if zone == "core" else 0.001
    if tag.lstrip("/") == "h1":
        return 0.9
    if token_type == "word":
        return 0.9 if zone == "core" else 0.005
    is_list = tag.lstrip("/") in ("li", "ol", "ul")
    return (
        0.1
        if zone == "rim"
        else 0.95 if tag.lstrip("/") in PROSE_TAGS and not is_list else 0.6
    )


def _split_blocks(tokens: list[Token]) -> Iterator[range]:
    """Split the tokens into index ranges, starting a new block at each non-inline tag."""
    starts = [i for i, token in enumerate(tokens) if not i or _ends_block(token)]
    return map(range, starts, [*starts[1:], len(tokens)])


def _ends_block(token: Token) -> bool:
    return bool(token.tag) and token.tag.lstrip("/") not in INLINE_TAGS


def _tokens_to_text(tokens: Iterable[Token]) -> str:
    return _WHITE_SPACE.sub(
        " ", "".join(" " if _ends_block(token) else token.text for token in tokens)
    ).strip()


def _align(
    tokens: list[Token], zones: Mapping[Element, str], main_text: str
) -> list[int]:
    """Return the indices of the tokens that match `main_text` in the shortest span, or an empty list if none match.

    Each block is matched in full, matched without its boilerplate, or skipped.
    """
    target = "".join(main_text.split())
    blocks = []
    for block in _split_blocks(tokens):
        if word_indices := [i for i in block if tokens[i].words]:
            variants = word_indices, [
                i for i in word_indices if not _is_boilerplate(tokens[i], zones)
            ]
            blocks.append(
                {
                    "".join("".join(tokens[i].text for i in indices).split()): indices
                    for indices in variants
                    if indices
                }
            )
    alignments = []
    for start_block in (
        block_index
        for block_index, variants in enumerate(blocks)
        if target.startswith(tuple(variants))
    ):
        offset, matched = 0, []
        for variants in blocks[start_block:]:
            if text := next(
                (text for text in variants if target.startswith(text, offset)), ""
            ):
                offset += len(text)
                matched += variants[text]
            if offset == len(target):
                alignments.append(matched)
                break
        if alignments and offset < len(target):
            break
    return min(alignments, key=lambda matched: matched[-1] - matched[0], default=[])

"""Classify HTML elements into page zones using the document structure and class/id names.

If the markup identifies an article, each element is either in the `article` or `outside` it. Otherwise it is in the
`core` (the container with the most words, plus those with the same structure) or the `rim` (everything else).
Boilerplate such as menus and ads is `furniture`, or `inset` when embedded in the text. The content anchor (the element
that starts the page's dominant text) and its ancestors are never boilerplate, regardless of their names.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from sparecast.llm.html_tokens import Element, Token

# Class/id names assumed to indicate boilerplate or article content, unless labelled pages show otherwise.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo recommended related replies reply "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
# Strength of the prior for each name, as a pseudo-count of labelled pages.
_PRIOR_PAGES = 2
# A name indicates boilerplate if its elements contain article text on less than this fraction of the pages using it.
_BOILERPLATE_THRESHOLD = 0.1
_MIN_STEM_LENGTH = 7

# Content levels: how strongly the markup identifies text as the article. A headed article contains an `h1`.
_UNMARKED, _SUGGESTED, _ARTICLE, _HEADED = range(4)
# Score multipliers for anchor selection, applied per content level and per suspected boilerplate wrapper.
_MARK_BONUS, _DOUBT_DISCOUNT = 3, 0.1
# Minimum word count for unmarked text inside suspected boilerplate to qualify as the content anchor.
_SUBSTANTIAL_WORDS = 40


@dataclass(frozen=True)
class NameWeights:
    """Labelled page counts per class/id name, as (pages where it contains article text, pages where it occurs)."""

    counts: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    def share(self, name: str) -> float:
        """Return the smoothed probability that an element with this name contains article text."""
        inside_count, total_count = self.counts.get(name, (0, 0))
        return (inside_count + _PRIOR_PAGES * self._assumed_share(name)) / (
            total_count + _PRIOR_PAGES
        )

    def mark_furniture(self, names: frozenset[str]) -> bool:
        """Return whether any of an element's names indicates boilerplate."""
        return any(self.share(name) < _BOILERPLATE_THRESHOLD for name in names)

    def _assumed_share(self, name: str) -> float:
        """Return a name's prior, backing off to its longest known prefix for inflections, compounds and cognates."""
        if name in BOILERPLATE_NAMES:
            return 0.02
        for length in range(len(name) - 1, _MIN_STEM_LENGTH - 1, -1):
            for stem in (name[:length], name[:length].replace("k", "c")):
                if stem in self.counts or stem in BOILERPLATE_NAMES:
                    return self.share(stem)
        return 0.9


def find_zones(
    tokens: list[Token], has_boilerplate_name: Callable[[frozenset[str]], bool]
) -> dict[Element, str]:
    """Map every element on a page to its zone."""
    word_counts = _weighted_word_counts(tokens)
    suspected_boilerplate = {
        element
        for element in word_counts
        if element.tag == "form"
        or element.set_apart
        or (element.names and has_boilerplate_name(element.names))
    }
    content_levels, penalties = _count_content_signals(
        word_counts, suspected_boilerplate
    )
    anchor = _find_content_anchor(word_counts, content_levels, penalties)
    core_paths = anchor.path.with_descendants() if anchor else set()
    boilerplate = suspected_boilerplate - with_ancestors([anchor])
    zones = {}
    for element in word_counts:
        if anchor and anchor.article:
            zone = (
                "article"
                if element.article and element.article.path is anchor.article.path
                else "outside"
            )
        else:
            zone = (
                "core"
                if element.path in core_paths
                and content_levels[element] >= content_levels[anchor]
                else "rim"
            )
        if element in boilerplate or element.parent in boilerplate:
            boilerplate.add(element)
            zone = "inset" if zone in ("article", "core") else "furniture"
        zones[element] = zone
    return zones


def find_zones_without_names(tokens: list[Token]) -> dict[Element, str]:
    """Map every element to its zone, ignoring semantic hints in the markup such as class/id names."""
    word_counts = _weighted_word_counts(tokens)
    anchor = _find_content_anchor(word_counts, Counter(), Counter())
    core_paths = anchor.path.with_descendants() if anchor else set()
    return {
        element: "core" if element.path in core_paths else "rim"
        for element in word_counts
    }


def with_ancestors(elements: Iterable[Element | None]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _weighted_word_counts(tokens: list[Token]) -> dict[Element, float]:
    """Count the words directly in each element, in document order. Link and `h1` text is heavily down-weighted."""
    word_counts = dict.fromkeys((token.element for token in tokens), 0.0)
    for _, _, element, count in tokens:
        if count and not element.is_hidden:
            word_counts[element] += count * (
                1e-6 if element.in_link or element.block == "h1" else 1
            )
    return word_counts


def _count_content_signals(
    word_counts: dict[Element, float], suspected_boilerplate: set[Element]
) -> tuple[Counter, Counter]:
    """Return each element's content level and its penalty, the number of suspected boilerplate elements wrapping it.

    A wrapper adds no penalty if it contains a `main` element, an article with an `h1`, or an `h1` and most of the page.
    """
    headings = [element for element in word_counts if element.tag == "h1"]
    headed_articles = {heading.article for heading in headings if heading.article}
    penalized = suspected_boilerplate - with_ancestors(headed_articles)
    if heading_ancestors := penalized & with_ancestors(headings):
        subtree_counts = Counter(word_counts)
        for element in reversed(word_counts):
            subtree_counts[element.parent] += subtree_counts[element]
        half_total = sum(word_counts.values()) / 2
        penalized -= {
            element
            for element in heading_ancestors
            if subtree_counts[element] > half_total
        }

    content_levels, penalties = Counter(), Counter()
    for element in word_counts:
        if element.article:
            content_levels[element] = (
                _HEADED if element.article in headed_articles else _ARTICLE
            )
        elif element.tag == "main" or (
            element.names & _CONTENT_NAMES and element not in penalized
        ):
            content_levels[element] = _SUGGESTED
        else:
            content_levels[element] = content_levels[element.parent]
        penalties[element] = (
            0
            if element.tag == "main"
            else penalties[element.parent] + (element in penalized)
        )
    return content_levels, penalties


def _find_content_anchor(
    word_counts: dict[Element, float], content_levels: Counter, penalties: Counter
) -> Element | None:
    """Return the first element of the top-scoring text group in any container, or None for a boilerplate-only page."""
    content_elements = (
        element
        for element, count in word_counts.items()
        if count >= 1 or element.tag == "article"
    )
    max_level = max(
        (
            content_levels[element]
            for element in content_elements
            if not penalties[element]
        ),
        default=_UNMARKED,
    )
    group_counts, first_by_group = Counter(), {}
    for element, count in word_counts.items():
        if count and (content_levels[element] >= max_level or not penalties[element]):
            group_counts[
                first_by_group.setdefault(
                    (element.box, content_levels[element], penalties[element]), element
                )
            ] += count

    article_counts = Counter()
    for element, count in group_counts.items():
        article_counts[element.article] += count * (
            penalties[element] == penalties[element.article]
        )

    def is_anchor_candidate(element: Element) -> bool:
        """Return whether text inside suspected boilerplate could be the article body."""
        article = element.article
        is_substantial = group_counts[element] >= _SUBSTANTIAL_WORDS
        if element.is_apart:
            return (
                bool(article)
                and penalties[element] == penalties[article]
                and all(group_counts[other] < 1 for other in best_unpenalized)
            )
        if article and penalties[element] > penalties[article]:
            beside_byline = (
                element.box.names & _CONTENT_NAMES
                and article_counts[article] < _SUBSTANTIAL_WORDS
            )
            is_body = article_counts[article] < 1 or beside_byline
            return bool(
                is_body
                and is_substantial
                and penalties[element] == penalties[article] + 1
            )
        return bool(content_levels[element] or is_substantial)

    def score_candidate(element: Element) -> float:
        return (
            group_counts[element]
            * _MARK_BONUS ** content_levels[element]
            * _DOUBT_DISCOUNT ** penalties[element]
        )

    unpenalized = [element for element in group_counts if not penalties[element]]
    best_unpenalized = (
        [
            max(
                unpenalized,
                key=lambda element: (
                    group_counts[element] >= 1,
                    content_levels[element],
                    group_counts[element],
                ),
            )
        ]
        if unpenalized
        else []
    )
    penalized_candidates = [
        element
        for element in group_counts
        if penalties[element] and is_anchor_candidate(element)
    ]
    return max(
        best_unpenalized + penalized_candidates, key=score_candidate, default=None
    )

"""Tokenize HTML, including malformed pages, into tags and text nodes, each with its enclosing element."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Inline elements continue the current text block. Every other tag ends it.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements that mark up article text. Any other element is treated as a container.
PROSE_TAGS = INLINE_TAGS | frozenset(
    "blockquote br dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is neither parsed as markup nor rendered as page text.
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "a": ("a",),
}

# Elements that HTML semantics place outside a page's main content.
_NON_CONTENT_TAGS = frozenset(
    "aside button dialog footer header label menu nav select svg".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Modifier classes such as has-sidebar or tag-cookies do not identify the element's own role.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
# Longer names are assumed to be auto-generated.
_MAX_NAME_LENGTH = 32

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Matches a word in a class or id, skipping letters between the digits of a generated name such as x3ad7f.
_NAME_WORD = re.compile(
    r"(?:(?<![0-9A-Za-z])[a-z]++|(?<![0-9])[A-Z](?:[a-z]++|[A-Z]++))(?![0-9]+[A-Za-z])"
)
_NON_RENDERED_END_PATTERNS = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in _NON_RENDERED_TAGS
}
# Python rejects integer strings with thousands of digits, so shorten decimal character references to an equivalent form.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Path:
    """A DOM path shared by elements with the same chain of tags and classes, such as all sections of an article."""

    def __init__(self) -> None:
        self.children: defaultdict[tuple[str, str], Path] = defaultdict(Path)

    def with_descendants(self) -> set[Path]:
        """Return this path and all of its descendants."""
        paths = [self]
        for path in paths:
            paths.extend(path.children.values())
        return set(paths)


class Element:
    """An HTML element and the state it inherits from its ancestors.

    `box` is the innermost container (non-prose element), `block` is the tag of the innermost non-inline element, and
    `article` is the outermost `<article>`. `names` holds the words in its classes, id and role. `set_apart` is true if
    the element itself is hidden or has a non-content tag, and `is_apart` if that applies to it or to any ancestor.
    """

    __slots__ = "article block box in_link is_apart is_hidden names parent path set_apart tag".split()

    def __init__(
        self, parent: Element | None = None, tag: str = "body", attributes: str = ""
    ):
        should_parse = attributes and tag not in ("html", "body")
        classes, self.names, hidden = (
            _parse_attributes(tag, attributes)
            if should_parse
            else ("", frozenset(), False)
        )
        self.parent = parent
        self.tag = tag
        self.set_apart = hidden or tag in _NON_CONTENT_TAGS
        if parent is None:
            self.path, self.box, self.block, self.article = Path(), self, tag, None
            self.in_link = self.is_apart = self.is_hidden = False
            return
        self.path = (
            parent.path if tag in PROSE_TAGS else parent.path.children[tag, classes]
        )
        self.box = parent.box if tag in PROSE_TAGS else self
        self.block = parent.block if tag in INLINE_TAGS else tag
        self.article = parent.article or (self if tag == "article" else None)
        self.in_link = parent.in_link or tag == "a"
        self.is_apart = parent.is_apart or self.set_apart
        self.is_hidden = parent.is_hidden or hidden


class Token(NamedTuple):
    """Either a `tag`, prefixed with a slash for end tags, or decoded `text` with its word count in `words`."""

    tag: str
    text: str
    element: Element
    words: int = 0


def tokenize(html: str) -> Iterator[Token]:
    """Yield tokens in a single pass, skipping comments, scripts and styles. A tag token belongs to its own element."""
    tag_stack = [""]
    element_stack = [Element()]
    open_counts = Counter()

    def close_element(tag: str) -> Element:
        while open_counts[tag]:
            element = element_stack.pop()
            open_counts[closed_tag := tag_stack.pop()] -= 1
            if closed_tag == tag:
                return element
        return element_stack[-1]

    pos = 0
    while pos < len(html):
        markup = _MARKUP.search(html, pos)
        if text := html[pos : markup.start() if markup else None]:
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            yield Token("", text, element_stack[-1], len(text.split()))
        if not markup:
            return
        pos, (closing, tag, attributes) = markup.end(), markup.groups("")
        tag = tag.lower()
        if closing:
            yield Token(f"/{tag}", "", close_element(tag))
        elif tag in _NON_RENDERED_END_PATTERNS:
            pos = (
                pos
                if attributes.endswith("/")
                else _NON_RENDERED_END_PATTERNS[tag].search(html, pos).end()
            )
        elif tag:
            if tag not in INLINE_TAGS and tag not in (
                "br",
                "button",
                "input",
                "label",
                "select",
                "svg",
            ):
                close_element("p")
            if tag_stack[-1] in _IMPLIED_END_TAGS.get(tag, ()):
                close_element(tag_stack[-1])
            if tag not in _VOID_TAGS and not (
                attributes[-2:] in ("/", " /", '"/', "'/") and tag != "a"
            ):
                element_stack.append(Element(element_stack[-1], tag, attributes))
                tag_stack.append(tag)
                open_counts[tag] += 1
            yield Token(tag, "", element_stack[-1])


def _parse_attributes(tag: str, attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's classes, the names extracted from its attributes, and whether it is hidden.

    Section ids are often derived from the title, so a section's id is kept as one name and a heading's id is ignored.
    """
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    anchor = values.pop("id", "") if tag == "section" or tag in _HEADING_TAGS else ""
    labels = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    words = [
        word
        for label in labels
        if not label.startswith(_MODIFIER_PREFIXES)
        for word in _NAME_WORD.findall(label)
    ]
    if tag == "section":
        words.append("-".join(_NAME_WORD.findall(anchor)))
    names = frozenset(
        word.lower() for word in words if 0 < len(word) <= _MAX_NAME_LENGTH
    )
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDING_STYLE.search(values.get("style", ""))
    )
    return values.get("class", ""), names, bool(hidden)

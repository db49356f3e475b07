"""Tests for main text extraction on synthetic pages with different layouts."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sparecast.llm.html_tokens import tokenize
from sparecast.llm.main_text import (
    TokenWeights,
    max_sum_span,
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from sparecast.llm.queries import read_table
from tests.llm.corpora import create_documents_df, generate_text

PAGES_SCHEMA = "html string, main_text string"
LAYOUTS = {
    "semantic": """<header><h1>{short}</h1><nav>{links}</nav></header><div class="cookie-notice">{long}</div>
        <main><article>{start}<aside>{long}</aside>{end}<footer>{short}</footer></article>
        <section id=comments><article><p>{long}</p></article></section></main><footer><p>{long}</footer>""",
    "named": """<div id=top-menu>{links}</div><div class="page has-sidebar"><div class="post-body">{start}
        <div class=adSlot>{long}</div>{end}</div><div class=sidebar><p>{long}</p>{links}</div></div>
        <form><label>{short}</label><input></form><div class="comment-list"><p>{long}</p></div>""",
    "bare": """<div class=x1>{links}</div><div class=x2><div>{start}{end}</div></div><div class=x3>{links}</div>
        <div class=x4><span>{short}</span></div>""",
    "opaque": """<div class=x3ad7f><div class=q>{long}</div>{links}<div class=r>{start}</div><div class=r>{end}</div>
        <div class=s><div class=t><b>{short}</b><p>{long}</div><div class=t><p>{long}</div></div></div><p>{long}""",
    "teasers": """<article class=a>{start}{end}</article><div><article class=b><p>{long}</article></div>""",
    "table": """<table><tr><td>{links}<td>{start}{end}<td>{links}<tr><td><a href=/>{short}</a></table>""",
}


def generate_page(rng: random.Random, layout: str) -> tuple[str, str]:
    """Return the HTML of a random page and its expected main text."""
    title, paragraph, link_text, quote, last_line = (
        generate_text(rng, word_count)
        for word_count in (5, 60, 2, 12, rng.choice([1, 40]))
    )
    links = "".join(f"<li><a href='/a>b'>{generate_text(rng, 2)}</a>" for _ in range(6))
    body = LAYOUTS[layout].format(
        start=f"<h1>{title}</h1>\n<p>{paragraph} <a href=x>{link_text}</a><b>s</b> {paragraph}</p>",
        end=f"<blockquote>{quote}</blockquote><p>{paragraph}<br>{last_line}",
        links=f"<ul>{links}</ul>",
        short=generate_text(rng, 4),
        long=generate_text(rng, 100 if layout == "opaque" else 150),
    )
    html = f"<!doctype html><html><head><title>{title}</title><script>x='</p>{paragraph}'</script><body>{body}"
    return (
        html,
        f"{title} {paragraph} {link_text}s {paragraph} {quote} {paragraph} {last_line}",
    )


@pytest.fixture(scope="module")
def weights(spark):
    rng = random.Random(1)
    return fit_token_weights(
        create_documents_df(
            spark,
            [generate_page(rng, layout) for layout in LAYOUTS for _ in range(20)],
            PAGES_SCHEMA,
        )
    )


def extract_texts(spark, weights, *htmls):
    pages_df = create_documents_df(
        spark, [(html, "stale") for html in htmls], "html string, text string"
    )
    extracted_df = extract_main_text(pages_df, weights)
    return [row.text for row in extracted_df.collect()]


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_sum_span_matches_brute_force(scores):
    max_sum = max(
        (
            sum(scores[start:end])
            for start, end in combinations(range(len(scores) + 1), 2)
        ),
        default=0,
    )
    assert sum(scores[max_sum_span(scores)]) == max(max_sum, 0)


@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\"!-& a", "<p", "<script", "</script", "<!--", "&#", "9" * 5000]
        ),
        max_size=30,
    )
)
def test_tokenize_handles_arbitrary_markup(fragments):
    assert all(
        bool(token.tag) != bool(token.text) or not token.tag
        for token in tokenize("".join(fragments))
    )


def test_fitted_weights_are_positive_for_words_and_negative_for_tags(weights):
    assert all(
        (weights.weight(kind) > 0) == kind.startswith("word") for kind in weights.counts
    )
    assert (
        weights.weight("word article p long")
        > 0.9
        > 0.1
        > weights.weight("word rim li link")
    )
    assert weights.weight("tag core p") > -0.1 > -3 > weights.weight("tag rim li")


@pytest.mark.parametrize("labels", ["by hand", "by markup", "none"])
def test_extracts_main_text_from_held_out_pages(spark, weights, labels):
    rng = random.Random(2)
    if labels == "by markup":
        semantic_df = create_documents_df(
            spark, [generate_page(rng, "semantic") for _ in range(30)], PAGES_SCHEMA
        )
        weights = fit_token_weights(label_by_markup(semantic_df))
    htmls, articles = zip(
        *(generate_page(rng, layout) for layout in LAYOUTS for _ in range(5))
    )
    assert extract_texts(
        spark, TokenWeights() if labels == "none" else weights, *htmls
    ) == list(articles)


def test_training_labels_determine_extracted_text(spark):
    body = generate_text(random.Random(3), 50)
    byline = "by someone"
    html = f"<p>{body}</p><h6>{byline}</h6>"
    for article in (body, f"{body} {byline}"):
        assert extract_texts(
            spark,
            fit_token_weights(
                create_documents_df(spark, [(html, article)] * 100, PAGES_SCHEMA)
            ),
            html,
        ) == [article]


def test_keeps_text_inside_wrappers_and_anchors_with_boilerplate_names(
    spark, weights, sample_corpus
):
    rng = random.Random(5)
    title, first, second, boilerplate = (
        generate_text(rng, word_count) for word_count in (4, 40, 30, 25)
    )
    wrappers = [
        '<form id="aspnetForm"><article>{}</article></form>',
        '<div class="layout sidebar-right"><article>{}</article></div>',
        f'<div class="content-sidebar-wrap"><article>{{}}</article><div class="sidebar"><p>{boilerplate}</div></div>',
        '<div class="site sticky-header"><form><div class=search-page><article>{}</article></div></form></div>',
        '<main><article class="post comments-open">{}</article></main>',
        '<form id="aspnetForm"><div>{}</div></form>',
        f'<article>{{}}<div class="kommentare"><p>{boilerplate}</p></div></article>',
        f'<div>{{}}<div id="commentaires"><p>{boilerplate}</p></div></div>',
        f"<div class=post>{{}}</div><section id=comments><article class=comment><p>{boilerplate * 9}</article></section>",
    ]
    bodies = [
        f"<h1>{title}</h1><p>{first}</p><p>{second}</p>",
        f'<h2 id="binary-search">{title}</h2><p>{first}</p><section id="social-impact"><p>{second}</p></section>',
    ]
    page_template = f"<nav><a href=/>Home</a></nav>{{}}<footer>{boilerplate}</footer>"
    htmls = [
        page_template.format(wrapper.format(body))
        for wrapper in wrappers
        for body in bodies
    ]
    for fitted_weights in (
        weights,
        fit_token_weights(label_by_markup(read_table(spark, sample_corpus, "pages"))),
    ):
        assert extract_texts(spark, fitted_weights, *htmls) == [
            f"{title} {first} {second}"
        ] * len(htmls)


def test_excludes_boilerplate_longer_than_the_article(spark, weights):
    rng = random.Random(7)
    title, short_text, body, boilerplate = (
        generate_text(rng, word_count) for word_count in (12, 3, 60, 2000)
    )
    cases = {
        f"<article><h1>{title}</h1><p>{body}</p><div class=comments><p>{boilerplate}</div></article>": f"{title} {body}",
        f"<article><h1>{title}</h1><p>{short_text}</p><div class=ad>{boilerplate}</div></article>": f"{title} {short_text}",
        f"<article><h1>{title}</h1><aside>{boilerplate}</aside></article>": title,
        f"<div class=post><h1>{title}</h1><p>{body}</div><aside><article>{boilerplate}</article></aside>": f"{title} {body}",
        f"<div class=ad>{boilerplate}</div><article><h1></h1></article>": "",
        f"<article><h1>{title}</h1><div class='body ads-enabled'><p>{body}</div></article>": f"{title} {body}",
        f"<article><p>{short_text}</p><div class='entry share-enabled'><p>{body}</div></article>": f"{short_text} {body}",
        f"<header><h1>{title}</h1><article><p>{body}</article>": body,
    }
    assert extract_texts(spark, weights, *cases) == list(cases.values())


def test_learned_class_names_outperform_defaults_on_held_out_layouts(spark):
    def render_page(layout):
        first, second, third, boilerplate = (generate_text(rng, 40) for _ in range(4))
        return (
            layout.format(first=first, second=second, third=third, other=boilerplate),
            f"{first} {second} {third}",
        )

    # These sites use German names for ads and reader letters, and put part of each article in a "notice" element.
    rng = random.Random(6)
    training_layout = """<div class=werbung>{other}</div><article><p>{first}</p><p>{second}</p><div class=notice>{third}</div>
        </article><div class=leserbriefe><p>{other}</p></div>"""
    held_out_layouts = [
        "<article><p>{first}</p><div class='werbung breit'>{other}</div><p>{second}</p><p>{third}</p></article>",
        "<article><p>{first}</p><p>{second}</p><p>{third}</p><ul id=leserbriefe><li>{other}</ul></article>",
        "<div><p>{first}</p><p class=notice>{second}</p><p class=werbungsblock>{other}</p><p>{third}</p></div>",
    ]
    fitted_weights = fit_token_weights(
        create_documents_df(
            spark, [render_page(training_layout) for _ in range(30)], PAGES_SCHEMA
        )
    )
    htmls, articles = zip(*map(render_page, held_out_layouts))
    assert extract_texts(spark, fitted_weights, *htmls) == list(articles)
    assert not set(extract_texts(spark, TokenWeights(), *htmls)) & set(articles)


def test_handles_html_entities_whitespace_and_pages_without_main_text(spark, weights):
    cases = {
        "<article><p> a&amp;b&nbsp;&#233;\n\t&lt;p&gt; <!-- <p>no --> 1 < 2 </p>": "a&b é <p> 1 < 2",
        "<article>shown<style>p{}</style><p hidden>no": "shown",
        "plain text": "plain text",
        "<article>cut off <a href='": "cut off",
        "<nav><a href=/>Home</a></nav><footer>All rights reserved</footer>": "",
        "": "",
        None: "",
    }
    assert extract_texts(spark, weights, *cases) == list(cases.values())


def test_extracts_large_deeply_nested_page_without_truncation(spark, weights):
    (text,) = extract_texts(
        spark,
        weights,
        "<div>" * 20_000 + "<article>" + "<p><b>one two" * 50_000 + "</i>" * 20_000,
    )
    assert text == " ".join(["one two"] * 50_000)


def test_label_by_markup_respects_page_limit(spark):
    rng = random.Random(4)
    semantic_pages = [generate_page(rng, "semantic") for _ in range(60)]
    labelled_pages = label_by_markup(
        create_documents_df(
            spark,
            [*semantic_pages, generate_page(rng, "bare"), (None, None)],
            PAGES_SCHEMA,
        ),
        20,
    ).collect()
    assert 10 <= len(labelled_pages) <= 20 and set(labelled_pages) <= set(
        semantic_pages
    )

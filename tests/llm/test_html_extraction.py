"""Tests for main text extraction from HTML. The pages, including their deliberately malformed markup, are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import queries
from matinee.llm.html_extraction import Scores, extract_main_text, main_text
from matinee.llm.page_furniture import Page
from tests.llm.support import create_df_with_conflicting_columns, prose, read_table_rows
from tests.support import to_sorted_tuples

ONE, TWO, NOISE = (f"{prose(20, seed)}, {prose(20, -seed)}." for seed in (1, 2, 3))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
LINK_LIST_HTML = "".join(f'<li><a href="/">{NOISE}</a></li>' for _ in range(9))
ARTICLE_BODY_HTML = ARTICLE_HTML.removeprefix("<h1>Title</h1>")
USER_POSTS_HTML = f"<div><b>Kim</b><p>{NOISE}</p></div>" * 40
BOILERPLATE_HTML = "<div>Made in 2020 by a small company, all rights reserved</div>"
LAYOUTS = {
    "semantic": f"<header>{NOISE}</header><nav>{NOISE}</nav><article>{ARTICLE_HTML}</article><aside>{NOISE * 9}</aside>",
    "named": f'<div id="topMenu">{NOISE}</div><div>{ARTICLE_HTML}</div><div class="cookie-notice"><p>{NOISE}</p></div>',
    "unnamed": f"<div><ul>{LINK_LIST_HTML}</ul></div><div><div>{ARTICLE_HTML}</div></div><div>All rights reserved</div>",
    "table": f"<table><tr><td><ul>{LINK_LIST_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "long comments": f'<div>{ARTICLE_HTML}</div><div id="comments">{f"<article><p>{NOISE}</p></article>" * 30}</div>',
    "unnamed comments": f"<div>{ARTICLE_HTML}</div><div><h3>Said</h3>{f'<div><b>Kim</b><p>{NOISE}</p></div>' * 8}</div>",
    "furniture inside": (
        f'<article><header><h1>Title</h1></header><p>{ONE}<div class="ad">{NOISE}</div><ul>{LINK_LIST_HTML}</ul><p>Short.'
        f'<form><p>{NOISE}</form><p hidden>{NOISE}<p style="display: none">{NOISE}<p>{TWO}'
        "<footer>By me</footer></article>"
    ),
    "siblings": f"<h1>Title</h1><div><p>{ONE}</p><p>Short.</p></div><div>Buy</div><div><p>{TWO}</p></div>",
    "sections": f"<article><h1>Title</h1><section><p>{ONE}</section><section><p>Short.<p>{TWO}</section></article>",
    "wrapped in a form": f'<form><div class="page has-sidebar sidebar-left"><main>{ARTICLE_HTML}</main></div></form>',
    "bare": f"Title<br>{ONE}<br>Short.<hr>{TWO}",
    "a setting as a name": f'<article><h1>Title</h1><div class="entry-content share-enabled">{ARTICLE_BODY_HTML}</div></article>',
    "a wrapper in the article": f'<article><h1>Title</h1><div class="sidebar-wrap"><div class="content">{ARTICLE_BODY_HTML}</div>',
    "a long notice beside a form": f'<form><div id="content"><h2>Title</h2>{ARTICLE_BODY_HTML}</div></form><div><div>{"ka " * 50}',
    "a linked title": f'<article><div><h1><a href="/here">Title</a></h1></div>{ARTICLE_BODY_HTML}</article>',
    "roles as ids": (
        f'<article>{ARTICLE_HTML}<div id="inline-ad"><p>{NOISE}</div><section class="related-stories"><p>{NOISE}</section>'
        f'<div class="legal-notice"><p>{NOISE}</div><section id="user-comments"><h2>Said</h2><p>{NOISE}</article>'
    ),
    "a thread beside the story": f"<main><div>{ARTICLE_HTML}</div><div>{f'<div><p>{NOISE}</p></div>' * 30}</div></main>",
    "topics as ids": (
        f'<article><h1>Title</h1><section id="side-effects"><p>{ONE}</section><div class="partner-ad">{NOISE}</div>'
        f'<section id="social-impact"><h2>Short.</h2><p>{TWO}</section><section id="comments"><p>{NOISE}</article>'
    ),
    "a long advert inside": f'<article>{ARTICLE_HTML}<div class="partner-ad"><p>{NOISE * 9}</div></article>',
    "the header of main": f"<header><h1>Site</h1></header><main><header><h1>Title</h1></header>{ARTICLE_BODY_HTML}</main>",
    "a header beside the body": f'<main><header><h1>Title</h1></header><div class="content">{ARTICLE_BODY_HTML}</div></main>',
    "a named header": f'<div id="header"><h1>Site</h1></div><div><div class="entry-header"><h2>Title</h2></div>{ARTICLE_BODY_HTML}',
    "comments as articles": f"<article>{ARTICLE_HTML}<section><h2>Said</h2>{f'<article><p>{NOISE}</article>' * 9}</article>",
    "one long comment": f"<article>{ARTICLE_HTML}<article><p>{NOISE * 9}</article></article>",
    "a thread in main": f"<main>{ARTICLE_HTML}<div><h3>Said</h3>{USER_POSTS_HTML}<div>More</div></div></main>",
    "loose posts in main": f"<main>{ARTICLE_HTML}{USER_POSTS_HTML}</main>",
    "a list of posts": f"<main>{ARTICLE_HTML}<ol>{f'<li><p>{NOISE}</p>Kim, 3 May</li>' * 5}</ol></main>",
    "a heading above a thread": f"<main>{ARTICLE_HTML}<section><h2>Said</h2><div>{USER_POSTS_HTML}</div></section></main>",
    "posts without names": f"<main>{ARTICLE_HTML}<section>{f'<div><p>{NOISE}</p></div>' * 30}</section></main>",
    "only a heading tells": f"<article>{ARTICLE_HTML}<div><h2>2 Comments</h2><p>{NOISE}<p>{NOISE}</div></article>",
    "a box for each paragraph": f"<main><h1>Title</h1><div><div>{ONE}</div><div>Short.</div><div>{TWO}</div></div>",
}
WRAPPERS = (
    '<div class="content-sidebar-wrap"><div class="content">{}</div><div class="sidebar"><p>{}</div></div>',
    '<div class="post comments-open">{}<div class="comments"><p>{}</div></div>',
    '<form id="aspnetForm"><div id="content">{}</div><div id="footer">{}</div></form>',
    '<div class="layout right-sidebar"><article>{}</article><aside>{}</aside></div>',
    '<div class="nav-open"><div aria-hidden="true"><div>{}</div></div><div class="modal">{}</div></div>',
)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>x="</p>"</script>'
    assert (
        main_text(f"{head}<body>{LAYOUTS[layout]}</body></html>")
        == f"Title {ONE} Short. {TWO}"
    )


@pytest.mark.parametrize(
    "beside", ["", BOILERPLATE_HTML], ids=["alone", "beside a stray line"]
)
@pytest.mark.parametrize("heading", ["h1", "h2"])
@pytest.mark.parametrize("wrapper", WRAPPERS)
def test_extracts_article_from_boilerplate_like_wrapper(wrapper, heading, beside):
    assert (
        main_text(wrapper.format(ARTICLE_HTML.replace("h1", heading), NOISE) + beside)
        == f"Title {ONE} Short. {TWO}"
    )


@pytest.mark.parametrize(
    "part",
    [
        f"<div><h2>Step</h2><p>{TWO}</p></div>" * 4,
        f"<div>{f'<div><p>{TWO}</p></div>' * 4}</div>",
        f"<ol>{f'<li><b>Step</b><p>{TWO}</p></li>' * 4}</ol>",
        f"<div>{f'<div><b>Term</b><p>{TWO}</p></div>' * 4}</div><p>{ONE}</p>",
        '<pre>x = 1 <span class="comment"># one</span></pre><h2><span id="Advertising">Advertising</span></h2>',
    ],
    ids=[
        "sections",
        "boxed paragraphs",
        "steps",
        "terms amid prose",
        "code and anchors",
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(part):
    page = f"<article>{ARTICLE_HTML}{part}</article>"
    assert main_text(page) == " ".join(re.sub("<[^>]*>", " ", page).split())


def test_selects_first_container_on_score_tie():
    columns = [
        f"<div><div><p>{word * 30}</p></div><div>Imprint</div></div>"
        for word in ("ka, ", "mi, ")
    ]
    page = "<table><tr><td>{}<td>Ad<tr><td>{}<td>Ad</table>"
    assert [
        main_text(page.format(*order))[:2] for order in (columns, columns[::-1])
    ] == ["ka", "mi"]
    assert "mi" not in main_text(page.format(*columns))


def make_random_tree(rng: random.Random, depth: int) -> tuple:
    """Return a random node: ``(class, children)`` for a ``div`` or ``(plain text, link text)`` for a paragraph."""
    if depth == 0 or depth < 7 and rng.random() < 0.4:
        return "ka," * rng.randint(0, 3) + "mi" * rng.randint(
            0, 200
        ), "no" * rng.choice([0, 0, 30])
    return rng.choice(["", "", "", "story", "sidebar"]), [
        make_random_tree(rng, depth - 1) for _ in range(rng.randint(1, 2))
    ]


def as_html(tree: tuple) -> str:
    class_or_text, content = tree
    if isinstance(content, str):
        return f"<p>{class_or_text}<a>{content}</a>.</p>"
    return f'<div class="{class_or_text}">{"".join(map(as_html, content))}</div>'


def brute_force_scores(tree: tuple, weight: float = 1) -> list[float]:
    """Return the score of each ``div`` in document order, computed by traversing its subtree."""

    def collect_paragraphs(children: list, depth: int) -> list[tuple[str, str, int]]:
        paragraphs = []
        for class_or_text, content in children:
            if isinstance(content, str):
                paragraphs.append((f"{class_or_text}{content}.", content, depth))
            elif class_or_text != "sidebar":
                paragraphs += collect_paragraphs(content, depth + 1)
        return paragraphs

    class_name, children = tree
    if isinstance(children, str):
        return []
    weight *= 0.2 if class_name == "sidebar" else 1
    content_score = chars = link_chars = 0
    for text, link_text, depth in collect_paragraphs(children, 0):
        depth_weight = [1, 1 / 2, 1 / 6, 1 / 9, 1 / 12, 0, 0][depth]
        content_score += depth_weight * (
            min(len(text) / 25, 1) + min(len(text) / 100, 3) + text.count(",")
        )
        chars = chars + len(text)
        link_chars = link_chars + len(link_text)
    node_score = (
        content_score
        * (1 - link_chars / max(chars, 1))
        * weight
        * (3 if class_name == "story" else 1)
    )
    return [
        node_score,
        *(score for child in children for score in brute_force_scores(child, weight)),
    ]


def test_scores_match_brute_force_on_random_trees():
    for seed in range(300):
        tree = make_random_tree(random.Random(seed), 7)
        scores = Scores(Page(as_html(tree)))
        actual = [
            scores.score(element)
            for element in scores.page.elements
            if element.tag == "div"
        ]
        assert actual == pytest.approx(brute_force_scores(tree))


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a&amp;b &lt;i&gt; &eacute;&#x1F600;&nbsp;&amp;lt;", "a&b <i> é😀 &lt;"),
        (
            "<p> un<b>broken</b>\n\t<a href='x>y'>word</a>s <!-- no --></p>",
            "unbroken words",
        ),
        ("<p><b>open<br><p>next</i></span>", "open next"),
        ("<article><ul><li>one<li>two</ul><pre>a\n b</pre></article>", "one two a b"),
        ("<p>1 < 2 <![oops]> &#" + "9" * 5000 + "; <a href=", "1 < 2 \ufffd"),
        ("<p>text<!-- never closed <p>more", "text"),
        ("<p>text" + "<a " * 50_000, "text"),
        ("<head><title>Tab</title><p>no body tag", "no body tag"),
        ("<div>" * 20_000 + "deep", "deep"),
        ('<nav>menu</nav><div class="ad">buy</div><article></article>', ""),
        (f'<div class="ad">{NOISE}</div><aside><p>{NOISE}<p>{NOISE}</aside>', ""),
    ],
    ids=lambda text: text[:20],
)
def test_parses_markup_like_a_browser(page, expected):
    assert main_text(page) == expected


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <? -- [ & # ; ' = x 1 p a div li td head body main class".split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_yields_normalized_text_without_raising(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_null_empty_duplicate_and_large_pages(spark):
    schema = "page_id long, url string, html string"
    rows = [
        (None, None, "<p>a"),
        (1, "u", None),
        (2, "u", ""),
        (2, "u", ""),
        (3, "u", f"<p>{ONE}" * 5000),
    ]
    texts = ["a", "", "", "", " ".join([ONE] * 5000)]
    assert to_sorted_tuples(
        extract_main_text(create_df_with_conflicting_columns(spark, rows, schema))
    ) == [(*row[:2], text) for row, text in zip(rows, texts)]
    assert (
        extract_main_text(
            create_df_with_conflicting_columns(spark, [], schema)
        ).collect()
        == []
    )


def test_query_returns_text_of_each_article_element(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_sorted_tuples(queries.page_texts(spark, sample_dir)) == sorted(expected)

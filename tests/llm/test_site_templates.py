"""Tests for main text extraction by site template removal. All pages are synthetic."""

import html
import re

import pytest

from hitmill.llm import queries
from hitmill.llm.html_outline import outline
from hitmill.llm.site_templates import extract_main_text, main_text
from tests.llm.support import (
    LONG_TEXT,
    collect_by_id,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_dataset_path

SCHEMA = "page_id BIGINT, url STRING, html STRING"


def extract_texts(spark, pages, **options):
    pages_df = spark.createDataFrame(
        [(n, *page) for n, page in enumerate(pages)], SCHEMA
    ).coalesce(3)
    rows_by_id = collect_by_id(
        extract_main_text(add_conflicting_columns(pages_df), **options), "page_id"
    )
    return [rows_by_id[page_id]["text"] for page_id in range(len(pages))]


def make_non_semantic_page(page_id, body):
    """Build a page with no semantic markup to identify its boilerplate."""
    return f'<div id="p{page_id}"><a>Home</a> <a>News</a></div><div>{body}</div><div>Imprint</div>'


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p> a\n\t b<b>c</b><br>d<p>&lt;e&gt; &amp;amp; &#x1F600;",
            ["a bc d", "<e> &amp; 😀"],
        ),
        (
            '<title>t</title><script>x="</p><p>y"</script><style>p{}</style><!-- z -->a',
            ["a"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>f</div></p>",
            [*"abcdef"],
        ),
        (
            "<header>x</header><nav>x</nav>a<aside>x</aside><form>x</form><footer>x",
            ["a"],
        ),
        (
            '<div class="cookieBar">x</div><p class="download">a<span class="ad">x</span>',
            ["a"],
        ),
        (
            '<p hidden>x<p>a<span hidden>x<span>x</span>x</span><p style="display: none">x',
            ["a"],
        ),
        (
            'x<article><header><h1>a</h1></header>b<div id="comments">x</div></article>',
            ["a", "b"],
        ),
        (
            '<form class="has-sidebar"><main>a</main><aside><article>x</article></aside>',
            ["a"],
        ),
        ('<pre>a <span class="comment">b</span></pre><![odd]]><?php x ?>', ["a b"]),
        (
            '<div class="has-sidebar"><h2 id="related-work">a</h2><p id="site-nav">x',
            ["a"],
        ),
        ('<p>a<span class="share">x<p>b', ["a", "b"]),
        ("<div>" * 20_000 + "a", ["a"]),
    ],
    ids=range(12),
)
def test_extracts_text_blocks_from_single_page(source, blocks):
    assert main_text(outline(source), {}).decode() == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "source",
    [
        '<body class="single sidebar-right"><nav>x</nav><article>the story</article>',
        '<html class="js cookies"><body style="visibility: hidden">the story',
        '<app-root class="menu-open"><article>the story</article></app-root>x',
        '<form><div class="menu">x</div><p>the story</p><footer>x</footer></form>',
        '<div class="content-sidebar-wrap">the story<div class="sidebar">a longer list of links',
        '<p>the story</p><div class="sidebar-wrap">x<nav>x</nav></div><form>a longer question',
        '<article>the story</article><div id="comments"><article>a much longer comment',
        "<article>the story</article><aside><article>a much longer teaser",
        "<p>the story</p><aside><article>teaser",
        "<p>the <button><div>x</div></button> story</p>",
    ],
)
def test_distinguishes_layout_wrappers_from_boilerplate(source):
    assert main_text(outline(source), {}) == b"the story"


def test_boilerplate_only_page_returns_empty_text():
    source = (
        "<nav>x</nav><form><p>Sign in</p></form><footer><nav>x</nav>Imprint</footer>"
    )
    assert main_text(outline(source), {}) == b""


def test_removes_template_per_host_without_markup_hints(spark):
    large_site_pages = [
        (f"https://u@A.example:80/{n}", make_non_semantic_page(n, f"story {n}"))
        for n in range(5)
    ]
    small_site_pages = [
        (f"http://b.example/{n}", make_non_semantic_page(n, f"story {n}"))
        for n in range(4)
    ]
    null_url_pages = [(None, make_non_semantic_page(n, f"story {n}")) for n in range(5)]
    texts = extract_texts(
        spark, large_site_pages + small_site_pages + null_url_pages, markup_hints=False
    )
    assert texts[:5] == [f"story {n}" for n in range(5)]
    assert texts[5:] == [
        f"Home News\n\nstory {n}\n\nImprint" for n in [*range(4), *range(5)]
    ]


def test_removes_rotating_boilerplate_but_keeps_shared_paragraphs_and_duplicates(spark):
    stories = [f"story {n}" + "<p>a quotation" * (n < 9) for n in range(20)] + [
        "copied"
    ] * 40
    pages = [
        (
            "//a.example",
            f"<div>offer {n % 3}</div><article><p>{story}<p>Follow us</article>",
        )
        for n, story in enumerate(stories)
    ]
    expected = [story.replace("<p>", "\n\n") for story in stories]
    assert extract_texts(spark, pages, markup_hints=False) == expected


def test_handles_edge_case_rows(spark):
    pages = [
        (None, None),
        ("", ""),
        ("::", "<"),
        ("http://a", "<p> </p>"),
        ("http://a", LONG_TEXT),
    ]
    assert extract_texts(spark, pages * 2) == ["", "", "<", "", LONG_TEXT] * 2


def test_extracts_article_text_from_sample_pages(spark):
    expected = []
    for page in read_sample_rows("pages", "sf0.1"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<b>|<br>", " ", block)
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.page_texts(spark, get_dataset_path("sf0.1")), expected)

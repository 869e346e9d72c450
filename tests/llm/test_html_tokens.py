"""Tests for HTML tokenization. All pages are synthetic, and some are deliberately malformed."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hitmill.llm.html_outline import outline
from hitmill.llm.html_tokens import parse_attributes, tokenize_html

FRAGMENTS = [
    *"<>/=\"'&#;!- a1",
    "<p",
    "</p>",
    "<!--",
    "<script",
    "<svg>",
    " class=ad",
    "&#xD800;",
]


@pytest.mark.parametrize(
    ("source", "text", "tags"),
    [
        ("a < b <3 <P title='>' x=\">\">c</P >", "a < b <3 c", ["p", "/p"]),
        ("<a href=it's>a</a>b", "ab", ["a", "/a"]),
        ("a<!-->b<!-- > -- --!>c<!doctype x>d<?x?>e</ x>f", "abcdef", []),
        ("<SCRIPT>'</p></scripts>'</Script >a", "a", ["/script"]),
        ('<script src="x"/>a<titles>b', "ab", ["script", "titles"]),
        ("a<style>p{}", "a", []),
        ("a<!-- b", "a", []),
        ('a<p title="b>c', "a", ["p"]),
        ("&#0;&#065;&#x41;&amp;lt;&am<b>p;", "�AA&lt;&amp;", ["b"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", "�A", []),
    ],
    ids=range(10),
)
def test_tokenize_html_extracts_text_and_tags(source, text, tags):
    texts, actual_tags, _ = zip(*tokenize_html(source))
    assert ("".join(texts), [tag for tag in actual_tags if tag]) == (text, tags)


def test_parse_attributes():
    attributes = parse_attributes(
        " CLASS = 'a b' id=c/d hidden style=\"e='f'\" class=g /"
    )
    assert attributes == {"class": "a b", "id": "c/d", "hidden": "", "style": "e='f'"}


@pytest.mark.parametrize(
    "fragment", ["<a ", "<!--", "<a id='", "<script ", "</", "&#1", "<p id "]
)
def test_unterminated_markup_is_parsed_in_linear_time(fragment):
    start_time = time.process_time()
    outline(fragment * 200_000)
    assert time.process_time() - start_time < 5


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
def test_arbitrary_markup_yields_trimmed_blocks_and_valid_subtree_bounds(fragments):
    page = outline("".join(fragments))
    assert all(block and block == b" ".join(block.split()) for block in page.blocks)
    assert all(
        0 <= subtree.first < subtree.end <= len(page.blocks)
        for subtree in page.subtrees
    )

"""Main text extraction from web pages by site template removal.

Every subtree of every page is hashed, Spark counts the pages per host that contain each hash, and
recurring subtrees are removed. Frequency alone cannot detect boilerplate on hosts with few pages,
or ads that differ on every page, so boilerplate declared in the markup is removed as well.

Pages are parsed twice so that the aggregation shuffles hashes rather than HTML.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from hitmill.llm.frames import (
    make_block_udf,
    text_of,
    unique_column_name,
    with_struct_fields,
)
from hitmill.llm.html_outline import ElementRole, Outline, Subtree, outline
from hitmill.workspace import materialize

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
# Sentinel digest added to every page, so its count equals the host's page count.
_WHOLE_PAGE = 0


def extract_main_text(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    min_pages: int = 5,
    frame_share: float = 0.01,
    content_share: float = 0.5,
    markup_hints: bool = True,
) -> DataFrame:
    """Replace the HTML column with `text`: the page's content blocks, separated by blank lines.

    A subtree is part of the template if it occurs on at least `min_pages` of its host's pages and
    on a minimum share of them. The threshold is `frame_share` outside a declared article or main
    element. Inside one, or if none is declared, it is `content_share`, since articles can
    legitimately share paragraphs. Duplicates of an article count as one page. With `markup_hints`,
    declared boilerplate and everything outside a declared article are also removed.

    Null, empty or textless HTML yields an empty string. Pages whose URL is null or has no host have
    no template. Duplicate rows get identical results. Other columns pass through, and an existing
    `text` column is overwritten.
    """

    def extract_texts(html: pa.Array, templates: pa.Array) -> dict[str, Sequence]:
        texts = []
        for page_html, template in zip(html.to_pylist(), templates):
            page = outline(page_html)
            shares = _lookup_subtree_shares(page, template)
            texts.append(main_text(page, shares, content_share, markup_hints))
        return {"text": texts}

    host_column = unique_column_name(pages, "_host")
    template_column = unique_column_name(pages, "_template")
    recurring = find_recurring_subtrees(
        pages, url_column, html_column, min_pages, frame_share
    )
    # Entries per host are bounded by its average subtree count per page divided by `frame_share`.
    entries = F.sort_array(F.collect_list(F.struct("digest", "share")))
    templates = materialize(
        recurring.groupBy("host").agg(entries).toDF(host_column, template_column)
    )
    joined = pages.withColumn(host_column, _extract_host(url_column)).join(
        templates, host_column, "left"
    )
    text = make_block_udf(extract_texts, "text STRING")(
        text_of(html_column), F.col(template_column)
    )["text"]
    return joined.withColumn("text", text).drop(
        host_column, template_column, html_column
    )


def find_recurring_subtrees(
    pages: DataFrame,
    url_column: str,
    html_column: str,
    min_pages: int,
    min_share: float,
) -> DataFrame:
    """Return the `host`, `digest` and page `share` of subtrees that meet both thresholds."""

    def hash_pages(html: pa.Array) -> dict[str, Sequence]:
        article_hashes, digests = [], []
        for page in map(outline, html.to_pylist()):
            article_hashes.append(xxh3_64_digest(main_text(page, {})))
            digests.append(
                sorted({_WHOLE_PAGE, *(subtree.digest for subtree in page.subtrees)})
            )
        return {"article": article_hashes, "digests": digests}

    hashes = make_block_udf(hash_pages, "article BINARY, digests ARRAY<BIGINT>")(
        F.col("html")
    )
    host_pages = pages.select(
        _extract_host(url_column).alias("host"), text_of(html_column).alias("html")
    )
    counts = materialize(
        with_struct_fields(host_pages.filter(F.col("host") != ""), hashes)
        .groupBy("host", "article")
        .agg(F.min("digests").alias("digests"))
        .select("host", F.explode("digests").alias("digest"))
        .groupBy("host", "digest")
        .count()
        .filter(F.col("count") >= min_pages)
    )
    is_page = F.col("digest") == _WHOLE_PAGE
    page_counts = counts.filter(is_page).select("host", F.col("count").alias("pages"))
    return (
        counts.filter(~is_page)
        .join(page_counts, "host")
        .select("host", "digest", (F.col("count") / F.col("pages")).alias("share"))
        .filter(F.col("share") >= min_share)
    )


def main_text(
    page: Outline,
    shares: Mapping[int, float],
    content_share: float = 0.5,
    markup_hints: bool = True,
) -> bytes:
    """Return a page's main text as UTF-8, given its host's recurring subtree shares by digest."""
    content, boilerplate = _find_content_and_boilerplate(page)
    in_content = (
        _block_coverage_mask(page, content) if content else [True] * len(page.blocks)
    )
    content_prefix_sums = [0, *accumulate(in_content)]
    template_subtrees = [
        subtree
        for subtree in page.subtrees
        if subtree.digest in shares
        and (
            shares[subtree.digest] >= content_share
            or content_prefix_sums[subtree.first] == content_prefix_sums[subtree.end]
        )
    ]
    drop_mask = _block_coverage_mask(
        page, template_subtrees + boilerplate if markup_hints else template_subtrees
    )
    keep_mask = [
        not is_dropped and (is_content or not markup_hints)
        for is_dropped, is_content in zip(drop_mask, in_content)
    ]
    return b"\n\n".join(compress(page.blocks, keep_mask))


def _find_content_and_boilerplate(page: Outline) -> tuple[list[Subtree], list[Subtree]]:
    """Return the page's articles (falling back to its main elements) and its boilerplate.

    Elements that wrap the main subtree are layout rather than boilerplate, regardless of role.
    """
    by_role = {
        role: [s for s in page.subtrees if s.mark is role] for role in ElementRole
    }
    boilerplate = by_role[ElementRole.FURNITURE] + by_role[ElementRole.FRAME]
    if main_subtree := _find_main_subtree(page, by_role):
        boilerplate = [
            s
            for s in boilerplate
            if not (s.first <= main_subtree.first and main_subtree.end <= s.end)
        ]
    articles = list(
        filter(_make_byte_counter(page, boilerplate), by_role[ElementRole.ARTICLE])
    )
    return articles or by_role[ElementRole.MAIN], boilerplate


def _find_main_subtree(
    page: Outline, by_role: Mapping[ElementRole, list[Subtree]]
) -> Subtree | None:
    """Find the main element, article or frame with the most non-boilerplate text.

    Comments and teasers are also marked up as articles, so an article inside boilerplate must be
    longer than all non-boilerplate text combined. A frame must contain more than half of that text
    as well as some boilerplate.
    """
    count_bytes = _make_byte_counter(page, [])
    count_content_bytes = _make_byte_counter(page, by_role[ElementRole.FURNITURE])
    total_content_bytes = count_content_bytes(
        Subtree(_WHOLE_PAGE, 0, len(page.blocks), ElementRole.NONE)
    )
    candidates = (
        by_role[ElementRole.MAIN]
        or [
            s
            for s in by_role[ElementRole.ARTICLE]
            if count_content_bytes(s) or count_bytes(s) > total_content_bytes
        ]
        or [
            s
            for s in by_role[ElementRole.FRAME]
            if total_content_bytes / 2 < count_content_bytes(s) < count_bytes(s)
        ]
    )
    return max(
        candidates, key=lambda s: (count_content_bytes(s), count_bytes(s)), default=None
    )


def _make_byte_counter(
    page: Outline, excluded: Iterable[Subtree]
) -> Callable[[Subtree], int]:
    """Return a function that counts a subtree's text bytes outside the `excluded` subtrees."""
    sizes = (
        0 if is_excluded else len(text)
        for text, is_excluded in zip(page.blocks, _block_coverage_mask(page, excluded))
    )
    prefix_sums = [0, *accumulate(sizes)]
    return lambda subtree: prefix_sums[subtree.end] - prefix_sums[subtree.first]


def _block_coverage_mask(page: Outline, subtrees: Iterable[Subtree]) -> list[bool]:
    """Return a mask of the page's blocks that are covered by any of the subtrees."""
    depth_deltas = [0] * (len(page.blocks) + 1)
    for subtree in subtrees:
        depth_deltas[subtree.first] += 1
        depth_deltas[subtree.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _lookup_subtree_shares(page: Outline, template: pa.ListScalar) -> dict[int, float]:
    """Binary-search the host's sorted template for entries that may match the page's subtrees."""
    if not template.is_valid:
        return {}
    digests, shares = (column.to_numpy() for column in template.values.flatten())
    indices = digests.searchsorted([subtree.digest for subtree in page.subtrees]) % len(
        digests
    )
    return dict(zip(digests[indices].tolist(), shares[indices].tolist()))


def _extract_host(url_column: str) -> Column:
    return F.lower(F.regexp_extract(text_of(url_column), _HOST, 1))

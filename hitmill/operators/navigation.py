"""How visitors move through the site."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.operators import graphs
from hitmill.operators.overlap import overlapping_pairs
from hitmill.operators.parse import page_views
from hitmill.operators.sessions import MAX_IDLE
from hitmill.operators.windows import with_previous
from hitmill.workspace import materialize

HOME_PAGE = "/"


def distinct_views(records: DataFrame) -> DataFrame:
    """Each `host`, `second` and `page` of the page views once."""
    return page_views(records).select("host", "second", "page").distinct()


def transitions(views: DataFrame, max_idle: int = MAX_IDLE) -> DataFrame:
    """One row per move of a `host` between different pages, with the `second` of its arrival.

    A move joins two neighbouring views at most `max_idle` seconds apart. Views within one second
    are taken in byte order of their pages.
    """
    from_page = F.col("previous.page")
    to_page = F.col("page")
    return (
        with_previous(views, "host", "second", "page")
        .filter(
            (from_page != to_page)
            & (F.col("second") - F.col("previous.second") <= max_idle)
        )
        .select(
            "host", "second", from_page.alias("from_page"), to_page.alias("to_page")
        )
    )


def page_transitions(records: DataFrame, max_idle: int = MAX_IDLE) -> DataFrame:
    """Per pair of pages: the moves, the hosts that made them and their share of all departures."""
    links = materialize(
        transitions(distinct_views(records), max_idle)
        .groupBy("from_page", "to_page")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("host").alias("unique_hosts"),
        )
    )
    # A join, not a window: a hub may link to every page, and only a join can split it.
    departures = links.groupBy("from_page").agg(
        F.sum("transitions").alias("departures")
    )
    return (
        links.join(materialize(departures), "from_page")
        .withColumn("share", F.col("transitions") / F.col("departures"))
        .drop("departures")
    )


def page_rank(
    records: DataFrame, damping: float = 0.85, max_idle: int = MAX_IDLE
) -> DataFrame:
    """The PageRank of every viewed page, with links weighted by the moves that visitors made."""
    pages, links = _page_graph(records, max_idle)
    return graphs.page_rank(pages, links, damping).toDF("page", "score")


def click_depth(
    records: DataFrame, home: str = HOME_PAGE, max_idle: int = MAX_IDLE
) -> DataFrame:
    """Per viewed page: the fewest clicks from `home` along observed moves, and the page before.

    Both are null for a page that no chain of moves leads to.
    """
    pages, links = _page_graph(records, max_idle)
    reached = graphs.breadth_first_search(pages.filter(F.col("node") == home), links)
    return pages.join(reached, "node", "left").toDF("page", "depth", "via_page")


def pages_viewed_together(
    records: DataFrame, min_share: float = 0.005, min_baskets: int = 2
) -> DataFrame:
    """Pairs of pages that are in at least `min_share` of all baskets, with their lift.

    A basket is the set of pages that one host views on one day.
    """
    baskets = materialize(
        page_views(records)
        .select(
            F.concat_ws(" ", "date", "host").alias("group"), F.col("page").alias("item")
        )
        .distinct()
    )
    total = baskets.select("group").distinct().count()
    needed = max(min_baskets, math.ceil(total * Fraction(str(min_share))))
    expected = F.col("size_a").cast("double") * F.col("size_b")
    return overlapping_pairs(baskets, needed).select(
        F.col("item_a").alias("page_a"),
        F.col("item_b").alias("page_b"),
        F.col("shared").alias("baskets"),
        F.col("size_a").alias("baskets_a"),
        F.col("size_b").alias("baskets_b"),
        (F.col("shared") * float(total) / expected).alias("lift"),
    )


def _page_graph(records: DataFrame, max_idle: int) -> tuple[DataFrame, DataFrame]:
    views = materialize(distinct_views(records))
    links = (
        transitions(views, max_idle)
        .groupBy(F.col("from_page").alias("source"), F.col("to_page").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    return views.select(F.col("page").alias("node")).distinct(), links

"""Clickstream queries: page transitions, co-occurrence, PageRank and click depth."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.operators import navigation
from hitmill.queries.line_sql import PARSE_CTES
from hitmill.sources.dataset import read_records

TRANSITION_CTES = f"""{PARSE_CTES},
moves AS (
    SELECT host, instant, lag(page) OVER by_time AS from_page, page AS to_page
    FROM (SELECT DISTINCT host, instant, page FROM page_views)
    WINDOW by_time AS (PARTITION BY host ORDER BY instant, page)
    QUALIFY from_page <> to_page AND instant - lag(instant) OVER by_time <= 1800
)"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions."""
    return navigation.page_transitions(read_records(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""{TRANSITION_CTES}
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT host) AS unique_hosts,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS "share"
FROM moves GROUP BY from_page, to_page
"""


def pages_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page pairs frequently viewed by the same host on the same day."""
    return navigation.pages_viewed_together(read_records(spark, data_dir))


PAGES_VIEWED_TOGETHER_SQL = f"""{PARSE_CTES},
held AS (
    SELECT *, count(*) OVER (PARTITION BY page) AS size
    FROM (SELECT DISTINCT host, local_day, page FROM page_views)
),
total AS (SELECT count(DISTINCT (host, local_day)) AS n FROM held)
SELECT a.page AS page_a, b.page AS page_b, count(*) AS baskets, a.size AS baskets_a,
    b.size AS baskets_b, count(*) * (FROM total) / (a.size * b.size) AS lift
FROM held a JOIN held b USING (host, local_day) WHERE a.page < b.page
GROUP BY a.page, b.page, a.size, b.size HAVING baskets >= 2 AND baskets * 200 >= (FROM total)
"""


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the page transition graph."""
    return navigation.page_rank(read_records(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length, in clicks, from the home page to each page."""
    return navigation.click_depth(read_records(spark, data_dir))

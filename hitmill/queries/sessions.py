"""Sessionization queries using a 30-minute inactivity timeout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions import http
from hitmill.operators import funnels, sessions
from hitmill.queries.line_sql import PARSE_CTES, TOTAL_BYTES
from hitmill.sources.dataset import read_records

SESSION_CTES = f"""{PARSE_CTES},
visits AS (
    SELECT *, sum(opens) OVER (PARTITION BY host ORDER BY instant) AS visit
    FROM (
        SELECT *, coalesce(instant - lag(instant) OVER by_time > 1800, true)::INT AS opens
        FROM dated WINDOW by_time AS (PARTITION BY host ORDER BY instant)
    )
)"""


def host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests by host and return one row per session."""
    return sessions.host_sessions(read_records(spark, data_dir))


HOST_SESSIONS_SQL = f"""{SESSION_CTES}
SELECT host, min("datetime") AS session_start, max("datetime") AS session_end, count(*) AS requests,
    count(page) AS page_views, count(DISTINCT path) AS distinct_paths, {TOTAL_BYTES}
FROM visits GROUP BY host, visit
"""


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session entries, exits and bounces per page."""
    return sessions.entry_exit_pages(read_records(spark, data_dir))


ENTRY_EXIT_PAGES_SQL = f"""{SESSION_CTES},
journeys AS (
    SELECT list(page ORDER BY instant, page) AS pages
    FROM visits WHERE page IS NOT NULL GROUP BY host, visit
)
SELECT page, count(*) AS sessions, count(*) FILTER (page = entered) AS entries,
    count(*) FILTER (page = exited) AS exits, count(*) FILTER (different = 1) AS bounces
FROM (
    SELECT unnest(list_distinct(pages)) AS page, pages[1] AS entered, pages[-1] AS exited,
        list_unique(pages) AS different
    FROM journeys
)
GROUP BY page
"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per day."""
    return sessions.peak_concurrent_sessions(read_records(spark, data_dir))


PEAK_CONCURRENT_SESSIONS_SQL = f"""{SESSION_CTES},
open_seconds AS (
    SELECT host, visit, unnest(generate_series(min("datetime"), max("datetime"), INTERVAL 1 SECOND))
        AS moment
    FROM visits GROUP BY host, visit
),
peaks AS (
    SELECT moment::DATE AS utc_day, max(open) AS peak_sessions,
        arg_min(moment, (-open, moment)) AS peak_at
    FROM (SELECT moment, count(*) AS open FROM open_seconds GROUP BY moment) GROUP BY 1
)
SELECT utc_day, count(*) AS open_sessions, peak_sessions, peak_at
FROM (SELECT DISTINCT moment::DATE AS utc_day, host, visit FROM open_seconds)
JOIN peaks USING (utc_day) GROUP BY utc_day, peak_sessions, peak_at
"""


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure session drop-off across the funnel: home page, news index, article, download."""
    page = F.col("page")
    is_served = F.col("status").isin(http.OK, http.PARTIAL_CONTENT)
    stages = [
        page == "/",
        page == "/news/",
        page.startswith("/news/") & (page != "/news/"),
        is_served & F.col("resource").startswith("/files/"),
    ]
    return funnels.visit_funnel(read_records(spark, data_dir), stages)


VISIT_FUNNEL_SQL = f"""{SESSION_CTES},
home AS (
    SELECT *, min(instant) FILTER (page = '/') OVER (PARTITION BY host, visit) AS t1 FROM visits
),
news AS (
    SELECT *, min(instant) FILTER (page = '/news/' AND instant >= t1)
        OVER (PARTITION BY host, visit) AS t2
    FROM home
),
article AS (
    SELECT *, min(instant) FILTER (page LIKE '/news/_%' AND instant >= t2)
        OVER (PARTITION BY host, visit) AS t3
    FROM news
),
reached AS (
    SELECT host, min("datetime")::DATE AS start_day, unnest([1, 2, 3, 4]) AS stage,
        unnest([t1, t2, t3, min(instant) FILTER (
            status IN (200, 206) AND resource LIKE '/files/%' AND instant >= t3)]) AS reached_at
    FROM article WHERE t1 IS NOT NULL GROUP BY host, visit, t1, t2, t3
)
SELECT start_day, stage, count(reached_at) AS sessions,
    count(DISTINCT host) FILTER (reached_at IS NOT NULL) AS unique_hosts,
    sessions / nullif(lag(sessions) OVER (PARTITION BY start_day ORDER BY stage), 0) AS conversion
FROM reached GROUP BY start_day, stage
"""

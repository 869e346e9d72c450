"""Audience queries: host activity, user agents and retention."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.operators import audience
from hitmill.queries.line_sql import PARSE_CTES, TOTAL_BYTES
from hitmill.sources.dataset import read_records, read_table


def host_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's traffic, failed requests, first and last seen times, and top path."""
    return audience.host_profiles(read_records(spark, data_dir))


HOST_PROFILES_SQL = f"""{PARSE_CTES}
SELECT host, count(*) AS requests, count(*) FILTER (status BETWEEN 400 AND 599) AS failed_requests,
    count(DISTINCT path) AS distinct_paths, count(DISTINCT "date") AS active_days, {TOTAL_BYTES},
    min("datetime") AS first_seen, max("datetime") AS last_seen,
    first(path ORDER BY path_requests DESC, path) AS top_path
FROM (SELECT *, count(*) OVER (PARTITION BY host, path) AS path_requests FROM records)
GROUP BY host
"""


def host_history(
    spark: SparkSession, data_dir: str, host: str = "gw1.quenlo.example"
) -> DataFrame:
    """Aggregate one host's stored requests by day."""
    return audience.host_history(read_table(spark, data_dir, "processed_logs"), host)


HOST_HISTORY_SQL = f"""
SELECT log_date, count(*) AS requests, count(DISTINCT request) AS distinct_requests,
    count(*) FILTER (status BETWEEN 400 AND 599) AS failed_requests, {TOTAL_BYTES}
FROM processed_logs WHERE host = 'gw1.quenlo.example' GROUP BY log_date
"""


def host_domain_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored traffic by host domain."""
    return audience.host_domain_traffic(read_table(spark, data_dir, "processed_logs"))


HOST_DOMAIN_TRAFFIC_SQL = rf"""
SELECT CASE WHEN regexp_matches(name, ':|^\d+\.\d+\.\d+\.\d+$') THEN '(address)'
            ELSE regexp_extract(name, '([^.]*\.)?[^.]*$') END AS "domain",
    count(*) AS requests, count(DISTINCT name) AS unique_hosts, {TOTAL_BYTES}
FROM (
    SELECT translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name,
        size_bytes
    FROM processed_logs WHERE host IS NOT NULL
)
GROUP BY 1
"""


def agent_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by user agent (browser or tool)."""
    return audience.agent_traffic(read_records(spark, data_dir))


AGENT_TRAFFIC_SQL = rf"""{PARSE_CTES},
agents AS (
    SELECT *, quoted[4] AS said,
        regexp_extract_all(regexp_replace(said, '\([^)]*\)?', ' ', 'g'), ' ([A-Za-z][\w.-]*)/', 1)
            AS products
    FROM (SELECT *, string_split(tail, '"') AS quoted FROM records)
    WHERE len(quoted) >= 5 AND quoted[1] = ' ' AND quoted[3] = ' '
)
SELECT coalesce(
        CASE WHEN said LIKE 'Mozilla/%' THEN list_concat(
            regexp_extract_all(said, 'compatible; *([A-Za-z][^/ ;)]*)', 1),
            [p FOR p IN products IF p NOT IN ('AppleWebKit', 'Chrome', 'Gecko', 'Mobile', 'Mozilla',
                                              'Safari', 'Trident', 'Version')],
            [p FOR p IN ['Chrome', 'Safari', 'Trident'] IF contains(said, p || '/')])[1] END,
        nullif(nullif(split_part(split_part(said, ' ', 1), '/', 1), ''), '-')) AS agent,
    count(*) AS requests, count(DISTINCT host) AS unique_hosts,
    count(*) FILTER (status BETWEEN 400 AND 599) AS failed_requests, {TOTAL_BYTES}
FROM agents GROUP BY 1
"""


def robot_traffic_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily traffic by host label: robot, person or unknown."""
    labels = read_table(spark, data_dir, "host_labels")
    return audience.robot_traffic_by_day(read_records(spark, data_dir), labels)


ROBOT_TRAFFIC_BY_DAY_SQL = f"""{PARSE_CTES}
SELECT "date",
    CASE is_robot WHEN true THEN 'robot' WHEN false THEN 'person' ELSE 'unknown' END AS visitor,
    count(*) AS requests, count(DISTINCT host) AS unique_hosts, {TOTAL_BYTES},
    count(*) / sum(count(*)) OVER (PARTITION BY "date") AS "share"
FROM dated LEFT JOIN host_labels USING (host) GROUP BY "date", is_robot
"""


def rolling_active_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active hosts over rolling 1-, 7- and 30-day windows for each day."""
    return audience.rolling_active_hosts(read_records(spark, data_dir))


ROLLING_ACTIVE_HOSTS_SQL = f"""{PARSE_CTES},
active AS (
    SELECT *, min(local_day) OVER (PARTITION BY host) AS first_day
    FROM (SELECT DISTINCT host, local_day FROM dated)
)
SELECT today::VARCHAR AS "date", count(DISTINCT host) FILTER (first_day = today) AS new_hosts,
    count(DISTINCT host) FILTER (local_day = today) AS hosts_1d,
    count(DISTINCT host) FILTER (local_day > today - 7) AS hosts_7d,
    count(DISTINCT host) AS hosts_30d
FROM (SELECT DISTINCT local_day AS today FROM active)
JOIN active ON local_day BETWEEN today - 29 AND today
GROUP BY today
"""


def weekly_host_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new hosts."""
    return audience.weekly_host_retention(read_records(spark, data_dir))


WEEKLY_HOST_RETENTION_SQL = f"""{PARSE_CTES},
active AS (SELECT DISTINCT host, date_trunc('week', local_day)::DATE AS monday FROM dated),
cohorts AS (
    SELECT host, min(monday) AS cohort_week,
        count(*) OVER (PARTITION BY min(monday)) AS cohort_hosts
    FROM active GROUP BY host
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_later, count(*) AS active_hosts,
    cohort_hosts, count(*) / cohort_hosts AS retention
FROM active JOIN cohorts USING (host) GROUP BY cohort_week, monday, cohort_hosts
"""


def host_request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that exceeded 20 requests in any sliding one-minute window."""
    return audience.host_request_bursts(read_records(spark, data_dir))


HOST_REQUEST_BURSTS_SQL = f"""{PARSE_CTES},
loads AS (
    SELECT host, "datetime",
        count(*) OVER (PARTITION BY host ORDER BY instant RANGE 59 PRECEDING) AS in_minute
    FROM dated
)
SELECT host, max(in_minute) AS peak_requests,
    first("datetime" ORDER BY in_minute DESC, "datetime") AS peak_at,
    count(DISTINCT "datetime") AS seconds_over
FROM loads WHERE in_minute > 20 GROUP BY host
"""


def visitor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into connected components linked by shared usernames."""
    return audience.visitor_groups(read_records(spark, data_dir))


VISITOR_GROUPS_SQL = f"""{PARSE_CTES},
links AS (SELECT DISTINCT host, auth_user FROM records WHERE auth_user <> '-' AND status <> 401),
named AS (
    WITH RECURSIVE reach(origin, host) AS (
        SELECT host, host FROM links
        UNION
        SELECT origin, b.host
        FROM reach JOIN links a USING (host) JOIN links b USING (auth_user) WHERE origin < b.host
    )
    SELECT host, min(origin) AS group_host FROM reach GROUP BY host
),
sizes AS (
    SELECT group_host, count(DISTINCT host) AS group_hosts, count(DISTINCT auth_user) AS group_users
    FROM named JOIN links USING (host) GROUP BY group_host
)
SELECT host, group_host, group_hosts, group_users FROM named JOIN sizes USING (group_host)
"""

"""Time-series traffic queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hitmill.operators import traffic
from hitmill.queries.line_sql import DAY_OF_LOG_DATE, NOT_FOUND, PARSE_CTES, TOTAL_BYTES
from hitmill.sources.dataset import read_records, read_table


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the standard traffic metrics by day, by month and overall."""
    return traffic.traffic_rollup(read_records(spark, data_dir))


TRAFFIC_ROLLUP_SQL = f"""{PARSE_CTES}
SELECT CASE WHEN "date" IS NOT NULL THEN 'day' WHEN "month" IS NOT NULL THEN 'month' ELSE 'all' END
        AS grain,
    coalesce("date", "month", 'all') AS period, count(*) AS requests,
    count(DISTINCT host) AS unique_hosts, {NOT_FOUND}, {TOTAL_BYTES},
    avg(size_bytes) AS avg_response_size
FROM dated GROUP BY GROUPING SETS (("date"), ("month"), ())
"""


def daily_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests with a 7-day moving average, week-over-week ratio and running total."""
    return traffic.daily_traffic_trend(read_records(spark, data_dir))


DAILY_TRAFFIC_TREND_SQL = f"""{PARSE_CTES},
daily AS (SELECT "date", local_day, count(*) AS requests FROM dated GROUP BY ALL)
SELECT d."date", d.requests,
    sum(e.requests) FILTER (d.local_day - e.local_day < 7) / 7 AS mean_7d,
    d.requests / sum(e.requests) FILTER (d.local_day - e.local_day = 7) AS week_ratio,
    sum(e.requests)::BIGINT AS running_total
FROM daily d JOIN daily e ON e.local_day <= d.local_day GROUP BY d."date", d.requests
"""


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by UTC day of week and hour."""
    return traffic.weekday_hour_profile(read_records(spark, data_dir))


WEEKDAY_HOUR_PROFILE_SQL = f"""{PARSE_CTES},
placed AS (
    SELECT (isodow("datetime") - 1) * 24 + hour("datetime") AS slot, host, size_bytes,
        count(*) OVER (PARTITION BY instant) AS in_second
    FROM dated
)
SELECT (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS "hour", count(host) AS requests,
    count(DISTINCT host) AS unique_hosts, {TOTAL_BYTES},
    coalesce(max(in_second), 0) AS peak_per_second
FROM range(168) slots(slot) LEFT JOIN placed USING (slot) GROUP BY slot
"""


def error_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours whose 5xx error rate is far above the trailing 7-day baseline."""
    return traffic.error_spike_hours(read_records(spark, data_dir))


ERROR_SPIKE_HOURS_SQL = f"""{PARSE_CTES},
hourly AS (
    SELECT date_trunc('hour', "datetime") AS hour_start, count(*) AS requests,
        count(*) FILTER (status BETWEEN 500 AND 599) AS errors
    FROM dated GROUP BY 1
)
SELECT h.hour_start, h.requests, h.errors,
    sum(b.requests)::BIGINT AS base_requests, sum(b.errors)::BIGINT AS base_errors
FROM hourly h
JOIN hourly b ON b.hour_start < h.hour_start AND b.hour_start >= h.hour_start - INTERVAL 168 HOUR
GROUP BY h.hour_start, h.requests, h.errors
HAVING h.errors >= 3 AND h.errors * sum(b.requests) > 5 * sum(b.errors) * h.requests
"""


def traffic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than ten minutes between consecutive requests."""
    return traffic.traffic_gaps(read_records(spark, data_dir))


TRAFFIC_GAPS_SQL = f"""{PARSE_CTES}
SELECT lag("datetime") OVER earlier AS gap_start, "datetime" AS gap_end,
    instant - lag(instant) OVER earlier AS gap_seconds
FROM dated WINDOW earlier AS (ORDER BY instant) QUALIFY gap_seconds > 600
"""


def status_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by status class for each day in the log table."""
    return traffic.status_mix_by_day(read_table(spark, data_dir, "processed_logs"))


STATUS_MIX_BY_DAY_SQL = """
SELECT log_date,
    count(*) FILTER (status BETWEEN 200 AND 299) AS ok_2xx,
    count(*) FILTER (status BETWEEN 300 AND 399) AS redirect_3xx,
    count(*) FILTER (status BETWEEN 400 AND 499) AS client_4xx,
    count(*) FILTER (status BETWEEN 500 AND 599) AS server_5xx,
    count(*) FILTER (status NOT BETWEEN 200 AND 599) AS other_status,
    count(*) - count(status) AS no_status,
    (client_4xx + server_5xx) / nullif(count(status), 0) AS error_rate
FROM processed_logs GROUP BY log_date
"""


def date_range_report(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2023, 11, 20),
    end: date = date(2023, 12, 5),
) -> DataFrame:
    """Compute the standard daily metrics from the log table for `start` to `end`, inclusive."""
    return traffic.date_range_report(
        read_table(spark, data_dir, "processed_logs"), start, end
    )


DATE_RANGE_REPORT_SQL = f"""
SELECT log_day, count(*) AS requests, count(DISTINCT host) AS unique_hosts, {NOT_FOUND},
    avg(size_bytes) AS avg_response_size
FROM (SELECT *, {DAY_OF_LOG_DATE} AS log_day FROM processed_logs)
WHERE log_day BETWEEN DATE '2023-11-20' AND DATE '2023-12-05' GROUP BY log_day
"""

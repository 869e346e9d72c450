"""Jobs that build a table or summary from a dataset and write to the run's scratch directory."""

import os

from pyspark.sql import DataFrame, SparkSession

from hitmill.operators.parse import to_stored_rows
from hitmill.plans import load, maintenance, sharing, summaries
from hitmill.queries.line_sql import DAY_OF_LOG_DATE, PARSE_CTES, TOTAL_BYTES
from hitmill.sources.dataset import read_lines, read_table
from hitmill.workspace import create_scratch_database, make_scratch_path

SECRET_VARIABLE = "HITMILL_SECRET"


def ingest_rotated_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid archives into a new log table and return the load result for every archive."""
    archives = read_table(spark, data_dir, "log_archives")
    table = f"{create_scratch_database(spark)}.processed_logs"
    return load.ingest_rotated_archives(
        archives, table, make_scratch_path(spark, "damaged")
    ).details


def pseudonymize_logs(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Write a copy of the logs with pseudonymized hosts and usernames, and return its records.

    `secret` defaults to HITMILL_SECRET. If neither is set, a hardcoded key is used and the
    pseudonyms are only suitable for previews.
    """
    key = (secret or os.environ.get(SECRET_VARIABLE, "preview")).encode()
    lines_df = read_lines(spark, data_dir)
    return sharing.pseudonymize_logs(
        lines_df, make_scratch_path(spark, "shared"), key
    ).records


def migrate_to_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the log table to one partitioned by calendar date and return per-day statistics."""
    logs_df = read_table(spark, data_dir, "processed_logs")
    return maintenance.migrate_to_calendar_days(
        logs_df, f"{create_scratch_database(spark)}.calendar_logs"
    )


MIGRATE_TO_CALENDAR_DAYS_SQL = f"""
SELECT {DAY_OF_LOG_DATE} AS log_day, count(*) AS total_rows,
    count(DISTINCT log_date) AS source_keys, count(DISTINCT host) AS unique_hosts, {TOTAL_BYTES}
FROM processed_logs GROUP BY 1
"""


def daily_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the log table by day and status, then upsert aggregates of the new log lines."""
    output_dir = make_scratch_path(spark, "summary")
    summaries.upsert_daily_summary(
        read_table(spark, data_dir, "processed_logs"), output_dir, "history"
    )
    summaries.upsert_daily_summary(
        to_stored_rows(read_lines(spark, data_dir)), output_dir, "landed"
    )
    return summaries.read_daily_summary(spark, output_dir)


DAILY_SUMMARY_UPSERT_SQL = f"""{PARSE_CTES}
SELECT log_date, status, count(*) AS requests, {TOTAL_BYTES}, avg(size_bytes) AS avg_response_size,
    CASE WHEN bool_and(landed) THEN 'inserted' WHEN bool_or(landed) THEN 'updated' ELSE 'kept' END
        AS outcome
FROM (
    SELECT log_date, status, size_bytes, false AS landed FROM processed_logs
    UNION ALL
    SELECT log_date, status, size_bytes, true FROM stored
)
GROUP BY log_date, status
"""

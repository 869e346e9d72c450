"""Standard reports on the log table and on uploaded files.

Each query runs the corresponding job, which writes CSV output to the run's scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from hitmill.functions import http
from hitmill.operators import parse
from hitmill.plans import reports
from hitmill.queries.line_sql import PATH_OF_REQUEST
from hitmill.sources.csv import read_csv_records
from hitmill.sources.dataset import attach_log_table, read_table, read_uploads
from hitmill.workspace import make_scratch_path


def top_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent full request lines."""
    return _run_table_report(spark, data_dir, "top_requests")


TOP_REQUESTS_SQL = """
SELECT request, count(*) AS total_requests FROM processed_logs GROUP BY request
ORDER BY total_requests DESC, request NULLS FIRST LIMIT 10
"""


def table_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested paths, regardless of method or protocol."""
    return _run_table_report(spark, data_dir, "top_paths")


TABLE_TOP_PATHS_SQL = f"""
SELECT path AS request, count(*) AS total_requests
FROM (SELECT {PATH_OF_REQUEST} AS path FROM processed_logs) GROUP BY path
ORDER BY total_requests DESC, path NULLS FIRST LIMIT 10
"""


def table_busiest_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hosts with the most rows in the log table."""
    return _run_table_report(spark, data_dir, "busiest_hosts")


TABLE_BUSIEST_HOSTS_SQL = """
SELECT host, count(*) AS total_requests FROM processed_logs GROUP BY host
ORDER BY total_requests DESC, host NULLS FIRST LIMIT 10
"""


def traffic_by_log_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log table rows per `log_date`."""
    return _run_table_report(spark, data_dir, "traffic_by_log_date")


TRAFFIC_BY_LOG_DATE_SQL = """
SELECT log_date, count(*) AS daily_requests FROM processed_logs GROUP BY log_date
ORDER BY log_date NULLS FIRST
"""


def unique_hosts_by_month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct hosts per month name, combining all years."""
    return _run_table_report(spark, data_dir, "unique_hosts_by_month_name")


UNIQUE_HOSTS_BY_MONTH_NAME_SQL = """
SELECT substr(log_date, 4, 3) AS "month", count(DISTINCT host) AS unique_users
FROM processed_logs GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def table_not_found_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 404 responses in the log table."""
    return _run_table_report(spark, data_dir, "not_found_total")


TABLE_NOT_FOUND_TOTAL_SQL = (
    "SELECT count(*) AS total_404s FROM processed_logs WHERE status = 404"
)


def table_mean_size_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean response size per status code in the log table."""
    return _run_table_report(spark, data_dir, "mean_size_by_status")


TABLE_MEAN_SIZE_BY_STATUS_SQL = """
SELECT status, avg(size_bytes) AS avg_response_size FROM processed_logs GROUP BY status
ORDER BY status NULLS FIRST
"""


def row_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the log table."""
    return _run_table_report(spark, data_dir, "row_total")


ROW_TOTAL_SQL = "SELECT count(*) AS total_rows FROM processed_logs"

FAILING_HOSTS_SQL = """
SELECT host, count(*) AS total_requests,
    count(CASE WHEN status BETWEEN 400 AND 599 THEN 1 END) AS failed_requests,
    count(DISTINCT CASE WHEN status BETWEEN 400 AND 599 THEN log_date END) AS failed_days
FROM processed_logs
WHERE host IS NOT NULL
GROUP BY host
HAVING failed_requests > 0
"""


def table_sql_query(
    spark: SparkSession, data_dir: str, statement: str = FAILING_HOSTS_SQL
) -> DataFrame:
    """Run a SQL statement on `processed_logs`; the default lists hosts with failed requests."""
    database = attach_log_table(spark, data_dir)
    return reports.run_sql(
        spark, database, statement, make_scratch_path(spark, "sql")
    ).result


def export_not_found_csv(
    spark: SparkSession, data_dir: str, status: int = http.NOT_FOUND
) -> DataFrame:
    """Export log table rows matching `status` to CSV and return the lines without headers."""
    output_dir = make_scratch_path(spark, "export")
    reports.export_status_csv(
        read_table(spark, data_dir, "processed_logs"), output_dir, status
    )
    return read_csv_records(spark, output_dir, parse.STORED_COLUMNS)


EXPORT_NOT_FOUND_CSV_SQL = r"""
SELECT array_to_string(
    [CASE WHEN regexp_matches(cell, '[,"\r\n]') THEN '"' || replace(cell, '"', '""') || '"'
          ELSE coalesce(cell, '') END
     FOR cell IN [host, ident, auth_user, request, status::VARCHAR, size_bytes::VARCHAR, log_date]],
    ',') AS csv_line
FROM processed_logs WHERE status = 404
"""


def report_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six reports for each uploaded file."""
    uploads = read_uploads(spark, data_dir)
    return reports.report_from_uploads(
        uploads, output=make_scratch_path(spark, "uploads")
    ).result


def _run_table_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = f"{attach_log_table(spark, data_dir)}.processed_logs"
    return reports.report_from_table(
        spark, table, name, make_scratch_path(spark, name)
    ).result

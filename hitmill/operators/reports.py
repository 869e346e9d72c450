"""The six standard reports, computed from records or from the stored rows of the log table.

The two inputs intentionally give different results. Stored rows have an unvalidated day key and a
null group for unmatched lines; records have validated dates and no such group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions import clock, http
from hitmill.operators.parse import drop_undated, filter_status, split_request


def top_k(counts: DataFrame, measure: str, key: str, n: int) -> DataFrame:
    """Return the top `n` rows by `measure`, breaking ties by ascending `key`, nulls first."""
    return counts.orderBy(F.desc(measure), F.asc_nulls_first(key)).limit(n)


def order_report(report: DataFrame, key: str) -> DataFrame:
    """Sort by `key`, nulls first. Strings sort in byte order, so day keys are not chronological."""
    return report.orderBy(F.asc_nulls_first(key))


def add_month_name(stored: DataFrame) -> DataFrame:
    """Add `month`: the three-letter month abbreviation from `log_date`, without the year."""
    return stored.withColumn("month", clock.month_name(F.col("log_date")))


def top_requests(stored: DataFrame, n: int = 10) -> DataFrame:
    """Return the most frequent request lines; GET and HEAD of one path are counted separately."""
    return top_k(
        _count_by(stored, "request", "total_requests"), "total_requests", "request", n
    )


def top_stored_paths(stored: DataFrame, n: int = 10) -> DataFrame:
    """Return `top_requests` grouped by path, ignoring method and protocol."""
    return top_requests(split_request(stored).select(F.col("path").alias("request")), n)


def top_paths(records: DataFrame, n: int = 20) -> DataFrame:
    """Return the most requested paths, including query strings."""
    return top_k(_count_by(records, "path", "count"), "count", "path", n)


def busiest_hosts(rows: DataFrame, n: int = 10) -> DataFrame:
    """Return the hosts with the most records or stored rows."""
    return top_k(_count_by(rows, "host", "total_requests"), "total_requests", "host", n)


def daily_traffic(records: DataFrame) -> DataFrame:
    """Count records with a valid timestamp per day, using each line's local time."""
    counts = _count_by(drop_undated(records), "day", "count")
    date = clock.iso_date(F.col("day")).alias("date")
    return order_report(counts.select(date, "count"), "date")


def traffic_by_log_date(stored: DataFrame) -> DataFrame:
    """Count stored rows per day key, including invalid and null keys."""
    return order_report(_count_by(stored, "log_date", "daily_requests"), "log_date")


def monthly_unique_hosts(records: DataFrame) -> DataFrame:
    """Return the exact distinct host count per year and month."""
    return _hosts_by_month(drop_undated(records), "unique_hosts")


def unique_hosts_by_month_name(stored: DataFrame) -> DataFrame:
    """Return the exact distinct host count per month name, across all years."""
    return _hosts_by_month(add_month_name(stored), "unique_users")


def not_found_total(rows: DataFrame) -> DataFrame:
    """Return the number of 404 responses as a single-row DataFrame."""
    return filter_status(rows, http.NOT_FOUND).agg(F.count("*").alias("total_404s"))


def mean_size_by_status(rows: DataFrame) -> DataFrame:
    """Compute the mean response size per status, ignoring null sizes."""
    means = rows.groupBy("status").agg(F.avg("size_bytes").alias("avg_response_size"))
    return order_report(means, "status")


def row_total(rows: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return rows.agg(F.count("*").alias("total_rows"))


def _count_by(rows: DataFrame, key: str, measure: str) -> DataFrame:
    return rows.groupBy(key).agg(F.count("*").alias(measure))


def _hosts_by_month(rows: DataFrame, measure: str) -> DataFrame:
    return order_report(
        rows.groupBy("month").agg(F.count_distinct("host").alias(measure)), "month"
    )

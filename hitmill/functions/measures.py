"""Aggregate expressions shared across reports, based on the `status` and `size_bytes` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitmill.functions import http


def sum_bytes(column: str = "size_bytes") -> Column:
    """Sum 64-bit sizes as an exact decimal to avoid overflow, returning 0 if there are none."""
    return F.coalesce(F.sum(F.col(column).cast("decimal(38, 0)")), F.lit(0))


def total_bytes(column: str = "size_bytes") -> Column:
    """Cast `sum_bytes` to BIGINT, returning null instead of raising on overflow."""
    return sum_bytes(column).try_cast("long")


def sum_stored_bytes() -> Column:
    """Sum the log table's 32-bit sizes, returning 0 if there are none."""
    return F.coalesce(F.sum("size_bytes"), F.lit(0))


def count_status(status: int) -> Column:
    """Count responses with the given `status`."""
    return F.count_if(F.col("status") == status)


def not_found() -> Column:
    """Count 404 responses."""
    return count_status(http.NOT_FOUND)


def count_failures() -> Column:
    """Count client and server errors (4xx and 5xx)."""
    return F.count_if(http.is_failure(F.col("status")))


def count_server_errors() -> Column:
    """Count server errors (5xx)."""
    return F.count_if(http.is_server_error(F.col("status")))


def sum_where(condition: Column, column: str) -> Column:
    """Sum `column` over rows matching `condition`, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Sum partial counts, preserving the column names."""
    return [F.sum(column).alias(column) for column in columns]


def control_totals() -> list[Column]:
    """Return reconciliation aggregates: row count, distinct host count and total bytes."""
    return [
        F.count("*").alias("total_rows"),
        F.count_distinct("host").alias("unique_hosts"),
        sum_stored_bytes().alias("total_bytes"),
    ]

"""Log table maintenance: compaction, retention, erasure and migration to date partitions."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions import clock, measures
from hitmill.plans import staging
from hitmill.plans.checks import require_equal_counts
from hitmill.sources import log_table
from hitmill.sources.log_table import DEFAULT_BUCKETS, Day, materialize_summary
from hitmill.workspace import materialize

log = logging.getLogger(__name__)


class IncompleteErasureError(RuntimeError):
    """The hosts were deleted from the table but may remain in orphaned staging files."""


def describe_days(spark: SparkSession, table: str) -> DataFrame:
    """Return the row, distinct host, byte and data file counts for each day partition."""
    day_column = log_table.get_table_layout(spark, table).day_column
    file_count = F.count_distinct("_metadata.file_name").alias("data_files")
    by_day = log_table.scan_log_table(spark, table).groupBy(day_column)
    return materialize_summary(by_day.agg(*measures.control_totals(), file_count))


def compact_log_table(
    spark: SparkSession,
    table: str,
    split_hot_buckets: bool = False,
    file_rows: int = 10_000_000,
) -> list[Day]:
    """Compact buckets that exceed their target file count and return the affected days.

    An interrupted run loses no rows. By default, each day and bucket is written as one file by a
    single task. For skewed buckets, `split_hot_buckets` allows one file per `file_rows` rows.
    """
    staging.apply_staged_changes(spark, table)
    target_files = F.ceil(F.sum("rows") / file_rows) if split_hot_buckets else F.lit(1)
    parts = F.when(F.count("*") > target_files, target_files).alias("parts")
    by_bucket = log_table.data_files(spark, table).groupBy("day", "bucket")
    buckets = materialize_summary(
        by_bucket.agg(F.collect_list("file").alias("files"), parts)
    )
    days = staging.rewrite_buckets(table, buckets)
    log.info("compacted %d days of %s", len(days), table)
    return days


def erase_hosts(hosts: DataFrame, table: str) -> DataFrame:
    """Delete all rows for the given `host` values, e.g. for right-to-erasure requests.

    Only buckets with matching rows are rewritten. Returns the counts of erased hosts, erased rows
    and remaining rows for each affected day. Raises `IncompleteErasureError` after the deletion if
    killed runs left orphaned staging directories, which the table's owner must remove.
    """
    spark = hosts.sparkSession
    staging.apply_staged_changes(spark, table)
    hosts = materialize(hosts.select("host", F.lit(True).alias("listed")).distinct())
    should_erase = F.col("listed").isNotNull()
    buckets = materialize_summary(
        log_table.data_files(spark, table, "host")
        .join(hosts, "host", "left")
        .groupBy("day", "bucket")
        .agg(
            F.collect_set("file").alias("files"),
            F.count_distinct(F.when(should_erase, F.col("host"))).alias("erased_hosts"),
            measures.sum_where(should_erase, "rows").alias("erased_rows"),
            measures.sum_where(~should_erase, "rows").alias("rows_left"),
        )
        .withColumn("parts", F.when(F.col("erased_rows") > 0, F.size("files")))
    )
    staging.rewrite_buckets(
        table, buckets, lambda df: df.join(hosts, "host", "left_anti")
    )
    if orphaned_dirs := staging.list_orphaned_staging_dirs(spark, table):
        raise IncompleteErasureError(
            f"erased, but also delete {', '.join(map(str, orphaned_dirs))}"
        )

    day = F.col("day").alias(log_table.get_table_layout(spark, table).day_column)
    totals = measures.sum_columns("erased_hosts", "erased_rows", "rows_left")
    return buckets.groupBy(day).agg(*totals).filter(F.col("erased_rows") > 0)


def expire_old_days(spark: SparkSession, table: str, cutoff: date) -> DataFrame:
    """Drop day partitions before `cutoff`, comparing partition keys as dates rather than strings.

    Partitions with null, malformed or invalid dates never expire. Returns each day's row count
    before and after the drop.
    """
    staging.apply_staged_changes(spark, table)
    day_column = log_table.get_table_layout(spark, table).day_column
    before = materialize_summary(
        log_table.scan_log_table(spark, table).groupBy(day_column).count()
    )
    day = (
        F.col(day_column)
        if (day_column, "date") in before.dtypes
        else clock.calendar_day(F.col(day_column))
    )
    is_expired = F.coalesce(day < cutoff, F.lit(False))
    expired_days = log_table.collect_distinct_days(
        before.filter(is_expired), day_column
    )
    log_table.drop_days(spark, table, expired_days)
    log.info("dropped %d days of %s", len(expired_days), table)

    after = (
        log_table.scan_log_table(spark, table)
        .groupBy(day_column)
        .agg(F.count("*").alias("left"))
    )
    return (
        before.unionByName(materialize_summary(after), allowMissingColumns=True)
        .fillna(0, ["count", "left"])
        .groupBy(day_column)
        .agg(
            is_expired.alias("expired"),
            F.sum("count").alias("rows_before"),
            F.sum("left").alias("rows_after"),
        )
    )


def migrate_to_calendar_days(
    stored: DataFrame,
    target_table: str,
    buckets: int = DEFAULT_BUCKETS,
    location: str | None = None,
) -> DataFrame:
    """Copy stored rows to a table partitioned by `log_day`, the date parsed from `log_date`.

    Keys that differ only in case are merged, and unparseable keys go to the null partition. Fails
    if the source and target row counts differ. Returns control totals for each new partition.
    """
    spark = stored.sparkSession
    schema = f"{log_table.STORED_SCHEMA}, log_day DATE"
    log_table.create_log_table(
        spark,
        target_table,
        buckets,
        location=location,
        schema=schema,
        day_column="log_day",
    )
    staging.apply_staged_changes(spark, target_table)
    dated = stored.withColumn("log_day", clock.calendar_day(F.col("log_date")))
    log_table.overwrite_day_partitions(dated, target_table)

    migrated = log_table.scan_log_table(spark, target_table)
    require_equal_counts(f"rows of {target_table}", migrated.count(), stored.count())
    total_rows, *other_totals = measures.control_totals()
    source_keys = F.count_distinct("log_date").alias("source_keys")
    return materialize_summary(
        migrated.groupBy("log_day").agg(total_rows, source_keys, *other_totals)
    )

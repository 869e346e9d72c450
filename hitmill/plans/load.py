"""Jobs that load raw lines into the log table.

A load overwrites only the day partitions present in its input, so the input must include all files
for each of those days. See `hitmill.plans.incremental` for appending files incrementally.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions import measures
from hitmill.operators import parse, quality
from hitmill.operators.reports import row_total
from hitmill.plans import staging
from hitmill.sources import log_table
from hitmill.sources.archives import unpack_archives
from hitmill.sources.csv import write_csv
from hitmill.sources.log_table import DEFAULT_BUCKETS
from hitmill.sources.text import Paths, scan_log_lines
from hitmill.sources.text_table import scan_text_table
from hitmill.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The table's row count after a load, and a lazily evaluated summary of what was loaded."""

    table_rows: int
    details: DataFrame


def create_raw_log_view(
    spark: SparkSession, source: Paths, view_name: str = "raw_logs"
) -> DataFrame:
    """Register the temporary view `view_name` over raw log files, and return it.

    Each line becomes a row, with all columns null unless it fully matches the log format. Files are
    listed when the view is created, so recreate it to pick up new ones.
    """
    raw_logs = parse.extract_fields_strict(scan_log_lines(spark, source)).select(
        *parse.RAW_COLUMNS
    )
    raw_logs.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def count_table_rows(spark: SparkSession, table: str) -> int:
    """Log and return the table's row count, as the final check of every load."""
    with log_table.split_scans(spark):
        row_count = row_total(spark.table(table)).first().total_rows
    log.info("%s holds %d rows", table, row_count)
    return row_count


def load_rows(df: DataFrame, table: str, num_buckets: int = DEFAULT_BUCKETS) -> int:
    """Create the table if needed, overwrite the days in `df`, and return the table's row count."""
    spark = df.sparkSession
    log_table.create_log_table(spark, table, num_buckets)
    staging.apply_staged_changes(spark, table)
    log_table.overwrite_day_partitions(df, table)
    return count_table_rows(spark, table)


def ingest_logs(
    spark: SparkSession,
    landing_paths: Paths,
    table: str,
    num_buckets: int = DEFAULT_BUCKETS,
) -> int:
    """Load every line of the landed files without modifying them; return the table's row count."""
    return load_rows(
        parse.to_stored_rows(scan_log_lines(spark, landing_paths)), table, num_buckets
    )


def import_text_table(
    spark: SparkSession, folder: str, table: str, num_buckets: int = DEFAULT_BUCKETS
) -> int:
    """Import the day partitions of a tab-delimited Hive table, without needing its raw logs."""
    return load_rows(scan_text_table(spark, folder), table, num_buckets)


def reload_landed_files(
    lines: DataFrame, files: DataFrame, table: str, num_buckets: int = DEFAULT_BUCKETS
) -> LoadResult:
    """Reload the table from the latest delivery of each file name.

    `details` summarizes each day of the resulting table and flags whether this load `replaced` it.
    """
    spark = lines.sparkSession
    log_table.create_log_table(spark, table, num_buckets)
    staging.apply_staged_changes(spark, table)
    # Every write generates new file names, so a day was overwritten if its first file changed.
    first_file = F.min("_metadata.file_path").alias("file")
    before = log_table.materialize_summary(
        spark.table(table).groupBy("log_date").agg(first_file)
    )
    row_count = load_rows(
        parse.to_stored_rows(quality.drop_superseded_lines(lines, files)), table
    )

    by_day = log_table.scan_log_table(spark, table).groupBy("log_date")
    after = log_table.materialize_summary(
        by_day.agg(first_file, *measures.control_totals())
    )
    joined = after.join(before.select("file", F.lit(True).alias("old")), "file", "left")
    metric_cols = joined.drop("log_date", "file", "old").columns
    return LoadResult(
        row_count,
        joined.select("log_date", F.isnull("old").alias("replaced"), *metric_cols),
    )


def preview_reload(lines: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Dry-run a load of `lines`: report rows lost and gained per day, reading only those days."""
    incoming = materialize(parse.to_stored_rows(lines))
    return quality.reload_impact(
        log_table.filter_matching_days(stored_rows, incoming, "log_date"), incoming
    )


def ingest_rotated_archives(
    archives: DataFrame,
    table: str,
    corrupt_report_path: str,
    key: str = "archive_id",
    num_buckets: int = DEFAULT_BUCKETS,
) -> LoadResult:
    """Append valid gzip archives to the table, and list corrupt ones at `corrupt_report_path`.

    An archive is identified by its key and content hash, and is loaded only once. A corrupt one is
    skipped entirely, even if partly readable. `details` has one row per archive not loaded before.
    """
    spark = archives.sparkSession
    log_table.create_log_table(spark, table, num_buckets)
    staging.apply_staged_changes(spark, table)
    journal = log_table.get_table_journal(spark, table, staging.ARCHIVES)
    fingerprint = F.concat_ws(":", F.col(key).cast("string"), F.sha2("file_bytes", 256))
    loaded_archives = journal.read_part("archives", "identity STRING")
    new_archives = archives.join(
        loaded_archives, fingerprint == F.col("identity"), "left_anti"
    )

    unpacked = unpack_archives(new_archives, key).withColumn(
        "is_line", F.col("line").isNotNull()
    )
    rows = materialize(parse.to_stored_rows(unpacked, key, "damaged", "is_line"))
    corrupt_keys = materialize(rows.filter("damaged").select(key))
    write_csv(
        archives.drop("file_bytes").join(corrupt_keys, key, "left_semi"),
        corrupt_report_path,
    )
    with (
        journal.drafting(journal.next_number()) as staging_dir,
        staging.staging_table(spark, table, staging_dir) as staging_table,
    ):
        valid_archives = new_archives.select(key, fingerprint.alias("identity")).join(
            corrupt_keys, key, "left_anti"
        )
        valid_archives.write.parquet(str(staging_dir / "archives"))
        log_table.append_rows(rows.filter("is_line"), staging_table)
    staging.apply_staged_changes(spark, table)

    details = rows.groupBy(key, "damaged").agg(
        F.count_if("is_line").alias("total_rows"),
        F.count_if(F.col("is_line") & F.col("host").isNull()).alias("unmatched_rows"),
        measures.sum_stored_bytes().alias("total_bytes"),
    )
    return LoadResult(count_table_rows(spark, table), details)

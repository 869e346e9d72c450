"""Incremental loads into the log table, at a cost that depends only on the new files.

The names of new files are staged together with their rows (see `hitmill.plans.staging`), so every
line is loaded exactly once, even if a run is interrupted.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.operators.parse import to_stored_rows
from hitmill.plans import staging
from hitmill.plans.load import count_table_rows
from hitmill.sources import log_table
from hitmill.sources.journal import Journal
from hitmill.sources.location import escape_glob
from hitmill.sources.text import list_files, scan_log_lines
from hitmill.workspace import materialize, temporary_tables

log = logging.getLogger(__name__)

_HISTORY_SCHEMA = "run_no INT, log_date STRING, new_rows BIGINT, total_rows BIGINT"


def load_new_files(
    spark: SparkSession,
    landing_path: str,
    table: str,
    num_buckets: int = log_table.DEFAULT_BUCKETS,
    on_progress: Callable[[str], None] = log.debug,
    run_no: int | None = None,
    files_per_batch: int = 20_000,
) -> int:
    """Append the landed files that no earlier run has loaded, and return the table's row count.

    A file is identified by its path, size and modification time, so one redelivered under the same
    name counts as new. The journal of loaded files is stored in the table's directory, hidden from
    readers. A backlog is processed in batches, each committed independently.
    `on_progress` is called with each day partition directory as it completes. `run_no` identifies
    the run in `load_history` and defaults to the last recorded run number plus one.
    """
    log_table.create_log_table(spark, table, num_buckets)
    staging.apply_staged_changes(spark, table, on_progress)
    journal = log_table.get_table_journal(spark, table, staging.LOADS)
    if run_no is None:
        run_no = (load_history(spark, table).agg(F.max("run_no")).first()[0] or 0) + 1

    landed_files = list_files(spark, landing_path).drop("file_bytes")
    staged_count = files_per_batch
    while staged_count == files_per_batch:
        new_files = landed_files.join(
            journal.read_part("files", landed_files.schema),
            landed_files.columns,
            "left_anti",
        )
        with temporary_tables(spark):
            staged_count = _stage_batch(
                new_files.orderBy("file_name").limit(files_per_batch),
                table,
                journal,
                run_no,
            )
        staging.apply_staged_changes(spark, table, on_progress)
    return count_table_rows(spark, table)


def load_history(spark: SparkSession, table: str) -> DataFrame:
    """Return the number of rows added and the resulting total row count, per run and day."""
    journal = log_table.get_table_journal(spark, table, staging.LOADS)
    return (
        journal.read_part("days", _HISTORY_SCHEMA)
        .groupBy("run_no", "log_date")
        .agg(
            F.sum("new_rows").alias("new_rows"), F.max("total_rows").alias("total_rows")
        )
    )


def _stage_batch(files: DataFrame, table: str, journal: Journal, run_no: int) -> int:
    """Write the journal entry for a batch of files, if non-empty, and return the file count."""
    spark = files.sparkSession
    paths = [
        escape_glob(file.file_name) for file in files.select("file_name").collect()
    ]
    if not paths:
        return 0
    with (
        journal.drafting(journal.next_number()) as staging_dir,
        staging.staging_table(spark, table, staging_dir) as staging_table,
        log_table.split_scans(spark),
    ):
        files.write.parquet(str(staging_dir / "files"))
        log_table.append_rows(
            to_stored_rows(scan_log_lines(spark, paths)), staging_table
        )
        daily_counts = _compute_daily_row_counts(
            *(log_table.scan_log_table(spark, name) for name in (table, staging_table))
        )
        daily_counts.withColumn("run_no", F.lit(run_no)).write.parquet(
            str(staging_dir / "days")
        )
    return len(paths)


def _compute_daily_row_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    new_counts = materialize(incoming.groupBy("log_date").count())
    # Unlike a join, a list of the staged partitions lets the catalog skip listing the others.
    matching_rows = log_table.filter_days(
        existing, "log_date", log_table.collect_distinct_days(new_counts, "log_date")
    )
    return (
        new_counts.withColumn("new_rows", F.col("count"))
        .unionByName(
            matching_rows.groupBy("log_date").count(), allowMissingColumns=True
        )
        .groupBy("log_date")
        .agg(F.sum("new_rows").alias("new_rows"), F.sum("count").alias("total_rows"))
    )

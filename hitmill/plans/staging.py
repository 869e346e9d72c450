"""Crash-safe staged writes to the log table, with each row written only once.

A job first stages its new rows, using the table's layout, in a journal entry under the table
directory. Applying the entry then only moves files. A failure while staging leaves the table
unchanged, and every writer starts by completing any entry whose apply phase was interrupted.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.sources import log_table
from hitmill.sources.location import Location
from hitmill.sources.log_table import Day

LOADS, ARCHIVES, REWRITES = JOURNALS = ("loads", "archives", "rewrites")

_CONCURRENT_MOVES = 16


@contextmanager
def staging_table(spark: SparkSession, table: str, draft: Location) -> Iterator[str]:
    """Yield the name of a temporary staging table under `draft` with the same layout as `table`.

    Spark only supports bucketed writes to named tables.
    """
    staging_name = f"staged_{uuid4().hex}"
    data_dir = draft / "rows"
    data_dir.make_folder()
    spark.sql(
        f"CREATE TABLE {staging_name} LIKE {table} LOCATION :folder",
        {"folder": str(data_dir)},
    )
    try:
        yield staging_name
    finally:
        spark.sql(f"DROP TABLE {staging_name}")


def rewrite_buckets(
    table: str,
    buckets: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> list[Day]:
    """Rewrite the selected buckets with `transform` applied and return the affected days.

    `buckets` lists every `day` and `bucket` with its `files`. `parts` is the bucket's output file
    count, or null to leave its files unchanged.
    """
    spark = buckets.sparkSession
    selected_buckets = buckets.filter(F.col("parts").isNotNull()).select(
        "day", "bucket", "parts"
    )
    days = log_table.collect_distinct_days(selected_buckets, "day")
    if not days:
        return days
    layout = log_table.get_table_layout(spark, table)
    day = F.col(layout.day_column)
    rows = (
        log_table.filter_days(
            log_table.scan_log_table(spark, table), layout.day_column, days
        )
        # Assign IDs right after the scan, where row order is deterministic across retries.
        .withColumn("serial", F.monotonically_increasing_id()).join(
            selected_buckets,
            day.eqNullSafe(F.col("day")) & (layout.bucket() == F.col("bucket")),
        )
    )
    retained_files = F.flatten(
        F.collect_list(F.when(F.col("parts").isNull(), F.col("files")))
    )
    manifest = (
        log_table.filter_days(buckets, "day", days)
        .groupBy("day")
        .agg(retained_files.alias("spared"))
    )

    journal = log_table.get_table_journal(spark, table, REWRITES)
    with journal.drafting(journal.next_number()) as draft, log_table.split_scans(spark):
        manifest.write.parquet(str(draft / "replaced"))
        with staging_table(spark, table, draft) as staging_name:
            log_table.append_rows(
                transform(rows), staging_name, part=F.col("serial") % F.col("parts")
            )
    apply_staged_changes(spark, table)
    return days


def apply_staged_changes(
    spark: SparkSession,
    table: str,
    on_progress: Callable[[str], None] = lambda day: None,
) -> None:
    """Apply pending journal entries, calling `on_progress` with each completed partition's name."""
    for name in JOURNALS:
        journal = log_table.get_table_journal(spark, table, name)
        for entry in journal.unapplied():
            if (entry / "replaced").exists() and not (entry / "_DROPPED").exists():
                _drop_replaced_days(spark, entry, table)
                (entry / "_DROPPED").touch()
            _move_staged_files(spark, entry / "rows", table, on_progress)
            journal.mark_applied(entry)


def list_orphaned_staging_dirs(spark: SparkSession, table: str) -> list[Location]:
    """List uncommitted staging directories left by killed runs. No job reads or deletes them."""
    journals = (log_table.get_table_journal(spark, table, name) for name in JOURNALS)
    return [draft for journal in journals for draft in journal.drafts()]


def _drop_replaced_days(spark: SparkSession, entry: Location, table: str) -> None:
    """Move retained files into staging, then drop the replaced partitions through the catalog."""
    layout = log_table.get_table_layout(spark, table)
    manifest = spark.read.parquet(str(entry / "replaced"))
    for day, retained_files in manifest.filter(F.size("spared") > 0).toLocalIterator():
        staged_partition_dir = entry / "rows" / layout.folder_name(day)
        staged_partition_dir.make_folder()
        for file in (Location.of(spark, unquote(uri)) for uri in retained_files):
            if file.exists():
                file.move_to(staged_partition_dir / file.name)
    log_table.drop_days(spark, table, log_table.collect_distinct_days(manifest, "day"))


def _move_staged_files(
    spark: SparkSession,
    staging_dir: Location,
    table: str,
    on_progress: Callable[[str], None],
) -> None:
    with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
        for day, target_dir in log_table.add_day_partitions(
            spark, table, staging_dir.data_names()
        ).items():
            files = [
                staging_dir / day / name for name in (staging_dir / day).data_names()
            ]
            for future in [
                pool.submit(file.move_to, target_dir / file.name) for file in files
            ]:
                future.result()
            on_progress(day)
    spark.catalog.refreshTable(table)

"""Subcommands that load, query and maintain the log table."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hitmill.cli.common import (
    CSV,
    LOCATION,
    NEW_FOLDER,
    SOURCE,
    TABLE,
    Commands,
    option,
    show,
    show_and_export,
)
from hitmill.functions.http import NOT_FOUND
from hitmill.operators import audience, traffic
from hitmill.plans import incremental, load, maintenance, reports
from hitmill.sources import dataset, log_table, text
from hitmill.sources.location import Location

commands = Commands()

_LAYOUT = (
    LOCATION,
    option(
        "--buckets", type=int, default=log_table.DEFAULT_BUCKETS, help="for a new table"
    ),
    option(
        "--format",
        choices=log_table.FILE_FORMATS,
        default="parquet",
        help="for a new table",
    ),
)
_TABLE = (TABLE, *_LAYOUT)
_TOP = option("--top", type=int, default=reports.TABLE_TOP, help="length of top lists")


@commands.add("load", SOURCE, *_TABLE)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load raw logs into the table, overwriting the date partitions present in the input."""
    load.ingest_logs(spark, args.source, _prepare_target_table(spark, args))


@commands.add("load-new", SOURCE, *_TABLE)
def _load_new(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new files and resume any interrupted run."""
    incremental.load_new_files(spark, args.source, _prepare_target_table(spark, args))


@commands.add(
    "load-archives",
    SOURCE,
    *_TABLE,
    option("damaged", help="new folder for their list"),
)
def _load_archives(spark: SparkSession, args: Namespace) -> None:
    """Load each gzip archive into the table only once, quarantining corrupt archives."""
    archives = text.list_files(spark, args.source)
    load.ingest_rotated_archives(
        archives, _prepare_target_table(spark, args), args.damaged, "file_id"
    )


@commands.add("load-dataset", option("data_dir", help="a dataset folder"), *_TABLE, CSV)
def _load_dataset(spark: SparkSession, args: Namespace) -> None:
    """Reload the table from a dataset, using the latest delivery for each file name."""
    lines = dataset.read_lines(spark, args.data_dir)
    files = dataset.read_table(spark, args.data_dir, "log_files")
    result = load.reload_landed_files(lines, files, _prepare_target_table(spark, args))
    show_and_export(result.details, args)


@commands.add(
    "import-table", option("folder", help="holds the log_date=... folders"), *_TABLE
)
def _import_table(spark: SparkSession, args: Namespace) -> None:
    """Import logs from a tab-delimited Hive table."""
    load.import_text_table(spark, args.folder, _prepare_target_table(spark, args))


@commands.add("preview-load", SOURCE, *_TABLE, CSV)
def _preview_load(spark: SparkSession, args: Namespace) -> None:
    """Dry-run a load, showing which rows would be removed and added."""
    lines = text.scan_log_lines(spark, args.source)
    with log_table.split_scans(spark):
        show_and_export(load.preview_reload(lines, _read_table(spark, args)), args)


@commands.add("load-and-report", SOURCE, *_TABLE, _TOP, CSV)
def _load_and_report(spark: SparkSession, args: Namespace) -> None:
    """Load raw logs into the table, then run all six reports on it."""
    table = _prepare_target_table(spark, args)
    show(
        reports.landing_to_reports(
            spark, args.source, table, args.csv, args.top
        ).result,
        args,
    )


@commands.add(
    "report-table", *_TABLE, option("name", choices=reports.table_reports()), _TOP, CSV
)
def _report_table(spark: SparkSession, args: Namespace) -> None:
    """Run a standard report on the table."""
    table = _require_existing_table(spark, args)
    show(
        reports.report_from_table(spark, table, args.name, args.csv, args.top).result,
        args,
    )


@commands.add(
    "report-days",
    *_TABLE,
    option("first", type=date.fromisoformat, help="as yyyy-MM-dd"),
    option("last", type=date.fromisoformat, help="as yyyy-MM-dd; included"),
    CSV,
)
def _report_days(spark: SparkSession, args: Namespace) -> None:
    """Report daily traffic for a date range in the table."""
    daily_report = traffic.date_range_report(
        _read_table(spark, args), args.first, args.last
    )
    with log_table.split_scans(spark):
        show_and_export(daily_report.orderBy("log_day"), args)


@commands.add("report-host", *_TABLE, option("host"), CSV)
def _report_host(spark: SparkSession, args: Namespace) -> None:
    """Look up one host's history in the table."""
    show_and_export(audience.host_history(_read_table(spark, args), args.host), args)


@commands.add(
    "sql",
    option(
        "database",
        help="where the statement's tables are; `default` will do for --raw alone",
    ),
    option("statement"),
    *_LAYOUT,
    option(
        "--aliases",
        action="store_true",
        help="add the columns identity, user, size and path",
    ),
    option("--raw", metavar="FOLDER", help="log files to query in place as raw_logs"),
    CSV,
)
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run an ad hoc SQL statement with the log table available as processed_logs."""
    args.table = f"{args.database}.processed_logs"
    table = _require_existing_table(spark, args)
    if args.aliases:
        reports.create_aliased_log_view(spark, table)
    query_run = reports.run_sql(
        spark, args.database, args.statement, args.csv, raw=args.raw
    )
    show(query_run.result, args)


@commands.add(
    "export", *_TABLE, NEW_FOLDER, option("--status", type=int, default=NOT_FOUND)
)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export rows with the given HTTP status as CSV."""
    reports.export_status_csv(_read_table(spark, args), args.output, args.status)


@commands.add(
    "compact",
    *_TABLE,
    option(
        "--split-hot-buckets",
        action="store_true",
        help="allow a large bucket several files",
    ),
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the table's small files."""
    maintenance.compact_log_table(
        spark, _require_existing_table(spark, args), args.split_hot_buckets
    )


@commands.add("expire", *_TABLE, option("cutoff", type=date.fromisoformat), CSV)
def _expire(spark: SparkSession, args: Namespace) -> None:
    """Drop partitions older than the cutoff date."""
    table = _require_existing_table(spark, args)
    show_and_export(maintenance.expire_old_days(spark, table, args.cutoff), args)


@commands.add(
    "erase", *_TABLE, option("hosts", help="text files with one host per line"), CSV
)
def _erase(spark: SparkSession, args: Namespace) -> None:
    """Delete all rows for the listed hosts from the table."""
    hosts = text.scan_log_lines(spark, args.hosts).toDF("host")
    show_and_export(
        maintenance.erase_hosts(hosts, _require_existing_table(spark, args)), args
    )


@commands.add(
    "migrate",
    *_TABLE,
    option("target", help="the new table's qualified name"),
    option("--target-location", help="the new table's folder"),
    CSV,
)
def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Copy the table to a new table partitioned by calendar date."""
    daily_summary = maintenance.migrate_to_calendar_days(
        _read_table(spark, args), args.target, args.buckets, args.target_location
    )
    show_and_export(daily_summary, args)


def _prepare_target_table(spark: SparkSession, args: Namespace) -> str:
    log_table.create_log_table(
        spark, args.table, args.buckets, file_format=args.format, location=args.location
    )
    return args.table


def _require_existing_table(spark: SparkSession, args: Namespace) -> str:
    """Return the table name, registering the table at `--location` if given.

    Raise if the location does not exist, so a mistyped path is not treated as an empty table.
    """
    if not args.location:
        return args.table
    if not Location.of(spark, args.location).exists():
        raise FileNotFoundError(f"there is no table at {args.location}")
    return _prepare_target_table(spark, args)


def _read_table(spark: SparkSession, args: Namespace) -> DataFrame:
    return log_table.scan_log_table(spark, _require_existing_table(spark, args))

"""Jobs that run the standard reports by name on log files or the log table and export to CSV."""

import logging
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions.http import NOT_FOUND
from hitmill.operators import parse, reports, sheets
from hitmill.plans.checks import run_and_observe
from hitmill.plans.load import ingest_logs, create_raw_log_view
from hitmill.sources.csv import export_report_csv, write_csv
from hitmill.sources.log_table import (
    DEFAULT_BUCKETS,
    has_escaped_keys,
    scan_log_table,
    split_scans,
)
from hitmill.sources.text import Paths, scan_lines_by_file, scan_log_lines_lenient
from hitmill.sources.uploads import upload_lines
from hitmill.workspace import checkpoint_result

log = logging.getLogger(__name__)

FILE_TOP = 20
TABLE_TOP = 10
TABLE_NAME = "processed_logs"

# Maps commonly used log field names to the corresponding table columns.
FIELD_ALIASES = {"identity": "ident", "user": "auth_user", "size": "size_bytes"}

Report = Callable[[DataFrame], DataFrame]
Choice = TypeVar("Choice")


@dataclass(frozen=True)
class ReportRun:
    """A report's result, whether it was exported to CSV, and its input row count if available.

    `input_rows` counts parsed lines for file reports, and table rows for reports run after a load.
    Lines reprocessed after an executor loss are double-counted in this metric, but never in the
    report itself.
    """

    result: DataFrame
    exported: bool
    input_rows: int | None = None


def file_reports(top: int = FILE_TOP) -> dict[str, Report]:
    """Return the reports that run on parsed records, keyed by name."""
    return {
        "top_paths": partial(reports.top_paths, n=top),
        "daily_traffic": reports.daily_traffic,
        "monthly_unique_hosts": reports.monthly_unique_hosts,
        "not_found_total": reports.not_found_total,
        "busiest_hosts": partial(reports.busiest_hosts, n=top),
        "mean_size_by_status": reports.mean_size_by_status,
    }


def table_reports(top: int = TABLE_TOP) -> dict[str, Report]:
    """Return the reports that run on stored rows, keyed by name."""
    return {
        "top_requests": partial(reports.top_requests, n=top),
        "top_paths": partial(reports.top_stored_paths, n=top),
        "traffic_by_log_date": reports.traffic_by_log_date,
        "unique_hosts_by_month_name": reports.unique_hosts_by_month_name,
        "not_found_total": reports.not_found_total,
        "busiest_hosts": partial(reports.busiest_hosts, n=top),
        "mean_size_by_status": reports.mean_size_by_status,
        "row_total": reports.row_total,
    }


def report_from_files(
    spark: SparkSession,
    source: Paths,
    name: str,
    output: str | None = None,
    top: int = FILE_TOP,
) -> ReportRun:
    """Run one of the `file_reports` directly on log files, dropping invalid UTF-8 bytes."""
    report = _get_by_name(file_reports(top), name)
    return _report_on_lines(scan_log_lines_lenient(spark, source), report, output)


def report_each_file(
    spark: SparkSession,
    source: Paths,
    name: str | None = None,
    output: str | None = None,
    top: int = FILE_TOP,
) -> ReportRun:
    """Run the report `name`, or all six by default, for each log file regardless of its size."""
    return _report_per_file(
        scan_lines_by_file(spark, source), "file_name", name, output, top
    )


def report_from_uploads(
    uploads: DataFrame,
    name: str | None = None,
    output: str | None = None,
    top: int = FILE_TOP,
) -> ReportRun:
    """Like `report_each_file`, but read files from the `upload_id` and `file_bytes` columns."""
    return _report_per_file(upload_lines(uploads), "upload_id", name, output, top)


def report_from_table(
    spark: SparkSession,
    table: str,
    name: str,
    output: str | None = None,
    top: int = TABLE_TOP,
) -> ReportRun:
    """Run one of the `table_reports` on the log table, given by its qualified name."""
    report = _get_by_name(table_reports(top), name)
    with split_scans(spark):
        return _materialize_and_export(report(scan_log_table(spark, table)), output)


def landing_to_reports(
    spark: SparkSession,
    landing_paths: Paths,
    table: str,
    output: str | None = None,
    top: int = TABLE_TOP,
    buckets: int = DEFAULT_BUCKETS,
) -> ReportRun:
    """Ingest landing files into the table, then run all six reports on it as a combined report."""
    table_row_count = ingest_logs(spark, landing_paths, table, buckets)
    report_df = sheets.build_table_report(scan_log_table(spark, table), top).orderBy(
        "report", "position"
    )
    with split_scans(spark):
        return replace(
            _materialize_and_export(report_df, output), input_rows=table_row_count
        )


def run_sql(
    spark: SparkSession,
    database: str,
    statement: str,
    output: str | None = None,
    use_buckets: bool = False,
    raw: Paths | None = None,
) -> ReportRun:
    """Run an ad hoc SQL statement with `database` as the current database. Errors propagate.

    The log table is available as `processed_logs`, and the files currently at `raw` as `raw_logs`.
    A bucketed scan runs one task per host bucket. That suits point lookups on a few hosts but not
    full table scans, so it is opt-in via `use_buckets`.
    """
    catalog = spark.catalog
    table = f"{database}.{TABLE_NAME}"
    with ExitStack() as stack:
        stack.callback(catalog.setCurrentDatabase, catalog.currentDatabase())
        catalog.setCurrentDatabase(database)
        if raw is not None:
            create_raw_log_view(spark, raw)
        if (
            has_escaped_keys(spark, table)
            and not catalog.getTable(TABLE_NAME).isTemporary
        ):
            scan_log_table(spark, table).createTempView(TABLE_NAME)
            stack.callback(catalog.dropTempView, TABLE_NAME)
        if not use_buckets:
            stack.enter_context(split_scans(spark))
        return _materialize_and_export(spark.sql(statement), output)


def create_aliased_log_view(
    spark: SparkSession, table: str, name: str = TABLE_NAME
) -> DataFrame:
    """Create a temp view of the table that adds the `FIELD_ALIASES` and parsed request fields.

    This lets queries written against those columns run unchanged.
    """
    aliases = {alias: F.col(column) for alias, column in FIELD_ALIASES.items()}
    view = parse.split_request(scan_log_table(spark, table)).withColumns(aliases)
    view.createOrReplaceTempView(name)
    return spark.table(name)


def export_status_csv(stored: DataFrame, output: str, status: int = NOT_FOUND) -> None:
    """Write every stored row with the given status as CSV."""
    write_csv(parse.filter_status(stored, status).select(*parse.STORED_COLUMNS), output)


def _get_by_name(choices: Mapping[str, Choice], name: str) -> Choice:
    if name not in choices:
        raise ValueError(f"unknown report {name!r}; choose one of {', '.join(choices)}")
    return choices[name]


def _report_per_file(
    lines: DataFrame, key: str, name: str | None, output: str | None, top: int
) -> ReportRun:
    sections = {section.name: section for section in sheets.RECORD_SECTIONS}
    selected = [_get_by_name(sections, name)] if name else list(sections.values())

    def build_report(records: DataFrame) -> DataFrame:
        return sheets.build_record_reports(records, [key], selected, top).orderBy(
            key, "report", "position"
        )

    return _report_on_lines(lines, build_report, output)


def _report_on_lines(lines: DataFrame, report: Report, output: str | None) -> ReportRun:
    """Run the report and count parsed lines in the same pass, so the input is scanned once."""
    run, parsed_count = run_and_observe(
        lambda records: _materialize_and_export(report(records), output),
        parse.enrich_logs(lines),
        F.count("*"),
    )
    log.info("parsed %d log lines", parsed_count)
    return replace(run, input_rows=parsed_count)


def _materialize_and_export(report_df: DataFrame, output: str | None) -> ReportRun:
    result = checkpoint_result(report_df)
    return ReportRun(
        result, exported=output is not None and export_report_csv(result, output)
    )

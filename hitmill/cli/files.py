"""Subcommands that operate directly on log files."""

from argparse import Namespace
from pathlib import Path

from pyspark.sql import SparkSession

from hitmill.cli.common import (
    CSV,
    NEW_FOLDER,
    SOURCE,
    Commands,
    option,
    show,
    show_and_export,
)
from hitmill.operators import parse, sheets
from hitmill.plans import clean, reports, sharing, summaries
from hitmill.sources import text

commands = Commands()

_TOP = option("--top", type=int, default=reports.FILE_TOP, help="length of top lists")
_SUMMARY = (
    option("folder", help="the stored summary"),
    option(
        "batch", help="a name for these files; a name that was used before is ignored"
    ),
)


@commands.add(
    "clean",
    SOURCE,
    NEW_FOLDER,
    option(
        "--total-order", action="store_true", help="sort across the output files too"
    ),
)
def _clean(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate raw log records and write them as sorted, tab-separated text."""
    clean.clean_logs(spark, args.source, args.output, args.total_order)


@commands.add("merge-clean", SOURCE, option("folder", help="the cleaned data set"), CSV)
def _merge_clean(spark: SparkSession, args: Namespace) -> None:
    """Merge new records into a cleaned dataset, skipping those already present."""
    lines = text.scan_log_lines(spark, args.source)
    show_and_export(clean.merge_clean_records(lines, args.folder), args)


@commands.add("quarantine", SOURCE, NEW_FOLDER)
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split raw logs into valid records and quarantined lines with a rejection reason."""
    result = clean.quarantine_bad_lines(
        text.scan_numbered_lines(spark, args.source), args.output
    )
    show(result.quarantined.groupBy("reason").count(), args)


@commands.add(
    "sample",
    SOURCE,
    NEW_FOLDER,
    option("--fraction", type=float, default=0.1, help="the share of hosts to keep"),
    option("--seed", type=int, default=0),
)
def _sample(spark: SparkSession, args: Namespace) -> None:
    """Write all log lines for a deterministic sample of hosts."""
    lines = text.scan_log_lines(spark, args.source)
    clean.sample_logs_by_host(lines, args.output, args.fraction, args.seed)


@commands.add(
    "pseudonymize",
    SOURCE,
    NEW_FOLDER,
    option(
        "secret_file",
        type=Path,
        help="a local file with the secret that keys the aliases",
    ),
)
def _pseudonymize(spark: SparkSession, args: Namespace) -> None:
    """Copy logs, pseudonymizing hosts and users and removing query strings and trailing fields."""
    lines = text.scan_log_lines_lenient(spark, args.source)
    sharing.pseudonymize_logs(lines, args.output, args.secret_file.read_bytes().strip())


@commands.add(
    "report-files", SOURCE, option("name", choices=reports.file_reports()), _TOP, CSV
)
def _report_files(spark: SparkSession, args: Namespace) -> None:
    """Run a standard report directly on log files."""
    show(
        reports.report_from_files(
            spark, args.source, args.name, args.csv, args.top
        ).result,
        args,
    )


@commands.add(
    "report-each-file",
    SOURCE,
    option("--name", choices=[section.name for section in sheets.RECORD_SECTIONS]),
    _TOP,
    CSV,
)
def _report_each_file(spark: SparkSession, args: Namespace) -> None:
    """Run a report on each file separately (all six reports by default)."""
    show(
        reports.report_each_file(
            spark, args.source, args.name, args.csv, args.top
        ).result,
        args,
    )


@commands.add("summarize", SOURCE, *_SUMMARY, CSV)
def _summarize(spark: SparkSession, args: Namespace) -> None:
    """Aggregate raw logs by day and status and upsert them into a stored summary."""
    records = parse.to_stored_rows(text.scan_log_lines(spark, args.source))
    summaries.upsert_daily_summary(records, args.folder, args.batch)
    show_and_export(summaries.read_daily_summary(spark, args.folder), args)


@commands.add("estimate-hosts", SOURCE, *_SUMMARY, CSV)
def _estimate_hosts(spark: SparkSession, args: Namespace) -> None:
    """Update stored daily sketches from raw logs and estimate distinct hosts from all sketches."""
    records = parse.enrich_logs(text.scan_log_lines_lenient(spark, args.source))
    summaries.store_host_sketches(records, args.folder, args.batch)
    estimates = summaries.estimate_unique_hosts(spark, args.folder)
    show_and_export(estimates.orderBy("grain", "period"), args)

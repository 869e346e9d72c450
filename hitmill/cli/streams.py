"""Streaming subcommands that update tables and summaries as log files arrive."""

from argparse import Namespace

from pyspark.sql import SparkSession

from hitmill.cli.common import LOCATION, TABLE, Commands, option, show
from hitmill.functions.clock import HOUR
from hitmill.operators.quality import LATE_THRESHOLD_SECONDS
from hitmill.streaming import records, sessions, summaries
from hitmill.streaming.jobs import StreamConfig
from hitmill.streaming.sources import watch_log_files, watch_numbered_lines

commands = Commands()

FOLDER_STREAMS = {
    "clean": records.stream_clean_records,
    "daily-traffic": summaries.stream_daily_traffic,
    "monthly-hosts": summaries.stream_monthly_unique_hosts,
    "top-lists": summaries.stream_top_lists,
    "error-alerts": summaries.stream_error_alerts,
}
TABLE_STREAMS = {
    "ingest": records.stream_ingest_logs,
    "sessions": sessions.stream_host_sessions,
}

_WATCHED = option("source", help="the folder to watch")
_TARGET = option("target", help="the folder for the result")
_SCHEDULE = (
    option("checkpoint", help="where the job records its progress"),
    option(
        "--interval",
        help="such as '1 minute'; by default, stop once all files are done",
    ),
    option("--batch-bytes", type=int, help="the most input for one batch"),
)


@commands.add(
    "stream", option("name", choices=FOLDER_STREAMS), _WATCHED, _TARGET, *_SCHEDULE
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Update a summary or the cleaned records as log files arrive."""
    lines = watch_log_files(spark, args.source, args.batch_bytes)
    show(
        FOLDER_STREAMS[args.name](lines, args.target, _build_schedule(args)).finish(),
        args,
    )


@commands.add(
    "stream-table",
    option("name", choices=TABLE_STREAMS),
    _WATCHED,
    TABLE,
    LOCATION,
    *_SCHEDULE,
)
def _stream_table(spark: SparkSession, args: Namespace) -> None:
    """Update a log table or session table as log files arrive."""
    lines = watch_log_files(spark, args.source, args.batch_bytes)
    show(
        TABLE_STREAMS[args.name](
            lines, args.table, _build_schedule(args), args.location
        ).finish(),
        args,
    )


@commands.add(
    "stream-hourly",
    option("source", help="the folder to watch for Parquet files of numbered lines"),
    option("files", help="a Parquet table with each file_id and when it landed_at"),
    _TARGET,
    option("late", help="the folder for lines that land too late"),
    *_SCHEDULE,
    option(
        "--open-hours",
        type=int,
        default=LATE_THRESHOLD_SECONDS // HOUR,
        help="until an hour closes",
    ),
)
def _stream_hourly(spark: SparkSession, args: Namespace) -> None:
    """Count requests per hour, writing late lines for closed windows to a separate output."""
    job = summaries.stream_hourly_with_cutoff(
        watch_numbered_lines(spark, args.source, args.batch_bytes),
        spark.read.parquet(args.files),
        args.target,
        args.late,
        _build_schedule(args),
        args.open_hours * HOUR,
    )
    show(job.finish(), args)


def _build_schedule(args: Namespace) -> StreamConfig:
    return StreamConfig(args.checkpoint, args.interval)

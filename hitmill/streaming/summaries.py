"""Streaming summaries, versioned per batch. Late records update their event-time period."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions import clock, measures
from hitmill.operators.parse import drop_undated, enrich_logs
from hitmill.operators.quality import LATE_THRESHOLD_SECONDS
from hitmill.session import Settings
from hitmill.sources.journal import Journal
from hitmill.streaming.jobs import (
    LARGE_STATE_CONF,
    SMALL_STATE_CONF,
    StreamConfig,
    StreamJob,
    VersionedSummaryTable,
    deduplicate_keys,
    start_foreach_batch,
    write_journal_entry_if_absent,
)
from hitmill.workspace import materialize

DAILY_TRAFFIC_SCHEMA = (
    "date STRING, requests BIGINT, not_found BIGINT, avg_response_size DOUBLE"
)
MONTHLY_HOSTS_SCHEMA = "month STRING, unique_hosts BIGINT"
TOP_LISTS_SCHEMA = "report STRING, position INT, item STRING, total BIGINT"
ERROR_ALERTS_SCHEMA = "window_start TIMESTAMP, requests BIGINT, errors BIGINT"
HOURLY_SCHEMA = "hour_start TIMESTAMP, on_time BIGINT, late BIGINT"

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def stream_daily_traffic(
    lines: DataFrame, folder: str, schedule: StreamConfig
) -> StreamJob:
    """Maintain daily request counts, 404 counts and mean response size."""
    daily_traffic_df = (
        drop_undated(enrich_logs(lines))
        .groupBy("date")
        .agg(
            F.count("*").alias("requests"),
            measures.not_found().alias("not_found"),
            F.avg("size_bytes").alias("avg_response_size"),
        )
    )
    summary = VersionedSummaryTable(lines.sparkSession, folder, DAILY_TRAFFIC_SCHEMA)
    return _start_summary_job(
        daily_traffic_df, summary, partial(_upsert, "date"), schedule, SMALL_STATE_CONF
    )


def stream_monthly_unique_hosts(
    lines: DataFrame, folder: str, schedule: StreamConfig
) -> StreamJob:
    """Maintain an exact distinct host count per month, incrementing it for each new host."""
    new_hosts_df = deduplicate_keys(drop_undated(enrich_logs(lines)), ["month", "host"])
    increments_df = new_hosts_df.select("month", F.lit(1).alias("unique_hosts"))
    summary = VersionedSummaryTable(lines.sparkSession, folder, MONTHLY_HOSTS_SCHEMA)
    return _start_summary_job(
        increments_df,
        summary,
        partial(_sum_by_key, "month"),
        schedule,
        LARGE_STATE_CONF,
    )


def stream_top_lists(
    lines: DataFrame, folder: str, schedule: StreamConfig, top: int = 20
) -> StreamJob:
    """Maintain exact rankings of the `top` paths and hosts by all-time request count.

    Totals only increase, so each batch needs to rank only the previous top items and the items it
    updated. The state store holds every item's total, but never needs to be ranked in full.
    """
    items_by_report = F.create_map(
        F.lit("top_paths"), "path", F.lit("top_hosts"), "host"
    )
    totals_df = (
        enrich_logs(lines)
        .select(F.explode(items_by_report).alias("report", "item"))
        .groupBy("report", "item")
        .agg(F.count("*").alias("total"))
    )

    def merge_rankings(rankings_df: DataFrame, changes: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("report").orderBy(F.desc("total"), "item")
        return (
            changes.unionByName(rankings_df.drop("position"))
            .groupBy("report", "item")
            .agg(F.max("total").alias("total"))
            .select(
                "report",
                F.row_number().over(rank_window).alias("position"),
                "item",
                "total",
            )
            .filter(F.col("position") <= top)
        )

    summary = VersionedSummaryTable(lines.sparkSession, folder, TOP_LISTS_SCHEMA)
    return _start_summary_job(
        totals_df, summary, merge_rankings, schedule, LARGE_STATE_CONF
    )


def stream_error_alerts(
    lines: DataFrame,
    folder: str,
    schedule: StreamConfig,
    min_errors: int = 3,
    min_share: float = 0.2,
    window_seconds: int = 10 * clock.MINUTE,
    slide_seconds: int = 5 * clock.MINUTE,
) -> StreamJob:
    """Maintain alerts for sliding windows that meet the server error count and rate thresholds.

    Late records update an alert, or retract it if the error rate drops below `min_share`.
    """
    # `F.window` would duplicate timestamp parsing, making the stage too big for the JVM to compile.
    window_starts = clock.window_starts(F.col("second"), window_seconds, slide_seconds)
    window_counts_df = (
        enrich_logs(lines)
        .select(F.explode(window_starts).alias("start"), "status")
        .groupBy(F.timestamp_seconds("start").alias("window_start"))
        .agg(
            F.count("*").alias("requests"),
            measures.count_server_errors().alias("errors"),
        )
    )
    errors = F.col("errors")
    min_error_rate = F.lit(min_share).cast("decimal(10, 9)")
    should_alert = (errors >= min_errors) & (
        errors >= min_error_rate * F.col("requests")
    )

    def merge_alerts(alerts_df: DataFrame, changes: DataFrame) -> DataFrame:
        return _upsert("window_start", alerts_df, changes).filter(should_alert)

    summary = VersionedSummaryTable(lines.sparkSession, folder, ERROR_ALERTS_SCHEMA)
    return _start_summary_job(
        window_counts_df, summary, merge_alerts, schedule, SMALL_STATE_CONF
    )


def stream_hourly_with_cutoff(
    numbered_lines: DataFrame,
    files: DataFrame,
    folder: str,
    late_folder: str,
    schedule: StreamConfig,
    open_for: int = LATE_THRESHOLD_SECONDS,
) -> StreamJob:
    """Count requests per UTC hour, with a lateness cutoff `open_for` seconds after the hour ends.

    A line is late if its file's arrival time in `files` is after the cutoff. Late lines are written
    to `late_folder` with their file ID and line number. Using arrival time instead of a watermark
    makes the result independent of batching and restarts.
    """
    spark = numbered_lines.sparkSession
    summary = VersionedSummaryTable(spark, folder, HOURLY_SCHEMA)
    late_journal = Journal(spark, late_folder)
    hour_start = clock.period_index(F.col("second"), clock.HOUR) * clock.HOUR
    cutoff = F.timestamp_seconds(hour_start + clock.HOUR + open_for)
    is_after_cutoff = F.coalesce(F.col("landed_at") > cutoff, F.lit(False))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        classified_df = materialize(
            batch_df.join(files, "file_id", "left").select(
                F.timestamp_seconds(hour_start).alias("hour_start"),
                F.when(is_after_cutoff, F.struct("file_id", "line_no", "line")).alias(
                    "origin"
                ),
            )
        )
        is_late = F.col("origin").isNotNull()
        late_df = classified_df.filter(is_late).select("hour_start", "origin.*")
        write_journal_entry_if_absent(
            late_journal, late_df, batch_id, lambda df, path: df.write.parquet(path)
        )
        increments_df = classified_df.select(
            "hour_start",
            (~is_late).cast("int").alias("on_time"),
            is_late.cast("int").alias("late"),
        )
        summary.update(increments_df, batch_id, partial(_sum_by_key, "hour_start"))

    records_df = drop_undated(enrich_logs(numbered_lines)).select(
        "file_id", "line_no", "line", "second"
    )
    return StreamJob(
        start_foreach_batch(records_df, process_batch, schedule), summary.read
    )


def _start_summary_job(
    changes: DataFrame,
    summary: VersionedSummaryTable,
    merge: MergeFunction,
    schedule: StreamConfig,
    state_conf: Settings,
) -> StreamJob:
    query = start_foreach_batch(
        changes, partial(summary.update, merge=merge), schedule, state_conf
    )
    return StreamJob(query, summary.read)


def _upsert(key: str, current: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert rows by `key` in a single pass, since a stateful batch must be read only once."""
    existing_df = current.withColumn("_age", F.lit(1))
    versions_df = changes.withColumn("_age", F.lit(0)).unionByName(existing_df)
    latest_row = F.min_by(F.struct(*current.columns), "_age")
    return versions_df.groupBy(key).agg(latest_row.alias("row")).select("row.*")


def _sum_by_key(key: str, current: DataFrame, gains: DataFrame) -> DataFrame:
    return (
        gains.unionByName(current)
        .groupBy(key)
        .agg(*measures.sum_columns(*current.drop(key).columns))
    )

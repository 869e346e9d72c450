"""Streaming sessionization that supports arbitrarily late data.

Spark's session windows either require a watermark, which drops late records, or emit every session
in every batch. Here the sessions table itself is the state: each batch is sessionized and merged
with stored sessions within the idle timeout, and only the affected partitions are rewritten.

Sessions are partitioned by UTC end date and host group. Sessions longer than a day go to one extra
partition per group, so each record requires scanning at most four partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions import clock
from hitmill.operators.parse import enrich_logs
from hitmill.operators.sessions import MAX_IDLE, merge_spans, session_spans
from hitmill.session import batched_listing
from hitmill.sources import log_table
from hitmill.sources.journal import Journal
from hitmill.streaming.jobs import StreamConfig, StreamJob, start_foreach_batch
from hitmill.workspace import materialize

SESSIONS_SCHEMA = (
    "host STRING, session_start TIMESTAMP, session_end TIMESTAMP, requests BIGINT, "
    "total_bytes DECIMAL(38, 0), part STRING"
)

_LONG_SESSION_PERIOD = "long"


def stream_host_sessions(
    lines: DataFrame,
    table: str,
    schedule: StreamConfig,
    location: str | None = None,
    max_idle: int = MAX_IDLE,
    host_groups: int = 4,
) -> StreamJob:
    """Maintain one row per session in `table`. `host_groups` must not change once the table exists.

    Each batch's changes go to a write-ahead journal in the checkpoint directory, so a replay
    repeats the same overwrite instead of double-counting records. Set `location` to reuse the
    table across Spark sessions without a persistent catalog.
    """
    spark = lines.sparkSession
    log_table.create_log_table(
        spark,
        table,
        buckets=1,
        location=location,
        schema=SESSIONS_SCHEMA,
        day_column="part",
    )
    journal = Journal(spark, f"{schedule.checkpoint}/sessions")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        entry = journal.entry(batch_id)
        if journal.is_applied(entry):
            return
        is_replay = entry.exists()
        if not is_replay:
            with journal.drafting(batch_id) as staging_dir, batched_listing(
                batch_df.sparkSession
            ):
                stored_df = batch_df.sparkSession.table(table)
                changes_df = _compute_changed_partitions(
                    stored_df, batch_df, max_idle, host_groups
                )
                changes_df.write.parquet(str(staging_dir / "rows"))
        _apply_changes(batch_df.sparkSession.read.parquet(str(entry / "rows")), table)
        journal.mark_applied(entry)
        if not is_replay:
            (entry / "rows").remove()

    def read_result() -> DataFrame:
        spark.catalog.refreshTable(table)
        total_bytes = F.col("total_bytes").try_cast("long")
        return spark.table(table).withColumn("total_bytes", total_bytes).drop("part")

    records_df = enrich_logs(lines).select("host", "day", "second", "size_bytes")
    return StreamJob(
        start_foreach_batch(records_df, merge_batch, schedule), read_result
    )


def _compute_changed_partitions(
    stored_df: DataFrame, batch_df: DataFrame, max_idle: int, host_groups: int
) -> DataFrame:
    """Return all sessions in the affected partitions, flagging superseded ones as `retired`."""
    new_sessions_df = materialize(
        _spans_to_sessions(session_spans(batch_df, max_idle), host_groups)
    )
    idle_timeout = F.make_dt_interval(secs=F.lit(max_idle))
    merge_ranges_df = new_sessions_df.select(
        F.col("host").alias("fresh_host"),
        (F.col("session_start") - idle_timeout).alias("since"),
        (F.col("session_end") + idle_timeout).alias("until"),
    )
    overlap_condition = (
        (F.col("host") == F.col("fresh_host"))
        & (F.col("session_end") >= F.col("since"))
        & (F.col("session_start") <= F.col("until"))
    )
    candidates_df = log_table.filter_days(
        stored_df, "part", _find_overlapping_partitions(merge_ranges_df, host_groups)
    )
    overlapping_df = materialize(
        candidates_df.join(merge_ranges_df, overlap_condition, "left_semi")
    )

    spans_df = merge_spans(
        _sessions_to_spans(overlapping_df.unionByName(new_sessions_df)), max_idle
    )
    merged_df = materialize(_spans_to_sessions(spans_df, host_groups))
    affected_partitions = log_table.collect_distinct_days(
        merged_df.unionByName(overlapping_df), "part"
    )
    partition_sessions_df = log_table.filter_days(
        stored_df, "part", affected_partitions
    )
    unchanged_df = partition_sessions_df.join(
        overlapping_df, ["host", "session_start"], "left_anti"
    )
    current_df = unchanged_df.unionByName(merged_df).withColumn("retired", F.lit(False))
    return current_df.unionByName(overlapping_df.withColumn("retired", F.lit(True)))


def _find_overlapping_partitions(
    ranges_df: DataFrame, host_groups: int
) -> list[log_table.Day]:
    """Return the partitions that may contain a session overlapping a time range in `ranges_df`."""
    start_date, end_date = (
        clock.utc_day(F.unix_seconds(bound)) for bound in ("since", "until")
    )
    days = F.sequence(F.unix_date(start_date), F.unix_date(end_date) + 1)
    periods = F.transform(days, lambda day: F.date_from_unix_date(day).cast("string"))
    periods_df = ranges_df.withColumn(
        "period", F.explode(F.array_append(periods, _LONG_SESSION_PERIOD))
    )
    partition_key = _build_partition_key(
        F.col("period"), F.col("fresh_host"), host_groups
    )
    return log_table.collect_distinct_days(periods_df.select(partition_key), "part")


def _build_partition_key(period: Column, host: Column, host_groups: int) -> Column:
    return F.concat_ws("_", period, F.pmod(F.xxhash64(host), F.lit(host_groups))).alias(
        "part"
    )


def _apply_changes(changes_df: DataFrame, table: str) -> None:
    log_table.overwrite_day_partitions(changes_df.filter(~F.col("retired")), table)
    empty_partitions_df = (
        changes_df.groupBy("part")
        .agg(F.every("retired").alias("empty"))
        .filter("empty")
    )
    log_table.drop_days(
        changes_df.sparkSession,
        table,
        log_table.collect_distinct_days(empty_partitions_df, "part"),
    )


def _spans_to_sessions(spans_df: DataFrame, host_groups: int) -> DataFrame:
    end_date = clock.utc_day(F.col("last")).cast("string")
    period = F.when(
        F.col("last") - F.col("first") > clock.DAY, _LONG_SESSION_PERIOD
    ).otherwise(end_date)
    return spans_df.select(
        "host",
        F.timestamp_seconds("first").alias("session_start"),
        F.timestamp_seconds("last").alias("session_end"),
        "requests",
        F.col("bytes").alias("total_bytes"),
        _build_partition_key(period, F.col("host"), host_groups),
    )


def _sessions_to_spans(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.select(
        "host",
        F.unix_seconds("session_start").alias("first"),
        F.unix_seconds("session_end").alias("last"),
        "requests",
        F.col("total_bytes").alias("bytes"),
    )

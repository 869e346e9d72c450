"""Sessionization: a host's dated records form one session until it is idle for over `max_idle`.

Records are never sorted per host. Time is divided into slots too short to contain such a gap,
records are pre-aggregated per host and slot, and only the slots are sessionized. This limits skew:
at the default timeout a host has at most 48 slots a day, regardless of its request volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions import clock, measures
from hitmill.operators.parse import drop_undated
from hitmill.workspace import materialize

MAX_IDLE = 30 * clock.MINUTE


def assign_sessions(spans: DataFrame, max_idle: int = MAX_IDLE) -> DataFrame:
    """Add a `session` column with the start of each span's session, in epoch seconds.

    Spans have a `host` and a `first` and `last` second, and may overlap.
    """
    host_window = Window.partitionBy("host").orderBy("first", "last")
    max_previous_end = F.max("last").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.coalesce(
        F.col("first") - max_previous_end <= max_idle, F.lit(False)
    )
    with_session_starts = spans.withColumn(
        "session", F.when(~is_same_session, F.col("first"))
    )
    running_window = host_window.rowsBetween(Window.unboundedPreceding, 0)
    return with_session_starts.withColumn(
        "session", F.max("session").over(running_window)
    )


def merge_spans(spans: DataFrame, max_idle: int = MAX_IDLE) -> DataFrame:
    """Merge spans into one span per session, summing `requests` and `bytes`."""
    return (
        assign_sessions(spans, max_idle)
        .groupBy("host", "session")
        .agg(*_span_bounds("first", "last"), *measures.sum_columns("requests", "bytes"))
        .drop("session")
    )


def aggregate_slot_spans(
    records: DataFrame, max_idle: int, *aggregates: Column
) -> DataFrame:
    """Return one span per host and time slot, with the given aggregates of its records."""
    return (
        _with_time_slot(records, max_idle)
        .groupBy("host", "slot")
        .agg(*_span_bounds(), *aggregates)
    )


def session_spans(records: DataFrame, max_idle: int = MAX_IDLE) -> DataFrame:
    """Return one row per session: `host`, `first` and `last` second, `requests` and `bytes`."""
    totals = F.count("*").alias("requests"), measures.sum_bytes().alias("bytes")
    return merge_spans(aggregate_slot_spans(records, max_idle, *totals), max_idle)


def host_sessions(records: DataFrame, max_idle: int = MAX_IDLE) -> DataFrame:
    """Return one row per session, with its requests, page views, distinct paths and bytes."""
    path_spans = (
        _with_time_slot(records, max_idle)
        .groupBy("host", "slot", "path")
        .agg(
            *_span_bounds(),
            F.count("*").alias("requests"),
            F.count("page").alias("page_views"),
            measures.sum_bytes().alias("bytes"),
        )
    )
    return (
        _with_session(path_spans, max_idle)
        .groupBy("host", F.timestamp_seconds("session").alias("session_start"))
        .agg(
            F.timestamp_seconds(F.max("last")).alias("session_end"),
            *measures.sum_columns("requests", "page_views"),
            F.count_distinct("path").alias("distinct_paths"),
            measures.total_bytes("bytes").alias("total_bytes"),
        )
    )


def entry_exit_pages(records: DataFrame, max_idle: int = MAX_IDLE) -> DataFrame:
    """Count sessions, entries, exits and bounces (sessions viewing no other page) per page.

    Images and errors keep a session alive but do not count as page views. Ties within one second
    are broken by page, in byte order.
    """
    page_spans = (
        _with_time_slot(records, max_idle)
        .groupBy("host", "slot", "page")
        .agg(*_span_bounds())
    )
    host = F.col("host")
    session = F.col("session")
    page = F.col("page")
    page_views = _with_session(page_spans, max_idle).filter(page.isNotNull())

    # One row per session and page, plus a session-level row with a null page.
    session_rollup = (
        page_views.withColumn("seen", page)
        .groupingSets([[host, session, page], [host, session]], host, session, page)
        .agg(
            F.min(F.struct("first", "seen"))["seen"].alias("entry"),
            F.max(F.struct("last", "seen"))["seen"].alias("exit"),
            (F.min("seen") == F.max("seen")).alias("bounced"),
        )
    )
    page_by_role = {
        "sessions": page,
        "entries": F.when(page.isNull(), F.col("entry")),
        "exits": F.when(page.isNull(), F.col("exit")),
        "bounces": F.when(page.isNull() & F.col("bounced"), F.col("entry")),
    }
    return (
        session_rollup.withColumns(page_by_role)
        .unpivot([], list(page_by_role), "role", "page")
        .filter(page.isNotNull())
        .groupBy("page")
        .agg(*(F.count_if(F.col("role") == role).alias(role) for role in page_by_role))
    )


def peak_concurrent_sessions(records: DataFrame, max_idle: int = MAX_IDLE) -> DataFrame:
    """Return the open session count, peak concurrency and earliest peak time per UTC day.

    Sessions are split at midnight and converted to +1 and -1 deltas, which are summed per second.
    The running sum of a day therefore covers at most 86,401 rows.
    """
    first, last = F.col("first"), F.col("last")
    midnight = F.col("epoch_day") * clock.DAY
    days = F.sequence(
        clock.period_index(first, clock.DAY), clock.period_index(last, clock.DAY)
    )
    boundary_events = F.create_map(
        *(F.lit(1), F.greatest(first, midnight)),
        *(F.lit(-1), F.least(last + 1, midnight + clock.DAY)),
    )
    deltas = (
        session_spans(records, max_idle)
        .withColumn("epoch_day", F.explode(days))
        .select("epoch_day", F.explode(boundary_events).alias("change", "second"))
        .groupBy("epoch_day", "second")
        .agg(
            F.sum("change").alias("net"),
            F.count_if(F.col("change") > 0).alias("opened"),
        )
    )
    concurrent_sessions = F.sum("net").over(
        Window.partitionBy("epoch_day").orderBy("second")
    )
    earliest_peak = F.min(F.struct(-F.col("open"), "second"))["second"]
    return (
        deltas.withColumn("open", concurrent_sessions)
        .groupBy("epoch_day")
        .agg(
            F.date_from_unix_date(F.col("epoch_day").cast("int")).alias("utc_day"),
            F.sum("opened").alias("open_sessions"),
            F.max("open").alias("peak_sessions"),
            F.timestamp_seconds(earliest_peak).alias("peak_at"),
        )
        .drop("epoch_day")
    )


def _with_time_slot(records: DataFrame, max_idle: int) -> DataFrame:
    return drop_undated(records).withColumn(
        "slot", clock.period_index(F.col("second"), max_idle + 1)
    )


def _span_bounds(start_col: str = "second", end_col: str = "second") -> list[Column]:
    return [F.min(start_col).alias("first"), F.max(end_col).alias("last")]


def _with_session(spans: DataFrame, max_idle: int) -> DataFrame:
    """Add `session` to spans at a finer grain than a slot, without sorting them per host."""
    spans = materialize(spans)
    slots = spans.groupBy("host", "slot").agg(*_span_bounds("first", "last"))
    sessions = materialize(
        assign_sessions(slots, max_idle).select("host", "slot", "session")
    )
    return spans.join(sessions, ["host", "slot"])

"""Traffic over time: rollups, trends, peak hours, error spikes and outages."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hitmill.functions import clock, measures
from hitmill.operators.parse import drop_undated
from hitmill.operators.windows import trailing_sums

STATUS_CLASSES = {
    "ok_2xx": 200,
    "redirect_3xx": 300,
    "client_4xx": 400,
    "server_5xx": 500,
}


def calendar_periods(day: Column) -> Column:
    """Explode a day into its three `grain` and `period` pairs: day, month and all."""
    periods = F.create_map(
        *(F.lit("day"), clock.iso_date(day)),
        *(F.lit("month"), clock.year_month(day)),
        *(F.lit("all"), F.lit("all")),
    )
    return F.explode(periods).alias("grain", "period")


def traffic_rollup(records: DataFrame) -> DataFrame:
    """Compute the standard measures per day, per month and overall, with exact distinct hosts.

    Records are pre-aggregated by day and host before being exploded to the three grains. The
    overall row is present even for empty input.
    """
    daily_host_totals = (
        drop_undated(records)
        .groupBy("day", "host")
        .agg(
            F.count("*").alias("requests"),
            measures.not_found().alias("not_found"),
            measures.sum_bytes().alias("bytes"),
            F.count("size_bytes").alias("sizes"),
        )
    )
    default_total_row = records.sparkSession.sql(
        "SELECT 'all' AS grain, 'all' AS period, 0 AS requests, 0 AS not_found"
    )
    return (
        daily_host_totals.select("*", calendar_periods(F.col("day")))
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("grain", "period")
        .agg(
            F.sum("requests").alias("requests"),
            F.count_distinct("host").alias("unique_hosts"),
            F.sum("not_found").alias("not_found"),
            measures.total_bytes("bytes").alias("total_bytes"),
            F.try_divide(F.sum("bytes").cast("double"), F.sum("sizes")).alias(
                "avg_response_size"
            ),
        )
    )


def daily_traffic_trend(records: DataFrame) -> DataFrame:
    """Return daily requests with a 7-day moving average, week-over-week ratio and running total.

    Days without traffic count as 0. The window processes one row per day, regardless of log size.
    """
    daily_counts = (
        drop_undated(records).groupBy("day").agg(F.count("*").alias("requests"))
    )
    date_window = Window.orderBy(F.unix_date("day"))

    def sum_requests(start_offset: int, end_offset: int) -> Column:
        return F.sum("requests").over(
            date_window.rangeBetween(start_offset, end_offset)
        )

    return daily_counts.select(
        clock.iso_date(F.col("day")).alias("date"),
        "requests",
        (sum_requests(-6, 0) / 7).alias("mean_7d"),
        (F.col("requests") / sum_requests(-7, -7)).alias("week_ratio"),
        sum_requests(Window.unboundedPreceding, 0).alias("running_total"),
    )


def hourly_traffic(records: DataFrame) -> DataFrame:
    """Count `requests` and server `errors` for each `epoch_hour` with traffic."""
    hour = clock.period_index(F.col("second"), clock.HOUR).alias("epoch_hour")
    return (
        drop_undated(records)
        .groupBy(hour)
        .agg(
            F.count("*").alias("requests"),
            measures.count_server_errors().alias("errors"),
        )
    )


def weekday_hour_profile(records: DataFrame) -> DataFrame:
    """Return traffic and peak requests per second for all 168 UTC week hours (Monday is 1)."""
    slot = F.col("slot")
    second = F.col("second")
    host = F.col("host")
    partial_aggregates = (
        drop_undated(records)
        .withColumn("slot", clock.hour_of_week(clock.period_index(second, clock.HOUR)))
        .groupingSets([[slot, host], [slot, second]], slot, host, second)
        .agg(F.count("*").alias("requests"), measures.sum_bytes().alias("bytes"))
        .withColumn("bytes", F.when(host.isNotNull(), F.col("bytes")))
    )
    all_slots = records.sparkSession.range(clock.HOURS_PER_WEEK, numPartitions=1).toDF(
        "slot"
    )
    requests_per_second = F.when(second.isNotNull(), F.col("requests")).otherwise(0)
    return (
        partial_aggregates.unionByName(all_slots, allowMissingColumns=True)
        .groupBy(
            (clock.period_index(slot, 24) + 1).cast("int").alias("weekday"),
            (slot % 24).cast("int").alias("hour"),
        )
        .agg(
            F.sum(requests_per_second).alias("requests"),
            F.count("host").alias("unique_hosts"),
            measures.total_bytes("bytes").alias("total_bytes"),
            F.max(requests_per_second).alias("peak_per_second"),
        )
    )


def error_spike_hours(
    records: DataFrame,
    min_errors: int = 3,
    factor: float = 5,
    baseline_hours: int = 168,
) -> DataFrame:
    """Find the UTC hours whose server-error rate exceeds `factor` times the trailing baseline."""
    rolling_totals = trailing_sums(
        hourly_traffic(records),
        keys=(),
        position="epoch_hour",
        reach=baseline_hours,
        columns={"all_requests": "requests", "all_errors": "errors"},
    )
    with_baseline = rolling_totals.select(
        F.timestamp_seconds(F.col("epoch_hour") * clock.HOUR).alias("hour_start"),
        "requests",
        "errors",
        (F.col("all_requests") - F.col("requests")).alias("base_requests"),
        (F.col("all_errors") - F.col("errors")).alias("base_errors"),
    )
    # Cross-multiply the rates as decimals so that rounding cannot turn a tie into a spike.
    scaled_rate = F.col("errors").cast("decimal(14, 0)") * F.col("base_requests")
    threshold = (
        F.lit(factor).cast("decimal(9, 4)") * F.col("base_errors") * F.col("requests")
    )
    return with_baseline.filter(
        (F.col("errors") >= min_errors) & (scaled_rate > threshold)
    )


def traffic_gaps(records: DataFrame, max_gap: int = 600) -> DataFrame:
    """Find intervals longer than `max_gap` seconds with no log records.

    No such gap fits inside a slot of that length, so only each slot's first and last second are
    shuffled. Gaps are then detected within each day, and across days using one row per day.
    """
    first, last = F.col("first"), F.col("last")
    slots = (
        drop_undated(records)
        .groupBy(clock.period_index(F.col("second"), max_gap + 1))
        .agg(F.min("second").alias("first"), F.max("second").alias("last"))
        .withColumn("utc_day", clock.utc_day(first))
    )

    def find_preceding_gap(window: WindowSpec) -> Column:
        previous_end = F.lag(last).over(window)
        gap = F.struct(previous_end.alias("start"), first.alias("end"))
        return F.when(first - previous_end > max_gap, gap)

    daily_gaps = (
        slots.withColumn(
            "gap", find_preceding_gap(Window.partitionBy("utc_day").orderBy(first))
        )
        .groupBy("utc_day")
        .agg(
            F.min(first).alias("first"),
            F.max(last).alias("last"),
            F.collect_list("gap").alias("gaps"),
        )
        .withColumn("gap", find_preceding_gap(Window.orderBy("utc_day")))
    )
    return daily_gaps.select(
        F.inline(F.array_compact(F.array_append("gaps", F.col("gap"))))
    ).select(
        F.timestamp_seconds("start").alias("gap_start"),
        F.timestamp_seconds("end").alias("gap_end"),
        (F.col("end") - F.col("start")).alias("gap_seconds"),
    )


def status_mix_by_day(stored_rows: DataFrame) -> DataFrame:
    """Return daily row counts by status class, and the error rate among non-null statuses."""
    status = F.col("status")
    class_counts = [
        F.count_if(status.between(min_status, min_status + 99)).alias(name)
        for name, min_status in STATUS_CLASSES.items()
    ]
    return stored_rows.groupBy("log_date").agg(
        *class_counts,
        F.count_if(~status.between(200, 599)).alias("other_status"),
        F.count_if(status.isNull()).alias("no_status"),
        F.try_divide(measures.count_failures(), F.count(status)).alias("error_rate"),
    )


def date_range_report(
    stored_rows: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the standard measures per calendar day from `start_date` to `end_date` inclusive.

    The filter references only `log_date`, which enables partition pruning on the log table.
    """
    return (
        stored_rows.withColumn("log_day", clock.calendar_day(F.col("log_date")))
        .filter(F.col("log_day").between(start_date, end_date))
        .groupBy("log_day")
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("host").alias("unique_hosts"),
            measures.not_found().alias("not_found"),
            F.avg("size_bytes").alias("avg_response_size"),
        )
    )

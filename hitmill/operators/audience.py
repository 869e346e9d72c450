"""Audience analytics: profiles, domains, user agents, robots, activity, bursts and shared logins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions import clock, http, measures
from hitmill.functions.text import ascii_lower
from hitmill.operators.graphs import connected_components
from hitmill.operators.parse import drop_undated
from hitmill.operators.windows import trailing_sums
from hitmill.workspace import materialize

_HOST_TAG, _LOGIN_TAG = "h", "l"


def host_profiles(records: DataFrame) -> DataFrame:
    """Return each host's volume, failures, first and last seen times, and most requested path.

    Grouping sets aggregate by path and by day in one pass. This spreads a skewed host, such as a
    proxy, across many tasks, leaving only partial aggregates to merge.
    """
    host = F.col("host")
    path = F.col("path")
    day = F.col("day")
    partial_aggs = records.groupingSets(
        [[host, path], [host, day]], host, path, day
    ).agg(
        F.count("*").alias("requests"),
        measures.count_failures().alias("failed_requests"),
        measures.sum_bytes().alias("bytes"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
    )
    is_path_group = path.isNotNull()
    top_path = F.min(F.when(is_path_group, F.struct(-F.col("requests"), path)))
    return (
        partial_aggs.withColumn("bytes", F.when(is_path_group, F.col("bytes")))
        .groupBy("host")
        .agg(
            measures.sum_where(is_path_group, "requests").alias("requests"),
            measures.sum_where(is_path_group, "failed_requests").alias(
                "failed_requests"
            ),
            F.count(path).alias("distinct_paths"),
            F.count(day).alias("active_days"),
            measures.total_bytes("bytes").alias("total_bytes"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            top_path["path"].alias("top_path"),
        )
    )


def host_history(stored_records: DataFrame, host: str) -> DataFrame:
    """Return one host's activity per `log_date`. On the log table this reads a single bucket."""
    return (
        stored_records.filter(F.col("host") == host)
        .groupBy("log_date")
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("request").alias("distinct_requests"),
            measures.count_failures().alias("failed_requests"),
            measures.sum_stored_bytes().alias("total_bytes"),
        )
    )


def host_domain_traffic(stored_records: DataFrame) -> DataFrame:
    """Aggregate traffic per client domain, ignoring ASCII case. Domains are parsed once per host."""
    hosts = (
        stored_records.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("requests"),
            measures.sum_stored_bytes().alias("total_bytes"),
        )
        .withColumn("host", ascii_lower(F.col("host")))
    )
    return hosts.groupBy(http.host_domain(F.col("host")).alias("domain")).agg(
        F.sum("requests").alias("requests"),
        F.count_distinct("host").alias("unique_hosts"),
        F.sum("total_bytes").alias("total_bytes"),
    )


def agent_traffic(records: DataFrame) -> DataFrame:
    """Aggregate traffic per browser or tool, for records that have a user agent."""
    tail = F.col("tail")
    return (
        records.filter(http.has_agent(tail))
        .groupBy(http.agent_product(tail).alias("agent"))
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("host").alias("unique_hosts"),
            measures.count_failures().alias("failed_requests"),
            measures.total_bytes().alias("total_bytes"),
        )
    )


def robot_traffic_by_day(records: DataFrame, host_labels: DataFrame) -> DataFrame:
    """Aggregate daily traffic from robots, humans and hosts missing from `host_labels`.

    `host_labels` has one row per `host` with `is_robot`. Records are pre-aggregated by host and
    day, so even a high-volume proxy contributes only one row per day to the join.
    """
    visitor_type = F.when(F.col("is_robot"), "robot").when(~F.col("is_robot"), "person")
    return (
        drop_undated(records)
        .groupBy("day", "host")
        .agg(F.count("*").alias("requests"), measures.sum_bytes().alias("bytes"))
        .join(host_labels, "host", "left")
        .withColumn("date", clock.iso_date(F.col("day")))
        .groupBy("date", visitor_type.otherwise("unknown").alias("visitor"))
        .agg(
            F.sum("requests").alias("requests"),
            F.count("*").alias("unique_hosts"),
            measures.total_bytes("bytes").alias("total_bytes"),
        )
        .withColumn(
            "share",
            F.col("requests") / F.sum("requests").over(Window.partitionBy("date")),
        )
    )


def rolling_active_hosts(
    records: DataFrame, windows: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count new hosts and exact distinct hosts over trailing `windows` days, per day with traffic.

    Each host-day is forward-filled only until that host's next active day. This avoids double
    counting, so the rolling windows can sum counts instead of merging sets of hosts.
    """
    host_window = Window.partitionBy("host").orderBy("day")
    span_days = F.least(
        F.datediff(F.lead("day").over(host_window), "day"), F.lit(max(windows))
    )
    intervals = (
        drop_undated(records)
        .select("host", "day")
        .distinct()
        .withColumns(
            {"stands_for": span_days, "is_new": F.lag("day").over(host_window).isNull()}
        )
        .groupBy("day", "stands_for")
        .agg(F.count("*").alias("hosts"), F.count_if("is_new").alias("new_hosts"))
    )
    age = F.col("age")
    return (
        intervals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("stands_for") - 1))
        )
        .groupBy(clock.iso_date(F.date_add("day", age)).alias("date"))
        .agg(
            F.min(age).alias("days_since_traffic"),
            measures.sum_where(age == 0, "new_hosts").alias("new_hosts"),
            *(
                measures.sum_where(age < days, "hosts").alias(f"hosts_{days}d")
                for days in windows
            ),
        )
        .filter(F.col("days_since_traffic") == 0)
        .drop("days_since_traffic")
    )


def weekly_host_retention(records: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of hosts by first active week. Weeks start on Monday."""
    week_start = F.date_sub("day", F.weekday("day"))
    cohort_activity = (
        drop_undated(records)
        .select("host", week_start.alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("host")))
        .withColumn("weeks_later", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "weeks_later")
        .agg(F.count("*").alias("active_hosts"))
    )
    cohort_hosts = F.max("active_hosts").over(Window.partitionBy("cohort_week"))
    return cohort_activity.withColumn("cohort_hosts", cohort_hosts).withColumn(
        "retention", F.col("active_hosts") / F.col("cohort_hosts")
    )


def host_request_bursts(
    records: DataFrame, limit: int = 20, window_seconds: int = clock.MINUTE
) -> DataFrame:
    """Return the hosts that exceeded `limit` requests within any sliding window."""
    per_second = (
        drop_undated(records)
        .groupBy("host", "second")
        .agg(F.count("*").alias("requests"))
    )
    rolling_counts = trailing_sums(
        per_second, ["host"], "second", window_seconds - 1, {"load": "requests"}
    )
    earliest_peak = F.min(F.struct(-F.col("load"), "second"))["second"]
    return (
        rolling_counts.filter(F.col("load") > limit)
        .groupBy("host")
        .agg(
            F.max("load").alias("peak_requests"),
            F.timestamp_seconds(earliest_peak).alias("peak_at"),
            F.count("*").alias("seconds_over"),
        )
    )


def visitor_groups(records: DataFrame) -> DataFrame:
    """Group hosts that are connected, directly or transitively, by shared successful logins.

    Each group is identified by its first host in byte order.
    """
    is_authenticated = (F.col("auth_user") != http.ANONYMOUS) & (
        F.col("status") != http.UNAUTHORIZED
    )
    edges = records.filter(is_authenticated).select(
        F.concat(F.lit(_HOST_TAG), "host").alias("source"),
        F.concat(F.lit(_LOGIN_TAG), "auth_user").alias("target"),
    )
    node = F.col("node")
    host = F.when(node.startswith(_HOST_TAG), F.substr(node, F.lit(2)))
    members = materialize(
        connected_components(edges).select("component", host.alias("host"))
    )
    groups = members.groupBy("component").agg(
        F.min("host").alias("group_host"),
        F.count("host").alias("group_hosts"),
        F.count_if(F.col("host").isNull()).alias("group_users"),
    )
    hosts = members.filter(F.col("host").isNotNull())
    # Materialize both sides so that Spark's skew join handling can split a very large component.
    return hosts.join(materialize(groups), "component").drop("component")

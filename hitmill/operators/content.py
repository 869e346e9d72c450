"""Content metrics: popular and broken resources, directories, response sizes and referrers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions import clock, http, measures
from hitmill.operators.parse import drop_undated, filter_status
from hitmill.workspace import materialize

_SIZE_BAND_BITS = 16


def top_paths_per_day(records: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` paths per day, with their request share and previous-day rank.

    To avoid a full sort of each day's paths, the previous-day rank is computed by counting the
    paths ranked at or above each top path. This also works for ranks outside the top `n`.
    """
    counts = materialize(
        drop_undated(records).groupBy("day", "path").agg(F.count("*").alias("requests"))
    )
    window = Window.partitionBy("day").orderBy(F.desc("requests"), "path")
    top_paths = materialize(
        counts.withColumn("position", F.row_number().over(window)).filter(
            F.col("position") <= n
        )
    )

    previous_counts = counts.withColumn("day", F.date_add("day", 1))
    top_path_previous_counts = previous_counts.join(
        top_paths, ["day", "path"], "left_semi"
    )
    comparison_counts = previous_counts.toDF("day", "rival", "rival_requests")
    ranks_at_or_above = (F.col("rival_requests") > F.col("requests")) | (
        (F.col("rival_requests") == F.col("requests"))
        & (F.col("rival") <= F.col("path"))
    )
    previous_ranks = (
        comparison_counts.join(materialize(top_path_previous_counts), "day")
        .filter(ranks_at_or_above)
        .groupBy("day", "path")
        .agg(F.count("*").alias("previous_position"))
    )

    daily_totals = counts.groupBy("day").agg(F.sum("requests").alias("day_requests"))
    return (
        top_paths.join(daily_totals, "day")
        .join(previous_ranks, ["day", "path"], "left")
        .select(
            clock.iso_date(F.col("day")).alias("date"),
            "position",
            "path",
            "requests",
            (F.col("requests") / F.col("day_requests")).alias("share"),
            "previous_position",
        )
    )


def broken_resources(records: DataFrame) -> DataFrame:
    """Summarize 404s per resource: count, distinct hosts, first and last 404, and last success."""
    is_not_found = F.col("status") == http.NOT_FOUND
    is_success = F.col("status").between(200, 399)
    return (
        records.groupBy("resource")
        .agg(
            measures.not_found().alias("not_found"),
            F.count_distinct(F.when(is_not_found, F.col("host"))).alias("unique_hosts"),
            F.min(F.when(is_not_found, F.col("datetime"))).alias("first_404"),
            F.max(F.when(is_not_found, F.col("datetime"))).alias("last_404"),
            F.max(F.when(is_success, F.col("datetime"))).alias("last_ok"),
        )
        .filter(F.col("not_found") > 0)
    )


def broken_links(records: DataFrame) -> DataFrame:
    """Aggregate 404s by referring page and resource to show which links need fixing."""
    return (
        filter_status(records, http.NOT_FOUND)
        .withColumn("referrer", http.referrer_page(F.col("tail")))
        .filter(F.col("referrer").isNotNull())
        .groupBy("referrer", "resource")
        .agg(
            F.count("*").alias("not_found"),
            F.count_distinct("host").alias("unique_hosts"),
            F.max("datetime").alias("last_404"),
        )
    )


def directory_bandwidth(records: DataFrame) -> DataFrame:
    """Roll up requests, bytes and cache hits to every directory, at every depth.

    Records are pre-aggregated by resource before being exploded to their ancestor directories.
    """
    resource_totals = records.groupBy("resource").agg(
        F.count("*").alias("requests"),
        measures.count_status(http.NOT_MODIFIED).alias("not_modified"),
        measures.sum_bytes().alias("bytes"),
    )
    resource = F.col("resource")
    max_depth = F.regexp_count(resource, F.lit("/")) - 1
    depths = F.when(resource.startswith("/"), F.sequence(F.lit(0), max_depth))
    directory = F.expr("concat(substring_index(resource, '/', depth + 1), '/')")
    return (
        resource_totals.withColumn("depth", F.explode(depths))
        .groupBy(directory.alias("directory"), "depth")
        .agg(
            F.sum("requests").alias("requests"),
            F.count("*").alias("resources"),
            F.sum("not_modified").alias("not_modified"),
            measures.total_bytes("bytes").alias("total_bytes"),
        )
    )


def size_percentiles_by_status(
    stored: DataFrame, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact response-size percentiles per status using the nearest-rank method.

    Responses are heavily skewed toward one status. To avoid sorting its sizes in a single task,
    they are counted in buckets of width 65,536, and only buckets with a target rank are sorted.
    """
    size_counts = materialize(
        stored.filter(F.col("size_bytes").isNotNull())
        .groupBy("status", F.col("size_bytes").cast("long").alias("size"))
        .agg(F.count("*").alias("at_size"))
        .withColumn(
            "band",
            F.struct("status", F.shiftright("size", _SIZE_BAND_BITS).alias("no")),
        )
    )

    response_count = F.col("responses")
    ranks = {
        "min_size": F.lit(1),
        **{
            f"p{percent}": F.ceil(response_count * percent / 100)
            for percent in percents
        },
        "max_size": response_count,
    }
    status_window = Window.partitionBy("band.status")
    buckets = (
        size_counts.groupBy("band")
        .agg(F.sum("at_size").alias("in_band"))
        .withColumn("through", F.sum("in_band").over(status_window.orderBy("band.no")))
        .withColumn("responses", F.sum("in_band").over(status_window))
        .withColumn("before", F.col("through") - F.col("in_band"))
    )
    contains_target_rank = F.exists(
        F.array(*ranks.values()),
        lambda rank: (F.col("before") < rank) & (rank <= F.col("through")),
    )

    cum_count = F.col("before") + F.sum("at_size").over(
        Window.partitionBy("band").orderBy("size")
    )
    quantiles = [
        F.min(F.when(F.col("reached") >= rank, F.col("size"))).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        size_counts.join(buckets.filter(contains_target_rank), "band")
        .withColumn("reached", cum_count)
        .groupBy("status", "responses")
        .agg(*quantiles)
    )


def referrer_sites(records: DataFrame) -> DataFrame:
    """Count requests, hosts and 404s per referring site; null means direct or invalid referrer."""
    tail = F.col("tail")
    return (
        records.filter(http.has_referrer(tail))
        .groupBy(http.referrer_site(tail).alias("site"))
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("host").alias("unique_hosts"),
            measures.not_found().alias("not_found"),
        )
    )

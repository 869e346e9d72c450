"""Approximate aggregations using Spark's mergeable sketches, in memory independent of log size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions import clock
from hitmill.operators.parse import drop_undated
from hitmill.operators.traffic import calendar_periods

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# The rank error of a KLL sketch of this size is below 0.1%.
_KLL_WIDTH = 4_096
# A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count.
_FREQUENT_ITEMS_ERROR = 3.5

_HASH_RANGE = 1 << 32


def daily_host_sketches(records: DataFrame) -> DataFrame:
    """Return the `requests` count and a HyperLogLog sketch of the `hosts` per `day`."""
    return (
        drop_undated(records)
        .groupBy("day")
        .agg(F.count("*").alias("requests"), _host_sketch().alias("hosts"))
    )


def roll_up_host_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up requests and estimated hosts by day, month and overall. Input days may repeat."""
    return (
        sketches.select("*", calendar_periods(F.col("day")))
        .groupBy("grain", "period")
        .agg(
            F.sum("requests").alias("requests"), F.hll_union_agg("hosts").alias("hosts")
        )
        .select("grain", "period", "requests", _estimated_hosts())
    )


def approx_hosts_per_resource(records: DataFrame) -> DataFrame:
    """Return the exact request count and approximate distinct host count per resource."""
    return (
        records.groupBy("resource")
        .agg(F.count("*").alias("requests"), _host_sketch().alias("hosts"))
        .select("resource", "requests", _estimated_hosts())
    )


def approx_heavy_paths(
    records: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find every path with at least `min_share` of all records, and none below `min_share - error`.

    Counts are off by less than `error` times the record count. The bounds hold in any row order.
    """
    if not 0 < error < min_share:
        raise ValueError("error must lie between 0 and min_share")
    max_paths = math.ceil(1 / (min_share - error))
    num_counters = max(max_paths, math.ceil(2 * _FREQUENT_ITEMS_ERROR / error))
    top_paths = F.call_function(
        "approx_top_k", F.col("path"), F.lit(max_paths), F.lit(num_counters)
    )
    return (
        records.agg(top_paths.alias("leaders"), F.count("*").alias("total_requests"))
        .select(F.inline("leaders").alias("path", "approx_requests"), "total_requests")
        .filter(
            F.col("approx_requests")
            >= (min_share - error / 2) * F.col("total_requests")
        )
    )


def approx_daily_size_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate response-size quantiles per day. Each estimate is a size observed on that day."""
    daily_sketches = (
        drop_undated(records)
        .groupBy("day")
        .agg(
            F.count("size_bytes").alias("responses"),
            F.kll_sketch_agg_bigint("size_bytes", _KLL_WIDTH).alias("sizes"),
        )
        .filter(F.col("responses") > 0)
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint("sizes", F.lit(percentile / 100)).alias(
            f"p{percentile}"
        )
        for percentile in percentiles
    ]
    return daily_sketches.select(
        clock.iso_date(F.col("day")).alias("date"), "responses", *quantiles
    )


def sample_hosts(df: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all rows for a `fraction` of the hosts, chosen only by seed and host name."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    host_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "host"), 32)
    return df.filter(host_hash < fraction * _HASH_RANGE)


def _host_sketch() -> Column:
    return F.hll_sketch_agg("host", _HLL_REGISTER_BITS)


def _estimated_hosts() -> Column:
    return F.least(F.hll_sketch_estimate("hosts"), F.col("requests")).alias(
        "approx_hosts"
    )

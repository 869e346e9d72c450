"""Simulate a TTL cache in front of the site to estimate the savings.

Whether a request is a cache hit depends on its path's latest miss, and so on all earlier misses.
Only a path's first request in each second can miss, so records are pre-aggregated by path and
second. This caps even a hot path at 86,400 rows per day, which tasks stream through in order.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from hitmill.functions import clock, http, measures
from hitmill.operators.parse import drop_undated, filter_records

DEFAULT_TTLS = (clock.MINUTE, clock.HOUR, clock.DAY)

# Larger than the time span of any log plus any TTL.
_PATH_OFFSET_SECONDS = 1 << 39


def cache_savings(records: DataFrame, ttls: Sequence[int] = DEFAULT_TTLS) -> DataFrame:
    """Return successful GETs, cache hits and bytes saved per TTL (in seconds) and day.

    A request is a hit if it arrives less than one TTL after its path's latest miss. Hits do not
    refresh the TTL, and capacity is unlimited. `file_id` and `line_no` break ties within a second.
    """
    miss_cols = {ttl: f"missed_{ttl}" for ttl in ttls}
    if not miss_cols or not all(0 < ttl < 2**31 for ttl in miss_cols):
        raise ValueError("lifetimes must be positive 32-bit numbers of seconds")
    is_cacheable = (F.col("method") == "GET") & (F.col("status") == http.OK)
    per_second = (
        filter_records(drop_undated(records), is_cacheable)
        .withColumn("size_bytes", F.greatest("size_bytes", F.lit(0)))
        .groupBy("path", "second", "day")
        .agg(
            F.count("*").alias("requests"),
            measures.sum_bytes().alias("bytes"),
            F.min(F.struct("file_id", "line_no", "size_bytes")).alias("first"),
        )
    )
    missed_by_ttl = F.map_from_arrays(
        F.lit(list(miss_cols)), F.array(*miss_cols.values())
    )
    misses = F.col("missed").cast("long")
    return (
        _flag_cache_misses(per_second, miss_cols)
        .select("*", F.explode(missed_by_ttl).alias("lifetime_seconds", "missed"))
        .withColumn("saved", F.col("bytes") - misses * F.col("first.size_bytes"))
        .groupBy("lifetime_seconds", "day")
        .agg(
            clock.iso_date(F.col("day")).alias("date"),
            F.sum("requests").alias("requests"),
            F.sum(F.col("requests") - misses).alias("hits"),
            (F.sum(F.col("requests") - misses) / F.sum("requests")).alias("hit_ratio"),
            measures.total_bytes("saved").alias("saved_bytes"),
        )
        .drop("day")
    )


def _flag_cache_misses(per_second: DataFrame, miss_cols: dict[int, str]) -> DataFrame:
    """Add a column per TTL flagging whether the first request of each path and second is a miss."""

    # Nested functions are pickled with the task, so executors do not need the package installed.
    def find_misses(times: np.ndarray, expiry: int, ttl: int) -> np.ndarray:
        """Return a mask of cache misses, using pointer doubling to follow each miss to the next."""
        next_miss = np.append(np.searchsorted(times, times + ttl), len(times))
        miss_idx = np.searchsorted(times, [expiry])
        while miss_idx[-1] < len(times):
            miss_idx = np.append(miss_idx, next_miss[miss_idx])
            next_miss = next_miss[next_miss]
        return np.bincount(miss_idx)[:-1] > 0

    def flag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_path = None
        expiries = dict.fromkeys(miss_cols, 0)
        for batch in batches:
            paths = batch["path"]
            seconds = batch["second"].to_numpy()
            path_changed = pc.not_equal(paths[1:], paths[:-1]).to_numpy(
                zero_copy_only=False
            )
            # Offset each path on a shared timeline so that its first request is always a miss.
            path_ids = np.cumsum(np.append(paths[0].as_py() != last_path, path_changed))
            times = seconds + path_ids * _PATH_OFFSET_SECONDS
            for ttl, miss_col in miss_cols.items():
                is_miss = find_misses(times, expiries[ttl], ttl)
                if is_miss.any():
                    expiries[ttl] = seconds[is_miss][-1] + ttl
                batch = batch.append_column(miss_col, pa.array(is_miss))
            last_path = paths[-1].as_py()
            yield batch

    schema = StructType(
        [
            *per_second.schema,
            *(StructField(c, BooleanType()) for c in miss_cols.values()),
        ]
    )
    ordered = per_second.repartition("path").sortWithinPartitions(
        "path", "second", "first"
    )
    return ordered.mapInArrow(flag_batches, schema)

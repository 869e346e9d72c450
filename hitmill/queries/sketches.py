"""Approximate aggregations and sampling."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.operators import sketches
from hitmill.plans import clean, summaries
from hitmill.sources.dataset import read_lines, read_records
from hitmill.workspace import make_scratch_path


def approx_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct hosts by day, month and overall."""
    sketch_dir = make_scratch_path(spark, "sketches")
    summaries.store_host_sketches(read_records(spark, data_dir), sketch_dir, "landed")
    return summaries.estimate_unique_hosts(spark, sketch_dir)


def approx_hosts_per_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct hosts for each page and file."""
    return sketches.approx_hosts_per_resource(read_records(spark, data_dir))


def approx_heavy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: paths that account for at least 0.5% of all traffic."""
    return sketches.approx_heavy_paths(read_records(spark, data_dir))


def approx_daily_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and upper quantiles of response size."""
    return sketches.approx_daily_size_quantiles(read_records(spark, data_dir))


def sample_logs_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log lines for a 10% sample of hosts and return line counts per host."""
    return clean.sample_logs_by_host(
        read_lines(spark, data_dir), make_scratch_path(spark, "sample")
    )

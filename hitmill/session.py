"""SparkSession creation and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

Settings = Mapping[str, str]

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MIN_LISTING_TASKS = 8


def build_session(
    master: str | None = None, settings: Settings | None = None
) -> SparkSession:
    """Get or create a SparkSession; `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("hitmill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, settings: Settings) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap partition discovery at one wave of tasks, not one task per directory."""
    num_tasks = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return session_settings(spark, {config_key: str(num_tasks)})

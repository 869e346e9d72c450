"""Small pre-aggregated summaries that can be queried without scanning the detail rows."""

import logging
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions import measures
from hitmill.operators import sketches
from hitmill.sources.journal import Journal

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = "log_date STRING, status INT, requests BIGINT, total_bytes BIGINT, sizes BIGINT, outcome STRING"
_SKETCH_SCHEMA = "day DATE, requests BIGINT, hosts BINARY"


def upsert_daily_summary(stored: DataFrame, folder: str, batch_name: str) -> bool:
    """Aggregate a batch of stored rows by day and status and upsert into the summary in `folder`.

    Only the batch and the summary are read. The new version and its `batch_name` marker are
    committed atomically, so an interrupted merge leaves the previous version intact and a replayed
    batch is skipped. Returns whether the batch was applied.
    """
    spark = stored.sparkSession
    batch_summary = stored.groupBy("log_date", "status").agg(
        F.count("*").alias("requests"),
        measures.sum_stored_bytes().alias("total_bytes"),
        F.count("size_bytes").alias("sizes"),
        F.lit("inserted").alias("outcome"),
    )
    outcome = F.when(F.count("*") > 1, "updated").otherwise(F.min("outcome"))
    merged = (
        _read_latest_summary(spark, folder)
        .withColumn("outcome", F.lit("kept"))
        .unionByName(batch_summary)
        .groupBy("log_date", "status")
        .agg(
            *measures.sum_columns("requests", "total_bytes", "sizes"),
            outcome.alias("outcome"),
        )
    )
    return _commit_batch_once(merged, folder, batch_name)


def read_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest summary. `outcome` records how the last batch affected each row."""
    avg_size = F.try_divide("total_bytes", "sizes").alias("avg_response_size")
    return _read_latest_summary(spark, folder).select(
        "log_date", "status", "requests", "total_bytes", avg_size, "outcome"
    )


def store_host_sketches(records: DataFrame, folder: str, batch_name: str) -> bool:
    """Store one bounded-size host sketch per day, skipping the batch if it is already committed."""
    return _commit_batch_once(sketches.daily_host_sketches(records), folder, batch_name)


def estimate_unique_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct hosts per day, per month and overall using only the stored sketches."""
    return sketches.roll_up_host_sketches(Journal(spark, folder).read(_SKETCH_SCHEMA))


def _read_latest_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Journal(spark, folder).read_latest(_SUMMARY_SCHEMA)


def _commit_batch_once(df: DataFrame, folder: str, batch_name: str) -> bool:
    journal = Journal(df.sparkSession, folder)
    marker = f"_from-{quote(batch_name, safe='')}"
    if any((entry / marker).exists() for entry in journal.entries()):
        log.info("%s already holds the batch %s", folder, batch_name)
        return False
    with journal.drafting(journal.next_number()) as draft:
        df.write.parquet(str(draft))
        (draft / marker).touch()
    return True

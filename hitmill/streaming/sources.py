"""Streaming file sources. Files must arrive atomically: write them elsewhere and move them in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from hitmill.sources.dataset import SCHEMAS

# By default Spark skips files over a week older than the newest, but logs can arrive even later.
_NO_AGE_LIMIT = "36500d"


def watch_log_files(
    spark: SparkSession, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream `line` from text files in `folder`. `batch_bytes` splits a backlog into batches."""
    return _create_stream_reader(spark, "line STRING", batch_bytes).text(folder)


def watch_numbered_lines(
    spark: SparkSession, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream `file_id`, `line_no` and `line` from Parquet files in `folder`."""
    return _create_stream_reader(spark, SCHEMAS["log_lines"], batch_bytes).parquet(
        folder
    )


def _create_stream_reader(
    spark: SparkSession, schema: str, batch_bytes: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("maxFileAge", _NO_AGE_LIMIT)
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader

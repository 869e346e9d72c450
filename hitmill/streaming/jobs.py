"""Shared streaming utilities: query startup and sinks that apply each batch exactly once.

These jobs use no watermarks because log files can arrive days or months late and must still be
processed. State is retained indefinitely, and state that grows with the data is stored in RocksDB.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hitmill.session import Settings, session_settings
from hitmill.sources.journal import Journal
from hitmill.sources.location import Location
from hitmill.workspace import temporary_tables

LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# For state keyed by day or window, thousands of shuffle partitions would mostly write empty files.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming job.

    Without an `interval` such as `"1 minute"`, the job processes all available data and stops.
    Restarting with the same `checkpoint` resumes where it left off.
    """

    checkpoint: str
    interval: str | None = None

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer for `stream_df` with this checkpoint and trigger."""
        writer = stream_df.writeStream.option("checkpointLocation", self.checkpoint)
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)


@dataclass(frozen=True)
class StreamJob:
    """Handle to a started streaming job. `result` reads the output published so far."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read its result."""
        self.query.awaitTermination()
        return self.result()


class VersionedSummaryTable:
    """A small persisted table where each batch publishes a full snapshot as a new version.

    The last `keep` versions published by this instance are retained for concurrent readers.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keep: int = 10
    ) -> None:
        self._journal = Journal(spark, folder)
        self._schema = schema
        self._keep = keep
        self._published: list[Location] = []

    def read(self) -> DataFrame:
        """Return the latest version, or an empty DataFrame if none has been published."""
        return self._journal.read_latest(self._schema)

    def update(
        self,
        batch_df: DataFrame,
        batch_id: int,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Publish `merge(current version, batch_df)`, unless the batch is a replay."""
        if write_journal_entry_if_absent(
            self._journal,
            batch_df,
            batch_id,
            lambda df, path: merge(self.read(), df).write.parquet(path),
        ):
            self._published.append(self._journal.entry(batch_id))
        if len(self._published) > self._keep:
            self._published.pop(0).remove()


def write_journal_entry_if_absent(
    journal: Journal,
    batch_df: DataFrame,
    batch_id: int,
    write_fn: Callable[[DataFrame, str], None],
) -> bool:
    """Write the batch's journal entry if it does not exist, and return whether it was written."""
    if journal.entry(batch_id).exists():
        # A replayed batch must still be evaluated so that Spark updates the state store.
        batch_df.write.format("noop").mode("append").save()
        return False
    with journal.drafting(batch_id) as staging_dir:
        write_fn(batch_df, str(staging_dir))
    return True


def start_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    schedule: StreamConfig,
    state_conf: Settings | None = None,
) -> StreamingQuery:
    """Start a query that passes each batch's new and updated rows to `handler`.

    For a stateful stream, pass `SMALL_STATE_CONF` or `LARGE_STATE_CONF` as `state_conf`.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch_df.sparkSession):
            handler(batch_df, batch_id)

    writer = schedule.writer(stream_df).outputMode("update").foreachBatch(process_batch)
    with session_settings(stream_df.sparkSession, state_conf or {}):
        return writer.start()


def deduplicate_keys(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of `keys` once, in the batch where it first appears.

    `dropDuplicates` would send every duplicate of a hot key to one task, whereas an aggregation
    combines them before the shuffle. A key is new if its first and last batch timestamps match.
    """
    return (
        stream_df.withColumn("_seen", F.current_timestamp())
        .groupBy(*keys)
        .agg(F.min("_seen").alias("_first"), F.max("_seen").alias("_last"))
        .filter(F.col("_first") == F.col("_last"))
        .select(*keys)
    )

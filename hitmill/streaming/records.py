"""Streaming ingestion and cleaning of log records."""

from pyspark.sql import DataFrame

from hitmill.operators import clean, parse
from hitmill.plans.clean import write_clean_tsv
from hitmill.sources.journal import Journal
from hitmill.sources.location import Location
from hitmill.sources.log_table import ensure_database, escape_day_keys, scan_log_table
from hitmill.streaming.jobs import (
    LARGE_STATE_CONF,
    StreamConfig,
    StreamJob,
    deduplicate_keys,
    start_foreach_batch,
    write_journal_entry_if_absent,
)


def stream_ingest_logs(
    lines: DataFrame, table: str, schedule: StreamConfig, location: str | None = None
) -> StreamJob:
    """Append one parsed row per line to `table`, which is partitioned by `log_date`.

    Spark's file sink records committed files in a metadata log that readers rely on, so batch
    replays are idempotent. For the same reason, no other job may write to the table.
    Set `location` to reuse the table across Spark sessions without a persistent catalog.
    """
    spark = lines.sparkSession
    ensure_database(spark, table)
    parsed_df = escape_day_keys(parse.to_stored_rows(lines), "log_date").hint(
        "rebalance", "log_date"
    )
    writer = schedule.writer(parsed_df).format("parquet").partitionBy("log_date")
    if location:
        writer = writer.option("path", str(Location.of(spark, location)))

    def read_result() -> DataFrame:
        spark.catalog.refreshTable(table)
        return scan_log_table(spark, table)

    return StreamJob(writer.toTable(table), read_result)


def stream_clean_records(
    lines: DataFrame, output: str, schedule: StreamConfig
) -> StreamJob:
    """Append cleaned records to `output` as TSV, deduplicated across all batches."""
    spark = lines.sparkSession
    Location.of(spark, output).make_folder()
    journal = Journal(spark, output)
    deduplicated_df = deduplicate_keys(
        clean.to_tsv_lines(parse.extract_fields(lines)), ["clean_line"]
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_journal_entry_if_absent(journal, batch_df, batch_id, write_clean_tsv)

    def read_result() -> DataFrame:
        return spark.read.schema("clean_line STRING").text(output).select("clean_line")

    return StreamJob(
        start_foreach_batch(deduplicated_df, append_batch, schedule, LARGE_STATE_CONF),
        read_result,
    )

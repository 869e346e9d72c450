"""Dataset directory I/O: one site's logs and metadata, stored as `<name>.parquet` tables."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.operators.parse import enrich_logs
from hitmill.sources.log_table import STORED_SCHEMA
from hitmill.sources.text import Paths, list_files, scan_numbered_lines
from hitmill.workspace import create_scratch_database

SCHEMAS = {
    "log_lines": "file_id BIGINT, line_no BIGINT, line STRING",
    "log_files": "file_id BIGINT, file_name STRING, landed_at TIMESTAMP",
    "processed_logs": STORED_SCHEMA,
    "log_uploads": "upload_id BIGINT, file_name STRING, uploaded_at TIMESTAMP, file_bytes BINARY",
    "log_archives": "archive_id BIGINT, file_name STRING, file_bytes BINARY",
    "host_labels": "host STRING, is_robot BOOLEAN, held_out BOOLEAN",
    "text_table_lines": "file_id BIGINT, line_no BIGINT, folder STRING, line STRING",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables defined in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        _table_path(data_dir, table_name)
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of all ingested files, with line numbers."""
    return read_table(spark, data_dir, "log_lines")


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the files uploaded by users."""
    return read_table(spark, data_dir, "log_uploads")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse `log_lines` into enriched records, keeping `file_id` and `line_no`."""
    return enrich_logs(read_lines(spark, data_dir))


def attach_log_table(spark: SparkSession, data_dir: str) -> str:
    """Register `processed_logs` as an external table and return its new scratch database's name."""
    database = create_scratch_database(spark)
    spark.sql(
        f"CREATE TABLE {database}.processed_logs ({STORED_SCHEMA}) USING parquet LOCATION :path",
        {"path": _table_path(data_dir, "processed_logs")},
    )
    return database


def archive_landed_files(
    spark: SparkSession, landing_paths: Paths, data_dir: str
) -> None:
    """Create a dataset's `log_lines` and `log_files` from text files; neither may exist yet."""
    scan_numbered_lines(spark, landing_paths).write.parquet(
        _table_path(data_dir, "log_lines")
    )
    files_df = list_files(spark, landing_paths).select(
        "file_id", "file_name", "landed_at"
    )
    files_df.write.parquet(_table_path(data_dir, "log_files"))


def _table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"

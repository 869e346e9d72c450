"""Queries that parse log lines into raw fields, typed records and stored rows."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.functions.grammar import FIELDS
from hitmill.operators import clean, parse
from hitmill.queries.line_sql import PARSE_CTES, STORED_COLUMNS
from hitmill.sources import uploads
from hitmill.sources.dataset import read_lines, read_records, read_table, read_uploads

LINEAGE_COLUMNS = ("file_id", "line_no")


def scan_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each uploaded file into numbered lines."""
    return uploads.scan_upload_lines(read_uploads(spark, data_dir))


def keep_wellformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed lines unchanged."""
    return parse.keep_wellformed(read_table(spark, data_dir, "log_lines"))


KEEP_WELLFORMED_SQL = f"{PARSE_CTES} SELECT file_id, line_no, line FROM fields"


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the seven raw string fields from each well-formed line."""
    return parse.extract_fields(read_lines(spark, data_dir)).select(
        *LINEAGE_COLUMNS, *FIELDS
    )


EXTRACT_FIELDS_SQL = f"""{PARSE_CTES}
SELECT file_id, line_no, host, ident, auth_user, "time", request, status_text, size_text
FROM fields
"""


def enrich_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed line into a typed record."""
    return read_records(spark, data_dir).select(*LINEAGE_COLUMNS, *parse.RECORD_COLUMNS)


ENRICH_LOGS_SQL = f"""{PARSE_CTES}
SELECT file_id, line_no, host, ident, auth_user, "time", "datetime", "date", "month", request,
    "method", path, protocol, status, size_bytes
FROM records
"""


def to_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every line to the log table's schema, keeping its lineage columns."""
    return parse.to_stored_rows(read_lines(spark, data_dir), *LINEAGE_COLUMNS)


TO_PROCESSED_SQL = f"{PARSE_CTES} SELECT file_id, line_no, {STORED_COLUMNS} FROM stored"


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cleaned records and sort them in byte order."""
    records = clean.distinct_records(parse.extract_fields(read_lines(spark, data_dir)))
    return clean.sort_clean_records(records, total_order=True)


DISTINCT_RECORDS_SQL = (
    f"{PARSE_CTES} SELECT DISTINCT clean_line FROM fields ORDER BY clean_line"
)

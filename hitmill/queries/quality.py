"""Data quality checks on ingested log files."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.operators import clean, parse, quality
from hitmill.plans import clean as cleaning
from hitmill.plans.load import preview_reload
from hitmill.queries.line_sql import PARSE_CTES, STORED_COLUMNS
from hitmill.sources.dataset import read_lines, read_records, read_table
from hitmill.workspace import make_scratch_path


def parse_audit_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parse quality metrics for each log file."""
    files_df = read_table(spark, data_dir, "log_files")
    return quality.parse_audit_by_file(read_lines(spark, data_dir), files_df)


PARSE_AUDIT_BY_FILE_SQL = f"""{PARSE_CTES}
SELECT file_id, any_value(file_name) AS file_name,
    count(raw.line) AS total_lines,
    count(records.host) AS parsed_lines,
    count(raw.line) - count(records.host) AS malformed_lines,
    count(raw.line) - count(raw.host) AS unmatched_lines,
    count(*) FILTER (tail <> '') AS tailed_lines,
    count(records.host) - count(instant) AS undated_lines,
    count(records.host) - count(size_bytes) AS bad_size_lines,
    min("datetime") AS first_seen, max("datetime") AS last_seen
FROM raw LEFT JOIN records USING (file_id, line_no) FULL JOIN log_files USING (file_id)
GROUP BY file_id
"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate valid records from invalid lines and return the quarantined lines."""
    output_dir = make_scratch_path(spark, "triage")
    return cleaning.quarantine_bad_lines(
        read_lines(spark, data_dir), output_dir
    ).quarantined


QUARANTINE_BAD_LINES_SQL = rf"""{PARSE_CTES}
SELECT file_id, line_no,
    CASE WHEN regexp_matches(lines.line, '^[\t-\r ]*$') THEN 'blank'
         WHEN host IS NULL THEN 'malformed'
         WHEN instant IS NULL THEN 'bad_time'
         ELSE 'bad_size' END AS reason,
    lines.line
FROM lines LEFT JOIN records USING (file_id, line_no)
WHERE instant IS NULL OR size_bytes IS NULL
"""


def reconcile_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts across file reports, the log table and the cleaned output."""
    return quality.reconcile_row_counts(read_lines(spark, data_dir))


RECONCILE_READINGS_SQL = f"""{PARSE_CTES}
SELECT log_date, count(record) AS file_rows, count(DISTINCT record) AS clean_rows,
    count(*) - count(record) AS table_rows
FROM (
    SELECT nullif(left("time", 11), '') AS log_date, ["time", clean_line] AS record FROM fields
    UNION ALL
    SELECT log_date, NULL FROM stored
)
GROUP BY log_date
"""


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate records that deduplication would collapse."""
    return clean.find_duplicate_records(
        parse.extract_fields(read_lines(spark, data_dir))
    )


REPEATED_RECORDS_SQL = f"""{PARSE_CTES}
SELECT clean_line, count(*) AS copies, count(DISTINCT file_id) AS files,
    min(file_id) AS first_file_id, first(line_no ORDER BY file_id, line_no) AS first_line_no
FROM fields GROUP BY clean_line HAVING copies > 1
"""


def overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of duplicate or overlapping log files."""
    return quality.overlapping_files(read_records(spark, data_dir))


OVERLAPPING_FILES_SQL = f"""{PARSE_CTES},
held AS (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS size
    FROM (SELECT DISTINCT file_id, line FROM dated)
)
SELECT a.file_id AS file_a, b.file_id AS file_b, count(*) AS shared_lines,
    a.size AS lines_a, b.size AS lines_b, count(*) / least(a.size, b.size) AS containment
FROM held a JOIN held b ON a.line = b.line AND a.file_id < b.file_id
GROUP BY a.file_id, b.file_id, a.size, b.size HAVING shared_lines >= 3
"""


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days for which a server's rotated log is missing, causing reports to undercount."""
    lines_df, files_df = (
        read_table(spark, data_dir, name) for name in ("log_lines", "log_files")
    )
    return quality.find_missing_files(lines_df, files_df)


MISSING_DELIVERIES_SQL = r"""
WITH listed AS (
    SELECT file_id, name.head || '*' || regexp_extract(name.tail, '^[^.]*(\.[^.]*)?') AS series,
        try_strptime(replace(name.stamp, '-', ''), '%Y%m%d')::DATE AS landed_for
    FROM (
        SELECT file_id, regexp_extract(file_name, '(?s)^(|.*?\D)([12]\d{3}-?\d\d-?\d\d)(|\D.*)$',
                                       ['head', 'stamp', 'tail']) AS name
        FROM log_files
    )
),
delivered AS (
    SELECT series, landed_for FROM listed SEMI JOIN log_lines USING (file_id)
    UNION ALL
    SELECT series, unnest([min(landed_for) - 1, max(landed_for) + 1]) FROM listed GROUP BY series
)
SELECT series, a.landed_for + 1 AS first_missing, min(b.landed_for) - 1 AS last_missing,
    (last_missing - first_missing + 1)::INT AS missing_days
FROM delivered a JOIN delivered b USING (series) WHERE a.landed_for < b.landed_for
GROUP BY series, a.landed_for HAVING missing_days > 0
"""


def reload_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log table rows that a reload from the raw lines would remove and add."""
    logs_df = read_table(spark, data_dir, "processed_logs")
    return preview_reload(read_lines(spark, data_dir), logs_df)


RELOAD_IMPACT_SQL = f"""{PARSE_CTES},
fresh AS (SELECT {STORED_COLUMNS} FROM stored),
tagged AS (
    SELECT log_date, 'old' AS tag FROM processed_logs
    UNION ALL SELECT log_date, 'new' FROM fresh
    UNION ALL SELECT log_date, 'lost' FROM (FROM processed_logs EXCEPT ALL FROM fresh)
    UNION ALL SELECT log_date, 'gained' FROM (FROM fresh EXCEPT ALL FROM processed_logs)
)
SELECT log_date,
    count(*) FILTER (tag = 'old') AS old_rows, count(*) FILTER (tag = 'new') AS new_rows,
    count(*) FILTER (tag = 'lost') AS lost_rows, count(*) FILTER (tag = 'gained') AS gained_rows
FROM tagged GROUP BY log_date HAVING new_rows > 0
"""


def late_lines_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics on late-arriving log lines."""
    files_df = read_table(spark, data_dir, "log_files")
    return quality.late_lines_by_day(read_records(spark, data_dir), files_df)


LATE_LINES_BY_DAY_SQL = f"""{PARSE_CTES}
SELECT "date", count(*) AS requests, count(*) FILTER (delay > 172800) AS late_requests,
    max(delay) AS max_delay_seconds, count(DISTINCT file_id) AS files,
    make_timestamp(epoch_us(max(landed_at))) AS complete_at
FROM (
    SELECT *, floor(epoch(landed_at))::BIGINT - instant AS delay
    FROM dated JOIN log_files USING (file_id)
)
GROUP BY "date"
"""

"""Data quality checks on input files: parse failures, overlaps, late data and reload impact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions import clock, measures
from hitmill.functions.grammar import FIELDS
from hitmill.functions.text import is_blank
from hitmill.operators import parse
from hitmill.operators.clean import clean_fields
from hitmill.operators.overlap import overlapping_pairs
from hitmill.workspace import materialize

LATE_THRESHOLD_SECONDS = 48 * clock.HOUR

# Splits a file name around its first date stamp, which is `yyyyMMdd` or `yyyy-MM-dd`.
_DATED_FILE_NAME_PATTERN = r"(?s)^(|.*?\D)([12]\d{3})-?(\d\d)-?(\d\d)(|\D.*)\z"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse every line and add its first validation failure as `reason`, or null if valid."""
    parse_failure_reason = F.when(is_blank(F.col("line")), "blank").otherwise(
        "malformed"
    )
    reason = (
        F.when(~parse.is_wellformed(), parse_failure_reason)
        .when(F.col("day").isNull(), "bad_time")
        .when(F.col("size_bytes").isNull(), "bad_size")
    )
    return parse.add_typed_columns(parse.add_fields(lines)).withColumn("reason", reason)


def parse_audit_by_file(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Count parsed lines and each parsing mode's failures per file, even if absent from `files`."""
    wellformed = parse.is_wellformed()
    checks = {
        "total_lines": F.lit(True),
        "parsed_lines": wellformed,
        "malformed_lines": ~wellformed,
        "unmatched_lines": ~parse.is_full_match(),
        "tailed_lines": F.col("tail") != "",
        "undated_lines": wellformed & F.col("day").isNull(),
        "bad_size_lines": wellformed & F.col("size_bytes").isNull(),
    }
    audits = (
        validate_lines(lines)
        .groupBy("file_id")
        .agg(
            *(F.count_if(check).alias(name) for name, check in checks.items()),
            F.min("datetime").alias("first_seen"),
            F.max("datetime").alias("last_seen"),
        )
    )
    file_names = files.select("file_id", "file_name")
    return file_names.join(audits, "file_id", "full").fillna(0, list(checks))


def reconcile_row_counts(lines: DataFrame) -> DataFrame:
    """Compute expected row counts per day key for file reports, cleaned output and the log table.

    The log table stores lines that are not a full match under the null day key.
    """
    line_counts = (
        clean_fields(parse.add_fields(lines))
        .groupBy(*FIELDS)
        .agg(
            F.count("*").alias("lines"),
            F.count_if(parse.is_full_match()).alias("matched"),
        )
    )

    def build_counts_struct(
        log_date: Column, file_rows: Column, table_rows: Column
    ) -> Column:
        return F.struct(
            log_date.alias("log_date"),
            file_rows.alias("file_rows"),
            table_rows.alias("table_rows"),
        )

    parsed_count = F.when(parse.is_wellformed(), F.col("lines")).otherwise(0)
    day_counts = build_counts_struct(F.col("log_date"), parsed_count, F.col("matched"))
    null_day_counts = build_counts_struct(
        F.lit(None), F.lit(0), F.col("lines") - F.col("matched")
    )
    return (
        parse.add_log_date(line_counts)
        .select(F.inline(F.array(day_counts, null_day_counts)))
        .filter(F.col("file_rows") + F.col("table_rows") > 0)
        .groupBy("log_date")
        .agg(
            F.sum("file_rows").alias("file_rows"),
            F.count_if(F.col("file_rows") > 0).alias("clean_rows"),
            F.sum("table_rows").alias("table_rows"),
        )
    )


def overlapping_files(records: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find file pairs that share at least `min_shared` distinct lines with valid timestamps.

    Lines are shuffled as SHA-256 digests. `containment` is the shared fraction of the smaller file.
    """
    digest = F.unhex(F.sha2("line", 256))
    memberships = materialize(
        parse.drop_undated(records)
        .select(F.col("file_id").alias("item"), digest.alias("group"))
        .distinct()
    )
    return (
        overlapping_pairs(memberships, min_shared)
        .toDF("file_a", "file_b", "shared_lines", "lines_a", "lines_b")
        .withColumn(
            "containment", F.col("shared_lines") / F.least("lines_a", "lines_b")
        )
    )


def late_lines_by_day(
    records: DataFrame, files: DataFrame, late_threshold: int = LATE_THRESHOLD_SECONDS
) -> DataFrame:
    """Count records over `late_threshold` seconds late per day, with the day's last arrival time.

    Records are pre-aggregated by file and second before the join, so the row count of an unrotated
    file is bounded by its time span. Files not in `files` have no arrival time and are excluded.
    """
    counts_per_second = (
        parse.drop_undated(records)
        .groupBy("file_id", "day", "second")
        .agg(F.count("*").alias("requests"))
    )
    delay = F.unix_seconds("landed_at") - F.col("second")
    return (
        counts_per_second.join(files, "file_id")
        .groupBy("day")
        .agg(
            clock.iso_date(F.col("day")).alias("date"),
            F.sum("requests").alias("requests"),
            measures.sum_where(delay > late_threshold, "requests").alias(
                "late_requests"
            ),
            F.max(delay).alias("max_delay_seconds"),
            F.count_distinct("file_id").alias("files"),
            F.max("landed_at").alias("complete_at"),
        )
        .drop("day")
    )


def find_missing_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Find date ranges for which a daily file series has no files, or only empty ones.

    A `series` is a file name with `*` for its date stamp, up to the first extension after that. A
    copy such as `.log.resent` or `.log.gz` therefore counts as the original. A series spans the
    days from its first file to its last, empty or not; days after its last file are not reported.
    """
    prefix, year, month, day, suffix = (
        F.regexp_extract("file_name", _DATED_FILE_NAME_PATTERN, group)
        for group in range(1, 6)
    )
    non_empty_files = lines.select("file_id", F.lit(True).alias("filled")).distinct()
    file_date = F.col("stamp")
    # Add sentinel dates just outside the range so that gaps at either end are detected.
    sentinels = F.array(
        F.date_sub(F.min(file_date), 1), F.date_add(F.max(file_date), 1)
    )
    delivered_days = (
        files.join(non_empty_files, "file_id", "left")
        .withColumn("stamp", F.concat_ws("-", year, month, day).try_cast("date"))
        .filter(file_date.isNotNull())
        .groupBy(
            F.concat_ws("*", prefix, F.substring_index(suffix, ".", 2)).alias("series")
        )
        .agg(
            F.concat(
                F.collect_set(F.when(F.col("filled"), file_date)), sentinels
            ).alias("days")
        )
        .select("series", F.explode("days").alias("day"))
        .withColumn(
            "previous", F.lag("day").over(Window.partitionBy("series").orderBy("day"))
        )
    )
    return delivered_days.select(
        "series",
        F.date_add("previous", 1).alias("first_missing"),
        F.date_sub("day", 1).alias("last_missing"),
        (F.datediff("day", "previous") - 1).alias("missing_days"),
    ).filter(F.col("missing_days") > 0)


def reload_impact(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count the stored rows that a reload would remove from or add to `old`, per day in `new`.

    Rows are matched one-to-one with null-safe equality. Both sides are counted in one aggregation,
    since a join would fan out on duplicate rows.
    """
    old = old.withColumn("is_new", F.lit(False))
    new = new.withColumn("is_new", F.lit(True))
    count_diff = F.col("old_rows") - F.col("new_rows")
    return (
        old.unionByName(new)
        .groupBy(*parse.STORED_COLUMNS)
        .agg(
            F.count_if(~F.col("is_new")).alias("old_rows"),
            F.count_if("is_new").alias("new_rows"),
        )
        .groupBy("log_date")
        .agg(
            *measures.sum_columns("old_rows", "new_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("lost_rows"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("gained_rows"),
        )
        .filter(F.col("new_rows") > 0)
    )


def drop_superseded_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Drop lines from files superseded by a later file with the same name.

    Ties on `landed_at` are broken by the greatest `file_id`. Lines from files not listed in
    `files` are kept.
    """
    latest_files = files.groupBy("file_name").agg(
        F.max(F.struct("landed_at", "file_id"))["file_id"].alias("file_id")
    )
    superseded_ids = materialize(
        files.join(latest_files, "file_id", "left_anti").select("file_id")
    )
    return lines.join(superseded_ids, "file_id", "left_anti")


def compute_control_totals(stored: DataFrame, *keys: str) -> DataFrame:
    """Compute control totals per group of stored rows: row count, distinct hosts and bytes."""
    return stored.groupBy(*keys).agg(*measures.control_totals())

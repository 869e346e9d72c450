"""Normalize and deduplicate the records produced by `parse.extract_fields`.

A clean record is the seven fields of a well-formed line, with a size of `-` normalized to `0`.
Nothing else is validated or changed, so lines that differ only in that dash or in their trailing
text are duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions.grammar import FIELDS, dash_as_zero


def clean_fields(fields: DataFrame) -> DataFrame:
    """Normalize a `size_text` of `-` to `0` to produce clean records."""
    return fields.withColumn("size_text", dash_as_zero(F.col("size_text")))


def to_tsv_lines(fields: DataFrame) -> DataFrame:
    """Add `clean_line`: the clean record as tab-separated fields, with no escaping."""
    return clean_fields(fields).withColumn("clean_line", F.concat_ws("\t", *FIELDS))


def distinct_records(fields: DataFrame) -> DataFrame:
    """Return distinct `clean_line` values. Each task deduplicates map-side before the shuffle."""
    return to_tsv_lines(fields).select("clean_line").distinct()


def sort_clean_records(records: DataFrame, total_order: bool = False) -> DataFrame:
    """Sort each partition in byte order; `total_order` sorts globally, costing an extra shuffle."""
    return (
        records.orderBy("clean_line")
        if total_order
        else records.sortWithinPartitions("clean_line")
    )


def find_duplicate_records(fields: DataFrame) -> DataFrame:
    """Return each duplicated record with its copy count, file count and first occurrence."""
    per_file = (
        to_tsv_lines(fields)
        .groupBy("clean_line", "file_id")
        .agg(F.count("*").alias("copies"), F.min("line_no").alias("line_no"))
    )
    return (
        per_file.groupBy("clean_line")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("files"),
            F.min("file_id").alias("first_file_id"),
            F.min_by("line_no", "file_id").alias("first_line_no"),
        )
        .filter(F.col("copies") > 1)
    )


def find_new_records(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the clean records in `incoming` that are not in `existing`.

    An anti-join alone would always shuffle `existing`. A semi-join first lets Spark broadcast a
    small incoming batch instead. A large batch reuses one shuffle for both joins only if their
    filters match, so the null check that Spark would infer for just one is applied explicitly.
    """
    records = incoming.select(*FIELDS).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in FIELDS)
    )
    return records.join(
        existing.join(records, list(FIELDS), "left_semi"), list(FIELDS), "left_anti"
    )

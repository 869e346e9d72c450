"""Jobs that turn raw lines into cleaned, validated or sampled datasets."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions import clock, measures
from hitmill.functions.grammar import FIELDS
from hitmill.operators import clean, parse
from hitmill.operators.quality import validate_lines
from hitmill.operators.sketches import sample_hosts
from hitmill.plans.checks import require_equal_counts
from hitmill.sources.journal import Journal
from hitmill.sources.location import Location
from hitmill.sources.log_table import filter_matching_days
from hitmill.sources.text import Paths, scan_log_lines, write_lines
from hitmill.workspace import materialize

log = logging.getLogger(__name__)

_DATA_SET_SCHEMA = ", ".join([*(f"{field} STRING" for field in FIELDS), "log_day DATE"])


@dataclass(frozen=True)
class QuarantineResult:
    """The two outputs of `quarantine_bad_lines`, read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame


def write_clean_tsv(records: DataFrame, folder: str, total_order: bool = False) -> None:
    """Write `clean_line` as sorted, headerless, unquoted text. `folder` must not exist."""
    write_lines(
        clean.sort_clean_records(records.select("clean_line"), total_order), folder
    )


def clean_logs(
    spark: SparkSession, source: Paths, output: str, total_order: bool = False
) -> DataFrame:
    """Convert raw log files to deduplicated TSV records and return the written output.

    Each output file is sorted in byte order. If `output` exists, the job fails without modifying
    it. The `_SUCCESS` marker is written only when the run completes.
    """
    if Location.of(spark, output).exists():
        raise FileExistsError(f"the output folder {output} already exists")
    fields = parse.extract_fields(scan_log_lines(spark, source))
    write_clean_tsv(clean.distinct_records(fields), output, total_order)
    log.info("cleaned %s into %s", source, output)
    return scan_log_lines(spark, output).toDF("clean_line")


def merge_clean_records(lines: DataFrame, folder: str) -> DataFrame:
    """Clean `lines` and insert the records that are not already in the dataset at `folder`.

    The dataset is Parquet, partitioned by merge batch and calendar day. A merge is atomic and
    append-only, and deduplicates against only the days present in its input. Returns the counts of
    existing, inserted and skipped records per day key.
    """
    spark = lines.sparkSession
    journal = Journal(spark, folder)
    batch_number = journal.next_number()
    day_key = clock.day_key(F.col("time"))
    log_day = clock.calendar_day(day_key).alias("log_day")
    incoming = materialize(
        clean.clean_fields(parse.extract_fields(lines))
        .groupBy(*FIELDS)
        .agg(F.count("*").alias("copies"))
    )

    existing = filter_matching_days(
        journal.read(_DATA_SET_SCHEMA), incoming.select(log_day), "log_day"
    )
    new_records = clean.find_new_records(incoming, existing)
    with journal.drafting(batch_number) as staging_dir:
        rebalanced = new_records.select("*", log_day).hint("rebalance", "log_day")
        rebalanced.write.partitionBy("log_day").parquet(str(staging_dir))

    inserted_count = F.count_if(F.col("batch") == batch_number)
    incoming_count = measures.sum_where(F.col("batch").isNull(), "copies")
    return (
        journal.read(_DATA_SET_SCHEMA)
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy(day_key.alias("day_key"))
        .agg(
            F.count_if(F.col("batch") < batch_number).alias("existing_rows"),
            inserted_count.alias("inserted_rows"),
            (incoming_count - inserted_count).alias("skipped_rows"),
        )
    )


def quarantine_bad_lines(lines: DataFrame, output: str) -> QuarantineResult:
    """Parse valid lines into typed records and quarantine the rest with a rejection reason.

    A single pass writes `outcome=accepted` and `outcome=quarantined` under `output`, which must not
    exist. Columns other than `line` are preserved for lineage. The job fails unless the two output
    row counts add up to the input row count.
    """
    lineage_cols = [column for column in lines.columns if column != "line"]
    is_valid = F.col("reason").isNull()
    classified = validate_lines(lines).select(
        *lineage_cols,
        *(
            F.when(is_valid, F.col(column)).alias(column)
            for column in parse.RECORD_COLUMNS
        ),
        "reason",
        F.when(~is_valid, F.col("line")).alias("line"),
        F.when(is_valid, "accepted").otherwise("quarantined").alias("outcome"),
    )
    classified.write.mode("errorifexists").partitionBy("outcome").parquet(output)

    output_rows = lines.sparkSession.read.schema(classified.schema).parquet(output)
    require_equal_counts(
        "accepted and quarantined lines", output_rows.count(), lines.count()
    )
    is_accepted = F.col("outcome") == "accepted"
    return QuarantineResult(
        accepted=output_rows.filter(is_accepted).select(
            *lineage_cols, *parse.RECORD_COLUMNS
        ),
        quarantined=output_rows.filter(~is_accepted).select(
            *lineage_cols, "reason", "line"
        ),
    )


def sample_logs_by_host(
    lines: DataFrame, output: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write all well-formed lines for a deterministic `fraction` of the hosts, unchanged, as text.

    Unlike row-level sampling, this keeps sessions intact. Returns the output line count per host.
    """
    write_lines(
        sample_hosts(parse.extract_fields(lines), fraction, seed).select("line"), output
    )
    sample = parse.extract_fields(scan_log_lines(lines.sparkSession, output))
    return sample.groupBy("host").agg(F.count("*").alias("requests"))

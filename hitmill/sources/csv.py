"""CSV export using the RFC 4180 dialect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# By default, Spark trims values, escapes quotes with a backslash and quotes empty strings. It also
# quotes a first value that starts with the comment character, so use the delimiter as the comment
# character: values containing it are quoted anyway.
_STANDARD_CSV = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "comment": ",",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files, each with a header, to `folder`, which must not already exist.

    Reading the files in name order preserves row order. Nulls and empty strings are written as
    empty fields, except in single-column output, which uses `""` because readers skip blank lines.
    """
    writer = df.write.mode("errorifexists").options(**_STANDARD_CSV)
    if len(df.columns) == 1:
        writer = writer.options(nullValue='""', emptyValue='""')
    writer.csv(folder)


def read_csv_records(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read multi-column `write_csv` output as one `csv_line` per record, excluding headers.

    Records are parsed and re-serialized because quoted values may contain line breaks.
    """
    schema = ", ".join(f"`{name}` STRING" for name in columns)
    reader = spark.read.schema(schema).options(
        **_STANDARD_CSV, multiLine=True, lineSep="\n"
    )
    csv_line = F.to_csv(F.struct("*"), {**_STANDARD_CSV, "header": False})
    # An all-null record starts with the delimiter, so the reader must not treat it as a comment.
    return reader.csv(folder, comment="\r").select(csv_line.alias("csv_line"))


def export_report_csv(report_df: DataFrame, folder: str) -> bool:
    """Write a report to CSV unless it is empty, and return whether it was written."""
    if report_df.isEmpty():
        return False
    write_csv(report_df, folder)
    return True

"""Plain text files with one log line per row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitmill.functions.text import drop_invalid_utf8
from hitmill.workspace import materialize

Paths = str | Sequence[str]

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_ROW_IN_TASK_MASK = (1 << 33) - 1


def scan_log_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, directories or glob patterns into a `line` column, split on CRLF, LF and CR."""
    return spark.read.text(_as_list(paths)).toDF("line")


def scan_log_lines_lenient(spark: SparkSession, paths: Paths) -> DataFrame:
    """Like `scan_log_lines`, but bytes that are not valid UTF-8 are dropped."""
    return scan_log_lines(spark, paths).select(
        drop_invalid_utf8(F.col("line")).alias("line")
    )


def scan_lines_by_file(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files as `file_name` and `line`, dropping invalid UTF-8 bytes."""
    return scan_log_lines(spark, paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        drop_invalid_utf8(F.col("line")).alias("line"),
    )


def scan_numbered_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files as `file_id` (as in `list_files`), 1-based `line_no` and `line`.

    Invalid UTF-8 bytes are dropped. Each input split is numbered independently and then offset
    using cumulative line counts, so a large file never has to pass through a single task.
    """
    lines_df = materialize(
        spark.read.text(_as_list(paths)).select(
            _file_id().alias("file_id"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"),
            drop_invalid_utf8(F.col("value")).alias("line"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split")
    )
    offsets_df = materialize(
        lines_df.groupBy("file_id", "split")
        .agg(F.count("*").alias("lines"), F.max("row").alias("last_row"))
        .select(
            "file_id", "split", (cumulative_lines - F.col("last_row")).alias("offset")
        )
    )
    line_no = (F.col("row") + F.col("offset")).alias("line_no")
    return lines_df.join(offsets_df, ["file_id", "split"]).select(
        "file_id", line_no, "line"
    )


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """List files as `file_id`, `file_name`, `file_size`, `landed_at` and `file_bytes`.

    File contents are read only if `file_bytes` is selected.
    """
    files_df = spark.read.format("binaryFile").load(_as_list(paths))
    return files_df.select(
        _file_id().alias("file_id"),
        F.col("path").alias("file_name"),
        F.col("length").alias("file_size"),
        F.col("modificationTime").alias("landed_at"),
        F.col("content").alias("file_bytes"),
    )


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Write a single string column, unquoted and in row order, to a directory that must not exist.

    The `_SUCCESS` marker is written only after all files are committed. Readers treat a leading
    U+FEFF as a byte-order mark (BOM), so a file whose first line starts with one gets an extra BOM.
    """
    (column_name,) = lines_df.columns
    line = F.col(column_name)
    is_first_line = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK) == 0
    bom = F.when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    lines_df.select(F.concat(bom, line)).write.mode("errorifexists").text(folder)


def _file_id() -> Column:
    return F.xxhash64("_metadata.file_path", "_metadata.file_modification_time")


def _as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)

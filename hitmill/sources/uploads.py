"""Uploaded log files stored as binary content, one file per row.

Each upload is split into line-aligned blocks, which are repartitioned across the cluster before
decoding. Invalid UTF-8 bytes are dropped before the text is split on CRLF, LF and CR. Null and
empty files produce no rows.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitmill.functions.text import drop_invalid_utf8, split_lines
from hitmill.workspace import materialize

BLOCK_BYTES = 1 << 18

# A lone CR is a safe boundary only before an ASCII byte: any other byte could be dropped as
# invalid UTF-8, joining the CR with a following LF.
_SAFE_LINE_BOUNDARY = re.compile(rb"\n|\r(?=[\x00-\x09\x0B-\x7F])")


def upload_lines(uploads_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Explode each upload's `file_bytes` into rows of `upload_id` and `line`."""
    return _split_into_blocks(uploads_df, block_bytes).select(
        "upload_id", F.explode(_split_block_into_lines()).alias("line")
    )


def scan_upload_lines(
    uploads_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Like `upload_lines`, but add a 1-based `line_no` computed from per-block line counts."""
    decoded_df = _split_into_blocks(uploads_df, block_bytes).select(
        "upload_id", "start", _split_block_into_lines().alias("lines")
    )
    blocks_df = materialize(decoded_df.withColumn("size", F.size("lines")))
    line_offset = F.sum("size").over(
        Window.partitionBy("upload_id").orderBy("start")
    ) - F.col("size")
    offsets_df = blocks_df.select("upload_id", "start", line_offset.alias("before"))
    return (
        blocks_df.join(offsets_df, ["upload_id", "start"])
        .select("upload_id", "before", F.posexplode("lines").alias("index", "line"))
        .select(
            "upload_id", (F.col("before") + F.col("index") + 1).alias("line_no"), "line"
        )
    )


def _split_into_blocks(uploads_df: DataFrame, block_bytes: int) -> DataFrame:
    """Split uploads into rows of `upload_id`, `start` (byte offset) and `block`.

    Each block ends at the first safe line boundary after `block_bytes` bytes. Spark's built-in
    `substring` is avoided because it would copy the whole upload for every block.
    """

    # Nested so that it is serialized with the task and executors do not need the package installed.
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, offsets, blocks = [], [], []
            for row_index, file_bytes in enumerate(batch["file_bytes"]):
                data = memoryview(file_bytes.as_buffer() or b"")
                offset = 0
                while offset < len(data):
                    line_end = _SAFE_LINE_BOUNDARY.search(data, offset + block_bytes)
                    row_indices.append(row_index)
                    offsets.append(offset)
                    blocks.append(data[offset : line_end.end() if line_end else None])
                    offset += len(blocks[-1])
            if row_indices:
                columns = [
                    batch["upload_id"].take(row_indices),
                    offsets,
                    pa.array(blocks, pa.binary()),
                ]
                yield pa.record_batch(columns, ["upload_id", "start", "block"])

    schema = (
        StructType([uploads_df.schema["upload_id"]])
        .add("start", "long")
        .add("block", "binary")
    )
    blocks_df = uploads_df.select("upload_id", "file_bytes").mapInArrow(
        split_batches, schema
    )
    return blocks_df.repartition("upload_id", "start")


def _split_block_into_lines() -> Column:
    return split_lines(drop_invalid_utf8(F.col("block")))

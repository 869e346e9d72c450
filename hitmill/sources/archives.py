"""Reader for rotated gzip logs stored in a binary column, one archive per row.

Spark's built-in gzip reader either fails on a corrupt file or returns partial data. This module
validates each archive first, then emits either all of its lines or none.
"""

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from hitmill.functions.text import split_lines

_BLOCK_SIZE = 1 << 20
_INPUT_CHUNK_SIZE = 1 << 14
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def unpack_archives(archives_df: DataFrame, key: str = "archive_id") -> DataFrame:
    """Decompress each archive's `file_bytes` into rows of `key`, `damaged` and `line`.

    An archive is valid if it consists of complete gzip members with correct checksums. A corrupt
    or empty archive produces a single row with a null line. Python workers emit text in blocks of
    about 1 MB, which are shuffled so a large archive neither exhausts memory nor creates a
    straggler task.
    """

    # Nested functions are serialized with the task, so executors don't need the package installed.
    def is_valid_gzip(data: bytes) -> bool:
        stream = io.BytesIO(data)
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        try:
            while chunk := decompressor.unused_data or stream.read(_INPUT_CHUNK_SIZE):
                if decompressor.eof:
                    decompressor = zlib.decompressobj(_GZIP_WBITS)
                decompressor.decompress(chunk)
        except zlib.error:
            return False
        return decompressor.eof

    def iter_text_blocks(data: bytes) -> Iterator[str]:
        with gzip.open(
            io.BytesIO(data), "rt", encoding="utf-8", errors="ignore"
        ) as reader:
            yield reader.read(_BLOCK_SIZE) + reader.readline()
            while block := reader.read(_BLOCK_SIZE):
                yield block + reader.readline()

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrow_schema = pa.schema(
                {
                    key: batch.schema.field(key).type,
                    "damaged": pa.bool_(),
                    "block_no": pa.int64(),
                    "text": pa.string(),
                }
            )
            rows, buffered_chars = [], 0
            for archive_id, file_bytes in zip(
                batch[key].to_pylist(), batch["file_bytes"]
            ):
                data = file_bytes.as_py() or b""
                damaged = not is_valid_gzip(data)
                for block_no, text in enumerate(
                    [""] if damaged else iter_text_blocks(data)
                ):
                    rows.append(
                        {
                            key: archive_id,
                            "damaged": damaged,
                            "block_no": block_no,
                            "text": text,
                        }
                    )
                    buffered_chars += len(text)
                    if buffered_chars >= _BLOCK_SIZE:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_chars = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    schema = (
        StructType()
        .add(key, archives_df.schema[key].dataType)
        .add("damaged", BooleanType())
        .add("block_no", LongType())
        .add("text", StringType())
    )
    blocks_df = archives_df.select(key, "file_bytes").mapInArrow(
        decompress_batches, schema
    )
    return blocks_df.repartition(key, "block_no").select(
        key, "damaged", F.explode_outer(split_lines(F.col("text"))).alias("line")
    )

"""Pack tokenised documents into as few fixed-size training sequences as possible.

Only the histogram of piece lengths is collected to the driver. The configuration linear program
turns it into a list of slots for each length, and the n-th piece of a length gets the n-th slot.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.llm.arrays import (
    block_slices,
    lengths_to_bounds,
    to_binary_array,
    concat_ranges,
    positions_to_rows,
)
from hitmill.llm.configuration_lp import Configuration, plan_sequences
from hitmill.llm.frames import text_of, unique_column_name, with_struct_fields
from hitmill.llm.tokens import BytePairEncoder
from hitmill.workspace import materialize

# Pieces are ranked in blocks of at most 2**_BLOCK_BITS rows.
_BLOCK_BITS = 22


def split_into_pieces(
    docs: DataFrame,
    encoder: BytePairEncoder,
    eos_token_id: int,
    capacity: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents, append `eos_token_id`, and split only those longer than `capacity`.

    Returns the document ID, zero-based `piece` index, `start`, `length` and `ids` (little-endian
    uint32). Every piece of a document except the first has exactly `capacity` tokens. Null or empty
    text produces one piece containing only `eos_token_id`. Null IDs and duplicate rows get no
    special handling. Other columns are dropped.
    """

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts = batch.columns
            for rows in block_slices(texts):
                token_ids, bounds = encoder.encode(texts[rows])
                token_ids = np.insert(token_ids, bounds[1:], eos_token_id).astype("<u4")
                doc_idx, piece_idx, start, length = _compute_piece_spans(
                    np.diff(bounds) + 1, capacity
                )
                packed = to_binary_array(
                    token_ids.view(np.uint8), 4 * lengths_to_bounds(length)
                ).cast(pa.binary())
                columns = [
                    doc_ids[rows].take(doc_idx),
                    piece_idx.astype(np.int32),
                    start,
                    length,
                    packed,
                ]
                yield pa.record_batch(
                    columns, ["id", "piece", "start", "length", "ids"]
                )

    return (
        docs.select(
            F.col(id_column).cast("long").alias("id"),
            text_of(text_column).alias("text"),
        )
        .mapInArrow(
            tokenise_and_split,
            "id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
        )
        .withColumnRenamed("id", id_column)
    )


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within that sequence, based on its `length`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Rows of equal length are
    assigned slots in input order, and each duplicate row gets its own slot. Existing `sequence_id`
    and `offset` columns are overwritten; other columns pass through. Empty input gives empty
    output. Raises ValueError if any length is null or outside [1, `capacity`].
    """
    row_id_column = unique_column_name(pieces, "_serial")
    pieces = materialize(
        pieces.withColumn(row_id_column, F.monotonically_increasing_id())
    )
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        length_counts[length] = count
    if length_counts[0]:
        raise ValueError(
            f"{length_counts[0]} pieces have no length from 1 to {capacity}"
        )

    rank_column = unique_column_name(pieces, "_rank")
    position = _assign_sequence_position(
        plan_sequences(length_counts),
        length_counts,
        F.col("length"),
        F.col(rank_column),
    )
    return with_struct_fields(
        _rank_by_length(pieces, row_id_column, rank_column), position
    ).drop(row_id_column, rank_column)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with token `ids` and piece `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    token_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return packed.groupBy("sequence_id").agg(
        token_ids.alias("ids"), sorted_pieces["offset"].alias("offsets")
    )


def _compute_piece_spans(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Return each piece's document index, piece index, start and length, given document sizes."""
    counts = -(-sizes // capacity)
    doc_idx = np.repeat(np.arange(len(sizes)), counts)
    piece_idx = concat_ranges(np.zeros_like(sizes), counts)
    end = sizes[doc_idx] - (counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    return doc_idx, piece_idx, start, end - start


def _rank_by_length(
    pieces: DataFrame, row_id_column: str, rank_column: str
) -> DataFrame:
    """Assign each piece a zero-based rank among pieces of the same length.

    Ranks are computed block by block to avoid skew, since one length may account for most rows.
    """
    block_column = unique_column_name(pieces, "_block")
    offset_column = unique_column_name(pieces, "_before")
    pieces = pieces.withColumn(block_column, F.shiftright(row_id_column, _BLOCK_BITS))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy(block_column)
    ) - F.col("count")
    block_offsets = (
        pieces.groupBy("length", block_column)
        .count()
        .select("length", block_column, preceding_count.alias(offset_column))
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy("length", block_column).orderBy(row_id_column)
        )
        - 1
    )
    return (
        pieces.join(block_offsets, ["length", block_column])
        .select(pieces["*"], (F.col(offset_column) + local_rank).alias(rank_column))
        .drop(block_column)
    )


def _assign_sequence_position(
    plan: Counter[Configuration],
    length_counts: np.ndarray,
    length: Column,
    rank: Column,
) -> Column:
    """Return a piece's `sequence_id` and `offset`, given its length and rank within that length."""
    runs, first_sequence = [], 0
    for configuration, repeats in sorted(plan.items()):
        offset = 0
        for size, count in Counter(configuration).items():
            runs.append((size, first_sequence, offset, count, repeats))
            offset += size * count
        first_sequence += repeats
    _, sequences, offsets, counts, repeats = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    run_bounds = lengths_to_bounds(counts * repeats)
    length_bounds = lengths_to_bounds(length_counts)

    @F.arrow_udf("sequence_id BIGINT, offset BIGINT")
    def assign_slots(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        positions = length_bounds[lengths.to_numpy()] + ranks.to_numpy()
        run = positions_to_rows(run_bounds, positions)
        sequence, slot = np.divmod(positions - run_bounds[run], counts[run])
        fields = [sequences[run] + sequence, offsets[run] + slot * lengths.to_numpy()]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return assign_slots(length, rank)

"""Exact deduplication by a tree merge of sorted digest runs.

Each input partition sorts its digests into runs. Each round combines `fan_in` partition groups (the
`team` column) and range-partitions their runs, so that each reducer (the `member` column) merges
one digest range for the combined group. Every range is thus reduced through its own binomial tree,
and no task holds more than one partition's worth of entries. A merge emits one entry per distinct
text, so a large duplicate group costs no more than a single document.

The tree merge runs twice. The first pass uses only digests to rule out unique documents. The second
includes the texts of the remaining candidates and compares them at every merge, so a hash collision
cannot produce a false duplicate.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hitmill.llm.frames import select_kept_rows, row_key, text_of
from hitmill.llm.skew import SaltedJoins
from hitmill.workspace import materialize

WHITE_SPACE = " \t\n\v\f\r"

_MERGE_BYTES = 32 << 20
_ENTRY_BYTES = 400


class Entry(NamedTuple):
    """A text in a sorted run, with the preferred row to keep so far. Preferred rows sort first."""

    digest: int
    content: bytes
    shortness: int
    unnamed: bool
    keep_id: int
    keep_serial: int
    group_size: int


_ENTRY_TYPES = (pa.int64(), pa.binary(), pa.int32(), pa.bool_(), *[pa.int64()] * 3)
_RUN_SCHEMA = pa.schema(
    {"team": pa.int32(), "member": pa.int32()}
    | {name: pa.list_(dtype) for name, dtype in zip(Entry._fields, _ENTRY_TYPES)}
)


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    fan_in: int = 8,
    digest_bits: int = 64,
) -> DataFrame:
    """Group documents whose texts are identical after removing all whitespace.

    Returns one row per input row: its id, `keep_id`, `group_size`, `kept`, the `text_sha256` of its
    normalised text, and `row_key`. The row with the most code points is kept, with ties broken by
    the smallest id, nulls last. A null text is treated as empty. Identical rows are each counted,
    and exactly one row per group is `kept`. Other columns are ignored, and an empty input gives an
    empty result.

    `fan_in` and `digest_bits` affect only performance, not the result.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    content = text_of("text")
    for char in WHITE_SPACE:
        content = F.replace(content, F.lit(char))
    content = content.cast("binary")
    digest = F.shiftleft(F.xxhash64(content), 64 - digest_bits)
    metadata_columns = (
        row_key("id", "text").alias("row_key"),
        digest.alias("digest"),
        F.unhex(F.sha2(content, 256)).alias("sha256"),
        (-F.length(text_of("text"))).alias("shortness"),
    )

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    digests = _materialize_with_row_ids(
        texts.select(*metadata_columns, F.lit(b"").alias("content"))
    )
    duplicate_digests = materialize(
        _merge_tree(digests, fan_in)
        .where("group_size > 1")
        .select("digest", "group_size")
    )
    salted_joins = SaltedJoins(duplicate_digests, "digest", digests.count())
    unique_docs = salted_joins.join(
        digests, "serial", duplicate_digests, "left_anti"
    ).withColumns(
        {
            "keep_id": F.col("row_key.id"),
            "keep_serial": F.col("serial"),
            "group_size": F.lit(1),
        }
    )
    candidate_texts = salted_joins.join(
        texts.withColumn("digest", digest), "id", duplicate_digests, "left_semi"
    )
    candidates = _materialize_with_row_ids(
        candidate_texts.select(*metadata_columns, content.alias("content"))
    )
    groups = materialize(_merge_tree(candidates, fan_in))
    verified_docs = salted_joins.join(candidates, "serial", groups, "inner", "content")

    return verified_docs.unionByName(unique_docs).select(
        F.col("row_key.id").alias(id_column),
        "keep_id",
        "group_size",
        (F.col("serial") == F.col("keep_serial")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that `exact_duplicates` keeps, with all their original columns."""
    return select_kept_rows(
        docs, exact_duplicates(docs, id_column, text_column), id_column, text_column
    )


def merge_runs(runs: Iterable[Iterable[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs, combining entries only when both digest and content match."""
    for _, duplicates in groupby(heapq.merge(*runs), attrgetter("digest", "content")):
        best = next(duplicates)
        extra_count = sum(entry.group_size for entry in duplicates)
        yield (
            best._replace(group_size=best.group_size + extra_count)
            if extra_count
            else best
        )


def _materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Add partition and row ids, and materialize them so they stay stable across retries."""
    id_columns = {
        "leaf": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    return materialize(df.withColumns(id_columns))


class _MergeRound(NamedTuple):
    """A shuffle that merges `fan_in` groups, range-partitioned by digest on `members` reducers."""

    fan_in: int
    members: int

    def sort_and_send(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sort each batch into one run per source partition, and split the runs for this round."""
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            for partition_id, partition_rows in groupby(rows, lambda row: row[0]):
                run = sorted(Entry(*row[1:]) for row in partition_rows)
                yield from self._send(partition_id, merge_runs([run])).to_batches()

    def merge_and_send(self, table: pa.Table) -> pa.Table:
        """Merge the runs received by one reducer, and split the result for this round."""
        columns = (table[name].to_pylist() for name in Entry._fields)
        runs = [map(Entry, *run) for run in zip(*columns)]
        return self._send(table["team"][0].as_py(), merge_runs(runs))

    def _send(self, group_id: int, run: Iterator[Entry]) -> pa.Table:
        slices = [
            dict(
                zip(
                    _RUN_SCHEMA.names,
                    (group_id // self.fan_in, reducer_id, *zip(*entries)),
                )
            )
            for reducer_id, entries in groupby(run, self._owner)
        ]
        return pa.Table.from_pylist(slices, _RUN_SCHEMA)

    def _owner(self, entry: Entry) -> int:
        return (entry.digest + 2**63) * self.members >> 64


def _plan_merge_rounds(materialized_df: DataFrame, fan_in: int) -> list[_MergeRound]:
    """Plan the rounds needed to reach one group, with enough reducers to keep each merge small."""
    sizes = materialized_df.groupBy("leaf").agg(
        F.sum(F.length("content") + _ENTRY_BYTES).alias("size")
    )
    max_partition_id, max_bytes = sizes.agg(F.max("leaf"), F.max("size")).first()
    num_partitions = (max_partition_id or 0) + 1
    reducers_per_partition = math.ceil((max_bytes or 1) / _MERGE_BYTES)
    group_sizes = [min(fan_in, num_partitions)]
    while group_sizes[-1] < num_partitions:
        group_sizes.append(min(group_sizes[-1] * fan_in, num_partitions))
    return [_MergeRound(fan_in, size * reducers_per_partition) for size in group_sizes]


def _merge_tree(materialized_df: DataFrame, fan_in: int) -> DataFrame:
    """Return one row per `digest` and `content`, with `keep_id`, `keep_serial` and `group_size`."""
    first_round, *later_rounds = _plan_merge_rounds(materialized_df, fan_in)
    schema = from_arrow_schema(_RUN_SCHEMA)
    runs = materialized_df.select(
        "leaf",
        "digest",
        "content",
        "shortness",
        "row_key.unnamed",
        F.coalesce("row_key.id", F.lit(0)).alias("id"),
        "serial",
        F.lit(1).alias("group_size"),
    ).mapInArrow(first_round.sort_and_send, schema)
    for next_round in (*later_rounds, _MergeRound(fan_in=1, members=1)):
        runs = _shuffle_and_merge(runs, next_round)
    return runs.select(F.inline(F.arrays_zip(*Entry._fields))).select(
        "digest",
        "content",
        F.when(~F.col("unnamed"), F.col("keep_id")).alias("keep_id"),
        "keep_serial",
        "group_size",
    )


def _shuffle_and_merge(runs: DataFrame, next_round: _MergeRound) -> DataFrame:
    def merge(table: pa.Table) -> pa.Table:
        return next_round.merge_and_send(table)

    return runs.groupBy("team", "member").applyInArrow(merge, runs.schema)

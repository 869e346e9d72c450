"""Uniform shuffle into exactly sized shards using a hypergeometric communication matrix.

The matrix holds the number of rows each source partition sends to each target, and follows the
distribution induced by a uniformly random permutation (Gustedt, 2003). Each source permutes its
rows and routes them according to its matrix row; each target permutes the rows it receives. This
requires one exchange and no global sort.

Source partitions are Parquet files, which, unlike Spark's splits, are stable when the number of
executors changes. A target is a contiguous range of a shard's slots, which preserves parallelism
even with a few very large shards.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.llm.arrays import lengths_to_bounds
from hitmill.llm.frames import unique_column_name
from hitmill.workspace import materialize


def shuffle_into_shards(
    df: DataFrame,
    shards: int = 16,
    seed: int = 0,
    from_parquet: bool = False,
    stretch_bytes: int = 64 << 20,
) -> DataFrame:
    """Shuffle the rows, adding `shard` and `slot`, the zero-based position within the shard.

    Shard sizes differ by at most one row. Assignment ignores column values, so nulls and duplicates
    are distributed like any other rows. Existing `shard` and `slot` columns are overwritten, and
    empty input yields empty output. The result is deterministic for the same partitions and seed.
    Each task receives about `stretch_bytes` of data.

    The input is first materialized as Parquet. Set `from_parquet` to skip this step if it is
    already an unfiltered Parquet scan.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    if not from_parquet:
        df = materialize(df)
    metadata = df.metadataColumn("_metadata")
    files, source_counts, file_sizes = _collect_source_stats(
        df.select(metadata.alias("origin"))
    )
    targets_per_shard = max(1, math.ceil(file_sizes.sum() / shards / stretch_bytes))
    target_counts = np.array(
        [
            _split_evenly(size, targets_per_shard)
            for size in _split_evenly(sum(source_counts), shards)
        ]
    )

    route_column = unique_column_name(df, "_route")
    target_column = unique_column_name(df, "_target")
    routed = df.withColumn(
        route_column, _route(metadata, files, source_counts, target_counts, seed)
    ).withColumns(
        {
            "shard": F.col(route_column)["shard"],
            target_column: F.col(route_column)["target"],
        }
    )
    row_id = F.col(route_column)["serial"]
    shuffle_window = Window.partitionBy("shard", target_column).orderBy(
        F.xxhash64(F.lit(seed), row_id), row_id
    )
    return (
        routed.repartitionById(target_counts.size, target_column)
        .withColumn(
            "slot",
            F.col(route_column)["first_slot"] + F.row_number().over(shuffle_window) - 1,
        )
        .drop(route_column, target_column)
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the sharded rows to a new directory and read them back.

    Each shard gets a partition directory whose Parquet file names and rows follow slot order.
    """
    sharded.write.partitionBy("shard").parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def sample_matrix_row(
    source: int, source_counts: np.ndarray, target_counts: np.ndarray, seed: int
) -> np.ndarray:
    """Sample one row of the matrix with row sums `source_counts` and column sums `target_counts`.

    Column totals are split recursively between two halves of the sources. Each split has its own
    seed, so all tasks agree on the matrix without materializing it.
    """
    low = 0
    high = len(source_counts)
    remaining = target_counts
    while high - low > 1:
        middle = (low + high) // 2
        lower_counts = sample_hypergeometric(
            np.random.default_rng([seed, low, high]),
            remaining,
            source_counts[low:middle].sum(),
        )
        low, high, remaining = (
            (low, middle, lower_counts)
            if source < middle
            else (middle, high, remaining - lower_counts)
        )
    return remaining


def sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample without NumPy's population limit of 10**9.

    Binomial draws add or remove items until the sample has the requested size. All items are
    treated symmetrically, so every subset of that size is equally likely.
    """
    sample = np.zeros_like(population)
    while deficit := sample_size - sample.sum():
        pool = population - sample if deficit > 0 else sample
        sample = sample + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sample


def _split_evenly(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


def _collect_source_stats(metadata_df: DataFrame) -> list[np.ndarray]:
    """Collect each file's path hash, row count and size in bytes, ordered by path."""
    file_stats = (
        metadata_df.groupBy("origin.file_path", "origin.file_size")
        .agg(F.count("*").alias("rows"), F.max("origin.row_index").alias("last"))
        .orderBy("file_path")
        .select(F.xxhash64("file_path"), "rows", "file_size", "last")
    )
    files, row_counts, file_sizes, max_row_indices = (
        column.to_numpy() for column in file_stats.toArrow().columns
    )
    if (row_counts != max_row_indices + 1).any():
        raise ValueError("from_parquet needs every row of the files exactly once")
    return [files, row_counts, file_sizes]


def _route(
    metadata: Column,
    files: np.ndarray,
    source_counts: np.ndarray,
    target_counts: np.ndarray,
    seed: int,
) -> Column:
    """Return each row's `target`, the target's `shard` and `first_slot`, and a `serial` row id."""
    first_slots = np.concatenate(
        [lengths_to_bounds(shard_counts)[:-1] for shard_counts in target_counts]
    )
    source_offsets = lengths_to_bounds(source_counts)

    def assign_targets(source: int) -> np.ndarray:
        counts = sample_matrix_row(source, source_counts, target_counts.ravel(), seed)
        sorted_targets = np.repeat(
            np.arange(target_counts.size, dtype=np.int32), counts
        )
        return np.random.default_rng([seed, source, source + 1]).permutation(
            sorted_targets
        )

    @F.arrow_udf("target INT, shard INT, first_slot BIGINT, serial BIGINT")
    def route(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        current_hash = source = assignments = None
        for batch in batches:
            path_hashes, row_indices = (column.to_numpy() for column in batch)
            targets = np.empty(len(path_hashes), np.int32)
            row_ids = row_indices.copy()
            for path_hash in np.unique(path_hashes):
                if path_hash != current_hash:
                    current_hash = path_hash
                    source = np.flatnonzero(files == path_hash)[0]
                    assignments = assign_targets(source)
                in_file = path_hashes == path_hash
                targets[in_file] = assignments[row_indices[in_file]]
                row_ids[in_file] += source_offsets[source]
            fields = [
                targets,
                targets // target_counts.shape[1],
                first_slots[targets],
                row_ids,
            ]
            yield pa.StructArray.from_arrays(
                fields, ["target", "shard", "first_slot", "serial"]
            )

    return route(F.xxhash64(metadata["file_path"]), metadata["row_index"])

"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Each distinct fingerprint gets a table of Hamming distances to 33 reference fingerprints (pivots).
By the triangle inequality, the largest difference between two tables is a lower bound on the
distance between their fingerprints. This bound prunes candidate pairs before exact verification.

The tables also provide blocking keys. Each pivot differs from the previous one in a distinct pair
of bits, so flipping a bit changes only one delta between consecutive distances. When the deltas are
split into d + 1 bands, fingerprints within d bits agree on at least one band and share its cell
(hash bucket). Oversized cells are split recursively on the remaining deltas, which keeps cells
small without missing any pairs.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hitmill.llm.frames import make_block_udf, select_kept_rows, row_key, text_of
from hitmill.llm.skew import SaltedJoins
from hitmill.operators.graphs import connected_components
from hitmill.workspace import materialize

HASH_SEED = 42

_BITS = 64
_ALL_BITS = -1
_STEP_BITS = 2
# Signed 64-bit integers with the lowest 0, 2, 4, ..., 64 bits set.
PIVOTS = (*((1 << bits) - 1 for bits in range(0, _BITS, _STEP_BITS)), _ALL_BITS)

_HASH_BATCH_SIZE = (1 << 16) - 1


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_rows: int = 512,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `max_distance` bits.

    Returns one row per input row with its ID, `fingerprint` (signed 64-bit), `component_id` (the
    smallest ID in the component), `kept` (true for the document with that ID) and `row_key`. Null
    IDs sort last, and `row_key` breaks ties. Null and blank texts have fingerprint 0. Duplicate
    rows get identical results, other columns are ignored, and empty input gives empty output.

    `cell_rows` affects performance only, not the result.
    """

    def compute_fingerprints(texts: pa.Array) -> dict[str, Sequence]:
        values = [
            simhash(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
        ]
        return {"value": values}

    fingerprint = make_block_udf(compute_fingerprints, "value BIGINT")(
        text_of(text_column)
    )["value"]
    key = row_key(id_column, text_column)
    hashed_docs = materialize(
        docs.select(key.alias("row_key"), fingerprint.alias("fingerprint"))
    )
    exact_groups = _min_key_per_group(hashed_docs, "fingerprint", "row_key", "least")

    edges = build_fingerprint_edges(
        exact_groups.select("fingerprint"), max_distance, cell_rows
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(
        exact_groups.drop("group_size").join(components, "fingerprint")
    )
    canonical_keys = _min_key_per_group(members, "component", "least", "leader")
    by_component = SaltedJoins(canonical_keys, "component", members.count())
    canonical_lookup = by_component.join(
        members, "fingerprint", canonical_keys, "inner"
    ).select("fingerprint", "leader")
    assignments = exact_groups.join(canonical_lookup, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "least").alias("leader")
    )
    by_fingerprint = SaltedJoins(exact_groups, "fingerprint", hashed_docs.count())
    return by_fingerprint.join(hashed_docs, "row_key", assignments, "inner").select(
        F.col("row_key.id").alias(id_column),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
        (F.col("row_key") == F.col("leader")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Deduplicate to one row per `near_duplicates` component, preserving all columns."""
    dedup_results = near_duplicates(docs, id_column, text_column, **options)
    return select_kept_rows(docs, dedup_results, id_column, text_column)


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute SimHash as the bitwise majority of the shingles' XXH64 hashes, counting duplicates.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    `shingle_words` words forms a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 2, cell_rows: int = 512
) -> DataFrame:
    """Return (`source`, `target`) edges connecting distinct fingerprints that are near-duplicates.

    Each task reduces its matching pairs to a spanning forest. This preserves connectivity while
    emitting only about one edge per member of a dense cluster.
    """
    if max_distance < 0 or cell_rows < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to the binary logarithm of cell_rows"
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, values, tables in _rebatch_by_cell(batches):
            pairs = find_close_pairs(
                cells,
                values.view(np.uint64),
                unpack_pivot_distances(tables),
                max_distance,
            )
            roots = _label_components(len(values), *pairs)
            non_root = roots != np.arange(len(values))
            yield pa.record_batch(
                {"source": values[non_root], "target": values[roots[non_root]]}
            )

    distances_df = fingerprints.select(
        "fingerprint", pack_pivot_distances(F.col("fingerprint")).alias("table")
    )
    cells_df = _partition_into_cells(distances_df, max_distance + 1, cell_rows)
    sorted_df = (
        cells_df.select("cell", *distances_df.columns)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return sorted_df.mapInArrow(find_edges, "source BIGINT, target BIGINT")


def pack_pivot_distances(fingerprint: Column) -> Column:
    """Delta-encode all pivot distances into one long, storing +2, 0 and -2 as 0, 1 and 2."""
    distances = (
        F.bit_count(fingerprint.bitwiseXOR(pivot)).cast("long") for pivot in PIVOTS
    )
    deltas = (
        F.shiftright(_STEP_BITS + prev - curr, 1) for prev, curr in pairwise(distances)
    )
    fields = (F.shiftleft(delta, _STEP_BITS * i) for i, delta in enumerate(deltas))
    return reduce(lambda acc, field: acc.bitwiseOR(field), fields)


def unpack_pivot_distances(packed: np.ndarray) -> np.ndarray:
    """Decode `pack_pivot_distances` output into one row of distances per pivot.

    Relies on the first and last distances summing to 64.
    """
    deltas = _STEP_BITS - 2 * (packed >> np.arange(0, _BITS, _STEP_BITS)[:, None] & 3)
    first_distance = (_BITS - deltas.sum(axis=0)) // 2
    return np.cumsum(np.vstack((first_distance, deltas)), axis=0, dtype=np.int8)


def find_close_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, tables: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs that share a cell and differ by at most `max_distance` bits.

    Rows are sorted by first pivot distance within each cell, so pairs ruled out by that distance
    are never generated.
    """
    sort_keys = np.unique(cells, return_inverse=True)[1] * 2 * _BITS + tables[0]
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    tables = tables[:, order]
    fingerprints = fingerprints[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, side="right")

    rows, offset = np.arange(len(order)), 1
    pairs = [(rows[:0], rows[:0])]
    while len(rows := rows[rows + offset < window_ends[rows]]):
        left = rows
        for distances in tables[1:]:
            left = left[
                np.abs(distances[left] - distances[left + offset]) <= max_distance
            ]
        hamming_distances = np.bitwise_count(
            fingerprints[left] ^ fingerprints[left + offset]
        )
        left = left[hamming_distances <= max_distance]
        pairs.append((order[left], order[left + offset]))
        offset += 1
    return tuple(map(np.concatenate, zip(*pairs)))


def _min_key_per_group(
    df: DataFrame, group_column: str, key: str, alias: str
) -> DataFrame:
    """Materialize one row per group with its minimum `key` as `alias` and its `group_size`."""
    size = F.count("*").alias("group_size")
    return materialize(df.groupBy(group_column).agg(F.min(key).alias(alias), size))


def _partition_into_cells(
    distances_df: DataFrame, num_bands: int, cell_rows: int
) -> DataFrame:
    """Replicate rows into cells of 2 to `cell_rows` rows so that every close pair shares a `cell`.

    `free` is a bitmask of the deltas that may still differ within a cell. Once these are exhausted,
    the pivots cannot separate the rows, so partitioning falls back to the raw fingerprint bits.
    """
    oversized = distances_df.withColumns({"cell": F.lit(0), "free": F.lit(_ALL_BITS)})
    column, width, masks, results = "table", _STEP_BITS, [_ALL_BITS], []
    while masks:
        band_masks = [_band_masks(mask, width, num_bands) for mask in masks]
        if column == "table" and not all(map(all, band_masks)):
            column, width, masks = "fingerprint", 1, [_ALL_BITS]
            oversized = oversized.withColumn("free", F.lit(_ALL_BITS))
            continue
        bands_by_mask = F.map_from_arrays(
            _long_array_literal(masks), F.array(*map(_long_array_literal, band_masks))
        )
        band, free_mask = F.col("band"), F.col("free")
        cells_df = oversized.withColumn(
            "band", F.explode(bands_by_mask[free_mask])
        ).select(
            *distances_df.columns,
            F.xxhash64("cell", band, F.col(column).bitwiseAND(band)).alias("cell"),
            free_mask.bitwiseXOR(band).alias("free"),
        )
        sizes = materialize(
            cells_df.groupBy("cell", "free").count().filter("count > 1")
        )
        is_oversized = F.col("count") > cell_rows
        results.append(cells_df.join(sizes.filter(~is_oversized), "cell", "left_semi"))
        # The number of masks grows by at most a factor of `num_bands` per level.
        masks = sizes.filter(is_oversized).agg(F.collect_set("free")).first()[0]
        if masks:
            oversized = materialize(
                cells_df.join(sizes.filter(is_oversized), "cell", "left_semi")
            )
    return reduce(DataFrame.unionByName, results)


def _band_masks(free_mask: int, width: int, num_bands: int) -> list[int]:
    """Assign the free `width`-bit fields to bands round-robin and return each band's bitmask."""
    fields = np.int64((1 << width) - 1) << np.arange(0, _BITS, width)
    fields = fields[fields & free_mask != 0]
    return [
        int(np.bitwise_or.reduce(fields[band::num_bands])) for band in range(num_bands)
    ]


def _long_array_literal(values: list[int]) -> Column:
    return F.lit(values).cast("array<long>")


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows so no cell spans two batches. Input must be sorted by cell, the first column."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack((pending, [column.to_numpy() for column in batch.columns]))
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending


def _label_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots

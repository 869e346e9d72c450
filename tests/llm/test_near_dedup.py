"""Tests for SimHash fingerprints, pivot distance tables and near-duplicate grouping."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hitmill.llm import near_dedup, queries
from hitmill.session import session_settings
from tests.llm.support import (
    LARGE_DATA_CONF,
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_dataset_path

# Fingerprints with identical pivot distances, plus one near neighbour.
NEAR_DUPLICATE_FINGERPRINTS = [
    *(int("".join(bits), 2) for bits in product(["01", "10"], repeat=6)),
    0b010101010111,
]


def compute_reference_simhash(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        if target not in components[source]:
            components |= dict.fromkeys(
                merged := components[source] | components[target], merged
            )
    return components


def close(fingerprints, max_distance):
    values = np.array(sorted(fingerprints), np.uint64)
    adjacency = (
        (a, values[np.bitwise_count(values ^ a) <= max_distance]) for a in values
    )
    return [
        (int(a), int(b)) for a, neighbours in adjacency for b in neighbours if a < b
    ]


def generate_clustered_fingerprints(seed, count):
    """Generate a dense cluster, a long chain of neighbours and uniformly random fingerprints."""
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    chain = [(1 << 2 * n) - 1 for n in range(33)]
    bit_flips = (rng.sample(range(44, 64), rng.randrange(6)) for _ in range(count))
    cluster = {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    return sorted({*cluster, *chain, *(rng.getrandbits(64) for _ in range(count))})


@pytest.mark.parametrize("number", range(len(EDGE_CASE_TEXTS)))
def test_simhash_matches_reference_on_edge_case_texts(number):
    text = EDGE_CASE_TEXTS[number]
    assert near_dedup.simhash(
        (text or "").encode()
    ) % 2**64 == compute_reference_simhash(text)


def distances_to_pivots(values):
    pivots = [pivot % 2**64 for pivot in near_dedup.PIVOTS]
    return np.array(
        [[(value ^ pivot).bit_count() for value in values] for pivot in pivots]
    )


def create_fingerprint_df(spark, values):
    signed = np.array(values, np.uint64).view(np.int64)
    return spark.createDataFrame(pa.table({"fingerprint": signed})).coalesce(2)


def test_packed_pivot_distances_round_trip(spark):
    values = generate_clustered_fingerprints(0, 100)
    packed_df = create_fingerprint_df(spark, values).select(
        near_dedup.pack_pivot_distances(F.col("fingerprint"))
    )
    distances = near_dedup.unpack_pivot_distances(packed_df.toArrow()[0].to_numpy())
    assert (distances == distances_to_pivots(values)).all()


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_pivot_pruning_keeps_all_close_pairs(distance):
    values = generate_clustered_fingerprints(1, 300)
    cells = np.zeros(len(values), np.int64)
    fingerprints = np.array(values, np.uint64)
    pairs = zip(
        *near_dedup.find_close_pairs(
            cells, fingerprints, distances_to_pivots(values), distance
        )
    )
    actual = sorted((values[min(pair)], values[max(pair)]) for pair in pairs)
    assert actual == close(values, distance)


@pytest.mark.parametrize(
    ("values", "distance"),
    [(generate_clustered_fingerprints(2, 400), 2), (NEAR_DUPLICATE_FINGERPRINTS, 1)],
    ids="ab",
)
def test_splitting_oversized_cells_preserves_connected_components(
    spark, values, distance
):
    edges_df = near_dedup.build_fingerprint_edges(
        create_fingerprint_df(spark, values), distance, cell_rows=48
    )
    edges = [(source % 2**64, target % 2**64) for source, target in edges_df.collect()]
    assert edges and find_connected_components(
        values, edges
    ) == find_connected_components(values, close(values, distance))


def test_groups_match_brute_force_on_sample_data(spark):
    fingerprints = {
        r["doc_id"]: compute_reference_simhash(r["text"])
        for r in read_sample_rows("documents", "sf0.1")
    }
    groups = find_connected_components(
        fingerprints.values(), close(set(fingerprints.values()), 2)
    )
    min_doc_ids = {
        groups[value]: doc_id
        for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    assert any(len(group) > 1 for group in min_doc_ids)
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[groups[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows_equal(
        queries.near_copy_groups(spark, get_dataset_path("sf0.1")), expected
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_random_text(1, 20_000)
    other_text = generate_random_text(2, 50)
    expected = [
        (3, text + " more"),
        (7, None),
        (None, other_text),
        (3, "same id, other text"),
    ]
    duplicates = [(5, text), (None, text.upper()), (8, " "), expected[0], expected[2]]
    docs_df = add_conflicting_columns(documents(spark, expected + duplicates))
    deduped_df = near_dedup.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)


def test_heavily_duplicated_fingerprint_does_not_skew_partitions(spark):
    rows = [(n, generate_random_text(n if n % 3 else 0, 21)) for n in range(3_000)]
    with session_settings(spark, LARGE_DATA_CONF):
        result_df = near_dedup.near_duplicates(documents(spark, rows, partitions=8))
        results = result_df.select(
            "doc_id", "component_id", F.spark_partition_id()
        ).collect()
    assert sorted(row[:2] for row in results) == [
        (n, n if n % 3 else 0) for n, _ in rows
    ]
    assert max(Counter(partition_id for *_, partition_id in results).values()) < 600

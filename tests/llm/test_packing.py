"""Tests for the configuration linear program (LP) and sequence packing based on its plan."""

import struct
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import chain, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitmill.llm import packing, queries
from hitmill.llm.configuration_lp import (
    ConfigurationProgram,
    find_best_configurations,
    plan_sequences,
)
from hitmill.llm.tokens import BytePairEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_reference_tokenizer,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import get_dataset_path


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def serialize_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def count_gapless_sequences(pieces, capacity):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity and sorted(lengths) == list(
        range(len(lengths))
    )
    return len(lengths)


@pytest.mark.parametrize("seed", range(5))
def test_pricing_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 12, 11).tolist()
    prices = rng.normal(np.arange(21) / 20, 0.1)
    subsets = chain.from_iterable(combinations(lengths, size) for size in range(1, 12))
    best_values = defaultdict(lambda: -np.inf)
    for subset in (subset for subset in subsets if sum(subset) <= 20):
        best_values[max(subset)] = max(
            best_values[max(subset)], prices[list(subset)].sum()
        )
    configurations = find_best_configurations(
        prices, sorted(best_values), np.bincount(lengths, minlength=21)
    )
    assert {max(c): prices[list(c)].sum() for c in configurations} == pytest.approx(
        best_values
    )


def test_lp_finds_optimum_where_best_fit_is_suboptimal():
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1_200
    demand = np.bincount(lengths, minlength=101)
    assert best_fit_decreasing(lengths, 100) == 1_100
    assert sum(ConfigurationProgram(100).solve(demand, 20).values()) == pytest.approx(
        900, abs=1
    )
    assert plan_sequences(demand).total() == 900
    assert plan_sequences(demand * 10**8).total() <= 900.1 * 10**8


@settings(max_examples=25, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_plan_assigns_each_piece_exactly_once(lengths):
    plan = plan_sequences(np.bincount(np.array(lengths, int), minlength=31))
    assert sorted(chain(*plan.elements())) == sorted(lengths)
    assert all(0 < sum(configuration) <= 30 for configuration in plan)


def test_sample_data_packing_is_lossless_and_no_worse_than_best_fit(spark):
    pieces = queries.packing_manifest(spark, get_dataset_path("sf0.01")).collect()
    token_ids = {
        row["doc_id"]: [*encode_with_reference_tokenizer(row["text"]), 2]
        for row in read_sample_rows("documents")
    }
    token_counts, piece_counts = Counter(), Counter()
    for doc_id, piece, start, length, checksum, _, _ in sorted(pieces):
        assert (piece, start) == (piece_counts[doc_id], token_counts[doc_id]) and (
            piece == 0 or length == 1024
        )
        assert checksum == zlib.crc32(
            serialize_token_ids(token_ids[doc_id][start : start + length])
        )
        token_counts[doc_id] += length
        piece_counts[doc_id] += 1
    assert token_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    best_fit_count = best_fit_decreasing([piece.length for piece in pieces], 1024)
    assert count_gapless_sequences(pieces, 1024) <= best_fit_count


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, " a" * 63),
        (21, " a" * 64),
    ]
    pieces_df = packing.split_into_pieces(
        add_conflicting_columns(documents(spark, rows)), BytePairEncoder(), 9, 64
    )
    packed_df = packing.pack_pieces(add_conflicting_columns(pieces_df), 64)
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }

    assignments = packed_df.select(
        "doc_id", "piece", "length", "sequence_id", "offset"
    ).collect()
    assert count_gapless_sequences(assignments, 64) == len(sequences)
    restored = defaultdict(list)
    for doc_id, _, length, sequence_id, offset in sorted(
        assignments, key=lambda row: row.piece
    ):
        restored[doc_id].append(
            sequences[sequence_id][4 * offset : 4 * (offset + length)]
        )
    assert (len(restored[20]), len(restored[21])) == (1, 2)
    for doc_id, text in rows:
        assert b"".join(restored[doc_id]) == serialize_token_ids(
            [*encode_with_reference_tokenizer(text), 9]
        )


def test_duplicate_pieces_are_assigned_distinct_positions(spark):
    pieces_df = spark.range(1_000, numPartitions=4).selectExpr("3 AS length")
    assert (
        count_gapless_sequences(packing.pack_pieces(pieces_df, 10).collect(), 10) == 334
    )


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            spark.sql("SELECT explode(array(0, 5, 11, NULL)) AS length"), 10
        )

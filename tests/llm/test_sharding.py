"""Tests for sharding with the hypergeometric shuffle."""

from collections import Counter
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hitmill.llm.sharding import (
    sample_hypergeometric,
    sample_matrix_row,
    shuffle_into_shards,
    write_shards,
)
from hitmill.session import session_settings
from tests.llm.support import EDGE_CASE_TEXTS, documents, add_conflicting_columns


def build_transfer_matrix(row_sums, column_sums, seed):
    return np.array(
        [
            sample_matrix_row(row, row_sums, column_sums, seed)
            for row in range(len(row_sums))
        ]
    )


@pytest.mark.parametrize("scale", [1, 10**10])
def test_separately_sampled_rows_match_row_and_column_sums(scale):
    row_sums = np.array([7, 0, 30, 2, 11]) * scale
    column_sums = np.array([17, 17, 0, 16]) * scale
    matrix = build_transfer_matrix(row_sums, column_sums, seed=3)
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1) == row_sums).all() and (
        matrix.sum(axis=0) == column_sums
    ).all()


def test_samples_follow_hypergeometric_distribution():
    rng, trials = np.random.default_rng(0), 8_000
    counts = Counter(
        tuple(sample_hypergeometric(rng, np.array([2, 3, 5]), 4)) for _ in range(trials)
    )
    for (a, b, c), count in counts.items():
        probability = comb(2, a) * comb(3, b) * comb(5, c) / comb(10, 4)
        assert count / trials == pytest.approx(probability, abs=0.015)


def test_shards_are_balanced_shuffled_and_written_in_slot_order(spark, tmp_path):
    input_df = spark.range(6_002, numPartitions=9).where("id < 1000 OR id > 2000")
    sharded_df = shuffle_into_shards(input_df, shards=3, seed=1, stretch_bytes=3_000)
    written = write_shards(sharded_df, str(tmp_path / "out")).toPandas()

    assert sorted(written["id"]) == [n for n in range(6_002) if not 1_000 <= n <= 2_000]
    assert abs(written["id"].corr(written["slot"])) < 0.05
    assert abs(written["id"].corr(written["shard"])) < 0.05
    for shard in range(3):
        files = sorted((tmp_path / f"out/shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(1_667))


def test_shuffle_depends_on_seed_and_not_on_file_splits(spark, tmp_path, capsys):
    for part in range(2):
        table = pa.table({"id": range(part * 300, part * 300 + 300)})
        pq.write_table(table, tmp_path / f"{part}.parquet", row_group_size=50)
    input_df = spark.read.parquet(str(tmp_path))
    baseline_df, same_seed_df, other_seed_df = (
        shuffle_into_shards(input_df, 4, seed, True) for seed in (1, 1, 2)
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
        small_split_rows = sorted(same_seed_df.collect())

    baseline_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert (
        sorted(baseline_df.collect())
        == small_split_rows
        != sorted(other_seed_df.collect())
    )
    with pytest.raises(ValueError, match="every row"):
        shuffle_into_shards(input_df.where("id > 0"), from_parquet=True)


def test_edge_case_rows_with_more_shards_than_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (1, ""), (1, "")]
    sharded_rows = shuffle_into_shards(
        add_conflicting_columns(documents(spark, rows))
    ).collect()
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert sorted((row.shard, row.slot) for row in sharded_rows) == [
        (n, 0) for n in range(len(rows))
    ]
    assert {row["_route"] for row in sharded_rows} == {"extra"}

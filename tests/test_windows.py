"""Check that block-partitioned window operations match standard window semantics."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from hitmill.functions.clock import window_starts
from hitmill.operators.windows import trailing_sums, with_previous
from tests.support import assert_rows_equal


def events(num_samples=2_000):
    """Generate events skewed toward one key, with dense and empty minutes on both sides of the epoch."""
    rng = random.Random(7)
    return {
        (
            rng.choice("aaaabc"),
            round(rng.gauss(0, rng.choice([50, 50_000]))),
            rng.randrange(3),
        )
        for _ in range(num_samples)
    }


def test_with_previous_returns_preceding_row_per_key(spark):
    rows = sorted(events())
    expected = [
        (*row, *(prev_row[1:] if prev_row[0] == row[0] else (None, None)))
        for prev_row, row in pairwise([("",), *rows])
    ]
    df = spark.createDataFrame(rows, ["key", "second", "page"])
    lagged_df = with_previous(df, "key", "second", "page")
    assert_rows_equal(
        lagged_df.select(*df.columns, "previous.*").toDF(*"abcde"), expected
    )


@pytest.mark.parametrize("reach", [0, 1, 59])
def test_trailing_sums_span_block_boundaries(spark, reach):
    rows = sorted(events())
    expected = [
        (
            key,
            second,
            n,
            sum(m for k, s, m in rows if k == key and second - reach <= s <= second),
        )
        for key, second, n in rows
    ]
    df = spark.createDataFrame(rows, ["key", "second", "n"])
    assert_rows_equal(
        trailing_sums(df, ["key"], "second", reach, {"total": "n"}), expected
    )


@pytest.mark.parametrize(("length", "slide"), [(10, 5), (7, 3), (4, 4)])
def test_window_starts_returns_all_windows_containing_timestamp(spark, length, slide):
    starts = F.explode(window_starts(F.col("id"), length, slide))
    expected = [
        (second, start)
        for second in range(-20, 20)
        for start in range(second - length + 1, second + 1)
        if start % slide == 0
    ]
    assert_rows_equal(spark.range(-20, 20).select("id", starts), expected)

"""Tests for exact deduplication using a tree merge of sorted digest runs."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hitmill.llm.exact_dedup import (
    Entry,
    drop_exact_duplicates,
    exact_duplicates,
    merge_runs,
)
from hitmill.llm.frames import select_kept_rows, row_key
from hitmill.session import session_settings
from hitmill.workspace import materialize
from tests.llm.support import (
    LARGE_DATA_CONF,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text or ""))
    for content, members in groups.items():
        members.sort(
            key=lambda member: (-len(member[1]), member[0] is None, member[0] or 0)
        )
        digest = hashlib.sha256(content.encode()).hexdigest()
        for rank, (doc_id, _) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, digest


def test_merge_runs_combines_entries_only_when_content_matches():
    first_run = [Entry(1, b"a", -1, False, 5, 0, 2), Entry(2, b"c", -1, False, 1, 1, 1)]
    second_run = [
        Entry(1, b"a", -1, False, 3, 2, 1),
        Entry(1, b"b", -1, False, 0, 3, 1),
    ]
    merged = [
        (e.content, e.keep_id, e.group_size)
        for e in merge_runs([first_run, second_run])
    ]
    assert merged == [(b"a", 3, 3), (b"b", 0, 1), (b"c", 1, 1)]


def test_resolves_digest_collisions_across_three_binary_merge_rounds(spark):
    rng = random.Random(1)
    texts = ["hot" if n % 3 == 0 else f"t{rng.randrange(900)}" for n in range(2_000)]
    rows = [(n - 50, " " * rng.randrange(3) + text) for n, text in enumerate(texts)]
    result_df = exact_duplicates(
        documents(spark, rows, partitions=7), fan_in=2, digest_bits=8
    )
    assert_rows_equal(result_df.drop("row_key"), brute_force_dedup(rows))


def test_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, LONG_TEXT + "\n"),
        (21, LONG_TEXT + "x"),
        (22, "a\xa0b"),
    ]
    rows += [
        (30, "a b"),
        (30, "a b"),
        (None, "a\vb"),
        (29, "ab"),
        (None, "alone"),
        (30, "other"),
    ]
    result_df = exact_duplicates(add_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(result_df.drop("row_key"), brute_force_dedup(rows))


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (0, "ab"),
        (1, "c"),
        (None, "d"),
        (None, "e"),
        (2, None),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        set(rows) - {(0, "ab")}
    )


def test_select_kept_rows_shuffles_documents_once(spark, capsys):
    docs_df = materialize(documents(spark, [(1, "a")]))
    join_key = row_key("doc_id", "text").alias("row_key")
    keep_flags_df = materialize(docs_df.select(join_key, F.lit(True).alias("kept")))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        select_kept_rows(docs_df, keep_flags_df, "doc_id", "text").explain()
    assert capsys.readouterr().out.count("Exchange") == len([docs_df, keep_flags_df])


def test_rejects_fan_in_below_two(spark):
    with pytest.raises(ValueError):
        exact_duplicates(documents(spark, []), fan_in=1)


def test_heavily_duplicated_text_does_not_skew_partitions(spark):
    rows = [(n, f"text {n}" if n % 3 else "copy") for n in range(3_000)]
    with session_settings(spark, LARGE_DATA_CONF):
        result_df = exact_duplicates(documents(spark, rows, partitions=8))
        results = result_df.select(
            "doc_id", "keep_id", F.spark_partition_id().alias("task")
        ).collect()
    assert sorted(row[:2] for row in results) == [
        (n, n if n % 3 else 0) for n, _ in rows
    ]
    assert max(Counter(row.task for row in results).values()) < 600
    assert max(pq.read_metadata(file).num_rows for file in result_df.inputFiles()) < 600


def test_duplicates_with_null_ids_do_not_skew_partitions(spark):
    rows = [(n, f"text {n}") if n % 3 else (None, "copy") for n in range(3_000)]
    with session_settings(spark, LARGE_DATA_CONF):
        result_df = exact_duplicates(documents(spark, rows, partitions=8))
        assert_rows_equal(result_df.drop("row_key"), brute_force_dedup(rows))
    assert max(pq.read_metadata(file).num_rows for file in result_df.inputFiles()) < 600

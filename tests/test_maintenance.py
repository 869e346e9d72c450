"""Tests for compaction, erasure, retention, migration and persisted summaries."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hitmill.operators.parse import to_stored_rows
from hitmill.plans import incremental, load, maintenance, summaries
from hitmill.plans.checks import RowCountError
from hitmill.session import session_settings
from hitmill.sources import log_table
from hitmill.sources.location import Location
from tests.brute_force import stored_row
from tests.odd_data import SAMPLE_LOG
from tests.support import (
    assert_rows_equal,
    create_lines_df,
    log_line,
    create_records_df,
    get_table_file_mtimes,
    write_log,
)

SECONDS_PER_DAY = 86_400
SPLIT_DAYS = [*(log_line(f"h{n}") for n in range(40)), "junk"]
ALL_LINES = [*SPLIT_DAYS, *SPLIT_DAYS, log_line("only", SECONDS_PER_DAY)]


@pytest.fixture
def fragmented(spark, table):
    log_table.create_log_table(spark, table)
    for lines in (SPLIT_DAYS, ALL_LINES[len(SPLIT_DAYS) :]):
        log_table.append_rows(to_stored_rows(create_lines_df(spark, lines)), table)
    return table


def test_compaction_rewrites_only_fragmented_partitions(spark, fragmented):
    untouched_mtimes = {
        p: t
        for p, t in get_table_file_mtimes(spark, fragmented).items()
        if "02%2FJan" in str(p)
    }
    assert set(maintenance.compact_log_table(spark, fragmented)) == {
        "01/Jan/2024",
        None,
    }

    assert_rows_equal(spark.table(fragmented), map(stored_row, ALL_LINES))
    expected = [
        ("01/Jan/2024", 80, 40, 8_000, 8),
        ("02/Jan/2024", 1, 1, 100, 1),
        (None, 2, 0, 0, 1),
    ]
    assert_rows_equal(maintenance.describe_days(spark, fragmented), expected)
    file_mtimes = get_table_file_mtimes(spark, fragmented)
    assert untouched_mtimes and untouched_mtimes.items() < file_mtimes.items()

    assert maintenance.compact_log_table(spark, fragmented) == []
    assert get_table_file_mtimes(spark, fragmented) == file_mtimes


def test_compaction_preserves_unfragmented_buckets_and_special_character_keys(
    spark, tmp_path, table
):
    lines = [f'h{host_id} - - [1 %41\0] "" 200 1' for host_id in range(40)]
    lines.append('h - - [1 %41] "" 200 1')
    log_table.create_log_table(spark, table, location=str(tmp_path / "my 100% table"))
    for batch in (lines, [lines[0], lines[-1]]):
        log_table.append_rows(to_stored_rows(create_lines_df(spark, batch)), table)
    mtimes_before = get_table_file_mtimes(spark, table)

    assert sorted(maintenance.compact_log_table(spark, table)) == ["1 %41", "1 %41\0"]
    assert len(mtimes_before.items() & get_table_file_mtimes(spark, table).items()) == 7
    expected = [("1 %41\0", False, 41, 41), ("1 %41", False, 2, 2)]
    assert_rows_equal(maintenance.expire_old_days(spark, table, date.max), expected)


def test_compaction_is_idempotent_when_splitting_skewed_buckets(spark, table):
    log_table.create_log_table(spark, table)
    for _ in range(4):
        log_table.append_rows(
            to_stored_rows(create_lines_df(spark, ["junk"] * 30)), table
        )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        results = [
            maintenance.compact_log_table(spark, table, True, file_rows=40)
            for _ in range(2)
        ]
    assert results == [[None], []]
    assert (
        2 <= len(get_table_file_mtimes(spark, table)) <= 3
        and spark.table(table).count() == 120
    )


def test_compaction_resumes_after_interrupted_file_moves(
    spark, fragmented, monkeypatch
):
    original_move_to = Location.move_to
    allowed_moves = iter(range(4))

    def move_until_interrupted(source, target):
        if next(allowed_moves, None) is None:
            raise KeyboardInterrupt
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_to", move_until_interrupted)
        maintenance.compact_log_table(spark, fragmented)
    assert maintenance.compact_log_table(spark, fragmented) == []
    assert_rows_equal(spark.table(fragmented), map(stored_row, ALL_LINES))


@pytest.fixture
def half_compacted(spark, fragmented, monkeypatch):
    def truncate_partition_and_interrupt(spark, table, days):
        spark.sql(f"TRUNCATE TABLE {table} PARTITION (log_date = '01/Jan/2024')")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(log_table, "drop_days", truncate_partition_and_interrupt)
        maintenance.compact_log_table(spark, fragmented)
    return fragmented


def test_compaction_recovers_partition_lost_in_interrupted_run(spark, half_compacted):
    maintenance.compact_log_table(spark, half_compacted)
    assert_rows_equal(spark.table(half_compacted), map(stored_row, ALL_LINES))
    assert len(get_table_file_mtimes(spark, half_compacted)) == 10


def test_compaction_preserves_rows_appended_after_interrupted_run(
    spark, half_compacted, tmp_path
):
    write_log(tmp_path / "late.log", [log_line("late")])
    assert (
        incremental.load_new_files(spark, str(tmp_path), half_compacted)
        == len(ALL_LINES) + 1
    )
    maintenance.compact_log_table(spark, half_compacted)
    assert_rows_equal(
        spark.table(half_compacted), map(stored_row, [*ALL_LINES, log_line("late")])
    )


def test_compaction_recovery_does_not_restore_overwritten_partition(
    spark, half_compacted
):
    load.load_rows(
        to_stored_rows(create_lines_df(spark, [log_line("new")])), half_compacted
    )
    maintenance.compact_log_table(spark, half_compacted)
    expected = [log_line("new"), log_line("only", SECONDS_PER_DAY), "junk", "junk"]
    assert_rows_equal(spark.table(half_compacted), map(stored_row, expected))


def test_erasure_after_interrupted_compaction_removes_host_from_all_files(
    spark, half_compacted
):
    hosts_df = spark.sql("SELECT 'h7' AS host")
    maintenance.erase_hosts(hosts_df, half_compacted)
    table_dir = Path(
        log_table.get_table_layout(spark, half_compacted).location.removeprefix("file:")
    )
    files = map(pq.ParquetFile, table_dir.rglob("*.parquet"))
    rows = [row for file in files for row in file.read().to_pylist()]
    assert {row.get("host") for row in rows} & {"h7", "h8"} == {"h8"}

    (table_dir / "_loads/_draft-of-a-killed-run").mkdir(parents=True)
    with pytest.raises(maintenance.IncompleteErasureError, match="killed-run"):
        maintenance.erase_hosts(hosts_df, half_compacted)


@pytest.mark.parametrize("external", [False, True])
def test_erasure_rewrites_or_drops_only_affected_partitions(
    spark, tmp_path, table, external
):
    retained_lines = [log_line("stays"), log_line("Gone", 2 * SECONDS_PER_DAY)]
    erased_lines = [
        log_line("gone"),
        log_line("gone"),
        log_line("gone", SECONDS_PER_DAY),
        'gone - - [] "" 200 1',
    ]
    log_table.create_log_table(
        spark, table, location=str(tmp_path) if external else None
    )
    load.load_rows(
        to_stored_rows(create_lines_df(spark, retained_lines + erased_lines)), table
    )
    untouched_mtimes = {
        p: t
        for p, t in get_table_file_mtimes(spark, table).items()
        if "03%2FJan" in str(p)
    }

    hosts_df = spark.createDataFrame(
        [("gone",), ("gone",), ("unknown",), (None,)], ["host"]
    )
    affected_partitions = [
        ("01/Jan/2024", 1, 2, 1),
        ("02/Jan/2024", 1, 1, 0),
        (None, 1, 1, 0),
    ]
    for expected in (affected_partitions, []):
        assert_rows_equal(maintenance.erase_hosts(hosts_df, table), expected)
        assert_rows_equal(spark.table(table), map(stored_row, retained_lines))
    file_mtimes = get_table_file_mtimes(spark, table)
    assert len(file_mtimes) == 2 and untouched_mtimes.items() < file_mtimes.items()


@pytest.mark.parametrize("external", [False, True])
def test_retention_expires_partitions_by_calendar_date(
    spark, tmp_path, table, external
):
    log_table.create_log_table(
        spark, table, location=str(tmp_path) if external else None
    )
    load.load_rows(to_stored_rows(create_lines_df(spark, SAMPLE_LOG)), table)
    untouched_mtimes = {
        p: t
        for p, t in get_table_file_mtimes(spark, table).items()
        if "Jul%2F1995" not in str(p)
    }

    retained_counts = [
        (None, 3),
        ("01/Aug/1995", 4),
        ("02/Jul/1996", 1),
        ("31/Feb/1995", 1),
    ]
    unchanged = [
        (day, False, row_count, row_count) for day, row_count in retained_counts
    ]
    expired = [("01/Jul/1995", True, 4, 0), ("31/Jul/1995", True, 1, 0)]
    for expected in (unchanged + expired, unchanged):
        assert_rows_equal(
            maintenance.expire_old_days(spark, table, date(1995, 8, 1)), expected
        )
        assert get_table_file_mtimes(spark, table) == untouched_mtimes


def test_migration_merges_partition_keys_for_same_date(spark, table):
    keys = ["05/Dec/2023", "05/DEC/2023", "5/Dec/2023:", "31/Feb/2024"]
    stored_df = to_stored_rows(
        create_lines_df(spark, [f'a - - [{key}] "" 200 7' for key in keys] + ["junk"])
    )
    report_df = maintenance.migrate_to_calendar_days(stored_df, table, buckets=3)

    assert_rows_equal(
        report_df, [(date(2023, 12, 5), 2, 2, 1, 14), (None, 3, 2, 1, 14)]
    )
    layout = log_table.get_table_layout(spark, table)
    assert (layout.day_column, layout.buckets) == ("log_day", 3)


def test_migrated_table_supports_erasure_and_retention(spark, tmp_path, table):
    lines = [
        log_line("old"),
        log_line("gone", SECONDS_PER_DAY),
        log_line("stays", SECONDS_PER_DAY),
        'gone - - [] "" 200 1',
    ]
    stored_df = to_stored_rows(create_lines_df(spark, lines))
    maintenance.migrate_to_calendar_days(stored_df, table, location=str(tmp_path))

    erasure_report_df = maintenance.erase_hosts(
        spark.sql("SELECT 'gone' AS host"), table
    )
    assert_rows_equal(erasure_report_df, [(date(2024, 1, 2), 1, 1, 1), (None, 1, 1, 0)])
    expected = [(date(2024, 1, 1), True, 1, 0), (date(2024, 1, 2), False, 1, 1)]
    assert_rows_equal(
        maintenance.expire_old_days(spark, table, date(2024, 1, 2)), expected
    )


def test_migration_fails_on_row_count_mismatch(spark, table):
    maintenance.migrate_to_calendar_days(
        to_stored_rows(create_lines_df(spark, [log_line()])), table
    )
    with pytest.raises(RowCountError):
        maintenance.migrate_to_calendar_days(
            to_stored_rows(create_lines_df(spark, ["junk"])), table
        )


def test_summary_upsert_is_idempotent_and_recovers_from_failure(spark, tmp_path):
    summary_dir = str(tmp_path)
    history_df = to_stored_rows(
        create_lines_df(spark, [log_line(size=10), log_line(status=404), "junk"])
    )
    batch_df = to_stored_rows(
        create_lines_df(spark, [log_line(size=30), log_line(size="x", status=500), ""])
    )
    summaries.upsert_daily_summary(history_df, summary_dir, "history")

    with pytest.raises(Exception, match="lost input"):
        failing_df = batch_df.filter(F.raise_error("lost input").isNull())
        summaries.upsert_daily_summary(failing_df, summary_dir, "2024/01/01")
    assert summaries.read_daily_summary(spark, summary_dir).count() == 3

    applied = [
        summaries.upsert_daily_summary(batch_df, summary_dir, "2024/01/01")
        for _ in range(2)
    ]
    assert applied == [True, False]
    expected = [
        ("01/Jan/2024", 200, 2, 40, 20.0, "updated"),
        ("01/Jan/2024", 404, 1, 100, 100.0, "kept"),
        ("01/Jan/2024", 500, 1, 0, None, "inserted"),
        (None, None, 2, 0, None, "updated"),
    ]
    assert_rows_equal(summaries.read_daily_summary(spark, summary_dir), expected)


def test_host_sketches_merge_across_batches(spark, tmp_path):
    batches = {
        "one": [log_line("a"), log_line("b")],
        "two": [log_line("a"), log_line("c", SECONDS_PER_DAY)],
    }
    for batch_id in ("one", "two", "one"):
        summaries.store_host_sketches(
            create_records_df(spark, batches[batch_id]), str(tmp_path), batch_id
        )
    daily_rows = [("day", "2024-01-01", 3, 2), ("day", "2024-01-02", 1, 1)]
    expected = [*daily_rows, ("month", "2024-01", 4, 3), ("all", "all", 4, 3)]
    assert_rows_equal(summaries.estimate_unique_hosts(spark, str(tmp_path)), expected)

"""Tests for streaming jobs with late-arriving data, restarts and replayed batches."""

from collections import Counter
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from hitmill.operators.sessions import host_sessions
from hitmill.sources.dataset import SCHEMAS
from hitmill.streaming import records, sessions, summaries
from hitmill.streaming.jobs import StreamConfig, VersionedSummaryTable
from hitmill.streaming.sources import watch_log_files, watch_numbered_lines
from tests import brute_force
from tests.odd_data import EDGE_CASE_LOG, SAMPLE_LOG, generate_skewed_log
from tests.support import (
    BASE_TIME,
    assert_rows_equal,
    timestamp_at,
    create_lines_table,
    log_line,
    create_records_df,
    collect_rows,
    corrupt_data_files,
    write_log,
)

HOUR, DAY = 3_600, 86_400


class FileStreamHarness:
    """Write one input file at a time and run a streaming job from its checkpoint after each."""

    def __init__(self, spark, folder, start, numbered=False):
        read_stream = watch_numbered_lines if numbered else watch_log_files
        self._landing = folder / "landing"
        self._checkpoint = folder / "checkpoint"
        self._landing.mkdir()
        self._start = partial(
            start,
            read_stream(spark, str(self._landing)),
            schedule=StreamConfig(str(self._checkpoint)),
        )
        self._numbered = numbered
        self._files = 0

    def land(self, lines):
        return collect_rows(self.land_unread(lines))

    def land_unread(self, lines):
        path = self._landing / f"{self._files}.log"
        if self._numbered:
            pq.write_table(create_lines_table(*[[]] * self._files, lines), path)
        else:
            write_log(path, lines)
        self._files += 1
        return self._start().finish()

    def replay(self):
        """Rerun the last batch, simulating a crash between the sink write and the checkpoint commit."""
        for name in (f"{self._files - 1}", f".{self._files - 1}.crc"):
            (self._checkpoint / "commits" / name).unlink(missing_ok=True)
        job = self._start()
        rows = collect_rows(job.finish())
        assert job.query.recentProgress[0].batchId == self._files - 1
        return rows


@pytest.fixture
def feed(spark, tmp_path):
    return partial(FileStreamHarness, spark, tmp_path)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_ingest_stores_each_line_exactly_once(feed, table):
    stream = feed(partial(records.stream_ingest_logs, table=table))
    stream.land(SAMPLE_LOG)
    expected = [brute_force.stored_row(line) for line in SAMPLE_LOG * 2 + EDGE_CASE_LOG]
    assert_rows_equal(stream.land(SAMPLE_LOG + EDGE_CASE_LOG), expected)
    assert_rows_equal(stream.replay(), expected)


def test_clean_records_are_deduplicated_regardless_of_lateness(feed, out):
    stream = feed(partial(records.stream_clean_records, output=out))
    stream.land(SAMPLE_LOG)
    stream.land(SAMPLE_LOG[:3] + EDGE_CASE_LOG)
    expected = [(line,) for line in brute_force.clean_lines(SAMPLE_LOG + EDGE_CASE_LOG)]
    assert_rows_equal(stream.replay(), expected)
    assert_rows_equal(stream.land(SAMPLE_LOG + EDGE_CASE_LOG), expected)


def test_late_line_updates_traffic_for_its_event_date(feed, out):
    stream = feed(partial(summaries.stream_daily_traffic, folder=out))
    initial_rows = stream.land(
        [log_line(size=10), log_line(second=90 * DAY, size="x"), "junk"]
    )
    assert_rows_equal(
        initial_rows, [("2024-01-01", 1, 0, 10.0), ("2024-03-31", 1, 0, None)]
    )
    assert_rows_equal(stream.replay(), initial_rows)
    updated_rows = stream.land([log_line(status=404, size="-")])
    assert_rows_equal(
        updated_rows, [("2024-01-01", 2, 1, 5.0), ("2024-03-31", 1, 0, None)]
    )


def test_host_is_counted_once_per_month(feed, out):
    stream = feed(partial(summaries.stream_monthly_unique_hosts, folder=out))
    assert stream.land([log_line("a"), log_line("a", DAY), log_line("A")]) == [
        ("2024-01", 2)
    ]
    assert stream.replay() == [("2024-01", 2)]
    updated_rows = stream.land([log_line("a"), log_line("b"), log_line("a", 40 * DAY)])
    assert_rows_equal(updated_rows, [("2024-01", 3), ("2024-02", 1)])


def test_top_lists_retain_counts_for_items_outside_top_n(feed, out):
    stream = feed(partial(summaries.stream_top_lists, folder=out, top=2))
    host_counts = Counter()
    for hosts in ("aaabbbcc", "ccd"):
        host_counts.update(hosts)
        top_hosts = enumerate(
            sorted(host_counts.items(), key=lambda item: (-item[1], item[0]))[:2],
            start=1,
        )
        expected = [("top_hosts", position, *item) for position, item in top_hosts]
        expected.append(("top_paths", 1, "/", host_counts.total()))
        assert_rows_equal(stream.land([log_line(host) for host in hosts]), expected)
    assert_rows_equal(stream.replay(), expected)


def test_late_lines_update_and_retract_alerts(feed, out):
    stream = feed(partial(summaries.stream_error_alerts, folder=out))
    initial_alerts = stream.land([log_line(second=300, status=503)] * 3)
    assert_rows_equal(
        initial_alerts, [(timestamp_at(0), 3, 3), (timestamp_at(300), 3, 3)]
    )
    updated_alerts = stream.land(
        [log_line(second=299)] * 12 + [log_line(second=600)] * 13
    )
    assert updated_alerts == [(timestamp_at(0), 15, 3)]
    assert stream.replay() == updated_alerts


def test_late_line_merges_two_sessions_across_midnight(feed, table):
    stream = feed(partial(sessions.stream_host_sessions, table=table))
    assert (
        len(stream.land([log_line(second=DAY - 1_800), log_line(second=DAY + 1_800)]))
        == 2
    )
    expected = [
        ("a.example", timestamp_at(DAY - 1_800), timestamp_at(DAY + 1_800), 3, 300)
    ]
    assert stream.land([log_line(second=DAY)]) == expected
    assert stream.replay() == expected
    assert stream.land(["junk"]) == expected


def test_batch_finds_long_sessions_without_scanning_unrelated_partitions(
    spark, feed, table
):
    stream = feed(partial(sessions.stream_host_sessions, table=table))
    long_session_lines = [
        log_line("proxy", second) for second in range(0, 5 * DAY + 1, 1_800)
    ]
    stream.land(
        [*long_session_lines, log_line(second=-9 * DAY), log_line(second=9 * DAY)]
    )

    file_backups = corrupt_data_files(spark, table, spared="long")
    result = stream.land_unread([log_line("proxy", -1), log_line(second=-8_766 * DAY)])
    for path, content in file_backups.items():
        path.write_bytes(content)
    single_request_sessions = [
        ("a.example", timestamp_at(day * DAY), timestamp_at(day * DAY), 1, 100)
        for day in (-8_766, -9, 9)
    ]
    assert len(file_backups) == 2
    assert_rows_equal(
        result,
        [
            ("proxy", timestamp_at(-1), timestamp_at(5 * DAY), 242, 24_200),
            *single_request_sessions,
        ],
    )


def test_streaming_sessions_match_batch_sessions_after_failure(
    spark, feed, table, monkeypatch
):
    lines = generate_skewed_log() + EDGE_CASE_LOG
    stream = feed(partial(sessions.stream_host_sessions, table=table))
    stream.land(lines[0::3])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(sessions.log_table, "drop_days", lambda *_: 1 / 0)
        stream.land(lines[1::3])

    expected = host_sessions(create_records_df(spark, lines)).drop(
        "page_views", "distinct_paths"
    )
    assert_rows_equal(stream.land(lines[2::3]), collect_rows(expected))


def test_lines_arriving_after_hourly_cutoff_go_to_late_output(
    spark, feed, tmp_path, out
):
    cutoff = BASE_TIME + timedelta(hours=49)
    file_arrivals = [(1, "a", cutoff), (2, "b", cutoff + timedelta(microseconds=1))]
    start = partial(
        summaries.stream_hourly_with_cutoff,
        files=spark.createDataFrame(file_arrivals, SCHEMAS["log_files"]),
        folder=out,
        late_folder=str(tmp_path / "late"),
    )
    stream = feed(start, numbered=True)
    lines = [log_line(second=HOUR), log_line(second=HOUR - 1)]
    stream.land(lines)
    stream.land(lines)
    assert_rows_equal(
        stream.replay(), [(timestamp_at(0), 1, 1), (timestamp_at(HOUR), 2, 0)]
    )
    assert_rows_equal(
        stream.land(lines), [(timestamp_at(0), 2, 1), (timestamp_at(HOUR), 3, 0)]
    )
    late_df = spark.read.parquet(str(tmp_path / "late")).select(
        "file_id", "line_no", "line"
    )
    assert_rows_equal(late_df, [(2, 2, lines[1])])


def test_backlog_is_split_into_micro_batches(spark, tmp_path, out):
    for i in range(3):
        write_log(tmp_path / f"landing/{i}.log", [log_line()])
    lines = watch_log_files(spark, str(tmp_path / "landing"), batch_bytes=1)
    job = summaries.stream_daily_traffic(
        lines, out, StreamConfig(str(tmp_path / "checkpoint"))
    )
    assert_rows_equal(job.finish(), [("2024-01-01", 3, 0, 100.0)])
    assert len(job.query.recentProgress) == 3


def test_summary_table_prunes_only_versions_it_published(spark, tmp_path):
    previous, current = (
        VersionedSummaryTable(spark, str(tmp_path), "id BIGINT", keep=1)
        for _ in range(2)
    )
    for batch_id, summary in enumerate([previous, current, current]):
        summary.update(
            spark.range(1),
            batch_id,
            lambda existing_df, batch_df: existing_df.union(batch_df),
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["batch=0", "batch=2"]
    assert current.read().count() == 3

"""Tests comparing log parsing with a brute-force reference parser."""

import time
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from hitmill.functions.grammar import FIELDS
from hitmill.operators import parse
from hitmill.session import session_settings
from tests import brute_force
from tests.odd_data import EDGE_CASE_LOG, SAMPLE_LOG, generate_fuzzed_lines
from tests.support import (
    assert_rows_equal,
    create_lines_df,
    create_records_df,
    collect_rows,
)

LINES = SAMPLE_LOG + EDGE_CASE_LOG + generate_fuzzed_lines(4_000)


def test_extract_fields_uses_shortest_match(spark):
    fields_df = parse.extract_fields(create_lines_df(spark, LINES)).select(
        *FIELDS, "tail"
    )
    assert_rows_equal(fields_df, filter(None, map(brute_force.split_fields, LINES)))


def test_wellformed_lines_are_kept_unchanged(spark):
    wellformed_df = parse.keep_wellformed(create_lines_df(spark, LINES)).select("line")
    assert_rows_equal(
        wellformed_df, [(line,) for line in LINES if brute_force.split_fields(line)]
    )


def test_typed_records_match_brute_force(spark):
    records_df = create_records_df(spark, LINES).select(*parse.RECORD_COLUMNS)
    expected = filter(None, map(brute_force.record, LINES))
    assert_rows_equal(records_df, [tuple(record.values()) for record in expected])


def test_each_line_produces_one_stored_row(spark):
    assert_rows_equal(
        parse.to_stored_rows(create_lines_df(spark, LINES)),
        map(brute_force.stored_row, LINES),
    )


def test_undated_records_are_dropped(spark):
    dated_df = parse.drop_undated(create_records_df(spark, SAMPLE_LOG))
    assert_rows_equal(
        dated_df.select("line_no"), [(n,) for n in (1, 2, 3, 4, 5, 6, 7, 9, 10, 13, 14)]
    )


def test_date_and_month_use_logged_local_time(spark):
    line = 'a - - [31/Dec/2023:23:30:00 -0500] "GET /" 200 1'
    [(date, month, timestamp)] = collect_rows(
        create_records_df(spark, [line])["date", "month", "datetime"]
    )
    assert (date, month, timestamp.isoformat()) == (
        "2023-12-31",
        "2023-12",
        "2024-01-01T04:30:00",
    )


def test_parsing_is_independent_of_session_config(spark):
    def collect_records():
        return collect_rows(
            create_records_df(spark, EDGE_CASE_LOG).select(*parse.RECORD_COLUMNS)
        )

    config_overrides = {
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.legacy.timeParserPolicy": "LEGACY",
    }
    with session_settings(spark, config_overrides):
        records_with_overrides = collect_records()
    assert records_with_overrides == collect_records()


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(st.datetimes(), st.integers(-18 * 60, 18 * 60)), min_size=40))
def test_valid_timestamps_parse_to_epoch_seconds(spark, datetimes_with_offsets):
    timestamps = [
        f"{dt.day}/{dt:%b}/{dt.year:04}:{dt:%H:%M:%S} "
        f"{'-' if offset < 0 else '+'}{abs(offset) // 60:02}{abs(offset) % 60:02}"
        for dt, offset in datetimes_with_offsets
    ]
    records_df = create_records_df(
        spark, [f'a - - [{text}] "GET /" 200 1' for text in timestamps]
    )
    expected = [
        (text, int(brute_force.parse_time(text).timestamp())) for text in timestamps
    ]
    assert_rows_equal(records_df.select("time", "second"), expected)


def test_timestamp_format_variants_match_brute_force(spark):
    days = [
        f"{day}/{month}"
        for day in ("5", "05", "005", "0", "31")
        for month in ("feB", "Xyz")
    ]
    times_of_day = [
        "1:2:3",
        "01:02:03",
        "23:59:59",
        "24:0:0",
        "0:60:0",
        "0:0:060",
        "1:2",
        "1:2:3:4",
    ]
    offsets = [
        "",
        " ",
        "Z",
        " Z",
        " Z Z",
        " +1",
        " +01",
        " -1:30",
        " -01:3",
        " -01:30",
        " +18:01",
    ]
    timestamps = map(
        "".join, product(days, ("/2024:", "/4:", "/02024:"), times_of_day, offsets)
    )
    lines = [f'a - - [{text}] "GET /" 200 1' for text in timestamps]
    records_df = create_records_df(spark, lines).select(*parse.RECORD_COLUMNS)
    assert_rows_equal(
        records_df, [tuple(brute_force.record(line).values()) for line in lines]
    )


def test_long_malformed_line_does_not_cause_catastrophic_backtracking(spark):
    malformed_line = "h - - [" + '] "' * 500_000
    start_time = time.monotonic()
    assert create_records_df(spark, [malformed_line]).count() == 0
    assert collect_rows(
        parse.to_stored_rows(create_lines_df(spark, [malformed_line]))
    ) == [(None,) * 7]
    assert time.monotonic() - start_time < 120

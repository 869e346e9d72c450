"""Boundary tests for the operators, using synthetic log lines and hand-computed results."""

from datetime import date, timedelta

import pytest

from hitmill.operators import (
    audience,
    clean,
    content,
    parse,
    quality,
    sessions,
    traffic,
)
from hitmill.sources.dataset import SCHEMAS
from tests.support import (
    BASE_TIME,
    assert_rows_equal,
    timestamp_at,
    create_lines_df,
    log_line,
    create_records_df,
)

HOUR, DAY = 3_600, 86_400


@pytest.fixture
def records(spark):
    return lambda *lines: create_records_df(spark, lines)


@pytest.fixture
def stored(spark):
    return lambda *lines: parse.to_stored_rows(create_lines_df(spark, lines))


def make_daily_log_lines(host, *days):
    return [log_line(host, day * DAY) for day in days]


def test_traffic_gap_must_exceed_ten_minutes(records):
    lines = [log_line(second=second) for second in (-300, 300, 901, 902, 1_502)]
    assert_rows_equal(
        traffic.traffic_gaps(records(*lines)),
        [(timestamp_at(300), timestamp_at(901), 601)],
    )


def test_error_spike_must_exceed_five_times_trailing_week_rate(records):
    def make_hour_lines(hour, num_errors, num_non_errors):
        return [
            log_line(second=hour * HOUR, status=s)
            for s in [500] * num_errors + [499] * num_non_errors
        ]

    at_threshold = make_hour_lines(0, 1, 9) + make_hour_lines(1, 3, 3)
    above_threshold = make_hour_lines(400, 1, 9) + make_hour_lines(568, 3, 2)
    too_few_errors = make_hour_lines(800, 0, 9) + make_hour_lines(801, 2, 0)
    outside_window = make_hour_lines(1_200, 0, 9) + make_hour_lines(1_369, 3, 0)
    spikes_df = traffic.error_spike_hours(
        records(*at_threshold, *above_threshold, *too_few_errors, *outside_window)
    )
    assert_rows_equal(spikes_df, [(timestamp_at(568 * HOUR), 5, 3, 10, 1)])


def test_moving_average_includes_days_without_traffic(records):
    expected = [
        ("2024-01-01", 2, 2 / 7, None, 2),
        ("2024-01-07", 1, 3 / 7, None, 3),
        ("2024-01-08", 1, 2 / 7, 0.5, 4),
    ]
    assert_rows_equal(
        traffic.daily_traffic_trend(records(*make_daily_log_lines("a", 0, 0, 6, 7))),
        expected,
    )


def test_status_classes_end_at_99(stored):
    lines = [
        log_line(status=code)
        for code in (199, 200, 299, 300, 399, 400, 499, 500, 599, 600)
    ]
    expected = [("01/Jan/2024", 2, 2, 2, 2, 2, 0, 0.4), (None, 0, 0, 0, 0, 0, 1, None)]
    assert_rows_equal(traffic.status_mix_by_day(stored(*lines, "junk")), expected)


def test_percentiles_use_nearest_rank(stored):
    lines = [log_line(size=n * 1_000) for n in range(1, 101)]
    lines += [log_line(status=404, size=n) for n in range(-1, 20)]
    expected = [
        (200, 100, 1_000, 50_000, 95_000, 99_000, 100_000),
        (404, 21, -1, 9, 18, 19, 19),
    ]
    assert_rows_equal(
        content.size_percentiles_by_status(stored(*lines, log_line(size="x"))), expected
    )


def test_previous_day_rank_can_be_outside_top_n(records):
    daily_paths = [(0, "/a /a /B /c"), (1, "/c /d"), (3, "/c")]
    lines = [
        log_line(second=day * DAY, path=path)
        for day, paths in daily_paths
        for path in paths.split()
    ]
    expected = [
        ("2024-01-01", 1, "/a", 2, 0.5, None),
        ("2024-01-02", 1, "/c", 1, 0.5, 3),
        ("2024-01-04", 1, "/c", 1, 1.0, None),
    ]
    assert_rows_equal(content.top_paths_per_day(records(*lines), n=1), expected)


def test_resource_last_success_requires_status_below_400(records):
    responses = enumerate(
        [("/x", 399), ("/x", 400), ("/x?a", 404), ("/x?b", 404), ("/X", 200)]
    )
    lines = [log_line("a", second, *response) for second, response in responses]
    result_df = content.broken_resources(records(*lines, 'b - - [] "GET /x" 404 1'))
    assert_rows_equal(
        result_df, [("/x", 3, 2, timestamp_at(2), timestamp_at(3), timestamp_at(0))]
    )


def test_broken_link_requires_404_and_referrer(records):
    requests = [
        (404, "http://s/p?q"),
        (404, "http://s/p#f"),
        (404, "-"),
        (200, "http://s/p"),
    ]
    lines = [
        log_line("a", n, "/x?y", s, tail=f' "{url}" "-"')
        for n, (s, url) in enumerate(requests)
    ]
    assert_rows_equal(
        content.broken_links(records(*lines)),
        [("http://s/p", "/x", 2, 1, timestamp_at(1))],
    )


def test_bandwidth_rolls_up_to_all_parent_directories(records):
    lines = [
        log_line(path=p, size=s) for p, s in [("/a//b?c/d", 1), ("/a", 10), ("a/", 100)]
    ]
    result_df = content.directory_bandwidth(
        records(*lines, log_line(path="/a/", status=304, size="-"))
    )
    assert_rows_equal(
        result_df,
        [("/", 0, 3, 3, 1, 11), ("/a/", 1, 2, 2, 1, 1), ("/a//", 2, 1, 1, 0, 1)],
    )


def test_referrer_site_excludes_port_and_path(records):
    suffixes = [
        ' "HTTP://S.test:80/x"',
        ' "https://s.test?q"',
        ' "-"',
        ' "ftp://s.test"',
        ' "cut',
        "",
    ]
    result_df = content.referrer_sites(
        records(*(log_line(tail=suffix) for suffix in suffixes))
    )
    assert_rows_equal(result_df, [("s.test", 2, 1, 0), (None, 2, 1, 0)])


def test_domain_uses_last_two_labels_except_for_ip_addresses(stored):
    hosts = ["a.B.test", "A.b.test", "b.test", "1.2.3.4", "::1", "1.2.3", "alone"]
    expected = [("b.test", 3, 2, 300), ("(address)", 2, 2, 200), ("2.3", 1, 1, 100)]
    result_df = audience.host_domain_traffic(stored(*map(log_line, hosts), "junk"))
    assert_rows_equal(result_df, [*expected, ("alone", 1, 1, 100)])


def test_distinguishes_user_agents_with_common_prefix(records):
    webkit = "Mozilla/5.0 (Linux; Android 14; Build/AB1) AppleWebKit/537.36 (KHTML, like Gecko)"
    agents = {
        "Firefox": "Mozilla/5.0 (X11; Linux x86_64; rv:121.0) Gecko/20100101 Firefox/121.0",
        "Chrome": f"{webkit} Chrome/120.0.0.0 Mobile Safari/537.36",
        "Edg": f"{webkit} Chrome/120.0.0.0 Safari/537.36 Edg/120.0",
        "Safari": f"{webkit} Version/17.2 Mobile/15E148 Safari/604.1",
        "Trident": "Mozilla/5.0 (Windows NT 10.0; Trident/7.0; rv:11.0) like Gecko",
        "MSIE": "Mozilla/4.0 (compatible; MSIE 6.0; Windows NT 5.1)",
        "Examplebot": "Mozilla/5.0 (compatible; Examplebot/2.1; +http://bot.example/about)",
        "Mozilla": "Mozilla/5.0",
        "curl": "curl/8.5.0 OpenSSL/3.0",
        None: "-",
    }
    lines = [log_line(tail=f' "-" "{agent}"') for agent in agents.values()]
    assert_rows_equal(
        audience.agent_traffic(records(*lines)), [(a, 1, 1, 0, 100) for a in agents]
    )


def test_unlabelled_hosts_are_classified_as_unknown(spark, records):
    labels_df = spark.createDataFrame(
        [("r", True), ("p", False)], ["host", "is_robot"]
    ).coalesce(1)
    result_df = audience.robot_traffic_by_day(
        records(*map(log_line, "rrpR")), labels_df
    )
    shares = [
        ("robot", 2, 1, 200, 0.5),
        ("person", 1, 1, 100, 0.25),
        ("unknown", 1, 1, 100, 0.25),
    ]
    assert_rows_equal(result_df, [("2024-01-01", *share) for share in shares])


def test_active_host_windows_span_exactly_seven_and_thirty_days(records):
    result_df = audience.rolling_active_hosts(
        records(*make_daily_log_lines("a", 0), *make_daily_log_lines("b", 6, 7, 29, 30))
    )
    daily_counts = [
        (1, 1, 1, 1),
        (7, 1, 2, 2),
        (8, 0, 1, 2),
        (30, 0, 1, 2),
        (31, 0, 1, 1),
    ]
    assert_rows_equal(
        result_df,
        [(f"2024-01-{day:02}", new, 1, *active) for day, new, *active in daily_counts],
    )


def test_cohort_week_ends_on_sunday(records):
    result_df = audience.weekly_host_retention(
        records(*make_daily_log_lines("a", 0, 6), *make_daily_log_lines("b", 6, 7, 21))
    )
    weeks = [(0, 2, 2, 1.0), (1, 1, 2, 0.5), (3, 1, 2, 0.5)]
    assert_rows_equal(result_df, [(date(2024, 1, 1), *week) for week in weeks])


def test_session_continues_after_gap_of_exactly_thirty_minutes(records):
    requests = [
        (0, "/b/"),
        (0, "/a/"),
        (1_800, "/x.gif"),
        (3_600, "/c/"),
        (5_401, "/a/"),
    ]
    result_df = sessions.entry_exit_pages(
        records(*(log_line("a", *request) for request in requests))
    )
    assert_rows_equal(
        result_df, [("/a/", 2, 2, 1, 1), ("/b/", 1, 0, 0, 0), ("/c/", 1, 0, 1, 0)]
    )


def test_session_includes_last_second_and_spans_midnight(records):
    requests = [("a", -1_700), ("a", 100), ("b", 100), ("c", 101), ("a", 1_901)]
    result_df = sessions.peak_concurrent_sessions(
        records(*(log_line(*request) for request in requests))
    )
    assert_rows_equal(
        result_df,
        [
            (date(2023, 12, 31), 1, 1, timestamp_at(-1_700)),
            (date(2024, 1, 1), 4, 2, timestamp_at(100)),
        ],
    )


def test_reconciled_row_counts_differ_on_trailing_fields_and_duplicates(spark):
    lines_df = create_lines_df(
        spark, [log_line(size="-"), log_line(size=0), log_line(tail=" x"), "junk"]
    )
    assert_rows_equal(
        quality.reconcile_row_counts(lines_df),
        [("01/Jan/2024", 3, 2, 2), (None, 0, 0, 2)],
    )


def test_duplicate_first_occurrence_uses_lowest_file_id(spark):
    prefix = 'h - - [t] "r" 200 '
    lines_df = create_lines_df(
        spark, [prefix + "00", prefix + "- tail", prefix + "0"], [prefix + "0"]
    )
    result_df = clean.find_duplicate_records(parse.extract_fields(lines_df))
    assert_rows_equal(result_df, [("h\t-\t-\tt\tr\t200\t0", 3, 2, 1, 2)])


def test_late_arrival_delay_must_exceed_two_days(spark, records):
    landed_at = BASE_TIME + timedelta(days=2, microseconds=999_999)
    files_df = spark.createDataFrame(
        [(1, "a", landed_at)], SCHEMAS["log_files"]
    ).coalesce(1)
    result_df = quality.late_lines_by_day(
        records(log_line(second=0), log_line(second=-1)), files_df
    )
    days = [("2024-01-01", 1, 0, 2 * DAY), ("2023-12-31", 1, 1, 2 * DAY + 1)]
    assert_rows_equal(
        result_df, [(*day, 1, landed_at.replace(tzinfo=None)) for day in days]
    )


def test_missing_files_include_empty_files_at_series_ends_and_ignore_resent_copies(
    spark,
):
    non_empty_files = [
        "a-20240102.log",
        "a-20240103.log.resent",
        "a-20240106.log",
        "a-20240106.log.resent",
    ]
    empty_files = [
        "a-20240101.log",
        "a-20240103.log",
        "a-20240107.log",
        "a-20240108.log",
        "b-20240109",
    ]
    file_metadata = [
        (n, name, BASE_TIME)
        for n, name in enumerate([*non_empty_files, *empty_files, "plain.log"], start=1)
    ]
    files_df = spark.createDataFrame(file_metadata, SCHEMAS["log_files"]).coalesce(1)
    result_df = quality.find_missing_files(
        create_lines_df(spark, *[["line"]] * len(non_empty_files)), files_df
    )

    gaps = [("a-*.log", 1, 1), ("a-*.log", 4, 5), ("a-*.log", 7, 8), ("b-*", 9, 9)]
    assert_rows_equal(
        result_df,
        [
            (series, date(2024, 1, start), date(2024, 1, end), end - start + 1)
            for series, start, end in gaps
        ],
    )

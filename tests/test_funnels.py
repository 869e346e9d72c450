"""Tests for session funnel analysis."""

from datetime import date

from pyspark.sql import functions as F

from hitmill.operators.funnels import visit_funnel
from tests.support import assert_rows_equal, log_line, create_records_df


def test_funnel_counts_stages_in_order_within_session(spark):
    requests_by_host = {
        "at-once": [(0, "/3"), (0, "/2"), (0, "/1")],
        "slowly": [
            (0, "/1"),
            (1_800, "/x"),
            (3_600, "/2"),
            (5_400, "/3"),
            (9_000, "/1"),
        ],
        "too-slowly": [(0, "/1"), (1_801, "/2")],
        "out-of-order": [(0, "/2"), (1, "/1"), (2, "/3"), (3, "/2")],
        "from-yesterday": [(-1, "/x"), (0, "/1")],
        "never-starts": [(86_400, "/2")],
    }
    lines = [
        log_line(host, *request)
        for host, requests in requests_by_host.items()
        for request in requests
    ]
    funnel_df = visit_funnel(
        create_records_df(spark, lines), [F.col("path") == f"/{n}" for n in "123"]
    )

    monday_rows = [(1, 5, 4, None), (2, 3, 3, 0.6), (3, 2, 2, 2 / 3)]
    sunday_rows = [(1, 1, 1, None), (2, 0, 0, 0.0), (3, 0, 0, None)]
    expected_by_day = {date(2024, 1, 1): monday_rows, date(2023, 12, 31): sunday_rows}
    assert_rows_equal(
        funnel_df,
        [(day, *row) for day, rows in expected_by_day.items() for row in rows],
    )

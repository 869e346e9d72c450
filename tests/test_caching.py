"""Tests for cache savings against hand-computed results and a request-by-request replay."""

from collections import defaultdict

from hitmill.operators import caching
from hitmill.queries import content
from hitmill.queries.line_sql import PARSE_CTES
from hitmill.session import session_settings
from tests.support import (
    assert_rows_equal,
    log_line,
    create_records_df,
    collect_rows,
    run_sql,
)


def replay(requests, ttl):
    latest_miss = {}
    outcomes_by_date = defaultdict(list)
    for path, second, date, size in requests:
        is_hit = path in latest_miss and second - latest_miss[path] < ttl
        latest_miss[path] = latest_miss[path] if is_hit else second
        outcomes_by_date[date].append((is_hit, max(size or 0, 0) * is_hit))
    for date, outcomes in outcomes_by_date.items():
        hits, bytes_saved = map(sum, zip(*outcomes))
        yield ttl, date, len(outcomes), hits, hits / len(outcomes), bytes_saved


def test_matches_replay_across_arrow_batch_boundaries(spark, data_dir):
    requests_sql = f"""{PARSE_CTES} SELECT path, instant, "date", size_bytes FROM dated
        WHERE "method" = 'GET' AND status = 200 ORDER BY instant, file_id, line_no"""
    requests = collect_rows(run_sql(data_dir, requests_sql))
    expected = [row for ttl in caching.DEFAULT_TTLS for row in replay(requests, ttl)]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        assert_rows_equal(content.cache_savings(spark, data_dir), expected)


def test_entry_expires_exactly_one_ttl_after_cache_miss(spark):
    requests = [(0, 1), (0, 20), (59, 300), (60, 4_000), (119, -5), (120, 6)]
    lines = [log_line(second=second, size=size) for second, size in requests]
    lines += [
        log_line(second=1, path="/?q"),
        log_line(method="HEAD"),
        log_line(status=304),
    ]
    result_df = caching.cache_savings(create_records_df(spark, lines), [60])
    assert_rows_equal(result_df, [(60, "2024-01-01", 7, 3, 3 / 7, 320)])

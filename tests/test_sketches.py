"""Check that sketch estimates stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from hitmill.queries import sketches
from tests import brute_force
from tests.odd_data import EDGE_CASE_LOG
from tests.support import get_dataset_path, create_lines_table, log_line, collect_rows


@pytest.fixture(scope="module", params=["sample", "crowded"])
def data(request, tmp_path_factory):
    """Return a dataset path and its records. "crowded" has too many values for any sketch to be exact."""
    data_dir = get_dataset_path("sf0.01")
    if request.param == "crowded":
        data_dir = str(tmp_path_factory.mktemp("crowded"))
        rng = random.Random(2)
        paths = [f"/{i}" for i in range(60_000)] + ["/"] * 30_000
        paths += ["/just-in"] * 460 + ["/just-out"] * 360
        lines = [
            log_line(
                f"h{rng.randrange(50_000)}", second * 2, path, size=rng.randrange(10**9)
            )
            for second, path in enumerate(paths)
        ]
        lines.append(log_line(second=-(10**7), size=2**53 + 1))
        pq.write_table(
            create_lines_table(lines, EDGE_CASE_LOG), f"{data_dir}/log_lines.parquet"
        )
    lines = pq.read_table(f"{data_dir}/log_lines.parquet")["line"].to_pylist()
    return data_dir, list(filter(None, map(brute_force.record, lines)))


def assert_host_estimates(estimates, hosts_by_key):
    assert estimates.keys() == hosts_by_key.keys()
    for key, (request_count, estimate) in estimates.items():
        exact_count = len(set(hosts_by_key[key]))
        assert request_count == len(hosts_by_key[key])
        assert 1 <= estimate <= request_count and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_unique_hosts_per_period(spark, data):
    data_dir, records = data
    hosts_by_period = defaultdict(list)
    for record in (record for record in records if record["date"]):
        for period in [
            ("day", record["date"]),
            ("month", record["month"]),
            ("all", "all"),
        ]:
            hosts_by_period[period].append(record["host"])
    rows = collect_rows(sketches.approx_unique_hosts(spark, data_dir))
    assert_host_estimates({row[:2]: row[2:] for row in rows}, hosts_by_period)


def test_hosts_per_resource(spark, data):
    data_dir, records = data
    hosts_by_resource = defaultdict(list)
    for record in records:
        hosts_by_resource[record["path"].partition("?")[0]].append(record["host"])
    rows = collect_rows(sketches.approx_hosts_per_resource(spark, data_dir))
    assert_host_estimates({row[0]: row[1:] for row in rows}, hosts_by_resource)


def test_heavy_hitter_paths(spark, data):
    data_dir, records = data
    exact_counts = Counter(record["path"] for record in records)
    total = len(records)
    rows = collect_rows(sketches.approx_heavy_paths(spark, data_dir))

    assert {row[0] for row in rows} >= {
        path for path, n in exact_counts.items() if n >= 0.005 * total
    }
    for path, estimate, total_requests in rows:
        assert (
            exact_counts[path] >= 0.004 * total
            and abs(estimate - exact_counts[path]) <= 0.001 * total
        )
        assert total_requests == total


def test_daily_size_quantiles(spark, data):
    data_dir, records = data
    sizes_by_date = defaultdict(list)
    for record in records:
        if record["date"] and record["size_bytes"] is not None:
            sizes_by_date[record["date"]].append(record["size_bytes"])
    rows = collect_rows(sketches.approx_daily_size_quantiles(spark, data_dir))

    assert {row[0]: row[1] for row in rows} == {
        date: len(sizes) for date, sizes in sizes_by_date.items()
    }
    for date, n, *quantiles in rows:
        sizes, tolerance = sorted(sizes_by_date[date]), 0.005 * n + 1
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(sizes, size) + 1
            max_rank = bisect_right(sizes, size)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n <= max_rank + tolerance
            )

"""Compare the standard reports with hand-computed results for the sample log."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from hitmill import workspace
from hitmill.plans import load, reports
from hitmill.queries import reports as report_queries
from hitmill.session import session_settings
from hitmill.sources.dataset import read_table
from tests import brute_force
from tests.odd_data import SAMPLE_LOG, UPLOADS, generate_skewed_log
from tests.support import assert_rows_equal, read_part_files, collect_rows, write_log

EXPECTED_FILE_RESULTS = {
    "top_paths": [("/x", 5), ("", 1), ("/a", 1)],
    "busiest_hosts": [("a.example", 4), ("b.example", 2), ("c.example", 2)],
    "daily_traffic": [
        ("1995-07-01", 4),
        ("1995-07-31", 1),
        ("1995-08-01", 5),
        ("1996-07-02", 1),
    ],
    "monthly_unique_hosts": [("1995-07", 2), ("1995-08", 3), ("1996-07", 1)],
    "not_found_total": [(2,)],
    "mean_size_by_status": [
        (200, 400),
        (206, 3e9),
        (304, 0),
        (400, 15),
        (404, 0),
        (500, None),
    ],
}
EXPECTED_TABLE_RESULTS = {
    "top_requests": [(None, 3), ("GET /x HTTP/1.0", 2), ("HEAD /x HTTP/1.0", 2)],
    "top_paths": [("/x", 4), (None, 3), ("", 1)],
    "busiest_hosts": [("a.example", 4), (None, 3), ("b.example", 2)],
    "traffic_by_log_date": [
        (None, 3),
        ("01/Aug/1995", 4),
        ("01/Jul/1995", 4),
        ("02/Jul/1996", 1),
        ("31/Feb/1995", 1),
        ("31/Jul/1995", 1),
    ],
    "unique_hosts_by_month_name": [(None, 0), ("Aug", 3), ("Feb", 1), ("Jul", 3)],
    "not_found_total": [(2,)],
    "mean_size_by_status": [
        (None, None),
        (200, 250),
        (206, None),
        (304, 0),
        (400, 15),
        (404, 0),
        (500, None),
    ],
    "row_total": [(14,)],
}


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    write_log(landing_dir / "access.log", SAMPLE_LOG)
    return str(landing_dir)


@pytest.fixture(scope="module")
def database(spark, landing):
    name = workspace.create_scratch_database(spark)
    load.ingest_logs(spark, landing, f"{name}.processed_logs")
    return name


@pytest.mark.parametrize("name", reports.file_reports())
def test_file_report(spark, landing, name):
    run = reports.report_from_files(spark, landing, name, top=3)
    assert collect_rows(run.result) == EXPECTED_FILE_RESULTS[name]
    assert (run.input_rows, run.exported) == (12, False)


@pytest.mark.parametrize("name", reports.table_reports())
def test_table_report(spark, database, name):
    run = reports.report_from_table(spark, f"{database}.processed_logs", name, top=3)
    assert collect_rows(run.result) == EXPECTED_TABLE_RESULTS[name]


def test_report_export_preserves_sort_order(spark, database, tmp_path):
    table = f"{database}.processed_logs"
    run = reports.report_from_table(
        spark, table, "busiest_hosts", str(tmp_path / "out"), top=3
    )
    assert run.exported
    assert read_part_files(tmp_path / "out") == [
        "host,total_requests\na.example,4\n,3\nb.example,2\n"
    ]


@pytest.mark.parametrize(
    ("lines", "parsed"), [([], 0), (["junk"], 0), (SAMPLE_LOG[7:8], 1)]
)
def test_empty_report_still_counts_input_rows(spark, tmp_path, lines, parsed):
    write_log(tmp_path / "in/a.log", lines)
    output = tmp_path / "out"
    run = reports.report_from_files(
        spark, str(tmp_path / "in"), "daily_traffic", str(output)
    )
    assert (run.result.columns, run.result.count()) == (["date", "count"], 0)
    assert (run.input_rows, run.exported, output.exists()) == (parsed, False, False)


def test_unknown_report_name_raises(spark, landing):
    with pytest.raises(ValueError, match="choose one of top_paths"):
        reports.report_from_files(spark, landing, "nonsense")


def test_combined_report_after_load_matches_individual_reports(spark, landing, table):
    run = reports.landing_to_reports(spark, landing, table, top=3)
    counts = {
        "top_requests": EXPECTED_TABLE_RESULTS["top_requests"],
        "top_hosts": EXPECTED_TABLE_RESULTS["busiest_hosts"],
        "requests_per_day": EXPECTED_TABLE_RESULTS["traffic_by_log_date"],
        "hosts_per_month": EXPECTED_TABLE_RESULTS["unique_hosts_by_month_name"],
        "not_found": [(None, 2)],
    }
    expected = [
        (name, position, *row, None)
        for name, rows in counts.items()
        for position, row in enumerate(rows, start=1)
    ] + [
        ("size_by_status", position, status and str(status), None, mean)
        for position, (status, mean) in enumerate(
            EXPECTED_TABLE_RESULTS["mean_size_by_status"], start=1
        )
    ]
    assert collect_rows(run.result) == sorted(expected)
    assert run.input_rows == 14


def test_builds_combined_report_per_upload(spark, data_dir):
    expected = [
        (upload["upload_id"], *row)
        for upload in pq.read_table(f"{data_dir}/log_uploads.parquet").to_pylist()
        for row in brute_force.build_report_rows(
            brute_force.split_lines(upload["file_bytes"])
        )
    ]
    assert_rows_equal(report_queries.report_from_uploads(spark, data_dir), expected)


def test_report_from_uploads_supports_single_report(spark, odd_dataset):
    run = reports.report_from_uploads(
        read_table(spark, odd_dataset, "log_uploads"), "not_found"
    )
    assert {row[1] for row in collect_rows(run.result)} == {"not_found"}
    lines = [line for data in UPLOADS for line in brute_force.split_lines(data)]
    assert run.input_rows == sum(brute_force.record(line) is not None for line in lines)


def test_custom_sql_resolves_unqualified_table_name(spark, database, tmp_path):
    statement = "SELECT auth_user, size_bytes FROM processed_logs WHERE ident = 'id'"
    run = reports.run_sql(spark, database, statement, str(tmp_path / "out"))
    assert collect_rows(run.result) == [("bob", 300)]
    assert "auth_user,size_bytes\nbob,300\n" in read_part_files(tmp_path / "out")


def test_aliased_view_exposes_common_field_names(spark, database):
    reports.create_aliased_log_view(spark, f"{database}.processed_logs", "aliased")
    statement = (
        "SELECT `user`, path, avg(size) FROM aliased WHERE identity = 'id' GROUP BY ALL"
    )
    assert collect_rows(spark.sql(statement)) == [("bob", "/y?q=1", 300)]


def test_file_with_multiple_splits_produces_one_combined_report(spark, tmp_path):
    logs = {
        "big.log": generate_skewed_log(),
        "small.log": SAMPLE_LOG,
        "junk.log": ["junk"],
    }
    for name, lines in logs.items():
        write_log(tmp_path / name, lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        run = reports.report_each_file(spark, str(tmp_path))

    expected = {
        f"file:{tmp_path}/{name}": brute_force.build_report_rows(logs[name])
        for name in logs
    }
    assert_rows_equal(
        run.result, [(name, *row) for name, rows in expected.items() for row in rows]
    )


def test_failing_sql_raises_and_restores_current_database(spark, database):
    with pytest.raises(AnalysisException, match="path"):
        reports.run_sql(spark, database, "SELECT path FROM processed_logs")
    assert spark.catalog.currentDatabase() == "default"

"""End-to-end tests for the CLI, from argument parsing to exit code."""

import gzip
import subprocess
import sys
from pathlib import Path

import pytest

from hitmill import cli
from tests.odd_data import SAMPLE_LOG, encode_lines
from tests.support import log_line, read_part_files, write_log


@pytest.fixture
def hitmill(spark, capsys):
    def run_cli(*args, status=0):
        assert (
            cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))
            == status
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


@pytest.fixture
def landing(tmp_path):
    write_log(tmp_path / "landing/access.log", SAMPLE_LOG)
    return tmp_path / "landing"


def test_module_entry_point_runs():
    command = [sys.executable, "-m", "hitmill", "query", "--help"]
    result = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, check=True
    )
    assert b"host_sessions" in result.stdout


def test_file_commands(hitmill, landing, tmp_path):
    hitmill("clean", landing, tmp_path / "clean")
    hitmill("clean", landing, tmp_path / "clean", status=1)
    hitmill("report-files", landing, "top_paths", "--top", 1, "--csv", tmp_path / "csv")
    assert read_part_files(tmp_path / "csv") == ["path,count\n/x,5\n"]
    assert "access.log|not_found|1|NULL|2|" in hitmill("report-each-file", landing)
    assert "|malformed|2|" in hitmill("quarantine", landing, tmp_path / "triage")
    assert "|01/Jul/1995|0|2|2|" in hitmill("merge-clean", landing, tmp_path / "merged")
    assert "|01/Jul/1995|404|2|" in hitmill(
        "summarize", landing, tmp_path / "summary", "first"
    )
    assert "|all|all|11|5|" in hitmill(
        "estimate-hosts", landing, tmp_path / "sketches", "first"
    )
    hitmill("sample", landing, tmp_path / "sample", "--fraction", 1)
    assert "".join(read_part_files(tmp_path / "sample")).count("\n") == 12


def test_table_commands(hitmill, landing, tmp_path, table):
    database = table.partition(".")[0]
    hitmill("load", landing, table, "--location", tmp_path / "table")
    assert "|14|" in hitmill("report-table", table, "row_total")
    assert "|not_found|1|NULL|2|" in hitmill("load-and-report", landing, table)
    assert "|01/Jul/1995|4|4|0|0|" in hitmill("preview-load", landing, table)
    assert "|1995-07-31|1|" in hitmill("report-days", table, "1995-07-02", "1995-07-31")
    assert "|01/Jul/1995|4|2|2|200|" in hitmill("report-host", table, "a.example")
    assert "|500|" in hitmill("sql", database, "SELECT max(status) FROM processed_logs")
    hitmill("sql", database, "SELECT nothing FROM nowhere", status=1)
    hitmill("export", table, tmp_path / "export", "--status", 500)
    exported = "".join(read_part_files(tmp_path / "export"))
    assert "e.example,-,-,GET /z HTTP/1.0,500,,01/Aug/1995" in exported
    assert "|1995-07-01|4|" in hitmill("migrate", table, f"{database}.by_date")
    hitmill("compact", table)
    assert "|01/Jul/1995|true|4|0|" in hitmill("expire", table, "1995-07-02")
    write_log(tmp_path / "hosts.txt", ["b.example"])
    assert "|31/Jul/1995|1|1|0|" in hitmill("erase", table, tmp_path / "hosts.txt")


def test_sql_picks_up_new_raw_files(hitmill, landing, tmp_path):
    statement = (
        "SELECT count(*) AS lines, count_if(size_text = '-') AS dashes FROM raw_logs"
    )
    assert "|14|1|" in hitmill("sql", "default", statement, "--raw", landing)
    write_log(landing / "later.log", ["junk"])
    hitmill("sql", "default", statement, "--raw", landing, "--csv", tmp_path / "csv")
    assert read_part_files(tmp_path / "csv") == ["lines,dashes\n15,1\n"]


def test_pseudonymize_reads_secret_from_file(hitmill, landing, tmp_path):
    # Dummy secret, used only in this test.
    for secret, status in (("", 1), ("made-up", 0)):
        write_log(tmp_path / "secret", [secret])
        hitmill(
            "pseudonymize",
            landing,
            tmp_path / "copy",
            tmp_path / "secret",
            status=status,
        )
    pseudonymized = "".join(read_part_files(tmp_path / "copy"))
    assert pseudonymized.count("\n") == 12 and "example" not in pseudonymized


def test_missing_location_fails_without_creating_empty_table(hitmill, tmp_path, table):
    hitmill(
        "report-table", table, "row_total", "--location", tmp_path / "typo", status=1
    )
    assert not (tmp_path / "typo").exists()


def test_imported_table_supports_column_aliases(spark, hitmill, tmp_path, table):
    write_log(
        tmp_path / "old/log_date=01%2FJul%2F1995/000000_0", ["a\t-\t-\tGET /x\t200\t7"]
    )
    hitmill("import-table", tmp_path / "old", table, "--format", "tsv")
    statement = "SELECT path, avg(size) FROM processed_logs GROUP BY path"
    try:
        assert "|/x|7.0|" in hitmill(
            "sql", table.partition(".")[0], statement, "--aliases"
        )
    finally:
        spark.catalog.dropTempView("processed_logs")


def test_append_commands(spark, hitmill, landing, tmp_path, table):
    (tmp_path / "sound.gz").write_bytes(gzip.compress(encode_lines(SAMPLE_LOG)))
    (tmp_path / "plain.gz").write_bytes(encode_lines(SAMPLE_LOG))
    hitmill("load-archives", tmp_path / "*.gz", table, tmp_path / "damaged")
    assert "plain.gz" in "".join(read_part_files(tmp_path / "damaged"))
    hitmill("load-new", landing, table)
    assert spark.table(table).count() == 28


def test_archived_dataset_commands(hitmill, landing, tmp_path, table):
    dataset_dir = tmp_path / "data"
    hitmill("archive", landing, dataset_dir)
    assert "access.log|14|12|2|3|" in hitmill(
        "query", "parse_audit_by_file", dataset_dir
    )
    assert "|01/Jul/1995|true|4|1|200|" in hitmill("load-dataset", dataset_dir, table)

    inputs = dataset_dir / "log_lines.parquet", dataset_dir / "log_files.parquet"
    outputs = (tmp_path / name for name in ("hourly", "late", "checkpoint"))
    assert ":00|0|4|" in hitmill("stream-hourly", *inputs, *outputs)


def test_stream_command_outputs_daily_summary(hitmill, landing, tmp_path):
    output = hitmill(
        "stream", "daily-traffic", landing, tmp_path / "daily", tmp_path / "checkpoint"
    )
    assert "|1995-07-01|4|2|50.0|" in output


@pytest.mark.parametrize(("name", "rows"), [("ingest", 15), ("sessions", 7)])
def test_stream_reregisters_dropped_table(
    spark, hitmill, landing, tmp_path, table, name, rows
):
    args = (
        name,
        landing,
        table,
        tmp_path / "checkpoint",
        "--location",
        tmp_path / "table",
    )
    hitmill("stream-table", *args)
    spark.sql(f"DROP TABLE {table}")
    write_log(landing / "later.log", [log_line()])
    hitmill("stream-table", *args)
    assert spark.table(table).count() == rows


def test_robot_model_is_trained_and_reused(spark, hitmill, landing, tmp_path):
    labels = [("a.example", True, False), ("b.example", False, False)]
    labels_df = spark.createDataFrame(labels, ["host", "is_robot", "held_out"])
    labels_df.write.parquet(str(tmp_path / "labels"))
    train_output = hitmill(
        "robots", landing, tmp_path / "model", "--train", tmp_path / "labels"
    )
    assert sorted(hitmill("robots", landing, tmp_path / "model").split()) == sorted(
        train_output.split()
    )

"""Tests for cleaning, merging, quarantining and sampling logs."""

from collections import Counter

import pytest

from hitmill.plans import clean
from hitmill.sources.text import scan_log_lines
from tests import brute_force
from tests.odd_data import EDGE_CASE_LOG, SAMPLE_LOG
from tests.support import (
    assert_rows_equal,
    get_file_mtimes,
    create_lines_df,
    log_line,
    read_part_files,
    collect_rows,
    write_log,
)


@pytest.mark.parametrize("total_order", [False, True])
def test_clean_writes_deduplicated_sorted_text(spark, tmp_path, total_order):
    write_log(tmp_path / "in/a.log", SAMPLE_LOG + EDGE_CASE_LOG)
    write_log(tmp_path / "in/b.log", reversed(SAMPLE_LOG))
    result_df = clean.clean_logs(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), total_order
    )

    expected = sorted(brute_force.clean_lines(SAMPLE_LOG + EDGE_CASE_LOG))
    files = [part.split("\n")[:-1] for part in read_part_files(tmp_path / "out")]
    output_lines = [line for lines in files for line in lines]
    assert all(lines == sorted(lines) for lines in files)
    assert (output_lines if total_order else sorted(output_lines)) == expected
    assert (tmp_path / "out/_SUCCESS").exists()
    assert_rows_equal(result_df, [(line,) for line in expected])


def test_clean_rejects_existing_output_dir_without_modifying_it(spark, tmp_path):
    write_log(tmp_path / "in/a.log", SAMPLE_LOG)
    write_log(tmp_path / "out/precious.txt", ["keep me"])
    mtimes_before = get_file_mtimes(tmp_path / "out")
    with pytest.raises(FileExistsError):
        clean.clean_logs(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_failed_clean_does_not_write_success_marker(spark, tmp_path):
    write_log(tmp_path / "in/a.log", SAMPLE_LOG)
    write_log(tmp_path / "in/not-really.gz", SAMPLE_LOG)
    with pytest.raises(Exception, match="not-really.gz"):
        clean.clean_logs(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out/_SUCCESS").exists()


def test_merge_inserts_only_new_records(spark, tmp_path):
    existing_line = log_line(size="-")
    new_line = log_line(second=86_400)
    undated_line = 'a - - [] "" 200 1'
    clean.merge_clean_records(
        create_lines_df(spark, [existing_line, existing_line, undated_line]),
        str(tmp_path),
    )
    mtimes_before = get_file_mtimes(tmp_path)

    batch_df = create_lines_df(
        spark, [log_line(size=0, tail=" x"), new_line, new_line, undated_line, "junk"]
    )
    first_run_df = clean.merge_clean_records(batch_df, str(tmp_path))
    assert_rows_equal(
        first_run_df,
        [("01/Jan/2024", 1, 0, 1), ("02/Jan/2024", 0, 1, 1), ("", 1, 0, 1)],
    )
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()

    rerun_df = clean.merge_clean_records(batch_df, str(tmp_path))
    assert_rows_equal(
        rerun_df, [("01/Jan/2024", 1, 0, 1), ("02/Jan/2024", 1, 0, 2), ("", 1, 0, 1)]
    )


def test_each_line_is_either_accepted_or_quarantined(spark, tmp_path):
    lines = [*SAMPLE_LOG, " \t", 'a - - [never] "GET /" 200 many']
    result = clean.quarantine_bad_lines(
        create_lines_df(spark, lines), str(tmp_path / "out")
    )

    reasons = {8: "bad_time", 11: "malformed", 12: "malformed", 14: "bad_size"}
    reasons |= {15: "blank", 16: "bad_time"}
    assert_rows_equal(
        result.quarantined,
        [(1, n, reason, lines[n - 1]) for n, reason in reasons.items()],
    )
    accepted = [(n, line) for n, line in enumerate(lines, start=1) if n not in reasons]
    assert_rows_equal(
        result.accepted,
        [(1, n, *brute_force.record(line).values()) for n, line in accepted],
    )


def test_sample_keeps_all_lines_per_host_and_is_deterministic_by_hostname(
    spark, tmp_path
):
    hosts = [f"h{n}.example" for n in range(2_000)]
    lines = [
        log_line(host, tail=' "-" "x"')
        for n, host in enumerate(hosts)
        for _ in range(n % 3 + 1)
    ]
    sample_df = clean.sample_logs_by_host(
        create_lines_df(spark, lines, ["junk"]), str(tmp_path / "all")
    )
    sampled_host_counts = dict(collect_rows(sample_df))

    assert abs(len(sampled_host_counts) - 200) < 60
    expected_lines = [line for line in lines if line.split()[0] in sampled_host_counts]
    assert_rows_equal(
        scan_log_lines(spark, str(tmp_path / "all")),
        [(line,) for line in expected_lines],
    )
    assert sampled_host_counts == Counter(line.split()[0] for line in expected_lines)

    subset_df = create_lines_df(spark, [log_line(host, 99) for host in hosts[:500]])
    subset_host_counts = dict(
        collect_rows(clean.sample_logs_by_host(subset_df, str(tmp_path / "some")))
    )
    assert subset_host_counts.keys() == sampled_host_counts.keys() & set(hosts[:500])
    reseeded_host_counts = dict(
        collect_rows(
            clean.sample_logs_by_host(subset_df, str(tmp_path / "seed"), seed=1)
        )
    )
    assert reseeded_host_counts.keys() != subset_host_counts.keys()

"""Tests for reading and writing text, uploads, archives, CSV and journals.

The invalid bytes and corrupt archives are synthetic test data.
"""

import csv
import gzip
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hitmill.queries import parsing
from hitmill.session import session_settings
from hitmill.sources import dataset as datasets
from hitmill.sources import text
from hitmill.sources.archives import unpack_archives
from hitmill.sources.csv import export_report_csv, write_csv
from hitmill.sources.journal import Journal
from hitmill.sources.uploads import scan_upload_lines, upload_lines
from tests import brute_force
from tests.odd_data import (
    CORRUPT_ARCHIVES,
    EDGE_CASE_LOG,
    VALID_ARCHIVES,
    UPLOADS,
    encode_lines,
    generate_skewed_log,
)
from tests.support import (
    assert_rows_equal,
    get_dataset_path,
    create_lines_df,
    read_part_files,
    write_log,
)


def enumerate_lines(files):
    return [
        (key, line_no, line)
        for key, data in files
        for line_no, line in enumerate(brute_force.split_lines(data), start=1)
    ]


def test_text_scan_splits_on_lf_crlf_and_cr(spark, tmp_path):
    (tmp_path / "mixed.log").write_bytes(b"a\nb\r\nc\r\rd\x0ce")
    lines = text.scan_log_lines(spark, str(tmp_path))
    assert_rows_equal(lines, [("a",), ("b",), ("c",), ("",), ("d\x0ce",)])


def test_lenient_scan_drops_invalid_bytes_only(spark, tmp_path):
    (tmp_path / "broken.log").write_bytes(b"a\xffb\n\xef\xbf\xbd\xc3\xc3\xa9\n")
    lines = text.scan_log_lines_lenient(spark, [str(tmp_path / "broken.log")])
    assert_rows_equal(lines, [("ab",), ("\N{REPLACEMENT CHARACTER}é",)])


def test_written_lines_round_trip(spark, tmp_path):
    text.write_lines(
        create_lines_df(spark, EDGE_CASE_LOG).select("line"), str(tmp_path / "out")
    )
    assert_rows_equal(
        text.scan_log_lines(spark, str(tmp_path / "out")),
        [(line,) for line in EDGE_CASE_LOG],
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    logs = {"big one.log": generate_skewed_log(), "small.log": ["x", "", "y"]}
    for name, lines in logs.items():
        write_log(tmp_path / "landing" / name, lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        datasets.archive_landed_files(spark, str(tmp_path / "landing"), str(tmp_path))

    lines = datasets.read_table(spark, str(tmp_path), "log_lines")
    files = datasets.read_table(spark, str(tmp_path), "log_files")
    actual = lines.join(files, "file_id").select("file_name", "line_no", "line")
    input_files = [
        (f"file:{tmp_path}/landing/{name}", encode_lines(log))
        for name, log in logs.items()
    ]
    assert_rows_equal(actual, enumerate_lines(input_files))


@pytest.mark.parametrize("block_bytes", [3, 1 << 18])
def test_upload_lines_match_python_on_random_bytes(spark, block_bytes):
    rng = random.Random(1)
    alphabet = b"a\r\n\x00\x0c\x80\x85\x90\x9f\xa0\xbb\xbd\xbf\xc0\xc2\xe0\xe2\xed\xef\xf0\xf4\xff"
    random_uploads = [
        bytes(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(3_000)
    ]
    files = list(enumerate(UPLOADS + random_uploads))
    uploads = spark.createDataFrame(files, "upload_id BIGINT, file_bytes BINARY")
    assert_rows_equal(scan_upload_lines(uploads, block_bytes), enumerate_lines(files))


@pytest.mark.parametrize("line_end", ["\n", "\r"])
def test_large_upload_is_decoded_by_multiple_tasks(spark, line_end):
    rng = random.Random(1)
    data = encode_lines([rng.randbytes(50).hex() for _ in range(60_000)], line_end)
    uploads = spark.createDataFrame(pa.table({"upload_id": [1], "file_bytes": [data]}))
    rows_per_partition = dict(
        upload_lines(uploads).groupBy(F.spark_partition_id()).count().collect()
    )
    assert len(rows_per_partition) > 2 and sum(rows_per_partition.values()) == 60_000


def test_upload_lines_match_python_on_sample_data(spark):
    uploads = pq.read_table(
        f"{get_dataset_path('sf0.01')}/log_uploads.parquet"
    ).to_pylist()
    expected = enumerate_lines(
        (upload["upload_id"], upload["file_bytes"]) for upload in uploads
    )
    assert_rows_equal(
        parsing.scan_upload_lines(spark, get_dataset_path("sf0.01")), expected
    )


def test_archive_extraction_is_all_or_nothing(spark):
    multi_block_archive = gzip.compress(
        encode_lines([f"{n} é" * 40 for n in range(12_000)], "\r")
    )
    valid_archives = [*VALID_ARCHIVES, multi_block_archive]
    files = list(enumerate(valid_archives + CORRUPT_ARCHIVES))
    archives = spark.createDataFrame(files, "archive_id BIGINT, file_bytes BINARY")

    expected = [
        (archive_id, True, None) for archive_id, _ in files[len(valid_archives) :]
    ]
    for archive_id, data in files[: len(valid_archives)]:
        lines = brute_force.split_lines(gzip.decompress(data)) or [None]
        expected += [(archive_id, False, line) for line in lines]
    assert_rows_equal(unpack_archives(archives), expected)


@pytest.mark.parametrize("width", [1, 2])
def test_csv_output_matches_python_csv_writer(spark, tmp_path, width):
    values = [
        'a "q" b',
        "x,y",
        " pad ",
        "#hash",
        "back\\",
        '\\"',
        "tab\t",
        "\x00",
        "é\nü",
        "\r",
    ]
    rows = [(value,) * width for value in [*values, '""', "", None]]
    header = [f"c{n}" for n in range(width)]
    write_csv(spark.createDataFrame(rows, header).coalesce(1), str(tmp_path / "out"))

    expected = io.StringIO()
    csv.writer(expected, lineterminator="\n").writerows([header, *rows])
    assert read_part_files(tmp_path / "out") == [expected.getvalue()]


def test_empty_report_is_not_exported(spark, tmp_path):
    assert not export_report_csv(spark.range(0), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_csv_export_raises_if_directory_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        export_report_csv(spark.range(1), str(tmp_path))


def test_failed_journal_entry_is_not_committed(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    with journal.drafting(0) as staging_path:
        spark.range(2).write.parquet(str(staging_path))
    with pytest.raises(InterruptedError), journal.drafting(1) as staging_path:
        spark.range(5).write.parquet(str(staging_path))
        raise InterruptedError

    assert journal.next_number() == 1
    assert_rows_equal(journal.read("id BIGINT"), [(0, 0), (1, 0)])


def test_journal_entry_cannot_be_overwritten(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    with journal.drafting(0) as staging_path:
        spark.range(1).write.parquet(str(staging_path))
    with pytest.raises(FileExistsError), journal.drafting(0) as staging_path:
        spark.range(5).write.parquet(str(staging_path))
    assert_rows_equal(journal.read_latest("id BIGINT"), [(0,)])

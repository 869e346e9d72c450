"""Helpers for building small test logs and comparing results."""

import math
import os
import re
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hitmill.operators.parse import enrich_logs
from hitmill.sources.dataset import SCHEMAS
from hitmill.sources.log_table import get_table_layout

BASE_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def get_dataset_path(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def timestamp_at(seconds: float) -> datetime:
    """Return `BASE_TIME` plus `seconds` as a naive UTC datetime, matching `collect_rows`."""
    return (BASE_TIME + timedelta(seconds=seconds)).replace(tzinfo=None)


def log_line(
    host: str = "a.example",
    second: int = 0,
    path: str = "/",
    status: int = 200,
    size: int | str = 100,
    method: str = "GET",
    user: str = "-",
    tail: str = "",
) -> str:
    """Build a synthetic access log line timestamped `second` seconds after `BASE_TIME`."""
    timestamp = timestamp_at(second).strftime("%d/%b/%Y:%H:%M:%S +0000")
    return f'{host} - {user} [{timestamp}] "{method} {path} HTTP/1.1" {status} {size}{tail}'


def create_lines_df(spark: SparkSession, *files: Iterable[str]) -> DataFrame:
    """Create a DataFrame of numbered lines from one iterable per file. File IDs start at 1."""
    return spark.createDataFrame(create_lines_table(*files))


def create_lines_table(*files: Iterable[str]) -> pa.Table:
    rows = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in enumerate(files, start=1)
        for line_no, line in enumerate(lines, start=1)
    ]
    schema = pa.schema(
        {"file_id": pa.int64(), "line_no": pa.int64(), "line": pa.string()}
    )
    return pa.Table.from_pylist(rows, schema)


def create_records_df(spark: SparkSession, *files: Iterable[str]) -> DataFrame:
    return enrich_logs(create_lines_df(spark, *files))


def write_log(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def read_part_files(folder: Path) -> list[str]:
    """Return the text of each Spark part file, sorted by path."""
    return [part.read_bytes().decode() for part in sorted(folder.rglob("part-*"))]


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time of each non-hidden data file under a directory or `file:` URI."""
    root = Path(str(folder).removeprefix("file:"))
    return {
        path.relative_to(root): path.stat().st_mtime_ns
        for path in root.rglob("*")
        if path.is_file()
        and not any(name[0] in "._" for name in path.relative_to(root).parts)
    }


def get_table_file_mtimes(spark: SparkSession, table: str) -> dict[Path, int]:
    return get_file_mtimes(get_table_layout(spark, table).location)


def corrupt_data_files(
    spark: SparkSession, table: str, spared: str
) -> dict[Path, bytes]:
    """Zero-fill the table's data files so that reads fail, and return their original contents.

    Files whose relative path matches the `spared` regex are skipped.
    """
    table_dir = Path(get_table_layout(spark, table).location.removeprefix("file:"))
    paths = [
        table_dir / path
        for path in get_file_mtimes(table_dir)
        if not re.search(spared, str(path))
    ]
    original_contents = {path: path.read_bytes() for path in paths}
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    return original_contents


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                column.cast(_normalize_type(column.type)).to_pylist()
                for column in table.columns
            )
        )
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows are equal, ignoring row order and floating-point rounding errors."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:3],
        expected_rows[len(actual_rows) :][:3],
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over a dataset's tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_normalized_schema(actual) == _get_normalized_schema(expected), (
        _get_normalized_schema(actual),
        _get_normalized_schema(expected),
    )
    assert_rows_equal(collect_rows(actual), collect_rows(expected))


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _get_normalized_schema(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, _normalize_type(field.type)) for field in table.schema]


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted

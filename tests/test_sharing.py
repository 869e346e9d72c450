"""Tests for pseudonymized log exports. All secrets and usernames are dummy test values."""

import hmac
import re

import pytest

from hitmill.plans.sharing import pseudonymize_logs
from hitmill.queries import storage
from hitmill.queries.line_sql import PARSE_CTES
from tests.support import (
    assert_rows_equal,
    create_lines_df,
    read_part_files,
    collect_rows,
    run_sql,
)


def alias(secret, field, value):
    return hmac.new(secret, f"{field}:{value}".encode(), "sha256").hexdigest()[:32]


@pytest.mark.parametrize("secret", [b"made-up", b"longer than a block " * 4])
def test_export_pseudonymizes_host_and_user_and_drops_other_identifiers(
    spark, tmp_path, secret
):
    lines = [
        'bob id bob [t] "GET /a?k=v?w x?y" 007 - "ref" "agent"',
        'Bob - - [] "" 200 1',
        "junk",
    ]
    result = pseudonymize_logs(
        create_lines_df(spark, lines), str(tmp_path / "out"), secret
    )

    assert (result.written_lines, result.withheld_lines) == (2, 1)
    assert "".join(read_part_files(tmp_path)).splitlines() == [
        f'{alias(secret, "host", "bob")} - {alias(secret, "user", "bob")} [t] "GET /a x" 007 -',
        f'{alias(secret, "host", "Bob")} - - [] "" 200 1',
    ]


def test_export_includes_every_record(spark, data_dir):
    columns = 'file_id, line_no, host, auth_user, "time", request, status, size_text'
    expected = []
    for row in collect_rows(
        run_sql(data_dir, f"{PARSE_CTES} SELECT {columns} FROM records")
    ):
        host, user, time, request = row[2:6]
        user_pseudonym = "-" if user == "-" else alias(b"made-up", "user", user)
        pseudonyms = alias(b"made-up", "host", host), user_pseudonym
        expected.append(
            (
                *row[:2],
                *pseudonyms,
                time,
                re.sub(r"\?[^ \t-\r]*", "", request),
                *row[6:],
            )
        )
    assert_rows_equal(storage.pseudonymize_logs(spark, data_dir, "made-up"), expected)

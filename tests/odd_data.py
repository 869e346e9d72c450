"""A small dataset of edge cases.

All hosts, logins and requests are synthetic, and the corrupt lines, uploads and archives are
intentionally malformed.
"""

import gzip
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import brute_force
from tests.support import BASE_TIME, create_lines_table, log_line

SAMPLE_LOG = [
    'a.example - - [01/Jul/1995:00:00:01 -0400] "GET /x HTTP/1.0" 200 100',
    'a.example - - [01/Jul/1995:00:00:01 -0400] "GET /x HTTP/1.0" 200 100',
    'a.example - - [01/Jul/1995:00:00:02 -0400] "HEAD /x HTTP/1.0" 404 -',
    'a.example - - [01/Jul/1995:00:00:02 -0400] "HEAD /x HTTP/1.0" 404 0',
    'b.example id bob [31/Jul/1995:23:30:00 -0400] "GET /y?q=1" 200 300',
    'b.example - - [01/Aug/1995:08:00:00] "GET /y HTTP/1.0" 304 0',
    'c.example - - [02/Jul/1996:08:00:00 +0530] "GET /a b HTTP/1.0" 200 500',
    'c.example - - [31/Feb/1995:08:00:00 -0400] "ping" 400 10',
    'd.example - - [01/Aug/1995:09:00:00 -0400] "" 400 20',
    'd.example - - [01/Aug/1995:09:00:01 -0400] "GET /x HTTP/1.1" 200 1000 "-" "probe/1.0"',
    "not a log line",
    'e.example - - [01/Aug/1995:09:00:02 -0400] "GET /x HTTP/1.0" 20 5',
    'e.example - - [01/Aug/1995:09:00:03 -0400] "GET /big HTTP/1.0" 206 3000000000',
    'e.example - - [01/Aug/1995:09:00:04 -0400] "GET /z HTTP/1.0" 500 abc',
]

TIMES = [
    *("", "-", " ", "..", "a=b%2F:*?[", "день/время", "a\tb", "1.50", "NULL", "x] y"),
    *("01/Jan\0/2024:00:00:00", "\0", "\x01\x1f\x7f{^}'#", "hexadecimal-"),
    "5/dec/2023:1:2:3",
    "05/DEC/2023:01:02:03 Z",
    "05/Dec/2023:23:59:59 -18:00",
    "20/Nov/2023:00:00:00 +1800",
    "20/Nov/2023:00:00:00 +1801",
    "20/Nov/2023:00:00:00 -0030",
    "20/Nov/2023:00:00:00 +0160",
    "20/Nov/2023:00:00:00 +1:30",
    "20/Nov/2023:00:00:00 +01:3",
    "20/Nov/2023:00:00:00 z",
    "20/Nov/2023:00:00:00 ",
    "20/Nov/2023:24:00:00",
    "20/Nov/2023:23:59:60",
    "31/Oct/2023:12:00:00 EST",
    "29/Feb/2023:12:00:00",
    "29/Feb/2024:12:00:00",
    "00/Jan/2024:12:00:00",
    "01/Dez/2023:12:00:00",
    "01/Jan/0000:12:00:00",
    "10/Oct/1582:12:00:00",
    "31/Dec/1969:23:59:59",
    "01/Jan/1970:00:00:01",
    "30/Dec/9999:12:00:00",
]
SIZES = [
    *("-", "+15", "-1", "007", "12.7", "1,024", "1e3", "5\x01", "٣", "--"),
    *map(str, (2**31 - 1, 2**31, -(2**31), 2**53 + 1, 2**63)),
]
REQUESTS = [
    *("", " ", "-", "#", "\\N", "?", "GET ?x", "GET //", "GET /a//../b/"),
    "  GET\t/tab.html \vHTTP/1.0 extra ",
    'GET /say?"a, b" HTTP/1.0',
    'GET /a] "b\\',
    "GET /地図/\N{LINE SEPARATOR}\N{NO-BREAK SPACE}\N{REPLACEMENT CHARACTER}.html",
    "GET /\N{GRINNING FACE}.html",
    "GET /\N{FULLWIDTH TILDE}.html",
    "get /lower.html",
    "GET " + "/deep" * 300,
]
HOSTS = [
    "A.Example",
    "İ.example",
    "::1",
    "1.2.3.4",
    "1.2.3.4.5",
    "dot.",
    ".",
    "#hash",
    'q"q',
]
LINE_SUFFIXES = [
    *(" ", "\t", ' "', ' ""', ' "http://"', '  "http://a.test/"'),
    ' "HTTPS://İ.Site.Test:8080/x" "agent"',
    ' "ftp://a.test/" "agent" 200 7',
    ' "http://a.test/x?q#f" "Tool/1.0 (x)"',
    *(' "http://a.test/cut', ' "-" "cut', ' "-" "-"', ' "http://?" ""', ' "-" " x"'),
]

EDGE_CASE_LOG = [
    '\N{BYTE ORDER MARK}bom.example - - [01/Jan/2024:00:00:00] "GET /" 200 1',
    *(f't.example - - [{time}] "GET /t.html" 200 1' for time in TIMES),
    *(log_line("s.example", size=size, status=404) for size in SIZES),
    *(
        f'r.example - - [01/Jan/2024:00:00:00] "{request}" {status} 1'
        for request in REQUESTS
        for status in (200, 404)
    ),
    *(log_line(host, status=404) for host in HOSTS),
    *(
        log_line("tail.example", status=code, tail=suffix)
        for suffix in LINE_SUFFIXES
        for code in (200, 404)
    ),
    *(log_line(status=status) for status in ("000", "099", "999", "2000", "٢٠٠")),
    *(
        "",
        " \t\f",
        "\N{NO-BREAK SPACE}",
        " " + log_line(),
        log_line() + log_line("glued.example"),
    ),
    log_line("v\vt.example"),
    "h - - [" + '] "' * 300,
]


def generate_skewed_log(seed: int = 5, num_lines: int = 1_500) -> list[str]:
    """Generate log lines with request intervals at the minute, gap and session thresholds.

    A single proxy host accounts for about a third of the traffic.
    """
    rng = random.Random(seed)
    hosts = ["proxy.example"] * 6 + [f"h{n}.example" for n in range(12)]
    paths = ["/", "/", "/a/", "/a/b.html", "/a/b.html?x", "/logo.gif"]
    paths += [f"/p{n}.html" for n in range(14)]
    intervals = [0] * 30 + [1] * 30 + [59, 60, 600, 601, 1799, 1800, 1801, 86_400]
    second, host, lines = 0, hosts[0], []
    for _ in range(num_lines):
        second += rng.choice(intervals)
        host = rng.choice(hosts) if rng.random() < 0.1 else host
        status = rng.choice([200] * 9 + [304, 401, 404]) if second % 11 else 503
        user = f"user{rng.randrange(25)}" if rng.random() < 0.015 else "-"
        size_bytes = rng.choice(["-", 10, 65_535, 65_536, rng.randrange(-99, 10**7)])
        lines.append(
            log_line(host, second, rng.choice(paths), status, size_bytes, user=user)
        )
    return lines


def generate_fuzzed_lines(num_lines: int, seed: int = 3) -> list[str]:
    """Mutate sample log lines by replacing random substrings with delimiters and other tokens."""
    rng = random.Random(seed)
    replacements = ["", " ", "\t", '"', "]", "[", '] "', '" 200 ', '" 404 7', *"-:/09é"]
    lines = []
    for _ in range(num_lines):
        line = rng.choice(SAMPLE_LOG)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(line) + 1)
            line = (
                line[:offset]
                + rng.choice(replacements)
                + line[offset + rng.randrange(3) :]
            )
        lines.append(line)
    return lines


def encode_lines(lines: list[str], line_ending: str = "\n") -> bytes:
    return "".join(line + line_ending for line in lines).encode()


UPLOADS = [
    encode_lines(SAMPLE_LOG),
    encode_lines(SAMPLE_LOG, "\r")[:-1],
    encode_lines(EDGE_CASE_LOG, "\r\n"),
    encode_lines(generate_skewed_log()),
    encode_lines(SAMPLE_LOG).replace(b"GET", b"G\xffE\xe2\x82T"),
    b"a\r\xff\nb\n\n\x0c\xef\xbf\xbd\xed\xa0\x80\n\xff",
    b"",
    None,
]

_VALID_ARCHIVE = gzip.compress(encode_lines(SAMPLE_LOG))
VALID_ARCHIVES = [
    _VALID_ARCHIVE,
    gzip.compress(b""),
    gzip.compress(encode_lines(EDGE_CASE_LOG)[:2])
    + gzip.compress(encode_lines(EDGE_CASE_LOG)[2:]),
    gzip.compress(UPLOADS[5]) + gzip.compress(b""),
]
CORRUPT_ARCHIVES = [
    b"",
    encode_lines(SAMPLE_LOG),
    _VALID_ARCHIVE[:-1],
    _VALID_ARCHIVE[:-8] + bytes(4) + _VALID_ARCHIVE[-4:],
    _VALID_ARCHIVE + _VALID_ARCHIVE[:20],
    _VALID_ARCHIVE + b"trailing junk",
]


ROTATED_NAMES = [
    *(
        f"edge1-{stamp}.log"
        for stamp in (20231230, 20240102, 20240102, 20240103, 20240104)
    ),
    *(f"edge1-{stamp}.log" for stamp in ("2024-01-06", 20240230, 202401091, 120240111)),
    *("20240227", "20240301", "edge2-20240101.log"),
]
TEXT_TABLE_ROWS = [
    *("", "cut", "h\t-\t-\tGET /", "h\t-\t-\tGET /\t200", "h\t-\t-\t\t200\t1.5"),
    *("h\t\\N\t-\ta\tb\t+7\t2147483648", "\t".join(["\\N"] * 6), "h\t-\t-\tr\t 7\t-1"),
]


def write_dataset(folder: Path, empty: bool = False) -> str:
    """Write all dataset tables as Parquet. If `empty` is set, write only their schemas."""
    skewed_lines = generate_skewed_log()
    files = [
        EDGE_CASE_LOG,
        SAMPLE_LOG,
        SAMPLE_LOG[::-1],
        skewed_lines[:900],
        skewed_lines[890:],
        skewed_lines[:2],
        skewed_lines[::7],
    ]
    file_metadata = [
        (1, "a.log", 9),
        (2, "b.log", 20),
        (3, "b.log", 20),
        (4, "c.log", 6.0000001),
    ]
    file_metadata += [(5, "a.log", 70), (6, "d.log", 49 / 24), (99, "idle.log", 1)]
    file_metadata += [(100 + n, name, 1) for n, name in enumerate(ROTATED_NAMES)]
    files += [[]] * (99 - len(files)) + [
        [] if "0104" in name else ["-"] for name in ROTATED_NAMES
    ]
    landed_at = [BASE_TIME + timedelta(days=days) for _, _, days in file_metadata]

    stored_rows = [
        brute_force.stored_row(line)
        for line in SAMPLE_LOG * 2 + EDGE_CASE_LOG + skewed_lines[::2]
    ]
    stored_rows += [
        (*stored_rows[2][:column], None, *stored_rows[2][column + 1 :])
        for column in range(7)
    ]
    stored_rows += [
        ("h", "-", "-", text, 404, 1, "hexadecimal-00") for text in ("a\nb", '"\r\n\r')
    ]
    string_fields = dict.fromkeys(
        ["host", "ident", "auth_user", "request"], pa.string()
    )
    int_fields = dict.fromkeys(["status", "size_bytes"], pa.int32())
    stored_schema = pa.schema({**string_fields, **int_fields, "log_date": pa.string()})

    archives = VALID_ARCHIVES + CORRUPT_ARCHIVES
    tables = {
        "log_lines": create_lines_table(*files),
        "log_files": pa.table(
            [*list(zip(*file_metadata))[:2], landed_at],
            names=["file_id", "file_name", "landed_at"],
        ),
        "processed_logs": pa.table(list(zip(*stored_rows)), schema=stored_schema),
        "log_uploads": pa.Table.from_pylist(
            [
                {
                    "upload_id": n,
                    "file_name": "my.log",
                    "uploaded_at": BASE_TIME,
                    "file_bytes": data,
                }
                for n, data in enumerate(UPLOADS)
            ]
        ),
        "log_archives": pa.Table.from_pylist(
            [
                {"archive_id": n, "file_name": f"{n}.gz", "file_bytes": data}
                for n, data in enumerate(archives)
            ]
        ),
        "text_table_lines": pa.Table.from_pylist(
            [
                {
                    "file_id": file_id,
                    "line_no": line_no,
                    "folder": f"log_date={partition_value}",
                    "line": line,
                }
                for file_id, partition_value in enumerate(
                    ["01%2fJul", "__HIVE_DEFAULT_PARTITION__", "%00%25"]
                )
                for line_no, line in enumerate(TEXT_TABLE_ROWS, start=1)
            ]
        ),
        "host_labels": pa.Table.from_pylist(
            [
                {"host": f"h{n}.example", "is_robot": n % 2 == 0, "held_out": n > 8}
                for n in range(14)
            ]
        ),
    }
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, folder / f"{name}.parquet"
        )
    return str(folder)

"""Slow, pure-Python reference implementations used to verify the library's results."""

import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta, timezone
from statistics import fmean

WHITE_SPACE = " \t\n\v\f\r"
MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()


def split_fields(line: str, full_match: bool = False) -> tuple[str, ...] | None:
    """Split a log line into seven fields and a tail, trying every time and request delimiter."""
    *names, rest = line.split(" ", 3)
    if len(names) < 3 or not all(
        name and _take_until_whitespace(name) == name for name in names
    ):
        return None
    if not rest.startswith("["):
        return None
    for time_end in _occurrences(rest, '] "', 1):
        for request_end in _occurrences(rest, '" ', time_end + 3):
            status, _, after_status = rest[request_end + 2 :].partition(" ")
            size = _take_until_whitespace(after_status)
            tail = after_status[len(size) :]
            if re.fullmatch("[0-9]{3}", status) and size and not (full_match and tail):
                request = rest[time_end + 3 : request_end]
                return (*names, rest[1:time_end], request, status, size, tail)
    return None


def parse_time(time: str) -> datetime | None:
    number = "([0-9]{1,2})"
    datetime_pattern = (
        f"{number}/([A-Za-z]{{3}})/([0-9]{{4}}):{number}:{number}:{number}"
    )
    match = re.fullmatch(
        datetime_pattern + "(?: Z| ([+-])([0-9]{2}):?([0-5][0-9]))?", time
    )
    if not match:
        return None
    day, month, year, hour, minute, second, sign, offset_hours, offset_minutes = (
        match.groups("0")
    )
    offset = timedelta(hours=int(offset_hours), minutes=int(offset_minutes))
    if offset > timedelta(hours=18):
        return None
    try:
        parts = (year, MONTHS.index(month.lower()) + 1, day, hour, minute, second)
        return datetime(
            *map(int, parts), tzinfo=timezone(-offset if sign == "-" else offset)
        )
    except ValueError:
        return None


def parse_size(size: str, bits: int) -> int | None:
    if size == "-":
        return 0
    valid = re.fullmatch("[+-]?[0-9]+", size) and -(2 ** (bits - 1)) <= int(
        size
    ) < 2 ** (bits - 1)
    return int(size) if valid else None


def record(line: str) -> dict | None:
    """Parse a log line into a record in the library's column order, or None if malformed."""
    fields = split_fields(line)
    if fields is None:
        return None
    host, ident, auth_user, time, request, status, size, _ = fields
    timestamp = parse_time(time)
    tokens = re.findall(f"[^{WHITE_SPACE}]+", request) + [None] * 3
    return {
        "host": host,
        "ident": ident,
        "auth_user": auth_user,
        "time": time,
        "datetime": timestamp and timestamp.astimezone(UTC).replace(tzinfo=None),
        "date": timestamp and timestamp.date().isoformat(),
        "month": timestamp and timestamp.date().isoformat()[:7],
        "request": request,
        "method": tokens[0],
        "path": tokens[1] or request,
        "protocol": tokens[2],
        "status": int(status),
        "size_bytes": parse_size(size, 64),
    }


def stored_row(line: str) -> tuple:
    fields = split_fields(line, full_match=True)
    if fields is None:
        return (None,) * 7
    host, ident, auth_user, time, request, status, size, _ = fields
    return (
        host,
        ident,
        auth_user,
        request,
        int(status),
        parse_size(size, 32),
        time[:11] or None,
    )


def clean_lines(lines: list[str]) -> set[str]:
    parsed = filter(None, map(split_fields, lines))
    return {
        "\t".join((*fields[:6], "0" if fields[6] == "-" else fields[6]))
        for fields in parsed
    }


def split_lines(data: bytes | None) -> list[str]:
    lines = re.split("\r\n|\r|\n", (data or b"").decode("utf-8", "ignore"))
    return lines if lines[-1] else lines[:-1]


def build_report_rows(lines: list[str], top: int = 20) -> list[tuple]:
    """Build the six reports for one file as (report, position, item, total, mean size) rows."""
    records = list(filter(None, map(record, lines)))
    if not records:
        return []
    dated_records = [r for r in records if r["date"]]
    sizes_by_status = defaultdict(list)
    for r in records:
        sizes_by_status[r["status"]] += (
            [] if r["size_bytes"] is None else [r["size_bytes"]]
        )

    def get_top_counts(column):
        counts = Counter(r[column] for r in records)
        return sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:top]

    month_hosts = {(r["month"], r["host"]) for r in dated_records}
    totals = {
        "top_paths": get_top_counts("path"),
        "top_hosts": get_top_counts("host"),
        "requests_per_day": sorted(Counter(r["date"] for r in dated_records).items()),
        "hosts_per_month": sorted(Counter(month for month, _ in month_hosts).items()),
        "not_found": [(None, sum(r["status"] == 404 for r in records))],
    }
    count_rows = [
        (name, position, item, total, None)
        for name, rows in totals.items()
        for position, (item, total) in enumerate(rows, start=1)
    ]
    return count_rows + [
        ("size_by_status", position, str(status), None, fmean(sizes) if sizes else None)
        for position, (status, sizes) in enumerate(
            sorted(sizes_by_status.items()), start=1
        )
    ]


def _take_until_whitespace(text: str) -> str:
    return re.match(f"[^{WHITE_SPACE}]*", text).group()


def _occurrences(text: str, substring: str, start: int) -> list[int]:
    return [
        index for index in range(start, len(text)) if text.startswith(substring, index)
    ]

"""Parsing for the Common Log Format: `host ident auth_user [time] "request" status size`.

A line is *well-formed* if it starts with an *entry* in this format; any text after the size is its
*tail*. It is a *full match* if the entire line parses as a single entry.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS = ("host", "ident", "auth_user", "time", "request", "status_text", "size_text")

# Time and request are matched non-greedily. If the rest of the line does not match after the first
# `] "`, it cannot match after a later one, so atomic groups prevent backtracking and long malformed
# lines fail in linear time.
_PREFIX_THROUGH_TIME = r'(?s)^\S+ \S+ \S+ \[(?>(?>[^\]]*).*?\] ")'
WELL_FORMED = _PREFIX_THROUGH_TIME + r'(?>[^"]*).*?" \d\d\d \S+'
FULL_MATCH = _PREFIX_THROUGH_TIME + r'.*" \d\d\d \S+\z'

_BEFORE_TIME = " ["
_BEFORE_REQUEST = '] "'
_BEFORE_STATUS = '" '
_INTEGER = r"^[+-]?\d+\z"


def find_entry(line: Column, pattern: str) -> Column:
    """Return an array containing the log entry, or an empty array if `pattern` does not match."""
    return F.regexp_extract_all(line, F.lit(pattern), 0)


def entry_fields(entry: Column) -> dict[str, Column]:
    """Extract the `FIELDS` of a log entry as raw strings.

    Once a line has matched, its fields are extracted as substrings relative to either end. The
    regex therefore runs once per line, and a query only computes the fields it reads.
    """
    prefix = F.substring_index(entry, " ", 3)
    suffix = F.substring_index(entry, " ", -2)
    time_and_request = _trim_bytes(
        entry,
        F.octet_length(prefix) + len(_BEFORE_TIME),
        F.octet_length(suffix) + len(_BEFORE_STATUS),
    )
    time = F.substring_index(time_and_request, _BEFORE_REQUEST, 1)
    return {
        "host": F.substring_index(entry, " ", 1),
        "ident": F.substring_index(F.substring_index(prefix, " ", -2), " ", 1),
        "auth_user": F.substring_index(prefix, " ", -1),
        "time": time,
        "request": _trim_bytes(
            time_and_request, F.octet_length(time) + len(_BEFORE_REQUEST), 0
        ),
        "status_text": F.substring_index(suffix, " ", 1),
        "size_text": F.substring_index(suffix, " ", -1),
    }


def dash_as_zero(size_text: Column) -> Column:
    """Replace `-` with `0`, since servers log an empty response body as `-`."""
    return F.when(size_text == "-", "0").otherwise(size_text)


def parse_size(size_text: Column, data_type: str) -> Column:
    """Parse a size as `data_type`, returning 0 for `-` and null for non-integers or overflow."""
    return F.when(size_text == "-", 0).when(
        size_text.rlike(_INTEGER), size_text.try_cast(data_type)
    )


def _trim_bytes(
    text: Column, leading_bytes: Column, trailing_bytes: Column | int
) -> Column:
    length = F.octet_length(text) - leading_bytes - trailing_bytes
    return F.substring(text.cast("binary"), leading_bytes + 1, length).cast("string")

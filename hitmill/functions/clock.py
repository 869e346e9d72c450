"""Column expressions for log timestamps such as `31/Dec/2023:23:30:00 -0500`.

These use only calendar arithmetic, so results are independent of the session time zone and time
parser policy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400
HOURS_PER_WEEK = 168

# English month abbreviations used in server logs, in calendar order.
_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

_DAY = r"^\d\d/[A-Za-z]{3}/(?!0000)\d{4}"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_OFFSET = r"[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)"
_DAY_KEY = rf"{_DAY}\z"
_STANDARD_TIME = rf"{_DAY}:{_TIME_OF_DAY} {_OFFSET}\z"

# Patterns and replacements that normalize the other accepted formats: offsets with a colon,
# single-digit fields, and UTC written as `Z` or with no offset.
_TIME_NORMALIZATION_RULES = (
    (r"( [+-]\d\d):(\d\d)\z", "$1$2"),
    (r"(?<!\d)\d(?!\d)", "0$0"),
    (r"^(\S+)(?: Z)?\z", "$1 +0000"),
)

_HOURS_FROM_MONDAY_TO_EPOCH = 72


def day_key(timestamp: Column) -> Column:
    """Extract a timestamp's first 11 characters, normally `dd/Mon/yyyy`, without validation."""
    return F.substring(timestamp, 1, 11)


def month_name(date_key: Column) -> Column:
    """Extract the month abbreviation from a `dd/Mon/yyyy` key, without validation."""
    return F.substring(date_key, 4, 3)


def calendar_day(date_key: Column) -> Column:
    """Parse a `dd/Mon/yyyy` key as a date, returning null for malformed or invalid dates."""
    return F.when(
        date_key.rlike(_DAY_KEY), local_date_string(date_key).try_cast("date")
    )


def standard_time(timestamp: Column) -> Column:
    """Normalize a timestamp to `dd/Mon/yyyy:HH:mm:ss +hhmm`, returning null if it is malformed.

    Nearly all timestamps already use this format, which has its fields at fixed positions.
    Does not check that the date is a valid calendar date.
    """
    normalized = timestamp
    for pattern, replacement in _TIME_NORMALIZATION_RULES:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    validated = F.regexp_substr(normalized, F.lit(_STANDARD_TIME))
    return F.when(timestamp.rlike(_STANDARD_TIME), timestamp).otherwise(validated)


def local_date_string(timestamp: Column) -> Column:
    """Format a normalized timestamp as `yyyy-MM-dd`, without UTC conversion or date validation."""
    month = F.find_in_set(F.lower(month_name(timestamp)), F.lit(_MONTHS))
    return F.concat_ws(
        "-",
        F.substring(timestamp, 8, 4),
        F.lpad(month, 2, "0"),
        F.substring(timestamp, 1, 2),
    )


def epoch_second(timestamp: Column, local_date: Column) -> Column:
    """Convert a normalized timestamp to epoch seconds, given its parsed `local_date`."""
    hour, minute, second = (
        F.substring(timestamp, start, 2).cast("int") for start in (13, 16, 19)
    )
    signed_hhmm = F.substring(timestamp, 22, 5).cast("int")
    offset = (signed_hhmm / 100).cast("int") * HOUR + signed_hhmm % 100 * MINUTE
    return (
        F.unix_date(local_date).cast("long") * DAY
        + hour * HOUR
        + minute * MINUTE
        + second
        - offset
    )


def iso_date(date: Column) -> Column:
    """Format a date as `yyyy-MM-dd`."""
    return F.concat(year_month(date), F.lit("-"), F.lpad(F.dayofmonth(date), 2, "0"))


def year_month(date: Column) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.concat(
        F.lpad(F.year(date), 4, "0"), F.lit("-"), F.lpad(F.month(date), 2, "0")
    )


def utc_day(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(period_index(epoch_seconds, DAY).cast("int"))


def period_index(value: Column, length: int) -> Column:
    """Return the index of the `length`-unit period containing `value`, which may be negative."""
    return F.floor(value / length)


def window_starts(epoch_seconds: Column, length: int, slide: int) -> Column:
    """Return the starts of all sliding windows containing `epoch_seconds`.

    A window starts at every multiple of `slide`.
    """
    if not 0 < slide <= length:
        raise ValueError("slide must be positive and no longer than the window")
    first = period_index(epoch_seconds - length, slide) + 1
    last = period_index(epoch_seconds, slide)
    return F.sequence(first * slide, last * slide, F.lit(slide))


def hour_of_week(epoch_hour: Column) -> Column:
    """Return the UTC hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return F.pmod(epoch_hour + _HOURS_FROM_MONDAY_TO_EPOCH, F.lit(HOURS_PER_WEEK))

"""Parse raw log lines into typed rows.

The input has a `line` column without line terminators; other columns are passed through. There are
two parsing modes:

* A *record* (`enrich_logs`) is parsed leniently. Malformed lines are dropped, trailing text is
  allowed, and the timestamp is validated.
* A *stored row* (`to_stored_rows`) is parsed strictly for the log table. Every line produces one
  row, whose fields are all null unless the line is a full match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions import clock, grammar, http
from hitmill.functions.text import empty_as_null, split_words

RAW_COLUMNS = ("host", "ident", "auth_user", "time", "request", "status", "size_text")
STORED_COLUMNS = (
    "host",
    "ident",
    "auth_user",
    "request",
    "status",
    "size_bytes",
    "log_date",
)
RECORD_COLUMNS = (
    "host",
    "ident",
    "auth_user",
    "time",
    "datetime",
    "date",
    "month",
    "request",
    "method",
    "path",
    "protocol",
    "status",
    "size_bytes",
)


def keep_wellformed(lines: DataFrame) -> DataFrame:
    """Drop malformed lines, leaving the rest unchanged."""
    return lines.filter(F.col("line").rlike(grammar.WELL_FORMED))


def add_fields(lines: DataFrame, pattern: str = grammar.WELL_FORMED) -> DataFrame:
    """Add the seven raw fields and the `tail`; all are null if `pattern` does not match."""
    return _with_fields(
        lines, F.explode_outer(grammar.find_entry(F.col("line"), pattern))
    )


def extract_fields(lines: DataFrame) -> DataFrame:
    """Keep the well-formed lines and add their raw fields."""
    return _with_fields(
        lines, F.explode(grammar.find_entry(F.col("line"), grammar.WELL_FORMED))
    )


def extract_fields_strict(lines: DataFrame) -> DataFrame:
    """Add the `RAW_COLUMNS` to every line; they are null unless it is a full match."""
    return type_status(add_fields(lines, grammar.FULL_MATCH))


def is_wellformed() -> Column:
    """Check whether the line is well-formed. Use after `add_fields`."""
    return F.col("host").isNotNull()


def is_full_match() -> Column:
    """Check for a full match. Use after `add_fields`; only lines with a `tail` are re-matched."""
    return is_wellformed() & (
        (F.col("tail") == "") | F.col("line").rlike(grammar.FULL_MATCH)
    )


def type_status(fields: DataFrame) -> DataFrame:
    """Add `status`: the three digits as an integer, with no range check."""
    return fields.withColumn("status", F.col("status_text").cast("int"))


def normalize_size(fields: DataFrame, data_type: str = "long") -> DataFrame:
    """Add `size_bytes`: 0 for `-`, and null for anything but an integer that fits `data_type`."""
    return fields.withColumn(
        "size_bytes", grammar.parse_size(F.col("size_text"), data_type)
    )


def add_calendar_keys(fields: DataFrame) -> DataFrame:
    """Add the line's local date as `day`, plus `date` and `month` strings; null if invalid."""
    date = F.when(F.col("day").isNotNull(), F.col("date"))
    return (
        fields.withColumn("standard_time", clock.standard_time(F.col("time")))
        .withColumn("date", clock.local_date_string(F.col("standard_time")))
        .withColumn("day", F.col("date").try_cast("date"))
        .withColumns({"date": date, "month": F.substring(date, 1, len("yyyy-MM"))})
    )


def add_timestamp(fields: DataFrame) -> DataFrame:
    """Add the timestamp as epoch `second` and as `datetime`. Use after `add_calendar_keys`."""
    second = clock.epoch_second(F.col("standard_time"), F.col("day"))
    return fields.withColumn("second", second).withColumn(
        "datetime", F.timestamp_seconds("second")
    )


def split_request(rows: DataFrame) -> DataFrame:
    """Add `method`, `path`, `protocol` and `resource` (the path without its query string).

    Missing tokens are null, but `path` falls back to the whole request if there are fewer than two.
    """
    path = F.coalesce(F.get("_tokens", 1), F.col("request"))
    request_columns = {
        "method": F.get("_tokens", 0),
        "path": path,
        "protocol": F.get("_tokens", 2),
        "resource": http.strip_query_string(path),
    }
    tokenized = rows.withColumn("_tokens", split_words(F.col("request")))
    return tokenized.withColumns(request_columns).drop("_tokens")


def add_page(records: DataFrame) -> DataFrame:
    """Add `page`: the resource for a successful page GET with a valid date, otherwise null."""
    is_page_view = (
        (F.col("method") == "GET")
        & F.col("status").isin(http.OK, http.NOT_MODIFIED)
        & http.is_page(F.col("resource"))
        & F.col("day").isNotNull()
    )
    return records.withColumn("page", F.when(is_page_view, F.col("resource")))


def add_log_date(fields: DataFrame) -> DataFrame:
    """Add `log_date`, the log table's day key; null if `time` is empty."""
    return fields.withColumn("log_date", empty_as_null(clock.day_key(F.col("time"))))


def add_typed_columns(fields: DataFrame) -> DataFrame:
    """Add all typed record columns. Spark prunes those that a query does not read."""
    return (
        fields.transform(type_status)
        .transform(normalize_size)
        .transform(add_calendar_keys)
        .transform(add_timestamp)
        .transform(split_request)
        .transform(add_page)
    )


def enrich_logs(lines: DataFrame) -> DataFrame:
    """Parse each well-formed line into a record. Invalid times or sizes yield nulls, not errors."""
    return add_typed_columns(extract_fields(lines))


def drop_undated(records: DataFrame) -> DataFrame:
    """Drop records without a valid timestamp."""
    return _block_filter_pushdown(records, "day").filter(F.col("day").isNotNull())


def page_views(records: DataFrame) -> DataFrame:
    """Keep the records that have a `page`."""
    return _block_filter_pushdown(records, "page").filter(F.col("page").isNotNull())


def filter_records(records: DataFrame, condition: Column) -> DataFrame:
    """Filter records by a condition on their typed columns, without reparsing them."""
    flagged = _block_filter_pushdown(records.withColumn("_kept", condition), "_kept")
    return flagged.filter("_kept").drop("_kept")


def filter_status(rows: DataFrame, status: int = http.NOT_FOUND) -> DataFrame:
    """Keep the records or stored rows with the given status."""
    return rows.filter(F.col("status") == status)


def to_processed(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert the `RAW_COLUMNS` to the `STORED_COLUMNS`, preceded by `passthrough_cols`."""
    return add_log_date(normalize_size(raw_df, "int")).select(
        *passthrough_cols, *STORED_COLUMNS
    )


def to_stored_rows(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each line into a log table row, with `passthrough_cols` as the leading columns."""
    return to_processed(extract_fields_strict(lines), *passthrough_cols)


def _with_fields(lines: DataFrame, entry: Column) -> DataFrame:
    fields = grammar.entry_fields(F.col("_entry"))
    tail = F.substr("line", F.length("_entry") + 1)
    return (
        lines.withColumn("_entry", entry)
        .withColumns({**fields, "tail": tail})
        .drop("_entry")
    )


def _block_filter_pushdown(df: DataFrame, column: str) -> DataFrame:
    """Prevent downstream filters from recomputing an expensive column.

    Catalyst inlines a column's expression into every filter that it pushes below the projection.
    Exploding a one-element array blocks pushdown without changing rows or adding a codegen stage.
    """
    return df.withColumn(column, F.explode(F.array(column)))

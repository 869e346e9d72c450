"""Catalog tables that are partitioned by day and, usually, bucketed by host.

Day keys come from raw log lines and may contain NUL, which is invalid in a directory name. Such
keys are stored hex-encoded with a prefix, and `scan_log_table` decodes them on read.
"""

import json
import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.session import batched_listing, session_settings
from hitmill.sources.journal import Journal
from hitmill.sources.location import Location
from hitmill.workspace import materialize

STORED_SCHEMA = (
    "host STRING, ident STRING, auth_user STRING, request STRING, "
    "status INT, size_bytes INT, log_date STRING"
)
DEFAULT_BUCKETS = 8

FILE_FORMATS = {
    "parquet": "parquet",
    "tsv": (
        r"""csv OPTIONS (sep '\t', header 'true', escape '"', nullValue '\\N', """
        "ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')"
    ),
}

_WRITE_SETTINGS = {
    # Spark's default static overwrite mode also deletes partitions that are not in the input.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Opening files dominates the cost of small loads, so keep enough partitions to use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

_ESCAPED_KEY = "hexadecimal-"
# Hive's null partition value, and the characters it percent-encodes in partition directory names.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_ENCODED_IN_FOLDERS = re.compile(r"""[\x01-\x1F"#%'*/:=?\[\\\]^{\x7F]""")

_PARTITIONS_PER_STATEMENT = 200
_LAYOUT_MARKER = "_layout-"
_BUCKET_IN_FILE_NAME = r"_(\d+)\.[^_/]*$"

Day = str | date | None


@dataclass(frozen=True)
class TableLayout:
    """Table metadata from the catalog. `buckets` is 1 for a table that is not bucketed."""

    columns: list[str]
    day_column: str
    buckets: int
    location: str
    managed: bool

    def bucket(self) -> Column:
        """Return an expression for the bucket ID that Spark assigns to a row."""
        return F.pmod(F.hash("host"), F.lit(self.buckets))

    def folder_name(self, day: Day) -> str:
        """Return the partition directory name that Spark uses for `day`."""
        value = _ENCODED_IN_FOLDERS.sub(
            lambda match: f"%{ord(match[0]):02X}", _to_partition_value(day)
        )
        return f"{self.day_column}={value}"


def get_table_layout(spark: SparkSession, table: str) -> TableLayout:
    """Read the table's layout from the catalog."""
    metadata = _describe(spark, table)
    partition_columns = metadata.get("partition_columns", [])
    if len(partition_columns) != 1:
        raise ValueError(f"{table} must be partitioned by its day and nothing else")
    return TableLayout(
        columns=[column["name"] for column in metadata["columns"]],
        day_column=partition_columns[0],
        buckets=int(metadata.get("num_buckets", 1)),
        location=metadata["location"],
        managed=metadata["type"] == "MANAGED",
    )


def get_table_journal(spark: SparkSession, table: str, name: str) -> Journal:
    """Return a journal stored in the table's directory and hidden from table scans."""
    return Journal(spark, f"{get_table_layout(spark, table).location}/_{name}")


def ensure_database(spark: SparkSession, table: str) -> None:
    """Create the database of a qualified table name if it does not exist."""
    database, _, _ = table.rpartition(".")
    if database:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})


def create_log_table(
    spark: SparkSession,
    table: str,
    buckets: int = DEFAULT_BUCKETS,
    *,
    file_format: str = "parquet",
    location: str | None = None,
    schema: str = STORED_SCHEMA,
    day_column: str = "log_date",
) -> None:
    r"""Create the table and its database if they do not exist.

    With a `location`, the table is external. A table already stored there is registered with its
    existing partitions, bucket count and format, so a session without a persistent catalog can
    reuse an earlier session's table. The `tsv` format writes null as `\N`, so unlike Parquet it
    reads the literal string `\N` back as null.
    """
    if spark.catalog.tableExists(table):
        return
    ensure_database(spark, table)
    sql_params = {"table": table}
    if location:
        table_dir = Location.of(spark, location)
        table_dir.make_folder()
        file_format, buckets = _read_saved_layout(table_dir) or (file_format, buckets)
        sql_params["folder"] = str(table_dir)

    clauses = (
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({schema})",
        f"USING {FILE_FORMATS[file_format]} PARTITIONED BY ({day_column})",
        f"CLUSTERED BY (host) INTO {buckets:d} BUCKETS" if buckets != 1 else "",
        "LOCATION :folder" if location else "",
    )
    spark.sql(" ".join(clauses), sql_params)
    table_dir = Location.of(spark, get_table_layout(spark, table).location)
    (table_dir / f"{_LAYOUT_MARKER}{file_format}-{buckets}").touch()
    if location:
        spark.catalog.recoverPartitions(table)


def scan_log_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the registered partitions and unescape day keys. See `split_scans` for large queries."""
    df = spark.table(table)
    for name in _text_columns(df, _describe(spark, table).get("partition_columns", [])):
        key = F.col(name)
        decoded = F.unhex(F.substr(key, F.lit(len(_ESCAPED_KEY) + 1))).cast("string")
        df = df.withColumn(
            name, F.when(key.startswith(_ESCAPED_KEY), decoded).otherwise(key)
        )
    return df


@contextmanager
def split_scans(spark: SparkSession) -> Iterator[None]:
    """Disable bucketed scans within the block so that read parallelism scales with table size.

    Spark otherwise runs many aggregations with one task per bucket, regardless of table size or
    host skew. Run single-host lookups outside the block to benefit from bucket pruning.
    """
    settings = {"spark.sql.sources.bucketing.enabled": "false"}
    with session_settings(spark, settings), batched_listing(spark):
        yield


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Eagerly materialize a full-table summary with bucketed scans disabled."""
    with split_scans(summary_df.sparkSession):
        return materialize(summary_df)


def escape_day_keys(df: DataFrame, day_column: str) -> DataFrame:
    """Escape day keys so that they are valid partition values."""
    for name in _text_columns(df, [day_column]):
        key = F.col(name)
        needs_escaping = key.contains("\0") | key.startswith(_ESCAPED_KEY)
        escaped = F.concat(F.lit(_ESCAPED_KEY), F.hex(key))
        df = df.withColumn(name, F.when(needs_escaping, escaped).otherwise(key))
    return df


def has_escaped_keys(spark: SparkSession, table: str) -> bool:
    """Check for escaped day keys, which `scan_log_table` decodes but plain SQL does not."""
    if not spark.catalog.tableExists(table) or "partition_columns" not in _describe(
        spark, table
    ):
        return False
    return any(
        f"={_ESCAPED_KEY}" in name for name in _list_partition_names(spark, table)
    )


def overwrite_day_partitions(df: DataFrame, table: str) -> None:
    """Overwrite only the day partitions present in `df`, including the null partition.

    Writes one file per day and bucket. A bucket that exceeds Spark's advisory partition size is
    split across multiple tasks and files.
    """
    _insert(df, table, overwrite=True)


def append_rows(df: DataFrame, table: str, part: Column | None = None) -> None:
    """Append `df` as new files; with `part`, at most one per day, bucket and `part` value."""
    _insert(df, table, overwrite=False, part=part)


def add_day_partitions(
    spark: SparkSession, table: str, names: Sequence[str]
) -> dict[str, Location]:
    """Register day partitions by directory name and return the location of each."""
    layout = get_table_layout(spark, table)
    values = {name: unquote(name.partition("=")[2]) for name in names}
    unregistered = sorted(values.keys() - _list_partition_names(spark, table))
    _alter_partitions(spark, table, "ADD", " ", [values[name] for name in unregistered])
    table_dir = Location.of(spark, layout.location)
    existing = set(table_dir.names())

    def get_location(value: str) -> Location:
        metadata = _describe(
            spark, table, f"PARTITION ({layout.day_column} = :day)", day=value
        )
        return Location.of(spark, metadata["location"])

    return {
        name: table_dir / name if name in existing else get_location(values[name])
        for name in names
    }


def drop_days(spark: SparkSession, table: str, days: Collection[Day]) -> None:
    """Drop the given day partitions from the catalog and delete their data."""
    layout = get_table_layout(spark, table)
    values = [_to_partition_value(day) for day in days]
    empty_select = (
        f"SELECT {', '.join(['NULL'] * (len(layout.columns) - 1))} WHERE false"
    )
    # Dropping a partition of an external table removes only its metadata, so truncate it first.
    for value in () if layout.managed else values:
        spark.sql(
            f"INSERT OVERWRITE IDENTIFIER(:table) PARTITION ({layout.day_column} = :day) {empty_select}",
            {"table": table, "day": None if value == _NULL_FOLDER else value},
        )
    _alter_partitions(spark, table, "DROP IF EXISTS", ", ", values)


def collect_distinct_days(df: DataFrame, day_column: str) -> list[Day]:
    """Collect the distinct days to the driver; the result is bounded by the partition count."""
    return [row[0] for row in df.select(day_column).distinct().collect()]


def filter_days(df: DataFrame, day_column: str, days: Collection[Day]) -> DataFrame:
    """Filter to the given days with partition pruning; `None` selects the null partition."""
    day = F.col(day_column)
    is_selected = day.isin([value for value in days if value is not None])
    return df.filter(day.isNull() | is_selected if None in days else is_selected)


def filter_matching_days(
    df: DataFrame, reference_df: DataFrame, day_column: str
) -> DataFrame:
    """Filter to the days in `reference_df`, including null, without collecting them.

    Dynamic partition pruning requires a plain equi-join and a filter on the other side of the join.
    """
    join_key = F.coalesce(F.col(day_column).cast("string"), F.lit(_NULL_FOLDER))
    days_df = materialize(
        reference_df.groupBy(join_key.alias("wanted_day")).count()
    ).filter("count > 0")
    return df.join(days_df, join_key == F.col("wanted_day"), "left_semi")


def data_files(spark: SparkSession, table: str, *keys: str) -> DataFrame:
    """Count `rows` per `file` and optional `keys`, including each file's `day` and `bucket`."""
    day = F.col(get_table_layout(spark, table).day_column).alias("day")
    bucket = F.regexp_extract("file", _BUCKET_IN_FILE_NAME, 1).try_cast("int")
    return (
        scan_log_table(spark, table)
        .groupBy(day, F.col("_metadata.file_path").alias("file"), *keys)
        .agg(F.count("*").alias("rows"))
        .withColumn("bucket", F.coalesce(bucket, F.lit(0)))
    )


def _text_columns(df: DataFrame, names: Collection[str]) -> list[str]:
    return [name for name, dtype in df.dtypes if name in names and dtype == "string"]


def _to_partition_value(day: Day) -> str:
    """Convert a day to a partition value, using the same escaping as `escape_day_keys`."""
    key = _NULL_FOLDER if day is None else str(day)
    needs_escaping = "\0" in key or key.startswith(_ESCAPED_KEY)
    return _ESCAPED_KEY + key.encode().hex().upper() if needs_escaping else key


def _list_partition_names(spark: SparkSession, table: str) -> list[str]:
    partitions_df = spark.sql("SHOW PARTITIONS IDENTIFIER(:table)", {"table": table})
    return [row.partition for row in partitions_df.collect()]


def _alter_partitions(
    spark: SparkSession, table: str, action: str, separator: str, values: Sequence[str]
) -> None:
    day_column = get_table_layout(spark, table).day_column
    for start in range(0, len(values), _PARTITIONS_PER_STATEMENT):
        batch = values[start : start + _PARTITIONS_PER_STATEMENT]
        day_params = {f"day{index}": value for index, value in enumerate(batch)}
        partitions = separator.join(
            f"PARTITION ({day_column} = :{name})" for name in day_params
        )
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:table) {action} {partitions}",
            {"table": table, **day_params},
        )


def _read_saved_layout(folder: Location) -> tuple[str, int] | None:
    """Read the saved format and bucket count, if any. A mismatch would make lookups miss rows."""
    for name in folder.names():
        if name.startswith(_LAYOUT_MARKER):
            file_format, buckets = name.removeprefix(_LAYOUT_MARKER).split("-")
            return file_format, int(buckets)
    return None


def _describe(
    spark: SparkSession, table: str, clause: str = "", **values: str
) -> dict[str, Any]:
    statement = f"DESCRIBE TABLE EXTENDED IDENTIFIER(:table) {clause} AS JSON"
    return json.loads(spark.sql(statement, {"table": table, **values}).first()[0])


def _insert(
    df: DataFrame, table: str, overwrite: bool, part: Column | None = None
) -> None:
    spark = df.sparkSession
    layout = get_table_layout(spark, table)
    bucketed_df = escape_day_keys(df, layout.day_column).withColumn(
        "_bucket", layout.bucket()
    )
    if part is None:
        partitioned_df = bucketed_df.hint("rebalance", layout.day_column, "_bucket")
    else:
        partitioned_df = bucketed_df.repartition(layout.day_column, "_bucket", part)
    with session_settings(spark, _WRITE_SETTINGS):
        partitioned_df.select(*layout.columns).write.insertInto(
            table, overwrite=overwrite
        )

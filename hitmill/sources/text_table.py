"""Log tables in Hive text format: unquoted tab-separated rows, partitioned by `log_date`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.session import batched_listing
from hitmill.sources.location import Location

NULL_MARKER = r"\N"

_FIELDS_BEFORE_REQUEST = 3
_FIELDS_AFTER_REQUEST = 2


def scan_text_table(spark: SparkSession, folder: str) -> DataFrame:
    r"""Read a Hive text table into the stored log schema. A field that is exactly `\N` is null.

    The format does not escape tabs, but only `request` can contain one. The other fields are
    therefore indexed from both ends, and the remainder is the request. Truncated rows keep their
    available fields, and numeric fields that are not valid 32-bit integers become null.
    """
    if Location.of(spark, folder).data_names():
        with batched_listing(spark):
            raw_df = spark.read.schema("row STRING, log_date STRING").text(folder)
    else:
        raw_df = spark.read.text(folder).selectExpr(
            "value AS row", "string(NULL) AS log_date"
        )
    return _stored_rows(raw_df)


def _stored_rows(raw_df: DataFrame) -> DataFrame:
    fields = F.col("fields")
    request_start = _FIELDS_BEFORE_REQUEST
    request_field_count = F.greatest(
        F.size(fields) - request_start - _FIELDS_AFTER_REQUEST, F.lit(1)
    )
    request = F.array_join(
        F.slice(fields, request_start + 1, request_field_count), "\t"
    )
    string_columns = {
        "host": F.get(fields, 0),
        "ident": F.get(fields, 1),
        "auth_user": F.get(fields, 2),
        "request": F.when(F.size(fields) > request_start, request),
    }
    return raw_df.withColumn("fields", F.split("row", "\t")).select(
        *(
            F.nullif(col, F.lit(NULL_MARKER)).alias(name)
            for name, col in string_columns.items()
        ),
        _integer(F.get(fields, request_start + request_field_count)).alias("status"),
        _integer(F.get(fields, request_start + request_field_count + 1)).alias(
            "size_bytes"
        ),
        "log_date",
    )


def _integer(text: Column) -> Column:
    return F.when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("int"))

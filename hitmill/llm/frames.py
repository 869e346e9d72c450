"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hitmill.llm.arrays import BLOCK_BYTES, block_slices

Kernel = Callable[..., Mapping[str, Sequence]]


def text_of(column: str) -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def make_block_udf(
    kernel: Kernel, schema: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF from `kernel`, which computes the `schema` fields for a block of texts.

    The UDF takes a text column and any additional columns. The kernel receives them as Arrow arrays
    in size-bounded blocks, so task memory scales with the longest text, not the partition size.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(fields))]
        for block in block_slices(columns[0], block_bytes):
            values = kernel(*(column[block] for column in columns))
            arrays = [pa.array(values[field.name], field.type) for field in fields]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_kernel, result_type)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_column = unique_column_name(df, "_fields")
    df = df.withColumn(temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: F.col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids.

    The key sorts by id, nulls last.
    """
    key = F.struct(
        F.isnull(id_column), id_column, F.xxhash64(F.col(text_column).cast("string"))
    )
    # Match the key's materialized type so that joins need no cast, which would add a shuffle.
    return key.cast("STRUCT<unnamed BOOLEAN, id BIGINT, text_hash BIGINT>")


def select_kept_rows(
    docs: DataFrame, dedup_results: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one full row of `docs` for each `row_key` marked `kept` in `dedup_results`.

    Duplicate rows are dropped map-side before the texts are shuffled, and the join reuses that
    shuffle. A semi-join is avoided because Spark would push it down and shuffle the texts twice.
    """
    join_key = unique_column_name(docs, "_row_key")
    kept_keys = (
        dedup_results.where("kept").select(F.col("row_key").alias(join_key)).distinct()
    )
    distinct_docs = docs.withColumn(
        join_key, row_key(id_column, text_column)
    ).dropDuplicates([join_key])
    return distinct_docs.join(kept_keys, join_key).drop(join_key)

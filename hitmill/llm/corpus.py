"""Helpers for a corpus directory, which stores each table as `<name>.parquet`.

- `documents`: `doc_id`, `text`, `lang` and any other columns
- `pages`: `page_id`, `url`, `html`
- `labels`: `doc_id`, and `toxic` as 0 or 1
- `benchmark`: `item_id`, `text`
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate that selects one fold by the CRC-32 of `doc_id`, cast to a string.

    Rows with a null id belong to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)

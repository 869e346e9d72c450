"""Helpers for building small test corpora. All texts defined here are synthetic."""

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hitmill.llm.tokens import DEFAULT_VOCABULARY
from tests.support import get_dataset_path

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    """score kept row_key fingerprint digest shard slot n_tokens n_hit license row
    count offset _fields _route _metadata _overlap _host _row_key _serial _rank _block
    a.b""".split()
)

# Disable broadcast joins and partition coalescing, which would hide join skew on small tables.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def generate_random_text(seed: int, num_words: int) -> str:
    """Generate random lower-case words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioustrnl", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


LONG_TEXT = generate_random_text(0, 450_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\0",
    "?!",
    "É é\xa0İ 😀",
    "one",
    "One  two",
    LONG_TEXT,
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` tuples."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    table = pa.Table.from_pylist(
        rows, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )
    return spark.createDataFrame(table).repartition(partitions)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_dataset_path(scale)}/{table}.parquet").to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    return {row[key]: row for row in df.toArrow().to_pylist()}


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


def encode_with_reference_tokenizer(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids

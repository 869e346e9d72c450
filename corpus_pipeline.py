"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All
stages except the last filter rows without modifying them and preserve extra columns. Every stage
handles nulls in any column, duplicate rows and empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from hitmill.llm.corpus import read_corpus_table
from hitmill.llm.decontamination import drop_contaminated
from hitmill.llm.exact_dedup import drop_exact_duplicates
from hitmill.llm.language import drop_unidentified
from hitmill.llm.near_dedup import drop_near_duplicates
from hitmill.llm.queries import train_corpus_language_model, pack_documents
from hitmill.session import build_session
from hitmill.workspace import make_scratch_path, temporary_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language ID on `docs` and drop texts that are null, ambiguous or have no letters."""
    return drop_unidentified(docs, train_corpus_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (lowest ID) per connected component at SimHash Hamming distance <= 2."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its sequence position. Null text counts as empty."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return the final result.

    Each stage's result is written as Parquet to a new directory named after the stage, under
    `output` if given and in the run's scratch workspace otherwise.
    """
    output = output or make_scratch_path(spark, "pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="a corpus folder with documents and benchmark")
    parser.add_argument("output", help="the folder for the results of all stages")
    arguments = parser.parse_args()
    with build_session() as session:
        run(session, arguments.data_dir, arguments.output)

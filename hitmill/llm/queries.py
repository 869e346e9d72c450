"""Queries that run each corpus operator on a corpus directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.llm.corpus import in_fold, read_corpus_table
from hitmill.llm.decontamination import benchmark_overlap
from hitmill.llm.exact_dedup import exact_duplicates
from hitmill.llm.frames import text_of
from hitmill.llm.language import LanguageModel, identify_languages, train_language_model
from hitmill.llm.licenses import scan_licenses
from hitmill.llm.near_dedup import near_duplicates
from hitmill.llm.packing import split_into_pieces, pack_pieces
from hitmill.llm.sharding import shuffle_into_shards, write_shards
from hitmill.llm.site_templates import extract_main_text
from hitmill.llm.tokens import BytePairEncoder, count_tokens
from hitmill.llm.toxicity import score_toxicity, train_toxicity_model
from hitmill.workspace import make_scratch_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
SHARDS = 16
TOXICITY_THRESHOLD = 0.7

# (remainder, divisor) pairs that select the documents held out from training.
TOXICITY_TEST_FOLD = (1, 3)
LANGUAGE_TEST_FOLD = (0, 5)


def copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one in its exact-duplicate group, ignoring whitespace."""
    return exact_duplicates(_read_texts(spark, data_dir)).drop("row_key")


COPY_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
    first(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM texts
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(*TOXICITY_TEST_FOLD)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return score_toxicity(docs, train_toxicity_model(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_clauses",
        "clause_weight",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return benchmark_overlap(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark) AS rows(is_item, id, text)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[n:n + width - 1], ' ')
            FOR n IN range(1, len(words) - width + 2)]) AS passage
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hit_words AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.start, doc.start + doc.width)) AS n
    FROM windows doc JOIN windows item USING (passage) WHERE item.is_item AND NOT doc.is_item
), hits AS (
    SELECT id, count(DISTINCT n) AS hit, list_sort(list(DISTINCT item_id)) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's declared license, if any, and the location of the declaration."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component (min id, Hamming distance <= 2)."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return near_duplicates(_read_texts(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into shard files and return a manifest of the written rows."""
    sharded = shuffle_into_shards(
        _read_texts(spark, data_dir), SHARDS, from_parquet=True
    )
    return write_shards(sharded, make_scratch_path(spark, "shards")).select(
        "doc_id",
        (F.octet_length(text_of("text")).cast("long") + 1).alias("size"),
        F.crc32(text_of("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return identify_languages(docs, train_corpus_language_model(docs)).select(
        "doc_id", in_fold(*LANGUAGE_TEST_FOLD).alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the sequence length."""
    return count_tokens(_read_texts(spark, data_dir), BytePairEncoder()).select(
        "doc_id",
        F.octet_length(text_of("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_documents(_read_texts(spark, data_dir))


def train_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model on the documents outside the test fold."""
    return train_language_model(docs.filter(~in_fold(*LANGUAGE_TEST_FOLD)))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Split and pack documents into sequences, replacing each piece's token ids with a checksum."""
    pieces = split_into_pieces(
        docs, BytePairEncoder(), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")

"""Tests for the corpus queries (SQL parity, empty tables) and the end-to-end pipeline."""

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hitmill.llm import __main__ as command_line
from hitmill.llm import queries
from hitmill.llm.corpus import read_corpus_table
from hitmill.workspace import materialize
from tests.llm.support import read_sample_rows, add_conflicting_columns
from tests.support import assert_rows_equal, get_dataset_path, collect_rows

TABLES = ("documents", "pages", "labels", "benchmark")


def write_corpus(folder, **tables):
    for name in TABLES:
        schema = pq.read_schema(f"{get_dataset_path('sf0.001')}/{name}.parquet")
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.copy_groups, queries.COPY_GROUPS_SQL),
        (queries.benchmark_leaks, queries.BENCHMARK_LEAKS_SQL),
    ],
    ids=["copy_groups", "benchmark_leaks"],
)
def test_query_matches_sql(spark, query, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(
                f"{get_dataset_path('sf0.01')}/{name}.parquet"
            ).create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, get_dataset_path("sf0.01")).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(collect_rows(actual), collect_rows(expected))


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.document_licenses,
        queries.page_texts,
        queries.shard_manifest,
        queries.document_languages,
        queries.token_counts,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_cli_writes_complete_manifest(spark, tmp_path):
    arguments = ["shard_manifest", get_dataset_path("sf0.001"), str(tmp_path / "out")]
    command_line.run(spark, command_line.build_parser().parse_args(arguments))
    manifest = collect_rows(pq.read_table(tmp_path / "out"))

    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows("documents", "sf0.001")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:4] for row in manifest], expected)
    assert_rows_equal(
        [row[4:] for row in manifest],
        [(n % 16, n // 16, None) for n in range(len(texts))],
    )


def test_each_stage_drops_targeted_rows_and_keeps_clean_documents(spark, tmp_path):
    sample = read_sample_rows("documents", "sf0.001")
    items = read_sample_rows("benchmark", "sf0.001")
    english_text = " ".join(row["text"] for row in sample if row["lang"] == "en")
    words = english_text.split()
    clean = " ".join(words[::2] * 4)
    contaminated = " ".join([*words[::9], items[0]["text"]])
    injected = [clean, None, "12 34", clean, f"{clean} the", contaminated]
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(injected, start=1000)
    ]
    rows += [rows[0], {"text": " ".join(words[::7])}]
    folder = write_corpus(tmp_path, documents=sample + rows, benchmark=items)

    docs_df = add_conflicting_columns(read_corpus_table(spark, folder, "documents"))
    columns, ids_by_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.columns == columns
        ids_by_stage.append(
            [row.doc_id for row in docs_df.select("doc_id").sort("doc_id").collect()]
        )
    assert [[n for n in ids if n is None or n >= 1000] for ids in ids_by_stage] == [
        [None, 1000, 1000, 1003, 1004, 1005],
        [None, 1000, 1004, 1005],
        [None, 1000, 1005],
        [None, 1000],
    ]
    assert len(ids_by_stage[0]) == len(sample) + 6 and len(
        ids_by_stage[-1]
    ) > 0.85 * len(sample)

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert {piece.doc_id for piece in pieces_df.collect()} == set(ids_by_stage[-1])

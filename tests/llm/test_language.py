"""Tests for language identification."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hitmill.llm import language, queries
from hitmill.llm.corpus import in_fold, read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_dataset_path

SCHEMA = "text STRING, lang STRING"
ENGLISH = "the and of that with this was"
GERMAN = "der die und nicht sich für eine"


@pytest.fixture(scope="module")
def model(spark):
    return queries.train_corpus_language_model(
        read_corpus_table(spark, get_dataset_path("sf0.01"), "documents")
    )


def test_linear_svm_converges_to_known_optimum():
    vectors = [(np.array([0]), np.array([1.0])), (np.array([1]), np.array([1.0]))]
    weights = language.fit_linear_svm(
        vectors, [1, -1], dimensions=3, cost=1.0, tolerance=1e-9
    )
    assert weights == pytest.approx([2 / 3, -2 / 3, 0])


def test_held_out_accuracy(spark):
    predictions = collect_by_id(
        queries.document_languages(spark, get_dataset_path("sf0.01"))
    )
    test_rows = [
        r
        for r in read_sample_rows("documents")
        if zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0
    ]
    assert {n for n, row in predictions.items() if row["held_out"]} == {
        row["doc_id"] for row in test_rows
    }
    assert (
        np.mean(
            [
                predictions[row["doc_id"]]["lang_pred"] == row["lang"]
                for row in test_rows
            ]
        )
        >= 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


def test_pairwise_language_classifiers_are_trained_only_within_families(model):
    families = (("de", "en"), ("es", "fr"))
    assert set(model.machines) == {families, (("de",), ("en",)), (("es",), ("fr",))}


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, model):
    docs_df = read_corpus_table(
        spark, get_dataset_path("sf0.01"), "documents"
    ).repartition(5)
    corrupted_label = F.when(in_fold(*queries.LANGUAGE_TEST_FOLD), "xx").otherwise(
        F.col("lang")
    )
    retrained = queries.train_corpus_language_model(
        docs_df.withColumn("lang", corrupted_label)
    )
    assert retrained.families == model.families
    assert all(
        (retrained.machines[pair] == weights).all()
        for pair, weights in model.machines.items()
    )


def test_prediction_uses_full_text_and_is_independent_of_batching(model):
    texts = [ENGLISH, "", GERMAN, f"{ENGLISH} " * 300 + f"{GERMAN} " * 30_000]
    predictions = model.predict(pa.array(texts))
    assert list(predictions["lang_pred"]) == ["en", "und", "de", "de"]
    assert list(predictions["score"]) == [
        model.predict(pa.array([t]))["score"][0] for t in texts
    ]


def test_edge_case_rows(spark, model):
    docs_df = add_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "12 ² 😀")])
    )
    predictions = collect_by_id(language.identify_languages(docs_df, model))
    undetermined = {
        n
        for n, row in predictions.items()
        if (row["lang_pred"], row["score"]) == ("und", 0)
    }
    assert undetermined == {0, 1, 2, 3, 4, None}


def test_drop_unidentified_preserves_only_identified_rows(spark, model):
    expected = [(1, ENGLISH), (1, ENGLISH), (None, GERMAN)]
    docs_df = add_conflicting_columns(
        documents(spark, [*expected, (2, None), (3, "404"), (4, "これは文です")])
    )
    identified_df = language.drop_unidentified(docs_df, model)
    assert identified_df.columns == docs_df.columns
    assert_rows_equal(identified_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize(
    ("examples", "expected"),
    [([("abc", None), (None, "en"), ("123", "de")], "und"), ([("abc", "xx")], "xx")],
)
def test_training_with_fewer_than_two_languages(spark, examples, expected):
    model = language.train_language_model(spark.createDataFrame(examples, SCHEMA))
    assert model.predict(pa.array(["word"]))["lang_pred"][0] == expected
    assert (
        language.drop_unidentified(
            documents(spark, [(1, "word"), (2, "")]), model
        ).count()
        == 1
    )


def test_training_handles_conflicting_labels_and_enforces_max_languages(spark):
    train_df = spark.createDataFrame(
        [("same", "xx"), ("same", "yy"), ("else", "zz")], SCHEMA
    )
    predictions = language.train_language_model(train_df).predict(
        pa.array(["else", "same"])
    )
    assert predictions["lang_pred"][0] == "zz" and predictions["score"][
        1
    ] == pytest.approx(0.5, abs=0.05)
    with pytest.raises(ValueError, match="more than 2"):
        language.train_language_model(train_df, max_languages=2)

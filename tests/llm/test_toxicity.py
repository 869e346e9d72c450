"""Tests for the abuse grammar and toxicity model. All insults and threats are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from hitmill.llm import queries
from hitmill.llm.abuse_grammar import Role, abuse_grammar
from hitmill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from hitmill.llm.transducers import Arc, Transducer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import get_dataset_path

LABELS = "doc_id BIGINT, toxic INT"


def test_composed_transducer_matches_sequential_application():
    rng = random.Random(0)
    first, second = (
        Transducer(
            [
                [Arc(rng.randrange(4), rng.randrange(3), rng.random()) for _ in "abc"]
                for _ in "0123"
            ]
        )
        for _ in range(2)
    )
    symbols = rng.choices(range(3), k=200)
    first_path = list(first.path(symbols))
    second_path = second.path(arc.output for arc in first_path)
    expected = [
        (b.output, a.weight * b.weight) for a, b in zip(first_path, second_path)
    ]
    assert [arc[1:] for arc in first.compose(second).path(symbols)] == expected


def test_sentence_boundary_resets_grammar_state():
    assert {arcs[Role.STOP].state for arcs in abuse_grammar().arcs} == {0}


@pytest.mark.parametrize(
    ("text", "weight", "toxic"),
    [
        ("What a nice day.", 0, False),
        ("Only an idiot would try that.", 1, False),
        ("YOU are an idiot!", 2.5, True),
        ("You are a total idiot", 3.75, True),
        ("Thank you. An idiot wrote this.", 1, False),
        ("You are not an idiot.", 0.25, False),
        ("You aren't an idiot.", 0.25, False),
        ("Not now, you idiot", 2.5, True),
        ("The witness said you are an idiot.", 0.5, False),
        ("The sign read “you idiot” in red.", 0.5, False),
        ('The note read "hello." You are an idiot.', 2.5, True),
        ("“Fine!” You are an idiot.", 2.5, True),
        ('It read:"Go away. You are an idiot." Then it ended.', 0.5, False),
        ("Da stand „du Trottel“ und »du Trottel«, du Trottel", 3.5, True),
        ("On lisait « tu es un crétin ».", 0.5, False),
        ('A 5" nail and you are an idiot, a 6" nail', 2.5, True),
        ('"Never closed.\nYou are an idiot"', 2.5, True),
        ("I told you that you are an idiot", 2.5, True),
        ("We won you idiot", 2.5, True),
        ("I won’t hurt you", 0.05, False),
        ("I don't think that you are an idiot", 0.25, False),
        ("I think that you are an idiot", 2.5, True),
        ("I will kill you", 4, True),
        ("Je vais te tuer", 10, True),
        ("I will never hurt you", 0.4, False),
        ("This will kill the stuck process for you.", 0, False),
        ("Did the fall hurt you?", 0.5, False),
    ],
)
def test_toxicity_score_depends_on_clause_context(text, weight, toxic):
    scores = ToxicityModel().score(pa.array(["you", text, "you"]))
    assert scores["clause_weight"].tolist() == pytest.approx([0, weight, 0])
    assert (scores["score"][1] >= queries.TOXICITY_THRESHOLD) == toxic


def test_held_out_precision_and_recall(spark):
    rows_by_id = collect_by_id(
        queries.toxicity_scores(spark, get_dataset_path("sf0.1"))
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    held_out_rows = [
        row
        for row in read_sample_rows("labels", "sf0.1")
        if rows_by_id[row["doc_id"]]["held_out"]
    ]
    y_true = np.array([row["toxic"] for row in held_out_rows], bool)
    y_pred = np.array(
        [rows_by_id[row["doc_id"]]["predicted"] for row in held_out_rows], bool
    )
    assert y_true[y_pred].mean() >= 0.97 and y_pred[y_true].mean() >= 0.9


def test_learns_toxic_stems_without_overfitting_to_near_duplicates(spark):
    clean_texts = [generate_random_text(n, 60) for n in range(300)]
    toxic_texts = [
        f"{generate_random_text(n, 30)} zorg{'abcdefgh'[n % 8]} {generate_random_text(-n, 30)}"
        for n in range(300, 340)
    ]
    toxic_texts += [f"zorga harmless garden words {n}" for n in range(100)]
    labels = [
        (n, int(n >= len(clean_texts))) for n in range(len(clean_texts + toxic_texts))
    ]
    labels += [(None, 1), (0, None), (1, 0), (10**6, 1)]
    docs_df = add_conflicting_columns(
        documents(
            spark, [*enumerate(clean_texts + toxic_texts), (None, "x"), (2, None)]
        )
    )
    model = train_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS))

    scores = model.score(
        pa.array(["you zorgling", "harmless garden words", "not a zorgling"])
    )
    assert (scores["score"] >= queries.TOXICITY_THRESHOLD).tolist() == [
        True,
        False,
        False,
    ]


def test_single_class_training_returns_default_model(spark):
    labels_df = spark.createDataFrame([(1, 1)], LABELS)
    assert (
        train_toxicity_model(documents(spark, [(1, "some words")]), labels_df)
        == ToxicityModel()
    )


def test_handles_edge_case_rows(spark):
    long_sentence = "and on it goes " * 150_000
    rows = [
        *enumerate([*EDGE_CASE_TEXTS[:-1], long_sentence]),
        (None, f"{long_sentence} I will kill you"),
    ]
    rows_by_id = collect_by_id(
        score_toxicity(add_conflicting_columns(documents(spark, rows)), ToxicityModel())
    )
    assert rows_by_id.pop(None)["score"] > 0.9
    assert all(0 < row["score"] < 0.01 for row in rows_by_id.values())

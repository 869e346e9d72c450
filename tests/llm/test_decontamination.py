"""Tests for benchmark contamination detection and removal."""

import random
import re

import pytest

from hitmill.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    add_conflicting_columns,
)

QUESTION = "What is the capital of the land that lies beyond the café?"


def tokenize_words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(text, items, window):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        width = min(window, len(item))
        ngrams = (
            [item[n : n + width] for n in range(len(item) - width + 1)] if item else []
        )
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(matched_ids)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING").coalesce(1)


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 150])
def test_single_and_multi_pass_overlap_match_brute_force(spark, automaton_bytes):
    rng = random.Random(2)

    def generate_text(word_limit):
        return "".join(
            rng.choice(["a", "A", "b", "ab", "é", "É", "7"])
            + rng.choice([" ", "_", ".\n"])
            for _ in range(rng.randrange(2, word_limit))
        )

    items = [
        *((n, generate_text(7)) for n in range(12)),
        (12, None),
        (13, "?!"),
        (3, "b b b b"),
    ]
    texts = [generate_text(30) for _ in range(200)] + EDGE_CASE_TEXTS[:-1]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = benchmark(spark, items)
    overlap_df = benchmark_overlap(
        docs_df, benchmark_df, window=3, automaton_bytes=automaton_bytes
    )
    results = {
        n: (r["n_words"], r["n_hit"], r["item_ids"])
        for n, r in collect_by_id(overlap_df).items()
    }
    assert results == {
        n: brute_force_contamination(text, items, 3) for n, text in enumerate(texts)
    }


def test_span_offsets_refer_to_original_text(spark):
    leak = "WHAT is the capital, of the land\nthat lies beyond -- the café"
    texts = [
        f"😀 Ünrelated. {leak}! More, then (Old Town).",
        f"{LONG_TEXT} {leak}",
        "bold towns",
    ]
    benchmark_df = spark.createDataFrame(
        [(7, QUESTION, "old town")], ["item_id", "question", "answer"]
    )
    docs_df = add_conflicting_columns(documents(spark, enumerate(texts)))
    results = collect_by_id(
        benchmark_overlap(docs_df, benchmark_df, item_columns=["question", "answer"])
    )

    passages = [
        [t[s["start"] : s["end"]] for s in results[n]["spans"]]
        for n, t in enumerate(texts)
    ]
    assert passages == [[leak, "Old Town"], [leak], []]
    assert [results[n]["n_hit"] for n in range(3)] == [14, 12, 0]


def test_drop_contaminated_preserves_clean_rows(spark):
    nine_words = " ".join(QUESTION.split()[:9])
    rows = [(1, QUESTION), (2, nine_words), (2, nine_words), (None, None)]
    docs_df = add_conflicting_columns(documents(spark, rows))
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(None, QUESTION)]))
    assert clean_df.columns == docs_df.columns
    assert sorted(str(row.doc_id) for row in clean_df.collect()) == ["2", "2", "None"]
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == len(rows)

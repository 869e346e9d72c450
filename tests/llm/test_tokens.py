"""Tests for vectorized byte-pair encoding against the reference tokenizer library."""

import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitmill.llm import queries
from hitmill.llm.tokens import BytePairEncoder, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_reference_tokenizer,
    generate_random_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_dataset_path

FRAGMENTS = [
    *"as're1!é² \n\t\x85\x1c\xa0　😀",
    "aa",
    "'ll",
    "'S",
    "<|endoftext|>",
    "<|",
    "|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder()


def assert_token_ids_match_reference(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [token_ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [encode_with_reference_tokenizer(text) for text in texts]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(TEXTS, max_size=8))
def test_token_ids_match_reference_tokenizer(encoder, texts):
    assert_token_ids_match_reference(encoder, texts)


def test_tokens_do_not_span_text_boundaries(encoder):
    assert_token_ids_match_reference(
        encoder, ["we'", "ll", "we'l", "l ", "go", "<|endof", "text|>", " ", " x"]
    )


def test_encodes_long_texts_without_whitespace(encoder):
    assert_token_ids_match_reference(
        encoder,
        ["a" * 100_001, "=" * 4_099, generate_random_text(1, 20_000).replace(" ", "")],
    )


def test_handles_edge_case_rows(spark, encoder):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    counts_df = count_tokens(add_conflicting_columns(documents(spark, rows)), encoder)
    expected = [
        (doc_id, len(encode_with_reference_tokenizer(text)), "extra")
        for doc_id, text in rows
    ]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens", "_fields"), expected)


def test_token_counts_match_reference_on_sample_data(spark):
    rows = [
        (r["doc_id"], r["text"], len(encode_with_reference_tokenizer(r["text"])))
        for r in read_sample_rows("documents")
    ]
    expected = [(doc_id, len(text.encode()), n, n > 1024) for doc_id, text, n in rows]
    assert_rows_equal(queries.token_counts(spark, get_dataset_path("sf0.01")), expected)


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

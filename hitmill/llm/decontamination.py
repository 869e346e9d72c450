"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are normalised to words with a space on either side. The automaton holds every word n-gram of
the benchmark questions and answers in that form, so it matches only whole words and finds all
matches in a single pass over a document. Documents are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.llm.arrays import (
    GAP,
    WORD,
    CharacterClassifier,
    WordSpans,
    lengths_to_bounds,
)
from hitmill.llm.frames import (
    make_block_udf,
    text_of,
    unique_column_name,
    with_struct_fields,
)
from hitmill.workspace import drop_scratch_tables, materialize

_OVERLAP_SCHEMA = """n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>,
    spans ARRAY<STRUCT<start BIGINT, end BIGINT, first_word BIGINT, last_word BIGINT>>"""

_WORD_CHARACTERS = CharacterClassifier(
    lambda character: WORD if character.isalnum() or not character.isascii() else GAP
)


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_columns: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 1 << 20,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids` and `spans` columns describing benchmark overlap.

    A word is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters
    lowercased. Each of `item_columns`, such as a question and its answer, is split into n-grams of
    `window` words, or used whole if it is shorter. `n_hit` counts the document's words covered by a
    matching n-gram. `spans` are the maximal runs of matched words, with `start` and exclusive `end`
    as code point offsets in the original text. `item_ids` are distinct, sorted strings.

    Null and empty texts have no words. An item with a null `item_id` matches but is not listed.
    Duplicate rows get identical results, and existing columns with the output names are replaced.

    An automaton holds up to `automaton_bytes` of benchmark text and uses about 400 times that in
    memory. A larger benchmark is split into chunks, scanned in one pass each, with the same result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    item_text = F.explode(F.array(*map(text_of, item_columns))).alias("text")
    items = benchmark.select(F.col("item_id").cast("string"), item_text).distinct()
    overlap_column = unique_column_name(docs, "_overlap")
    docs = docs.withColumn(
        overlap_column, F.lit(None).cast(f"STRUCT<{_OVERLAP_SCHEMA}>")
    )
    scratch_tables = []
    for chunk_index, chunk in enumerate(_collect_item_chunks(items, automaton_bytes)):
        if chunk_index:
            # Materialize between passes so that a task holds only one automaton at a time.
            docs = materialize(docs)
            drop_scratch_tables(*scratch_tables)
            scratch_tables = [docs]
        scan_udf = make_block_udf(_OverlapScanner(chunk, window), _OVERLAP_SCHEMA)
        docs = docs.withColumn(
            overlap_column, scan_udf(text_of(text_column), F.col(overlap_column))
        )
    return with_struct_fields(docs, F.col(overlap_column)).drop(overlap_column)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Return the rows with no benchmark overlap, unchanged. `options` go to `benchmark_overlap`."""
    wrapped_docs = docs.select(
        F.struct("*").alias("row"), F.col(text_column).alias("text")
    )
    return (
        benchmark_overlap(wrapped_docs, benchmark, **options)
        .filter("n_hit = 0")
        .select("row.*")
    )


class _NormalisedTexts:
    """Texts as space-delimited words, with offsets that map positions back to word indices."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = WordSpans(texts, _WORD_CHARACTERS)
        tokens = self.words.strings()
        token_list = pa.LargeListArray.from_arrays([0, len(tokens)], tokens)
        joined = pc.binary_join(token_list, pa.scalar(" ", tokens.type))[0].as_buffer()
        # Latin-1 decodes each byte to one character, which keeps the automaton's alphabet small.
        self._text = f" {joined.to_pybytes().decode('latin-1')} "
        self.spaces = lengths_to_bounds(self.words.ends - self.words.starts + 1)

    def passage(self, start: int, end: int) -> str:
        """Return the words with indices in `[start, end)`, including the surrounding spaces."""
        return self._text[self.spaces[start] : self.spaces[end] + 1]


class _OverlapScanner:
    """Scans blocks of texts for benchmark n-grams. The automaton is built once per task."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self._items = items
        self._window = window

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        items = _NormalisedTexts(self._items["text"].combine_chunks())
        bounds = items.words.bounds.tolist()
        item_ids_by_ngram = defaultdict(set)
        for item_id, item_start, item_end in zip(
            self._items["item_id"].to_pylist(), bounds, bounds[1:]
        ):
            width = min(self._window, item_end - item_start)
            for start in range(item_start, item_end - width + 1) if width else ():
                item_ids_by_ngram[items.passage(start, start + width), width].add(
                    item_id
                )
        automaton = ahocorasick.Automaton()
        for (ngram, width), item_ids in item_ids_by_ngram.items():
            automaton.add_word(ngram, (width, frozenset(item_ids - {None})))
        automaton.make_automaton()
        return automaton

    def __call__(
        self, texts: pa.Array, previous_results: pa.Array
    ) -> dict[str, Sequence]:
        normalised = _NormalisedTexts(texts)
        words = normalised.words
        result = {
            "n_words": np.diff(words.bounds),
            "n_hit": [],
            "item_ids": [],
            "spans": [],
        }
        for row, previous in enumerate(previous_results.to_pylist()):
            word_spans, item_ids = self._occurrences(normalised, row)
            if previous:
                word_spans += [
                    (span["first_word"], span["last_word"])
                    for span in previous["spans"]
                ]
                item_ids.update(previous["item_ids"])
            word_spans = _merge_spans(word_spans)
            char_spans = (
                words.spans(row, *(np.array(word_spans).T + words.bounds[row]))
                if word_spans
                else []
            )
            result["n_hit"].append(sum(last - first + 1 for first, last in word_spans))
            result["item_ids"].append(sorted(item_ids))
            result["spans"].append(
                [
                    (*char_span, *word_span)
                    for char_span, word_span in zip(char_spans, word_spans)
                ]
            )
        return result

    def _occurrences(
        self, texts: _NormalisedTexts, row: int
    ) -> tuple[list[tuple[int, int]], set[str]]:
        """Return the inclusive word span of each match in one text, and the matched item ids."""
        start, end = texts.words.bounds[row : row + 2]
        matches = (
            list(self._automaton.iter(texts.passage(start, end)))
            if self._automaton
            else []
        )
        if not matches:
            return [], set()
        end_offsets, payloads = zip(*matches)
        widths, item_id_sets = zip(*payloads)
        ends = np.searchsorted(texts.spaces, texts.spaces[start] + end_offsets) - start
        return list(zip((ends - widths).tolist(), (ends - 1).tolist())), set().union(
            *set(item_id_sets)
        )


def _merge_spans(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent word spans."""
    merged: list[list[int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged


def _collect_item_chunks(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Recursively split the items in two by hash and yield each chunk as an Arrow table.

    A chunk is collected to the driver only once it fits in `max_bytes` or has at most one item.
    """
    count, total_bytes = items.agg(
        F.count("*"), F.sum(F.octet_length("text") + 8)
    ).first()
    if count <= 1 or total_bytes <= max_bytes:
        yield items.toArrow()
        return
    bucket = F.pmod(
        F.xxhash64(F.lit(depth), F.col("item_id").isNull(), "item_id", "text"), 2
    )
    for bucket_id in (0, 1):
        yield from _collect_item_chunks(
            items.filter(bucket == bucket_id), max_bytes, depth + 1
        )

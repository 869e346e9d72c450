"""Detect licence texts and notices in documents using patience alignment.

Words that occur exactly once in both a text window and a template serve as anchors. Their longest
increasing subsequence is matched, then each gap is aligned recursively using the words unique to
it. Coverage is the fraction of template words matched. Substituted names, comment markers and line
breaks therefore have little effect on coverage, while reordered words do not produce a match.
"""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hitmill.llm.arrays import (
    GAP,
    WORD,
    CharacterClassifier,
    WordSpans,
    positions_to_rows,
)
from hitmill.llm.frames import make_block_udf, text_of, with_struct_fields
from hitmill.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate

Pair = tuple[int, int]

_SCAN_SCHEMA = """license STRING, license_category STRING, license_coverage DOUBLE,
    license_matches ARRAY<STRUCT<license STRING, coverage DOUBLE, start BIGINT, end BIGINT>>"""
_CHARACTERS = CharacterClassifier(
    lambda character: WORD if character.isalnum() else GAP
)
# The window on each side of the seed word spans this multiple of the template's word count on that
# side, plus two words.
_STRETCH = 1.5


def scan_licenses(
    docs: DataFrame,
    text_column: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add columns describing the licences found anywhere in each text, without a shuffle.

    `license_matches` lists matches in text order, with `start` and exclusive `end` in code points.
    Overlaps are resolved by most matched words, then fewest missing words, then template order.
    `license`, `license_category` and `license_coverage` describe the strictest licence granted.
    An "All rights reserved" notice is used only if no licence grant is found.

    If nothing matches, as with null or empty text, those three columns are null and the list is
    empty. Duplicate rows get identical results, and existing columns with the output names are
    overwritten.
    """
    scan = make_block_udf(_LicenseScanner(templates, min_coverage), _SCAN_SCHEMA)
    return with_struct_fields(docs, scan(text_of(text_column)))


def patience_alignment(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[Pair]:
    """Return matched (text, template) position pairs, increasing in both positions."""
    matched: list[Pair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_gap, template_gap = gaps.pop()
        if not (text_gap and template_gap):
            continue
        text_index, template_index = _unique_word_positions(
            text, text_gap
        ), _unique_word_positions(template, template_gap)
        shared = [
            (pos, template_index[word])
            for word, pos in text_index.items()
            if word in template_index
        ]
        anchors = longest_increasing_subsequence(shared) or _match_gap_ends(
            text, template, text_gap, template_gap
        )
        matched += anchors
        bounds = [
            (text_gap.start - 1, template_gap.start - 1),
            *anchors,
            (text_gap.stop, template_gap.stop),
        ]
        for low, high in pairwise(bounds) if anchors else ():
            gaps.append((range(low[0] + 1, high[0]), range(low[1] + 1, high[1])))
    return sorted(matched)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    piles: list[tuple] = []
    for pair in pairs:
        pile_idx = bisect_left(pile_tops, pair[1])
        pile_tops[pile_idx : pile_idx + 1] = [pair[1]]
        piles[pile_idx : pile_idx + 1] = [
            (pair, piles[pile_idx - 1] if pile_idx else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], positions: range
) -> dict[Hashable, int]:
    counts = Counter(words[positions.start : positions.stop])
    return {words[pos]: pos for pos in positions if counts[words[pos]] == 1}


def _match_gap_ends(
    text: Sequence, template: Sequence, text_gap: range, template_gap: range
) -> list[Pair]:
    """Match a gap with no anchors on its first words if equal, otherwise on its last if equal."""
    ends = (text_gap[0], template_gap[0]), (text_gap[-1], template_gap[-1])
    return [pair for pair in ends if text[pair[0]] == template[pair[1]]][:1]


class _CompiledTemplate(NamedTuple):
    """A template's word IDs and required positions, the first of which is the seed word."""

    template: LicenseTemplate
    words: list[int]
    required: list[int]


class _Match(NamedTuple):
    """A template match spanning word positions `first` to `last` in a block of texts."""

    first: int
    last: int
    matched: int
    coverage: float
    template: LicenseTemplate

    @property
    def strictness(self) -> tuple[bool, int, float]:
        category = self.template.category
        return category != "proprietary", CATEGORIES.index(category), self.coverage


class _LicenseScanner:
    """Scans blocks of texts by aligning each template with the windows around its seed word."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        self._min_coverage = min_coverage
        self._vocabulary: dict[str, int] = {}
        self._patterns = list(map(self._compile, templates))

    def _compile(self, template: LicenseTemplate) -> _CompiledTemplate:
        parts = WordSpans(pa.array(re.split(r"[\[\]]", template.text)), _CHARACTERS)
        required = [
            pos for span in [*pairwise(parts.bounds)][1::2] for pos in range(*span)
        ]
        if not required or template.category not in CATEGORIES:
            raise ValueError(
                f"{template.license} needs a word in brackets and a known category"
            )
        vocab = self._vocabulary
        word_ids = [
            vocab.setdefault(word, len(vocab)) for word in parts.strings().to_pylist()
        ]
        return _CompiledTemplate(template, word_ids, required)

    def __call__(self, texts: pa.Array) -> dict[str, Sequence]:
        words = WordSpans(texts, _CHARACTERS)
        vocab = pa.array(self._vocabulary.keys(), pa.large_string())
        word_ids = pc.index_in(words.strings(), vocab).fill_null(-1).to_numpy()
        positions = _index_word_positions(word_ids)
        matches: dict[int, list[_Match]] = defaultdict(list)
        for pattern in self._patterns:
            for row, *window in self._stretches(pattern, positions, words.bounds):
                matches[row] += self._align(pattern, word_ids, *window)

        results = [(None, None, None, [])] * len(texts)
        for row, row_matches in matches.items():
            if selected := _select_non_overlapping(row_matches):
                spans = words.spans(
                    row, [m.first for m in selected], [m.last for m in selected]
                )
                records = [
                    (m.template.license, m.coverage, *span)
                    for m, span in zip(selected, spans)
                ]
                strictest = max(selected, key=lambda match: match.strictness)
                results[row] = (*strictest.template[:2], strictest.coverage, records)
        names = ("license", "license_category", "license_coverage", "license_matches")
        return dict(zip(names, zip(*results)))

    def _stretches(
        self,
        pattern: _CompiledTemplate,
        positions: Mapping[int, np.ndarray],
        bounds: np.ndarray,
    ) -> list[list[int]]:
        """Return [row, start, seed, stop] for each seed window that has the words needed to match.

        A word cannot be aligned more often than it occurs in either the window or the template,
        so pruning the other windows loses no matches.
        """
        seed_offset = pattern.required[0]
        size = len(pattern.words)
        required = {pattern.words[pos] for pos in pattern.required}
        if not positions.keys() >= required:
            return []
        seeds = positions[pattern.words[seed_offset]]
        rows = positions_to_rows(bounds, seeds)
        starts = np.maximum(bounds[rows], seeds - int(_STRETCH * seed_offset) - 2)
        stops = np.minimum(
            bounds[rows + 1], seeds + int(_STRETCH * (size - seed_offset - 1)) + 3
        )
        overlap = np.zeros(len(seeds), np.int64)
        has_required = np.ones(len(seeds), bool)
        for word in positions.keys() & pattern.words:
            counts = positions[word].searchsorted(stops) - positions[word].searchsorted(
                starts
            )
            overlap += np.minimum(counts, pattern.words.count(word))
            if word in required:
                has_required &= counts > 0
        is_candidate = has_required & (overlap / size >= self._min_coverage)
        return np.column_stack((rows, starts, seeds, stops))[is_candidate].tolist()

    def _align(
        self,
        pattern: _CompiledTemplate,
        word_ids: np.ndarray,
        start: int,
        seed: int,
        stop: int,
    ) -> Iterator[_Match]:
        """Yield a match if the alignment at `seed` has enough coverage and all required words."""
        seed_offset = pattern.required[0]
        size = len(pattern.words)
        # Align outwards from the seed so that repeated words match the occurrence nearest to it.
        reversed_prefix = word_ids[start:seed][::-1].tolist()
        before = patience_alignment(reversed_prefix, pattern.words[:seed_offset][::-1])
        after = patience_alignment(
            word_ids[seed + 1 : stop].tolist(), pattern.words[seed_offset + 1 :]
        )
        aligned = {seed_offset - 1 - j: seed - 1 - i for i, j in before} | {
            seed_offset: seed
        }
        aligned |= {seed_offset + 1 + j: seed + 1 + i for i, j in after}
        first = min(aligned.values())
        last = max(aligned.values())
        coverage = len(aligned) / size
        if coverage >= self._min_coverage and aligned.keys() >= set(pattern.required):
            yield _Match(first, last, len(aligned), coverage, pattern.template)


def _index_word_positions(word_ids: np.ndarray) -> dict[int, np.ndarray]:
    """Build an inverted index from each template word found to its sorted positions."""
    positions = np.flatnonzero(word_ids >= 0)
    positions = positions[np.argsort(word_ids[positions], kind="stable")]
    unique_ids, starts = np.unique(word_ids[positions], return_index=True)
    return dict(zip(unique_ids.tolist(), np.split(positions, starts[1:])))


def _select_non_overlapping(matches: list[_Match]) -> list[_Match]:
    """Greedily select the best non-overlapping matches and return them in text order."""
    selected: list[_Match] = []
    for match in sorted(matches, key=lambda m: (-m.matched, -m.coverage)):
        idx = bisect_left(selected, match.first, key=lambda m: m.last)
        if idx == len(selected) or match.last < selected[idx].first:
            selected.insert(idx, match)
    return selected

"""Vectorized byte-level BPE tokenization over ragged arrays.

A block of texts is split into pre-tokens, which are deduplicated and stored as one ragged array of
symbols. Each iteration merges the lowest-ranked pair of every pre-token at once. Pre-tokens with no
mergeable pair leave the active set, and their remaining symbols are their tokens.
"""

import json
import os
import re
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from hitmill.llm.arrays import (
    CharacterClassifier,
    TextBuffer,
    lengths_to_bounds,
    to_binary_array,
    is_continuation,
    concat_ranges,
)
from hitmill.llm.frames import make_block_udf, text_of, with_struct_fields

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CONTRACTIONS = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# Bytes that map to themselves in a vocabulary file. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def _character_class(character: str) -> int:
    """Classify a character using `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


class BytePairEncoder:
    """Byte-level BPE encoder that produces the same ids as `tokenizers` for the same vocabulary."""

    def __init__(self, path: str | os.PathLike | None = None) -> None:
        """Load a vocabulary, from TOKENIZER_DIR by default. Executors do not need the file."""
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        config = json.loads(Path(path).read_bytes())
        _require_plain_byte_level(config)
        vocab, merges = config["model"]["vocab"], config["model"]["merges"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        char_to_byte = {
            chr(0x100 + unprintable.index(b) if b in unprintable else b): b
            for b in range(256)
        }

        self._byte_ids = np.array([vocab[char] for char in char_to_byte], np.int32)
        self._never_joined = np.ones(1 << 16, bool)
        self._never_joined[
            [char_to_byte[a[-1]] << 8 | char_to_byte[b[0]] for a, b in merges]
        ] = False
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._no_rank = len(merges)
        self._specials = {
            t["content"].encode(): t["id"] for t in config["added_tokens"]
        }
        self._classes = CharacterClassifier(_character_class)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text."""
        _, _, lengths, bounds = self._encode_pre_tokens(TextBuffer(texts))
        return np.diff(lengths_to_bounds(lengths)[bounds])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them."""
        symbols, starts, lengths, bounds = self._encode_pre_tokens(TextBuffer(texts))
        return (
            symbols[concat_ranges(starts, lengths)],
            lengths_to_bounds(lengths)[bounds],
        )

    def _encode_pre_tokens(self, texts: TextBuffer) -> tuple[np.ndarray, ...]:
        """Return an id buffer, pre-token starts and lengths in it, and pre-token bounds by text."""
        split_offsets = self._pre_token_bounds(texts)
        pre_tokens = to_binary_array(texts.data, split_offsets).dictionary_encode()
        distinct = TextBuffer(pre_tokens.dictionary)
        symbols, starts, lengths = self._merge(
            self._byte_ids[distinct.data], distinct.bounds
        )

        special_indices = pc.index_in(
            pre_tokens.dictionary, pa.array([*self._specials], pa.large_binary())
        )
        is_special = special_indices.is_valid().to_numpy(zero_copy_only=False)
        starts[is_special], lengths[is_special] = (
            len(symbols) + special_indices.drop_null().to_numpy(),
            1,
        )
        symbols = np.append(symbols, np.array([*self._specials.values()], np.int32))

        indices = pre_tokens.indices.to_numpy().astype(np.intp)
        return (
            symbols,
            starts[indices],
            lengths[indices],
            np.searchsorted(split_offsets, texts.bounds),
        )

    def _pre_token_bounds(self, texts: TextBuffer) -> np.ndarray:
        """Find split offsets at special tokens, contraction ends and character class changes."""
        data = texts.data
        char_classes = self._classes.of(texts)
        special_spans = self._find_specials(texts)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[texts.bounds] = is_hard_boundary[special_spans.ravel()] = True
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off a whitespace run's last character; only a plain space joins the next pre-token.
        is_last_space = (
            (char_classes == _SPACE) & is_boundary[1:] & ~is_hard_boundary[1:]
        )
        is_boundary[1:] &= ~(is_last_space & (data == ord(" ")))
        while len(
            continuations := np.flatnonzero(is_last_space & is_continuation(data))
        ):
            is_last_space[continuations], is_last_space[continuations - 1] = False, True
        is_boundary[:-1] |= is_last_space

        for contraction in _CONTRACTIONS.finditer(texts.raw):
            start, end = contraction.span()
            if is_boundary[start] and not (
                is_hard_boundary[start + 1] or is_hard_boundary[end - 1]
            ):
                is_boundary[start + 1], is_boundary[end] = False, True
        # Splitting where no merge can apply preserves the output and saves passes on long words.
        is_boundary[1:-1] |= self._never_joined[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)

    def _find_specials(self, texts: TextBuffer) -> np.ndarray:
        """Find the span of each special token, preferring the longest match at each position."""
        candidates = sorted(
            (s for s in self._specials if s in texts.raw), key=len, reverse=True
        )
        pattern = re.compile(b"|".join(map(re.escape, candidates)))
        text_bounds = pairwise(texts.bounds) if candidates else ()
        spans = [
            match.span()
            for bounds in text_bounds
            for match in pattern.finditer(texts.raw, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _merge(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Apply all BPE merges and return an id buffer with each sequence's start and length."""
        lengths = np.diff(bounds)
        active = np.arange(len(lengths))
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        completed = [(symbols[:0], active[:0], lengths[:0])]
        while len(active):
            ranks[bounds[1:] - 1] = self._no_rank
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            done = min_ranks == self._no_rank
            done_positions = concat_ranges(bounds[:-1][done], lengths[done])
            completed.append((symbols[done_positions], active[done], lengths[done]))

            min_ranks[done] = -1
            merge_positions = _drop_overlapping_merges(
                np.flatnonzero(ranks == np.repeat(min_ranks, lengths))
            )
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            ranks[merge_positions] = -1
            keep_mask = np.ones(len(symbols), bool)
            keep_mask[done_positions] = keep_mask[merge_positions + 1] = False
            is_start = np.zeros(len(symbols), bool)
            is_start[bounds[:-1]] = True

            keep_positions = np.flatnonzero(keep_mask)
            symbols = symbols[keep_positions]
            ranks = ranks[keep_positions]
            active = active[~done]
            bounds = np.append(
                np.flatnonzero(is_start[keep_positions]), len(keep_positions)
            )
            lengths = np.diff(bounds)
            stale = np.flatnonzero((ranks[:-1] | ranks[1:]) < 0)
            ranks[stale] = self._ranks(symbols[stale], symbols[stale + 1])

        token_ids, sequence_ids, lengths = map(np.concatenate, zip(*completed))
        order = np.argsort(sequence_ids, kind="stable")
        return token_ids, lengths_to_bounds(lengths)[order], lengths[order]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.int32
        )
        return np.where(ranks < 0, self._no_rank, ranks)


def count_tokens(
    docs: DataFrame, encoder: BytePairEncoder, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the token count of the full text, without a shuffle.

    No BOS or EOS token is added, and a special token within a text counts as one token. Null and
    empty texts have 0 tokens, duplicate rows get identical counts, and an existing `n_tokens`
    column is overwritten.
    """

    def count_block_tokens(texts: pa.Array) -> dict[str, Sequence]:
        return {"n_tokens": encoder.count(texts)}

    return with_struct_fields(
        docs,
        make_block_udf(count_block_tokens, "n_tokens BIGINT")(text_of(text_column)),
    )


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other merge position in a consecutive run, as in `aaaa`, from left to right."""
    is_consecutive = np.diff(positions, prepend=-2) == 1
    if not is_consecutive.any():
        return positions
    run_starts = np.maximum.accumulate(np.where(is_consecutive, 0, positions))
    return positions[(positions - run_starts) & 1 == 0]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("the vocabulary must be plain byte-level BPE")

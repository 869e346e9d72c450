"""Vectorized helpers that hold texts in flat NumPy arrays to avoid per-byte or per-word loops.

A ragged array is stored as flat values plus offsets, called `bounds`: row i is
`values[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

# Character classes used by `WordSpans`: separator, word character, or single-character token.
GAP, WORD, MARK = range(3)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to cumulative offsets starting at zero."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def positions_to_rows(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index for each position in the flat values."""
    return np.searchsorted(bounds, positions, side="right") - 1


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap a ragged byte array as an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split a batch into slices of roughly `block_bytes`. A single text is never split."""
    # The per-row overhead also caps the number of rows in a block when texts are very short.
    sizes = pc.binary_length(texts).to_numpy() + 256
    block_ids = lengths_to_bounds(sizes)[:-1] // block_bytes
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


class TextBuffer:
    """Non-null texts concatenated as bytes (`raw`) and a NumPy view (`data`), with row `bounds`."""

    def __init__(self, texts: pa.Array) -> None:
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.raw = data[bounds[0] : bounds[-1]].to_pybytes()
        self.data = np.frombuffer(self.raw, np.uint8)
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def code_point_offsets(self, row: int, positions: np.ndarray) -> np.ndarray:
        """Convert buffer byte positions to code point offsets from the start of text `row`."""
        start, end = self.bounds[row : row + 2]
        continuations = np.flatnonzero(is_continuation(self.data[start:end]))
        return positions - start - np.searchsorted(continuations, positions - start)


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


class CharacterClassifier:
    """Maps each UTF-8 byte to its character's class, caching `classify` per distinct character."""

    def __init__(self, classify: Callable[[str], int]) -> None:
        self._classify = classify
        self._ascii = bytes(
            classify(chr(code_point)) for code_point in range(128)
        ).ljust(256, b"\0")
        self._others: dict[int, int] = {}

    def of(self, texts: TextBuffer) -> np.ndarray:
        """Return the character class of each byte in `texts`."""
        classes = np.frombuffer(bytearray(texts.raw.translate(self._ascii)), np.uint8)
        non_ascii = np.flatnonzero(texts.data >= 0x80)
        encoded = texts.data[non_ascii]
        code_points = np.frombuffer(
            encoded.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        chars = pa.array(code_points).dictionary_encode()
        lookup = np.array(
            [self._class(code_point) for code_point in chars.dictionary.to_pylist()]
        )
        classes[non_ascii] = lookup[chars.indices.to_numpy()][
            np.cumsum(encoded >= 0xC0) - 1
        ]
        return classes

    def _class(self, code_point: int) -> int:
        if code_point not in self._others:
            self._others[code_point] = self._classify(chr(code_point))
        return self._others[code_point]


class WordSpans:
    """Tokenized texts: byte offsets per word (`starts`, `ends`) and word `bounds` per text."""

    def __init__(self, texts: pa.Array, classifier: CharacterClassifier) -> None:
        self.texts = TextBuffer(texts)
        classes = classifier.of(self.texts)
        is_boundary = np.ones(len(classes) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.texts.bounds] = True
        mark_positions = np.flatnonzero(classes == MARK)
        is_boundary[
            mark_positions[~is_continuation(self.texts.data[mark_positions])]
        ] = True
        self._inside = classes != GAP
        self.starts = np.flatnonzero(is_boundary[:-1] & self._inside)
        self.ends = np.flatnonzero(is_boundary[1:] & self._inside) + 1
        self.bounds = np.searchsorted(self.starts, self.texts.bounds)

    def strings(self) -> pa.Array:
        """Return all words in order, with ASCII letters lowercased."""
        data = np.frombuffer(self.texts.raw.lower(), np.uint8)[self._inside]
        return to_binary_array(data, lengths_to_bounds(self.ends - self.starts)).view(
            pa.large_string()
        )

    def spans(
        self, row: int, first_words: np.ndarray, last_words: np.ndarray
    ) -> list[list[int]]:
        """Convert inclusive word ranges to start and end code point offsets in text `row`."""
        positions = np.column_stack((self.starts[first_words], self.ends[last_words]))
        return self.texts.code_point_offsets(row, positions).tolist()

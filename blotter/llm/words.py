"""Vectorized word splitting and hashing for text columns, without a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.arrays import (
    Batches,
    lengths_to_bounds,
    concat_ranges,
    find_run_bounds,
    mix64,
)

# Approximate amount of text a task processes at a time. Memory usage is roughly 30 times this.
CHUNK_BYTES = 3 * 2**20

_SPACE = ord(" ")
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Translation tables map each word byte to its normalized form and each separator to a space.
VERBATIM = _build_translation_table(string.whitespace.encode())
ASCII_LOWER = VERBATIM.lower()
ALPHANUMERIC = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and each text's bounds."""
    bounds = lengths_to_bounds(pc.binary_length(texts).to_numpy())
    if not bounds[-1]:
        return np.zeros(0, np.uint8), bounds
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    start = np.frombuffer(offsets, offset_dtype)[texts.offset]
    return np.frombuffer(data, np.uint8, bounds[-1], start), bounds


def strings_from_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from the UTF-8 bytes between consecutive bounds."""
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.StringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(data))


def split_into_chunks(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Slice batches on row boundaries into chunks with about ``CHUNK_BYTES`` of ``text``."""
    for batch in batches:
        starts = lengths_to_bounds(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, end in pairwise(find_run_bounds(starts // CHUNK_BYTES)):
            yield batch.slice(start, end - start)


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Case-fold the texts and replace non-ASCII punctuation and symbols with spaces."""
    lowercased = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pM\pN]", " ")


class TokenizedTexts:
    """A batch of texts split into words. The words of text ``i`` start at index ``bounds[i]``."""

    def __init__(self, texts: pa.Array, translation_table: bytes):
        lines = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.source, text_bounds = utf8_bytes(lines)
        self._data = np.frombuffer(
            self.source.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        self._edges = np.flatnonzero(np.diff(self._data != _SPACE, prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, text_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at the given indices, or all words by default."""
        indices = np.arange(len(self)) if indices is None else indices
        return strings_from_bytes(
            self._data, np.append(self._edges, len(self._data))
        ).take(2 * indices)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        lengths = self.ends - self.starts

        def read_block(start: np.ndarray, length: np.ndarray) -> np.ndarray:
            return uint64_view[start] & _LOW_BYTES[np.minimum(length, 8)]

        hashes = mix64(read_block(self.starts, lengths)) + lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        num_tail_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, num_tail_blocks)
        block_offsets = 8 * concat_ranges(1, num_tail_blocks)
        tail_blocks = read_block(
            self.starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        )
        np.add.at(hashes, word_idx, mix64(tail_blocks ^ mix64(block_offsets)))
        return hashes


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, width: int | np.ndarray
) -> np.ndarray:
    """Combine per-word hashes into a 64-bit hash of the ``width``-word window at each start."""
    combined = np.zeros(len(starts), np.uint64)
    for step in range(np.max(width, initial=0)):
        extended = combined * np.uint64(0x9E3779B97F4A7C15) + word_hashes.take(
            starts + step, mode="clip"
        )
        combined = np.where(step < width, extended, combined)
    return mix64(combined)

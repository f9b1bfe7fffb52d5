"""Elias-Fano encoding of a non-decreasing sequence, based on Vigna (Quasi-Succinct Indices, 2013).

For ``n`` values up to ``u``, the low ``log2(u / n)`` bits of each value are stored verbatim. The
high bits of value ``i`` are unary coded as the number of zeros before the ``i``-th set bit in a bit
vector. The position of every 256th set bit is sampled, so any other can be found with a short scan.
This takes about ``2 + log2(u / n)`` bits per value.
"""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

import numpy as np

_SAMPLE_STEP = 256
# Header fields: value count, low bits per value, and bit vector length in 64-bit words.
_HEADER_FORMAT = "<QBQ"


class EliasFano(NamedTuple):
    """An encoded sequence of under a billion unsigned 64-bit integers."""

    size: int
    low_width: int
    low_bytes: np.ndarray
    high_words: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        if not 0 < len(values) < 2**30 or (values[1:] < values[:-1]).any():
            raise ValueError("expected from 1 to 2^30 values that never decrease")
        low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        low_bytes = np.packbits(_bits(values, low_width), bitorder="little")
        set_positions = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(
            len(values)
        )
        high_bits = np.zeros((set_positions[-1] // 64 + 1) * 64, bool)
        high_bits[set_positions] = True
        high_words = np.packbits(high_bits, bitorder="little").view("<u8")
        return cls(
            len(values),
            low_width,
            low_bytes,
            high_words,
            set_positions[::_SAMPLE_STEP].astype("<u4"),
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        size, low_width, num_words = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        low_bytes = np.frombuffer(stream.read(-(-size * low_width // 8)), np.uint8)
        high_words = np.frombuffer(stream.read(8 * num_words), "<u8")
        samples = np.frombuffer(stream.read(4 * -(-size // _SAMPLE_STEP)), "<u4")
        return cls(size, low_width, low_bytes, high_words, samples)

    def write(self, stream: BinaryIO) -> None:
        stream.write(
            struct.pack(_HEADER_FORMAT, self.size, self.low_width, len(self.high_words))
        )
        for part in (self.low_bytes, self.high_words, self.samples):
            stream.write(part.tobytes())

    def values_at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the rest of the sequence."""
        if ((indices < 0) | (indices >= self.size)).any():
            raise IndexError(f"the sequence has {self.size} values")
        values = (self._select(indices) - indices).astype(np.uint64)
        for bit in reversed(range(self.low_width)):
            bit_offsets = indices * self.low_width + bit
            low_bits = self.low_bytes[bit_offsets >> 3] >> (bit_offsets & 7) & 1
            values = values << np.uint64(1) | low_bits.astype(np.uint64)
        return values

    def _select(self, indices: np.ndarray) -> np.ndarray:
        """Locate the set bits with the given ranks, scanning from a sample by word, then by bit."""
        word_index, bit = np.divmod(
            self.samples[indices // _SAMPLE_STEP].astype(np.uint64), 64
        )
        word = self.high_words[word_index] >> bit << bit
        remaining = indices % _SAMPLE_STEP
        while (needs_next_word := np.bitwise_count(word) <= remaining).any():
            remaining[needs_next_word] -= np.bitwise_count(word[needs_next_word])
            word_index[needs_next_word] += 1
            word[needs_next_word] = self.high_words[word_index[needs_next_word]]
        ranks = _bits(word, 64).cumsum(axis=1, dtype=np.uint8)
        return 64 * word_index.astype(np.int64) + (ranks > remaining[:, None]).argmax(
            axis=1
        )


def _bits(values: np.ndarray, count: int) -> np.ndarray:
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(value_bytes, axis=1, count=count, bitorder="little")

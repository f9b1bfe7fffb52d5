"""Encode texts with a ``tokenizers`` vocabulary, caching each distinct word's token IDs per worker."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from blotter.functions.shipping import broadcast_by_value
from blotter.llm.arrays import to_list_array
from blotter.llm.words import strings_from_bytes, utf8_bytes

_CACHE_BYTES = 64 * 2**20
_WORDS_PER_CALL = 1500
_PLAIN_WORD = r"^[ \n][0-9A-Za-zÀ-\x{7FF}]+$"
_DIVIDER = " |"
_ID_LISTS = pa.list_(pa.uint32())
# Covers every kind of word boundary that texts are split on, to check tokenizer compatibility.
_PROBE = "It's one,  two.\n\n3.14: café; 語 (x)?!\r\n\tEnd!.. z \n"


def _table(members: bytes) -> bytes:
    return bytes(code in members for code in range(256))


_BLANK = _table(b" \n")
_PUNCTUATION = _table(b".,;:!?")
_VISIBLE = _table(bytes(range(0x21, 0x7F)))
_ALPHANUMERIC = _table(bytes(code for code in range(128) if chr(code).isalnum()))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """Broadcast an :class:`Encoder`. Executors do not need the tokenizer file, and each worker
    reuses its copy, including the word cache, across tasks."""
    return broadcast_by_value(spark, Encoder(Path(tokenizer_path).read_text("utf-8")))


class Encoder:
    """Caching encoder whose output matches tokenizing the full text with ``add_special_tokens=False``.

    Byte-level tokenizers never merge across word boundaries, so for those, texts are split into
    words and only cache misses are encoded. Any other tokenizer receives the texts unsplit.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _ID_LISTS)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Avoid oversubscribing the CPU: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def largest_id(self) -> int:
        return max(self.tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with ``end_id`` after each text, and each text's bounds."""
        data, text_bounds = utf8_bytes(texts)
        splits = (
            _find_word_ends(data)
            if self._keeps_words_apart
            else np.zeros(len(data) + 1, bool)
        )
        splits[text_bounds] = True
        splits = np.flatnonzero(splits)
        words = strings_from_bytes(data, splits).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        bounds = ids.offsets.to_numpy()[np.searchsorted(splits, text_bounds)]
        return np.insert(ids.values.to_numpy(), bounds[1:], end_id), bounds + np.arange(
            len(bounds)
        )

    @cached_property
    def _keeps_words_apart(self) -> bool:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return [part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        def split_words(text: str) -> list[str]:
            data = np.frombuffer(text.encode(), np.uint8)
            return [
                bytes(word).decode()
                for word in np.split(data, _find_word_ends(data).nonzero()[0])
            ]

        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            token.rstrip or len(split_words(token.content)) > 1
            for token in added_tokens
        ):
            return False
        return pre_tokenize(_PROBE) == [
            part for word in split_words(_PROBE) for part in pre_tokenize(word)
        ]

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of distinct words. On overflow, the cache is reset to just these words."""
        word_idx = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        is_plain = np.asarray(pc.match_substring_regex(words.take(misses), _PLAIN_WORD))
        miss_groups = misses[is_plain], misses[~is_plain]
        cache_idx[np.concatenate(miss_groups)] = len(self._known_words) + np.arange(
            len(misses)
        )
        plain_words, other_words = map(words.take, miss_groups)
        id_arrays = [
            self._known_ids,
            *map(self._encode_together, _batch_words(plain_words)),
        ]
        id_arrays += map(self._encode_apart, _batch_words(other_words))
        cache = pa.concat_arrays(
            [self._known_words, plain_words, other_words]
        ), pa.concat_arrays(id_arrays)
        ids = cache[1].take(cache_idx)
        is_full = sum(column.nbytes for column in cache) > _CACHE_BYTES
        self._known_words, self._known_ids = (words, ids) if is_full else cache
        return ids

    def _encode_apart(self, words: list[str]) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LISTS)

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        """Encode plain words as one delimited string, which is cheaper than encoding them separately."""
        text = _DIVIDER.join(words) + _DIVIDER
        delimiter_ids, ids = (
            encoded.values.to_numpy()
            for encoded in self._encode_apart([_DIVIDER, text])
        )
        ends = np.flatnonzero(np.isin(ids, delimiter_ids))
        if len(delimiter_ids) != 1 or len(ends) != len(words):
            return self._encode_apart(words)
        return to_list_array(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )


def _batch_words(words: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        yield words.slice(start, _WORDS_PER_CALL).to_numpy(
            zero_copy_only=False
        ).tolist()


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the word boundaries in UTF-8 bytes.

    A word ends where a space or newline follows a visible character, or punctuation follows a letter
    or digit. Non-ASCII characters count only if their class can be inferred from the leading byte.
    """
    padded = b"   " + data.tobytes()
    codes = np.frombuffer(padded, np.uint8)

    def byte_mask(table: bytes) -> np.ndarray:
        return np.frombuffer(padded.translate(table), bool)

    prev1 = codes[2:-1]
    prev2 = codes[1:-2]
    prev3 = codes[:-3]
    after_multibyte = (prev2 >= 0xC3) & (prev2 <= 0xDF)
    after_multibyte |= (prev3 >= 0xE4) & (prev3 <= 0xED)
    # All characters with leading byte 0xC3 are letters, except U+00D7 and U+00F7.
    after_latin = (prev2 == 0xC3) & (prev1 != 0x97) & (prev1 != 0xB7)
    is_word_end = byte_mask(_BLANK)[3:] & (byte_mask(_VISIBLE)[2:-1] | after_multibyte)
    is_word_end |= byte_mask(_PUNCTUATION)[3:] & (
        byte_mask(_ALPHANUMERIC)[2:-1] | after_latin
    )
    return np.append(is_word_end, False)


def ids_to_binary_array(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each sequence of token IDs into a binary value of little-endian unsigned 32-bit integers."""
    buffers = [(4 * bounds).astype(np.int32), np.ascontiguousarray(ids, "<u4")]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, *map(pa.py_buffer, buffers)]
    )

"""Substring deduplication by prefix doubling, based on Karp, Miller and Rosenberg (1972).

A window can be shared by two documents only if both its halves are, so only the shortest windows
are read from the texts. Each subsequent level pairs the IDs of the shared windows to form windows
twice as long. Iteration stops when no shared windows remain.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import settings
from blotter.llm.arrays import Batches, to_list_array, bounds_to_run_ids, concat_ranges
from blotter.llm.census import (
    SMALL_BATCHES,
    ChunkWindows,
    buckets_for,
    read_shared_windows,
    find_shared_windows,
)
from blotter.llm.documents import select_texts
from blotter.llm.words import VERBATIM, TokenizedTexts, split_into_chunks, window_hashes
from blotter.storage import materialize

_SPANS_SCHEMA = "removed array<struct<start: long, length: long>>"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 13, first_length: int = 4
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ID.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans as zero-based word offsets,
    and the remaining words joined by single spaces as ``text``. Words are split on ASCII whitespace
    and compared verbatim. Duplicates are detected in the original input, and repeats within a single
    document are kept. A null or blank text has no words. See :mod:`blotter.llm.documents` for other
    edge cases.
    """
    texts_df = select_texts(docs)
    [(_, shared_df)] = deque(
        _iter_doubling_levels(texts_df, min(first_length, window), window), maxlen=1
    )
    spans_df = shared_df.mapInArrow(
        partial(_merge_duplicate_spans, window=window), f"doc_id long, {_SPANS_SCHEMA}"
    )
    with settings.overridden(docs.sparkSession, SMALL_BATCHES):
        spans_df = materialize(spans_df)
    return texts_df.join(spans_df, "doc_id", "left").mapInArrow(
        _remove_spans,
        f"doc_id long, n_words long, n_removed long, {_SPANS_SCHEMA}, text string",
    )


def find_longest_repeats(docs: DataFrame, first_length: int = 4) -> DataFrame:
    """Estimate each document's longest shared passage, to help choose a ``window`` for a corpus.

    Doubles the window length until no windows are shared. Returns ``doc_id`` and ``length`` for
    documents that share ``first_length`` consecutive words with another. A document's longest shared
    passage has at least ``length`` words and fewer than ``2 * length``.
    """
    level_dfs = [
        shared_df.mapInArrow(_ids_with_shared_windows, "doc_id long").withColumn(
            "length", F.lit(length)
        )
        for length, shared_df in _iter_doubling_levels(
            select_texts(docs), first_length, math.inf
        )
    ]
    return (
        reduce(DataFrame.union, level_dfs)
        .groupBy("doc_id")
        .agg(F.max("length").alias("length"))
    )


def _iter_doubling_levels(
    texts_df: DataFrame, length: int, max_length: float
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length with its shared windows, overlapping the last halves to fit ``max_length``."""
    if length < 1:
        raise ValueError("a window has at least one word")
    buckets = buckets_for(texts_df)
    level_df = texts_df.sortWithinPartitions("doc_id")
    build_windows = partial(_build_initial_windows, length=length)
    while True:
        level_df, has_shared = find_shared_windows(level_df, build_windows, buckets)
        yield length, level_df
        if not has_shared or length == max_length:
            return
        shift = min(length, max_length - length)
        length = length + shift
        build_windows = partial(_extend_windows, shift=shift)


def _build_initial_windows(batches: Batches, length: int) -> Iterator[ChunkWindows]:
    for chunk in split_into_chunks(batches):
        words = TokenizedTexts(chunk["text"], VERBATIM)
        positions = concat_ranges(
            words.bounds[:-1], np.maximum(np.diff(words.bounds) - length + 1, 0)
        )
        hashes = window_hashes(words.hashes(), positions, length)
        yield ChunkWindows(
            chunk["doc_id"].to_numpy(), words.bounds, positions, [hashes]
        )


def _extend_windows(batches: Batches, shift: int) -> Iterator[ChunkWindows]:
    """Pair each shared window with the one that starts ``shift`` words later in the same document."""
    for shared in read_shared_windows(batches):
        window_ids = np.full(shared.bounds[-1] + shift, -1)
        window_ids[shared.places] = shared.names
        next_positions = shared.places + shift
        document_ends = shared.bounds[
            np.searchsorted(shared.bounds, shared.places, "right")
        ]
        has_pair = (window_ids[next_positions] >= 0) & (next_positions < document_ends)
        pair_ids = [shared.names[has_pair], window_ids[next_positions[has_pair]]]
        yield ChunkWindows(
            shared.doc_ids, shared.bounds, shared.places[has_pair], pair_ids
        )


def _ids_with_shared_windows(batches: Batches) -> Batches:
    for shared in read_shared_windows(batches):
        has_shared = np.diff(np.searchsorted(shared.places, shared.bounds)) > 0
        yield pa.record_batch({"doc_id": shared.doc_ids[has_shared]})


def _merge_duplicate_spans(batches: Batches, window: int) -> Batches:
    """Merge windows that also occur in a document with a smaller ID into contiguous spans."""
    for shared in read_shared_windows(batches):
        doc_idx = bounds_to_run_ids(shared.bounds)[shared.places]
        is_duplicate = shared.first_docs < shared.doc_ids[doc_idx]
        doc_idx = doc_idx[is_duplicate]
        positions = shared.places[is_duplicate]
        if not len(positions):
            continue
        gaps = np.flatnonzero((np.diff(positions) > window) | (np.diff(doc_idx) > 0))
        first = np.append(0, gaps + 1)
        last = np.append(gaps, -1)
        spans = pa.StructArray.from_arrays(
            [
                positions[first] - shared.bounds[doc_idx[first]],
                positions[last] + window - positions[first],
            ],
            ["start", "length"],
        )
        affected_docs, span_offsets = np.unique(doc_idx[first], return_index=True)
        removed = to_list_array(np.append(span_offsets, len(first)), spans)
        yield pa.record_batch(
            {"doc_id": shared.doc_ids[affected_docs], "removed": removed}
        )


def _remove_spans(batches: Batches) -> Batches:
    for chunk in split_into_chunks(batches):
        words = TokenizedTexts(chunk["text"], VERBATIM)
        removed = chunk["removed"].fill_null([])
        starts, lengths = (field.to_numpy() for field in removed.flatten().flatten())
        doc_starts = np.repeat(words.bounds[:-1], removed.value_lengths().to_numpy())
        keep_mask = np.ones(len(words), bool)
        keep_mask[concat_ranges(doc_starts + starts, lengths)] = False
        kept_idx = np.flatnonzero(keep_mask)
        kept_bounds = np.searchsorted(kept_idx, words.bounds)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(words.bounds),
                "n_removed": np.diff(words.bounds - kept_bounds),
                "removed": removed,
                "text": pc.binary_join(
                    to_list_array(kept_bounds, words.strings(kept_idx)), " "
                ),
            }
        )

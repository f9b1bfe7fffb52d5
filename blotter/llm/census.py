"""Find the word windows that occur in more than one document of a corpus.

Documents are processed in chunks. Each chunk sends one request per distinct window, so even a
window that appears in every document adds only one record per chunk to its bucket. Buckets that
are still large are decompressed one part at a time. Buckets respond only for shared windows, and
the responses are shuffled back by chunk. The text itself is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import settings
from blotter.llm.arrays import (
    Batches,
    lengths_to_bounds,
    factorize_keys,
    bounds_to_run_ids,
    mix64,
    sorted_distinct,
)
from blotter.llm.blocks import (
    BlockRows,
    read_buckets,
    read_bucket_parts,
    records_in,
    shuffle_records,
)
from blotter.storage import checkpointed

_TEXT_BYTES_PER_BUCKET = 2 * 2**20

# Keep Arrow batches small: each is held several times off-heap, and again by the Python worker.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)}

# Number of key bits that are shuffled. All 64 bits select the bucket, which holds under a million
# windows at any corpus size, so the collision probability per hash stays below one in 10^8.
NAME_BITS = 48

# Record fields. Besides requests, a chunk sends itself two kinds of metadata record, marked by a
# sentinel document count. An _ECHO record is a repeat of an earlier window in the chunk, and its
# key is the distance back to it. A _DOCUMENT record is a document, and its key is its number of
# positions.
_BUCKET, _CHUNK, _PLACE, _DOCUMENTS, _FIRST_DOC, _KEY = range(6)
_ECHO, _DOCUMENT = 0, -1


class ChunkWindows(NamedTuple):
    """The windows of a chunk. Document ``i`` spans positions ``bounds[i]:bounds[i + 1]``.

    ``doc_ids`` and ``places`` (the window positions) are in ascending order. Two windows are equal
    if they match in every array of ``keys``.
    """

    doc_ids: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    keys: Sequence[np.ndarray]


class SharedWindows(NamedTuple):
    """The windows of a chunk that occur in more than one document.

    Each has an id shared only by equal windows (``names``), a document count (``documents``) and
    the smallest id among those documents (``first_docs``).
    """

    doc_ids: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    names: np.ndarray
    documents: np.ndarray
    first_docs: np.ndarray


def buckets_for(texts: DataFrame) -> int:
    """Return the number of buckets needed for each bucket to fit in a task's memory."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = settings.get_shuffle_partitions(texts.sparkSession)
    return num_partitions * max(
        1, math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET / num_partitions)
    )


def find_shared_windows(
    rows: DataFrame,
    extract_windows: Callable[[Batches], Iterable[ChunkWindows]],
    num_buckets: int,
) -> tuple[DataFrame, bool]:
    """Return checkpointed responses for :func:`read_shared_windows`, and whether any window is shared.

    ``rows`` must be sorted within partitions, so that a retried task produces the same chunks.
    """
    shared_count = rows.sparkSession.sparkContext.accumulator(0)

    def process_partition(batches: Batches) -> Iterator[np.ndarray]:
        for parts in read_bucket_parts(batches):
            for responses in _process_requests(parts, num_buckets):
                shared_count.add(int(np.count_nonzero(responses[_DOCUMENTS] > 0)))
                yield responses

    requests_df = shuffle_records(
        rows,
        lambda batches: (
            _build_requests(windows, num_buckets)
            for windows in extract_windows(batches)
        ),
        num_buckets,
    )
    with settings.overridden(rows.sparkSession, SMALL_BATCHES):
        responses_df = checkpointed(
            shuffle_records(requests_df, process_partition, num_buckets)
        )
    return responses_df, shared_count.value > 0


def read_shared_windows(batches: Batches) -> Iterator[SharedWindows]:
    """Yield each chunk in a partition of responses, including chunks with no shared windows."""
    for records in read_buckets(batches, _CHUNK):
        yield _resolve_responses(records.take(np.argsort(records[_PLACE]), axis=1))


def _hash_to_bucket(keys: Sequence[np.ndarray], num_buckets: int) -> np.ndarray:
    hashes = np.uint64(0)
    for key in keys:
        hashes = mix64(hashes + key.view(np.uint64))
    return (hashes % np.uint64(num_buckets)).view(np.int64)


def _build_requests(windows: ChunkWindows, num_buckets: int) -> np.ndarray:
    doc_ids, bounds, positions, keys = windows
    codes, first_indices = factorize_keys(keys)
    doc_indices = bounds_to_run_ids(bounds)[positions]
    doc_counts = np.bincount(
        sorted_distinct(codes * len(doc_ids) + doc_indices) // len(doc_ids)
    )
    distances = positions - positions[first_indices[codes]]
    request_indices = np.flatnonzero(distances == 0)
    repeat_indices = np.flatnonzero(distances)

    records = np.zeros(
        (_KEY + len(keys), len(request_indices) + len(repeat_indices) + len(doc_ids)),
        np.int64,
    )
    records[_BUCKET], records[_CHUNK] = (
        _hash_to_bucket([doc_ids[:1]], num_buckets),
        doc_ids[0],
    )
    requests, repeats, doc_records = np.split(
        records, np.cumsum([len(request_indices), len(repeat_indices)]), axis=1
    )
    keys = [key[request_indices].view(np.int64) for key in keys]
    requests[_BUCKET], requests[_PLACE] = (
        _hash_to_bucket(keys, num_buckets),
        positions[request_indices],
    )
    requests[_DOCUMENTS], requests[_FIRST_DOC] = (
        doc_counts[codes[request_indices]],
        doc_ids[doc_indices[request_indices]],
    )
    requests[_KEY:] = [key & (2**NAME_BITS - 1) for key in keys]
    repeats[_PLACE], repeats[_DOCUMENTS], repeats[_KEY] = (
        positions[repeat_indices],
        _ECHO,
        distances[repeat_indices],
    )
    doc_records[_PLACE], doc_records[_DOCUMENTS] = np.arange(len(doc_ids)), _DOCUMENT
    doc_records[_FIRST_DOC], doc_records[_KEY] = doc_ids, np.diff(bounds)
    return records


def _process_requests(
    parts: Sequence[BlockRows], num_buckets: int
) -> Iterator[np.ndarray]:
    """Aggregate a bucket's requests by window, then respond. All parts but the last are read twice."""
    totals = None
    for part in parts:
        records = records_in(part)
        totals, codes = _accumulate_totals(records, totals)
    yield _build_responses(records, codes, totals, num_buckets)
    for records in map(records_in, parts[:-1]):
        _, codes = _accumulate_totals(records, totals)
        yield _build_responses(records, codes, totals, num_buckets)


def _accumulate_totals(
    records: np.ndarray, earlier: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Merge requests into the ``earlier`` totals; return the totals and each request's index in them.

    Totals hold the record fields from ``_DOCUMENTS`` onwards and are sorted by key.
    """
    requests = records[_DOCUMENTS:].compress(records[_DOCUMENTS] > 0, axis=1)
    combined = requests if earlier is None else np.hstack([requests, earlier])
    doc_counts, first_docs, *keys = combined
    codes, first_indices = factorize_keys(keys)
    totals = combined.take(first_indices, axis=1)
    totals[0] = np.bincount(codes, doc_counts)
    np.minimum.at(totals[1], codes, first_docs)
    return totals, codes[: requests.shape[1]]


def _build_responses(
    records: np.ndarray, codes: np.ndarray, totals: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Build responses for shared windows and route them, with the metadata records, to their chunks."""
    request_indices = np.flatnonzero(records[_DOCUMENTS] > 0)
    doc_counts, first_docs, *_ = totals
    records[_DOCUMENTS][request_indices], records[_FIRST_DOC][request_indices] = (
        doc_counts[codes],
        first_docs[codes],
    )
    records[_KEY][request_indices] = codes * num_buckets + records[_BUCKET, 0]
    responses = records[: _KEY + 1].compress(records[_DOCUMENTS] != 1, axis=1)
    responses[_BUCKET] = _hash_to_bucket([responses[_CHUNK]], num_buckets)
    return responses


def _resolve_responses(records: np.ndarray) -> SharedWindows:
    """Decode a chunk's position-sorted records, giving repeats their first occurrence's response."""
    doc_records = records.compress(records[_DOCUMENTS] == _DOCUMENT, axis=1)
    windows = records.compress(records[_DOCUMENTS] != _DOCUMENT, axis=1)
    bounds = lengths_to_bounds(doc_records[_KEY])
    positions = windows[_PLACE]
    is_repeat = windows[_DOCUMENTS] == _ECHO
    response_by_position = np.full(bounds[-1], -1)
    response_by_position[positions[~is_repeat]] = np.flatnonzero(~is_repeat)
    response_indices = response_by_position[positions - is_repeat * windows[_KEY]]
    is_shared = response_indices >= 0
    response_fields = (
        windows[field][response_indices[is_shared]]
        for field in (_KEY, _DOCUMENTS, _FIRST_DOC)
    )
    return SharedWindows(
        doc_records[_FIRST_DOC], bounds, positions[is_shared], *response_fields
    )

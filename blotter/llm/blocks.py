"""Shuffle per-word records as compressed blocks rather than as individual rows.

Shuffling a Spark row costs about 40 bytes and a microsecond, several times more than the word it
describes. Instead, records are stored as the columns of an integer matrix whose first row is the
bucket id. Records with the same shuffle key (the ``place`` column) are packed into one binary
value, at about eight bytes per record.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import settings
from blotter.llm.arrays import (
    Batches,
    lengths_to_bounds,
    find_run_bounds,
    sorted_distinct,
    group_sorted_batches,
)

# Maximum number of shuffle keys a task writes to, so that blocks stay large. More keys need extra
# shuffle rounds: two rounds for a million keys, three for a billion.
FAN_OUT = 1024

# Maximum buckets per shuffle key. The reading task holds them all in memory, but compressed.
BUCKETS_PER_PLACE = 32

# Approximate number of records decompressed at a time when a bucket is read in parts.
PART_RECORDS = 2_000_000

_BUFFERED_RECORDS = 300_000
_SCHEMA = "place long, fields long, records long, block binary"

# A list of compressed blocks from one bucket.
BlockRows = list[dict]


def shuffle_records(
    rows: DataFrame,
    records_of: Callable[[Batches], Iterable[np.ndarray]],
    num_buckets: int,
) -> DataFrame:
    """Build records from each partition of ``rows`` and shuffle them by bucket.

    Tasks read the result with :func:`read_buckets` or :func:`read_bucket_parts`. The order within a
    bucket is undefined.
    """
    num_partitions = settings.get_shuffle_partitions(rows.sparkSession)
    width = min(
        math.ceil(num_buckets / min(num_partitions, FAN_OUT)), BUCKETS_PER_PLACE
    )
    strides = [1]
    while strides[-1] * FAN_OUT * width < num_buckets:
        strides.append(strides[-1] * FAN_OUT)
    for stride in reversed(strides):
        partition_fn = partial(
            _partition_records, records_of=records_of, width=width, stride=stride
        )
        rows = (
            rows.mapInArrow(partition_fn, _SCHEMA)
            .repartitionById(num_partitions, F.expr(f"int(place % {num_partitions})"))
            .sortWithinPartitions("place")
        )
        records_of = _iter_blocks
    return rows


def read_buckets(batches: Batches, field: int = 0) -> Iterator[np.ndarray]:
    """Yield the records of each bucket in a partition of the :func:`shuffle_records` output.

    Pass a ``field`` that determines the bucket to group the records by that field instead.
    """
    for parts in read_bucket_parts(batches, field):
        yield records_in([block for part in parts for block in part])


def read_bucket_parts(batches: Batches, field: int = 0) -> Iterator[list[BlockRows]]:
    """Yield each bucket as a list of compressed parts to decode with :func:`records_in`.

    Use this instead of :func:`read_buckets` if a hot key may make a bucket too large to decompress.
    """
    for group in group_sorted_batches(batches, "place"):
        blocks_by_key = defaultdict(list)
        for records in _buffer_records(_iter_blocks(group)):
            for key, block in _compress_by_key(records, records[field]):
                blocks_by_key[key].append(block)
        for key in sorted(blocks_by_key):
            blocks = blocks_by_key.pop(key)
            starts = lengths_to_bounds([block["records"] for block in blocks])[:-1]
            yield [
                blocks[start:end]
                for start, end in pairwise(find_run_bounds(starts // PART_RECORDS))
            ]


def records_in(part: BlockRows) -> np.ndarray:
    """Decompress a list of blocks into a newly allocated record matrix."""
    bounds = lengths_to_bounds([block["records"] for block in part])
    records = np.empty((part[0]["fields"], bounds[-1]), np.int64)
    for block, (start, end) in zip(part, pairwise(bounds)):
        records[:, start:end] = _decompress_records(block)
    return records


def _iter_blocks(batches: Batches) -> Iterator[np.ndarray]:
    """Decompress one block at a time, regardless of how many blocks a shuffle key has."""
    for batch in batches:
        shapes = zip(batch["fields"].to_pylist(), batch["records"].to_pylist())
        for (num_fields, num_records), block in zip(shapes, batch["block"]):
            yield _decompress_records(
                {
                    "fields": num_fields,
                    "records": num_records,
                    "block": block.as_buffer(),
                }
            )


def _partition_records(
    batches: Batches, records_of: Callable, width: int, stride: int
) -> Batches:
    """Route records to their range of ``stride`` shuffle keys, each covering ``width`` buckets."""
    salt = TaskContext.get().partitionId() % stride
    for records in _buffer_records(records_of(batches)):
        blocks = _compress_by_key(
            records, records[0] // (width * stride) * stride + salt
        )
        yield pa.RecordBatch.from_pylist(
            [{"place": shuffle_key, **block} for shuffle_key, block in blocks]
        )


def _compress_by_key(
    records: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[int, dict]]:
    """Yield each distinct key with a compressed block of its records, preserving their order."""
    distinct_keys = sorted_distinct(keys)
    count = len(keys)
    fits_int64 = 0 <= distinct_keys[0] and distinct_keys[-1] < 2**62 // count
    codes = keys if fits_int64 else np.searchsorted(distinct_keys, keys)
    codes, order = np.divmod(np.sort(codes * count + np.arange(count)), count)
    for key, (start, end) in zip(
        distinct_keys.tolist(), pairwise(find_run_bounds(codes).tolist())
    ):
        block = _compress_records(records.take(order[start:end], axis=1))
        yield key, {"fields": len(records), "records": end - start, "block": block}


def _buffer_records(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for part in parts:
        buffer.append(part)
        count += part.shape[1]
        if count >= _BUFFERED_RECORDS:
            buffer = [np.hstack(buffer) if len(buffer) > 1 else part]
            count = 0
            yield buffer.pop()
    if count:
        yield np.hstack(buffer)


def _compress_records(records: np.ndarray) -> bytes:
    """Compress records with delta encoding, zigzag encoding, byte shuffling and zstd."""
    deltas = records.copy()
    deltas[:, 1:] -= records[:, :-1]
    deltas = (deltas << 1) ^ (deltas >> 63)
    byte_planes = deltas.view(np.uint8).reshape(-1, 8).T.copy()
    return pa.compress(byte_planes.ravel(), "zstd", asbytes=True)


def _decompress_records(row: dict) -> np.ndarray:
    byte_planes = pa.decompress(
        row["block"], 8 * row["fields"] * row["records"], "zstd"
    )
    delta_bytes = np.stack(np.frombuffer(byte_planes, np.uint8).reshape(8, -1), axis=1)
    deltas = delta_bytes.view(np.uint64).reshape(row["fields"], -1)
    return ((deltas >> 1) ^ -(deltas & 1)).view(np.int64).cumsum(axis=1)

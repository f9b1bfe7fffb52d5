"""NumPy and Arrow idioms shared by the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """For every element, the number of the run that it is in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs of elements that are equal in every key."""
    begins = np.ones(len(keys[0]) + 1, bool)
    begins[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(begins)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, which takes a much slower path through a hash table for integers."""
    values = np.sort(values)
    return values[find_run_bounds(values)[:-1]]


def factorize_keys(keys: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Number distinct key tuples in sort order: each element's number, each number's first one."""
    distinct, numbers = np.unique(keys[0], return_inverse=True)
    for key in keys[1:]:
        pairs = numbers * len(key) + np.unique(key, return_inverse=True)[1]
        distinct, numbers = np.unique(pairs, return_inverse=True)
    firsts = np.full(len(distinct), len(numbers))
    np.minimum.at(firsts, numbers, np.arange(len(numbers)))
    return numbers, firsts


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit integers, with the constants of SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Runs of values as an Arrow column of lists."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[Batches]:
    """Split batches that are sorted by integer keys into one run of batches for each key."""

    def slices() -> Batches:
        for batch in batches:
            for start, end in pairwise(
                find_run_bounds(*(batch[key].to_numpy() for key in keys))
            ):
                yield batch.slice(start, end - start)

    for _, group in groupby(
        slices(), lambda batch: [batch[key][0].as_py() for key in keys]
    ):
        yield group

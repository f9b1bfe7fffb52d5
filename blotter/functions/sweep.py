"""A vectorised plane sweep that finds the closest pairs of many groups within one task.

Points are sorted along an axis, and each is compared with its successors until the gap on that axis
alone exceeds the group's best distance. The sweep usually terminates within a few steps, each of
which is one array operation over all groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.functions.ellipsoid import (
    geodesic_distances_km,
    lat_lon_to_ecef,
    chord_search_radius,
)
from blotter.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Oblique to meridians and parallels, so that points on a street or grid have distinct projections.
_AXIS = np.array([-2.0, -3.0, -6.0]) / 7

# Groups that need more steps are reported as unfinished and fall back to a distributed search.
MAX_STEPS = 256

_END = "struct<id: long, lat: double, lon: double>"
RESULT_COLUMNS = f"members long, is_final boolean, pair_rank int, first {_END}, second {_END}, km double"


@dataclass(frozen=True)
class RankedPairs:
    """Row indices of pairs, lower id first, with their distance ``km`` and per-group ``rank``."""

    first: np.ndarray
    second: np.ndarray
    km: np.ndarray
    rank: np.ndarray


def sweep_shards(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Yield each shard's ``k`` closest pairs, or one row with nulls if it has none.

    Intended for ``mapInArrow``. The input has ``group``, ``shard``, ``id``, ``lat``, ``lon`` and
    optionally ``label``, and each shard's rows must be contiguous. ``is_final`` is true if the
    group is not sharded and the sweep finished.
    """
    for points, starts in _align_batches_to_shards(batches):
        sizes = np.diff(starts, append=len(points))
        shard = np.repeat(np.arange(len(starts)), sizes)
        ids, lat, lon = (points[name].to_numpy() for name in ("id", "lat", "lon"))
        has_labels = "label" in points.schema.names
        labels = (
            points["label"].dictionary_encode().indices.to_numpy()
            if has_labels
            else ids
        )
        pairs, unfinished = find_closest_pairs(shard, ids, labels, lat, lon, k)

        is_final = points["shard"].take(starts).is_null().to_numpy(zero_copy_only=False)
        is_final[unfinished] = False
        pair_shards = shard[pairs.first]
        output_shards = np.append(
            pair_shards, np.setdiff1d(np.arange(len(starts)), pair_shards)
        )
        pair_idx = pa.array(
            np.arange(len(output_shards)),
            mask=np.arange(len(output_shards)) >= len(pair_shards),
        )
        endpoints = pa.StructArray.from_arrays(
            [ids.astype(np.int64), lat, lon], ["id", "lat", "lon"]
        )
        yield pa.record_batch(
            {
                "group": points["group"].take(starts[output_shards]),
                "members": sizes[output_shards],
                "is_final": is_final[output_shards],
                "pair_rank": pa.array(pairs.rank, pa.int32()).take(pair_idx),
                "first": endpoints.take(pairs.first).take(pair_idx),
                "second": endpoints.take(pairs.second).take(pair_idx),
                "km": pa.array(pairs.km).take(pair_idx),
            }
        )


def _align_batches_to_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted input so that no shard spans batches; yield each with its shard offsets."""
    buffered = []
    for batch in batches:
        last_start = _find_shard_starts(batch)[-1]
        if last_start:
            points = pa.concat_batches([*buffered, batch.slice(0, last_start)])
            yield points, _find_shard_starts(points)
            buffered = []
        buffered.append(batch.slice(last_start))
    if buffered:
        points = pa.concat_batches(buffered)
        yield points, _find_shard_starts(points)


def _find_shard_starts(points: pa.RecordBatch) -> np.ndarray:
    keys = (*points["group"].flatten(), points["shard"])
    encoded_keys = (
        pc.dictionary_encode(key, "encode").indices.to_numpy() for key in keys
    )
    return np.flatnonzero(
        np.any([_run_start_mask(codes) for codes in encoded_keys], axis=0)
    )


def find_closest_pairs(
    group, ids, labels, lat, lon, k: int
) -> tuple[RankedPairs, np.ndarray]:
    """Return each group's ``k`` closest pairs with different labels, and the unfinished groups.

    ``group`` holds zero-based group indices. If ``k`` > 1, a group's points must be distinct.
    """
    positions = lat_lon_to_ecef(lat, lon)
    projection = (positions * _AXIS).sum(axis=1)
    order = _prune_colocated_rows(
        np.lexsort((ids, lon, lat, projection, group)), group, labels, lat, lon
    )

    # When a candidate has the same label as the left row, skip the entire run of that label.
    run_starts = np.flatnonzero(_run_start_mask(labels[order]))
    run_ends = np.append(run_starts[1:], len(order))
    next_run = np.repeat(run_ends, run_ends - run_starts)

    search_radius = np.full(group.max() + 1, np.inf)
    a = b = np.empty(0, dtype=int)
    chords = np.empty(0)
    left, cursor = order, np.arange(len(order))
    for _ in range(MAX_STEPS):
        left, cursor = _apply_mask(cursor + 1 < len(order), left, cursor + 1)
        cursor = np.where(
            labels[order[cursor]] == labels[left], next_run[cursor], cursor
        )
        left, cursor = _apply_mask(cursor < len(order), left, cursor)
        right = order[cursor]
        is_near = projection[right] - projection[left] <= search_radius[group[left]]
        left, right, cursor = _apply_mask(
            is_near & (group[left] == group[right]), left, right, cursor
        )
        if not len(left):
            break
        chord = np.linalg.norm(positions[left] - positions[right], axis=1)
        in_radius = chord <= search_radius[group[left]]
        if in_radius.any():
            a = np.append(a, left[in_radius])
            b = np.append(b, right[in_radius])
            chords = np.append(chords, chord[in_radius])
            is_kth = _rank_within_groups(group[a], chords) == k
            search_radius[group[a[is_kth]]] = chord_search_radius(chords[is_kth])
            a, b, chords = _apply_mask(chords <= search_radius[group[a]], a, b, chords)

    first, second = np.where(ids[a] < ids[b], (a, b), (b, a))
    km = geodesic_distances_km(lat[first], lon[first], lat[second], lon[second])
    rank = _rank_within_groups(group[first], km, ids[first], ids[second])
    return RankedPairs(*_apply_mask(rank <= k, first, second, km, rank)), np.unique(
        group[left]
    )


def _apply_mask(mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    return [array[mask] for array in arrays]


def _prune_colocated_rows(order, group, labels, lat, lon) -> np.ndarray:
    """Keep only the first row at each point and the first with a different label.

    No other row at that point can be part of the closest pair.
    """
    is_first = (
        _run_start_mask(group[order])
        | _run_start_mask(lat[order])
        | _run_start_mask(lon[order])
    )
    point_idx = np.cumsum(is_first) - 1
    other_label_idx = np.flatnonzero(
        labels[order] != labels[order[is_first]][point_idx]
    )
    is_first[other_label_idx[_run_start_mask(point_idx[other_label_idx])]] = True
    return order[is_first]


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _rank_within_groups(group: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """Return each entry's 1-based rank within its group, ordered by ``sort_keys``."""
    order = np.lexsort((*reversed(sort_keys), group))
    ranks = np.empty(len(group), dtype=int)
    ranks[order] = (
        np.arange(len(group)) - np.searchsorted(group[order], group[order]) + 1
    )
    return ranks

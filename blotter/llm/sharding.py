"""Partition ordered, indivisible groups into shards, minimizing the size of the largest shard.

Spark computes each group's byte offsets with a distributed cumulative sum. A binary search then
finds the minimum capacity at which greedy packing fits in the available shards. Each packing pass
only inspects the groups near its split points, so only those are collected to the driver.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.documents import select_texts
from blotter.operators.ordering import with_running_aggregates
from blotter.storage import materialize

# A page spans _PAGE_GROUPS average-sized groups, capped at _PAGE_BYTES. Every group is at least one
# byte, so the cap bounds the number of rows a fetch can return.
_PAGE_GROUPS, _PAGE_BYTES = 512, 2**20
_PAGES_PER_FETCH = 64


def shard_documents(docs: DataFrame, num_shards: int, **carried: Column) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, zero-based ``shard`` and consecutive ``slot``.

    ``size`` is the text's UTF-8 byte length plus 1. Identical texts, including null and empty ones,
    go to the same shard. Groups are ordered by the SHA-256 of their text, giving a deterministic
    shuffle. With fewer groups than shards, some shards are empty. ``carried`` adds columns computed
    from ``text``. See :mod:`blotter.llm.documents` for other edge cases.
    """
    sized_df = select_texts(docs).select(
        "doc_id",
        F.expr("octet_length(text) + 1L AS size"),
        F.expr("unhex(sha2(text, 256)) AS group"),
        F.struct(
            "doc_id", *(value.alias(name) for name, value in carried.items())
        ).alias("row"),
    )
    extra_cols = (F.col("row")[name].alias(name) for name in carried)
    return _assign_shards(materialize(sized_df), num_shards).select(
        "doc_id", "size", "shard", "slot", *extra_cols
    )


def _assign_shards(sized_df: DataFrame, num_shards: int) -> DataFrame:
    if num_shards < 1:
        raise ValueError("there is at least one shard")
    totals = {"end": "size", "rank": F.lit(1)}
    keyed_df = sized_df.withColumn("line", F.lit(0))
    offsets_df = materialize(
        with_running_aggregates(
            keyed_df, ["line"], ["group", "doc_id"], totals, split=True
        )
    )
    groups_df = offsets_df.groupBy("group").agg(
        F.expr("min(end - size) AS start"),
        F.expr("min(rank - 1) AS rows_before"),
        F.expr("max(end) AS end"),
        F.expr("max(rank) AS rows_through"),
    )
    starts = _compute_shard_starts(
        _GroupBoundaries(materialize(groups_df.drop("group"))), num_shards
    )
    assigned_df = offsets_df.withColumn(
        "place", F.expr(_shard_lookup_sql(starts, 0, num_shards))
    )
    return assigned_df.selectExpr(
        "*", "place.shard AS shard", "rank - 1 - place.rows_before AS slot"
    )


class _SplitPoint(NamedTuple):
    """A boundary between two groups, given as the number of bytes and rows that precede it."""

    offset: int
    rows: int


class _GroupBoundaries:
    """Group boundaries, loaded lazily from a materialized table and cached by page."""

    def __init__(self, groups_df: DataFrame):
        self._groups = groups_df
        self._pages: dict[int, list[_SplitPoint]] = {}
        summary_df = groups_df.selectExpr(
            "count(*)", "max(end)", "max(rows_through)", "max(end - start)"
        )
        num_groups, total_bytes, num_rows, self.largest_group = (
            value or 0 for value in summary_df.first()
        )
        self.end = _SplitPoint(total_bytes, num_rows)
        self._page_bytes = min(
            _PAGE_GROUPS * total_bytes // max(num_groups, 1), _PAGE_BYTES
        )

    def around(self, offset: int, stride: int) -> tuple[_SplitPoint, _SplitPoint]:
        """Return the nearest split points at or before, and at or after, ``offset``.

        ``stride`` is the expected step between lookups, used to prefetch the pages they will need.
        """
        if not 0 < offset < self.end.offset:
            return (_SplitPoint(0, 0),) * 2 if offset <= 0 else (self.end,) * 2
        if offset // self._page_bytes not in self._pages:
            prefetch_offsets = (
                offset + step * stride for step in range(_PAGES_PER_FETCH)
            )
            self._fetch(
                pos // self._page_bytes
                for pos in prefetch_offsets
                if 0 < pos < self.end.offset
            )
        splits = self._pages[offset // self._page_bytes]
        floor_idx = bisect_right(splits, offset, key=lambda split: split.offset) - 1
        return (
            splits[floor_idx],
            splits[floor_idx + (splits[floor_idx].offset < offset)],
        )

    def _fetch(self, pages: Iterable[int]) -> None:
        new_pages = {page: set() for page in pages if page not in self._pages}
        pages_sql = ", ".join(f"{page}L" for page in new_pages)
        first_page = f"start DIV {self._page_bytes}"
        last_page = f"(end - 1) DIV {self._page_bytes}"
        overlapping_pages = F.expr(
            f"filter(array({pages_sql}), page -> page >= {first_page} AND page <= {last_page})"
        )
        for row in self._groups.withColumn(
            "page", F.explode(overlapping_pages)
        ).collect():
            new_pages[row.page] |= {
                _SplitPoint(row.start, row.rows_before),
                _SplitPoint(row.end, row.rows_through),
            }
        self._pages |= {page: sorted(splits) for page, splits in new_pages.items()}


def _find_min_capacity(boundaries: _GroupBoundaries, num_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        packed_bytes = 0
        for _ in range(num_shards):
            packed_bytes = boundaries.around(packed_bytes + capacity, capacity)[
                0
            ].offset
        return packed_bytes == boundaries.end.offset

    avg_size = -(-boundaries.end.offset // num_shards)
    capacities = range(
        max(avg_size, boundaries.largest_group), avg_size + boundaries.largest_group + 1
    )
    return capacities[bisect_left(capacities, True, key=is_feasible)]


def _compute_shard_starts(
    boundaries: _GroupBoundaries, num_shards: int
) -> list[_SplitPoint]:
    """Return the start of each shard, keeping every shard within the minimum feasible capacity.

    One huge group can raise that capacity so much that greedy packing would leave the last shards
    empty. To avoid this skew, each shard ends at the feasible split point closest to an even split.
    """
    capacity = _find_min_capacity(boundaries, num_shards)
    total_bytes = boundaries.end.offset
    lower_bounds = [boundaries.end]
    for _ in range(num_shards - 1):
        lower_bounds.append(
            boundaries.around(lower_bounds[-1].offset - capacity, -capacity)[1]
        )
    starts = [_SplitPoint(0, 0)]
    for remaining in range(num_shards - 1, 0, -1):
        prev_offset = starts[-1].offset
        target_size = max(1, (total_bytes - prev_offset) // (remaining + 1))
        target_offset = prev_offset + target_size
        candidates = boundaries.around(target_offset, target_size)
        closest = min(
            candidates,
            key=lambda split: (
                split.offset == prev_offset,
                abs(split.offset - target_offset),
            ),
        )
        upper_bound = boundaries.around(prev_offset + capacity, capacity)[0]
        starts.append(min(max(closest, lower_bounds[remaining]), upper_bound))
    return starts


def _shard_lookup_sql(starts: list[_SplitPoint], low: int, high: int) -> str:
    """Build a SQL expression that binary-searches for a row's shard in ``[low, high)``."""
    if high - low == 1:
        return f"struct({low} AS shard, {starts[low].rows}L AS rows_before)"
    middle = (low + high) // 2
    branches = f"{_shard_lookup_sql(starts, low, middle)}, {_shard_lookup_sql(starts, middle, high)}"
    return f"if(rank <= {starts[middle].rows}L, {branches})"

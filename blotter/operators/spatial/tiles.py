"""Spatio-temporal neighbour search that never shuffles or materializes candidate pairs.

Space and time are partitioned into tiles much wider than the search radius. Every row is a query
row (``is_seeker``) in its own tile. Rows that can be matched are also targets (``is_target``) in
that tile and in any adjacent tile within range, so the replication factor stays close to one.
Tasks enumerate each tile's pairs in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter import settings
from blotter.functions.distance import position_struct
from blotter.functions.ellipsoid import ROUNDING_TOLERANCE_KM
from blotter.functions.shipping import register_pickle_by_value
from blotter.functions.times import MICROS_PER_SECOND, period_index
from blotter.operators.skew import broadcast_if_small
from blotter.operators.spatial import boxes, grid
from blotter.storage import materialize

register_pickle_by_value(__name__)

# Tile width as a multiple of the search radius, and duration as a multiple of the search time range.
_TILE_REACHES, _TILE_SPANS = 16, 4
# Target number of rows per batch of small tiles, and of candidate pairs per vectorized block.
_ROWS_TOGETHER, _PAIRS_TOGETHER = 20_000, 100_000

_TILE_COLUMNS = ["period", *grid.CELL_COLUMNS]


def mark_dense_cells(
    points: DataFrame, diameter_km: float, period_seconds: int
) -> tuple[DataFrame, bool]:
    """Label the rows in dense cells, and return them all with a flag for whether any cell is dense.

    ``points`` must be materialized and have ``id``, ``lat``, ``lon`` and ``t``. The added ``key``
    column holds a row's period and grid cell, which is ``diameter_km`` across. ``crowd`` is the
    cell's minimum id if it has too many rows for pairwise comparison, and null otherwise.
    """
    gridded = points.select(
        "*",
        F.struct("lat", "lon").alias("point"),
        period_index("t", period_seconds).alias("period"),
        grid.cell_degrees_for_diameter(diameter_km).alias("cell_degrees"),
    )
    gridded = grid.with_cell(gridded, "point")
    cell_counts = gridded.groupBy(_TILE_COLUMNS).agg(F.count("*").alias("n"))
    dense_cells = materialize(
        cell_counts.filter(f"n > {boxes.CROWD}").select(
            F.struct(*_TILE_COLUMNS).alias("key")
        )
    )
    keyed = gridded.select(*points.columns, F.struct(*_TILE_COLUMNS).alias("key"))
    if dense_cells.isEmpty():
        return (
            keyed.withColumn("crowd", F.lit(None).cast(points.schema["id"].dataType)),
            False,
        )
    dense_rows = keyed.join(broadcast_if_small(dense_cells), "key", "semi")
    cell_labels = materialize(dense_rows.groupBy("key").agg(F.min("id").alias("crowd")))
    return keyed.join(broadcast_if_small(cell_labels), "key", "left"), True


def search(
    rows: DataFrame,
    radius_km: float,
    time_range_seconds: tuple[int, int],
    process_batch: Callable[[TileBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``process_batch`` to complete tiles of rows with ``id``, ``lat``, ``lon`` and ``t``.

    ``time_range_seconds`` is the maximum ``(lookback, lookahead)`` of a query row. Only rows with a
    null ``crowd`` are targets, which bounds the number of targets per tile. Skewed tiles are salted
    to spread their query rows across tasks.
    """
    lookback, lookahead = (
        seconds * MICROS_PER_SECOND for seconds in time_range_seconds
    )
    first_period, home_period, last_period = (
        period_index(f"(t + {shift})", _TILE_SPANS * sum(time_range_seconds))
        for shift in (-lookahead, 0, lookback)
    )
    rows = rows.withColumn("is_target", F.isnull("crowd"))
    cell_size = grid.search_cell_size(radius_km, _TILE_REACHES)
    points = rows.select(
        "*",
        F.struct("lat", "lon").alias("point"),
        home_period.alias("period"),
        cell_size,
    )
    tiled = grid.with_cell(points, "point").withColumn("home", F.struct(*_TILE_COLUMNS))
    num_salts = F.ceil(
        F.count("*") / settings.get_rows_per_task(rows.sparkSession)
    ).alias("shares")
    skewed_tiles = materialize(
        tiled.groupBy(_TILE_COLUMNS).agg(num_salts).filter("shares > 1")
    )

    salt_expr = "pmod(xxhash64(id), shares)"
    is_seeker_expr = f"home = struct({', '.join(_TILE_COLUMNS)}) AND share = {salt_expr} AS is_seeker"
    tile_keys = [*_TILE_COLUMNS, "share"]
    return (
        grid.explode_cells_in_radius(tiled.drop(*_TILE_COLUMNS), "point", radius_km)
        .withColumn("period", F.explode(F.sequence(first_period, last_period)))
        .join(broadcast_if_small(skewed_tiles), _TILE_COLUMNS, "left")
        .fillna({"shares": 1})
        .withColumn(
            "share",
            F.expr(
                f"explode(if(is_target, sequence(0L, shares - 1), array({salt_expr})))"
            ),
        )
        .selectExpr(*rows.columns, *tile_keys, is_seeker_expr)
        .filter("is_seeker OR is_target")
        .repartition(*tile_keys)
        .sortWithinPartitions(F.xxhash64(*tile_keys), *tile_keys)
        .withColumn("p", position_struct())
        .select("*", "p.x", "p.y", "p.z")
        .drop("p")
        .mapInArrow(
            lambda batches: map(
                process_batch, _iter_complete_tiles(batches, tile_keys, radius_km)
            ),
            schema,
        )
    )


class TileBatch:
    """A batch of complete tiles. ``seekers`` holds the indices of the query rows in ``rows``."""

    def __init__(
        self, rows: pa.RecordBatch, is_tile_start: np.ndarray, radius_km: float
    ):
        self.rows = rows
        self._begins = is_tile_start
        self._reach = radius_km
        self.seekers = np.flatnonzero(self["is_seeker"])

    def __getitem__(self, column: str) -> np.ndarray:
        return self.rows[column].to_numpy(zero_copy_only=False)

    def pairs(
        self, min_times: np.ndarray, max_times: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield blocks of ``(query indices, target indices)`` for pairs within the search radius.

        A target's time must lie between the query row's ``min_times`` and ``max_times`` entries,
        inclusive. Each pair is yielded once, and a query row's pairs are contiguous within a block.
        """
        x, y, z = (self[axis] for axis in "xyz")
        cell_ids, stride = self._cells(x, y, z)
        times, time_ranks = np.unique(self["t"], return_inverse=True)
        time_stride = len(times) + 1
        keys = cell_ids * time_stride + time_ranks
        order = np.argsort(keys)
        queries, targets = (
            order[self[role][order]] for role in ("is_seeker", "is_target")
        )
        lower_keys = cell_ids[queries] * time_stride + np.searchsorted(
            times, min_times[queries]
        )
        upper_keys = cell_ids[queries] * time_stride + np.searchsorted(
            times, max_times[queries], "right"
        )
        keys = keys[targets]
        coords = [(axis[queries], axis[targets]) for axis in (x, y, z)]
        for key_shift in (
            time_stride * (east * stride + north)
            for east in (-1, 0, 1)
            for north in (-1, 0, 1)
        ):
            starts = np.searchsorted(keys, lower_keys + key_shift)
            counts = np.searchsorted(keys, upper_keys + key_shift) - starts
            offsets = np.cumsum(counts) - counts
            boundaries = np.flatnonzero(
                np.diff(offsets // _PAIRS_TOGETHER, prepend=-1, append=-1)
            )
            for block in (slice(*bounds) for bounds in pairwise(boundaries)):
                block_counts = counts[block]
                candidates = np.repeat(
                    starts[block] - offsets[block] + offsets[block.start], block_counts
                )
                candidates += np.arange(len(candidates))
                squared_distances = sum(
                    (np.repeat(a[block], block_counts) - b[candidates]) ** 2
                    for a, b in coords
                )
                matches = np.flatnonzero(np.sqrt(squared_distances) <= self._reach)
                if len(matches):
                    yield np.repeat(queries[block], block_counts)[matches], targets[
                        candidates[matches]
                    ]

    def _cells(
        self, x: np.ndarray, y: np.ndarray, z: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return each row's cell id on its tile's tangent plane, and the grid stride.

        Cells are one search radius wide. The projection never lengthens a chord, so a row's
        matches all lie in the same or an adjacent cell.
        """
        tile_ids = np.cumsum(self._begins) - 1
        origin_idx = np.flatnonzero(self._begins)[tile_ids]
        lat, lon = (np.radians(self[name][origin_idx]) for name in ("lat", "lon"))
        x, y, z = (axis - axis[origin_idx] for axis in (x, y, z))
        east = y * np.cos(lon) - x * np.sin(lon)
        north = z * np.cos(lat) - (x * np.cos(lon) + y * np.sin(lon)) * np.sin(lat)
        cell_coords = np.floor(
            np.array([east, north]) / (self._reach + ROUNDING_TOLERANCE_KM)
        ).astype(np.int64)
        cell_coords += 1 - cell_coords.min()
        stride = int(cell_coords.max()) + 2
        return (tile_ids * stride + cell_coords[0]) * stride + cell_coords[1], stride


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch], keys: list[str], radius_km: float
) -> Iterator[TileBatch]:
    def mark_tile_starts(rows: pa.RecordBatch) -> np.ndarray:
        key_values = np.array([rows[key].to_numpy() for key in keys])
        return np.append(True, np.diff(key_values).any(axis=0))

    def build_tile_batch(parts: list[pa.RecordBatch]) -> TileBatch:
        rows = pa.concat_batches(parts)
        return TileBatch(rows, mark_tile_starts(rows), radius_km)

    buffer = []
    for batch in filter(len, batches):
        last_tile_start = np.flatnonzero(mark_tile_starts(batch))[-1]
        continues_tile = (
            buffer
            and not last_tile_start
            and all(buffer[-1][key][-1] == batch[key][0] for key in keys)
        )
        if (
            not continues_tile
            and sum(map(len, buffer)) + last_tile_start >= _ROWS_TOGETHER
        ):
            yield build_tile_batch([*buffer, batch[:last_tile_start]])
            buffer, batch = [], batch[last_tile_start:]
        buffer.append(batch)
    if buffer:
        yield build_tile_batch(buffer)

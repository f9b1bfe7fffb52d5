"""A global grid index that turns a distance join into an equi-join.

Grid rows are latitude bands, ``cell_degrees`` high. Each band has enough cells to keep them no
wider than they are high, and wraps around, so the poles and the antimeridian need no special
handling. All distances in this module are chord lengths in km.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import settings
from blotter.functions.ellipsoid import (
    MAX_CURVATURE_RADIUS_KM,
    MIN_CURVATURE_RADIUS_KM,
    ROUNDING_TOLERANCE_KM,
)
from blotter.operators.skew import broadcast_if_small
from blotter.storage import materialize_with_aggregates

CELL_COLUMNS = ("cell_row", "cell_col")


def max_angle_degrees(radius: Column | float) -> Column:
    """Return the maximum angle between the surface normals of two points at most ``radius`` apart."""
    half_chord = (F.lit(radius) + ROUNDING_TOLERANCE_KM) / (2 * MIN_CURVATURE_RADIUS_KM)
    return F.degrees(F.asin(F.least(half_chord, F.lit(1.0)))) * 2


def cell_degrees_for_diameter(diameter: Column | float) -> Column:
    """Return a cell size that keeps any two points in a cell within ``diameter`` of each other."""
    return F.lit(diameter) * math.degrees(
        0.999 / math.sqrt(2) / MAX_CURVATURE_RADIUS_KM
    )


def _cells_per_row_sql(row: str) -> str:
    min_abs_lat = f"least(abs({row}), abs({row} + 1)) * cell_degrees"
    return f"greatest(1, ceil(360 / cell_degrees * cos(radians({min_abs_lat}))))"


def with_cell(df: DataFrame, point: str) -> DataFrame:
    """Add the grid cell containing ``point``. Requires a ``cell_degrees`` column."""
    cells_per_row = _cells_per_row_sql("cell_row")
    return df.withColumn(
        "cell_row", F.expr(f"floor({point}.lat / cell_degrees)")
    ).withColumn(
        "cell_col",
        F.expr(f"pmod(floor({point}.lon / 360 * {cells_per_row}), {cells_per_row})"),
    )


def explode_cells_in_radius(
    df: DataFrame, point: str, radius: Column | float
) -> DataFrame:
    """Explode each row into one row per cell that lies at least partly within ``radius`` of ``point``."""
    south = f"greatest({point}.lat - _angle, -90)"
    north = f"least({point}.lat + _angle, 90)"
    max_abs_lat = f"abs({point}.lat) + _angle"
    lon_delta = f"if({max_abs_lat} >= 90, 180, least(180, _angle / cos(radians({max_abs_lat}))))"
    west, east = (
        f"floor(({point}.lon {sign} {lon_delta}) / 360 * _cells)" for sign in "-+"
    )
    bands = f"sequence(floor({south} / cell_degrees), floor({north} / cell_degrees))"
    return (
        df.withColumn("_angle", max_angle_degrees(radius))
        .selectExpr("*", f"explode({bands}) AS cell_row")
        .selectExpr("*", f"{_cells_per_row_sql('cell_row')} AS _cells")
        .selectExpr(
            "*",
            f"explode(sequence({west}, least({east}, {west} + _cells - 1))) AS _col",
        )
        .select(*df.columns, "cell_row", F.pmod("_col", "_cells").alias("cell_col"))
    )


def join_nearby(
    queries: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    radius: Column | float,
    broadcast_queries: bool = False,
) -> DataFrame:
    """Join each query point ``a`` to the targets ``b`` with the same keys in the surrounding cells.

    Every target within ``radius`` matches exactly once, and some beyond it may match too. Both sides
    need a ``cell_degrees`` column that depends only on the keys; :func:`search_cell_size` is a good
    default. Set ``broadcast_queries`` when the query side is known to be small, to avoid shuffling
    the targets.
    """
    query_cells = explode_cells_in_radius(queries, "a", radius)
    target_cells = with_cell(targets, "b").drop("cell_degrees")
    return (F.broadcast(query_cells) if broadcast_queries else query_cells).join(
        target_cells, [*keys, *CELL_COLUMNS]
    )


def find_skewed_cells(targets: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the cells whose targets ``b`` produce too many pairs for one task, or None if none do."""
    spark = targets.sparkSession
    cell_keys = [*keys, *CELL_COLUMNS]
    num_partitions = settings.get_shuffle_partitions(spark)
    num_salts = f"least(ceil(count * count / {settings.get_rows_per_task(spark)}), {4 * num_partitions}) AS _shares"
    cells = (
        with_cell(targets, "b")
        .groupBy(cell_keys)
        .count()
        .selectExpr(*cell_keys, num_salts)
    )
    skewed_cells, (count,) = materialize_with_aggregates(
        cells.filter("_shares > 1"), "count(*)"
    )
    return broadcast_if_small(skewed_cells) if count else None


def join_nearby_salted(
    queries: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    radius: Column | float,
    skewed_cells: DataFrame | None,
) -> DataFrame:
    """Like :func:`join_nearby`, but salt the ``skewed_cells`` from :func:`find_skewed_cells`.

    A skewed cell's query points are spread across several salts, and its targets are replicated to
    each of them.
    """
    if skewed_cells is None:
        return join_nearby(queries, targets, keys, radius)
    num_partitions = settings.get_shuffle_partitions(queries.sparkSession)
    cell_keys = [*keys, *CELL_COLUMNS]
    target_cells = with_cell(targets, "b").drop("cell_degrees")

    def salt_and_repartition(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = df.join(skewed_cells, cell_keys, "left").fillna(
            {"_shares": 1}
        )
        salted_df = with_salt_counts.selectExpr(*df.columns, f"{salt_sql} AS _share")
        return salted_df.repartition(num_partitions, *cell_keys, "_share")

    salted_queries = salt_and_repartition(
        explode_cells_in_radius(queries, "a", radius), "pmod(xxhash64(a), _shares)"
    )
    replicated_targets = salt_and_repartition(
        target_cells, "explode(sequence(0L, _shares - 1))"
    )
    return salted_queries.join(replicated_targets, [*cell_keys, "_share"]).drop(
        "_share"
    )


def search_cell_size(radius: Column | float, width: float = 2) -> Column:
    """Return a ``cell_degrees`` column for cells ``width`` times as wide as ``radius``.

    Each query point probes about ``(1 + 2 / width) ** 2`` cells.
    """
    return (max_angle_degrees(radius) * width).alias("cell_degrees")

"""Cluster rows by proximity: spatio-temporal chains and density clusters (DBSCAN).

Grid cells are small enough that all rows in a cell are linked to each other (Gan and Tao, DBSCAN
Revisited, 2015). Cells become the graph's nodes, and one linked pair is enough for an edge, so the
graph stops growing once every cell is occupied. Chain cells span only minutes and are rarely dense,
so only the dense ones use this approach; all other rows are first connected locally within tiles.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.distance import (
    chord_km,
    geodesic_to_chord_km,
    position_struct,
    canonical_coordinates,
)
from blotter.functions.shipping import register_pickle_by_value
from blotter.functions.times import MICROS_PER_SECOND, period_index, to_micros
from blotter.operators.components import connected_components, union_edges
from blotter.operators.skew import join_summary
from blotter.operators.spatial import boxes, grid, tiles
from blotter.storage import materialize

register_pickle_by_value(__name__)

_LOCATION_KEYS = ["lat", "lon", "key"]


def find_linked_chains(
    df: DataFrame,
    km: float,
    gap_seconds: int,
    id_column: str = "pdid",
    time_column: str = "event_time",
) -> DataFrame:
    """Return each row's id with ``chain_id`` (the lowest id in its chain) and ``chain_size``.

    Rows at most ``km`` and ``gap_seconds`` apart are linked. A chain is a connected component of
    those links.
    """
    radius = geodesic_to_chord_km(km)
    gap_micros = gap_seconds * MICROS_PER_SECOND
    points = df.select(
        F.col(id_column).alias("id"),
        *canonical_coordinates("point"),
        to_micros(time_column).alias("t"),
    )
    points, has_dense_cells = tiles.mark_dense_cells(
        materialize(points), radius, gap_seconds
    )
    id_type = points.schema["id"].dataType.simpleString()
    tile_results = materialize(
        tiles.search(
            points.drop("key"),
            radius,
            (gap_seconds, gap_seconds if has_dense_cells else 0),
            partial(_pieces, gap_micros=gap_micros),
            f"id {id_type}, crowd {id_type}, is_seeker boolean, piece {id_type}",
        )
    )
    query_rows = tile_results.filter("is_seeker")
    halo_rows = tile_results.filter("NOT is_seeker")
    edges = query_rows.select("id", "piece").join(
        halo_rows.selectExpr("id", "piece AS other"), "id"
    )
    edges = edges.drop("id").union(query_rows.select("piece", "crowd")).toDF("a", "b")
    if has_dense_cells:
        members = points.filter("crowd IS NOT NULL").select(
            "key", position_struct("id", "t").alias("p")
        )
        members = materialize(members)
        dense_cells = materialize(boxes.summarise(members, boxes.SPACE_TIME))
        edges = edges.union(
            _get_cell_edges(dense_cells, members, radius, gap_micros).select("a", "b")
        )
    edges = edges.filter("a <> b").distinct().withColumn("locality", F.least("a", "b"))
    local_components = query_rows.groupBy("piece").count()
    chains = _with_component_stats(
        local_components.selectExpr("piece AS node", "count AS weight"), edges
    )
    return query_rows.join(chains, F.expr("piece = node")).selectExpr(
        f"id AS {id_column}", "lowest_id AS chain_id", "weight AS chain_size"
    )


def _pieces(some: tiles.TileBatch, gap_micros: int) -> pa.RecordBatch:
    """Label each query row and matched target with the lowest id in its tile-local component.

    Links are found by searching back in time from the later row. Rows in dense cells are never
    targets, so they also search forward.
    """
    ids, times = some["id"], some["t"]
    id_order = np.argsort(ids)
    rank = np.argsort(id_order)
    root = np.arange(len(ids))
    for a, b in some.pairs(times - gap_micros, times + gap_micros * ~some["is_target"]):
        root = union_edges(root, rank[a], rank[b])
    root = root[rank]
    rows = some.rows.select(["id", "crowd", "is_seeker"])
    rows = rows.append_column("piece", some.rows["id"].take(id_order[root]))
    return rows.filter(some["is_seeker"] | (np.bincount(root)[root] > 1))


def density_clusters(
    df: DataFrame,
    period_seconds: int,
    km: float,
    min_neighbours: int,
    id_column: str = "pdid",
    time_column: str = "event_time",
) -> DataFrame:
    """Run DBSCAN per period and return each row's id, ``period`` index, ``role`` and ``cluster_id``.

    A ``core`` row has at least ``min_neighbours`` rows within ``km``, including itself. A cluster's
    id is its lowest core id. A ``border`` row takes the lowest cluster id among its core neighbours.
    All other rows are ``noise``.
    """
    radius = geodesic_to_chord_km(km)
    timestamped_df = df.withColumn("t", to_micros(time_column))
    points = materialize(
        _assign_grid_cells(timestamped_df, id_column, radius, period_seconds).drop("t")
    )
    locations = materialize(_flag_core_points(points, radius, min_neighbours))

    core = locations.filter("is_core")
    clusters = _connect_cells(core.withColumn("t", F.lit(0)), radius, gap_micros=0)
    core = join_summary(
        core, clusters.selectExpr("key", "lowest_id AS cluster_id"), "key"
    )
    border = (
        _find_neighbours(locations.filter("NOT is_core"), core, "cluster_id", radius)
        .groupBy("a.lat", "a.lon", "key")
        .agg(F.min("b.cluster_id").alias("cluster_id"))
    )
    roles = core.selectExpr(
        *_LOCATION_KEYS, "cluster_id", "'core' AS role"
    ).unionByName(border.withColumn("role", F.lit("border")))
    return points.join(roles, _LOCATION_KEYS, "left").selectExpr(
        f"id AS {id_column}",
        "key.period",
        "coalesce(role, 'noise') AS role",
        "cluster_id",
    )


def _assign_grid_cells(
    df: DataFrame, id_column: str, radius: float, period_seconds: int
) -> DataFrame:
    """Return ``id``, ``lat``, ``lon``, ``t`` and a ``key`` of period and cell (``radius`` across)."""
    points = df.select(
        F.col(id_column).alias("id"),
        F.struct(*canonical_coordinates("point")).alias("point"),
        "t",
        period_index("t", period_seconds).alias("period"),
        grid.cell_degrees_for_diameter(radius).alias("cell_degrees"),
    )
    key = F.struct("period", *grid.CELL_COLUMNS).alias("key")
    return grid.with_cell(points, "point").select("id", "point.*", "t", key)


def _flag_core_points(
    points: DataFrame, radius: float, min_neighbours: int
) -> DataFrame:
    """Return distinct locations with ``is_core``. Only sparse cells need a neighbour count."""
    locations = points.groupBy(_LOCATION_KEYS).agg(
        F.min("id").alias("id"), F.count("*").alias("weight")
    )
    cells = points.groupBy("key").agg(
        F.expr(f"count(*) >= {min_neighbours} AS is_core")
    )
    locations = join_summary(locations, cells.filter("is_core"), "key", "left")
    locations = materialize(locations.fillna({"is_core": False}))
    sparse_locations = (
        _find_neighbours(locations.filter("NOT is_core"), locations, "weight", radius)
        .groupBy("a.lat", "a.lon", "key", "a.id", "a.weight")
        .agg(F.expr(f"sum(b.weight) >= {min_neighbours} AS is_core"))
    )
    return locations.filter("is_core").unionByName(sparse_locations)


def _find_neighbours(
    sparse_df: DataFrame, target_df: DataFrame, field: str, radius: float
) -> DataFrame:
    """Pair each location ``a`` in a sparse cell with the locations ``b`` within ``radius``.

    Because the cells are sparse, each ``b`` appears in only a few pairs.
    """
    cell_size = grid.search_cell_size(radius)
    queries = sparse_df.select(
        "key", "key.period", position_struct("id", "weight").alias("a"), cell_size
    )
    targets = target_df.select(
        "key.period", position_struct(field).alias("b"), cell_size
    )
    return grid.join_nearby(queries, targets, ["period"], radius).filter(
        chord_km("a", "b") <= radius
    )


def _connect_cells(points: DataFrame, radius: float, gap_micros: int) -> DataFrame:
    """Return each cell's ``key`` with the ``lowest_id`` and total ``weight`` of its component."""
    members = points.select("key", position_struct("id", "t", "weight").alias("p"))
    weight = F.sum("p.weight").alias("weight")
    cells = materialize(boxes.summarise(members, boxes.SPACE_TIME, weight))
    nodes = cells.selectExpr("box.key", "box.id AS node", "box.weight")
    return _with_component_stats(
        nodes, _get_cell_edges(cells, members, radius, gap_micros)
    ).drop("node")


def _with_component_stats(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``lowest_id`` and total ``weight`` of each ``node``'s connected component."""
    node_columns = nodes.drop("weight").columns
    nodes = materialize(nodes.join(connected_components(edges), "node", "left"))
    connected = nodes.filter("component IS NOT NULL")
    totals = connected.groupBy("component").agg(
        F.min("node").alias("lowest_id"), F.sum("weight").alias("weight")
    )
    isolated = nodes.filter("component IS NULL").selectExpr(
        *node_columns, "node AS lowest_id", "weight"
    )
    joined = join_summary(
        connected.select(*node_columns, "component"), totals, "component"
    ).drop("component")
    return isolated.unionByName(joined)


def _get_cell_edges(
    cells: DataFrame, members: DataFrame, radius: float, gap_micros: int
) -> DataFrame:
    is_linked = (chord_km("a", "b") <= radius) & F.expr(
        f"abs(a.t - b.t) <= {gap_micros}"
    )
    may_link = (boxes.min_box_distance_km("a", "b") <= radius) & F.expr(
        f"{boxes.axis_gap_sql('a', 'b', 't')} <= {gap_micros}"
    )

    def filter_unresolved(pairs: DataFrame) -> DataFrame:
        resolved = pairs.filter(is_linked).select("question")
        return pairs.filter(may_link & ~is_linked).join(
            resolved, "question", "left_anti"
        )

    # Widen the radius: a cell is indexed by its first member, which may be on the opposite side of
    # the bounding box from the linked member.
    search_radius = boxes.distance_bounds_km("a", "a")[1] + 2 * radius
    periods = "box.key.period, box.key.period - 1" if gap_micros else "box.key.period"
    cells = cells.select("box", grid.search_cell_size(radius, width=8))
    queries = cells.selectExpr("box AS a", "box.key.period", "cell_degrees")
    targets = cells.selectExpr(
        "box AS b", f"explode(array({periods})) AS period", "cell_degrees"
    )
    cell_pairs = (
        grid.join_nearby(queries, targets, ["period"], search_radius)
        .filter("a.key.period < b.key.period OR a.id < b.id")
        .filter(may_link)
        .selectExpr(
            "struct(a.id AS a, b.id AS b, a.key AS locality) AS question", "a", "b"
        )
    )
    candidates = boxes.find_candidate_pairs(
        cell_pairs, members, boxes.SPACE_TIME, filter_unresolved
    )
    return candidates.filter(is_linked).select("question.*").distinct()

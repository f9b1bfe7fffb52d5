"""Find each row's nearest neighbour within its group, with no distance limit."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from blotter import settings
from blotter.functions.columns import group_key
from blotter.functions.distance import (
    UNBOUNDED_RANGE_KM,
    chord_km,
    distance_km,
    position_struct,
    short_distance_km,
    canonical_coordinates,
)
from blotter.functions.ellipsoid import SHORT_RANGE_KM, chord_search_radius
from blotter.operators.ordering import top_per_group
from blotter.operators.skew import has_hot_key, with_range_id
from blotter.operators.spatial import grid
from blotter.storage import materialize

# Ratio of cell widths between consecutive grid levels, which gives at most 25 levels.
LEVEL_RATIO = 4

_NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)
_LOCATION_COLUMNS = ["lat", "lon", "group"]


def find_nearest_neighbours(
    df: DataFrame, keys: Sequence[str], id_column: str = "pdid"
) -> DataFrame:
    """Return each row's id and keys with ``nearest_id`` and ``km``, both null for single-row groups.

    Ties are broken by lowest id. Rows with identical coordinates are matched to each other. Every
    other row derives a search radius from its neighbours on a space-filling curve and searches the
    grid level that fits that radius, which keeps candidate counts low in both sparse and dense
    areas. ``df`` is scanned twice.
    """
    points = df.select(
        group_key(keys), *canonical_coordinates("point"), F.col(id_column).alias("id")
    )
    locations = materialize(
        top_per_group(points, _LOCATION_COLUMNS, ["id"], 2)
        .groupBy(_LOCATION_COLUMNS)
        .agg(F.expr("min(id) AS id"), F.expr("nullif(max(id), min(id)) AS twin_id"))
    )
    shared_locations = locations.filter("twin_id IS NOT NULL").withColumnRenamed(
        "id", "lowest_id"
    )
    colocated_matches = points.join(shared_locations, _LOCATION_COLUMNS).selectExpr(
        "group",
        "id",
        "if(id = lowest_id, twin_id, lowest_id) AS nearest_id",
        "0D AS km",
    )
    matches = colocated_matches.unionByName(_search_nearest(locations))
    return matches.select(F.col("id").alias(id_column), "group.*", "nearest_id", "km")


def _search_nearest(locations: DataFrame) -> DataFrame:
    sites = locations.select("group", "twin_id", position_struct("id").alias("a"))
    level = F.ceil(
        F.log(float(LEVEL_RATIO), grid.max_angle_degrees(F.col("reach")) * 1.5)
    )
    queries = _with_initial_radius(sites).filter("twin_id IS NULL")
    queries = materialize(
        queries.select("group", "a", "reach", level.cast("int").alias("level"))
    )
    isolated = queries.filter(F.col("reach") > UNBOUNDED_RANGE_KM)
    null_neighbour = F.lit(None).cast("struct<km: double, id: long>")
    candidates = isolated.select("group", "a.id", null_neighbour.alias("other"))
    for levels, broadcast_queries in zip(
        _split_broadcast_levels(queries), (True, False)
    ):
        if levels:
            candidates = candidates.union(
                _find_candidates(queries, sites, levels, broadcast_queries)
            )
    nearest = candidates.groupBy("id", "group").agg(F.min("other").alias("other"))
    return nearest.selectExpr("group", "id", "other.id AS nearest_id", "other.km")


def _with_initial_radius(sites: DataFrame) -> DataFrame:
    """Add a search radius (``reach``) covering the nearest of each site's Z-order curve neighbours.

    Hot groups are range-partitioned along the curve so that no single task sorts a whole group.
    """
    # Parsing binary digits as base 4 spreads them to every second bit, ready for interleaving.
    lat_bits, lon_bits = (
        f"CAST(conv(bin(floor((a.{axis} + 180) / 361 * {2**31})), 4, 10) AS BIGINT)"
        for axis in ("lat", "lon")
    )
    z_order_df = sites.withColumn("curve", F.expr(f"2 * {lat_bits} + {lon_bits}"))
    order_by = ["curve", "a.lat", "a.lon"]
    window = Window.partitionBy("group").orderBy(*order_by)
    if has_hot_key(sites, ["group"]):
        z_order_df = with_range_id(z_order_df, ["group", *order_by], "range")
        window = window.partitionBy("group", "range")
    neighbours = {
        f"b{index}": F.lead("a", offset).over(window)
        for index, offset in enumerate(_NEIGHBOUR_OFFSETS)
    }
    min_distance = F.least(
        F.lit(UNBOUNDED_RANGE_KM), *(chord_km("a", name) for name in neighbours)
    )
    radius = chord_search_radius(min_distance).alias("reach")
    return z_order_df.withColumns(neighbours).select(*sites.columns, radius)


def _split_broadcast_levels(queries: DataFrame) -> tuple[list[Row], list[Row]]:
    """Split the levels into those with few enough query points in total to broadcast, and the rest.

    The broadcast levels are the very fine and very coarse ones, where shuffling every site again
    would be wasteful and a single cell can contain a whole group.
    """
    levels = queries.groupBy("level").agg(
        F.expr("count(*) AS n"), F.expr("max(reach) AS reach")
    )
    levels = sorted(levels.collect(), key=lambda level: level.n)
    limit = settings.get_rows_per_task(queries.sparkSession)
    num_broadcast = sum(
        total <= limit for total in accumulate(level.n for level in levels)
    )
    return levels[:num_broadcast], levels[num_broadcast:]


def _find_candidates(
    queries: DataFrame, sites: DataFrame, levels: list[Row], broadcast_queries: bool
) -> DataFrame:
    level_ids = [row.level for row in levels]
    cell_size = F.expr(f"pow({LEVEL_RATIO}, level) AS cell_degrees")
    queries = queries.filter(F.col("level").isin(level_ids)).select("*", cell_size)
    targets = sites.select(
        "group", F.col("a").alias("b"), F.explode(F.lit(level_ids)).alias("level")
    )
    pairs = grid.join_nearby(
        queries,
        targets.select("*", cell_size),
        ["group", "level"],
        F.col("reach"),
        broadcast_queries,
    )
    is_short_range = all(row.reach <= SHORT_RANGE_KM for row in levels)
    km = (short_distance_km if is_short_range else distance_km)("a", "b")
    within_radius = pairs.filter("a.id <> b.id").filter(
        chord_km("a", "b") <= F.col("reach")
    )
    return within_radius.select(
        "group", "a.id", F.struct(km.alias("km"), "b.id").alias("other")
    )

"""Find the closest pairs of points within each group, breaking ties by lowest id.

A single shuffle partitions the rows by group, and each task runs one sweep over all of its groups.
A hot group is salted across several tasks, so the sweep only gives an upper bound for it. As in
Rabin's method (Probabilistic Algorithms, 1976), a grid sized to that bound has few points per cell,
so joining adjacent cells then finds the exact result with linear work.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions import sweep
from blotter.functions.columns import group_key
from blotter.functions.distance import (
    UNBOUNDED_RANGE_KM,
    chord_km,
    distance_km,
    position_struct,
    canonical_coordinates,
)
from blotter.functions.ellipsoid import chord_search_radius
from blotter.operators.ordering import top_per_group
from blotter.operators.skew import salt_hot_keys
from blotter.operators.spatial import boxes, grid
from blotter.storage import materialize, materialize_with_aggregates

_PAIR_COLUMNS = ["pair_rank", "first", "second", "km"]

# Very few points lie within the upper bound of each other, so wide cells are still nearly empty,
# and few points need to probe a second cell.
_CELL_WIDTH_IN_RADII = 16


def closest_pair(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str = "pdid",
    differing: Column | None = None,
    largest: int | None = None,
) -> DataFrame:
    """Return each group's size (``members``) and closest pair (``first_id < second_id``, ``km``).

    Rows with identical coordinates are 0 km apart. If ``differing`` is given, it must be a non-null
    scalar column, and only rows with different values are paired. Groups without a pair get nulls.
    ``df`` is scanned more than once, so materialize it first unless it is cheap to recompute. See
    :func:`salt_hot_keys` for ``largest``.
    """
    label_columns = [] if differing is None else [differing.alias("label")]
    points = df.select(
        group_key(keys),
        F.col(id_column).alias("id"),
        *canonical_coordinates("point"),
        *label_columns,
    )
    return _closest_pairs_per_group(points, k=1, largest=largest).selectExpr(
        "group.*", "members", "first.id AS first_id", "second.id AS second_id", "km"
    )


def closest_distinct_pairs(
    df: DataFrame, keys: Sequence[str], k: int = 1, id_column: str = "pdid"
) -> DataFrame:
    """Return each group's ``k`` closest pairs of distinct locations, with ``pair_rank`` and ``km``.

    Rows are deduplicated by coordinates, keeping the lowest id, so the input may contain duplicates.
    ``first`` and ``second`` hold each location's ``id``, ``lat`` and ``lon``, lower id first.
    """
    by_location = df.groupBy(group_key(keys), "point.lat", "point.lon")
    pairs = _closest_pairs_per_group(
        materialize(by_location.agg(F.min(id_column).alias("id"))), k
    )
    return pairs.filter("km IS NOT NULL").select("group.*", *_PAIR_COLUMNS)


def with_pair_records(
    pairs: DataFrame,
    source_df: DataFrame,
    fields: Sequence[str],
    id_column: str = "pdid",
) -> DataFrame:
    """Add ``first`` and ``second`` structs holding each row's ``fields`` plus ``min_distance``.

    The records are joined by id after the search, to keep wide rows out of it. ``source_df`` may
    contain duplicates.
    """
    pair_ids = F.explode(F.array("first_id", "second_id"))
    records = source_df.select(
        F.col(id_column).alias("_id"), F.struct(*fields).alias("_record")
    )
    with_distance = F.col("_record").withField("min_distance", F.col("km"))
    enriched_pairs = (
        pairs.filter("km IS NOT NULL")
        .withColumn("_id", pair_ids)
        .join(records, "_id")
        .groupBy(pairs.columns)
        .agg(
            F.min_by(with_distance, "_id").alias("first"),
            F.max_by(with_distance, "_id").alias("second"),
        )
    )
    return pairs.filter("km IS NULL").unionByName(
        enriched_pairs, allowMissingColumns=True
    )


def _closest_pairs_per_group(
    points: DataFrame, k: int, largest: int | None = None
) -> DataFrame:
    """Return each group's ``k`` closest pairs with ``members``; pair columns are null if it has none."""
    shard_results = (
        salt_hot_keys(points, "group", ["id"], largest)
        .repartition("group", "shard")
        .sortWithinPartitions(F.xxhash64("group", "shard"), "group", "shard")
        .mapInArrow(
            partial(sweep.sweep_shards, k=k),
            StructType(
                [points.schema["group"], *StructType.fromDDL(sweep.RESULT_COLUMNS)]
            ),
        )
    )
    sweep_results, (has_hot_groups,) = materialize_with_aggregates(
        shard_results, "bool_or(NOT is_final)"
    )
    final_results = sweep_results.filter("is_final").select(
        "group", "members", *_PAIR_COLUMNS
    )
    if not has_hot_groups:
        return final_results

    partial_results = sweep_results.filter("NOT is_final")
    kth_km = F.expr(f"min(if(pair_rank = {k}, km, {UNBOUNDED_RANGE_KM}D))")
    bounds = materialize(
        partial_results.groupBy("group").agg(
            F.expr("sum(members) FILTER (WHERE coalesce(pair_rank, 1) = 1) AS members"),
            chord_search_radius(kth_km).alias("reach"),
        )
    )
    pairs = _search_within_radius(points.join(bounds.drop("members"), "group"), k)
    return final_results.unionByName(bounds.drop("reach").join(pairs, "group", "left"))


def _search_within_radius(points: DataFrame, k: int) -> DataFrame:
    """Return each group's ``k`` closest pairs, given an upper bound in the ``reach`` column."""
    location_keys = ["lat", "lon", "group", "reach"]
    fields, find_pairs = ["id"], _pairs_within_radius
    if "label" in points.columns:
        points = points.groupBy(*location_keys, "label").agg(F.min("id").alias("id"))
        fields = ["id", "label"]
        find_pairs = _labelled_pairs_within_radius
    lowest_two = materialize(top_per_group(points, location_keys, ["id"], 2))
    candidates = find_pairs(
        lowest_two.select("group", "reach", position_struct(*fields).alias("a"))
    )
    a, b = (f"struct({side}.id, {side}.lat, {side}.lon)" for side in "ab")
    endpoints = f"least({a}, {b}) AS first", f"greatest({a}, {b}) AS second"
    pairs = candidates.selectExpr("group", *endpoints).withColumn(
        "km", distance_km("first", "second")
    )
    return top_per_group(
        pairs, ["group"], ["km", "first.id", "second.id"], k, "pair_rank"
    )


def _pairs_within_radius(sites: DataFrame) -> DataFrame:
    sites = sites.select(
        "*", grid.search_cell_size(F.col("reach"), _CELL_WIDTH_IN_RADII)
    )
    targets = sites.selectExpr("group", "a AS b", "cell_degrees")
    pairs = grid.join_nearby(sites, targets, ["group"], F.col("reach"))
    return pairs.filter("a.id < b.id").filter(chord_km("a", "b") <= F.col("reach"))


def _labelled_pairs_within_radius(sites: DataFrame) -> DataFrame:
    """Return candidate pairs of sites with different labels.

    Sites that share a label can make a cell dense without reducing the search radius, so the join
    runs on their bounding boxes.
    """
    radius = F.col("reach")
    cells = grid.with_cell(
        sites.withColumn("cell_degrees", grid.cell_degrees_for_diameter(radius / 2)),
        "a",
    )
    members = cells.selectExpr(
        "struct(group, reach, a.label, cell_row, cell_col) AS key", "a AS p"
    )
    queries = (
        boxes.summarise(members, boxes.SPACE)
        .selectExpr("box.key.group", "box.key.reach", "box AS a")
        .select("*", grid.search_cell_size(radius, _CELL_WIDTH_IN_RADII))
    )
    targets = queries.selectExpr("group", "a AS b", "cell_degrees")
    box_pairs = (
        grid.join_nearby(queries, targets, ["group"], radius * 2)
        .filter("a.id < b.id AND a.key.label <> b.key.label")
        .filter(boxes.min_box_distance_km("a", "b") <= radius)
        .selectExpr("group AS question", "a", "b")
    )

    def prune_by_upper_bound(pairs: DataFrame) -> DataFrame:
        bounds = pairs.groupBy("question").agg(
            chord_search_radius(F.min(chord_km("a", "b"))).alias("reach")
        )
        return pairs.join(bounds, "question").filter(
            boxes.min_box_distance_km("a", "b") <= radius
        )

    candidates = boxes.find_candidate_pairs(
        box_pairs, members, boxes.SPACE, prune_by_upper_bound
    )
    return candidates.withColumnRenamed("question", "group")

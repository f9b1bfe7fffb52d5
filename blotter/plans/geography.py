"""Spatial queries over the incidents table: distances, neighbours, clusters and centres.

Rows without a valid location are excluded, and duplicates are counted once. Distances are WGS-84
geodesics in km, and ties are broken by lowest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import is_non_empty
from blotter.functions.locations import is_valid_point, line_string
from blotter.functions.times import DAY, HOUR, MINUTE, utc_date, utc_week_start
from blotter.operators.records import (
    deduplicate_incidents,
    filter_has_event_time,
    with_valid_point,
)
from blotter.operators.spatial import centres, clusters, maps, proximity
from blotter.operators.spatial.closest_pair import (
    closest_pair,
    closest_distinct_pairs,
    with_pair_records,
)
from blotter.operators.spatial.nearest import find_nearest_neighbours
from blotter.operators.spatial.spread import median_pair_distance
from blotter.operators.windows import WINDOW, with_window
from blotter.sources.messages import BAD_POINT
from blotter.sources.sinks import AppendTable
from blotter.sources.tables import read_incidents, read_point_pairs
from blotter.storage import materialize, scratch_path

CITY = centres.BoundingBox(south=41.2, north=41.4, west=-141.7, east=-141.3)


def _read_located_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_valid_point(read_incidents(spark, data_dir))


def _read_dated_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_has_event_time(_read_located_incidents(spark, data_dir)).withColumn(
        "event_date", utc_date("event_time")
    )


def build_pair_segments(pairs: DataFrame, quarantine: str) -> DataFrame:
    """Build GeoJSON line segments from point pairs, appending invalid pairs to ``quarantine``."""
    endpoints = {
        name: F.expr(f"struct(lat{n} AS lat, lon{n} AS lon)")
        for n, name in ((1, "a"), (2, "b"))
    }
    pairs = pairs.withColumns(endpoints)
    is_valid = is_valid_point("a") & is_valid_point("b")
    invalid_pairs = (
        pairs.filter(~is_valid).drop(*endpoints).withColumn("reason", F.lit(BAD_POINT))
    )
    AppendTable(pairs.sparkSession, quarantine, invalid_pairs.schema).append(
        invalid_pairs
    )
    segments = maps.with_segment_columns(pairs.filter(is_valid), "a", "b")
    geojson = F.to_json(line_string("a", "b")).alias("geojson")
    return segments.select(
        "pair_id", "district", "km", "mid_lat", "mid_lon", "label", geojson
    )


def closest_pair_per_window(
    incidents: DataFrame, key: str, window_seconds: int
) -> DataFrame:
    """Return the closest pair per key and window, with its ids, ``km`` and both timestamped records."""
    points = materialize(
        with_window(with_valid_point(incidents.distinct()), window_seconds)
    )
    return with_pair_records(
        closest_pair(points, [key, *WINDOW]), points, incidents.columns
    )


def pair_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a line segment for each valid point pair, with its length, midpoint and label."""
    return build_pair_segments(
        read_point_pairs(spark, data_dir), scratch_path(spark, "quarantine")
    )


def closest_pair_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest pair of incidents per district and hour, or nulls if there is only one incident."""
    columns = ["pdid", "event_time", "pddistrict", "location"]
    incidents = read_incidents(spark, data_dir).select(columns)
    return closest_pair_per_window(incidents, "pddistrict", HOUR).selectExpr(
        "pddistrict",
        *WINDOW,
        "members AS incidents",
        "first_id AS first_pdid",
        "second_id AS second_pdid",
        "km AS min_distance",
        "first.location AS first_location",
        "second.location AS second_location",
    )


def cross_district_closest_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest pair of incidents from different districts in each hour."""
    hourly = with_window(
        _read_located_incidents(spark, data_dir).filter("pddistrict IS NOT NULL"), HOUR
    )
    points = deduplicate_incidents(hourly, "window_start", "pddistrict", "point")
    pairs = closest_pair(
        points, ["window_start"], differing=F.col("pddistrict")
    ).dropna()
    return with_pair_records(
        pairs, read_incidents(spark, data_dir), ["pddistrict"]
    ).selectExpr(
        "window_start AS hour_start",
        "first_id AS first_pdid",
        "second_id AS second_pdid",
        "first.pddistrict AS first_district",
        "second.pddistrict AS second_district",
        "km",
    )


def closest_places_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest pair of distinct points per district and day, and write a GeoJSON layer."""
    keys = ["pddistrict", "event_date"]
    pairs = closest_distinct_pairs(_read_dated_incidents(spark, data_dir), keys)
    segments = materialize(maps.with_segment_columns(pairs, "first", "second"))
    layer_path = scratch_path(spark, "map-layer")
    maps.write_line_features(segments, "first", "second", [*keys, "label"], layer_path)
    id_exprs = "first.id AS first_pdid", "second.id AS second_pdid"
    return segments.selectExpr(*keys, *id_exprs, "km", "mid_lat", "mid_lon", "label")


def top_closest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five closest pairs of distinct points per category, across all dates."""
    return closest_distinct_pairs(
        _read_located_incidents(spark, data_dir), ["category"], k=5
    ).selectExpr(
        "category",
        "pair_rank",
        "first.id AS first_pdid",
        "second.id AS second_pdid",
        "km",
    )


def nearest_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each incident's nearest neighbour on the same day."""
    points = materialize(
        deduplicate_incidents(
            _read_dated_incidents(spark, data_dir), "event_date", "point"
        )
    )
    return find_nearest_neighbours(points, ["event_date"]).withColumnRenamed(
        "nearest_id", "nearest_pdid"
    )


def near_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incident, count the incidents within 200 m during the preceding hour."""
    points = deduplicate_incidents(
        _read_dated_incidents(spark, data_dir), "event_time", "category", "point"
    )
    neighbour_counts = proximity.count_preceding_neighbours(
        points, km=0.2, horizon_seconds=HOUR, label="category"
    )
    return neighbour_counts.withColumnsRenamed(
        {"same_label": "same_category", "latest_id": "latest_pdid"}
    )


def incident_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incidents into connected components, linking those within 200 m and ten minutes."""
    points = deduplicate_incidents(
        _read_dated_incidents(spark, data_dir), "event_time", "point"
    )
    return clusters.find_linked_chains(points, km=0.2, gap_seconds=10 * MINUTE)


def daily_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily hot spots with DBSCAN, where a core point has at least five incidents within 100 m."""
    points = deduplicate_incidents(
        _read_dated_incidents(spark, data_dir), "event_time", "point"
    )
    return clusters.density_clusters(points, DAY, km=0.1, min_neighbours=5).selectExpr(
        "pdid", "date_from_unix_date(period) AS event_date", "role", "cluster_id"
    )


def weekly_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly incidents on a 1/256-degree grid, per cell and per 3x3 neighbourhood."""
    points = deduplicate_incidents(
        _read_dated_incidents(spark, data_dir),
        utc_week_start("event_time").alias("week_start"),
        "point",
    )
    return maps.build_heat_map(points, ["week_start"], cells_per_degree=256)


def location_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents over 10 km from their district's median location, such as placeholder points."""
    with_district = _read_located_incidents(spark, data_dir).filter(
        is_non_empty("pddistrict")
    )
    points = materialize(deduplicate_incidents(with_district, "pddistrict", "point"))
    return maps.find_location_outliers(points, ["pddistrict"], km=10).selectExpr(
        "pdid",
        "pddistrict",
        "middle.lat AS middle_lat",
        "middle.lon AS middle_lon",
        "km",
    )


def approx_median_pair_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median pairwise distance per district and day from a sample of pairs."""
    keys = ["pddistrict", "event_date"]
    points = deduplicate_incidents(
        _read_dated_incidents(spark, data_dir), *keys, "point"
    )
    return median_pair_distance(points, keys).withColumnRenamed("members", "incidents")


def district_median_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's geometric median, which minimizes the mean distance to its incidents."""
    with_district = _read_located_incidents(spark, data_dir).filter(
        "pddistrict IS NOT NULL"
    )
    points = deduplicate_incidents(with_district, "pddistrict", "point")
    return centres.geometric_medians(points, ["pddistrict"]).withColumnRenamed(
        "members", "incidents"
    )


def patrol_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place twenty patrol centres in the city by k-means clustering of incident locations."""
    centroids = centres.k_means(
        deduplicate_incidents(_read_located_incidents(spark, data_dir), "point"),
        CITY,
        grid_shape=(4, 5),
    )
    return centroids.withColumnRenamed("members", "incidents")

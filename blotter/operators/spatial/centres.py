"""Per-group geometric medians and k-means clustering within an area.

Both algorithms need many iterations. These run on a fixed-size weighted summary built by Spark, and
only the few passes that verify and refine the result scan all points.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import centre_steps
from blotter.functions.columns import group_key
from blotter.functions.distance import chord_km, distance_km, position_struct
from blotter.storage import materialize

# Ratio of a summary cell's distance from the centre to its width, which is at least about a
# centimetre. This gives a few hundred cells for each of about 30 doublings of the distance.
_CELLS_PER_DISTANCE = 8
_INNERMOST_RADIUS_KM = 1e-4

_MEDIAN_STEP_SCHEMA = "next_lat double, next_lon double, gain_km double"

# Convergence usually takes two or three passes; reaching this limit means the search has failed.
_MAX_PASSES = 100

_SUMMARY_CELLS_PER_SIDE = 128


def _aggregate_weighted_points(df: DataFrame, *keys) -> DataFrame:
    points_df = df.groupBy(*keys, "point.lat", "point.lon").agg(
        F.count("*").alias("weight")
    )
    return materialize(points_df)


def geometric_medians(
    df: DataFrame, keys: Sequence[str], tolerance_km: float = 0.0005
) -> DataFrame:
    """Return each group's ``members`` count and the ``lat`` and ``lon`` that minimise ``mean_km``.

    Each pass aggregates the points into cells that get finer towards the current centre, then
    moves the centre to the geometric median of those cells. A group has converged when another
    step would reduce its mean distance by less than ``tolerance_km``.
    """
    points_df = _aggregate_weighted_points(df, group_key(keys))
    points_df = points_df.select("group", position_struct("weight").alias("p"))
    centres_df = points_df.groupBy("group").agg(
        *(
            F.percentile_approx(f"p.{axis}", 0.5, 100).alias(axis)
            for axis in ("lat", "lon")
        )
    )
    centres_df = materialize(centres_df)
    converged_dfs = []
    for _ in range(_MAX_PASSES):
        steps_df = materialize(_compute_median_steps(points_df, centres_df))
        has_converged = F.col("gain_km") < tolerance_km
        converged_dfs.append(
            steps_df.where(has_converged).select(
                "group.*", "members", "lat", "lon", "mean_km"
            )
        )
        centres_df = steps_df.where(~has_converged).selectExpr(
            "group", "next_lat AS lat", "next_lon AS lon"
        )
        if centres_df.isEmpty():
            return reduce(DataFrame.union, converged_dfs)
    raise RuntimeError(f"the medians still moved after {_MAX_PASSES} passes")


def _compute_median_steps(points_df: DataFrame, centres_df: DataFrame) -> DataFrame:
    """Compute each centre's exact ``mean_km``, its next estimate and the improvement ``gain_km``."""
    ring = F.floor(
        F.log2(F.greatest(chord_km("p", "centre"), F.lit(_INNERMOST_RADIUS_KM)))
    )
    cell_indices = [
        F.expr(
            f"floor((p.{axis} - centre.{axis}) * {_CELLS_PER_DISTANCE} / pow(2, ring))"
        )
        for axis in "xyz"
    ]
    median_step_udf = F.arrow_udf(centre_steps.median_moves, _MEDIAN_STEP_SCHEMA)
    return (
        points_df.join(
            centres_df.select("group", position_struct().alias("centre")), "group"
        )
        .withColumns({"ring": ring, "km": distance_km("p", "centre")})
        .groupBy("group", "centre.lat", "centre.lon", "ring", *cell_indices)
        .agg(
            *(F.expr(f"sum(p.{axis} * p.weight) AS {axis}") for axis in "xyz"),
            F.expr("sum(p.weight) AS weight"),
            F.expr("sum(km * p.weight) AS km"),
        )
        .repartition(points_df.sparkSession.sparkContext.defaultParallelism, "group")
        .groupBy("group", "lat", "lon")
        .agg(
            F.expr("sum(weight) AS members"),
            F.expr("sum(km) / sum(weight) AS mean_km"),
            F.expr("sort_array(collect_list(array(x, y, z, double(weight)))) AS cells"),
        )
        .withColumn("move", median_step_udf("lat", "lon", "cells"))
        .select("group", "members", "lat", "lon", "mean_km", "move.*")
    )


@dataclass(frozen=True)
class BoundingBox:
    """A rectangle in degrees, with inclusive bounds, that does not cross the antimeridian."""

    south: float
    north: float
    west: float
    east: float

    def cell_middles(self, num_rows: int, num_columns: int) -> np.ndarray:
        """Return the ``(lat, lon)`` centre of each cell in a uniform grid."""
        lats = self.south + (np.arange(num_rows) + 0.5) / num_rows * (
            self.north - self.south
        )
        lons = self.west + (np.arange(num_columns) + 0.5) / num_columns * (
            self.east - self.west
        )
        return np.array([(lat, lon) for lat in lats for lon in lons])


def k_means(
    df: DataFrame,
    area: BoundingBox,
    grid_shape: tuple[int, int],
    tolerance_km: float = 0.025,
) -> DataFrame:
    """Cluster points in an area, returning ``centre_id``, ``lat``, ``lon``, ``members``, ``mean_km``.

    Runs Lloyd's algorithm, initialised from the cell centres of a uniform grid, so there is one
    centre per cell of ``grid_shape``, or one per distinct point if there are fewer points than
    cells. It converges when no cluster is empty and every centre is within ``tolerance_km`` of its
    cluster's mean. Centres are numbered from south to north.
    """
    points_df = _aggregate_weighted_points(
        df.where(
            F.col("point.lat").between(area.south, area.north)
            & F.col("point.lon").between(area.west, area.east)
        )
    )
    initial_centres = area.cell_middles(*grid_shape)
    first_points = np.array(
        points_df.select("lat", "lon").take(len(initial_centres) + 1)
    ).reshape(-1, 2)
    if len(first_points) <= len(initial_centres):
        centres = first_points
    else:
        centres = centre_steps.run_lloyd(
            _summarise_area(points_df, area), initial_centres
        )

    for _ in range(_MAX_PASSES):
        centres = centres[np.lexsort(centres.T[::-1])]
        cluster_stats = _compute_cluster_stats(points_df, centres)
        new_centres = centre_steps.update_centres(cluster_stats, len(centres))
        if len(cluster_stats) == len(centres) and centre_steps.all_within_distance(
            centres, new_centres, tolerance_km
        ):
            break
        centres = new_centres
    else:
        raise RuntimeError(f"the centres still moved after {_MAX_PASSES} passes")
    result = cluster_stats.assign(
        centre_id=cluster_stats["centre"] + 1, lat=centres[:, 0], lon=centres[:, 1]
    )
    return df.sparkSession.createDataFrame(
        result[["centre_id", "lat", "lon", "members", "mean_km"]],
        "centre_id int, lat double, lon double, members long, mean_km double",
    )


def _weighted_mean_point() -> list[Column]:
    """Return the weighted mean, rounded to mask summation order and clamped to the points' bounds."""
    means = {
        axis: f"round(sum({axis} * weight) / sum(weight), 8)" for axis in ("lat", "lon")
    }
    return [
        F.expr(f"greatest(min({axis}), least(max({axis}), {mean})) AS {axis}")
        for axis, mean in means.items()
    ]


def _summarise_area(points_df: DataFrame, area: BoundingBox) -> np.ndarray:
    """Return ``(lat, lon, weight)`` for each non-empty cell of a fixed grid over the area."""
    cells_df = points_df.groupBy(
        F.expr(
            f"width_bucket(lat, {area.south}D, {area.north}D, {_SUMMARY_CELLS_PER_SIDE})"
        ),
        F.expr(
            f"width_bucket(lon, {area.west}D, {area.east}D, {_SUMMARY_CELLS_PER_SIDE})"
        ),
    ).agg(*_weighted_mean_point(), F.sum("weight").alias("weight"))
    return np.array(sorted(cells_df.select("lat", "lon", "weight").collect()))


def _compute_cluster_stats(points_df: DataFrame, centres: np.ndarray) -> pd.DataFrame:
    """Return one row of statistics per non-empty cluster, ordered by centre index."""
    nearest_centre_udf = F.arrow_udf(
        centre_steps.make_nearest_centre_fn(centres), "centre int, km double"
    )
    return (
        points_df.withColumn("nearest", nearest_centre_udf("lat", "lon"))
        .groupBy("nearest.centre")
        .agg(
            F.sum("weight").alias("members"),
            *_weighted_mean_point(),
            F.expr("round(sum(nearest.km * weight) / sum(weight), 9) AS mean_km"),
            F.expr(
                "max(struct(nearest.km AS far_km, lat AS far_lat, lon AS far_lon)) AS farthest"
            ),
        )
        .select("centre", "members", "lat", "lon", "mean_km", "farthest.*")
        .toPandas()
        .sort_values("centre")
    )

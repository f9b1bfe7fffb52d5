"""Measure each group's spatial spread as its median pairwise distance."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from blotter.functions.ellipsoid import (
    SHORT_RANGE_KM,
    arc_distances_km,
    geodesic_distances_km,
    lat_lon_to_ecef,
)
from blotter.functions.shipping import register_pickle_by_value
from blotter.operators.sampling import sample_per_group

register_pickle_by_value(__name__)

# The estimate's quantile among all pairs has a standard deviation of at most about 0.016 from row
# sampling and 0.007 from pair sampling.
MAX_SAMPLE_ROWS = 1000
MAX_SAMPLE_PAIRS = 5000


def median_pair_distance(
    df: DataFrame, keys: Sequence[str], id_column: str = "pdid"
) -> DataFrame:
    """Return the ``pairs`` count and ``median_km`` for each group with at least two ``members``.

    The median is exact for groups of up to 100 rows. For larger groups it is estimated from a
    deterministic fixed-size sample, so the work per group is bounded.
    """
    return (
        sample_per_group(df, keys, MAX_SAMPLE_ROWS, id_column)
        .filter("n_seen > 1")
        .groupBy(*keys, F.col("n_seen").alias("members"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(slot, point.lat, point.lon))) AS sample"
            )
        )
        .select(
            *keys,
            "members",
            F.expr("CAST(members AS DECIMAL(19)) * (members - 1) div 2 AS pairs"),
            F.arrow_udf(_compute_median_distances, DoubleType())(
                "sample.lat", "sample.lon"
            ).alias("median_km"),
        )
    )


def _compute_median_distances(lats: pa.Array, lons: pa.Array) -> pa.Array:
    samples = (
        (lat.values.to_numpy(), lon.values.to_numpy()) for lat, lon in zip(lats, lons)
    )
    return pa.array(
        [_estimate_median_distance(*sample) for sample in samples], pa.float64()
    )


def _estimate_median_distance(lat: np.ndarray, lon: np.ndarray) -> float:
    """Estimate the median pairwise distance of points given in random order.

    Each point is paired with the next few, wrapping around, so all points are used equally often.
    """
    num_points = len(lat)
    offsets, a = np.divmod(
        np.arange(min(MAX_SAMPLE_PAIRS, num_points * (num_points - 1) // 2)), num_points
    )
    b = (a + offsets + 1) % num_points
    positions = lat_lon_to_ecef(lat, lon)
    distances_km = np.sort(arc_distances_km(positions[a], positions[b]))
    if distances_km[len(distances_km) // 2] > SHORT_RANGE_KM:
        distances_km = geodesic_distances_km(lat[a], lon[a], lat[b], lon[b])
    return float(np.median(distances_km))

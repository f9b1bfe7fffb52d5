"""WGS-84 distances as column expressions.

A *point* is a struct column with ``lat`` and ``lon`` in degrees. A *position* is a struct that also
has Earth-centred (ECEF) ``x``, ``y`` and ``z`` in km, which lets a join compare straight-line
distances (chords) without trigonometry. The functions take the names of such columns.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from blotter.functions.ellipsoid import (
    ECCENTRICITY_SQUARED,
    EQUATORIAL_RADIUS_KM,
    MAX_CURVATURE_RADIUS_KM,
    MEAN_RADIUS_KM,
    SHORT_RANGE_KM,
    geodesic_distances_km,
)
from blotter.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Longer than any chord.
UNBOUNDED_RANGE_KM = 2.1 * EQUATORIAL_RADIUS_KM


def _meridian_coordinates_sql(lat: str) -> tuple[str, str]:
    """Build SQL for a latitude's distance from the Earth's axis (0 at a pole) and its ECEF z."""
    sin_lat = f"sin(radians({lat}))"
    normal_radius = f"{EQUATORIAL_RADIUS_KM}D / sqrt(1 - {ECCENTRICITY_SQUARED}D * {sin_lat} * {sin_lat})"
    return (
        f"({normal_radius} * sin(radians(90 - abs({lat}))))",
        f"({normal_radius} * {1 - ECCENTRICITY_SQUARED}D * {sin_lat})",
    )


def position_struct(*fields: str) -> Column:
    """Build a position struct from the ``lat`` and ``lon`` columns, including extra ``fields``."""
    parallel_radius, z = _meridian_coordinates_sql("lat")
    return F.expr(f"""struct(
            {", ".join([*fields, "lat", "lon"])},
            {parallel_radius} * cos(radians(lon)) AS x,
            {parallel_radius} * sin(radians(lon)) AS y,
            {z} AS z
        )""")


def canonical_coordinates(point: str) -> list[Column]:
    """Return a point's canonical ``lat`` and ``lon``: longitude 0 at the poles, 180 for -180."""
    lat, lon = f"{point}.lat", f"{point}.lon"
    return [
        F.expr(f"{lat} + 0D AS lat"),
        F.expr(f"if(abs({lat}) = 90, 0D, if({lon} = -180, 180D, {lon} + 0D)) AS lon"),
    ]


def chord_km(a: str, b: str) -> Column:
    """Compute the straight-line distance between two positions."""
    squared_diffs = (
        f"({a}.{axis} - {b}.{axis}) * ({a}.{axis} - {b}.{axis})" for axis in "xyz"
    )
    return F.expr(f"sqrt({' + '.join(squared_diffs)})")


def geodesic_to_chord_km(km: float) -> float:
    """Convert a geodesic distance of at most ``SHORT_RANGE_KM`` to its chord length."""
    if not 0 < km <= SHORT_RANGE_KM:
        raise ValueError(
            f"a radius must be above 0 and at most {SHORT_RANGE_KM} km, not {km}"
        )
    return 2 * MEAN_RADIUS_KM * math.sin(km / (2 * MEAN_RADIUS_KM))


def distance_upper_bound_sql(a: str, b: str) -> str:
    """Build SQL for a cheap upper bound on the distance between two points."""
    north = f"({a}.lat - {b}.lat)"
    east = f"(({a}.lon - {b}.lon) * cos(radians(greatest(0, abs({a}.lat) - abs({north})))))"
    max_km_per_degree = math.radians(MAX_CURVATURE_RADIUS_KM)
    return f"sqrt({north} * {north} + {east} * {east}) * {max_km_per_degree}D"


def short_distance_km(a: str, b: str) -> Column:
    """Compute the geodesic distance for points at most ``SHORT_RANGE_KM`` apart, without a UDF.

    An arc with a small central angle is longer than its chord by a factor of ``1 + angle**2 / 24``.
    The result depends only on the latitudes and the longitude difference, so mirrored pairs tie
    exactly.
    """
    (radius_a, z_a), (radius_b, z_b) = (
        _meridian_coordinates_sql(f"{point}.lat") for point in (a, b)
    )
    lon_diff = (
        f"least(abs({a}.lon - {b}.lon), (180 - abs({a}.lon)) + (180 - abs({b}.lon)))"
    )
    lon_term = f"pow(2 * sin(radians({lon_diff}) / 2), 2)"
    meridian_term = f"pow({radius_a} - {radius_b}, 2) + pow({z_a} - {z_b}, 2)"
    cos_product = f"cos(radians({a}.lat)) * cos(radians({b}.lat))"
    angle_squared = f"pow(radians({a}.lat - {b}.lat), 2) + {cos_product} * {lon_term}"
    return F.expr(
        f"sqrt({meridian_term} + {radius_a} * {radius_b} * {lon_term}) * (1 + ({angle_squared}) / 24)"
    )


def distance_km(a: str, b: str) -> Column:
    """Compute the geodesic distance between two points at any range; null if either is null.

    Short-range pairs are computed in the JVM. Spark evaluates a Python UDF for every row, even
    inside ``when``, so those rows pass nulls to the UDF, which skips them.
    """
    is_far = f"{distance_upper_bound_sql(a, b)} > {SHORT_RANGE_KM}D"
    coords = [
        F.expr(f"if({is_far}, {point}.{axis}, NULL)")
        for point in (a, b)
        for axis in ("lat", "lon")
    ]
    return F.coalesce(
        F.arrow_udf(_long_distance_km, DoubleType())(*coords), short_distance_km(a, b)
    )


def _long_distance_km(
    lat1: pa.Array, lon1: pa.Array, lat2: pa.Array, lon2: pa.Array
) -> pa.Array:
    coords = np.array(
        [column.to_numpy(zero_copy_only=False) for column in (lat1, lon1, lat2, lon2)]
    )
    null_mask = np.isnan(coords).any(axis=0)
    km = np.zeros(len(null_mask))
    km[~null_mask] = geodesic_distances_km(*coords[:, ~null_mask])
    return pa.array(km, mask=null_mask)

"""Geodesics on the WGS-84 ellipsoid at any range, vectorised for use on executors.

Follows Karney (Algorithms for Geodesics, 2013): with the points in canonical configuration, the
longitude that a geodesic spans increases with its initial azimuth, so bisection finds the azimuth
even for nearly antipodal points. The two integrals along the path use Vincenty's series (1975).
"""

from __future__ import annotations

import numpy as np

from blotter.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Defining parameters of the WGS-84 ellipsoid.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563

POLAR_RADIUS_KM = EQUATORIAL_RADIUS_KM * (1 - FLATTENING)
MEAN_RADIUS_KM = (2 * EQUATORIAL_RADIUS_KM + POLAR_RADIUS_KM) / 3
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
SECOND_ECCENTRICITY_SQUARED = ECCENTRICITY_SQUARED / (1 - ECCENTRICITY_SQUARED)
MIN_CURVATURE_RADIUS_KM = POLAR_RADIUS_KM**2 / EQUATORIAL_RADIUS_KM
MAX_CURVATURE_RADIUS_KM = EQUATORIAL_RADIUS_KM**2 / POLAR_RADIUS_KM

# Up to this range, geodesic distance can be computed from the chord without iteration.
SHORT_RANGE_KM = 20.0

# Exceeds the floating-point rounding error of an Earth-centred (ECEF) position.
ROUNDING_TOLERANCE_KM = 1e-9

_BISECTION_ITERATIONS = 30


def chord_search_radius(chord):
    """Return a chord radius covering all pairs whose geodesic is no longer than that of ``chord``.

    A shorter geodesic can have a longer chord, but by less than the ratio of the maximum to the
    minimum radius of curvature, 1.0101. Accepts an array or a column.
    """
    return chord * 1.02 + ROUNDING_TOLERANCE_KM


def lat_lon_to_ecef(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Convert points to ECEF ``x, y, z`` in km, stacked along the last axis."""
    sin_lat = np.sin(np.radians(lat))
    cos_lat = np.sin(np.radians(90 - np.abs(lat)))
    normal_radius = EQUATORIAL_RADIUS_KM / np.sqrt(
        1 - ECCENTRICITY_SQUARED * sin_lat**2
    )
    parallel_radius = normal_radius * cos_lat
    lon = np.radians(lon)
    z = normal_radius * (1 - ECCENTRICITY_SQUARED) * sin_lat
    return np.stack(
        [parallel_radius * np.cos(lon), parallel_radius * np.sin(lon), z], axis=-1
    )


def arc_distances_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute mean-sphere arc lengths between ECEF points, accurate to 0.2 mm at short range."""
    chords = np.sqrt(sum((a[..., axis] - b[..., axis]) ** 2 for axis in range(3)))
    return 2 * MEAN_RADIUS_KM * np.arcsin(np.minimum(1, chords / (2 * MEAN_RADIUS_KM)))


def geodesic_distances_km(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Compute geodesic distances for equal-length arrays, iterating only on long-range pairs.

    Longitudes are used only through their difference, so mirrored and shifted pairs tie exactly.
    """
    half_dlon = _longitude_difference(lon1, lon2) / 2
    chords = np.linalg.norm(
        lat_lon_to_ecef(lat1, -half_dlon) - lat_lon_to_ecef(lat2, half_dlon), axis=-1
    )
    cos_product = np.cos(np.radians(lat1)) * np.cos(np.radians(lat2))
    angle_squared = (
        np.radians(lat1 - lat2) ** 2
        + cos_product * (2 * np.sin(np.radians(half_dlon))) ** 2
    )
    km = chords * (1 + angle_squared / 24)
    is_far = km > SHORT_RANGE_KM
    if is_far.any():
        km[is_far] = solve_inverse_geodesic(
            lat1[is_far], lon1[is_far], lat2[is_far], lon2[is_far]
        )[0]
    return km


def solve_inverse_geodesic(lat1, lon1, lat2, lon2) -> tuple[np.ndarray, np.ndarray]:
    """Return the geodesic distance in km and the azimuth at point 1 in radians east of north."""
    eastward = (lon2 - lon1 + 180.0) % 360.0 - 180.0
    target_dlon = np.radians(_longitude_difference(lon1, lon2))

    # Canonical configuration: head east from the point nearer a pole, reflected to the south.
    swapped = np.abs(lat1) < np.abs(lat2)
    start_lat = np.where(swapped, lat2, lat1)
    end_lat = np.where(swapped, lat1, lat2)
    lat_sign = np.where(start_lat > 0, -1.0, 1.0)
    reduced_lats = (
        *_reduced_latitude(start_lat * lat_sign),
        *_reduced_latitude(end_lat * lat_sign),
    )

    azimuth = np.full(np.broadcast(start_lat, target_dlon).shape, np.pi / 2)
    for iteration in range(_BISECTION_ITERATIONS):
        step = np.pi / 2 ** (iteration + 2)
        azimuth += np.where(
            _GeodesicPath(azimuth, *reduced_lats).longitude_gain() < target_dlon,
            step,
            -step,
        )

    # First-order correction: moving the endpoint along its parallel lengthens the path at the rate
    # of Clairaut's constant, so the remaining error is quadratic in the bisection error.
    path = _GeodesicPath(azimuth, *reduced_lats)
    km = path.length_km() + EQUATORIAL_RADIUS_KM * path.clairaut * (
        target_dlon - path.longitude_gain()
    )
    northward = np.where(swapped, -path.north_at_end, path.north_at_start) * lat_sign
    return np.maximum(km, 0.0), np.arctan2(
        np.copysign(path.clairaut, eastward), northward
    )


def _longitude_difference(lon1, lon2) -> np.ndarray:
    """Return the shortest difference in degrees, rounding symmetrically across the antimeridian."""
    return np.minimum(np.abs(lon2 - lon1), (180 - np.abs(lon1)) + (180 - np.abs(lon2)))


def _reduced_latitude(lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sine and cosine of the latitude on the auxiliary sphere."""
    sine = (1 - FLATTENING) * np.sin(np.radians(lat))
    cosine = np.cos(np.radians(lat))
    norm = np.hypot(sine, cosine)
    return sine / norm, cosine / norm


class _GeodesicPath:
    """Geodesics from a start latitude, at given azimuths, to a northbound crossing of another."""

    def __init__(self, azimuth, sin_start, cos_start, sin_end, cos_end):
        self.clairaut = np.sin(azimuth) * cos_start
        self.north_at_start = np.cos(azimuth) * cos_start
        cos_squared_diff = np.where(
            cos_start < -sin_start,
            (cos_end - cos_start) * (cos_end + cos_start),
            (sin_start - sin_end) * (sin_start + sin_end),
        )
        self.north_at_end = np.sqrt(
            self.north_at_start**2 + np.maximum(cos_squared_diff, 0.0)
        )

        abs_sin_start = np.abs(sin_start)
        arc_to_equator = np.arctan2(abs_sin_start, self.north_at_start)
        arc_from_equator = np.arctan2(sin_end, self.north_at_end)
        self._arc = arc_to_equator + arc_from_equator
        self._cos_middle = np.cos(arc_from_equator - arc_to_equator)
        self._tilt = 1 - self.clairaut**2
        self._gain_on_sphere = np.arctan2(
            self.clairaut * abs_sin_start, self.north_at_start
        ) + np.arctan2(self.clairaut * sin_end, self.north_at_end)

    def longitude_gain(self) -> np.ndarray:
        arc, cos_mid = self._arc, self._cos_middle
        c = FLATTENING / 16 * self._tilt * (4 + FLATTENING * (4 - 3 * self._tilt))
        series = arc + c * np.sin(arc) * (
            cos_mid + c * np.cos(arc) * (2 * cos_mid**2 - 1)
        )
        return self._gain_on_sphere - (1 - c) * FLATTENING * self.clairaut * series

    def length_km(self) -> np.ndarray:
        arc, cos_mid = self._arc, self._cos_middle
        root = np.sqrt(1 + SECOND_ECCENTRICITY_SQUARED * self._tilt)
        k = (root - 1) / (root + 1)
        a = (1 + k**2 / 4) / (1 - k)
        b = k * (1 - 3 * k**2 / 8)
        third_order = (
            b / 6 * cos_mid * (4 * np.sin(arc) ** 2 - 3) * (4 * cos_mid**2 - 3)
        )
        second_order = b / 4 * (np.cos(arc) * (2 * cos_mid**2 - 1) - third_order)
        return POLAR_RADIUS_KM * a * (arc - b * np.sin(arc) * (cos_mid + second_order))

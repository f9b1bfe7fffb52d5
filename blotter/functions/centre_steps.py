"""Numerical steps for the geometric median and k-means, run on bounded-size summaries."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa

from blotter.functions.ellipsoid import (
    ECCENTRICITY_SQUARED,
    MEAN_RADIUS_KM,
    arc_distances_km,
    lat_lon_to_ecef,
    solve_inverse_geodesic,
)
from blotter.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_ITERATIONS = 300
_EPSILON_KM = 1e-7

# Line search multipliers, because the plain Weiszfeld step converges slowly on a flat objective.
_STEP_MULTIPLIERS = 4.0 ** np.arange(8)

# Number of highest-weight cells tried as starting points, since a sphere can have several local
# minima.
_MAX_RESTARTS = 64


def _ecef_to_lat_lon(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert Earth-centred (ECEF) direction vectors to latitude and longitude."""
    x, y, z = vectors.T
    lat = np.arctan2(z, (1 - ECCENTRICITY_SQUARED) * np.hypot(x, y))
    return np.degrees(lat), np.degrees(np.arctan2(y, x))


def median_moves(lats: pa.Array, lons: pa.Array, summaries: pa.Array) -> pa.Array:
    """Compute the geometric median of each centre's ``[x, y, z, weight]`` cells.

    Each result also holds ``gain_km``, the reduction in mean distance from moving the centre there.
    """
    steps = [
        _compute_median_step(
            lat.as_py(), lon.as_py(), cells.values.flatten().to_numpy().reshape(-1, 4)
        )
        for lat, lon, cells in zip(lats, lons, summaries)
    ]
    return pa.StructArray.from_arrays(
        list(zip(*steps)), ["next_lat", "next_lon", "gain_km"]
    )


def _compute_median_step(
    lat: float, lon: float, cells: np.ndarray
) -> tuple[float, float, float]:
    points = _ecef_to_lat_lon(cells[:, :3])
    weights = cells[:, 3] / cells[:, 3].sum()
    positions = lat_lon_to_ecef(*points)
    top_cells = np.argsort(-weights, kind="stable")[:_MAX_RESTARTS]
    restart = top_cells[
        np.argmin(arc_distances_km(positions[top_cells, None], positions) @ weights)
    ]

    def evaluate_centre(centre):
        km, azimuth = solve_inverse_geodesic(*centre, *points)
        return km @ weights, centre, km * np.exp(1j * azimuth)

    initial = evaluate_centre((lat, lon))
    best = min(
        initial,
        evaluate_centre((points[0][restart], points[1][restart])),
        key=lambda v: v[0],
    )
    for _ in range(_MAX_ITERATIONS):
        mean_km, centre, projected = best
        candidate = evaluate_centre(
            _offset_point(*centre, _planar_geometric_median(projected, weights))
        )
        if candidate[0] < mean_km:
            best = candidate
        if candidate[0] > mean_km - 100 * _EPSILON_KM:
            break
    return *map(float, best[1]), float(initial[0] - best[0])


def _planar_geometric_median(points: np.ndarray, weights: np.ndarray) -> complex:
    """Run Weiszfeld's algorithm in the complex plane, with the Vardi-Zhang rule at data points."""
    centre, mean_km = 0j, np.abs(points) @ weights
    for _ in range(_MAX_ITERATIONS):
        km = np.abs(points - centre)
        off_centre = km > _EPSILON_KM
        idw_weights = weights[off_centre] / km[off_centre]
        descent = (points[off_centre] - centre) @ idw_weights
        centre_weight = weights[~off_centre].sum()
        if abs(descent) <= centre_weight:
            break
        step = descent * (1 - centre_weight / abs(descent)) / idw_weights.sum()
        candidates = np.append(
            centre + step * _STEP_MULTIPLIERS,
            points[off_centre][np.argmax(idw_weights)],
        )
        mean_distances = np.abs(points - candidates[:, None]) @ weights
        if mean_distances.min() > mean_km - _EPSILON_KM:
            break
        centre = candidates[mean_distances.argmin()]
        mean_km = mean_distances.min()
    return centre


def _offset_point(lat: float, lon: float, offset: complex) -> tuple[float, float]:
    """Move a point approximately ``offset.real`` km north and ``offset.imag`` km east."""
    phi, lam = np.radians(lat), np.radians(lon)
    north = np.array(
        [-np.sin(phi) * np.cos(lam), -np.sin(phi) * np.sin(lam), np.cos(phi)]
    )
    east = np.array([-np.sin(lam), np.cos(lam), 0.0])
    angle = abs(offset) / MEAN_RADIUS_KM
    tangent = (offset.real * north + offset.imag * east) * np.sinc(angle / np.pi)
    return _ecef_to_lat_lon(lat_lon_to_ecef(lat, lon) * np.cos(angle) + tangent)


def run_lloyd(summary: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on ``(lat, lon, weight)`` rows. Empty clusters keep their centres."""
    points, weights = summary[:, :2], summary[:, 2]
    origin = lat_lon_to_ecef(*points[0])
    positions = lat_lon_to_ecef(*points.T) - origin
    for _ in range(_MAX_ITERATIONS):
        centre_positions = lat_lon_to_ecef(*centres.T) - origin
        nearest = np.argmin(
            (centre_positions**2).sum(axis=1) - 2 * positions @ centre_positions.T,
            axis=1,
        )
        totals = np.bincount(nearest, weights, len(centres))[:, None]
        sums = [np.bincount(nearest, weights * axis, len(centres)) for axis in points.T]
        new_centres = np.divide(
            np.transpose(sums), totals, out=centres.copy(), where=totals > 0
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def make_nearest_centre_fn(
    centres: np.ndarray,
) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Build a function that returns each point's nearest ``centre`` index and distance ``km``."""
    positions = lat_lon_to_ecef(*centres.T)

    def assign(lat: pa.Array, lon: pa.Array) -> pa.Array:
        km = arc_distances_km(
            lat_lon_to_ecef(lat.to_numpy(), lon.to_numpy())[:, None], positions
        )
        columns = [km.argmin(axis=1).astype(np.int32), km.min(axis=1)]
        return pa.StructArray.from_arrays(columns, ["centre", "km"])

    return assign


def update_centres(clusters: pd.DataFrame, k: int) -> np.ndarray:
    """Return the cluster means, reseeding empty clusters with the farthest members of others."""
    means = clusters[["lat", "lon"]].to_numpy()
    farthest = clusters.sort_values("far_km", ascending=False, kind="stable")[
        ["far_lat", "far_lon"]
    ]
    return np.concatenate([means, np.resize(farthest.to_numpy(), (k - len(means), 2))])


def all_within_distance(a: np.ndarray, b: np.ndarray, km: float) -> bool:
    """Check that each ``(lat, lon)`` in ``a`` is within ``km`` of its counterpart in ``b``."""
    return bool(np.all(solve_inverse_geodesic(*a.T, *b.T)[0] <= km))

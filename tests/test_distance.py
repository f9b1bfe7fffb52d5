"""Test distances against published values and numerical integration of the geodesic equations."""

from __future__ import annotations

import json

import numpy as np
import pytest

from blotter import schemas
from blotter.functions.distance import geodesic_to_chord_km, distance_km
from blotter.functions.ellipsoid import (
    ECCENTRICITY_SQUARED,
    EQUATORIAL_RADIUS_KM,
    lat_lon_to_ecef,
    solve_inverse_geodesic,
)
from blotter.operators.spatial.maps import with_segment_columns, write_line_features
from blotter.plans.geography import build_pair_segments, pair_segments
from tests.comparing import connect_duckdb
from tests.feeds import create_df

HALF_MERIDIAN_KM = 20003.931459

KNOWN_DISTANCES_KM = [
    (0, 0, 0, 1, 111.319491),
    (0, 0, 1, 0, 110.574389),
    (0, 179.99, 0, -179.99, 2.226390),
    (0, 0, 90, 0, 10001.965729),
    (90, 0, -90, 10, HALF_MERIDIAN_KM),
    (0, 0, 0, 180, HALF_MERIDIAN_KM),
    (45, 0, -45, 180, HALF_MERIDIAN_KM),
    (0, 0, 0.5, 179.5, 19936.288579),
    (0, 0, 0.5, 179.7, 19944.127421),
    (-30, 0, 29.9, 179.8, 19989.832828),
    (90, 10, 90, 50, 0),
    (12, 180, 12, -180, 0),
]
POINT_PAIR_SCHEMA = (
    "a struct<lat: double, lon: double>, b struct<lat: double, lon: double>"
)


def compute_spark_distances_km(spark, pairs) -> list[float]:
    pairs_df = create_df(
        spark, [((a, b), (c, d)) for a, b, c, d in pairs], POINT_PAIR_SCHEMA
    )
    return [row[0] for row in pairs_df.select(distance_km("a", "b")).collect()]


def integrate_geodesic(lat, lon, azimuth, km, steps=2000) -> np.ndarray:
    """Return the ECEF endpoint of a geodesic using Runge-Kutta integration.

    A geodesic accelerates only along the surface normal.
    """
    inv_axes_squared = (
        np.array([1, 1, 1 / (1 - ECCENTRICITY_SQUARED)]) / EQUATORIAL_RADIUS_KM**2
    )
    phi, lam = np.radians(lat), np.radians(lon)
    north = np.stack(
        [-np.sin(phi) * np.cos(lam), -np.sin(phi) * np.sin(lam), np.cos(phi)]
    )
    east = np.stack([-np.sin(lam), np.cos(lam), 0 * lam])
    heading = np.cos(azimuth) * north + np.sin(azimuth) * east
    state = np.stack([lat_lon_to_ecef(lat, lon), heading.T])

    def compute_increment(y):
        normal = y[0] * inv_axes_squared
        accel_scale = (y[1] ** 2 * inv_axes_squared).sum(axis=1) / (normal**2).sum(
            axis=1
        )
        return np.stack([y[1], -accel_scale[:, None] * normal]) * (km / steps)[:, None]

    for _ in range(steps):
        k1 = compute_increment(state)
        k2 = compute_increment(state + k1 / 2)
        k3 = compute_increment(state + k2 / 2)
        state = state + (k1 + 2 * k2 + 2 * k3 + compute_increment(state + k3)) / 6
    return state[0]


def test_distance_matches_known_values_and_is_symmetric(spark):
    distances = compute_spark_distances_km(
        spark, [case[:4] for case in KNOWN_DISTANCES_KM]
    )
    assert distances == pytest.approx(
        [case[4] for case in KNOWN_DISTANCES_KM], abs=1e-6
    )
    assert distances[-2:] == [0, 0]
    assert distances == compute_spark_distances_km(
        spark, [(*case[2:4], *case[:2]) for case in KNOWN_DISTANCES_KM]
    )


def test_inverse_geodesic_matches_numerical_integration():
    rng = np.random.default_rng(1)
    lat1, lat2 = rng.uniform(-89, 89, (2, 200))
    lon1, lon2 = rng.uniform(-180, 180, (2, 200))
    lat2[:80] = -lat1[:80] + rng.normal(0, 0.2, 80)
    lon2[:80] = (lon1[:80] + rng.normal(0, 0.3, 80)) % 360 - 180
    km, azimuth = solve_inverse_geodesic(lat1, lon1, lat2, lon2)
    error_km = np.linalg.norm(
        integrate_geodesic(lat1, lon1, azimuth, km) - lat_lon_to_ecef(lat2, lon2),
        axis=1,
    )
    assert error_km.max() < 0.001
    assert km.max() <= HALF_MERIDIAN_KM


def test_short_range_formula_matches_iterative_solver(spark):
    rng = np.random.default_rng(2)
    lat = rng.uniform(-89.5, 89.5, 500)
    lon = rng.uniform(-179, 179, 500)
    dlat, dlon = rng.uniform(-1, 1, (2, 500)) * 10 ** rng.uniform(-6, -0.5, 500)
    coords = lat, lon, lat + dlat, lon + dlon
    assert compute_spark_distances_km(spark, zip(*coords)) == pytest.approx(
        solve_inverse_geodesic(*coords)[0], abs=1e-9
    )


def test_distance_is_null_for_null_point(spark):
    assert (
        create_df(spark, [((1, 2), None)], POINT_PAIR_SCHEMA)
        .select(distance_km("a", "b"))
        .first()[0]
        is None
    )


@pytest.mark.parametrize("km", [0, -1, 21])
def test_chord_conversion_rejects_out_of_range_radius(km):
    with pytest.raises(ValueError):
        geodesic_to_chord_km(km)


def test_builds_segment_columns_and_quarantines_invalid_pairs(spark, tmp_path):
    a = (37.7564864109309, -122.406539115148)
    b = (37.775420706711, -122.403404791479)
    invalid_rows = [
        (2, None, 91.0, 0.0, *b),
        (3, "x", *a, float("nan"), 0.0),
        (4, "x", *a, 0.0, None),
    ]
    pairs_df = create_df(
        spark, [(1, "Harbour", *a, *b), *invalid_rows], schemas.POINT_PAIRS
    )
    (segment,) = build_pair_segments(pairs_df, str(tmp_path / "bad")).collect()
    assert segment.km == pytest.approx(2.119624, abs=1e-6)
    assert segment.label == "distance:2.12kilometer"
    assert (segment.mid_lat, segment.mid_lon) == (
        37.765953558820954,
        -122.40497195331349,
    )
    expected_geometry = {
        "type": "LineString",
        "coordinates": [[a[1], a[0]], [b[1], b[0]]],
    }
    assert json.loads(segment.geojson) == expected_geometry
    assert {
        row.pair_id for row in spark.read.parquet(str(tmp_path / "bad")).collect()
    } == {2, 3, 4}


def test_computes_distances_for_all_valid_sample_pairs(spark, sample_tables):
    valid_pairs = connect_duckdb(sample_tables(0.01)).sql(
        """SELECT pair_id, lat1, lon1, lat2, lon2 FROM point_pairs
        WHERE abs(lat1) <= 90 AND abs(lat2) <= 90 AND abs(lon1) <= 180 AND abs(lon2) <= 180
        ORDER BY pair_id"""
    )
    ids, *coords = map(np.array, zip(*valid_pairs.fetchall()))
    segments = pair_segments(spark, sample_tables(0.01)).sort("pair_id").collect()
    assert [row.pair_id for row in segments] == list(ids)
    assert [row.km for row in segments] == pytest.approx(
        solve_inverse_geodesic(*coords)[0], abs=1e-9
    )
    assert all(row.label == f"distance:{row.km:.2f}kilometer" for row in segments)


def test_writes_one_geojson_feature_per_line(spark, tmp_path):
    pairs_df = create_df(
        spark, [((0, 0), (0, 1), None)], f"{POINT_PAIR_SCHEMA}, name string"
    )
    segments_df = with_segment_columns(pairs_df, "a", "b")
    write_line_features(
        segments_df, "a", "b", ["name", "label"], str(tmp_path / "layer")
    )
    (line,) = spark.read.text(str(tmp_path / "layer")).collect()
    assert json.loads(line.value) == {
        "type": "Feature",
        "geometry": {"type": "LineString", "coordinates": [[0, 0], [1, 0]]},
        "properties": {"name": None, "label": "distance:111.32kilometer"},
    }

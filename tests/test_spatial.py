"""Compare spatial searches with brute-force results on edge cases for grid indexing."""

from __future__ import annotations

import random
from collections import namedtuple
from functools import cache
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter import storage
from blotter.functions import sweep
from blotter.functions.ellipsoid import geodesic_distances_km
from blotter.operators.spatial import boxes, centres, clusters, maps, proximity
from blotter.operators.spatial.closest_pair import (
    closest_pair,
    closest_distinct_pairs,
    with_pair_records,
)
from blotter.operators.spatial.nearest import find_nearest_neighbours
from blotter.operators.spatial.spread import median_pair_distance
from blotter.storage import materialize
from tests.comparing import assert_same_rows, collect_rows
from tests.feeds import at, create_df

Point = namedtuple("Point", "pdid zone lat lon label second")


def _generate_point_layouts(rng: random.Random) -> dict[str | None, list[tuple]]:
    def sample_points(count, lat, lon, degrees, labels="ABC"):
        return [
            (
                max(-90, min(90, lat + rng.uniform(-degrees, degrees))),
                (lon + rng.uniform(-degrees, degrees) + 180) % 360 - 180,
                rng.choice(labels),
            )
            for _ in range(count)
        ]

    return {
        "alone": sample_points(1, 10, 10, 1),
        "opposite": [(0, 0, "A"), (0.5, 179.7, "B")],
        "flattened": [(0, 30, "A"), (0.01003, 30, "B"), (0, 30.01, "C")],
        "city": sample_points(120, 41.3, -141.5, 0.006)
        + [(0, 0.001, "A"), (41.3, 141.5, "B")],
        "one corner": [(48.1, 11.5, "A")] * 60
        + [(48.1, 11.5, "B")]
        + sample_points(30, 48.1, 11.5, 0.003),
        "two crowds": sample_points(70, 20, 20, 0.0002, "A")
        + sample_points(70, 20.002, 20, 0.0002, "B"),
        "one label": sample_points(50, -33, 151, 0.002, "A"),
        "lattice": [
            (5 + i / 1024, 7 + j / 1024, "AB"[j % 2])
            for i in range(7)
            for j in range(8)
        ],
        "date line": sample_points(50, -17, 180, 0.004),
        "date line twins": [(3, 180, "A"), (3, -180, "B"), (3, 179.999, "C")],
        "pole": [
            (90 - rng.uniform(0, 0.004), rng.uniform(-180, 180), x) for x in "AB" * 25
        ],
        "pole twins": [
            (-90, 10, "A"),
            (-90, 70, "B"),
            (-90, 70, "A"),
            (-89.999, 0, "C"),
        ],
        None: sample_points(45, 0, 0, 90),
    }


@cache
def world() -> tuple[list[Point], np.ndarray]:
    """Return the test points sorted by ID and their pairwise distance matrix in km."""
    rng = random.Random(7)
    locations = [
        (zone, *location)
        for zone, layout in _generate_point_layouts(rng).items()
        for location in layout
    ]
    rng.shuffle(locations)
    points = [
        Point(
            2**60 + n if n > 99 else n - 100,
            zone,
            float(lat),
            float(lon),
            label,
            second,
        )
        for n, (zone, lat, lon, label) in enumerate(locations)
        for second in [
            rng.choice([rng.randrange(-20, 20) * 300, rng.randrange(-6000, 6000)])
        ]
    ]
    lat, lon = np.array([(p.lat, p.lon) for p in points]).T
    a, b = np.triu_indices(len(points))
    km = np.zeros((len(points), len(points)))
    km[a, b] = km[b, a] = geodesic_distances_km(lat[a], lon[a], lat[b], lon[b])
    return points, km


def create_points_df(spark, points):
    rows = [
        (p.pdid, p.zone, {"lat": p.lat, "lon": p.lon}, p.label, at(p.second))
        for p in points
    ]
    schema = (
        "pdid long, zone string, point struct<lat: double, lon: double>, label string"
    )
    return create_df(spark, rows, f"{schema}, event_time timestamp_ntz")


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(create_points_df(spark, world()[0]).repartition(3))


@pytest.fixture(params=["scattered", "crowded"])
def any_crowd_size(request, monkeypatch):
    """Run a test with the defaults, then with a low threshold for splitting dense groups."""
    if request.param == "crowded":
        monkeypatch.setattr(boxes, "CROWD", 4)
        request.getfixturevalue("tiny_tasks")


def group_indices_by_zone() -> dict[str | None, list[int]]:
    points, _ = world()
    return {
        z: [n for n, p in enumerate(points) if p.zone == z]
        for z in {p.zone for p in points}
    }


def rank_pairs_by_distance(members, predicate=lambda a, b: True) -> list[tuple]:
    points, km = world()
    pairs = (
        (a, b)
        for a in members
        for b in members
        if a < b and predicate(points[a], points[b])
    )
    return sorted((km[a, b], points[a].pdid, points[b].pdid) for a, b in pairs)


def expected_closest_pairs(predicate=lambda a, b: True) -> list[tuple]:
    closest = {
        z: [*rank_pairs_by_distance(m, predicate), (None, None, None)][0]
        for z, m in group_indices_by_zone().items()
    }
    return [
        (z, len(group_indices_by_zone()[z]), first, second, km)
        for z, (km, first, second) in closest.items()
    ]


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        next_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if (next_labels == labels).all():
            return labels
        labels = next_labels


def pairwise_time_diffs_seconds() -> np.ndarray:
    seconds = np.array([p.second for p in world()[0]])
    return seconds[:, None] - seconds


def test_closest_pair(rows, any_task_size):
    assert_same_rows(closest_pair(rows, ["zone"]), expected_closest_pairs())


def test_closest_pair_with_different_labels(rows, any_crowd_size):
    result = closest_pair(rows, ["zone"], differing=F.col("label"))
    assert_same_rows(result, expected_closest_pairs(lambda a, b: a.label != b.label))


def test_incomplete_sweep_falls_back_to_grid_search(rows, monkeypatch):
    monkeypatch.setattr(sweep, "MAX_STEPS", 1)
    assert_same_rows(closest_pair(rows, ["zone"]), expected_closest_pairs())


def test_groups_can_span_arrow_batches(spark, rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    try:
        assert_same_rows(closest_pair(rows, ["zone"]), expected_closest_pairs())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_ellipsoid_flattening_breaks_near_tie(rows):
    (pair,) = closest_distinct_pairs(
        rows.filter("zone = 'flattened'"), ["zone"]
    ).collect()
    assert pair.first.lon == pair.second.lon
    assert pair.km == pytest.approx(1.109060, abs=1e-6)


def test_closest_distinct_pairs(rows, any_task_size):
    points, _ = world()
    expected = []
    for zone, members in group_indices_by_zone().items():
        min_index_by_location = {
            (points[n].lat, points[n].lon): n for n in reversed(members)
        }
        top_pairs = rank_pairs_by_distance(min_index_by_location.values())[:5]
        expected += [(zone, rank, *pair) for rank, pair in enumerate(top_pairs, 1)]
    result = closest_distinct_pairs(rows.union(rows), ["zone"], k=5)
    assert_same_rows(
        result.select("zone", "pair_rank", "km", "first.id", "second.id"), expected
    )


def test_with_pair_records_adds_distance_to_both_records(rows):
    pairs_df = closest_pair(rows.filter("zone IN ('alone', 'opposite')"), ["zone"])
    records_df = with_pair_records(pairs_df, rows.union(rows), rows.columns)
    alone, opposite = records_df.sort("zone").collect()
    assert (alone.first, alone.second) == (None, None)
    assert {opposite.first.label, opposite.second.label} == {"A", "B"}
    assert opposite.first.pdid == opposite.first_id < opposite.second.pdid
    assert opposite.first.min_distance == opposite.second.min_distance == opposite.km


_degrees_strategy = st.integers(-3, 3).map(lambda step: step / 64)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2), st.integers(0, 2), _degrees_strategy, _degrees_strategy
        ),
        min_size=1,
    )
)
def test_sweep_matches_brute_force(points):
    group, labels, lat, lon = map(np.array, zip(*points))
    pairs, unfinished = sweep.find_closest_pairs(
        group, np.arange(len(points)), labels, lat, lon, k=1
    )
    a, b = np.triu_indices(len(points), 1)
    expected = {}
    for km, i, j in sorted(
        zip(geodesic_distances_km(lat[a], lon[a], lat[b], lon[b]), a, b)
    ):
        if group[i] == group[j] and labels[i] != labels[j]:
            expected.setdefault(group[i], (km, i, j))
    assert not len(unfinished)
    assert sorted(zip(pairs.km, pairs.first, pairs.second)) == sorted(expected.values())


def test_nearest_neighbours(rows, any_task_size):
    points, km = world()
    expected = []
    for zone, members in group_indices_by_zone().items():
        for a in members:
            candidates = [(km[a, b], points[b].pdid) for b in members if b != a]
            distance, neighbour_id = min(candidates, default=(None, None))
            expected.append((points[a].pdid, zone, neighbour_id, distance))
    assert_same_rows(find_nearest_neighbours(rows, ["zone"]), expected)


def test_linked_chains(rows, any_crowd_size):
    points, km = world()
    components = label_connected_components(
        (km <= 0.2) & (abs(pairwise_time_diffs_seconds()) <= 600)
    )
    expected = [
        (p.pdid, points[n].pdid, int((components == n).sum()))
        for p, n in zip(points, components)
    ]
    assert_same_rows(clusters.find_linked_chains(rows, 0.2, 600), expected)


def test_density_clusters(rows, any_crowd_size):
    points, km = world()
    day = np.array([19723 + p.second // 86400 for p in points])
    is_near = (km <= 0.19) & (day[:, None] == day)
    is_core = is_near.sum(axis=1) >= 5
    components = label_connected_components(is_near & is_core & is_core[:, None])
    expected = []
    for n, point in enumerate(points):
        cluster_ids = [points[m].pdid for m in components[is_near[n] & is_core]]
        role = "core" if is_core[n] else "border" if cluster_ids else "noise"
        expected.append((point.pdid, int(day[n]), role, min(cluster_ids, default=None)))
    assert {row[2] for row in expected} == {"core", "border", "noise"}
    assert_same_rows(clusters.density_clusters(rows, 86400, 0.19, 5), expected)


def test_count_preceding_neighbours(rows, any_crowd_size):
    points, km = world()
    is_preceding = (
        (km <= 0.2)
        & (pairwise_time_diffs_seconds() > 0)
        & (pairwise_time_diffs_seconds() <= 3600)
    )
    expected = []
    for point, mask in zip(points, is_preceding):
        preceding = [points[n] for n in np.flatnonzero(mask)]
        same_label_count = sum(other.label == point.label != "C" for other in preceding)
        latest = min(
            preceding, key=lambda other: (-other.second, other.pdid), default=None
        )
        expected.append(
            (point.pdid, len(preceding), same_label_count, latest and latest.pdid)
        )
    labelled_df = rows.withColumn("label", F.expr("nullif(label, 'C')"))
    assert_same_rows(
        proximity.count_preceding_neighbours(labelled_df, 0.2, 3600, "label"), expected
    )


def test_nearby_pairs_exclude_pairs_of_two_earlier_rows(rows):
    points, km = world()
    is_near = np.triu((km <= 0.15) & (abs(pairwise_time_diffs_seconds()) <= 300))
    expected = [
        (a.pdid, b.pdid, km[i, j], float(abs(a.second - b.second)))
        for i, j in zip(*np.nonzero(is_near))
        for a, b in [(points[i], points[j])]
        if a.label != b.label and b.pdid > 0
    ]
    new_df = rows.filter("pdid > 0")
    earlier_df = rows.filter("pdid < 0")
    assert_same_rows(
        proximity.find_nearby_pairs(new_df, 0.15, 300, "label", earlier=earlier_df),
        expected,
    )


def test_nearby_pairs_keep_duplicate_rows_and_skip_null_labels(spark, any_task_size):
    labels = ["A", "A", "B", None]
    points = [
        Point(n, None, 48.1, 11.5, labels[n % 4], 50 * (n % 3)) for n in range(48)
    ]
    points += [Point(50 + n, None, 48.1, 11.5, "C", n) for n in range(4)]
    points += [
        Point(60 + n, None, 20.0, 20.0, label, 0) for n, label in enumerate(labels)
    ]
    earlier_points = points[:24]
    new_points = [*points[24:], points[24], points[48], points[52]]
    new_pairs = ((a, b) for a, b in product(new_points, new_points) if a.pdid < b.pdid)
    expected = [
        (a.pdid, b.pdid, 0.0, float(abs(a.second - b.second)))
        for a, b in (*product(earlier_points, new_points), *new_pairs)
        if a.label and b.label and a.label != b.label
        if a.lat == b.lat and abs(a.second - b.second) <= 60
    ]
    new_df = create_points_df(spark, new_points)
    earlier_df = create_points_df(spark, earlier_points)
    assert_same_rows(
        proximity.find_nearby_pairs(new_df, 0.05, 60, "label", earlier=earlier_df),
        expected,
    )
    assert proximity.find_nearby_pairs(new_df.limit(0), 0.05, 60, "label").isEmpty()


def test_nearby_pairs_avoid_comparing_same_label_rows_in_skewed_input(spark):
    skewed_df = spark.range(200_000).selectExpr(
        "id AS pdid",
        "id = 0 AS label",
        "TIMESTAMP_NTZ '2024-01-01' + id % 400 * INTERVAL 1 MILLISECOND AS event_time",
        "struct(41.3D AS lat, -141.5D AS lon) AS point",
    )
    pairs_df = proximity.find_nearby_pairs(skewed_df, 0.05, 60, "label")
    assert collect_rows(pairs_df.groupBy("first_id").count()) == [(0, 199_999)]


def test_location_outliers(rows, any_task_size):
    points, _ = world()
    expected = []
    for members in group_indices_by_zone().values():
        lat, lon = np.array([(points[n].lat, points[n].lon) for n in members]).T
        median_coords = [
            np.full(len(lat), np.sort(axis)[(len(lat) - 1) // 2]) for axis in (lat, lon)
        ]
        member_distances = zip(members, geodesic_distances_km(lat, lon, *median_coords))
        expected += [(points[n].pdid, km) for n, km in member_distances if km > 0.3]
    assert_same_rows(
        maps.find_location_outliers(rows, ["zone"], 0.3).select("pdid", "km"), expected
    )


def test_median_pair_distance_is_exact_for_small_groups_and_approximate_for_large(rows):
    stats_by_zone = {
        row[0]: row[1:] for row in collect_rows(median_pair_distance(rows, ["zone"]))
    }
    assert set(stats_by_zone) == set(group_indices_by_zone()) - {"alone"}
    for zone, (member_count, pair_count, median) in stats_by_zone.items():
        distances = np.array(
            [pair[0] for pair in rank_pairs_by_distance(group_indices_by_zone()[zone])]
        )
        assert (member_count, pair_count) == (
            len(group_indices_by_zone()[zone]),
            len(distances),
        )
        if member_count <= 100:
            assert median == pytest.approx(np.median(distances))
        assert (
            (distances <= median * 1.001).mean()
            >= 0.47
            <= (distances >= median * 0.999).mean()
        )


def test_median_pair_distance_for_sampled_group(spark):
    rng = np.random.default_rng(3)
    lat, lon = rng.normal(0, 0.01, (2, 2500)) * rng.choice([0, 1, 5], 2500)
    points = [
        Point(n, "big", *location, "A", 0) for n, location in enumerate(zip(lat, lon))
    ]
    (row,) = median_pair_distance(create_points_df(spark, points), ["zone"]).collect()
    a, b = np.triu_indices(len(points), 1)
    assert (
        0.45
        <= (
            geodesic_distances_km(lat[a], lon[a], lat[b], lon[b]) <= row.median_km
        ).mean()
        <= 0.55
    )


def test_geometric_median_minimizes_mean_distance(rows):
    points, km = world()
    medians = centres.geometric_medians(rows, ["zone"]).collect()
    assert {row.zone: row.members for row in medians} == {
        z: len(m) for z, m in group_indices_by_zone().items()
    }
    offsets = np.array(
        [sign * 3.0**-power for power in range(-3, 11) for sign in (-1, 0, 1)]
    )
    for row in medians:
        members = group_indices_by_zone()[row.zone]
        lat, lon = np.array([(points[n].lat, points[n].lon) for n in members]).T
        lat_offsets, lon_offsets = (
            axis.reshape(-1, 1) for axis in np.meshgrid(*[np.unique(offsets)] * 2)
        )
        candidates = (
            np.clip(row.lat + lat_offsets, -90, 90),
            (row.lon + lon_offsets + 180) % 360 - 180,
        )
        means = geodesic_distances_km(*np.broadcast_arrays(*candidates, lat, lon)).mean(
            axis=1
        )
        assert row.mean_km == pytest.approx(means[len(means) // 2], abs=1e-6)
        medoid_mean_km = km[np.ix_(members, members)].mean(axis=1).min()
        assert row.mean_km <= min(means.min(), medoid_mean_km) + 0.002, row


AREA = centres.BoundingBox(41.2, 41.4, -141.7, -141.3)


@pytest.mark.parametrize(
    "distinct_points, degrees", [(0, 0), (4, 0.09), (9, 0.0001), (400, 0.09)]
)
def test_k_means_centroids_converge_to_cluster_means(spark, distinct_points, degrees):
    rng = np.random.default_rng(distinct_points)
    locations = rng.uniform(-degrees, degrees, (distinct_points, 2)) + (41.3, -141.5)
    locations = np.concatenate([locations, locations[:3]])
    points = [
        Point(n, "city", *location, "A", 0)
        for n, location in enumerate([*locations, (0.0, 0.0)])
    ]
    centroids = (
        centres.k_means(create_points_df(spark, points), AREA, (2, 3))
        .sort("centre_id")
        .collect()
    )

    assert [row.centre_id for row in centroids] == list(
        range(1, min(6, distinct_points) + 1)
    )
    assert sorted(centroids, key=lambda row: (row.lat, row.lon)) == centroids
    if not centroids:
        return

    def distances_to(targets):
        return geodesic_distances_km(
            *np.broadcast_arrays(*locations.T[:, :, None], *np.array(targets).T)
        )

    km = distances_to([(row.lat, row.lon) for row in centroids])
    assert (km.min(axis=1) ** 2).sum() <= (
        distances_to(AREA.cell_middles(2, 3)).min(axis=1) ** 2
    ).sum()
    for index, row in enumerate(centroids):
        in_cluster = km.argmin(axis=1) == index
        assert row.members == in_cluster.sum() > 0
        assert row.mean_km == pytest.approx(km[in_cluster, index].mean(), abs=1e-6)
        assert locations[in_cluster].mean(axis=0) == pytest.approx(
            (row.lat, row.lon), abs=0.0003
        )


@cache
def busy_town() -> tuple[list[Point], np.ndarray, np.ndarray]:
    """Return points near tile corners, their 200 m adjacency matrix and time deltas in seconds."""
    rng = np.random.default_rng(3)
    lat, lon = rng.uniform(-0.008, 0.008, (2, 1500))
    seconds = rng.integers(-10, 10, 1500) * 100 + rng.choice([0, 14_400], 1500)
    rows = enumerate(zip(lat.tolist(), lon.tolist(), seconds.tolist()))
    points = [
        Point(n, None, latitude, longitude, "AB"[n % 2], second)
        for n, (latitude, longitude, second) in rows
    ]
    a, b = np.nonzero(np.hypot(lat[:, None] - lat, lon[:, None] - lon) < 0.002)
    is_near = np.zeros((1500, 1500), bool)
    is_near[a, b] = geodesic_distances_km(lat[a], lon[a], lat[b], lon[b]) <= 0.2
    return points, is_near, seconds[:, None] - seconds


def test_linked_chains_span_tiles_without_materializing_pairs(spark, monkeypatch):
    original_store, row_counts = storage.store, []

    def store_and_count(rows, path):
        stored_df = original_store(rows, path)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(storage, "store", store_and_count)
    points, is_near, time_diffs = busy_town()
    components = label_connected_components(is_near & (abs(time_diffs) <= 600))
    expected = zip(
        range(len(points)),
        components.tolist(),
        np.bincount(components)[components].tolist(),
    )
    assert_same_rows(
        clusters.find_linked_chains(create_points_df(spark, points), 0.2, 600),
        list(expected),
    )
    assert max(row_counts) < 2 * len(points)


def test_sparse_preceding_neighbours_are_counted_across_tiles_in_one_shuffle(spark):
    points, is_near, time_diffs = busy_town()
    is_preceding = is_near & (time_diffs > 0) & (time_diffs <= 3600)
    ids = np.arange(len(points))
    is_same_label_preceding = is_preceding & (ids[:, None] % 2 == ids % 2)
    expected = zip(
        ids.tolist(),
        is_preceding.sum(axis=1).tolist(),
        is_same_label_preceding.sum(axis=1).tolist(),
    )
    counts_df = proximity.count_preceding_neighbours(
        create_points_df(spark, points), 0.2, 3600, "label"
    )
    assert (
        counts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("hashpartitioning")
        == 1
    )
    assert_same_rows(counts_df.drop("latest_id"), list(expected))

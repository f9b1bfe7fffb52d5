"""Tests that compare approximate queries with exact results and evaluate models on held-out data."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter import schemas, settings
from blotter.functions.ellipsoid import geodesic_distances_km
from blotter.models.hot_spots import HotSpotScan
from blotter.models.resolution import score_resolutions
from blotter.plans import counts, geography, late_data, predictions, streams
from blotter.plans.shared_sql import (
    DISTINCT_INCIDENTS,
    TIMED_INCIDENTS,
    deliveries,
    located,
    messages,
)
from blotter.sources.tables import (
    incidents_path,
    messages_path,
    read_incidents,
    read_messages,
)
from blotter.storage import materialize_with_aggregates
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows
from tests.feeds import at, create_df, write_table


@pytest.fixture
def check(spark, sample_tables):
    """Return a helper that runs a query, registers its output as ``result`` and runs DuckDB SQL.

    The helper uses the largest sample dataset by default.
    """

    def run(query, sql, scale=0.1):
        connection = connect_duckdb(sample_tables(scale))
        connection.register("result", query(spark, sample_tables(scale)).toArrow())
        return connection.sql(sql).fetchall()

    return run


def test_approx_distinct_addresses_within_tolerance(check):
    count_pairs = check(
        counts.approx_distinct_addresses,
        f"""SELECT addresses, exact FROM result FULL JOIN (
            SELECT pddistrict, period, date_trunc(period, event_time)::DATE AS period_start,
                count(DISTINCT address) AS exact
            FROM {TIMED_INCIDENTS}, unnest(['day', 'week']) t(period) WHERE address <> '' GROUP BY ALL
        ) e ON result.pddistrict IS NOT DISTINCT FROM e.pddistrict
            AND result.period = e.period AND result.period_start = e.period_start""",
    )
    assert all(
        abs(estimate - exact) <= max(2, 0.05 * exact) for estimate, exact in count_pairs
    )


def test_approx_delay_quantiles_are_observed_values_within_rank_error(check):
    district_rows = check(
        late_data.approx_delay_quantiles,
        f"""SELECT messages, max_delay, [p50, p90, p99],
            list((epoch_us(publish_time) - epoch_us(event_time)) / 1e6)
        FROM {messages()} m LEFT JOIN result r ON r.pddistrict IS NOT DISTINCT FROM m.pddistrict
        GROUP BY m.pddistrict, 1, 2, 3""",
    )
    for count, max_delay, estimates, delays in district_rows:
        assert (count, max_delay) == (len(delays), max(delays))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in delays
            assert (
                sum(delay < estimate for delay in delays)
                <= (quantile + 0.002) * count + 1
            )
            assert (
                sum(delay <= estimate for delay in delays)
                >= (quantile - 0.002) * count - 1
            )


def test_frequent_addresses_stay_within_error_bounds_across_batches(
    spark, sample_tables
):
    data_dir = sample_tables(0.01)
    addresses = connect_duckdb(data_dir).sql(
        f"SELECT address FROM {deliveries()} WHERE address <> ''"
    )
    exact_counts = Counter(address for (address,) in addresses.fetchall())
    slice_bytes = os.path.getsize(messages_path(data_dir)) // 3 + 1
    with settings.overridden(spark, {settings.REPLAY_SLICE_BYTES: str(slice_bytes)}):
        reported = streams.stream_frequent_addresses(spark, data_dir).collect()
    num_messages = exact_counts.total()
    assert {
        address for address, n in exact_counts.items() if n > 0.003 * num_messages
    } <= {r[0] for r in reported}
    for address, estimate, total in reported:
        assert total == num_messages
        assert (
            0.002 * num_messages
            <= estimate
            <= exact_counts[address]
            <= estimate + 0.001 * num_messages
        )


@pytest.mark.parametrize(
    "query, is_right, label, least",
    [
        (
            predictions.district_from_location,
            "predicted_district = pddistrict",
            "pddistrict",
            0.9,
        ),
        (
            predictions.category_from_description,
            "predicted_category = category",
            "category",
            0.8,
        ),
    ],
)
def test_classifier_accuracy_on_held_out_incidents(
    check, query, is_right, label, least
):
    ((accuracy, leaked_count),) = check(
        query,
        f"""SELECT avg(({is_right})::INT), count(*) FILTER (event_time < '2024-03-11')
        FROM result JOIN {DISTINCT_INCIDENTS} USING (pdid) WHERE {label} <> ''""",
    )
    assert accuracy >= least and not leaked_count


def test_resolution_scores_meet_min_auc_and_are_calibrated(check):
    scored_rows = check(
        predictions.resolution_scores,
        f"""SELECT probability, resolution <> 'NONE'
        FROM {DISTINCT_INCIDENTS} LEFT JOIN result USING (pdid)
        WHERE event_time >= '2024-03-11' AND resolution IS NOT NULL""",
    )
    probability, is_resolved = map(np.array, zip(*scored_rows))
    negatives_below = np.searchsorted(
        np.sort(probability[~is_resolved]), probability[is_resolved]
    )
    assert negatives_below.mean() / (~is_resolved).sum() >= 0.83
    assert probability.mean() == pytest.approx(is_resolved.mean(), abs=0.02)


def test_score_resolutions_works_in_session_with_observed_metrics(spark):
    rows = [(["theft"], "NONE"), (["warrant"], "ARREST")] * 20
    train_df, _ = materialize_with_aggregates(
        create_df(spark, rows, "traits array<string>, resolution string"), "count(*)"
    )
    scored_df = score_resolutions(train_df, train_df.distinct())
    predictions_df = scored_df.selectExpr("resolution", "probability > 0.5")
    assert_same_rows(predictions_df, [("NONE", False), ("ARREST", True)])


def test_hourly_forecast_outperforms_mean_baseline(check):
    hourly_rows = check(
        predictions.hourly_count_forecast,
        f"""SELECT forecast, flat, coalesce(actual, 0) FROM (
            SELECT pddistrict, count(*) / 77 / 24 AS flat FROM {DISTINCT_INCIDENTS}
            WHERE event_time >= '2024-01-01' AND event_time < '2024-03-18' GROUP BY ALL
        ) JOIN result USING (pddistrict) LEFT JOIN (
            SELECT pddistrict, date_trunc('hour', event_time) AS hour_start, count(*) AS actual
            FROM {DISTINCT_INCIDENTS} GROUP BY ALL
        ) USING (pddistrict, hour_start)""",
    )
    forecast, baseline, actual = np.array(hourly_rows).T
    assert len(hourly_rows) % 168 == 0 and forecast.min() > 0
    assert forecast.sum() == pytest.approx(baseline.sum())
    assert (actual * np.log(forecast / baseline)).sum() > 0


def test_nowcast_outperforms_known_count_baseline(check):
    daily_rows = check(
        predictions.late_count_nowcast,
        f"""SELECT known, predicted, count(*) FILTER (publish_time::DATE <= event_date),
            count(*) FILTER (publish_time::DATE <= event_date + 7)
        FROM result r JOIN {messages(once=True)} m
            ON r.pddistrict IS NOT DISTINCT FROM m.pddistrict AND event_date = event_time::DATE
        GROUP BY r.pddistrict, event_date, 1, 2""",
    )
    known, predicted, expected_known, final = np.array(daily_rows).T
    assert (known == expected_known).all() and (predicted >= known).all()
    assert ((predicted - final) ** 2).sum() <= 0.6 * ((known - final) ** 2).sum()


@pytest.mark.parametrize(
    "query, cut_off, column, replacement",
    [
        (predictions.hourly_count_forecast, "2024-03-18", "pddistrict", "'ELSEWHERE'"),
        (predictions.resolution_scores, "2024-03-11", "resolution", "'ARREST'"),
        (
            predictions.category_from_description,
            "2024-03-11",
            "descript",
            "lower(descript)",
        ),
    ],
)
def test_changes_after_cutoff_do_not_leak_into_predictions(
    spark, sample_tables, tmp_path, query, cut_off, column, replacement
):
    modified_col = F.expr(
        f"if(event_time >= TIMESTAMP_NTZ '{cut_off}', {replacement}, {column})"
    )
    incidents_df = read_incidents(spark, sample_tables(0.001)).withColumn(
        column, modified_col
    )
    incidents_df.repartition(3).write.parquet(incidents_path(str(tmp_path)))
    assert_same_rows(
        query(spark, str(tmp_path)), collect_rows(query(spark, sample_tables(0.001)))
    )


def test_nowcast_ignores_messages_published_after_event_date(
    spark, sample_tables, tmp_path
):
    messages_df = read_messages(spark, sample_tables(0.01))
    truncated_df = messages_df.filter("publish_time < TIMESTAMP_NTZ '2024-03-28'")
    truncated_df.write.parquet(messages_path(str(tmp_path)))
    truncated_nowcast_df, full_nowcast_df = (
        predictions.late_count_nowcast(spark, data_dir).filter(
            "event_date < '2024-03-28'"
        )
        for data_dir in (str(tmp_path), sample_tables(0.01))
    )
    assert_same_rows(truncated_nowcast_df, collect_rows(full_nowcast_df))


def test_classifiers_fall_back_to_majority_class_or_null(spark, tmp_path):
    unseen_row = {"pdid": 9, "descript": "?!", "location": "(-60, 60)"}
    train_fields = {"event_time": at(0), "descript": "BAG", "location": "(1, 1)"}
    train_rows = [
        {"pdid": n, "category": c, "pddistrict": c, **train_fields}
        for n, c in enumerate("ABB")
    ]
    for rows, expected in (([unseen_row], None), ([unseen_row, *train_rows], "B")):
        data_dir = tmp_path / str(expected)
        data_dir.mkdir()
        write_table(data_dir / "incidents.parquet", rows, schemas.INCIDENTS)
        for query in (
            predictions.category_from_description,
            predictions.district_from_location,
        ):
            assert collect_rows(query(spark, str(data_dir))) == [(9, expected)]


OBSERVATION_SCHEMA = "event_time timestamp_ntz, point struct<lat: double, lon: double>"


@pytest.fixture
def scatter():
    rng = np.random.default_rng(4)

    def generate_rows(count, lat, lon, spread_degrees, first_day, last_day):
        days = rng.uniform(first_day, last_day, count)
        points = rng.uniform(-spread_degrees, spread_degrees, (count, 2)) + (lat, lon)
        return [(at(day * 86400), tuple(point)) for day, point in zip(days, points)]

    return generate_rows


def test_hot_spot_scan_distinguishes_new_spot_from_burst_and_ignores_old_spots_and_trend(
    spark, scatter
):
    rows = [
        *scatter(8000, 41.3, -141.5, 0.05, 0, 84),
        *scatter(2000, 41.3, -141.5, 0.05, 70, 84),
        *scatter(400, 41.27, -141.53, 0.001, 0, 84),
        *scatter(200, 41.33, -141.53, 0.001, 82.5, 82.51),
        *scatter(90, 41.32, -141.47, 0.001, 77, 84),
    ]
    future_outlier = (datetime(2090, 1, 1), (41.3, -141.5))
    hot_spots_df = HotSpotScan().find(
        create_df(spark, [*rows, future_outlier], OBSERVATION_SCHEMA)
    )
    burst, spot = hot_spots_df.sort("sustained").collect()
    assert (burst.sustained, spot.sustained) == (False, True)
    assert burst.south <= 41.33 <= burst.north and burst.west <= -141.53 <= burst.east
    assert spot.south <= 41.32 <= spot.north and spot.west <= -141.47 <= spot.east
    assert (spot.first_day, spot.last_day) == (date(2024, 3, 18), date(2024, 3, 24))
    assert spot.incidents >= 90 and spot.incidents > 2 * spot.expected


def test_hot_spot_scan_includes_latest_day_with_under_a_thousandth_of_rows(
    spark, scatter
):
    rows = scatter(150_000, 41.3, -141.5, 0.05, 0, 120) + scatter(
        140, 41.3, -141.5, 0, 120, 120.1
    )
    (spot,) = HotSpotScan().find(create_df(spark, rows, OBSERVATION_SCHEMA)).collect()
    assert (spot.last_day, spot.incidents) == (at(120 * 86400).date(), 140)


def test_hot_spot_scan_ignores_routine_bursts_and_detects_sustained_increase(
    spark, scatter
):
    rows = scatter(20_000, 41.3, -141.5, 0.05, 0, 84)
    for i, (_, (lat, lon)) in enumerate(rows[:840]):
        rows += scatter(200 // (1 + i * 7 % 40), lat, lon, 0.001, i / 10, i / 10)
    rows += scatter(250, 41.32, -141.47, 0.001, 70, 84)
    (spot,) = HotSpotScan().find(create_df(spark, rows, OBSERVATION_SCHEMA)).collect()
    assert spot.sustained
    assert spot.south <= 41.32 <= spot.north and spot.west <= -141.47 <= spot.east


def test_sample_data_has_hot_spots_only_in_spring(spark, sample_tables):
    assert predictions.emerging_hot_spots(spark, sample_tables(0.01)).isEmpty()
    spots = predictions.spring_hot_spots(spark, sample_tables(0.01)).collect()
    assert spots and all(
        spot.sustained and spot.last_day == date(2024, 6, 23) for spot in spots
    )


def test_resolution_scores_use_rarest_feature_in_large_vocabulary(spark):
    common_rows = [
        ([f"t{n % 1500}"], "NONE" if n % 7 else "ARREST") for n in range(1500 * 35)
    ]
    schema = "traits array<string>, resolution string"
    train_df = create_df(spark, [*common_rows, *[(["rare"], "ARREST")] * 30], schema)
    scored_df = score_resolutions(
        train_df, create_df(spark, [(["rare"],), (["t1"],)], schema)
    )
    rare_score, common_score = (
        row.probability for row in scored_df.sort("traits").collect()
    )
    assert rare_score > 0.8 and common_score < 0.2


POINT_LISTS_SQL = "list(i.lat), list(i.lon)"


def pairwise_distances_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the geodesic distance matrix between the (lat, lon) rows of ``a`` and ``b``."""
    left = np.repeat(a, len(b), axis=0)
    right = np.tile(b, (len(a), 1))
    return geodesic_distances_km(*left.T, *right.T).reshape(len(a), len(b))


def test_approx_median_pair_distance_within_rank_error(check):
    daily_rows = check(
        geography.approx_median_pair_distance,
        f"""SELECT median_km, pairs, {POINT_LISTS_SQL} FROM result r JOIN {located(DISTINCT_INCIDENTS)} i
            ON r.pddistrict IS NOT DISTINCT FROM i.pddistrict AND event_date = event_time::DATE
        GROUP BY r.pddistrict, event_date, 1, 2""",
        scale=0.01,
    )
    for median, num_pairs, *coordinates in daily_rows:
        points = np.transpose(coordinates)
        distances = pairwise_distances_km(points, points)[
            np.triu_indices(len(points), 1)
        ]
        assert len(distances) == num_pairs
        assert (
            min(
                (distances <= median * 1.001).mean(),
                (distances >= median * 0.999).mean(),
            )
            >= 0.45
        )


def test_district_centres_locally_minimize_mean_distance(check):
    district_rows = check(
        geography.district_median_centres,
        f"""SELECT r.lat, r.lon, mean_km, {POINT_LISTS_SQL}
        FROM result r JOIN {located(DISTINCT_INCIDENTS)} i USING (pddistrict)
        GROUP BY pddistrict, 1, 2, 3""",
        scale=0.01,
    )
    offsets = np.array([*product([0, 1e-4, -1e-4, 1e-3, -1e-3], repeat=2)])
    for lat, lon, mean_km, *coordinates in district_rows:
        means = pairwise_distances_km(
            offsets + (lat, lon), np.transpose(coordinates)
        ).mean(axis=1)
        assert (
            mean_km == pytest.approx(means[0], abs=0.001)
            and mean_km <= means.min() + 0.005
        )


def test_patrol_centres_are_cluster_centroids_and_outperform_grid_baseline(
    spark, sample_tables
):
    city_filter = "lat BETWEEN 41.2 AND 41.4 AND lon BETWEEN -141.7 AND -141.3"
    sql = f"SELECT lat, lon FROM {located(DISTINCT_INCIDENTS)} WHERE {city_filter}"
    points = np.array(connect_duckdb(sample_tables(0.01)).sql(sql).fetchall())
    centres = np.array(
        sorted(collect_rows(geography.patrol_centres(spark, sample_tables(0.01))))
    )
    distances = pairwise_distances_km(points, centres[:, 1:3])
    assert (
        len(centres) == 20
        and (np.bincount(distances.argmin(axis=1)) == centres[:, 3]).all()
    )
    centroids = np.array(
        [points[distances.argmin(axis=1) == n].mean(axis=0) for n in range(20)]
    )
    assert pairwise_distances_km(centroids, centres[:, 1:3]).diagonal().max() <= 0.05
    grid = np.array(
        [*product(41.225 + 0.05 * np.arange(4), -141.66 + 0.08 * np.arange(5))]
    )
    assert (distances.min(axis=1) ** 2).sum() <= (
        pairwise_distances_km(points, grid).min(axis=1) ** 2
    ).sum()

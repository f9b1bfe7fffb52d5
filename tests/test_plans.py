"""Tests for the physical plan properties that determine whether a query scales."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from blotter import settings, storage
from blotter.operators.spatial.proximity import find_nearby_pairs
from blotter.plans import counts, extracts, geography, late_data, quality, samples
from blotter.sources.export import match_requests
from blotter.sources.tables import read_backfill_requests, read_incidents


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    def explain(query) -> str:
        query(spark, sample_tables(0.001)).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_pattern}", plan, re.MULTILINE))


def test_sql_count_prunes_columns_and_partially_aggregates_before_single_shuffle(
    plan_of,
):
    plan = plan_of(counts.district_counts)
    assert "ReadSchema: struct<pddistrict:string>" in plan
    assert "partial_count" in plan and count_plan_nodes(plan, "Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [
        counts.counts_by_each,
        counts.multi_resolution_counts,
        late_data.lateness_policy_sweep,
    ],
)
def test_multiple_groupings_share_single_scan(plan_of, query):
    assert count_plan_nodes(plan_of(query), "Scan") == 1


def test_extract_pushes_down_filter_and_time_range(plan_of):
    plan = plan_of(extracts.filtered_extract)
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "GreaterThanOrEqual(event_time" in pushed_filters
        and "EqualTo(resolution,NONE)" in pushed_filters
    )
    assert count_plan_nodes(plan, "Exchange") == 0


def test_locations_and_payloads_are_parsed_once_per_row(plan_of):
    assert plan_of(counts.custom_window_aggregate).count("RLIKE(") == 1
    assert (
        plan_of(late_data.expired_message_corrections).count(
            "from_json(StructField(items"
        )
        == 1
    )


def test_sample_applies_partial_group_limit_before_shuffle(plan_of):
    assert "3, Partial" in plan_of(samples.district_window_sample)


@pytest.mark.parametrize(
    "query",
    [
        counts.hourly_count_series,
        samples.merged_district_sample,
        quality.feed_table_reconciliation,
        late_data.replayed_count_panes,
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_or_nested_loop_joins(plan_of, query):
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan_of(query))


def test_backfill_pushes_down_requested_time_range(plan_of):
    def match_backfill_requests(spark, data_dir):
        requests_df = read_backfill_requests(spark, data_dir)
        return match_requests(read_incidents(spark, data_dir), requests_df)

    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_time",
        plan_of(match_backfill_requests),
    )


@pytest.mark.parametrize(
    "query", [geography.closest_pair_hourly, geography.top_closest_pairs]
)
def test_closest_pair_search_scans_table_once(plan_of, monkeypatch, tiny_tasks, query):
    original_store = storage.store

    def explain_and_store(df, path):
        df.explain("formatted")
        return original_store(df, path)

    monkeypatch.setattr(storage, "store", explain_and_store)
    assert plan_of(query).count("incidents.parquet") == 1


def test_nearby_pairs_in_dense_burst_are_spread_across_partitions(spark):
    burst_df = spark.range(600).selectExpr(
        "id AS pdid",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 MILLISECOND AS event_time",
        "struct(41.3D AS lat, -141.5D AS lon) AS point",
    )
    with settings.overridden(spark, {settings.ROWS_PER_TASK: "10000"}):
        pairs_df = find_nearby_pairs(burst_df, 0.05, 60, "pdid")
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 600 * 599 // 2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_nearby_pairs_in_sparse_data_use_single_join_with_one_scan_per_side(
    spark, capsys
):
    sparse_df = spark.range(50).selectExpr(
        "id AS pdid",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 MINUTE AS event_time",
        "struct(41.3D AS lat, -141.5D AS lon) AS point",
    )
    find_nearby_pairs(storage.materialize(sparse_df), 0.05, 60, "pdid").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert (
        count_plan_nodes(plan, "Scan"),
        count_plan_nodes(plan, r"\w+Join"),
        count_plan_nodes(plan, "HashAggregate"),
    ) == (2, 1, 0)

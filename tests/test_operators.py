"""Tests for ordering, skew, sampling, custom aggregates, connected components and incremental loads."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from itertools import accumulate, combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter import settings
from blotter.operators import sampling
from blotter.operators.components import connected_components
from blotter.operators.incremental import DailyTotals
from blotter.operators.ordering import with_running_aggregates, write_sorted
from blotter.operators.skew import (
    join_summary,
    repartition_by_even_ranges,
    salt_hot_keys,
)
from blotter.operators.windows import (
    MergeableAggregate,
    collect_window_records,
    windowed_aggregate,
)
from blotter.plans.counts import backfill_window_counts
from tests.comparing import assert_same_rows, collect_rows
from tests.feeds import at, create_df


def test_computes_running_sum_and_max_per_key(spark, any_task_size):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, None, "a", "b"]), n, rng.randint(-3, 9)) for n in range(400)
    ]
    expected = []
    for key in (None, "a", "b"):
        group_rows = [row for row in rows if row[0] == key]
        amounts = [amount for *_, amount in group_rows]
        running_aggs = zip(accumulate(amounts), accumulate(amounts, max))
        expected += [(*row, *aggs) for row, aggs in zip(group_rows, running_aggs)]
    df = create_df(spark, rows, "key string, n long, amount long").repartition(5)
    result_df = with_running_aggregates(
        df, ["key"], ["n"], sums={"sum": "amount"}, maxima={"max": "amount"}
    )
    assert_same_rows(result_df, expected)


def test_salts_only_hot_keys(spark, tiny_tasks):
    df = spark.range(1200).selectExpr("id", "if(id < 400, -1, id % 100) AS key")
    shard_sizes = collect_rows(
        salt_hot_keys(df, "key", ["id"]).groupBy("key", "shard").count()
    )
    assert {shard for key, shard, _ in shard_sizes if key == -1} == set(range(10))
    assert {shard for key, shard, _ in shard_sizes if key != -1} == {None}
    assert max(size for *_, size in shard_sizes) < 80


def test_uses_skew_join_when_summary_is_too_large_to_broadcast(spark, capsys):
    df = spark.range(0, 90_000, 1, 6).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings.overridden(spark, low_threshold_conf):
        joined_df = join_summary(df, df.groupBy("key").count(), "key")
        assert len(joined_df.toArrow()) == 90_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_range_partitioning_splits_duplicate_keys_across_partitions(spark):
    df = spark.range(0, 6000, 1, 24).selectExpr("if(id % 2 = 0, 7, id) AS key")
    partition_sizes_df = (
        repartition_by_even_ranges(df, ["key"], 6)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(size for _, size in collect_rows(partition_sizes_df)) < 1500


def test_write_sorted_preserves_global_order_across_files(spark, tmp_path):
    df = spark.range(3000).selectExpr(
        "nullif(id * 7919 % 500, 3) AS time", "id div 2 AS pdid"
    )
    with settings.overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = write_sorted(df, ["time", "pdid"], str(tmp_path / "sorted"))
    files = sorted((tmp_path / "sorted").glob("*.parquet"))
    written_rows = [row for file in files for row in collect_rows(pq.read_table(file))]
    assert len(files) > 1
    assert written_rows == collect_rows(df.sort("time", "pdid"))
    assert_same_rows(
        numbered_df, [(position, *row) for position, row in enumerate(written_rows, 1)]
    )


def test_sample_per_group_is_uniform_over_subsets(spark):
    num_groups, group_size = 3000, 5
    df = spark.range(num_groups * group_size).selectExpr(
        "id AS pdid", f"id div {group_size} AS key"
    )
    sample_df = sampling.sample_per_group(df, ["key"], k=3)
    subsets_df = sample_df.groupBy("key").agg(
        F.expr(f"sort_array(collect_list(pdid % {group_size}))")
    )
    observed = Counter(tuple(subset) for _, subset in subsets_df.collect())
    all_subsets = list(combinations(range(group_size), 3))
    expected = num_groups / len(all_subsets)
    chi_squared = sum((n - expected) ** 2 / expected for n in observed.values())
    assert set(observed) == set(all_subsets)
    assert chi_squared < 27.9, "a fair draw passes this 999 times in 1,000"


def test_merging_samples_in_stages_matches_sampling_the_union(spark):
    key_expr = "nullif(least(id, 2), 1) AS key"
    df = spark.range(500).selectExpr("id AS pdid", key_expr, "id % 12 AS part")
    partial_samples_df = sampling.sample_per_group(df, ["key", "part"], k=3)
    regrouped_df = partial_samples_df.withColumn("part", F.expr("part % 3"))
    intermediate_df = sampling.merge_samples(regrouped_df, ["key", "part"], k=3)
    merged_df = sampling.merge_samples(intermediate_df.drop("parts"), ["key"], k=3)
    expected_df = sampling.sample_per_group(df.repartition(7), ["key"], k=3)
    columns = ["key", "slot", "pdid", "n_seen"]
    assert_same_rows(
        merged_df.select(columns), collect_rows(expected_df.select(columns))
    )


@pytest.mark.parametrize("distinct_ids", [3, 7, 20_000])
def test_sample_table_returns_full_sample_despite_duplicates(spark, distinct_ids):
    df = spark.range(20_000).selectExpr(f"id % {distinct_ids} AS pdid")
    lowest_hash_rows = df.distinct().sort(F.expr("md5('42:' || pdid)")).take(5)
    assert_same_rows(
        sampling.sample_table(df, 5),
        [(n, *row) for n, row in enumerate(lowest_hash_rows, 1)],
    )


def test_lower_sampling_rate_returns_subset_of_higher_rate(spark):
    df = spark.range(2000).toDF("pdid")
    samples = [
        set(collect_rows(sampling.sample_percent(df, rate)))
        for rate in (0, 10, 50, 100)
    ]
    assert (
        set()
        == samples[0]
        < samples[1]
        < samples[2]
        < samples[3]
        == set(collect_rows(df))
    )


@pytest.fixture(scope="module")
def readings(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "a", "b"]), at(rng.randrange(-30, 30)), n)
        for n in range(300)
    ]
    return create_df(
        spark, [*rows, ("a", None, 0)], "key string, event_time timestamp_ntz, n long"
    )


def test_mergeable_aggregate_matches_builtin_aggregate(spark, readings):
    def add_window_offset(df):
        return df.withColumn(
            "into", F.expr("CAST(event_time - window_start AS BIGINT)")
        )

    def group_by(pdf, keys):
        return pdf.groupby(keys, dropna=False, as_index=False)

    mean_agg = MergeableAggregate(
        summary="total long, size long",
        summarise=lambda pdf, keys: group_by(pdf, keys).agg(
            total=("into", "sum"), size=("n", "size")
        ),
        merge=lambda partials, keys: group_by(partials, keys).sum(),
        finish=[F.expr("total / size")],
    )
    builtin_df = windowed_aggregate(
        readings, ["key"], 10, [F.avg("into")], add_window_offset
    )
    with settings.overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        custom_df = windowed_aggregate(
            readings, ["key"], 10, mean_agg, add_window_offset
        )
        assert_same_rows(custom_df, collect_rows(builtin_df))


def test_collect_window_records_preserves_full_records(readings):
    collected_df = collect_window_records(readings, ["key"], 10)
    assert collected_df.filter("size(bundle) <> records").isEmpty()
    expected_df = readings.dropna(subset="event_time")
    assert_same_rows(collected_df.select(F.inline("bundle")), collect_rows(expected_df))


def test_repeated_backfill_appends_to_existing_output(readings, tmp_path):
    for num_runs in (1, 2):
        counts_df = backfill_window_counts(
            readings, str(tmp_path), "key", max_rows_per_file=10
        )
        assert counts_df.agg(F.sum("value")).first()[0] == 300 * num_runs
        assert len(counts_df.inputFiles()) >= 2 * num_runs


def test_connected_components_of_long_path_star_and_pairs(spark, any_task_size):
    nodes = random.Random(2).sample(range(-(2**62), 2**62 - 1), 420)
    expected = [
        nodes[:300],
        nodes[300:400],
        *(nodes[n : n + 2] for n in range(400, 420, 2)),
    ]
    edges = [
        *zip(expected[0], expected[0][1:]),
        *((members[0], n) for members in expected[1:] for n in members[1:]),
    ]
    edges_df = create_df(spark, edges, "a long, b long").withColumn(
        "locality", F.lit(0)
    )
    components_df = connected_components(edges_df)
    actual = collect_rows(
        components_df.groupBy("component").agg(F.collect_list("node"))
    )
    assert sorted(sorted(members) for _, members in actual) == sorted(
        map(sorted, expected)
    )
    assert all(component_id in members for component_id, members in actual)


def test_incremental_loads_are_idempotent_and_resumable(spark, tmp_path):
    week_seconds = 7 * 86400
    rows = [
        (None, at(0), at(delay)) for delay in (0, 1, week_seconds, 3 * week_seconds)
    ]
    messages_df = create_df(
        spark, rows, "key string, event_time timestamp_ntz, publish_time timestamp_ntz"
    )
    DailyTotals(spark, str(tmp_path), "key").merge_weeks(
        messages_df.limit(3), ended=True
    )

    totals = DailyTotals(spark, str(tmp_path), "key")
    totals.merge(
        totals.table.read().select("key", "event_date", "count"), date(2024, 1, 8)
    )
    totals.merge_weeks(messages_df, ended=True)
    totals.merge_weeks(messages_df, ended=True)
    assert collect_rows(totals.table.read()) == [
        (None, date(2024, 1, 1), 4, 2, 2, date(2024, 1, 22))
    ]


def test_incomplete_week_is_not_marked_as_loaded(spark, tmp_path):
    rows = [("a", at(0), at(day * 86400)) for day in range(20)]
    schema = "key string, event_time timestamp_ntz, publish_time timestamp_ntz"
    totals = DailyTotals(spark, str(tmp_path), "key")
    for num_days, ended, expected_count in (
        (10, False, 7),
        (20, False, 14),
        (20, True, 20),
    ):
        totals.merge_weeks(create_df(spark, rows[:num_days], schema), ended)
        assert totals.table.read().first()["count"] == expected_count


def test_mergeable_aggregate_preserves_int64_precision_in_grouped_and_running_sums(
    spark,
):
    def sum_by_keys(pdf, keys):
        return pdf.groupby(keys, dropna=False, as_index=False)[["n"]].sum()

    sum_agg = MergeableAggregate("n long", sum_by_keys, sum_by_keys, ["n"])
    keys = [2**53, 2**53 + 1, None]
    rows = [
        (key, step, 2**53 + 1) for key in keys for step in range(11) for _ in range(2)
    ]
    df = create_df(spark, rows, "key long, step int, n long")
    assert_same_rows(
        sum_agg.over(df, ["key"]), [(key, 22 * (2**53 + 1)) for key in keys]
    )
    with settings.overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        running_df = sum_agg.running(
            sum_agg.summaries(df, ["key", "step"]), ["key"], "step"
        )
        assert_same_rows(
            running_df, [(key, step, 2 * (step + 1) * n) for key, step, n in rows[::2]]
        )

"""Integration tests for feeds written by one job and read by another, and for streaming output."""

from __future__ import annotations

import json
from datetime import datetime
from itertools import pairwise

from pyspark.sql import functions as F

from blotter import schemas
from blotter.operators.recovery import recover_messages
from blotter.operators.revisions import snapshot_as_of, build_revision_history
from blotter.plans import extracts, extracts_sql, streams, streams_sql
from blotter.settings import overridden
from blotter.sources.export import export_table
from blotter.sources.messages import MessageDecoder
from blotter.sources.tables import incidents_path, messages_path
from blotter.streaming import jobs
from blotter.streaming.job import JobConfig
from blotter.streaming.replay import replay
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tests.feeds import at, create_df, make_message


def test_ordered_feed_is_counted_incrementally_without_data_loss(spark, sample_tables):
    report_df = extracts.ordered_feed_export(spark, sample_tables(0.01)).sort(
        "event_date"
    )
    counts_df = report_df.drop("first_piece", "last_piece")
    assert_matches_sql(counts_df, extracts_sql.FEED_ACCOUNTS, sample_tables(0.01))
    chunks = [
        chunk
        for row in collect_rows(report_df.select("first_piece", "last_piece"))
        for chunk in row
    ]
    assert (chunks[0], chunks[-1]) == (1, 5) and all(
        a <= b for a, b in pairwise(chunks)
    )


def test_repeated_export_returns_only_newly_written_messages(
    spark, sample_tables, tmp_path
):
    export_args = spark, incidents_path(sample_tables(0.001)), str(tmp_path / "feed")
    export_dfs = [
        export_table(*export_args, as_of=datetime(year, 3, 1))
        for year in (2024, 2024, 2000)
    ]
    total = spark.read.parquet(str(tmp_path / "feed")).count()
    assert total and [df.count() for df in export_dfs] == [total / 2, total / 2, 0]


def test_skewed_timestamp_is_split_across_files_and_counted_on_time(spark, tmp_path):
    seconds = [100 if n % 3 else n for n in range(300)]
    rows = [{"pdid": n, "event_time": at(second)} for n, second in enumerate(seconds)]
    table_path = f"{tmp_path}/incidents"
    create_df(spark, rows, schemas.INCIDENTS).repartition(8).write.parquet(table_path)

    def export_and_count_per_file(feed_name: str, **options) -> list[int]:
        with overridden(spark, {"spark.sql.files.minPartitionNum": "8"}):
            exported_df = export_table(
                spark, table_path, f"{tmp_path}/{feed_name}", files=3, **options
            )
        return [
            count
            for _, count in exported_df.groupBy(F.input_file_name()).count().collect()
        ]

    assert max(export_and_count_per_file("disjoint", disjoint=True)) >= seconds.count(
        100
    )
    assert max(export_and_count_per_file("even")) < len(rows) / 2
    paths = (f"{tmp_path}/{name}" for name in ("even", "out", "state"))
    config = JobConfig(
        *paths, source_options={"maxFilesPerTrigger": "1"}, state_partitions=1
    )
    job = jobs.district_counts_10s(spark, config)
    job.finish()
    assert job.read().selectExpr("sum(bigint(value))", "count_if(late)").first() == (
        len(rows),
        0,
    )


def test_replay_emits_revisions_incrementally(spark, sample_tables, tmp_path):
    config = JobConfig(
        messages_path(sample_tables(0.01)), f"{tmp_path}/out", f"{tmp_path}/state"
    )
    changes_df = replay(jobs.revised_counts, spark, config).read()
    num_change_times, min_delta = changes_df.agg(
        F.count_distinct("changed_at"), F.min("incidents")
    ).first()
    assert num_change_times == 3 and min_delta < 0


def test_timers_emit_wall_clock_panes_during_replay(spark, sample_tables):
    panes_df = streams.stream_wall_clock_corrections(spark, sample_tables(0.001))
    group_cols = [
        "pddistrict",
        "window_start",
        "window_end",
        F.expr("pane_index > 0 AS is_late"),
    ]
    totals_df = panes_df.groupBy(*group_cols).agg(F.sum("count").alias("count"))
    assert_matches_sql(totals_df, streams_sql.WALL_CLOCK_TOTALS, sample_tables(0.001))
    assert panes_df.filter(
        "pane_index > 0 AND emitted_at < opened_at + INTERVAL 1 SECOND"
    ).isEmpty()
    assert panes_df.filter("pane_index > 0").select("emitted_at").distinct().count() > 1


def test_row_log_contains_every_pane_with_its_records(spark, sample_tables):
    log_entries = streams.stream_row_log(spark, sample_tables(0.001)).collect()
    actual = []
    for *pane_key, count, line in log_entries:
        records = json.loads(line)["value"]
        assert len(records) == count
        assert all(
            ("min_distance" in record) == (pane_key[0] == "pair") for record in records
        )
        actual.append((*pane_key, sorted(record["message_id"] for record in records)))
    pane_key = "pddistrict, window_start, window_end, pane_index"
    expected = connect_duckdb(sample_tables(0.001)).sql(
        f"""SELECT 'pair', {pane_key}, if(first_id IS NULL, [], [first_id, second_id])
        FROM ({streams_sql.STREAM_CLOSEST_PAIR_10S})
        UNION ALL SELECT 'sample', {pane_key}, list(message_id ORDER BY message_id)
        FROM ({streams_sql.STREAM_DISTRICT_SAMPLE_60S}) GROUP BY ALL"""
    )
    assert_same_rows(actual, expected.fetchall())


def test_recovered_messages_are_decodable_and_written_exactly_once(spark, tmp_path):
    legacy_attrs = {
        "timestamp": "?",
        "ts": "1960-01-01T00:00:00.0019Z",
        "other": "stays",
    }
    rows = [
        {**make_message(n, 0, n), "attributes": attrs}
        for n, attrs in enumerate([legacy_attrs, None, {}])
    ]
    messages_df = create_df(
        spark, [*rows, *rows, make_message(9, 0, 9)], schemas.MESSAGES
    )
    incidents_df = create_df(
        spark, [{"pdid": 1, "event_time": at(5)}], schemas.INCIDENTS
    )
    for _ in range(2):
        report_df = recover_messages(
            messages_df, incidents_df, f"{tmp_path}/feed", f"{tmp_path}/rest"
        )
    assert_same_rows(
        report_df.select("message_id", "outcome"), enumerate(["ts", "table", "no_time"])
    )
    recovered_df = MessageDecoder([]).inspect(spark.read.parquet(f"{tmp_path}/feed"))
    assert_same_rows(
        recovered_df.select("event_time", F.size("attributes"), "reason"),
        [(datetime(1960, 1, 1, microsecond=1000), 3, None), (at(5), 1, None)],
    )
    (unrecovered_row,) = spark.read.parquet(f"{tmp_path}/rest").collect()
    assert unrecovered_row.asDict() == {**rows[2], "outcome": "no_time"}


def test_snapshot_as_of_returns_point_in_time_versions(spark):
    incidents_df = create_df(
        spark, [{"pdid": 7, "event_time": at(0), "address": "A"}], schemas.INCIDENTS
    )
    updates = [
        make_message(n, 0, 10 * n, pdid=7, address=address)
        for n, address in enumerate("AABA")
    ]
    messages_df = create_df(
        spark, [*updates, make_message(8, 0, 25, address="C")], schemas.MESSAGES
    )
    history_df = build_revision_history(incidents_df, messages_df, ["address"])
    for second, expected in (
        (19, [(1, "A")]),
        (20, [(2, "B")]),
        (30, [(3, "A"), (1, "C")]),
    ):
        assert_same_rows(
            snapshot_as_of(history_df, at(second)).select("version", "address"),
            expected,
        )

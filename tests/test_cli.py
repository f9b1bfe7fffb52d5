"""Test the CLI end to end, from source table to exported messages to streaming output."""

from __future__ import annotations

from blotter.cli import JOBS, QUERIES, main
from blotter.sources.tables import incidents_path
from tests.comparing import assert_same_rows, collect_rows


def test_list_prints_all_jobs_and_queries(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS) + len(QUERIES) + 2


def test_count_matches_district_counts_query(spark, sample_tables, tmp_path):
    main(["count", incidents_path(sample_tables(0.001)), "--output", f"{tmp_path}/a"])
    main(
        ["query", "district_counts", sample_tables(0.001), "--output", f"{tmp_path}/b"]
    )
    count_df, query_df = (spark.read.parquet(f"{tmp_path}/{name}") for name in "ab")
    assert_same_rows(count_df, collect_rows(query_df))


def test_streaming_exported_messages_matches_backfill(spark, sample_tables, tmp_path):
    table_path = incidents_path(sample_tables(0.001))
    feed_path, stream_path, backfill_path = (
        f"{tmp_path}/{name}" for name in ("feed", "streamed", "filled")
    )
    main(
        [
            "export",
            table_path,
            feed_path,
            "--as-of",
            "2024-02-01T01:00+01:00",
            "--lookback",
            "604800",
        ]
    )
    replay_args = ["--checkpoint", f"{tmp_path}/checkpoint", "--mode", "replay"]
    main(["stream", "district_counts_10s", feed_path, stream_path, *replay_args])
    main(["backfill", table_path, backfill_path])
    week_filter = "window_start >= '2024-01-25' AND window_start < '2024-02-01'"
    expected = collect_rows(spark.read.parquet(backfill_path).filter(week_filter))
    assert expected
    assert_same_rows(spark.read.parquet(stream_path), expected)

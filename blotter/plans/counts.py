"""Counts and other aggregates over the incidents table.

String keys are compared exactly, and null keys form their own group. Duplicate rows are counted
unless a query states otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import is_non_empty
from blotter.functions.times import DAY, HOUR, MINUTE, utc_date, utc_week_start
from blotter.operators import counts, extents, sketches
from blotter.operators.records import (
    deduplicate_incidents,
    filter_has_event_time,
    with_valid_point,
)
from blotter.operators.windows import WINDOW, collect_window_records, windowed_aggregate
from blotter.sources.sinks import AppendTable
from blotter.sources.tables import incidents_path, query_table, read_incidents
from blotter.storage import scratch_path, store
from blotter.streaming import jobs, targets
from blotter.streaming.counting import with_count_pane_columns

BREAKDOWNS = {
    "both": ("pddistrict", "category"),
    "district": ("pddistrict",),
    "category": ("category",),
    "city": (),
}


def count_query_rows(
    spark: SparkSession,
    table: str,
    key: str = "pddistrict",
    sql: str = "SELECT * FROM {source}",
) -> DataFrame:
    """Count a SQL query's rows by key. ``{source}`` refers to ``table``, given as a path or name."""
    return counts.count_by(query_table(spark, table, sql), key)


def backfill_window_counts(
    incidents: DataFrame,
    target: str,
    key: str = "pddistrict",
    max_rows_per_file: int | None = None,
) -> DataFrame:
    """Append 10-second counts to the streaming job's target table and return the table's rows."""
    schema = targets.window_values_schema(key)
    table = AppendTable(
        incidents.sparkSession, target, schema, max_rows_per_file=max_rows_per_file
    )
    return _append_first_panes(incidents, table, key, jobs.TEN_SECONDS.window_seconds)


def _append_first_panes(
    rows: DataFrame, table: AppendTable, key: str, seconds: int
) -> DataFrame:
    """Append each window's count as pane 0. Batch input has no late data, so no other panes exist."""
    window_counts = counts.count_by_window(rows, [key], seconds).withColumn(
        "pane_index", F.lit(0)
    )
    table.append(with_count_pane_columns(window_counts).select(table.schema.names))
    return table.read()


def district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by police district."""
    return count_query_rows(spark, incidents_path(data_dir))


def weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by the recorded ``dayofweek`` value, without validating it."""
    return counts.count_by(read_incidents(spark, data_dir), "dayofweek")


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by category."""
    return counts.count_by(read_incidents(spark, data_dir), "category")


def counts_by_each(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by district, by weekday and by category in a single scan."""
    dimensions = ["pddistrict", "dayofweek", "category"]
    return counts.count_by_dimensions(read_incidents(spark, data_dir), dimensions)


def district_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by district and day."""
    daily_counts = counts.count_by_window(
        read_incidents(spark, data_dir), ["pddistrict"], DAY
    )
    return daily_counts.select("pddistrict", "count", *WINDOW)


def district_counts_10s_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new table of 10-second district counts from historical data."""
    return backfill_window_counts(
        read_incidents(spark, data_dir), scratch_path(spark, "counts")
    )


def category_counts_10s_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new table of 10-second category counts from historical data."""
    target = scratch_path(spark, "counts")
    return backfill_window_counts(read_incidents(spark, data_dir), target, "category")


def district_counts_60s_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new table of per-minute district counts from historical data."""
    table = AppendTable(spark, scratch_path(spark, "counts"), targets.PANE_COUNTS)
    return _append_first_panes(
        read_incidents(spark, data_dir), table, "pddistrict", MINUTE
    )


def multi_resolution_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by minute, hour and day, with consistent district, category and city rollups."""
    incidents = read_incidents(spark, data_dir)
    return counts.count_at_resolutions(incidents, [MINUTE, HOUR, DAY], BREAKDOWNS)


def top_categories_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent categories per district and day, with their share of rows."""
    dated = filter_has_event_time(read_incidents(spark, data_dir)).withColumn(
        "event_date", utc_date("event_time")
    )
    return counts.top_values(dated, ["pddistrict", "event_date"], "category", k=3)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and peak counts of deduplicated incidents by district, weekday and hour."""
    incidents = deduplicate_incidents(
        filter_has_event_time(read_incidents(spark, data_dir)),
        "pddistrict",
        "event_time",
    )
    return counts.weekday_hour_stats(incidents, "pddistrict")


def hourly_count_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled hourly counts per district, with a trailing 24-hour sum and one-week lag."""
    return counts.hourly_series(read_incidents(spark, data_dir), "pddistrict")


def window_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect ids and locations into parallel arrays per district and 10-second window."""
    incidents = read_incidents(spark, data_dir)
    collected = collect_window_records(
        incidents, ["pddistrict"], 10, fields=["pdid", "location"]
    )
    return collected.selectExpr(
        "pddistrict",
        *WINDOW,
        "records",
        "bundle.pdid AS pdids",
        "bundle.location AS locations",
    )


def custom_window_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box and centroid per district and hour with a mergeable pandas aggregate."""
    located = with_valid_point(read_incidents(spark, data_dir))
    points = located.select("pdid", "pddistrict", "event_time", "point")
    hourly_extents = windowed_aggregate(
        points, ["pddistrict"], HOUR, extents.extent_aggregate(), extents.measured
    )
    return hourly_extents.drop("mean_offset", "max_id")


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each district's distinct addresses per day and week from stored daily HLL sketches."""
    with_address = filter_has_event_time(read_incidents(spark, data_dir)).where(
        is_non_empty("address")
    )
    dated = with_address.withColumn("day", utc_date("event_time"))
    daily_sketches = sketches.build_hll_sketches(
        dated, ["pddistrict", "day"], "address"
    )
    periods = F.create_map(F.lit("day"), "day", F.lit("week"), utc_week_start("day"))
    stored_sketches = store(daily_sketches, scratch_path(spark, "address-sketches"))
    period_sketches = stored_sketches.select(
        "*", F.explode(periods).alias("period", "period_start")
    )
    return sketches.estimate_distinct(
        period_sketches, ["pddistrict", "period", "period_start"], "addresses"
    )

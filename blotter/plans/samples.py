"""Deterministic samples of the incidents table, deduplicated unless a query says otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.times import MINUTE, utc_date, utc_week_start
from blotter.operators import sampling
from blotter.operators.records import deduplicate_incidents, filter_has_event_time
from blotter.operators.windows import WINDOW, with_window
from blotter.sources.tables import read_incidents
from blotter.storage import scratch_path, store


def table_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five incidents from the whole table, reproducibly in any engine that supports MD5."""
    columns = ["pdid", "event_time", "pddistrict", "category", "location"]
    return sampling.sample_table(read_incidents(spark, data_dir).select(columns), k=5)


def rate_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of incidents, keeping all duplicates of each sampled incident."""
    sample = sampling.sample_percent(read_incidents(spark, data_dir), 10)
    return sample.select("pdid", "event_time", "pddistrict", "category")


def district_window_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three incidents per district and minute, and report each group's size."""
    incidents = deduplicate_incidents(
        filter_has_event_time(read_incidents(spark, data_dir)),
        "pddistrict",
        "event_time",
        "category",
    )
    group_cols = ["pddistrict", *WINDOW]
    sample = sampling.sample_per_group(with_window(incidents, MINUTE), group_cols, k=3)
    return sample.select(
        *group_cols, "slot", "n_seen", "pdid", "event_time", "category"
    )


def merged_district_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three incidents per district and week by merging only the stored daily samples."""
    day = utc_date("event_time").alias("day")
    incidents = deduplicate_incidents(
        filter_has_event_time(read_incidents(spark, data_dir)), "pddistrict", day
    )
    daily = sampling.sample_per_group(incidents, ["pddistrict", "day"], k=3)
    stored = store(daily, scratch_path(spark, "daily-samples"))
    group_cols = ["pddistrict", "week_start"]
    weekly = sampling.merge_samples(
        stored.withColumn("week_start", utc_week_start("day")), group_cols, k=3
    )
    return weekly.selectExpr(
        *group_cols, "slot", "pdid", "n_seen", "parts AS days_merged"
    )


def sample_estimated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts by district, weekday and category from a sample of 5,000 incidents."""
    dimensions = ["pddistrict", "dayofweek", "category"]
    incidents = read_incidents(spark, data_dir).select("pdid", *dimensions)
    return sampling.estimate_counts(incidents, dimensions, k=5000)

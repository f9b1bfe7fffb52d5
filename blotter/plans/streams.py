"""Queries that replay the full message log through a streaming job and return its new table.

See :mod:`blotter.streaming.jobs` for the job semantics and for running them on a live feed.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import schemas
from blotter.functions.times import utc_date
from blotter.operators.windows import WINDOW
from blotter.sources.logs import JSON_OPTIONS, JsonLog
from blotter.sources.tables import messages_path, read_incidents, state_partitions
from blotter.storage import scratch_path
from blotter.streaming import jobs
from blotter.streaming.job import JobConfig
from blotter.streaming.replay import Job, JobFactory, replay


def _run_replay(
    make_job: JobFactory[Job],
    spark: SparkSession,
    data_dir: str,
    feed: str | None = None,
    **options,
) -> Job:
    base_dir = scratch_path(spark, "stream")
    log_path = messages_path(data_dir)
    # Spark never coalesces state partitions, and per-partition overhead dominates on a small log.
    options = {"state_partitions": state_partitions(spark, log_path), **options}
    config = JobConfig(
        log_path, f"{base_dir}/target", f"{base_dir}/checkpoint", **options
    )
    return replay(make_job, spark, config, feed)


def stream_district_counts_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10-second counts per district, with a correction row for each late message."""
    return _run_replay(jobs.district_counts_10s, spark, data_dir).read()


def stream_category_counts_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10-second counts per category, with a correction row for every five late messages."""
    return _run_replay(jobs.category_counts_10s, spark, data_dir).read()


def stream_district_counts_60s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minute counts per district, buffering late messages for a minute per correction."""
    return _run_replay(jobs.district_counts_60s, spark, data_dir).read()


def stream_accumulating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minute counts per district, re-emitting the total after every five late messages."""
    return _run_replay(jobs.accumulating_counts, spark, data_dir).read()


def stream_daily_final_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of on-time messages per district and day, emitted once."""
    return _run_replay(jobs.daily_final_counts, spark, data_dir).read()


def stream_fanout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily pane and message counts for one stream's district and category sinks."""
    job = _run_replay(jobs.fanout_counts, spark, data_dir)
    branches = (
        job.read(key).drop(key).withColumn("branch", F.lit(key)) for key in job.outputs
    )
    return (
        reduce(DataFrame.union, branches)
        .groupBy("branch", utc_date("window_start").alias("window_date"))
        .agg(
            F.count("*").alias("panes"),
            F.count_if("late").alias("late_panes"),
            F.expr("sum(CAST(value AS BIGINT)) AS messages"),
        )
    )


def stream_wall_clock_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minute counts per district and their corrections, emitted by processing-time timers.

    A replay covers days in seconds, so the correction delay is one second instead of a minute.
    """
    return _run_replay(
        partial(jobs.wall_clock_corrections, wait_seconds=1), spark, data_dir
    ).read()


def stream_custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extent, centroid and timing per district and minute, updated on late data."""
    return _run_replay(jobs.custom_aggregate, spark, data_dir).read()


def stream_row_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON log of panes and records emitted by the closest-pair and sample streams."""
    path = scratch_path(spark, "log")
    pane_cols = ["pddistrict", *WINDOW, "pane_index"]
    record_cols = ["message_id", *schemas.PAYLOAD_FIELDS]

    def build_pair_entries(pairs: DataFrame) -> DataFrame:
        records = F.transform(
            F.array_compact(F.array("first", "second")),
            lambda record: F.struct(
                *(record[name].alias(name) for name in [*record_cols, "min_distance"])
            ),
        )
        return pairs.select(
            F.lit("pair").alias("job"), *pane_cols, records.alias("value")
        )

    def build_sample_entries(samples: DataFrame) -> DataFrame:
        panes = samples.groupBy(F.lit("sample").alias("job"), *pane_cols)
        return panes.agg(
            F.sort_array(F.collect_list(F.struct(*record_cols))).alias("value")
        )

    feed = scratch_path(spark, "feed")
    log = JsonLog(spark, path, build_pair_entries, compression="gzip")
    _run_replay(jobs.closest_pair_10s, spark, data_dir, feed, log_emitted=log)
    log = JsonLog(spark, path, build_sample_entries, compression="gzip")
    _run_replay(jobs.district_sample_60s, spark, data_dir, feed, log_emitted=log)
    entry_schema = """job string, pddistrict string, window_start timestamp_ntz, window_end timestamp_ntz,
        pane_index int, value array<struct<message_id: long>>"""
    entries = log.read().withColumn(
        "entry", F.from_json("line", entry_schema, JSON_OPTIONS)
    )
    return entries.select("entry.*", "line").selectExpr(
        "job", *pane_cols, "size(value) records", "line"
    )


def stream_district_sample_60s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three messages per district and minute, re-emitting after every five late messages."""
    samples = _run_replay(jobs.district_sample_60s, spark, data_dir).read()
    pane_cols = ["pddistrict", *WINDOW, "pane_index"]
    return samples.select(*pane_cols, "slot", "n_seen", "message_id", "pdid")


def stream_running_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five messages per category over the whole stream."""
    return _run_replay(jobs.running_sample, spark, data_dir).read()


def stream_closest_pair_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest message pair per district and 10-second window, and per ten late messages."""
    return (
        _run_replay(jobs.closest_pair_10s, spark, data_dir)
        .read()
        .drop("first", "second")
    )


def stream_closest_pair_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest pair of distinct incidents per district and full one-minute window."""
    return _run_replay(jobs.closest_pair_restated, spark, data_dir).read()


def stream_proximity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports of distinct incidents within 50 m and one minute of each other."""
    return _run_replay(jobs.proximity_alerts, spark, data_dir).read()


def stream_running_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dashboard table with one upserted running total per district and minute."""
    return _run_replay(jobs.running_count_upsert, spark, data_dir).read()


def stream_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per district in five-minute windows that slide every minute."""
    return _run_replay(jobs.sliding_counts, spark, data_dir).read()


def stream_distinct_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct incidents per district and minute, ignoring repeated messages."""
    counts = _run_replay(jobs.distinct_incident_counts, spark, data_dir).read()
    return counts.withColumnRenamed("count", "incidents")


def stream_revised_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current incident versions per district and day by summing the emitted signed deltas."""
    return (
        _run_replay(jobs.revised_counts, spark, data_dir)
        .read()
        .groupBy("pddistrict", "event_date")
        .agg(
            F.sum("incidents").alias("incidents"),
            F.sum("unresolved").alias("unresolved"),
        )
        .filter("incidents > 0")
    )


def stream_address_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session windows for each address."""
    return _run_replay(jobs.address_sessions, spark, data_dir).read()


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hourly district counts that far exceed the baseline from the incidents table."""
    make_job = partial(jobs.spike_alerts, incidents=read_incidents(spark, data_dir))
    return _run_replay(make_job, spark, data_dir).read()


def stream_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses that account for at least 0.2% of the stream, with estimated counts."""
    summary = _run_replay(jobs.frequent_addresses, spark, data_dir).read()
    return summary.select(F.inline("frequent"), "total").filter(
        "500 * estimate >= total"
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, dropped, late and on-time deliveries per hour."""
    return _run_replay(jobs.feed_health, spark, data_dir).read()


def stream_message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the archive of decoded messages by event date."""
    return (
        _run_replay(jobs.message_archive, spark, data_dir)
        .read()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("pdid").alias("incidents"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def stream_incident_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream into a copy of the incidents table and return the result."""
    make_job = partial(jobs.incident_upsert, incidents=read_incidents(spark, data_dir))
    fields = ["pddistrict", "category", "resolution", "location"]
    current = _run_replay(make_job, spark, data_dir).read()
    return current.select("pdid", "event_time", *fields, "message_id")

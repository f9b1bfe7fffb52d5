"""Queries that filter, sort and export the incidents table."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import utc_date
from blotter.operators.ordering import write_sorted
from blotter.operators.records import extract_rows
from blotter.sources.export import export_requests, export_table
from blotter.sources.feeds import FeedChunks
from blotter.sources.messages import attribute
from blotter.sources.tables import (
    incidents_path,
    read_backfill_requests,
    read_incidents,
    state_partitions,
)
from blotter.storage import materialize, scratch_path
from blotter.streaming import jobs
from blotter.streaming.job import JobConfig
from blotter.streaming.replay import Job, JobFactory


def filtered_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved incidents from February 2024."""
    return extract_rows(
        read_incidents(spark, data_dir),
        where="resolution <> 'NONE'",
        columns=["pdid", "event_time", "pddistrict", "category", "resolution"],
        start=datetime(2024, 2, 1),
        end=datetime(2024, 3, 1),
    )


def incidents_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the table sorted by event time, nulls first, and return each row's position."""
    incidents = read_incidents(spark, data_dir)
    ordered = write_sorted(
        incidents, ["event_time", "pdid"], scratch_path(spark, "ordered")
    )
    return ordered.select("row_position", "pdid", "event_time", "pddistrict")


def _with_pdid_and_time_attribute(messages: DataFrame) -> DataFrame:
    pdid = F.get_json_object("payload", "$.pdid").cast("bigint")
    return messages.withColumns(
        {"pdid": pdid, "time_attribute": attribute("timestamp")}
    )


def message_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export incidents from the day before 1 March 2024 and return the messages written."""
    output_dir = scratch_path(spark, "export")
    exported = export_table(
        spark, incidents_path(data_dir), output_dir, as_of=datetime(2024, 3, 1)
    )
    return _with_pdid_and_time_attribute(exported).select(
        "pdid", "time_attribute", "payload"
    )


def requested_backfills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all backfill requests at once, one directory each, and return the messages written."""
    incidents = read_incidents(spark, data_dir)
    requests = read_backfill_requests(spark, data_dir)
    exported = export_requests(incidents, requests, scratch_path(spark, "backfills"))
    return _with_pdid_and_time_attribute(exported).select(
        "request_id", "pdid", "time_attribute"
    )


def _export_and_stream(
    make_job: JobFactory[Job],
    spark: SparkSession,
    data_dir: str,
    disjoint: bool = False,
) -> tuple[DataFrame, FeedChunks, Job]:
    """Export the full table as an ordered feed and run a job on it, one chunk per micro-batch."""
    base_dir = scratch_path(spark, "round-trip")
    table_path = incidents_path(data_dir)
    chunks = FeedChunks.for_table(spark, table_path, at_least=5)
    config = JobConfig(
        *(f"{base_dir}/{name}" for name in ("messages", "target", "checkpoint")),
        source_options=chunks.source_options,
        state_partitions=state_partitions(spark, table_path),
    )
    messages = export_table(
        spark, table_path, config.source, files=chunks.files, disjoint=disjoint
    )
    job = make_job(spark, config)
    job.finish()
    return messages, chunks, job


def export_then_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute district counts by exporting the full table and streaming the messages."""
    *_, job = _export_and_stream(jobs.complete_counts, spark, data_dir)
    return job.read()


def ordered_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a full-table export with the 10-second district count job's output, per day."""
    messages, chunks, job = _export_and_stream(
        jobs.district_counts_10s, spark, data_dir, disjoint=True
    )
    event_date = utc_date("publish_time").alias("event_date")
    message_files = messages.select(event_date, F.input_file_name().alias("file_name"))
    report_inputs = [
        chunks.numbered(
            materialize(message_files.groupBy("event_date", "file_name").count())
        ),
        job.quarantine.read().select(event_date, "reason"),
        job.read().select(
            utc_date("window_start").alias("event_date"), "value", "late"
        ),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), report_inputs)
        .groupBy("event_date")
        .agg(
            F.sum("count").alias("exported"),
            F.count("reason").alias("quarantined"),
            F.expr("coalesce(sum(bigint(value)), 0) AS counted"),
            F.count("value").alias("panes"),
            F.count_if("late").alias("late_panes"),
            F.min("piece").alias("first_piece"),
            F.max("piece").alias("last_piece"),
        )
    )

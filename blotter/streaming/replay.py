"""Replay a complete stored message log through a streaming job."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from typing import TypeVar

from pyspark.sql import SparkSession

from blotter import schemas
from blotter.operators.skew import repartition_by_even_ranges
from blotter.sources.feeds import FeedChunks
from blotter.sources.sinks import AppendTable
from blotter.sources.tables import read_table
from blotter.streaming.job import JobConfig, StreamJob

Job = TypeVar("Job", bound=StreamJob)
JobFactory = Callable[[SparkSession, JobConfig], Job]


def replay(
    job_factory: JobFactory[Job],
    spark: SparkSession,
    config: JobConfig,
    feed_path: str | None = None,
) -> Job:
    """Stream the Parquet log at ``config.source`` through a job, then close and return the job.

    The log's files are unordered, so it is first written to the checkpoint as a sorted feed, which
    a single query reads one chunk at a time. An interrupted replay resumes where it stopped.
    Replays of the same log that share a ``feed_path`` sort it only once, into that directory.
    """
    chunks = FeedChunks.for_table(spark, config.source)
    message_log = read_table(spark, config.source, schemas.MESSAGES)
    feed_path = feed_path or f"{config.checkpoint}/feed"
    feed = AppendTable(
        spark, feed_path, schemas.MESSAGES, ordered=True, compression="zstd"
    )
    feed.append(
        repartition_by_even_ranges(
            message_log, ["publish_time", "message_id"], chunks.files
        ),
        "log",
    )
    options = {**chunks.source_options, **config.source_options}
    job = job_factory(
        spark, replace(config, source=feed.folder.path, source_options=options)
    )
    job.finish()
    return job

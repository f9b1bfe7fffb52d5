"""Streaming aggregations built on Spark's native watermarks, windows, deduplication and sessions.

Each takes the raw message stream. Late messages are dropped by an explicit filter on their own
timestamps; the watermark only evicts state, and lags enough never to drop an accepted row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import is_non_empty
from blotter.functions.times import DAY, HOUR, utc_date
from blotter.operators.counts import count_by_window
from blotter.operators.lateness import LatenessPolicy, filter_by_max_delay
from blotter.operators.records import deduplicate_incidents, filter_has_event_time
from blotter.operators.skew import combine_batch_duplicates
from blotter.sources.messages import BAD_PAYLOAD, BAD_TIME, MessageDecoder
from blotter.storage import materialize
from blotter.streaming.watermarks import (
    window,
    add_window_bounds,
    with_publish_watermark,
    with_watermark,
)

FEED_HEALTH = "feed_health"
OUTCOMES = (BAD_PAYLOAD, BAD_TIME, "dropped", "late", "on_time")

# Merge sessions within each partition before the shuffle to pre-aggregate hot keys (addresses).
LOCAL_SESSION_MERGE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def running_counts(
    feed: DataFrame, key: str, policy: LatenessPolicy, time_attribute: str = "timestamp"
) -> DataFrame:
    """Return the running ``count`` and latest publish time (``updated_at``) per key and window."""
    accepted_df = policy.admit(MessageDecoder([key], time_attribute).decode(feed))
    return add_window_bounds(
        with_publish_watermark(accepted_df, feed, policy.max_delay_seconds)
        .groupBy(key, window(policy.window_seconds))
        .agg(F.count("*").alias("count"), F.max("publish_time").alias("updated_at"))
    )


def complete_counts(feed: DataFrame, key: str, window_seconds: int) -> DataFrame:
    """Count messages per key and window with unlimited lateness, so state is never evicted."""
    return count_by_window(MessageDecoder([key]).decode(feed), [key], window_seconds)


def sliding_counts(
    feed: DataFrame,
    key: str,
    window_seconds: int,
    slide_seconds: int,
    max_delay_seconds: int,
) -> DataFrame:
    """Count messages per key in sliding windows that start every ``slide_seconds``."""
    accepted_df = filter_by_max_delay(
        MessageDecoder([key]).decode(feed), max_delay_seconds
    )
    watermarked_df = with_publish_watermark(accepted_df, feed, max_delay_seconds + 1)
    return add_window_bounds(
        watermarked_df.groupBy(key, window(window_seconds, slide_seconds)).count()
    )


def distinct_counts(
    feed: DataFrame, key: str, policy: LatenessPolicy, identity: str
) -> DataFrame:
    """Count distinct values of ``identity`` (a field or ``message_id``) per key and window."""
    fields = [key] if identity == "message_id" else [key, identity]
    occurrences_df = (
        policy.admit(MessageDecoder(fields).decode(feed))
        .dropna(subset=identity)
        .select(key, identity, F.col("window_start").alias("event_time"))
    )
    return add_window_bounds(
        with_publish_watermark(
            combine_batch_duplicates(occurrences_df), feed, policy.max_delay_seconds
        )
        .dropDuplicates([key, identity, "time"])
        .groupBy(key, window(policy.window_seconds))
        .count()
    )


def compute_hourly_baseline(incidents: DataFrame, key: str) -> DataFrame:
    """Return the ``expected`` incident count per key and ``hour`` of day: the mean over all days."""
    hourly_counts_df = materialize(
        deduplicate_incidents(filter_has_event_time(incidents), key, "event_time")
        .groupBy(
            key,
            utc_date("event_time").alias("date"),
            F.hour("event_time").alias("hour"),
        )
        .count()
    )
    num_days = hourly_counts_df.agg(F.count_distinct("date")).scalar()
    totals_df = hourly_counts_df.groupBy(key, "hour").agg(F.sum("count").alias("count"))
    return totals_df.select(key, "hour", (F.col("count") / num_days).alias("expected"))


def spikes(
    feed: DataFrame,
    usual: DataFrame,
    key: str,
    lateness_seconds: int,
    min_count: int,
    sigmas: float,
) -> DataFrame:
    """Return hours whose ``count`` is over ``sigmas`` Poisson standard deviations above baseline.

    The baseline is the ``expected`` column of ``usual``. Counts only increase, so an alert is
    never retracted.
    """
    return (
        distinct_counts(feed, key, LatenessPolicy(HOUR, lateness_seconds), "message_id")
        .filter(f"{key} IS NOT NULL AND count >= {min_count}")
        .withColumn("hour", F.hour("window_start"))
        .join(usual, [key, "hour"], "left")
        .fillna({"expected": 0.0})
        .filter(f"count > expected + {sigmas} * sqrt(expected)")
    )


def sessions(
    feed: DataFrame, key: str, gap_seconds: int, max_delay_seconds: int
) -> DataFrame:
    """Sessionize messages by key with a ``gap_seconds`` gap, emitting each session once final."""
    accepted_df = filter_by_max_delay(
        MessageDecoder([key]).decode(feed), max_delay_seconds
    ).filter(is_non_empty(key))
    deliveries_df = combine_batch_duplicates(
        accepted_df.select(key, "message_id", "event_time")
    )
    return (
        with_publish_watermark(deliveries_df, feed, max_delay_seconds + 1)
        .dropDuplicates(["message_id", "time"])
        .groupBy(key, F.session_window("time", f"{gap_seconds} seconds"))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("messages"),
        )
    )


def open_sessions(state: DataFrame, key: str) -> DataFrame:
    """Return the open sessions in the state store of :func:`sessions`, in its output format."""
    return state.selectExpr(
        f"key.{key}",
        "value.min AS first_time",
        "value.max AS last_time",
        "value.count AS messages",
    )


def delivery_outcomes(feed: DataFrame, policy: LatenessPolicy) -> DataFrame:
    """Count deliveries per hour of publish time, in total (``received``) and by outcome.

    Per-batch counts are also reported in the query progress as the ``feed_health`` metrics.
    """
    counters = [
        F.count("*").alias("received"),
        *(
            F.expr(f"count_if(outcome = '{outcome}') AS {outcome}")
            for outcome in OUTCOMES
        ),
    ]
    # Windowing would drop rows with a null time; their error reason sets the outcome anyway.
    event_or_publish_time = F.coalesce("event_time", "publish_time")
    outcome = F.coalesce("reason", F.lower("timing"))
    outcomes_df = (
        policy.classify(
            MessageDecoder([])
            .inspect(feed)
            .withColumn("event_time", event_or_publish_time)
        )
        .select("publish_time", outcome.alias("outcome"))
        .observe(FEED_HEALTH, *counters)
    )
    hourly_df = (
        with_watermark(outcomes_df, "publish_time", DAY)
        .groupBy(window(HOUR))
        .agg(*counters)
    )
    return add_window_bounds(hourly_df).withColumnRenamed("window_start", "hour_start")

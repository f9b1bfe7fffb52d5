"""Batch analysis of how late messages affect results, computed from the stored message log.

Only decodable messages are included. Duplicates are counted unless a query says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import group_key
from blotter.functions.times import DAY, HOUR, MINUTE, WEEK
from blotter.operators import lateness
from blotter.operators.incremental import DailyTotals
from blotter.operators.spatial.closest_pair import closest_pair
from blotter.operators.windows import WINDOW
from blotter.sources.messages import MessageDecoder
from blotter.sources.tables import read_messages
from blotter.storage import materialize, scratch_path
from blotter.streaming.jobs import (
    DISTRICT,
    MINUTES_FOR_A_WEEK,
    PAIR_PANE_SIZE,
    TEN_SECONDS,
)

# Comparison tolerance: distances that differ by at most a millimetre are treated as equal.
SAME_DISTANCE_KM = 1e-6


def _read_district_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return MessageDecoder([DISTRICT]).decode(read_messages(spark, data_dir))


def arrival_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify distinct messages as on time, late or dropped by a per-minute event-time watermark."""
    messages = MessageDecoder([]).decode(read_messages(spark, data_dir)).distinct()
    watermarked = lateness.with_observed_watermark(messages, MINUTE)
    classified = TEN_SECONDS.classify(watermarked, F.col("watermark"))
    return classified.select(
        "message_id", "event_time", "window_end", "watermark", "timing"
    )


def replayed_count_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate one-minute batches and return minute counts and corrections as deltas and totals."""
    messages = _read_district_messages(spark, data_dir)
    return lateness.simulate_batch_panes(
        messages, DISTRICT, MINUTES_FOR_A_WEEK, batch_seconds=MINUTE
    )


def expired_message_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10-second windows that the stream undercounted, with corrected totals."""
    return lateness.find_undercounted_windows(
        _read_district_messages(spark, data_dir), DISTRICT, TEN_SECONDS
    )


def lateness_policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare late and dropped counts across three window sizes and five allowed lateness values."""
    return lateness.compare_policies(
        _read_district_messages(spark, data_dir),
        DISTRICT,
        window_sizes=[10, MINUTE, DAY],
        latenesses=[0, MINUTE, HOUR, DAY, WEEK],
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delay percentiles in seconds per district, for choosing a lateness policy."""
    return lateness.delay_quantiles(
        _read_district_messages(spark, data_dir), DISTRICT, [50, 90, 99]
    )


def daily_count_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the completeness of deduplicated daily district counts over the next seven days."""
    messages = _read_district_messages(spark, data_dir).distinct()
    exploded_counts = F.posexplode("known").alias("days_after", "known")
    return (
        lateness.daily_arrivals(messages, DISTRICT, days=7)
        .select(DISTRICT, "event_date", exploded_counts, "final_count")
        .withColumn("share", F.expr("known / final_count"))
    )


def incremental_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily district totals by incrementally merging weekly loads into a table."""
    totals = DailyTotals(spark, scratch_path(spark, "daily-totals"), DISTRICT)
    totals.merge_weeks(_read_district_messages(spark, data_dir), ended=True)
    return totals.table.read()


def closest_pair_pane_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10-second windows whose closest pair spans two panes, after deduplication.

    Each message is exploded into two rows so that one search covers both its pane and its whole
    window, which is represented by a null pane index.
    """
    decoder = MessageDecoder([DISTRICT], "Text.timestamp", located=True)
    accepted = TEN_SECONDS.admit(
        decoder.decode(read_messages(spark, data_dir)).distinct()
    )
    group_cols = [DISTRICT, *WINDOW]
    accepted = accepted.select(
        group_key(group_cols), "timing", "publish_time", "message_id", "point"
    )
    exploded = lateness.with_pane_index(
        materialize(accepted), PAIR_PANE_SIZE
    ).selectExpr(
        "group.*",
        "explode(array(pane_index, NULL)) AS pane_index",
        "message_id",
        "point",
    )
    return (
        closest_pair(exploded, [*group_cols, "pane_index"], "message_id")
        .groupBy(group_cols)
        .agg(
            F.expr("min(km) FILTER (WHERE pane_index IS NULL) AS window_km"),
            F.expr("min(km) FILTER (WHERE pane_index IS NOT NULL) AS pane_km"),
        )
        .filter("window_km IS NOT NULL")
        .filter(f"pane_km IS NULL OR pane_km - window_km > {SAME_DISTANCE_KM}")
    )

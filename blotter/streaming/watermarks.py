"""Watermark helpers that let Spark evict state without dropping valid messages.

Spark's watermark requires a time-zone-aware column, starts at the Unix epoch, and drops rows at or
before it. Plans therefore watermark a dedicated ``time`` column, shifted 2,000 years ahead of the
actual timestamps.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.times import DAY, MICROS_PER_SECOND, from_micros, to_micros
from blotter.storage import SharedPath

_TIME_SHIFT_SECONDS = 2000 * 365 * DAY
TIME_SHIFT_MICROS = _TIME_SHIFT_SECONDS * MICROS_PER_SECOND

# The stream clock's value after the last message, in microseconds.
END_OF_TIME_MICROS = 10**18


def with_watermark(df: DataFrame, source_col: str, delay_seconds: int) -> DataFrame:
    """Add a shifted ``time`` column from ``source_col`` and watermark it with the given delay."""
    shifted_df = df.withColumn(
        "time", F.timestamp_micros(to_micros(source_col) + TIME_SHIFT_MICROS)
    )
    return shifted_df.withWatermark("time", f"{delay_seconds} seconds")


def with_publish_watermark(
    df: DataFrame, feed: DataFrame, delay_seconds: int
) -> DataFrame:
    """Add ``time`` from the event time, with a watermark capped by the feed's publish time.

    Spark's watermark follows the maximum event time, so a single future-dated message would make
    it drop valid rows. Spark uses the minimum of multiple watermarks, so a union with an empty
    branch of the feed, watermarked on publish time, caps it.
    """
    events_df = with_watermark(df, "event_time", delay_seconds)
    clock_df = with_watermark(
        feed.select("publish_time"), "publish_time", delay_seconds
    )
    return events_df.unionByName(
        clock_df.select("time").filter("time IS NULL"), allowMissingColumns=True
    )


class StreamClock:
    """A zero-delay watermark on the publish times of the whole feed.

    The clock advances as messages pass through its ``feed``, so it needs no separate read of the
    source. Rows passed to :meth:`govern` must derive from that ``feed`` and be filtered only on
    decoded columns: Spark would push a filter that uses only raw columns below the watermark.
    """

    def __init__(self, feed: DataFrame):
        watermarked_df = with_watermark(feed, "publish_time", 0)
        self.feed = watermarked_df.drop("time")
        self._watermarked = watermarked_df.schema["time"].metadata

    def govern(self, df: DataFrame, expires_at: Column | None = None) -> DataFrame:
        """Apply the clock's watermark to ``df``. Rows expire at ``expires_at``, or never if unset."""
        expiry_micros = (
            F.lit(None).cast("long") if expires_at is None else to_micros(expires_at)
        )
        shifted_time = F.timestamp_micros(expiry_micros + TIME_SHIFT_MICROS)
        return df.select(shifted_time.alias("time", metadata=self._watermarked), "*")


def read_clock_after_batch(commits_dir: SharedPath, batch_id: int) -> int:
    """Read the :class:`StreamClock` time after a batch from Spark's commit log, in microseconds."""
    if batch_id < 0:
        return -TIME_SHIFT_MICROS
    commit = json.loads((commits_dir / str(batch_id)).read_text().splitlines()[1])
    return 1000 * commit["nextBatchWatermarkMs"] - TIME_SHIFT_MICROS


def window(window_seconds: int, slide_seconds: int | None = None) -> Column:
    """Return a window expression over ``time``, aligned to the unshifted Unix epoch."""
    slide = slide_seconds or window_seconds
    durations = (
        f"{length} seconds"
        for length in (window_seconds, slide, _TIME_SHIFT_SECONDS % slide)
    )
    return F.window("time", *durations)


def add_window_bounds(df: DataFrame) -> DataFrame:
    """Add the unshifted ``window_start`` and ``window_end`` to results grouped by :func:`window`."""
    start, end = (
        F.unix_micros(f"window.{bound}") - TIME_SHIFT_MICROS
        for bound in ("start", "end")
    )
    return df.withColumns(
        {"window_start": from_micros(start), "window_end": from_micros(end)}
    )

"""Classification of messages as on time, late or dropped, and lateness reports on the stored log.

The broker's publish time is the stream's clock, and the watermark lags it by a fixed delay. A
message's timing therefore depends only on its event and publish times, not on batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.times import (
    MICROS_PER_SECOND,
    utc_date,
    from_micros,
    seconds,
    to_micros,
)
from blotter.operators.ordering import with_running_aggregates
from blotter.operators.skew import join_summary
from blotter.operators.windows import WINDOW, with_window
from blotter.storage import materialize

ON_TIME = "ON_TIME"
LATE = "LATE"
DROPPED = "DROPPED"

WATERMARK_DELAY_SECONDS = 3


@dataclass(frozen=True)
class LatenessPolicy:
    """Policy for tumbling windows that accept late data for ``lateness_seconds`` after they end."""

    window_seconds: int
    lateness_seconds: int
    delay_seconds: int = WATERMARK_DELAY_SECONDS

    def __post_init__(self):
        if (
            self.window_seconds <= 0
            or self.lateness_seconds < 0
            or self.delay_seconds < 0
        ):
            raise ValueError(
                f"the window must be positive and the others not negative: {self}"
            )

    @property
    def max_delay_seconds(self) -> int:
        """Exclusive upper bound on an accepted message's delay from event time to publish time."""
        return self.window_seconds + self.lateness_seconds + self.delay_seconds

    def watermark(self, stream_time: Column) -> Column:
        """Return the watermark at ``stream_time``."""
        return stream_time - seconds(self.delay_seconds)

    def expiry(self, window_end: str = "window_end") -> Column:
        """Return the watermark at which a window stops accepting messages."""
        return F.col(window_end) + seconds(self.lateness_seconds)

    def deadline(self) -> Column:
        """Return the stream time from which messages with this row's ``event_time`` are dropped."""
        event_micros = to_micros("event_time")
        window_start = event_micros - F.pmod(
            event_micros, F.lit(self.window_seconds * MICROS_PER_SECOND)
        )
        return from_micros(window_start + self.max_delay_seconds * MICROS_PER_SECOND)

    def classify(
        self, messages: DataFrame, watermark: Column | None = None
    ) -> DataFrame:
        """Add window columns and ``timing``, using the publish-time watermark by default."""
        if watermark is None:
            watermark = self.watermark(F.col("publish_time"))
        timing = (
            F.when(watermark >= self.expiry(), DROPPED)
            .when(watermark >= F.col("window_end"), LATE)
            .otherwise(ON_TIME)
        )
        return with_window(messages, self.window_seconds).withColumn("timing", timing)

    def admit(self, messages: DataFrame, watermark: Column | None = None) -> DataFrame:
        """Apply :meth:`classify` and filter out dropped messages."""
        return self.classify(messages, watermark).filter(f"timing <> '{DROPPED}'")


def filter_by_max_delay(messages: DataFrame, max_delay_seconds: int) -> DataFrame:
    """Keep messages published at most ``max_delay_seconds`` late. Used by non-windowed jobs."""
    return messages.filter(
        F.col("publish_time") <= F.col("event_time") + seconds(max_delay_seconds)
    )


def with_pane_index(
    messages: DataFrame,
    pane_size: int,
    prior_late_count: str = "0",
    split: bool | None = None,
) -> DataFrame:
    """Add ``pane_index``: 0 if on time, then 1, 2, ... for every ``pane_size`` late messages.

    ``messages`` must already be admitted, with ``timing`` and a ``group`` column for the key and
    window. Late messages are numbered in publish order. ``prior_late_count`` is a SQL expression
    for the group's earlier late messages. ``split`` is passed to :func:`with_running_aggregates`.
    """
    order_cols = ["publish_time", "message_id"]
    is_late = f"timing = '{LATE}'"
    running_late_count = {"_nth": F.expr(f"int({is_late})")}
    index_sql = (
        f"if({is_late}, int(({prior_late_count} + _nth - 1) div {pane_size} + 1), 0)"
    )
    numbered = with_running_aggregates(
        messages, ["group"], order_cols, running_late_count, split=split
    )
    return numbered.withColumn("pane_index", F.expr(index_sql)).drop("_nth")


def with_observed_watermark(messages: DataFrame, batch_seconds: int) -> DataFrame:
    """Add each message's publish-time ``batch`` and that batch's event-time ``watermark``.

    This mirrors Spark's own watermark: the maximum event time of all earlier batches, or null in
    the first batch. The unpartitioned window processes only one row per batch.
    """
    batch = F.window("publish_time", f"{batch_seconds} seconds")["start"]
    batched = materialize(messages.withColumn("batch", batch))
    preceding_batches = Window.orderBy("batch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        batched.groupBy("batch")
        .agg(F.max("event_time").alias("latest"))
        .select("batch", F.max("latest").over(preceding_batches).alias("watermark"))
    )
    return join_summary(batched, watermarks, "batch")


def simulate_batch_panes(
    messages: DataFrame, key: str, policy: LatenessPolicy, batch_seconds: int
) -> DataFrame:
    """Return the count panes that a run with micro-batches of ``batch_seconds`` would emit.

    Pane 0 holds a group's on-time messages, and each batch with late messages adds a pane.
    ``delta`` is the count for one pane and ``total`` is the running total.
    """
    admitted = policy.admit(
        with_observed_watermark(messages, batch_seconds), F.col("watermark")
    )
    running_window = Window.partitionBy(key, *WINDOW).orderBy("late_batch")
    return (
        admitted.groupBy(
            key,
            *WINDOW,
            F.col("timing").alias("pane_timing"),
            F.expr(f"if(timing = '{LATE}', batch, NULL) AS late_batch"),
        )
        .agg(F.count("*").alias("delta"))
        .select(
            key,
            *WINDOW,
            F.count("late_batch").over(running_window).cast("int").alias("pane_index"),
            "pane_timing",
            "delta",
            F.sum("delta").over(running_window).alias("total"),
        )
    )


def find_undercounted_windows(
    messages: DataFrame, key: str, policy: LatenessPolicy
) -> DataFrame:
    """Return the streamed and corrected counts for each key and window with dropped messages."""
    return (
        policy.classify(messages)
        .groupBy(key, *WINDOW)
        .agg(
            F.expr(f"count_if(timing <> '{DROPPED}') AS streamed"),
            F.expr(f"count_if(timing = '{DROPPED}') AS dropped"),
            F.count("*").alias("corrected"),
            F.max("publish_time").alias("last_arrival"),
        )
        .filter("dropped > 0")
    )


def compare_policies(
    messages: DataFrame,
    key: str,
    window_sizes: Sequence[int],
    latenesses: Sequence[int],
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
) -> DataFrame:
    """Count messages by timing, and undercounted groups, per window size and allowed lateness.

    Messages are decoded once and grouped once per window size. Each allowed lateness is a column
    of that single aggregation.
    """
    window_micros = f"window_seconds * {MICROS_PER_SECOND}L"
    windowed = messages.select(
        key,
        to_micros("event_time").alias("t"),
        to_micros(F.col("publish_time") - seconds(delay_seconds)).alias("watermark"),
        F.explode(F.lit(list(window_sizes))).alias("window_seconds"),
    ).withColumn(
        "window_end", F.expr(f"t - pmod(t, {window_micros}) + {window_micros}")
    )
    thresholds = sorted({0, *latenesses})
    lateness_micros = F.col("watermark") - F.col("window_end")
    group_counts = windowed.groupBy("window_seconds", key, "window_end").agg(
        F.count("*").alias("messages"),
        *(
            F.count_if(lateness_micros >= n * MICROS_PER_SECOND).alias(f"past_{n}")
            for n in thresholds
        ),
    )
    # A global aggregation returns a row even for empty input, so every policy is in the output.
    policy_structs = [f"""struct(
            {size} AS window_seconds,
            {lateness} AS lateness_seconds,
            {_window_total_sql(size, "messages - past_0")} AS on_time,
            {_window_total_sql(size, f"past_0 - past_{lateness}")} AS late,
            {_window_total_sql(size, f"past_{lateness}")} AS dropped,
            {_window_total_sql(size, f"least(past_{lateness}, 1)")} AS short_groups
        )""" for size in window_sizes for lateness in latenesses]
    return group_counts.agg(
        F.expr(f"array({', '.join(policy_structs)}) AS rows")
    ).select(F.inline("rows"))


def _window_total_sql(window_seconds: int, value_sql: str) -> str:
    return f"coalesce(sum({value_sql}) FILTER (WHERE window_seconds = {window_seconds}), 0)"


def delay_quantiles(
    messages: DataFrame, key: str, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Return the message count, exact ``max_delay`` and approximate ``p<N>`` delays per key.

    Delays are in seconds. Each percentile is an observed delay, with a relative rank error of at
    most ``1 / accuracy``.
    """
    delay = (to_micros("publish_time") - to_micros("event_time")) / MICROS_PER_SECOND
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        messages.select(key, delay.alias("delay"))
        .groupBy(key)
        .agg(
            F.count("*").alias("messages"),
            F.percentile_approx("delay", probabilities, accuracy).alias("quantiles"),
            F.max("delay").alias("max_delay"),
        )
        .selectExpr(
            key,
            "messages",
            *(
                f"quantiles[{index}] AS p{percentile}"
                for index, percentile in enumerate(percentiles)
            ),
            "max_delay",
        )
    )


def daily_arrivals(messages: DataFrame, key: str, days: int) -> DataFrame:
    """Return the ``final_count`` and cumulative ``known`` counts per key and ``event_date``.

    ``known[n]``, for ``n`` from 0 to ``days``, counts the messages published by the end of day
    ``n`` after the event date.
    """
    cumulative_counts = ", ".join(
        f"count_if(days_late <= {n})" for n in range(days + 1)
    )
    return (
        messages.withColumn(
            "days_late", F.datediff(utc_date("publish_time"), utc_date("event_time"))
        )
        .groupBy(key, utc_date("event_time").alias("event_date"))
        .agg(
            F.expr(f"array({cumulative_counts}) AS known"),
            F.count("*").alias("final_count"),
        )
    )

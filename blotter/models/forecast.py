"""Week-ahead forecasts of hourly counts, and nowcasts of daily counts that allow for late data."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.times import HOUR, utc_timestamp_literal, period_index, to_micros
from blotter.operators.counts import HOURS_PER_DAY, HOURS_PER_WEEK
from blotter.operators.lateness import daily_arrivals
from blotter.operators.records import extract_rows
from blotter.storage import materialize

# Row count at which a key's own hour-of-day profile gets the same weight as the global profile.
# The prior is strong because bursts make hourly counts far noisier than their size suggests.
SEASONALITY_PRIOR_ROWS = 20_000


def forecast_hourly_counts(
    df: DataFrame, key: str, start: datetime, history_weeks: int
) -> DataFrame:
    """Return a ``forecast`` row count per key and ``hour_start`` for the week from ``start``.

    Each key's historical weekly mean is distributed across days by the global day-of-week profile,
    and across hours by a weighted average of the per-key and global hour-of-day profiles.
    """
    history = extract_rows(df, start=start - timedelta(weeks=history_weeks), end=start)
    offsets_df = history.withColumn(
        "t", to_micros("event_time") - to_micros(utc_timestamp_literal(start))
    )
    hour = F.pmod(period_index("t", HOUR), HOURS_PER_WEEK).alias("hour")
    counts = materialize(offsets_df.groupBy(key, hour).count())

    global_profile = np.ones(HOURS_PER_WEEK)
    for hour_of_week, total in counts.groupBy("hour").sum("count").collect():
        global_profile[hour_of_week] += total
    global_profile = global_profile.reshape(-1, HOURS_PER_DAY) / global_profile.sum()

    hourly_sums = (
        f"sum(if(hour % {HOURS_PER_DAY} = {h}, count, 0))" for h in range(HOURS_PER_DAY)
    )
    day_index = f"CAST(hour div {HOURS_PER_DAY} AS INT)"
    hour_of_day = f"hour % {HOURS_PER_DAY}"
    hour_share = f"(own[{hour_of_day}] + {SEASONALITY_PRIOR_ROWS} * by_clock[{hour_of_day}]) / (total + {SEASONALITY_PRIOR_ROWS})"
    return (
        counts.groupBy(key)
        .agg(
            F.sum("count").alias("total"),
            F.expr(f"array({', '.join(hourly_sums)}) AS own"),
        )
        .withColumns(
            {
                "by_day": F.lit(global_profile.sum(axis=1)),
                "by_clock": F.lit(global_profile.sum(axis=0)),
            }
        )
        .withColumn("hour", F.expr(f"explode(sequence(0, {HOURS_PER_WEEK - 1}))"))
        .select(
            key,
            F.timestamp_add("HOUR", "hour", utc_timestamp_literal(start)).alias(
                "hour_start"
            ),
            F.expr(
                f"total / {history_weeks} * by_day[{day_index}] * {hour_share} AS forecast"
            ),
        )
    )


def nowcast_daily_counts(messages: DataFrame, key: str, wait_days: int) -> DataFrame:
    """Return the end-of-day ``known`` count and ``predicted`` count per key and ``event_date``.

    The prediction is for ``wait_days`` later. For each day of delay, it adds the key's mean
    increment at that delay on earlier dates, using only data available at prediction time. Late
    messages arrive in independent bursts, so the adjustment is additive rather than proportional
    to ``known`` (Bornhuetter and Ferguson, 1972).
    """
    date_window = Window.partitionBy(key).orderBy(F.unix_date("event_date"))

    def estimate_increment(delay: int) -> Column:
        history_window = date_window.rangeBetween(Window.unboundedPreceding, -delay)
        increment = F.avg(F.expr(f"known[{delay}] - known[{delay - 1}]")).over(
            history_window
        )
        return F.coalesce(increment, F.lit(0.0))

    known = F.col("known")[0]
    predicted = sum(map(estimate_increment, range(1, wait_days + 1)), known)
    arrivals = daily_arrivals(messages, key, wait_days)
    return arrivals.select(
        key, "event_date", known.alias("known"), predicted.alias("predicted")
    )

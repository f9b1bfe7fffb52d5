"""Counts by key and time window, and the reports derived from them.

Every report aggregates to counts first, so downstream cost scales with the date range and key
cardinality rather than the number of input rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    utc_date,
    from_micros,
    to_micros,
)
from blotter.operators.windows import windowed_aggregate
from blotter.storage import materialize

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row ``count`` for each combination of keys, including null keys."""
    return df.groupBy(*keys).count()


def count_by_dimensions(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count rows by ``dimension`` and ``dimension_value`` for several string columns in one scan."""
    unpivoted = df.unpivot([], list(dimensions), "dimension", "dimension_value")
    return count_by(unpivoted, "dimension", "dimension_value")


def count_by_window(
    df: DataFrame,
    keys: Sequence[str],
    window_seconds: int,
    time_col: str = "event_time",
) -> DataFrame:
    """Return the keys, ``window_start``, ``window_end`` and ``count`` of each non-empty window."""
    return windowed_aggregate(
        df, keys, window_seconds, [F.count("*").alias("count")], time=time_col
    )


def count_at_resolutions(
    df: DataFrame, window_sizes: Sequence[int], breakdowns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count rows for each window size (in seconds) and each named grouping set.

    Rows are counted once at the finest grain, then rolled up to the coarser ones. Keys that are
    not part of a ``breakdown`` are null.
    """
    keys = list(
        dict.fromkeys(key for group_keys in breakdowns.values() for key in group_keys)
    )
    base_counts = count_by_window(df, keys, gcd(*window_sizes))
    grouping_sets = [
        F.struct(
            F.lit(name).alias("breakdown"),
            *(F.when(F.lit(key in group_keys), F.col(key)).alias(key) for key in keys),
        )
        for name, group_keys in breakdowns.items()
    ]
    window_start = F.expr(
        f"micros - pmod(micros, window_seconds * {MICROS_PER_SECOND}L)"
    )
    return (
        base_counts.select(
            to_micros("window_start").alias("micros"),
            "count",
            F.inline(F.array(*grouping_sets)),
        )
        .withColumn("window_seconds", F.explode(F.lit(list(window_sizes))))
        .groupBy(
            "window_seconds", "breakdown", window_start.alias("window_start"), *keys
        )
        .agg(F.sum("count").alias("count"))
        .withColumn("window_start", from_micros("window_start"))
    )


def top_values(df: DataFrame, keys: Sequence[str], column: str, k: int) -> DataFrame:
    """Return each group's ``k`` most frequent values, with ``place``, ``count`` and ``share``.

    Nulls are not ranked but are included in the ``share`` denominator. Ties go to the lower value.
    """
    group_window = Window.partitionBy(*keys)
    rank_window = group_window.orderBy(F.isnull(column), F.desc("count"), column)
    return (
        count_by(df, *keys, column)
        .select(
            *keys,
            F.row_number().over(rank_window).alias("place"),
            column,
            "count",
            (F.col("count") / F.sum("count").over(group_window)).alias("share"),
        )
        .filter(f"place <= {k} AND {column} IS NOT NULL")
    )


def _hourly_counts(df: DataFrame, key: str) -> DataFrame:
    hourly_counts = count_by_window(df, [key], HOUR).select(
        key,
        utc_date("window_start").alias("date"),
        F.hour("window_start").alias("hour"),
        "count",
    )
    return materialize(hourly_counts)


def weekday_hour_stats(df: DataFrame, key: str) -> DataFrame:
    """Return total, mean and peak counts per key, ``weekday`` (1 is Monday) and ``hour_of_day``.

    ``mean_per_day`` divides by the number of dates on that weekday with data for any key.
    """
    hourly_counts = _hourly_counts(df, key).withColumn("weekday", F.weekday("date") + 1)
    days_per_weekday = hourly_counts.groupBy("weekday").agg(
        F.count_distinct("date").alias("days")
    )
    return (
        hourly_counts.groupBy(key, "weekday", F.col("hour").alias("hour_of_day"))
        .agg(
            F.sum("count").alias("incidents"),
            F.max("count").alias("peak"),
            F.expr("min_by(date, (-count, date))").alias("peak_date"),
        )
        .join(F.broadcast(days_per_weekday), "weekday")
        .withColumn("mean_per_day", F.expr("incidents / days"))
        .select(
            key,
            "weekday",
            "hour_of_day",
            "incidents",
            "mean_per_day",
            "peak",
            "peak_date",
        )
    )


def hourly_series(df: DataFrame, key: str) -> DataFrame:
    """Return a zero-filled hourly ``count`` per key, covering every date with data for any key.

    ``trailing_24h`` is the rolling sum over the last 24 clock hours. ``week_before`` is the count
    168 hours earlier, or null if that date is not covered.
    """
    hourly_counts = _hourly_counts(df, key)
    covered_dates = hourly_counts.agg(F.collect_set("date")).scalar()
    zero_counts = (
        hourly_counts.select(key)
        .distinct()
        .withColumn("days", covered_dates)
        .select(key, F.explode("days").alias("date"))
        .withColumn("hour", F.explode(F.lit(list(range(HOURS_PER_DAY)))))
        .withColumn("count", F.lit(0))
    )
    hour_window = Window.partitionBy(key).orderBy("number")
    return (
        hourly_counts.unionByName(zero_counts)
        .repartition(key)
        .groupBy(
            key, F.expr(f"unix_date(date) * {HOURS_PER_DAY}L + hour").alias("number")
        )
        .agg(F.sum("count").alias("count"))
        .select(
            key,
            from_micros(F.col("number") * (HOUR * MICROS_PER_SECOND)).alias(
                "hour_start"
            ),
            "count",
            F.sum("count")
            .over(hour_window.rangeBetween(1 - HOURS_PER_DAY, 0))
            .alias("trailing_24h"),
            F.sum("count")
            .over(hour_window.rangeBetween(-HOURS_PER_WEEK, -HOURS_PER_WEEK))
            .alias("week_before"),
        )
    )

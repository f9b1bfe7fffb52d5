"""Export stored rows as messages to backfill the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter import schemas
from blotter.functions.hashing import percent_bucket
from blotter.functions.times import DAY, utc_date, to_millis
from blotter.operators.records import extract_rows
from blotter.operators.sampling import sample_percent
from blotter.operators.skew import repartition_by_even_ranges
from blotter.sources.messages import encode_messages
from blotter.sources.sinks import AppendTable
from blotter.sources.tables import read_table
from blotter.storage import materialize

_MAX_TIME_RANGES = 32


def export_table(
    spark: SparkSession,
    table: str,
    target: str,
    *,
    time: str = "event_time",
    columns: Sequence[str] = schemas.PAYLOAD_FIELDS,
    where: str = "true",
    as_of: datetime | None = None,
    offset_seconds: int = 0,
    lookback_seconds: int = DAY,
    percent: int = 100,
    id_column: str = "pdid",
    files: int | None = None,
    disjoint: bool = False,
) -> DataFrame:
    """Append a time range of a table to the message directory ``target``; return the new messages.

    The range ends ``offset_seconds`` before ``as_of`` and spans ``lookback_seconds``; without
    ``as_of`` the whole table is exported. Rows matching the SQL filter ``where`` are sampled
    deterministically at ``percent``, and ``columns`` become the payload.

    ``files`` sets the number of output files, which Spark chooses by default. They are evenly
    range-partitioned by publish time, and a stream reads them in ascending order at any batch
    size. A skewed timestamp, such as a placeholder value, is split across adjacent files. With
    ``disjoint`` it stays in one file, which a single task then has to write.
    """
    df = read_table(spark, table)
    end = as_of and as_of - timedelta(seconds=offset_seconds)
    start = end and end - timedelta(seconds=lookback_seconds)
    df = sample_percent(
        extract_rows(df, where, start=start, end=end, time=time), percent, id_column
    )
    df = df.dropna(subset=time)
    if disjoint:
        partition_args = [] if files is None else [files]
        partitioned_df = df.repartitionByRange(*partition_args, to_millis(time))
    else:
        partitioned_df = repartition_by_even_ranges(df, [time], files)
    sink = AppendTable(spark, target, schemas.MESSAGES, ordered=True)
    return sink.read(sink.add_files(encode_messages(partitioned_df, time, columns)))


def match_requests(incidents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per incident and matching ``request_id``.

    Each request is exploded to one row per day of its time range, so the day can serve as an
    equi-join key. Incidents are pruned to the requested time ranges and deduplicated before the
    join fans them out.
    """
    offset = F.expr("coalesce(offset_seconds, 0) * INTERVAL 1 SECOND")
    lookback = F.expr(f"coalesce(lookback_seconds, {DAY}) * INTERVAL 1 SECOND")
    request_days = materialize(
        requests.withColumn("slice_end", F.col("as_of") - offset)
        .withColumn("slice_start", F.col("slice_end") - lookback)
        .filter("slice_start < slice_end")
        .select(
            "request_id",
            "slice_start",
            "slice_end",
            F.coalesce("sample_rate", F.lit(100)).alias("percent"),
            F.struct("pddistrict", "category").alias("wanted"),
            F.explode(F.sequence(utc_date("slice_start"), utc_date("slice_end"))).alias(
                "day"
            ),
        )
    )
    return (
        incidents.filter(_build_time_range_filter(request_days))
        .distinct()
        .withColumns({"day": utc_date("event_time"), "bucket": percent_bucket("pdid")})
        .join(request_days, "day")
        .filter(
            "event_time >= slice_start AND event_time < slice_end AND bucket < percent"
        )
        .filter("wanted.pddistrict IS NULL OR wanted.pddistrict = pddistrict")
        .filter("wanted.category IS NULL OR wanted.category = category")
        .select("request_id", *incidents.columns)
    )


def _build_time_range_filter(request_days: DataFrame) -> str:
    """Build an ``event_time`` predicate for the requested ranges, merging across the smallest gaps."""
    preceding_window = Window.orderBy("slice_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    daily_ranges = request_days.groupBy("day").agg(
        F.expr("greatest(min(slice_start), CAST(day AS TIMESTAMP_NTZ)) AS slice_start"),
        F.expr("least(max(slice_end), CAST(day + 1 AS TIMESTAMP_NTZ)) AS slice_end"),
    )
    gaps = (
        daily_ranges.withColumn("reached", F.max("slice_end").over(preceding_window))
        .filter("reached < slice_start")
        .orderBy(F.expr("reached - slice_start"))
        .selectExpr("string(reached)", "string(slice_start)")
        .take(_MAX_TIME_RANGES - 1)
    )
    min_start, max_end = request_days.selectExpr(
        "string(min(slice_start))", "string(max(slice_end))"
    ).first()
    if min_start is None:
        return "false"
    bounds = [
        f"TIMESTAMP_NTZ '{bound}'"
        for bound in (min_start, *chain(*sorted(gaps)), max_end)
    ]
    ranges = zip(bounds[::2], bounds[1::2])
    return " OR ".join(
        f"(event_time >= {start} AND event_time < {end})" for start, end in ranges
    )


def export_requests(
    incidents: DataFrame, requests: DataFrame, target: str
) -> DataFrame:
    """Write each request's messages to ``target/request_id=<id>``, and return them."""
    messages = encode_messages(
        match_requests(incidents, requests).hint("rebalance", "request_id"),
        keep=["request_id"],
    )
    sink = AppendTable(messages.sparkSession, target, messages.schema, ["request_id"])
    return sink.read(sink.add_files(messages))

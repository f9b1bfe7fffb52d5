"""Common filtering and deduplication steps for incident records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import evaluate_once
from blotter.functions.locations import is_valid_point, parse_point
from blotter.functions.times import utc_timestamp_literal
from blotter.operators.ordering import first_per_group


def with_valid_point(df: DataFrame, location_column: str = "location") -> DataFrame:
    """Parse the location into a ``point`` column and keep only rows where it is valid."""
    parsed_df = df.withColumn("point", evaluate_once(parse_point(location_column)))
    return parsed_df.filter(is_valid_point("point"))


def filter_has_event_time(df: DataFrame) -> DataFrame:
    """Return rows with a non-null event time."""
    return df.filter("event_time IS NOT NULL")


def deduplicate_incidents(incidents: DataFrame, *columns) -> DataFrame:
    """Return one row per incident, with ``pdid`` and the given columns.

    Rows with the same ``pdid`` are exact duplicates, so columns can be pruned before the shuffle.
    """
    return incidents.select("pdid", *columns).distinct()


def get_latest_versions(messages: DataFrame) -> DataFrame:
    """Return the latest decoded message for each incident, in stream order."""
    return first_per_group(
        messages, ["pdid"], [F.desc("publish_time"), F.desc("message_id")]
    )


def extract_rows(
    df: DataFrame,
    where: str = "true",
    columns: Sequence[str] = ("*",),
    start: datetime | None = None,
    end: datetime | None = None,
    time: str = "event_time",
) -> DataFrame:
    """Select ``columns`` from rows matching the SQL filter and the UTC range ``[start, end)``."""
    if start is not None:
        df = df.filter(F.col(time) >= utc_timestamp_literal(start))
    if end is not None:
        df = df.filter(F.col(time) < utc_timestamp_literal(end))
    return df.filter(where).select(*columns)

"""Incident revision history (SCD Type 2), with a validity interval for each version."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.times import from_micros, utc_timestamp_literal, to_millis
from blotter.operators.ordering import with_running_aggregates
from blotter.operators.skew import has_hot_key
from blotter.sources.messages import MessageDecoder
from blotter.storage import materialize


def build_revision_history(
    incidents: DataFrame, messages: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return one row per ``pdid`` and 1-based ``version``, valid from ``valid_from`` to ``valid_to``.

    An incident's records are its stored row followed by its messages in stream order. A record
    starts a new version if it differs from the previous one in ``fields`` or in event time at
    millisecond precision. ``message_id`` and ``valid_from`` are null for stored rows, and
    ``valid_to`` is null for the latest version.

    Uses only running totals and self-joins, so an incident with very many messages can be split
    across tasks.
    """
    tracked_values = F.struct(
        from_micros(to_millis("event_time") * 1000).alias("event_time"), *fields
    )
    decoded_df = MessageDecoder(["pdid", *fields], identified=True).decode(messages)
    records_df = materialize(
        decoded_df.select(
            "pdid",
            tracked_values.alias("values"),
            "message_id",
            F.expr("publish_time valid_from"),
        )
        .unionByName(
            incidents.select("pdid", tracked_values.alias("values")),
            allowMissingColumns=True,
        )
        .distinct()
    )
    is_skewed = has_hot_key(records_df, ["pdid"])

    def with_row_number(df: DataFrame, name: str) -> DataFrame:
        order_by = ["valid_from", "message_id"]
        return materialize(
            with_running_aggregates(
                df, ["pdid"], order_by, {name: F.lit(1)}, split=is_skewed
            )
        )

    records_df = with_row_number(records_df, "place")
    previous_df = records_df.selectExpr(
        "pdid", "place + 1 AS place", "values AS previous"
    )
    changes_df = records_df.join(previous_df, ["pdid", "place"], "left").filter(
        "NOT values <=> previous"
    )
    versions_df = with_row_number(changes_df.drop("previous"), "version")
    next_df = versions_df.selectExpr(
        "pdid", "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions_df.join(next_df, ["pdid", "version"], "left").selectExpr(
        "pdid",
        "int(version) AS version",
        "values.*",
        "message_id",
        "valid_from",
        "valid_to",
    )


def snapshot_as_of(history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each incident that was current at the UTC time ``as_of``, if any."""
    has_started = F.isnull("valid_from") | (
        F.col("valid_from") <= utc_timestamp_literal(as_of)
    )
    return history_df.filter(
        has_started
        & (F.isnull("valid_to") | (utc_timestamp_literal(as_of) < F.col("valid_to")))
    )

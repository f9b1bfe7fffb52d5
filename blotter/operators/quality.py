"""Data quality checks for the incident table and the feed, and reconciliation between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import schemas
from blotter.functions.columns import evaluate_once, is_non_empty
from blotter.functions.locations import is_valid_point, parse_point
from blotter.functions.times import MILLIS_PATTERN, utc_date, parse_timestamp, to_millis
from blotter.operators.ordering import first_per_group
from blotter.operators.records import deduplicate_incidents, get_latest_versions
from blotter.sources.messages import MessageDecoder, attribute

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def classify_locations(df: DataFrame, location_column: str = "location") -> DataFrame:
    """Add the location's validation ``status``, plus ``lat`` and ``lon`` where it is ``ok``."""
    is_valid = is_valid_point("_point")
    status = (
        F.when(is_valid, "ok")
        .when(F.isnotnull("_point"), "out_of_range")
        .when(F.trim(location_column) != "", "malformed")
        .otherwise("missing")
    )
    coordinates = {
        axis: F.when(is_valid, F.col(f"_point.{axis}")) for axis in ("lat", "lon")
    }
    parsed_df = df.withColumn("_point", evaluate_once(parse_point(location_column)))
    return parsed_df.withColumns({"status": status, **coordinates}).drop("_point")


def count_incident_faults(incidents: DataFrame, key: str) -> DataFrame:
    """Count total rows, duplicate rows and rows failing each quality check, per key."""
    expected_weekday = F.get(F.lit(list(WEEKDAYS)), F.weekday(utc_date("event_time")))
    coordinates_match = F.expr("latitude <=> point.lat AND longitude <=> point.lon")
    fault_conditions = {
        "no_time": F.isnull("event_time"),
        "no_category": ~is_non_empty("category"),
        "wrong_weekday": F.isnotnull("event_time")
        & ~F.equal_null("dayofweek", expected_weekday),
        "bad_point": ~is_valid_point("point"),
        "point_mismatch": is_valid_point("point") & ~coordinates_match,
    }
    return (
        incidents.withColumn("point", evaluate_once(parse_point("location")))
        .groupBy(key, "pdid")
        .agg(
            F.count("*").alias("copies"),
            *(F.count_if(cond).alias(name) for name, cond in fault_conditions.items()),
        )
        .groupBy(key)
        .agg(
            F.sum("copies").alias("total_rows"),
            F.expr("sum(copies - 1)").alias("repeated"),
            *(F.sum(name).alias(name) for name in fault_conditions),
        )
    )


def get_rejected_deliveries(inspected_df: DataFrame) -> DataFrame:
    """Return rows rejected by :meth:`MessageDecoder.inspect`, unchanged, in the ``QUARANTINE`` schema."""
    return inspected_df.filter("reason IS NOT NULL").select(schemas.QUARANTINE.names)


def deduplicate_rejects(quarantined_df: DataFrame) -> DataFrame:
    """Return one row per quarantined message, with its delivery count in ``deliveries``."""
    delivery_counts_df = quarantined_df.groupBy("message_id").agg(
        F.count("*").alias("deliveries")
    )
    return first_per_group(quarantined_df, ["message_id"], ["reason"]).join(
        delivery_counts_df, "message_id"
    )


def audit_time_attributes(
    messages: DataFrame, attribute_names: Sequence[str] = schemas.TIME_ATTRIBUTES
) -> DataFrame:
    """Count messages by timestamp format, per publish date and attribute.

    ``disagreeing`` counts messages where the attribute is parseable but conflicts with another
    attribute in ``attribute_names``.
    """
    indices = range(len(attribute_names))
    for i, name in enumerate(attribute_names):
        messages = messages.withColumn(f"text{i}", attribute(name))
        messages = messages.withColumn(
            f"time{i}", evaluate_once(parse_timestamp(f"text{i}"))
        )
    time_columns_sql = ", ".join(f"time{i}" for i in indices)
    deduplicated_df = messages.select(
        "message_id",
        utc_date("publish_time").alias("publish_date"),
        F.expr(
            f"array_min(array({time_columns_sql})) <> array_max(array({time_columns_sql}))"
        ).alias("split"),
        *(
            _classify_time_format(f"text{i}", f"time{i}").alias(f"form{i}")
            for i in indices
        ),
    ).distinct()
    format_map = F.create_map(
        *(c for i in indices for c in (F.lit(attribute_names[i]), F.col(f"form{i}")))
    )
    return (
        deduplicated_df.select(
            "publish_date", "split", F.explode(format_map).alias("attribute", "form")
        )
        .groupBy("publish_date", "attribute")
        .agg(
            *(
                F.expr(f"count_if(form = '{time_format}') AS {time_format}")
                for time_format in ("missing", "as_millis", "as_text", "unreadable")
            ),
            F.expr(
                "count_if(split AND form IN ('as_millis', 'as_text')) AS disagreeing"
            ),
        )
    )


def _classify_time_format(raw_column: str, parsed_column: str) -> Column:
    return F.expr(f"""CASE
            WHEN {raw_column} IS NULL THEN 'missing'
            WHEN {parsed_column} IS NULL THEN 'unreadable'
            WHEN {raw_column} RLIKE r'{MILLIS_PATTERN}' THEN 'as_millis'
            ELSE 'as_text'
        END""")


def reconcile(
    incidents: DataFrame,
    messages: DataFrame,
    fields: Sequence[str],
    time_attribute: str = "timestamp",
) -> DataFrame:
    """Count incidents found only in the table, only in the feed, or in both, per event date.

    An incident in both is ``unchanged`` if its latest message matches the stored row on ``fields``
    and on event time at millisecond precision. The table's event date takes precedence.
    """
    version = F.struct(
        utc_date("event_time").alias("date"),
        to_millis("event_time").alias("millis"),
        *fields,
    )
    table_df = deduplicate_incidents(incidents, "event_time", *fields).select(
        "pdid", version.alias("stored")
    )
    decoded_df = MessageDecoder(
        ["pdid", *fields], time_attribute, identified=True
    ).decode(messages)
    feed_df = get_latest_versions(decoded_df).select("pdid", version.alias("sent"))
    return (
        table_df.join(feed_df, "pdid", "full")
        .groupBy(
            F.expr("if(stored IS NULL, sent.date, stored.date)").alias("event_date")
        )
        .agg(
            F.expr("count_if(sent IS NULL) AS table_only"),
            F.expr("count_if(stored IS NULL) AS feed_only"),
            F.expr("count_if(stored = sent) AS unchanged"),
            F.expr("count_if(stored <> sent) AS changed"),
        )
    )

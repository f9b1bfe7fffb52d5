"""Recovery of messages with an unparseable event time, using fallback timestamp sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter import schemas
from blotter.functions.times import from_micros, parse_timestamp, to_millis
from blotter.operators.ordering import first_per_group
from blotter.sources.messages import BAD_PAYLOAD, MessageDecoder, attribute
from blotter.sources.sinks import AppendTable
from blotter.storage import materialize

_MAX_EPOCH_MILLIS = 10**13 - 1
_UNREPAIRED_SCHEMA = StructType([*schemas.MESSAGES]).add("outcome", "string")


def recover_messages(
    messages: DataFrame,
    incidents: DataFrame,
    feed_path: str,
    quarantine_path: str,
    time_attribute: str = "timestamp",
) -> DataFrame:
    """Repair invalid messages into ``feed_path`` and append unrecoverable ones to ``quarantine_path``.

    ``messages`` may be a full log or a job's quarantine table. The event time comes from the first
    other time attribute that parses, falling back to the stored incident. Returns one row per
    invalid message, with its ``pdid``, ``event_time`` and ``outcome``: the source attribute's name,
    ``table``, ``no_time`` or ``bad_payload``. Writes are idempotent: messages already in a target
    are skipped.
    """
    rejected_df = (
        MessageDecoder(["pdid"], time_attribute)
        .inspect(messages)
        .filter("reason IS NOT NULL")
    )
    invalid_df = materialize(
        first_per_group(rejected_df.drop("event_time"), ["message_id"], ["reason"])
    )
    outcomes_df = materialize(
        _with_recovery_outcome(invalid_df, incidents, time_attribute)
    )

    millis = to_millis("event_time")
    # The epoch millis format cannot represent times before 1970 or after 2286; use ISO 8601 for those.
    formatted_time = F.when(
        millis.between(0, _MAX_EPOCH_MILLIS), millis.cast("string")
    ).otherwise(F.expr("concat(replace(string(event_time), ' ', 'T'), 'Z')"))
    attributes = F.expr("coalesce(attributes, map())")
    other_attributes = F.map_filter(attributes, lambda key, _: key != time_attribute)
    repaired_attributes = F.map_concat(
        other_attributes, F.create_map(F.lit(time_attribute), formatted_time)
    )
    repaired_df = outcomes_df.filter("event_time IS NOT NULL").withColumn(
        "attributes", repaired_attributes
    )
    spark = messages.sparkSession
    _append_new_messages(
        repaired_df, AppendTable(spark, feed_path, schemas.MESSAGES, ordered=True)
    )
    _append_new_messages(
        outcomes_df.filter("event_time IS NULL"),
        AppendTable(spark, quarantine_path, _UNREPAIRED_SCHEMA),
    )
    return outcomes_df.select(
        "message_id", "publish_time", "pdid", "outcome", "event_time"
    )


def _with_recovery_outcome(
    invalid_df: DataFrame, incidents: DataFrame, time_attribute: str
) -> DataFrame:
    has_valid_payload = F.col("reason") != BAD_PAYLOAD
    invalid_df = invalid_df.withColumn("pdid", F.when(has_valid_payload, F.col("pdid")))
    stored_times_df = (
        incidents.select("pdid", to_millis("event_time").alias("stored_millis"))
        .filter(F.col("stored_millis").between(0, _MAX_EPOCH_MILLIS))
        .join(invalid_df, "pdid", "semi")
        .distinct()
    )
    joined_df = invalid_df.join(stored_times_df, "pdid", "left")
    time_sources = {}
    for name in schemas.TIME_ATTRIBUTES:
        if name != time_attribute:
            joined_df = joined_df.withColumn(
                f"text{len(time_sources)}", attribute(name)
            )
            time_sources[name] = to_millis(parse_timestamp(f"text{len(time_sources)}"))
    time_sources["table"] = F.col("stored_millis")
    outcome = F.when(~has_valid_payload, BAD_PAYLOAD)
    for name, millis in time_sources.items():
        outcome = outcome.when(millis.isNotNull(), name)
    recovered_time = F.when(
        has_valid_payload, from_micros(F.coalesce(*time_sources.values()) * 1000)
    )
    return joined_df.withColumns(
        {"outcome": outcome.otherwise("no_time"), "event_time": recovered_time}
    )


def _append_new_messages(messages: DataFrame, table: AppendTable) -> None:
    new_df = messages.join(table.read(), "message_id", "anti").select(
        table.schema.names
    )
    table.append(new_df.repartitionByRange("publish_time", "message_id"))

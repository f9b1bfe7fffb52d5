"""Schemas of the input tables. All timestamps are TIMESTAMP_NTZ values in UTC."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Message payload fields, in the order an export serializes them.
PAYLOAD = (
    StructType()
    .add("category", StringType())
    .add("descript", StringType())
    .add("dayofweek", StringType())
    .add("pddistrict", StringType())
    .add("resolution", StringType())
    .add("address", StringType())
    .add("longitude", DoubleType())
    .add("latitude", DoubleType())
    .add("location", StringType())
    .add("pdid", LongType())
)
PAYLOAD_FIELDS = tuple(PAYLOAD.names)

INCIDENTS = StructType(
    [
        PAYLOAD["pdid"],
        StructField("event_time", TimestampNTZType()),
        *(field for field in PAYLOAD if field.name != "pdid"),
    ]
)

MESSAGES = (
    StructType()
    .add("message_id", LongType())
    .add("publish_time", TimestampNTZType())
    .add("attributes", MapType(StringType(), StringType()))
    .add("payload", StringType())
)

# A message rejected by a job, with its first validation error.
QUARANTINE = StructType([*MESSAGES, StructField("reason", StringType())])

POINT_PAIRS = (
    StructType()
    .add("pair_id", LongType())
    .add("district", StringType())
    .add("lat1", DoubleType())
    .add("lon1", DoubleType())
    .add("lat2", DoubleType())
    .add("lon2", DoubleType())
)

BACKFILL_REQUESTS = (
    StructType()
    .add("request_id", LongType())
    .add("as_of", TimestampNTZType())
    .add("offset_seconds", IntegerType())
    .add("lookback_seconds", IntegerType())
    .add("sample_rate", IntegerType())
    .add("pddistrict", StringType())
    .add("category", StringType())
)

# The attribute names under which producers send the event time. The dot is part of the name.
TIME_ATTRIBUTES = ("timestamp", "ts", "Text.timestamp")

# The ``resolution`` value of an unresolved incident.
UNRESOLVED = "NONE"

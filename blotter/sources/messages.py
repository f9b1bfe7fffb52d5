"""Read the message feed as a stream, and decode and encode its messages."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter import schemas
from blotter.functions import payloads
from blotter.functions.columns import evaluate_once
from blotter.functions.locations import is_valid_point, parse_point
from blotter.functions.times import from_micros, to_utc_ntz, parse_timestamp, to_millis
from blotter.storage import SharedPath

BAD_PAYLOAD = "bad_payload"
BAD_TIME = "bad_time"
BAD_POINT = "bad_point"
NO_PDID = "no_pdid"


def read_message_stream(
    spark: SparkSession,
    source: str,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return a streaming DataFrame with the ``MESSAGES`` schema.

    ``source`` is a directory whose files arrive in publish order, or a topic if the format is
    ``kafka``. Kafka requires Spark's Kafka connector and the bootstrap servers in ``options``.
    """
    reader = spark.readStream.format(source_format).options(**(options or {}))
    if source_format == "kafka":
        return from_kafka(
            reader.options(subscribe=source, includeHeaders="true").load()
        )
    if SharedPath(spark, source).is_file():
        # The file source rejects a single file path, but accepts a glob matching only that file.
        source = re.sub(r"[^/]+$", r"{\g<0>}", source)
    return reader.schema(schemas.MESSAGES).load(source)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Headers become attributes, keeping the last per key."""
    later_keys = "slice(headers.key, i + 2, size(headers))"
    deduped_headers = (
        f"filter(headers, (h, i) -> NOT array_contains({later_keys}, h.key))"
    )
    entries = F.expr(
        f"transform({deduped_headers}, h -> struct(h.key, CAST(h.value AS STRING)))"
    )
    return records.select(
        F.xxhash64("topic", "partition", "offset").alias("message_id"),
        to_utc_ntz("timestamp").alias("publish_time"),
        F.map_from_entries(entries).alias("attributes"),
        F.col("value").cast("string").alias("payload"),
    )


def attribute(name: str) -> Column:
    """Look up a message attribute by its literal name, returning null if it is missing."""
    return F.try_element_at("attributes", F.lit(name))


@dataclass(frozen=True)
class MessageDecoder:
    """Decodes and validates the messages in a batch or streaming DataFrame.

    Attributes:
        fields: The payload fields to decode; the others are only checked for being valid JSON.
        time_attribute: The attribute to parse as ``event_time``, or None if it is not needed.
        located: Also parse the payload's location into ``point``, and require it to be valid.
        identified: Require a non-null ``pdid``.
    """

    fields: Sequence[str] = schemas.PAYLOAD_FIELDS
    time_attribute: str | None = "timestamp"
    located: bool = field(default=False, kw_only=True)
    identified: bool = field(default=False, kw_only=True)

    @property
    def columns(self) -> list[str]:
        """The column names of a decoded message."""
        time_columns = ["event_time"] if self.time_attribute else []
        point_columns = ["point"] if self.located else []
        return [
            "message_id",
            "publish_time",
            *time_columns,
            *self.fields,
            *point_columns,
        ]

    def inspect(self, messages: DataFrame) -> DataFrame:
        """Decode every message on a best-effort basis, keeping ``attributes`` and ``payload``.

        ``reason`` holds the first validation error, or null if the message is valid.
        """
        df = messages
        reason = F.when(~payloads.is_json_object("_parsed"), BAD_PAYLOAD)
        if self.time_attribute:
            df = df.withColumn("_time", attribute(self.time_attribute))
            df = df.withColumn("event_time", evaluate_once(parse_timestamp("_time")))
            reason = reason.when(F.isnull("event_time"), BAD_TIME)
        df = self._with_fields(df)
        if self.located:
            df = df.withColumn("point", evaluate_once(parse_point("location")))
            reason = reason.when(~is_valid_point("point"), BAD_POINT)
        if self.identified:
            reason = reason.when(F.isnull("pdid"), NO_PDID)
        return df.select(*self.columns, "attributes", "payload", reason.alias("reason"))

    def decode(self, messages: DataFrame) -> DataFrame:
        """Return the valid messages as typed rows, one per delivery."""
        return self.inspect(messages).filter("reason IS NULL").select(self.columns)

    def _with_fields(self, messages: DataFrame) -> DataFrame:
        field_names = [
            *self.fields,
            *["location"] * self.located,
            *["pdid"] * self.identified,
        ]
        schema = StructType(
            [schemas.PAYLOAD[name] for name in dict.fromkeys(field_names)]
        )
        parsed = evaluate_once(payloads.parse_json_object("payload", schema))
        field_columns = {
            f.name: payloads.extract_field("payload", "_parsed", f) for f in schema
        }
        return messages.withColumn("_parsed", parsed).withColumns(field_columns)


def encode_messages(
    df: DataFrame,
    time_column: str = "event_time",
    fields: Sequence[str] = schemas.PAYLOAD_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode each row with a non-null timestamp as a message, passing through the ``keep`` columns.

    The timestamp is written as epoch milliseconds to every supported time attribute. It is also
    used as the publish time, so messages delivered in order are never late.
    """
    millis = to_millis("publish_time").cast("string")
    messages = df.filter(F.col(time_column).isNotNull()).select(
        from_micros(to_millis(time_column) * 1000).alias("publish_time"),
        payloads.to_json_payload(df.select(*fields).schema).alias("payload"),
        *keep,
    )
    return messages.select(
        F.xxhash64("publish_time", "payload", F.monotonically_increasing_id()).alias(
            "message_id"
        ),
        "publish_time",
        F.map_from_arrays(
            F.lit(list(schemas.TIME_ATTRIBUTES)),
            F.array_repeat(millis, len(schemas.TIME_ATTRIBUTES)),
        ).alias("attributes"),
        "payload",
        *keep,
    )

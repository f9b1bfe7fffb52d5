"""Schemas of the streaming jobs' target tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from blotter import schemas

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME, DATE = TimestampNTZType(), DateType()


def _build_schema(*leading_fields: StructField, **column_types: DataType) -> StructType:
    return StructType(
        [
            *leading_fields,
            *(StructField(name, dtype) for name, dtype in column_types.items()),
        ]
    )


def window_values_schema(key: str) -> StructType:
    """Return the schema for 10-second counts by ``key``, shared by the stream and the backfill."""
    return _build_schema(
        StructField(key, TEXT),
        value=DOUBLE,
        window_start=TIME,
        window_end=TIME,
        watermark=TIME,
        late=BooleanType(),
        pane_index=INT,
    )


DECODED = _build_schema(
    *_build_schema(message_id=LONG, publish_time=TIME, event_time=TIME),
    *schemas.PAYLOAD,
)
ARCHIVE = _build_schema(*DECODED, event_date=DATE)

_WINDOW_KEY = _build_schema(pddistrict=TEXT, window_start=TIME, window_end=TIME)
_STAMPED_RECORD = _build_schema(*DECODED, min_distance=DOUBLE)

FINAL_COUNTS = _build_schema(
    StructField("pddistrict", TEXT),
    StructField("count", LONG, nullable=False),
    window_start=TIME,
    window_end=TIME,
)
PANE_COUNTS = _build_schema(*FINAL_COUNTS, pane_index=INT)
PANE_TOTALS = _build_schema(*_WINDOW_KEY, pane_index=INT, pane_timing=TEXT, total=LONG)
PANE_SAMPLES = _build_schema(
    *_build_schema(*_WINDOW_KEY, pane_index=INT, slot=INT, n_seen=LONG),
    *(field for field in DECODED if field.name != "pddistrict"),
)
PANE_PAIRS = _build_schema(
    *_WINDOW_KEY,
    pane_index=INT,
    first_id=LONG,
    second_id=LONG,
    min_distance=DOUBLE,
    first=_STAMPED_RECORD,
    second=_STAMPED_RECORD,
)

WINDOW_COUNTS = _build_schema(*_WINDOW_KEY, count=LONG)
RUNNING_COUNTS = _build_schema(*WINDOW_COUNTS, updated_at=TIME)
TIMED_COUNTS = _build_schema(
    *_WINDOW_KEY, pane_index=INT, count=LONG, opened_at=TIME, emitted_at=TIME
)
SPIKES = _build_schema(*WINDOW_COUNTS, expected=DOUBLE)
WINDOW_PAIRS = _build_schema(
    *_WINDOW_KEY, messages=LONG, first_id=LONG, second_id=LONG, min_distance=DOUBLE
)

NEARBY_PAIRS = _build_schema(
    first_id=LONG, second_id=LONG, km=DOUBLE, gap_seconds=DOUBLE
)
SESSIONS = _build_schema(address=TEXT, first_time=TIME, last_time=TIME, messages=LONG)
CATEGORY_SAMPLES = _build_schema(
    category=TEXT, slot=INT, message_id=LONG, pdid=LONG, n_seen=LONG
)
COUNT_CHANGES = _build_schema(
    pddistrict=TEXT, event_date=DATE, incidents=LONG, unresolved=LONG, changed_at=TIME
)
FREQUENT_ADDRESSES = _build_schema(
    column=TEXT,
    total=LONG,
    frequent=ArrayType(_build_schema(address=TEXT, estimate=LONG)),
)
FEED_HEALTH = _build_schema(
    hour_start=TIME,
    received=LONG,
    bad_payload=LONG,
    bad_time=LONG,
    dropped=LONG,
    late=LONG,
    on_time=LONG,
)

"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000

MILLIS_PATTERN = r"^[0-9]{1,13}\z"
RFC_3339_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def utc_timestamp_literal(dt: datetime) -> Column:
    """Convert a naive UTC ``datetime`` to a literal; ``F.lit`` would use the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{dt.isoformat(sep=' ')}'")


def seconds(count: int) -> Column:
    """Return an interval of ``count`` seconds for timestamp arithmetic."""
    return F.expr(f"INTERVAL '{count}' SECOND")


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return F.call_function(
        "div", _column(timestamp) - F.expr(_EPOCH), F.expr("INTERVAL 1 MICROSECOND")
    )


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def to_millis(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down even before 1970."""
    micros = to_micros(timestamp)
    return F.call_function("div", micros - F.pmod(micros, 1000), F.lit(1000))


def period_index(micros_col: str, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned period holding ``micros_col``; negative before 1970."""
    period_micros = f"{period_seconds * MICROS_PER_SECOND}L"
    return F.expr(
        f"({micros_col} - pmod({micros_col}, {period_micros})) div {period_micros}"
    )


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to the ``TIMESTAMP_NTZ`` of the same instant in UTC."""
    return from_micros(F.unix_micros(timestamp))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _column(timestamp).cast("date")


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def parse_timestamp(text_col: str) -> Column:
    """Parse ``text_col`` as epoch milliseconds or RFC 3339; null if it is neither.

    The UTC offset is subtracted manually because Spark's parser only supports up to 18 hours.
    """
    return F.expr(f"""CASE
            WHEN {text_col} RLIKE r'{MILLIS_PATTERN}'
                THEN timestampadd(MILLISECOND, CAST({text_col} AS BIGINT), {_EPOCH})
            WHEN {text_col} NOT RLIKE r'{RFC_3339_PATTERN}' THEN NULL
            WHEN endswith({text_col}, 'Z')
                THEN try_cast(left({text_col}, length({text_col}) - 1) AS TIMESTAMP_NTZ)
            ELSE try_cast(left({text_col}, length({text_col}) - 6) AS TIMESTAMP_NTZ)
                - CAST(right({text_col}, 6) AS INTERVAL HOUR TO MINUTE)
        END""")

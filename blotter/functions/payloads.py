"""Strict JSON parsing and serialisation for message payloads."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, StructField, StructType

from blotter.functions.locations import NUMBER_PATTERN

_END_SENTINEL = uuid.uuid4().hex
_ITEMS_FIELD = f"items_{uuid.uuid4().hex[:12]}"

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'broken'
)"""

# Skips strings and punctuation after the previous match, then captures one unquoted number.
_UNQUOTED_NUMBER_PATTERN = (
    r'\G((?:[^"\-0-9]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][-+.0-9eE]*+)'
)


def parse_json_object(payload_col: str, schema: StructType) -> Column:
    """Parse ``payload_col`` for use with :func:`is_json_object` and :func:`extract_field`.

    ``from_json`` ignores anything after the first value, so the payload is wrapped in an array and
    followed by a random sentinel, which is the second element only if the payload is exactly one
    value. The array's field name is also random, so a payload cannot close it and inject another.
    Fields are read as strings, because a quoted number would otherwise mark the record as corrupt.
    """
    wrapped = f"""concat('{{"{_ITEMS_FIELD}":[', {payload_col}, ',{{"_end":"{_END_SENTINEL}"}}]}}')"""
    string_fields = ", ".join(f"`{name}`: STRING" for name in [*schema.names, "_end"])
    wrapper_schema = f"{_ITEMS_FIELD} ARRAY<STRUCT<{string_fields}>>, broken STRING"
    return F.expr(f"from_json({wrapped}, '{wrapper_schema}', {_STRICT_JSON_OPTIONS})")


def is_json_object(parsed_col: str) -> Column:
    """Check whether the payload is exactly one valid JSON object with no trailing content."""
    return F.expr(
        f"""{parsed_col}.broken IS NULL AND get({parsed_col}.{_ITEMS_FIELD}, 0) IS NOT NULL
            AND get({parsed_col}.{_ITEMS_FIELD}, 1)._end <=> '{_END_SENTINEL}'"""
    )


def extract_field(payload_col: str, parsed_col: str, field: StructField) -> Column:
    """Extract a top-level field as its declared type; null if a numeric field is not a number.

    Spark normalises an unquoted number that it reads as a string, e.g. ``1.50`` to ``1.5``. The
    rare value that starts like a number and has no space is therefore reparsed with all numbers
    quoted.
    """
    name = f"`{field.name}`"
    value = f"get({parsed_col}.{_ITEMS_FIELD}, 0).{name}"
    if field.dataType == LongType():
        return F.expr(
            rf"if({value} RLIKE r'^[+-]?\d+\z', try_cast({value} AS BIGINT), NULL)"
        )
    if field.dataType == DoubleType():
        return F.expr(
            rf"if({value} RLIKE r'^{NUMBER_PATTERN}\z', CAST({value} AS DOUBLE), NULL)"
        )
    needs_reparse = f"""{value} >= '-' AND {value} < ':' AND NOT contains({value}, ' ')
        OR {value} IN ('"Infinity"', '"-Infinity"')"""
    quoted = (
        f"""regexp_replace({payload_col}, r'{_UNQUOTED_NUMBER_PATTERN}', '$1"$2"')"""
    )
    return F.expr(
        f"if({needs_reparse}, from_json({quoted}, '{name} STRING').{name}, {value})"
    )


def to_json_payload(schema: StructType) -> Column:
    """Serialise the columns of ``schema`` as a JSON object.

    NaN and infinity become null, because JSON cannot represent them.
    """
    values = [
        (
            F.expr(
                f"if(abs(`{field.name}`) < double('inf'), `{field.name}`, NULL)"
            ).alias(field.name)
            if isinstance(field.dataType, (DoubleType, FloatType))
            else F.col(field.name)
        )
        for field in schema
    ]
    return F.to_json(F.struct(*values), {"ignoreNullFields": "false"})

"""Parse ``(lat, lon)`` strings into points and format line segments as GeoJSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
LOCATION_PATTERN = rf"^ *\( *{NUMBER_PATTERN} *, *{NUMBER_PATTERN} *\) *\z"

# Map label shown at the midpoint of a segment.
DISTANCE_LABEL = "distance:%.2fkilometer"


def parse_point(text_col: str) -> Column:
    """Parse a string column into a ``lat``/``lon`` struct; null if malformed. No range check."""
    return F.expr(
        f"""CASE WHEN {text_col} RLIKE r'{LOCATION_PATTERN}' THEN named_struct(
            'lat', CAST(substring_index(substring_index({text_col}, ',', 1), '(', -1) AS DOUBLE),
            'lon', CAST(substring_index(substring_index({text_col}, ',', -1), ')', 1) AS DOUBLE)
        ) END"""
    )


def is_valid_point(point: str) -> Column:
    """Check whether both coordinates of a point are in range; false for null and NaN."""
    return F.expr(
        f"coalesce(abs({point}.lat) <= 90 AND abs({point}.lon) <= 180, false)"
    )


def midpoint(a: str, b: str) -> dict[str, Column]:
    """Return ``mid_lat`` and ``mid_lon`` as arithmetic means, without antimeridian wrapping."""
    return {
        f"mid_{axis}": F.expr(f"({a}.{axis} + {b}.{axis}) / 2")
        for axis in ("lat", "lon")
    }


def format_distance_label(km_col: str) -> Column:
    """Format a distance as a map label."""
    return F.format_string(DISTANCE_LABEL, km_col)


def line_string(a: str, b: str) -> Column:
    """Build a GeoJSON LineString struct from ``a`` to ``b`` for ``to_json``, longitude first."""
    return F.expr(f"""named_struct(
            'type', 'LineString',
            'coordinates', array(array({a}.lon, {a}.lat), array({b}.lon, {b}.lat))
        )""")

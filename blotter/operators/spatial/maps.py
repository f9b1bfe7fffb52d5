"""Map layers: line segments with distances, heat map cells and location outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import group_key
from blotter.functions.distance import distance_upper_bound_sql, distance_km
from blotter.functions.locations import format_distance_label, line_string, midpoint
from blotter.operators.ordering import lower_medians
from blotter.operators.skew import join_summary


def with_segment_columns(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Add ``mid_lat``, ``mid_lon``, ``label`` and, if missing, ``km`` for points ``a`` and ``b``."""
    if "km" not in pairs.columns:
        pairs = pairs.withColumn("km", distance_km(a, b))
    return pairs.withColumns({**midpoint(a, b), "label": format_distance_label("km")})


def write_line_features(
    segments: DataFrame, a: str, b: str, properties: Sequence[str], path: str
) -> None:
    """Write newline-delimited GeoJSON to a new directory, with one line feature per row."""
    features = segments.select(
        F.lit("Feature").alias("type"),
        line_string(a, b).alias("geometry"),
        F.struct(*properties).alias("properties"),
    )
    features.write.json(path, ignoreNullFields=False)


def build_heat_map(
    df: DataFrame, keys: Sequence[str], cells_per_degree: int
) -> DataFrame:
    """Count rows per group in each non-empty cell (``incidents``) and its 3 x 3 block (``around``).

    Each cell's count is exploded to the nine cells of its block and summed, avoiding a self-join.
    """
    cell_counts = df.groupBy(
        *keys,
        F.expr(f"CAST(floor(point.lat * {cells_per_degree}) AS INT) AS cell_row"),
        F.expr(f"CAST(floor(point.lon * {cells_per_degree}) AS INT) AS cell_col"),
    ).count()
    neighbour_cell = F.expr("cell_row + up AS cell_row"), F.expr(
        "cell_col + across AS cell_col"
    )
    return (
        cell_counts.withColumn("up", F.explode(F.lit([-1, 0, 1])))
        .withColumn("across", F.explode(F.lit([-1, 0, 1])))
        .groupBy(*keys, *neighbour_cell)
        .agg(
            F.expr("sum(count) FILTER (WHERE up = 0 AND across = 0) AS incidents"),
            F.sum("count").alias("around"),
        )
        .filter("incidents IS NOT NULL")
    )


def find_location_outliers(df: DataFrame, keys: Sequence[str], km: float) -> DataFrame:
    """Return rows more than ``km`` from their group's centre, adding ``middle`` and ``km`` columns.

    The centre (``middle``) is the coordinate-wise median, which is robust to the outliers themselves.
    ``df`` is scanned twice.
    """
    df = df.select("*", group_key(keys))
    medians = lower_medians(df.select("group", "point.*"), ["group"], ["lat", "lon"])
    centres = medians.select("group", F.struct("lat", "lon").alias("middle"))
    return (
        join_summary(df, centres, "group")
        .filter(F.expr(distance_upper_bound_sql("point", "middle")) > km)
        .withColumn("km", distance_km("point", "middle"))
        .filter(F.col("km") > km)
        .drop("group")
    )

"""Spatial and temporal extent of a group, as a row transform and a mergeable pandas aggregate."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.shipping import register_pickle_by_value
from blotter.functions.times import MICROS_PER_SECOND, to_micros
from blotter.operators.windows import MergeableAggregate

register_pickle_by_value(__name__)

# Maps each summary field to its (data type, input column, aggregate function).
_SUMMARY_AGGREGATES = {
    "points": ("long", "weight", "sum"),
    "min_lat": ("double", "lat", "min"),
    "max_lat": ("double", "lat", "max"),
    "min_lon": ("double", "lon", "min"),
    "max_lon": ("double", "lon", "max"),
    "sum_lat": ("double", "lat", "sum"),
    "sum_lon": ("double", "lon", "sum"),
    "sum_offset": ("double", "offset", "sum"),
    "max_id": ("long", "id", "max"),
}


def measured(rows: DataFrame, id_column: str = "pdid") -> DataFrame:
    """Replace ``point`` with the input columns of :func:`extent_aggregate`.

    ``offset`` is the event time in seconds since the start of the window.
    """
    offset = (to_micros("event_time") - to_micros("window_start")) / MICROS_PER_SECOND
    measures = {"lat": F.col("point.lat"), "lon": F.col("point.lon"), "offset": offset}
    id_and_weight = {"id": F.col(id_column), "weight": F.lit(1).cast("long")}
    return rows.withColumns(measures | id_and_weight).drop("point")


def extent_aggregate() -> MergeableAggregate:
    """Build an aggregate of point count, bounding box, centroid, ``mean_offset`` and ``max_id``.

    ``mean_offset`` is in seconds.
    """
    means = (
        F.expr(f"sum_{name} / points AS mean_{name}")
        for name in ("lat", "lon", "offset")
    )
    return MergeableAggregate(
        summary=", ".join(
            f"{name} {data_type}"
            for name, (data_type, _, _) in _SUMMARY_AGGREGATES.items()
        ),
        summarise=_summarise,
        merge=_merge_summaries,
        finish=["points", "min_lat", "max_lat", "min_lon", "max_lon", *means, "max_id"],
    )


def _summarise(rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    aggregations = {
        name: (column, func) for name, (_, column, func) in _SUMMARY_AGGREGATES.items()
    }
    return rows.groupby(keys, dropna=False, as_index=False).agg(**aggregations)


def _merge_summaries(summaries: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    aggregations = {name: func for name, (_, _, func) in _SUMMARY_AGGREGATES.items()}
    return summaries.groupby(keys, dropna=False, as_index=False).agg(aggregations)

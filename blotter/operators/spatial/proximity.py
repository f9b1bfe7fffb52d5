"""Spatio-temporal proximity: list nearby pairs, or count neighbours without listing the pairs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.distance import (
    chord_km,
    geodesic_to_chord_km,
    position_struct,
    short_distance_km,
    canonical_coordinates,
)
from blotter.functions.shipping import register_pickle_by_value
from blotter.functions.times import MICROS_PER_SECOND, period_index, to_micros
from blotter.operators.ordering import with_running_aggregates
from blotter.operators.skew import join_summary, broadcast_if_small, has_hot_key
from blotter.operators.spatial import boxes, grid, tiles
from blotter.storage import materialize, materialize_with_aggregates

register_pickle_by_value(__name__)

# Rows that match on these fields are deduplicated into one event (``moment``) and searched once.
_EVENT_FIELDS = ("t", "lat", "lon", "label")

# A numeric key that is highest for the latest event, then the lowest id, and the SQL to decode the
# id from it. Spark computes a numeric max with a hash aggregate; a struct would sort all pairs.
_RECENCY_KEY_SQL = f"CAST(moment.t AS DECIMAL(18)) * {2**64}BD + ({2**63 - 1}BD - id)"
_LAST_ID_SQL = f"CAST({2**63 - 1}BD - pmod(last, {2**64}BD) AS BIGINT)"


def _with_event_struct(
    rows: DataFrame, id_column: str, label: str, time_column: str
) -> DataFrame:
    event = F.struct(
        to_micros(time_column).alias("t"),
        *canonical_coordinates("point"),
        F.col(label).alias("label"),
    )
    return rows.select(F.col(id_column).alias("id"), event.alias("moment"))


def find_nearby_pairs(
    rows: DataFrame,
    km: float,
    gap_seconds: int,
    differing_column: str,
    id_column: str = "pdid",
    time_column: str = "event_time",
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return ``first_id < second_id``, ``km`` and ``gap_seconds`` for pairs within both limits.

    Only rows with different, non-null values in ``differing_column`` are paired. Rows in ``earlier``
    are paired with ``rows`` but not with each other, so a stream can append each batch's new pairs.
    """
    radius = geodesic_to_chord_km(km)
    gap_micros = gap_seconds * MICROS_PER_SECOND
    new_events = _with_event_struct(
        rows, id_column, differing_column, time_column
    ).filter("moment.label IS NOT NULL")
    events = new_events.withColumn("is_new", F.lit(True))
    if earlier is not None:
        earlier_events = _with_event_struct(
            earlier, id_column, differing_column, time_column
        )
        events = events.union(earlier_events.withColumn("is_new", F.lit(False)))
    sites = events.select("*", "moment.*").select(
        "id",
        position_struct("is_new", "t", "label").alias("site"),
        period_index("t", gap_seconds).alias("period"),
        grid.search_cell_size(radius, width=4),
    )
    skewed_cells = grid.find_skewed_cells(_explode_targets_by_period(sites), ["period"])
    duplicates = None
    if skewed_cells is not None:
        sites, skewed_cells, duplicates = _collapse_duplicate_sites(sites, skewed_cells)
    queries = sites.filter("site.is_new").withColumnsRenamed(
        {"id": "a_id", "site": "a"}
    )
    # Two new rows match in both directions, so keep only one. Collapsed duplicates have null ids
    # until they are expanded after the join.
    is_canonical_pair = "a_id < b_id OR NOT b.is_new"
    pairs = (
        grid.join_nearby_salted(
            queries, _explode_targets_by_period(sites), ["period"], radius, skewed_cells
        )
        .filter(f"coalesce({is_canonical_pair}, true)")
        .filter(f"a.label <> b.label AND abs(a.t - b.t) <= {gap_micros}")
        .filter(chord_km("a", "b") <= radius)
        .withColumn("km", short_distance_km("a", "b"))
        .select("a_id", "b_id", _site_key("a"), _site_key("b"), "km")
    )
    if duplicates is not None:
        for side in "ab":
            joined = pairs.join(
                duplicates.withColumnRenamed("site", side), side, "left"
            )
            pairs = joined.withColumn(
                f"{side}_id", F.coalesce(f"{side}_id", "id")
            ).drop("id")
    return pairs.filter(is_canonical_pair).selectExpr(
        "least(a_id, b_id) AS first_id",
        "greatest(a_id, b_id) AS second_id",
        "km",
        f"abs(a.t - b.t) / {MICROS_PER_SECOND} AS gap_seconds",
    )


def _explode_targets_by_period(sites: DataFrame) -> DataFrame:
    """Return each site as ``b`` with ``b_id``, replicated to its own and both adjacent periods."""
    targets = sites.withColumnsRenamed({"id": "b_id", "site": "b"})
    return targets.withColumn(
        "period", F.expr("explode(array(period - 1, period, period + 1))")
    )


def _site_key(site: str) -> Column:
    return F.col(site).dropFields("x", "y", "z").alias(site)


def _collapse_duplicate_sites(
    sites: DataFrame, skewed_cells: DataFrame
) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """Collapse each duplicated site in a skewed cell into a single row with a null ``id``.

    Return the sites, the cells that are still skewed, and the ``id`` and ``site`` of the collapsed
    rows, if any. Other cells have too few duplicates to justify a shuffle.
    """
    site_cells = grid.with_cell(sites, "site")
    cell_keys = ["period", *grid.CELL_COLUMNS]
    unskewed_sites = site_cells.join(skewed_cells, cell_keys, "anti").select(
        sites.columns
    )
    skewed_sites = materialize(
        site_cells.join(skewed_cells, cell_keys, "semi").select(sites.columns)
    )
    grouped_sites = skewed_sites.groupBy(sites.drop("id").columns).agg(
        F.expr("if(count(*) = 1, min(id), NULL) AS id"),
        F.expr("count(*) > 1 AS is_repeated"),
    )
    deduplicated, (has_duplicates,) = materialize_with_aggregates(
        grouped_sites, "bool_or(is_repeated)"
    )
    if not has_duplicates:
        return sites, skewed_cells, None
    duplicates = skewed_sites.join(deduplicated.filter("is_repeated"), "site", "semi")
    return (
        unskewed_sites.union(deduplicated.select(sites.columns)),
        grid.find_skewed_cells(_explode_targets_by_period(deduplicated), ["period"]),
        materialize(duplicates.select("id", _site_key("site"))),
    )


def count_preceding_neighbours(
    rows: DataFrame,
    km: float,
    horizon_seconds: int,
    label: str,
    id_column: str = "pdid",
    time_column: str = "event_time",
) -> DataFrame:
    """For each row's id, count the rows within ``km`` that precede it by at most ``horizon_seconds``.

    ``forerunners`` is the total count, ``same_label`` counts those that share its non-null
    ``label``, and ``latest_id`` is the most recent one, with ties broken by lowest id.

    Rows in sparse cells are compared pairwise within tiles. A dense cell is counted from running
    totals if its bounding box is fully inside the search radius, and split if it is partly inside.
    """
    radius = geodesic_to_chord_km(km)
    points = materialize(
        _with_event_struct(rows, id_column, label, time_column).select("id", "moment.*")
    )
    points, has_dense_cells = tiles.mark_dense_cells(points, radius, horizon_seconds)
    dense_count_exprs = "0L AS rows", "0L AS same", "CAST(NULL AS DECIMAL(38)) AS last"
    if has_dense_cells:
        points = _DenseCellSearch(radius, horizon_seconds).with_counts(points)
        dense_count_exprs = (
            "coalesce(rows, 0) AS rows",
            "coalesce(same, 0) AS same",
            "last",
        )
    passthrough_columns = points.drop("key", "crowd", *_EVENT_FIELDS).columns
    schema_exprs = (
        "t AS scattered",
        "t AS scattered_same",
        "t AS latest_t",
        "id AS latest_id",
    )
    tile_results = tiles.search(
        points.drop("key"),
        radius,
        (horizon_seconds, 0),
        partial(
            _count_sparse_neighbours,
            horizon=horizon_seconds * MICROS_PER_SECOND,
            carried=passthrough_columns,
        ),
        points.selectExpr(*passthrough_columns, *schema_exprs).schema,
    )
    combined_counts = tile_results.selectExpr(
        "id AS seeker",
        "scattered",
        "scattered_same",
        "struct(latest_t AS t) AS moment",
        "latest_id AS id",
        *dense_count_exprs,
    )
    return combined_counts.withColumn(
        "last", F.expr(f"greatest(last, {_RECENCY_KEY_SQL})")
    ).selectExpr(
        f"seeker AS {id_column}",
        "scattered + rows AS forerunners",
        "scattered_same + same AS same_label",
        f"{_LAST_ID_SQL} AS latest_id",
    )


def _count_sparse_neighbours(
    some: tiles.TileBatch, horizon: int, carried: list[str]
) -> pa.RecordBatch:
    """Count each query row's preceding neighbours in sparse cells, keeping its ``carried`` columns."""
    rows, times = some.rows, some["t"]
    labels = rows["label"].dictionary_encode().indices.fill_null(-1).to_numpy()
    recency_order = pc.sort_indices(
        rows, [("t", "ascending"), ("id", "descending")]
    ).to_numpy()
    recency_rank = np.argsort(recency_order)
    counts, same_label_counts, latest_rank = np.zeros((3, len(rows)), np.int64)
    for a, b in some.pairs(times - horizon, times - 1):
        starts = np.flatnonzero(np.diff(a, prepend=-1))
        query_idx = a[starts]
        counts[query_idx] += np.diff(starts, append=len(a))
        same_label_counts[query_idx] += np.add.reduceat(
            labels[a] == labels[b], starts
        ) * (labels[query_idx] >= 0)
        latest_rank[query_idx] = np.maximum(
            latest_rank[query_idx], np.maximum.reduceat(recency_rank[b], starts)
        )
    latest_idx = pa.array(recency_order[latest_rank], mask=counts == 0)
    output_columns = {
        **{name: rows[name] for name in carried},
        "scattered": counts,
        "scattered_same": same_label_counts,
        "latest_t": rows["t"].take(latest_idx),
        "latest_id": rows["id"].take(latest_idx),
    }
    return pa.record_batch(output_columns).take(some.seekers)


def _select_partial_counts(
    df: DataFrame, rows: str = "0", same: str = "0", last: str = "NULL"
) -> DataFrame:
    event_sql = f"struct({', '.join(f'a.{name}' for name in _EVENT_FIELDS)}) AS moment"
    return df.selectExpr(
        event_sql, f"{rows} AS rows", f"{same} AS same", f"{last} AS last"
    )


@dataclass(frozen=True)
class _DenseCellSearch:
    """Count neighbours in dense cells by joining each nearby event ``a`` to bounding boxes ``b``."""

    reach: float
    horizon_seconds: int

    @property
    def _earliest(self) -> str:
        return f"(a.t - {self.horizon_seconds * MICROS_PER_SECOND})"

    def with_counts(self, points: DataFrame) -> DataFrame:
        """Add ``rows``, ``same`` and ``last`` for each point's preceding neighbours in dense cells, if any."""
        flagged = self._with_nearness(points)
        near_points = flagged.filter("is_near").select(
            *points.columns, F.struct(*_EVENT_FIELDS).alias("moment")
        )
        events = near_points.groupBy("moment", "key", "crowd").agg(
            F.min("id").alias("id"), F.count("*").alias("weight")
        )
        events = events.selectExpr("*", "moment.*", f"{_RECENCY_KEY_SQL} AS last")
        events = materialize(events.drop("moment"))
        queries = events.select(position_struct("t", "label").alias("a"), "key.period")
        member_struct = position_struct("id", "t", "label", "weight", "last").alias("p")
        members = events.filter("crowd IS NOT NULL").select("key", member_struct)
        totals = (
            reduce(DataFrame.union, self._in_crowds(queries, materialize(members)))
            .groupBy("moment")
            .agg(
                *map(
                    F.expr,
                    ["sum(rows) AS rows", "sum(same) AS same", "max(last) AS last"],
                )
            )
        )
        near_with_counts = join_summary(near_points, totals, "moment", "left").drop(
            "moment"
        )
        far_points = flagged.filter("is_near IS NULL").select(points.columns)
        return far_points.unionByName(
            materialize(near_with_counts), allowMissingColumns=True
        )

    def _with_nearness(self, points: DataFrame) -> DataFrame:
        """Add ``is_near``: true if a dense cell may be in range of the point's cell, otherwise null."""
        representative = F.first(F.struct("lat", "lon")).alias("point")
        dense_cells = (
            points.filter("crowd IS NOT NULL").groupBy("key").agg(representative)
        )
        periods = F.expr("explode(array(key.period, key.period + 1)) AS period")
        cell_size = grid.cell_degrees_for_diameter(self.reach).alias("cell_degrees")
        dense_cells = dense_cells.select("point", periods, cell_size)
        nearby_cells = grid.explode_cells_in_radius(
            dense_cells, "point", 2 * self.reach
        )
        keys = nearby_cells.select(
            F.struct("period", *grid.CELL_COLUMNS).alias("key")
        ).distinct()
        keys = materialize(keys.withColumn("is_near", F.lit(True)))
        return points.join(broadcast_if_small(keys), "key", "left")

    @staticmethod
    def _visits(queries: DataFrame, targets: DataFrame, radius: float) -> DataFrame:
        targets = targets.withColumn(
            "period", F.expr("explode(array(period, period + 1))")
        )
        sides = (
            side.select("*", grid.search_cell_size(radius))
            for side in (queries, targets)
        )
        return grid.join_nearby(*sides, ["period"], radius).select("a", "b")

    def _one_by_one(self, candidates: DataFrame) -> DataFrame:
        preceding = candidates.filter(f"b.t >= {self._earliest} AND b.t < a.t")
        within_radius = preceding.filter(chord_km("a", "b") <= self.reach)
        return _select_partial_counts(
            within_radius, "b.weight", "if(a.label = b.label, b.weight, 0)", "b.last"
        )

    def _in_crowds(self, queries: DataFrame, members: DataFrame) -> Iterator[DataFrame]:
        min_distance, max_distance = boxes.distance_bounds_km("a", "b")
        dense_boxes = materialize(boxes.summarise(members, boxes.SPACE_TIME))
        targets = dense_boxes.selectExpr("box.key.period", "box AS b")
        candidates = self._visits(queries, targets, 2 * self.reach)
        while True:
            candidates = materialize(
                candidates.filter(f"b.hi_t >= {self._earliest} AND b.lo_t < a.t")
                .filter(min_distance <= self.reach)
                .select(
                    "a", "b.key", "b.n", (max_distance <= self.reach).alias("is_inside")
                )
            )
            small_boxes = candidates.filter(f"n <= {boxes.CROWD}")
            yield self._one_by_one(
                small_boxes.join(members.selectExpr("key", "p AS b"), "key")
            )
            large_boxes = candidates.filter(f"n > {boxes.CROWD}")
            yield from self._from_running_totals(
                large_boxes.filter("is_inside"), members
            )

            partial_overlaps = large_boxes.filter("NOT is_inside").select("a", "key")
            if partial_overlaps.isEmpty():
                return
            parents = dense_boxes.join(
                partial_overlaps.select("key").distinct(),
                F.expr("box.key = key"),
                "semi",
            )
            members = materialize(boxes.split(members, parents, boxes.SPACE))
            dense_boxes = materialize(boxes.summarise(members, boxes.SPACE_TIME))
            candidates = partial_overlaps.join(
                dense_boxes.selectExpr("box.key.parent AS key", "box AS b"), "key"
            )

    def _from_running_totals(
        self, candidates: DataFrame, members: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield partial counts from each box's running totals at both ends of a query's time window.

        Lookups sort before members with the same timestamp, so the window excludes its end.
        """
        window_bounds = f"explode(map(a.t, 1, {self._earliest}, -1)) AS (t, sign)"
        lookups = candidates.selectExpr("key", "a", "a.label", window_bounds)
        member_events = members.select("key", "p.label", "p.t", "p.weight", "p.last")
        timeline = materialize(
            lookups.unionByName(member_events, allowMissingColumns=True)
        )
        order_by = ["t", "weight"]
        is_skewed = has_hot_key(timeline, ["key"])

        overall = with_running_aggregates(
            timeline, ["key"], order_by, {"n": "weight"}, {"latest": "last"}, is_skewed
        )
        in_window = (
            f"sign = 1 AND latest >= CAST({self._earliest} AS DECIMAL(18)) * {2**64}BD"
        )
        yield _select_partial_counts(
            overall.filter("a IS NOT NULL"),
            rows="sign * n",
            last=f"if({in_window}, latest, NULL)",
        )
        labelled = timeline.filter("label IS NOT NULL")
        by_label = with_running_aggregates(
            labelled, ["key", "label"], order_by, {"n": "weight"}, split=is_skewed
        )
        yield _select_partial_counts(by_label.filter("a IS NOT NULL"), same="sign * n")

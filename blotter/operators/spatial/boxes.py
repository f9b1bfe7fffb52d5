"""Bounding boxes for pruning spatial searches without comparing every point in a dense cluster.

*Members* are rows with a box ``key`` and a position ``p`` that has a unique ``id``. A *box* is a
struct with its ``key``, its member count ``n``, and ``lo_<axis>`` and ``hi_<axis>`` for each axis.
It also carries the fields of its *representative*, the member with the lowest id, so it can be used
as a position.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.storage import materialize

SPACE = ("x", "y", "z")
SPACE_TIME = (*SPACE, "t")

# Boxes with more members than this are subdivided instead of compared pairwise.
CROWD = 256


def summarise(
    members: DataFrame, axes: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate members into one ``box`` per key, with ``extra_aggs`` as additional fields."""
    lower_bounds = [f"min(p.{axis}) AS lo_{axis}" for axis in axes]
    upper_bounds = [f"max(p.{axis}) AS hi_{axis}" for axis in axes]
    representative = [
        f"min_by(p.{name}, p.id) AS {name}" for name in ("lat", "lon", *axes)
    ]
    fields = map(
        F.expr,
        [
            "count(*) AS n",
            "min(p.id) AS id",
            *representative,
            *lower_bounds,
            *upper_bounds,
        ],
    )
    return (
        members.groupBy("key")
        .agg(*fields, *extra_aggs)
        .select(F.struct("*").alias("box"))
    )


def split(
    members: DataFrame,
    parents_df: DataFrame,
    axes: Sequence[str],
    bins_per_axis: int = 4,
) -> DataFrame:
    """Subdivide each ``box`` in ``parents_df`` and return its members, keyed by child box.

    The original key is preserved as ``key.parent``.
    """
    bin_exprs = [f"""'{axis}', least({bins_per_axis - 1}, floor(
            try_divide(p.{axis} - box.lo_{axis}, box.hi_{axis} - box.lo_{axis}) * {bins_per_axis}
        ))""" for axis in axes]
    child_key = F.expr(f"struct(key AS parent, concat({', '.join(bin_exprs)}) AS part)")
    joined_df = members.join(parents_df.distinct(), F.expr("key = box.key"))
    return joined_df.select(child_key.alias("key"), "p")


def axis_gap_sql(a: str, b: str, axis: str) -> str:
    """Return SQL for the gap between two boxes along one axis, or 0 if they overlap on it."""
    return f"greatest(0, {a}.lo_{axis} - {b}.hi_{axis}, {b}.lo_{axis} - {a}.hi_{axis})"


def min_box_distance_km(a: str, b: str) -> Column:
    """Return a lower bound on the chord distance between members of boxes ``a`` and ``b``."""
    return _euclidean_norm([axis_gap_sql(a, b, axis) for axis in SPACE])


def distance_bounds_km(position: str, box: str) -> tuple[Column, Column]:
    """Return lower and upper bounds on the chord distance from a position to a member of a box."""
    offsets = [
        (f"{box}.lo_{axis} - {position}.{axis}", f"{position}.{axis} - {box}.hi_{axis}")
        for axis in SPACE
    ]
    return (
        _euclidean_norm([f"greatest(0, {below}, {above})" for below, above in offsets]),
        _euclidean_norm([f"least({below}, {above})" for below, above in offsets]),
    )


def _euclidean_norm(components: Sequence[str]) -> Column:
    return F.expr(
        f"sqrt({' + '.join(f'{component} * {component}' for component in components)})"
    )


def find_candidate_pairs(
    box_pairs: DataFrame,
    members: DataFrame,
    axes: Sequence[str],
    prune: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Refine box pairs into candidate member pairs for each query, using branch and bound.

    ``box_pairs`` has the columns ``question`` (the query key), ``a`` and ``b``. ``prune`` keeps the
    pairs whose members could still improve on the boxes' representatives. Pairs in which both boxes
    have more than ``CROWD`` members are subdivided and pruned again; the rest are expanded into all
    member pairs. The result has the same columns, with positions in place of boxes, and includes
    the representatives of every box pair visited.
    """
    fields = ("id", "lat", "lon", *axes)
    positions = [
        F.struct(*(f"{side}.{name}" for name in fields)).alias(side) for side in "ab"
    ]
    both_dense = F.expr(f"least(a.n, b.n) > {CROWD}")
    candidate_dfs = []
    while True:
        box_pairs = materialize(box_pairs)
        remaining_pairs = prune(box_pairs)
        candidate_dfs += [
            box_pairs,
            _expand_box_pairs(
                remaining_pairs.filter(~both_dense), members.select("key", "p")
            ),
        ]
        if box_pairs.filter(both_dense).isEmpty():
            return reduce(
                DataFrame.union,
                (pairs.select("question", *positions) for pairs in candidate_dfs),
            )
        dense_pairs = materialize(remaining_pairs.filter(both_dense))
        parents_df = dense_pairs.selectExpr("explode(array(a, b)) AS box")
        members = materialize(split(members, parents_df, axes))
        box_pairs = _expand_box_pairs(
            dense_pairs, summarise(members, axes).select("box.key.parent", "box")
        )


def _expand_box_pairs(box_pairs: DataFrame, children_df: DataFrame) -> DataFrame:
    """Expand each box pair into all pairs of its children, joining ``children_df`` on the box keys."""
    keyed_df = box_pairs.selectExpr("question", "a.key AS a_key", "b.key AS b_key")
    return (
        keyed_df.join(children_df.toDF("a_key", "a"), "a_key")
        .join(children_df.toDF("b_key", "b"), "b_key")
        .select("question", "a", "b")
    )

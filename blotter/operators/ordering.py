"""Skew-resistant ranking, running aggregates and global sorting."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter import settings
from blotter.operators.skew import (
    join_summary,
    has_hot_key,
    repartition_by_even_ranges,
    with_range_id,
)
from blotter.storage import materialize

# Spark pads part file numbers to five digits; beyond that, names no longer sort in numeric order.
MAX_SORTED_FILES = 100_000


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_column``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark limits each input
    partition to ``k`` rows per group before the shuffle, so hot keys add no extra cost.
    """
    ranked_df = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(f"{rank_column} <= {k}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column | str],
    maxima: Mapping[str, Column | str] | None = None,
    split: bool | None = None,
) -> DataFrame:
    """Add named running sums and maxima per group, including the current row.

    If any group is too large for one task, the data is range-partitioned evenly by the sort order.
    Each range is aggregated independently, then merged with its groups' aggregates from preceding
    ranges. Pass ``split`` explicitly to skip the hot key detection pass.
    """
    aggregates = [
        _RunningAggregate(name, value, F.sum, _add) for name, value in sums.items()
    ]
    aggregates += [
        _RunningAggregate(name, value, F.max, F.greatest)
        for name, value in (maxima or {}).items()
    ]
    if has_hot_key(df, keys) if split is None else split:
        return _running_aggregates_by_range(df, keys, order_by, aggregates)
    return df.withColumns({agg.name: agg.so_far(keys, order_by) for agg in aggregates})


@dataclass(frozen=True)
class _RunningAggregate:
    """A running aggregate definition, with a ``merge`` function to combine two partial results."""

    name: str
    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]

    def so_far(self, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )


def _running_aggregates_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[_RunningAggregate],
) -> DataFrame:
    ranged_df = with_range_id(df, [*keys, *order_by], "_range").withColumn(
        "_keys", F.struct(*keys)
    )
    range_keys = ["_range", "_keys"]
    range_window = Window.partitionBy("_keys").orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggs = [
        agg.aggregate(agg.name).over(preceding_window).alias(agg.name)
        for agg in aggregates
    ]
    # Only a range's first group can start in an earlier range, so there is at most one row per range.
    carryover_df = (
        ranged_df.groupBy(range_keys)
        .agg(*(agg.aggregate(agg.value).alias(agg.name) for agg in aggregates))
        .withColumns(
            {
                "_carried": F.struct(*prefix_aggs),
                "_pieces": F.count("*").over(preceding_window),
            }
        )
        .filter("_pieces > 0")
        .select(*range_keys, "_carried")
    )
    merged_aggs = (
        agg.merge(
            agg.so_far(range_keys, order_by), F.col(f"_carried.{agg.name}")
        ).alias(agg.name)
        for agg in aggregates
    )
    return ranged_df.join(F.broadcast(carryover_df), range_keys, "left").select(
        *df.columns, *merged_aggs
    )


def _add(a: Column, b: Column) -> Column:
    return F.coalesce(a + b, a, b)


def lower_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each column's exact median per group, using the lower middle value for even counts."""
    values_df = df.unpivot(list(keys), list(columns), "_column", "_value").dropna(
        subset="_value"
    )
    counts_df = materialize(
        values_df.groupBy(*keys, "_column", "_value").agg(F.count("*").alias("_n"))
    )
    counts_df = counts_df.withColumn("_series", F.struct(*keys, "_column"))
    totals_df = counts_df.groupBy("_series").agg(F.sum("_n").alias("_total"))
    cumulative_df = with_running_aggregates(
        counts_df, ["_series"], ["_value"], {"_reached": "_n"}
    )
    return (
        join_summary(cumulative_df, totals_df, "_series")
        .filter("2 * _reached >= _total")
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"min(_value) FILTER (WHERE _column = '{c}') AS {c}")
                for c in columns
            )
        )
    )


def write_sorted(
    df: DataFrame,
    order_by: Sequence[str],
    path: str,
    position_column: str = "row_position",
) -> DataFrame:
    """Write Parquet files to a new directory, globally sorted by ``order_by`` in file name order.

    Returns the written rows with a 1-based ``position_column``, computed from each row's index in
    its file plus the row count of all preceding files. Only the per-file counts (at most
    ``MAX_SORTED_FILES``) pass through a single task and are broadcast.
    """
    exceeds_file_limit = (
        settings.get_shuffle_partitions(df.sparkSession) > MAX_SORTED_FILES
    )
    ranged_df = repartition_by_even_ranges(
        df, order_by, MAX_SORTED_FILES if exceeds_file_limit else None
    )
    ranged_df.sortWithinPartitions(*order_by).write.option(
        "maxRecordsPerFile", 0
    ).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    written_df = written_df.select("*", "_metadata.file_name", "_metadata.row_index")
    file_offset = F.sum("count").over(Window.orderBy("file_name")) - F.col("count")
    offsets_df = (
        written_df.groupBy("file_name")
        .count()
        .select("file_name", file_offset.alias("_earlier"))
    )
    return written_df.join(F.broadcast(offsets_df), "file_name").select(
        F.expr("_earlier + row_index + 1").alias(position_column), *df.columns
    )

"""Tumbling event-time windows with user-defined row transformations and aggregates."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW = ("window_start", "window_end")

FrameIterator = Iterator[pd.DataFrame]
ReduceFunction = Callable[[pd.DataFrame, list[str]], pd.DataFrame]


def with_window(
    df: DataFrame, window_seconds: int, time: str = "event_time"
) -> DataFrame:
    """Add the epoch-aligned window ``[window_start, window_end)``, dropping rows with a null time."""
    windowed = df.withColumn("_window", F.window(time, f"{window_seconds} seconds"))
    bounds = {
        "window_start": F.col("_window.start"),
        "window_end": F.col("_window.end"),
    }
    return windowed.withColumns(bounds).drop("_window")


def window_max_timestamp() -> Column:
    """Return the last microsecond of a row's window, used as the timestamp of the window's result."""
    return F.expr("window_end - INTERVAL 1 MICROSECOND")


@dataclass(frozen=True)
class MergeableAggregate:
    """A pandas aggregate for logic that Spark's built-in aggregates cannot express.

    ``summarise`` and ``merge`` both take a pandas DataFrame containing multiple groups and the
    grouping column names, and return one row per group with those columns and the partial
    aggregate. Pass ``dropna=False`` to ``groupby``. Columns are Arrow-backed, so nullable 64-bit
    integers do not lose precision.

    Attributes:
        summary: The schema of the partial aggregate, as DDL.
        summarise: Pre-aggregates input rows before the shuffle, one Arrow batch at a time.
        merge: Combines partial aggregates. Must be associative and commutative.
        finish: The output columns, as expressions over the merged aggregate.
    """

    summary: str
    summarise: ReduceFunction
    merge: ReduceFunction
    finish: Sequence[Column | str]

    def over(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute the aggregate per group, holding at most one Arrow batch in memory at a time."""
        return self.merged(self.summaries(df, keys), keys).select(*keys, *self.finish)

    def summaries(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute partial aggregates without a shuffle, one per group and Arrow batch."""
        keys, summarise = list(keys), self.summarise
        schema = StructType(
            [*df.select(keys).schema, *StructType.fromDDL(self.summary)]
        )
        return _map_pandas_frames(
            df, lambda frames: (summarise(frame, keys) for frame in frames), schema
        )

    def merged(self, partials: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge partial aggregates into one row per group."""
        sorted_partials = partials.repartition(*keys).sortWithinPartitions(*keys)
        merge_groups = partial(_merge_sorted_groups, keys=list(keys), merge=self.merge)
        return _map_pandas_frames(sorted_partials, merge_groups, partials.schema)

    def running(
        self, partials: DataFrame, keys: Sequence[str], order_col: str
    ) -> DataFrame:
        """Return the cumulative aggregate for each group and value of ``order_col``."""
        keys, merge = list(keys), self.merge

        def accumulate(frames: FrameIterator) -> FrameIterator:
            return _prefix_scan(
                _merge_sorted_groups(frames, [*keys, order_col], merge),
                keys,
                order_col,
                merge,
            )

        sorted_partials = partials.repartition(*keys).sortWithinPartitions(
            *keys, order_col
        )
        return _map_pandas_frames(sorted_partials, accumulate, partials.schema)


def _map_pandas_frames(
    df: DataFrame, func: Callable[[FrameIterator], FrameIterator], schema: StructType
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in func(
            batch.to_pandas(types_mapper=pd.ArrowDtype) for batch in batches
        ):
            yield from pa.Table.from_pandas(
                frame, arrow_schema, preserve_index=False
            ).to_batches()

    return df.mapInArrow(map_batches, schema)


def _merge_sorted_groups(
    frames: FrameIterator, keys: list[str], merge: ReduceFunction
) -> FrameIterator:
    """Merge each group's rows, buffering a frame's last group as it may continue in the next frame."""
    pending = []
    for frame in frames:
        frame = pd.concat([*pending, frame], ignore_index=True)
        group_ids = frame.groupby(keys, dropna=False, sort=False).ngroup()
        is_last_group = group_ids == group_ids.iloc[-1]
        pending = [merge(frame[is_last_group], keys)]
        if not is_last_group.all():
            yield merge(frame[~is_last_group], keys)
    yield from pending


def _prefix_scan(
    frames: FrameIterator, keys: list[str], order_col: str, merge: ReduceFunction
) -> FrameIterator:
    """Compute an inclusive prefix scan per group by merging rows at lags of 1, 2, 4 and so on."""
    sort_cols, carry = [*keys, order_col], []
    for frame in frames:
        ordered = frame.sort_values(sort_cols, na_position="first")
        frame = pd.concat([*carry, ordered], ignore_index=True)
        positions = frame.groupby(keys, dropna=False, sort=False).cumcount().to_numpy()
        for power in range(int(positions.max()).bit_length()):
            target_idx = np.flatnonzero(positions >= 2**power)
            lagged_values = (
                frame.drop(columns=sort_cols)
                .iloc[target_idx - 2**power]
                .set_axis(target_idx)
            )
            shifted = pd.concat(
                [frame[sort_cols].iloc[target_idx], lagged_values], axis=1
            )
            frame = merge(pd.concat([shifted, frame], ignore_index=True), sort_cols)
            frame = frame.sort_values(sort_cols, na_position="first", ignore_index=True)
        yield frame[len(carry) :]
        carry = [frame[-1:]]


def windowed_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    window_seconds: int,
    aggregate: Sequence[Column] | MergeableAggregate,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    time: str = "event_time",
) -> DataFrame:
    """Aggregate rows by key and tumbling window.

    ``transform`` receives the rows with ``window_start`` and ``window_end`` added, and may map,
    filter or explode them. Both kinds of aggregate pre-aggregate rows before the shuffle.
    """
    df = with_window(df, window_seconds, time)
    if transform is not None:
        df = transform(df)
    if isinstance(aggregate, MergeableAggregate):
        return aggregate.over(df, [*keys, *WINDOW])
    return df.groupBy(*keys, *WINDOW).agg(*aggregate)


def collect_window_records(
    df: DataFrame,
    keys: Sequence[str],
    window_seconds: int,
    fields: Sequence[str] | None = None,
    time: str = "event_time",
) -> DataFrame:
    """Collect each key and window's rows into ``bundle``, with the row count in ``records``.

    ``bundle`` is an array of structs of ``fields`` (default: all columns), sorted ascending, with
    duplicates and nulls preserved. Each array must fit in memory, so size the window accordingly.
    """
    sorted_records = F.sort_array(F.collect_list(F.struct(*(fields or df.columns))))
    aggregates = [F.count("*").alias("records"), sorted_records.alias("bundle")]
    return windowed_aggregate(df, keys, window_seconds, aggregates, time=time)

"""Data skew utilities that keep a hot key's rows from landing in a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from blotter import settings
from blotter.storage import materialize

# Above this size, an IN filter costs more than it saves through data skipping.
MAX_IN_LIST_SIZE = 1000


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group exceeds the per-task row limit."""
    max_group_size = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_size"))
        .agg(F.max("_size"))
        .first()[0]
    )
    return (max_group_size or 0) > settings.get_rows_per_task(df.sparkSession)


def join_summary(
    df: DataFrame, summary_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a summary with one row per key back to a possibly skewed DataFrame.

    The summary is materialized first, so Spark broadcasts it only if its actual size allows.
    Otherwise Spark can split skewed partitions, which it will not do in a join that directly
    follows an aggregation.
    """
    return df.join(materialize(summary_df), on, how)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is within the per-task row limit."""
    is_small = materialized_df.count() <= settings.get_rows_per_task(
        materialized_df.sparkSession
    )
    return F.broadcast(materialized_df) if is_small else materialized_df


def salt_hot_keys(
    df: DataFrame,
    key_column: str,
    hash_columns: Sequence[str],
    max_group_size: int | None = None,
) -> DataFrame:
    """Add a ``shard`` salt that splits hot keys into task-sized shards; it is null for other keys.

    Rows of a key that are equal on ``hash_columns`` get the same shard. ``key_column`` must not
    contain nulls. A known ``max_group_size`` within the per-task row limit skips the counting pass.
    """
    rows_per_task = settings.get_rows_per_task(df.sparkSession)
    shard_counts_df = df.groupBy(key_column).agg(
        F.expr(f"ceil(count(*) / {rows_per_task}) AS _shards")
    )
    hot_keys_df = shard_counts_df.filter("_shards > 1")
    if (
        max_group_size is not None and max_group_size <= rows_per_task
    ) or hot_keys_df.isEmpty():
        return df.withColumn("shard", F.lit(None).cast("long"))
    shard = F.pmod(F.xxhash64(*hash_columns), "_shards").alias("shard")
    return df.join(
        broadcast_if_small(materialize(hot_keys_df)), key_column, "left"
    ).select(*df.columns, shard)


def build_pushdown_filter(values_df: DataFrame, column: str) -> Column:
    """Build an IN filter from an integer column of ``values_df``, or ``true`` if it has too many values."""
    rows = values_df.select(column).distinct().limit(MAX_IN_LIST_SIZE + 1).collect()
    if len(rows) > MAX_IN_LIST_SIZE:
        return F.lit(True)
    return isin_integers(column, [value for (value,) in rows])


def isin_integers(column: str, values: Sequence[int]) -> Column:
    """Build the equivalent of ``isin`` for integers, avoiding a JVM call per value."""
    in_list = ", ".join(f"{value}L" for value in values)
    return F.expr(f"{column} IN ({in_list})" if values else "false")


def repartition_by_even_ranges(
    df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition by ``order_by``, allowing rows with equal sort keys to span partitions."""
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    partition_args = [] if num_partitions is None else [num_partitions]
    return tagged_df.repartitionByRange(*partition_args, *order_by, "_origin").drop(
        "_origin"
    )


def with_range_id(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Range-partition evenly by ``order_by`` and add each row's partition id.

    Range boundaries are sampled, so the result is materialized to keep ids stable across reads.
    """
    return materialize(
        repartition_by_even_ranges(df, order_by).withColumn(
            output_column, F.spark_partition_id()
        )
    )


def combine_batch_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch and add their count as ``copies``.

    Streaming deduplication and custom stateful operators shuffle their input without partial
    aggregation. This map-side combine keeps a heavily duplicated row from overloading the task
    that handles its key.
    """

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            counts = grouped.aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "copies"}).to_batches()

    return df.mapInArrow(
        combine, StructType([*df.schema, StructField("copies", LongType())])
    )


def drop_batch_duplicates(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per integer id within each Arrow batch, to reduce shuffle skew for wide rows."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_ids = batch[id_column].dictionary_encode("encode").indices
            yield batch.take(np.unique(encoded_ids.to_numpy(), return_index=True)[1])

    return df.mapInArrow(deduplicate, df.schema)

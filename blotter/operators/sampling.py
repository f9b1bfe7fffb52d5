"""Deterministic, mergeable uniform sampling.

Each row's priority is a seeded hash of its id, and a sample is the ``k`` rows with the lowest
priority (Cohen and Kaplan, Summarizing Data Using Bottom-k Sketches, 2007). This has the same
distribution as reservoir sampling, but does not depend on row order, partitioning or retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.columns import group_key
from blotter.functions.hashing import DEFAULT_SEED, percent_bucket, priority
from blotter.operators.counts import count_by_dimensions
from blotter.operators.ordering import top_per_group
from blotter.storage import materialize

# Expected number of rows passing the scan filter in sample_table, as a multiple of the sample size.
_OVERSAMPLING_FACTOR = 8


def sample_table(
    df: DataFrame, k: int, id_column: str = "pdid", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``k`` distinct rows, or all if there are fewer, with a 1-based ``slot``.

    Priorities are uniformly distributed, so the scan can filter down to a small multiple of ``k``
    rows and the full table is never shuffled. If too few rows remain after deduplication, the scan
    is retried with a larger fraction.
    """
    order_by = ["_priority", id_column]
    prioritised_df = df.withColumn("_priority", priority(id_column, seed))
    fraction = _OVERSAMPLING_FACTOR * (k + 1) / max(df.count(), 1)
    while True:
        threshold = format(int(fraction * 2**128), "032x")
        candidates_df = (
            prioritised_df
            if fraction >= 1
            else prioritised_df.filter(F.col("_priority") < threshold)
        )
        sample_df = materialize(candidates_df.distinct().orderBy(*order_by).limit(k))
        if fraction >= 1 or sample_df.count() == k:
            slot = F.row_number().over(Window.orderBy(*order_by))
            return sample_df.select(slot.alias("slot"), *df.columns)
        fraction *= _OVERSAMPLING_FACTOR**2


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    k: int,
    id_column: str = "pdid",
    seed: int = DEFAULT_SEED,
    count_expr: Column | None = None,
) -> DataFrame:
    """Sample up to ``k`` rows per group, with a 1-based ``slot`` and the group size in ``n_seen``.

    Ids must be unique within a group. If a row represents several records, pass the aggregate
    that counts them as ``count_expr``.
    """
    group_size = F.count("*") if count_expr is None else count_expr
    return _sample_by_priority(
        df, keys, k, id_column, seed, [group_size.alias("n_seen")]
    )


def merge_samples(
    samples_df: DataFrame,
    keys: Sequence[str],
    k: int,
    id_column: str = "pdid",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Merge results of :func:`sample_per_group` into samples of the coarser grouping ``keys``.

    If the source groups are disjoint and were sampled with the same seed and a sample size of at
    least ``k``, the result equals sampling their union directly. ``parts`` is the number of
    samples merged.
    """
    aggregates = [
        F.expr("sum(_seen) FILTER (WHERE _slot = 1)").alias("n_seen"),
        F.expr("count_if(_slot = 1)").alias("parts"),
    ]
    renamed_df = samples_df.withColumnsRenamed({"slot": "_slot", "n_seen": "_seen"})
    return _sample_by_priority(renamed_df, keys, k, id_column, seed, aggregates).drop(
        "_slot", "_seen"
    )


def _sample_by_priority(
    df: DataFrame,
    keys: Sequence[str],
    k: int,
    id_column: str,
    seed: int,
    aggregates: list[Column],
) -> DataFrame:
    keyed_df = df.select(
        "*", group_key(keys), priority(id_column, seed).alias("_priority")
    )
    sample_df = top_per_group(keyed_df, ["group"], ["_priority", id_column], k, "slot")
    return sample_df.join(keyed_df.groupBy("group").agg(*aggregates), "group").drop(
        "group", "_priority"
    )


def sample_percent(
    df: DataFrame, percent: int, id_column: str = "pdid", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample about ``percent`` of the ids, keeping all their rows. A lower rate yields a subset."""
    return (
        df if percent >= 100 else df.filter(percent_bucket(id_column, seed) < percent)
    )


def estimate_counts(
    df: DataFrame,
    dimensions: Sequence[str],
    k: int,
    id_column: str = "pdid",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Count a sample of ``k`` distinct rows by each dimension and extrapolate to an ``estimate``."""
    population_size = df.agg(F.count_distinct(id_column)).scalar()
    return (
        count_by_dimensions(sample_table(df, k, id_column, seed), dimensions)
        .withColumnRenamed("count", "sampled")
        .withColumn("_population", population_size)
        .withColumn(
            "estimate",
            F.expr(f"double(sampled) * _population / least(_population, {k})"),
        )
        .drop("_population")
    )

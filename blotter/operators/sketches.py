"""Mergeable, bounded-size sketches for distinct counts and heavy hitters."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# 2^14 registers: at most 8 KB per sketch, and a standard error of 0.8%.
DEFAULT_PRECISION = 14


def build_hll_sketches(
    df: DataFrame, keys: Sequence[str], column: str, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of the column's values per group."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(column, precision).alias("sketch"))


def estimate_distinct(
    sketches_df: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Estimate the distinct count per group from the union of its sketches."""
    return sketches_df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(output_column)
    )


def misra_gries_summary(counts: Counter, capacity: int) -> Counter:
    """Reduce value counts to a Misra-Gries summary of at most ``capacity`` values.

    Summaries and exact counts can be merged and reduced any number of times (Agarwal et al.,
    Mergeable Summaries, 2012). Counts are never overestimated, and are underestimated by at most
    ``1 / (capacity + 1)`` of the total count so far.
    """
    top_counts = counts.most_common(capacity + 1)
    decrement = top_counts[capacity][1] if len(top_counts) > capacity else 0
    return Counter(
        {value: count - decrement for value, count in top_counts if count > decrement}
    )

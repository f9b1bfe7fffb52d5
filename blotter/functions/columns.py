"""General-purpose column helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row.

    Catalyst inlines a plain expression into every filter that references its result. A generator
    prevents this, while filters on other columns are still pushed down to the scan.
    """
    return F.explode(F.array(expr))


def group_key(keys: Sequence[str]) -> Column:
    """Combine the keys into a struct named ``group``, for use as a null-safe join key."""
    return F.struct(*keys).alias("group")


def is_non_empty(col_name: str) -> Column:
    """Check whether a string column is neither null nor empty."""
    return F.expr(f"{col_name} IS NOT NULL AND {col_name} <> ''")

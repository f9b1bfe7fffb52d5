"""Seeded hashes for deterministic sampling that any system can reproduce."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def priority(id_column: str, seed: int = DEFAULT_SEED) -> Column:
    """Return the hex MD5 of ``<seed>:<id>``. The k lowest hashes form a uniform sample."""
    return F.expr(f"md5(concat('{seed}:', CAST({id_column} AS STRING)))")


def percent_bucket(id_column: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a bucket from 0 to 99: the first eight hex digits of the priority, modulo 100."""
    return (
        F.conv(F.substring(priority(id_column, seed), 1, 8), 16, 10).cast("bigint")
        % 100
    )

"""Exact deduplication by most-significant-digit (MSD) radix partitioning.

All documents start in one group. Each pass splits every group by the next bytes of its texts (one
radix digit). A document is finished once it is the only member of its group or its text is
exhausted. Documents that finish in the same group are byte-for-byte identical, so there is no risk
of hash collisions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.documents import select_texts
from blotter.operators.skew import join_summary
from blotter.storage import materialize

# Texts with a long common prefix tend to keep matching, so the digit width grows with each pass.
_PREFIX_GROWTH_FACTOR = 8
_MAX_DIGIT_BYTES = 2**20


def find_exact_duplicates(docs: DataFrame, first_digit_bytes: int = 256) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size`` and ``kept``.

    Among documents with identical texts, the one with the largest id is kept. Null and empty texts
    form one group. See :mod:`blotter.llm.documents` for other edge cases.

    Groups are counted before the shuffle and joined back, so a huge group never lands in one task.
    """
    if first_digit_bytes < 1:
        raise ValueError("a digit has at least one byte")
    texts = select_texts(docs)
    pending = texts.selectExpr("doc_id", "0L AS keep_id", "binary(text) AS rest")
    width, duplicate_dfs = first_digit_bytes, []
    while not duplicate_dfs or not pending.isEmpty():
        candidates = _refine_groups(pending, width)
        duplicate_dfs.append(
            candidates.filter("ended").select("doc_id", "keep_id", "group_size")
        )
        pending = candidates.filter("NOT ended")
        width = min(width * _PREFIX_GROWTH_FACTOR, _MAX_DIGIT_BYTES)
    singleton_groups = texts.selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size"
    )
    return (
        reduce(DataFrame.union, duplicate_dfs, singleton_groups)
        .groupBy("doc_id")
        .agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
        .withColumn("kept", F.expr("keep_id = doc_id"))
    )


def _refine_groups(pending: DataFrame, width: int) -> DataFrame:
    """Split groups by the next digit and drop singletons. Each group is keyed by its largest id."""
    digits = pending.selectExpr(
        "doc_id",
        "keep_id AS parent",
        f"substring(rest, 1, {width}) AS digit",
        f"substring(rest, {width + 1}) AS rest",
    )
    groups = (
        digits.groupBy("parent", "digit")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return materialize(
        join_summary(digits, groups, ["parent", "digit"]).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            f"length(digit) < {width} AS ended",
            "rest",
        )
    )

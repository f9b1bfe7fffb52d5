"""The input contract for document tables, shared by all operators.

A document has an integer ``doc_id`` and a ``text``. These rules apply throughout the package:

- A null text is treated as empty, and texts are never truncated.
- Rows with a null ``doc_id`` are dropped, since no result could refer to them.
- Rows that share a ``doc_id`` are deduplicated, keeping the lexicographically greatest text.
- Other columns are never read, so their names cannot collide with output columns.
- An empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import settings
from blotter.operators.skew import broadcast_if_small
from blotter.storage import materialize


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping all columns.

    If few ids are duplicated, only the texts for those ids are shuffled.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    duplicate_ids = (
        docs.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = materialize(duplicate_ids)
    if duplicate_ids.count() > settings.get_rows_per_task(docs.sparkSession):
        return _merged(docs)
    unique_docs, duplicate_docs = (
        _filter_by_ids(docs, F.broadcast(duplicate_ids), how)
        for how in ("anti", "semi")
    )
    return unique_docs.union(_merged(duplicate_docs))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select non-null ``doc_id`` and ``text`` columns, deduplicated by id."""
    return deduplicate_by_id(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
        )
    )


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``, keeping all columns."""
    rejected_ids = broadcast_if_small(materialize(rejected.select("doc_id")))
    return _filter_by_ids(deduplicate_by_id(docs), rejected_ids, "anti")


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Apply a semi or anti join on ``doc_id``, preserving column order."""
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)


def _merged(docs: DataFrame) -> DataFrame:
    max_text_row = F.max_by(F.struct("*"), F.expr("coalesce(string(text), '')"))
    return docs.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")

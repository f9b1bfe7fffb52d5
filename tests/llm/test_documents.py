"""Test the handling of duplicate and null document IDs shared by all operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from blotter.llm.documents import deduplicate_by_id, without
from blotter.storage import materialize
from tests.comparing import assert_same_rows
from tests.feeds import create_df

DOCUMENT_SCHEMA = "row string, doc_id long, text string"


def test_duplicate_ids_keep_row_with_max_text(spark, any_task_size):
    retained_rows = [("won", n, "b") for n in range(90)]
    dropped_rows = [("lost", n, text) for n in range(60) for text in ("a", None)]
    docs_df = create_df(
        spark,
        [*dropped_rows, *retained_rows, *retained_rows[:5], ("lost", None, "c")],
        DOCUMENT_SCHEMA,
    )
    result_df = without(
        docs_df, create_df(spark, [(0,), (89,), (89,), (None,)], "doc_id long")
    )
    assert result_df.columns == docs_df.columns
    assert_same_rows(result_df, retained_rows[1:-1])


def test_deduplication_does_not_shuffle_rows_with_unique_ids(spark):
    rows = [("", n % 200, "text") for n in range(201)]
    docs_df = materialize(create_df(spark, rows, DOCUMENT_SCHEMA).repartition(4))
    deduped_df = deduplicate_by_id(
        docs_df.withColumn("before", F.spark_partition_id())
    ).filter("doc_id > 0")
    partition_ids = deduped_df.select("before", F.spark_partition_id()).collect()
    assert len(partition_ids) == 199 and all(
        before == after for before, after in partition_ids
    )

"""The ready-made queries and the pipeline, on the sample tables and on odd ones."""

from __future__ import annotations

import re

import duckdb
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from blotter.llm import queries, queries_sql
from blotter.storage import materialize
from tests.comparing import assert_same_rows, collect_rows
from tests.feeds import write_table

DOCUMENT_QUERIES = [
    queries.exact_copies,
    queries.benchmark_leaks,
    queries.near_copies,
    queries.license_notices,
    queries.repeated_passages,
    queries.balanced_shards,
    queries.token_file_contents,
    queries.toxicity_scores,
    queries.packed_pieces,
]
CONFLICTING_COLUMN_NAMES = (
    "keep_id kept score size ids words row count start component_id predicted".split()
)


def make_text(prefix: str, length: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(length))


# Synthetic data: three toxic documents, exact and near duplicates, a benchmark leak, and clean
# edge cases.
DOCUMENT_ROWS = [
    *((n, f"{make_text('w', 9 + n)} nitwit and nitwit") for n in (1, 2, 3)),
    *((4, make_text("w", 50) + " and"), (5, make_text("w", 50) + " and")),
    *((6, make_text("near", 99)), (7, make_text("near", 100))),
    (8, f"{make_text('w', 5)} {make_text('item', 20)}"),
    *((9, None), (10, ""), (11, make_text("long", 40_000))),
    *((12, "twice"), (12, "twice"), (12, None), (None, "no id")),
]


def write_tables(folder, rows: list[tuple]) -> str:
    labels = [(doc_id, int("nitwit" in (text or ""))) for doc_id, text in rows]
    extra_columns = "".join(f", {name} string" for name in CONFLICTING_COLUMN_NAMES)
    for name, ddl, table_rows in [
        (
            "documents",
            f"doc_id long, text string{extra_columns}",
            [(*row, "x", "y") for row in rows],
        ),
        ("labels", "doc_id long, toxic int", labels),
        (
            "benchmark",
            "item_id long, text string",
            [(1, make_text("item", 20)), (2, None)],
        ),
    ]:
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row)) for row in table_rows]
        write_table(folder / f"{name}.parquet", records, schema)
    return str(folder)


@pytest.mark.parametrize("name", ["exact_copies", "near_copies", "repeated_passages"])
def test_query_matches_reference_sql(spark, sample_tables, name):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_tables(0.01)}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    result = getattr(queries, name)(spark, sample_tables(0.01))
    assert result.columns == expected.column_names
    assert_same_rows(result, collect_rows(expected))


def test_benchmark_leaks_match_brute_force_substring_search(spark, sample_tables):
    docs, items = (
        {
            row[0]: " ".join(re.findall(r"\w+", row[1].casefold()))
            for row in collect_rows(table)
        }
        for name in ("documents", "benchmark")
        for table in [spark.read.parquet(f"{sample_tables(0.01)}/{name}.parquet")]
    )
    expected = [
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    ]
    leaks = queries.benchmark_leaks(spark, sample_tables(0.01))
    assert expected
    assert_same_rows(leaks.select("doc_id", "item_id"), expected)


def test_toxicity_predictions_are_accurate_on_held_out_documents(spark, sample_tables):
    labels = spark.read.parquet(f"{sample_tables(0.01)}/labels.parquet")
    scored = queries.toxicity_scores(spark, sample_tables(0.01)).join(labels, "doc_id")
    outcomes = collect_rows(scored.filter("held_out").select("predicted", "toxic"))
    assert outcomes.count((1, 1)) > 9 * outcomes.count((0, 1))
    assert outcomes.count((0, 0)) > 49 * outcomes.count((1, 0))


@pytest.mark.parametrize(
    "rows", [DOCUMENT_ROWS, []], ids=["odd rows and clashing columns", "no rows"]
)
@pytest.mark.parametrize("query", DOCUMENT_QUERIES)
def test_query_returns_each_document_once(spark, tmp_path, query, rows):
    result = query(spark, write_tables(tmp_path, rows)).toArrow().to_pylist()
    expected = [8] if query is queries.benchmark_leaks else list(range(1, 13))
    doc_ids = [row["doc_id"] for row in result if not row.get("piece")]
    assert sorted(doc_ids) == (expected if rows else [])


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, [*DOCUMENT_ROWS, *((n, f"w{n} nitwit") for n in (21, 22, 23))]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, remaining_ids = docs.columns, {*range(1, 13), 21, 22, 23}
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [{1, 2, 3, 21, 22, 23}, {4, 9}, {7}, {8}], strict=True
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, data_dir)),
            remaining_ids - dropped_ids,
        )
        assert docs.columns == columns
        assert_same_rows(
            docs.select("doc_id", "kept"), [(doc_id, "y") for doc_id in remaining_ids]
        )
    assert {
        row.doc_id
        for row in pack_stage(spark, docs, data_dir).select("doc_id").collect()
    } == remaining_ids


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).isEmpty()

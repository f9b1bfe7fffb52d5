"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The four filter stages pass all input
columns through unchanged, regardless of their names. Null and empty texts are treated as clean and
as duplicates of each other; null or duplicate IDs are handled as described in
:mod:`blotter.llm.documents`. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.documents import without
from blotter.llm.exact_dedup import find_exact_duplicates
from blotter.llm.jaccard import similarity_join
from blotter.llm.packing import pack_pieces
from blotter.llm.queries import (
    find_benchmark_leaks,
    tokenize_documents,
    compute_toxicity_scores,
)
from blotter.sources.tables import read_table
from blotter.storage import scratch_path, scratch_scope, store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return without(docs, compute_toxicity_scores(docs, sf_dir).filter("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest ID."""
    return without(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8), keeping each connected component's smallest ID."""
    components = similarity_join(docs, count_links=False)
    return without(docs, components.filter("doc_id <> component_id"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return without(docs, find_benchmark_leaks(docs, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a 2,048-token sequence."""
    return pack_pieces(tokenize_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = store(stage(spark, docs, sf_dir), scratch_path(spark, name))
    return docs

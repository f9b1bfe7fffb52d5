"""Predefined ``(spark, data_dir)`` queries that run each operator on a full table, as in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from blotter.llm.decontamination import find_leaks, split_last_sentence
from blotter.llm.documents import select_texts
from blotter.llm.exact_dedup import find_exact_duplicates
from blotter.llm.jaccard import similarity_join
from blotter.llm.licenses import scan_licenses
from blotter.llm.packing import tokenize_into_pieces, pack_pieces
from blotter.llm.sharding import shard_documents
from blotter.llm.substrings import remove_duplicate_substrings
from blotter.llm.token_files import read_token_files, write_token_files
from blotter.llm.tokenizing import resolve_tokenizer_path
from blotter.llm.toxicity import fit_toxicity, score_toxicity
from blotter.sources.tables import read_table
from blotter.storage import scratch_path

# Hold out the labels of 20% of the documents for model evaluation.
_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def _table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return read_table(spark, f"{data_dir}/{name}.parquet")


def compute_toxicity_scores(docs: DataFrame, data_dir: str) -> DataFrame:
    """Score documents with a model fitted on the training split of the labels in ``data_dir``."""
    train_labels = _table(docs.sparkSession, data_dir, "labels").filter(
        f"NOT ({_HELD_OUT})"
    )
    scores = score_toxicity(docs, fit_toxicity(docs, train_labels))
    prediction_exprs = [
        f"{_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    ]
    return scores.selectExpr("doc_id", *prediction_exprs, "* EXCEPT (doc_id, score)")


def find_benchmark_leaks(docs: DataFrame, data_dir: str) -> DataFrame:
    """Find documents that contain items from the benchmark table in ``data_dir``."""
    return find_leaks(
        docs, split_last_sentence(_table(docs.sparkSession, data_dir, "benchmark"))
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE into pieces of at most 2,048 tokens."""
    return tokenize_into_pieces(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and select one document to keep from each group."""
    docs = _table(spark, data_dir)
    digests = select_texts(docs).selectExpr("doc_id", "sha2(text, 256) AS text_sha256")
    return find_exact_duplicates(docs).join(digests, "doc_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, with match details."""
    return find_benchmark_leaks(_table(spark, data_dir), data_dir)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using a Jaccard threshold of 0.8 on five-word shingles."""
    return similarity_join(_table(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licence notices it contains."""
    return scan_licenses(_table(spark, data_dir)).drop("notices")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans that appear in an earlier document, and hash the remaining text."""
    return remove_duplicate_substrings(_table(spark, data_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    shards = shard_documents(_table(spark, data_dir), 8, text_crc32=F.crc32("text"))
    return shards.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to token files, then read back each document's location and checksum."""
    path = scratch_path(spark, "tokens")
    write_token_files(
        _table(spark, data_dir),
        path,
        resolve_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
    )
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those held out from training."""
    return compute_toxicity_scores(_table(spark, data_dir), data_dir)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece's position and checksum."""
    pieces = tokenize_documents(_table(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))

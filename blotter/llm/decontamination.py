"""Detect benchmark items in training documents by BM25 retrieval and n-gram verification.

The index terms are the same word n-grams that verification compares. Each item and its question are
indexed as separate entries, and each document is a query. An entry's threshold is a lower bound on
the score of any document that leaks it, so retrieval never misses a match that would be verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.shipping import broadcast_by_value
from blotter.llm.arrays import (
    Batches,
    lengths_to_bounds,
    bounds_to_run_ids,
    concat_ranges,
)
from blotter.llm.bm25 import Bm25Index
from blotter.llm.documents import select_texts
from blotter.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    split_into_chunks,
    normalise_texts,
    window_hashes,
)
from blotter.storage import materialize

_MATCH_SCHEMA = """doc_id long, item_id long, bm25 double, n_copied long,
    overlap double, question_overlap double, answer_overlap double"""


def split_last_sentence(benchmark: DataFrame) -> DataFrame:
    """Build items from ``item_id`` and ``text``, using the last of several sentences as the answer."""
    question_expr = (
        r"nullif(regexp_extract(string(text), r'(?s)^(.*[.?!:\n])\s+\S', 1), '')"
    )
    questions = benchmark.selectExpr(
        "item_id", "text", f"coalesce({question_expr}, text) AS question"
    )
    return questions.selectExpr(
        "item_id", "question", "substr(text, length(question) + 1) AS answer"
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_overlap: float = 0.5,
    min_copied: int = 50,
    gram_words: int = 5,
    index_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` where the document leaks the item.

    ``items`` has ``item_id``, ``question`` and ``answer``. ``n_copied`` counts the item's words
    covered by n-grams of ``gram_words`` words found anywhere in the document, and ``overlap`` is
    the fraction covered. A pair is a leak if the overlap of the whole item or its question reaches
    ``min_overlap``, or if ``n_copied`` reaches ``min_copied``, as in an excerpt from a long item.
    Every such pair is found. ``question_overlap`` and ``answer_overlap`` give the overlap of each
    part, and ``has_answer`` indicates whether the answer also leaked. ``bm25`` is the best retrieval
    score for the item or its question, normalised by the self-match score.

    Case and punctuation are ignored. A null question or answer is treated as empty and has no
    overlap. Empty documents, items without an id and items with fewer than ``gram_words`` words
    never match. If items share an id, the best match is reported. See :mod:`blotter.llm.documents`
    for other edge cases.

    Documents are never shuffled. Items are indexed and broadcast in shards of about
    ``index_bytes``, and each shard requires one scan of the documents.
    """
    if not 0 < min_overlap or not 0 < gram_words <= min_copied:
        raise ValueError("expected 0 < min_overlap and 0 < gram_words <= min_copied")
    spark = docs.sparkSession
    texts = select_texts(docs)
    items = items.filter("item_id IS NOT NULL").selectExpr(
        "bigint(item_id) AS item_id",
        "coalesce(string(question), '') AS question",
        "coalesce(string(answer), '') AS answer",
    )
    items = materialize(items.distinct())
    total_bytes = items.selectExpr(
        "sum(octet_length(question) + octet_length(answer) + 8)"
    ).first()[0]
    num_shards = max(1, math.ceil((total_bytes or 0) / index_bytes))
    shard_matches = []
    for shard in range(num_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(num_shards)) == shard
        )
        index = _BenchmarkIndex(
            shard_items.toArrow(), min_overlap, min_copied, gram_words
        )
        broadcast_index = broadcast_by_value(spark, index)
        matches = texts.mapInArrow(
            partial(_match_documents, items=broadcast_index), _MATCH_SCHEMA
        )
        meets_overlap = F.greatest("overlap", "question_overlap") >= min_overlap
        shard_matches.append(
            materialize(
                matches.filter(meets_overlap | (F.col("n_copied") >= min_copied))
            )
        )
        broadcast_index.unpersist()
    metrics = F.struct(
        "overlap", "question_overlap", "answer_overlap", "bm25", "n_copied"
    )
    best_match = F.max(metrics).alias("best")
    leaks = (
        reduce(DataFrame.union, shard_matches)
        .groupBy("doc_id", "item_id")
        .agg(best_match)
    )
    has_answer = (F.col("best.answer_overlap") >= min_overlap).alias("has_answer")
    return leaks.select("doc_id", "item_id", "best.*", has_answer)


class _BenchmarkIndex:
    """A size-bounded shard of benchmark items and its BM25 index."""

    def __init__(
        self, items: pa.Table, min_overlap: float, min_copied: int, gram_words: int
    ):
        items = items.sort_by([(name, "ascending") for name in items.column_names])
        question, answer = (
            items[name].combine_chunks() for name in ("question", "answer")
        )
        full_text = pc.binary_join_element_wise(
            question, answer, pa.scalar(" ", question.type)
        )
        words = TokenizedTexts(normalise_texts(full_text), ALPHANUMERIC)
        self._ids = items["item_id"].to_numpy()
        self._gram_words = gram_words
        self._grams, self._bounds = _grams(words, gram_words)
        self._question_words = np.diff(
            TokenizedTexts(normalise_texts(question), ALPHANUMERIC).bounds
        )

        # Question entries include n-grams that extend into the answer, as they cover question words.
        item_gram_counts = np.diff(self._bounds)
        gram_counts = np.append(
            item_gram_counts, np.minimum(item_gram_counts, self._question_words)
        )
        word_counts = np.append(np.diff(words.bounds), self._question_words)
        self._item_of_entry = np.tile(np.arange(len(items)), 2)[gram_counts > 0]
        gram_counts, word_counts, self._index = (
            gram_counts[gram_counts > 0],
            word_counts[gram_counts > 0],
            None,
        )
        if len(gram_counts):
            entry_grams = self._grams[
                concat_ranges(self._bounds[self._item_of_entry], gram_counts)
            ]
            self._index = Bm25Index(entry_grams, lengths_to_bounds(gram_counts))
            min_words = np.clip(np.floor(min_overlap * word_counts), 1, min_copied)
            self._thresholds = self._index.least_scores(np.ceil(min_words / gram_words))

    def matches(self, chunk: pa.RecordBatch) -> Iterator[dict]:
        """Retrieve candidate items for each document and yield their overlap with its full text."""
        if self._index is None:
            return
        grams, bounds = _grams(
            TokenizedTexts(normalise_texts(chunk["text"]), ALPHANUMERIC),
            self._gram_words,
        )
        terms = self._index.term_numbers(grams)
        known_indices = np.flatnonzero(terms >= 0)
        grams = grams[known_indices]
        bounds = np.searchsorted(known_indices, bounds)
        doc_ids = chunk["doc_id"].to_numpy()
        candidates = {}
        for doc, entry, score in self._index.search(
            bounds_to_run_ids(bounds), terms[known_indices], self._thresholds
        ):
            candidates.setdefault((doc, self._item_of_entry[entry]), []).append(score)
        for (doc, item), scores in candidates.items():
            item_grams = self._grams[self._bounds[item] : self._bounds[item + 1]]
            covered = _covered_word_mask(
                item_grams, grams[bounds[doc] : bounds[doc + 1]], self._gram_words
            )
            question_mask, answer_mask = np.split(covered, [self._question_words[item]])
            yield {
                "doc_id": doc_ids[doc],
                "item_id": self._ids[item],
                "bm25": max(scores),
                "n_copied": covered.sum(),
                "overlap": covered.mean(),
                "question_overlap": question_mask.sum() / max(1, len(question_mask)),
                "answer_overlap": answer_mask.sum() / max(1, len(answer_mask)),
            }


def _grams(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams of ``width`` words, and the bounds of each text's n-grams."""
    counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    return window_hashes(words.hashes(), starts, width), lengths_to_bounds(counts)


def _covered_word_mask(
    item_grams: np.ndarray, doc_grams: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the item's words covered by an n-gram that also occurs in the document."""
    covered = np.zeros(len(item_grams) + width - 1, bool)
    covered[
        np.flatnonzero(np.isin(item_grams, doc_grams))[:, None] + np.arange(width)
    ] = True
    return covered


def _match_documents(batches: Batches, items: Broadcast) -> Batches:
    for chunk in split_into_chunks(batches):
        if matches := list(items.value.matches(chunk)):
            yield pa.RecordBatch.from_pylist(matches)

"""Score toxicity using fuzzy lexicon matching and the context of each match.

A match is a *mention* if it appears in a short quotation or shortly after a reporting word, and a
*use* otherwise. A document's score is a logistic function of its match counts by category. The
lexicon and the weights are learned from labelled documents.

Words adjacent to masking symbols are matched both alone and joined with the symbols. A term is
therefore still detected if any one letter is masked, including the first, or if a symbol replaces
a space.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    Batches,
    factorize_keys,
    bounds_to_run_ids,
    sorted_distinct,
)
from blotter.llm.documents import select_texts
from blotter.llm.lexicon import MASKING_SYMBOLS, NO_MATCH, STEM_WILDCARD, Lexicon
from blotter.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    split_into_chunks,
    normalise_texts,
    window_hashes,
)
from blotter.storage import checkpointed, materialize

# Feature counts, in order: exact uses, distinct misspellings used, mentions, uses near a
# second-person word, and exact uses that closely follow another.
COUNT_COLUMNS = ("n_exact", "n_misspelt", "n_quoted", "n_directed", "n_clustered")
# Priors for the intercept and for the coefficient of log(1 + count) of each feature.
PRIOR_WEIGHTS = (-4.0, 5.0, 4.0, 1.0, 3.0, 2.0)

# English cue words for reported speech and for addressing the reader.
REPORTING_WORDS = (
    "said says wrote called calling quoted quote word words term insult slur".split()
)
SECOND_PERSON_WORDS = "you your yours yourself yourselves".split()

_MASK_SYMBOL_BYTES = list(MASKING_SYMBOLS.encode())
_SYMBOL_TRANSLATION_TABLE = bytes(
    code if code in _MASK_SYMBOL_BYTES else ALPHANUMERIC[code] for code in range(256)
)
_CUE_WINDOW_WORDS = 4
_CLUSTER_WINDOW_WORDS = 150
_MAX_QUOTE_BYTES = 200
_STEM_LENGTHS = range(3, 10)
# Cap on the number of uses of a term that a single document can contribute.
_MAX_USAGES = 5
_SAMPLE_ROWS_PER_TASK = 1000
_USAGE_COLUMNS = ["word", "clean", "doc_id", "setting"]
_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in ("doc_id", *COUNT_COLUMNS))


class ToxicityModel(NamedTuple):
    """Lowercase ``terms``, a ``harmless`` allowlist of words that resemble misspellings, and weights."""

    terms: Sequence[str]
    harmless: frozenset[str] = frozenset()
    weights: Sequence[float] = PRIOR_WEIGHTS


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id``, a ``score`` from 0 to 1, and the ``COUNT_COLUMNS`` features.

    Only the text is scored, in full and in a single scan. A null or empty text scores the same as
    any text with no matches. See :mod:`blotter.llm.documents` for other edge cases.
    """
    counts_df = select_texts(docs).mapInArrow(
        partial(_count_matches, model=model), _COUNTS_SCHEMA
    )
    intercept, *weights = model.weights
    logit = sum(
        (F.log1p(name) * weight for name, weight in zip(COUNT_COLUMNS, weights)),
        F.lit(intercept),
    )
    return counts_df.select(
        "doc_id", (1 / (1 + F.exp(-logit))).alias("score"), *COUNT_COLUMNS
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_rows: int = 20_000,
    min_documents: int = 2,
    min_precision: float = 0.7,
) -> ToxicityModel:
    """Fit a model on up to ``max_rows`` labelled documents, sampled deterministically if there are more.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, and a document
    with several labels takes the maximum. A word or stem is added to ``known_terms`` if it is used
    in at least ``min_documents`` toxic documents and at least ``min_precision`` of its uses are in
    toxic documents. With no labels, the model consists of the known terms and the prior weights.
    """
    sampled_labels_df = materialize(
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.expr("max(toxic) > 0 AS toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_df = select_texts(docs).join(F.broadcast(sampled_labels_df), "doc_id")
    # Deduplicate so that copies of a text count as one observation.
    sample_df = labelled_df.groupBy("text", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    # Deterministic partitioning gives the same chunks, and so the same model, on any cluster.
    num_partitions = 1 + sampled_labels_df.count() // _SAMPLE_ROWS_PER_TASK
    sample_df = checkpointed(
        sample_df.repartition(num_partitions, "doc_id").sortWithinPartitions("doc_id")
    )
    learned_terms = _learn_terms(sample_df, min_documents, min_precision)
    model = ToxicityModel(sorted({*known_terms, *learned_terms}))
    fuzzy_df = sample_df.filter("NOT toxic").mapInArrow(
        partial(_find_fuzzy_matches, model=model), "word string"
    )
    # Don't allowlist words seen only once, so the weights reflect how often unseen harmless words match.
    harmless_rows = fuzzy_df.groupBy("word").count().filter("count > 1").collect()
    model = model._replace(harmless=frozenset(row.word for row in harmless_rows))
    counts_df = sample_df.mapInArrow(
        partial(_count_matches, model=model), _COUNTS_SCHEMA
    )
    training_df = (
        counts_df.join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy(*COUNT_COLUMNS, "toxic")
        .count()
    )
    return model._replace(weights=_fit_weights(sorted(training_df.collect())))


class _WordContext:
    """Tokenized texts with lookups for lexicon matches and the context around each word."""

    def __init__(self, texts: pa.Array):
        texts = normalise_texts(pc.replace_substring_regex(texts, "[“”„«»]", '"'))
        self.words = TokenizedTexts(texts, ALPHANUMERIC)
        self._masked_at, masked_words = _find_masked_words(
            self.words, TokenizedTexts(texts, _SYMBOL_TRANSLATION_TABLE)
        )
        encoded = pa.concat_arrays(
            [self.words.strings(), masked_words]
        ).dictionary_encode()
        self.codes, self._masked_codes = np.split(
            encoded.indices.to_numpy(), [len(self.words)]
        )
        self.vocabulary, self.docs = encoded.dictionary, bounds_to_run_ids(
            self.words.bounds
        )

    def matches(
        self, lexicon: Lexicon, harmless: frozenset[str]
    ) -> tuple[np.ndarray, ...]:
        """Return the positions, vocabulary codes and edit distances of the matching words."""
        vocabulary = self.vocabulary.to_numpy(zero_copy_only=False)
        edits = np.fromiter(map(lexicon.edits, vocabulary), np.int8, len(vocabulary))
        edits[
            [code for code in np.flatnonzero(edits > 0) if vocabulary[code] in harmless]
        ] = NO_MATCH
        codes = self.codes.copy()
        plain_codes = self.codes[self._masked_at]
        codes[self._masked_at] = np.where(
            edits[plain_codes] == NO_MATCH, self._masked_codes, plain_codes
        )
        positions = np.flatnonzero(edits[codes] != NO_MATCH)
        return positions, codes[positions], edits[codes[positions]]

    def has_cue(
        self, positions: np.ndarray, cues: Sequence[str], after: int
    ) -> np.ndarray:
        """Check for a cue from ``_CUE_WINDOW_WORDS`` words before each position to ``after`` words past it."""
        is_cue = pc.is_in(self.vocabulary, pa.array(cues)).to_numpy(
            zero_copy_only=False
        )
        cue_positions = np.flatnonzero(is_cue[self.codes])
        bounds = self.words.bounds
        window_start = np.maximum(
            positions - _CUE_WINDOW_WORDS, bounds[self.docs[positions]]
        )
        window_end = np.minimum(positions + after + 1, bounds[self.docs[positions] + 1])
        return np.searchsorted(cue_positions, window_end) > np.searchsorted(
            cue_positions, window_start
        )

    def is_mention(self, positions: np.ndarray) -> np.ndarray:
        """Check whether each word is reported speech, on a line starting with ``>``, or in a short quotation."""
        source = self.words.source
        starts = self.words.starts[positions]
        line_starts = np.append(0, np.flatnonzero(source == ord("\n")) + 1)
        line_idx = np.searchsorted(line_starts, starts, "right") - 1
        quote_offsets = np.append(np.flatnonzero(source == ord('"')), len(source))
        next_quote = np.searchsorted(quote_offsets, starts)
        is_open = (
            next_quote - np.searchsorted(quote_offsets, line_starts[line_idx])
        ) % 2 == 1
        limit = np.minimum(
            line_starts[line_idx + 1], quote_offsets[next_quote - 1] + _MAX_QUOTE_BYTES
        )
        is_quoted = (is_open & (quote_offsets[next_quote] < limit)) | (
            source[line_starts[line_idx]] == ord(">")
        )
        return is_quoted | self.has_cue(positions, REPORTING_WORDS, after=0)


def _find_masked_words(
    words: TokenizedTexts, tokens: TokenizedTexts
) -> tuple[np.ndarray, pa.Array]:
    """Return the first word's index and the full text of each token that mixes words and masking symbols."""
    symbol_offsets = np.flatnonzero(
        np.isin(tokens.source, _MASK_SYMBOL_BYTES, kind="sort")
    )
    token_idx = sorted_distinct(
        np.searchsorted(tokens.starts, symbol_offsets, "right") - 1
    )
    first_word_idx = np.searchsorted(words.starts, tokens.starts[token_idx])
    has_words = first_word_idx < np.searchsorted(words.starts, tokens.ends[token_idx])
    return first_word_idx[has_words], tokens.strings(token_idx[has_words])


def _count_matches(batches: Batches, model: ToxicityModel) -> Batches:
    lexicon = Lexicon(model.terms)
    for chunk in split_into_chunks(batches):
        context = _WordContext(chunk["text"])
        positions, codes, edits = context.matches(lexicon, model.harmless)
        is_use = ~context.is_mention(positions)
        is_directed = context.has_cue(
            positions, SECOND_PERSON_WORDS, after=_CUE_WINDOW_WORDS
        )
        exact = positions[is_use & (edits == 0)]
        is_clustered = (np.diff(exact) <= _CLUSTER_WINDOW_WORDS) & (
            np.diff(context.docs[exact]) == 0
        )
        misspelt = positions[is_use & (edits > 0)]
        misspelt_codes = codes[is_use & (edits > 0)]
        misspelt = misspelt[factorize_keys([context.docs[misspelt], misspelt_codes])[1]]
        categories = (
            exact,
            misspelt,
            positions[~is_use],
            positions[is_use & is_directed],
            exact[1:][is_clustered],
        )
        counts = [
            np.bincount(context.docs[category], minlength=len(chunk))
            for category in categories
        ]
        yield pa.record_batch([chunk["doc_id"], *counts], ["doc_id", *COUNT_COLUMNS])


def _find_fuzzy_matches(batches: Batches, model: ToxicityModel) -> Batches:
    """Yield the words that match as misspelt terms, excluding mentions, deduplicated per document."""
    lexicon = Lexicon(model.terms)
    for chunk in split_into_chunks(batches):
        context = _WordContext(chunk["text"])
        positions, codes, edits = context.matches(lexicon, model.harmless)
        is_misspelt = (edits > 0) & ~context.is_mention(positions)
        _, codes = np.unique(
            [context.docs[positions[is_misspelt]], codes[is_misspelt]], axis=1
        )
        yield pa.record_batch({"word": context.vocabulary.take(codes)})


def _extract_distinct_usages(batches: Batches) -> Batches:
    """Yield each chunk's word uses, keyed by ``setting``: a hash of the trigram centred on the word.

    Uses in clean documents, which are the majority, are deduplicated by trigram and pre-aggregated
    by word.
    """
    for chunk in split_into_chunks(batches):
        context = _WordContext(chunk["text"])
        positions = np.flatnonzero(~context.is_mention(np.arange(len(context.codes))))
        trigram_hashes = window_hashes(context.words.hashes(), positions - 1, 3).view(
            np.int64
        )
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[
            context.docs[positions]
        ]
        clean_codes = context.codes[
            positions[~is_toxic][factorize_keys([trigram_hashes[~is_toxic]])[1]]
        ]
        codes, counts = np.unique(clean_codes, return_counts=True)
        nulls = pa.nulls(len(codes), pa.int64())
        yield pa.record_batch(
            [context.vocabulary.take(codes), counts, nulls, nulls], _USAGE_COLUMNS
        )
        words = context.vocabulary.take(context.codes[positions[is_toxic]])
        doc_ids = chunk["doc_id"].take(context.docs[positions[is_toxic]])
        yield pa.record_batch(
            [words, 0 * positions[is_toxic], doc_ids, trigram_hashes[is_toxic]],
            _USAGE_COLUMNS,
        )


def _learn_terms(
    sample_df: DataFrame, min_documents: int, min_precision: float
) -> set[str]:
    """Return the words and stems that are significantly overrepresented in toxic documents.

    Uses are deduplicated by trigram. Otherwise, every rare word on a heavily duplicated toxic page
    would qualify.
    """
    schema = "word string, clean long, doc_id long, setting long"
    uses_df = materialize(sample_df.mapInArrow(_extract_distinct_usages, schema))
    toxic_uses, clean_uses = uses_df.selectExpr("count(doc_id)", "sum(clean)").first()
    if not toxic_uses or not clean_uses:
        return set()
    stem_exprs = (
        f"nullif(left(word, {n}), word) || '{STEM_WILDCARD}'" for n in _STEM_LENGTHS
    )
    terms_expr = f"explode(array_compact(array(word, {', '.join(stem_exprs)}))) AS term"
    toxic_df = (
        uses_df.filter("doc_id IS NOT NULL")
        .groupBy("word", "setting")
        .agg(F.min("doc_id").alias("doc_id"))
        .selectExpr(terms_expr, "doc_id")
        .groupBy("term", "doc_id")
        .count()
        .groupBy("term")
        .agg(
            F.expr(f"sum(least(count, {_MAX_USAGES})) AS toxic"),
            F.count("*").alias("documents"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    clean_df = (
        uses_df.groupBy("word")
        .agg(F.sum("clean").alias("clean"))
        .selectExpr(terms_expr, "clean")
    )
    base_rate = toxic_uses / (toxic_uses + clean_uses)
    llr_expr = f"""toxic * ln(toxic / (toxic + clean) / {base_rate}D)
        + coalesce(clean * ln(clean / (toxic + clean) / {1 - base_rate}D), 0)"""
    significant_df = (
        toxic_df.join(
            clean_df.groupBy("term").agg(F.sum("clean").alias("clean")), "term"
        ).filter(f"toxic >= {max(min_precision, base_rate)} * (toxic + clean)")
        # Correct the log-likelihood ratio threshold for multiple testing, at roughly one test per use.
        .filter(f"{llr_expr} >= {math.log(toxic_uses + clean_uses)}D")
    )
    return _remove_overlapping_terms(
        dict(significant_df.selectExpr("term", "toxic - clean").collect())
    )


def _remove_overlapping_terms(support: Mapping[str, float]) -> set[str]:
    """Resolve overlaps between a stem and the terms it covers, preferring higher support, then specificity."""
    lengths = {term: len(term.removesuffix(STEM_WILDCARD)) for term in support}
    selected, excluded_stems = set(), set()
    for term in sorted(support, key=lambda t: (-support[t], -lengths[t], t)):
        stems = {
            term[:prefix_len] + STEM_WILDCARD for prefix_len in range(lengths[term])
        }
        if term not in excluded_stems and not stems & selected:
            selected.add(term)
            excluded_stems |= stems
    return selected


def _fit_weights(rows: Sequence[tuple]) -> tuple[float, ...]:
    """Fit a logistic regression with a unit-variance Gaussian prior, using damped Newton steps.

    Each row holds the feature counts, the label and the number of documents. The prior determines
    any weight the data cannot, such as the quotation weight when no document contains a quotation.
    """
    data = np.array(rows, float).reshape(-1, len(COUNT_COLUMNS) + 2)
    features = np.column_stack([np.ones(len(data)), np.log1p(data[:, :-2])])
    labels = data[:, -2]
    doc_counts = data[:, -1]
    prior = np.array(PRIOR_WEIGHTS)
    weights = prior
    for _ in range(200):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (doc_counts * (probs - labels)) + weights - prior
        hessian = (features.T * doc_counts * probs * (1 - probs)) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / (1 + np.linalg.norm(step))
    return tuple(weights.tolist())

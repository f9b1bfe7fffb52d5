"""A BM25 inverted index that evaluates batches of queries with block-max WAND.

Based on Ding and Suel (2011), with blocks aligned on entry ids as in Dimopoulos et al. (2013):
block maxima first prune whole blocks, then WAND traverses the postings of the remaining ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd

from blotter.llm.arrays import (
    bounds_to_run_ids,
    concat_ranges,
    find_run_bounds,
    sorted_distinct,
)

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

_BLOCK_SIZE = 8
# Maxima of the terms found in the most blocks are stored densely, so one matrix product sums them.
_NUM_COMMON_TERMS = 256
# Approximate number of (query, block) and (query, common term) pairs per query batch.
_MAX_MATRIX_CELLS = 2**20
# Upper bounds are summed in single precision, so allow this much floating-point error.
_SCORE_TOLERANCE = 1e-4
# Scores are rounded to this many decimals.
_SCORE_DECIMALS = 9


class Bm25Index:
    """An index of non-empty entries; entry ``i`` is the hashed terms ``bounds[i]:bounds[i + 1]``.

    Each entry's scores are normalised by its self-match score, so they range from 0 to 1 and the
    same threshold works for both short and long entries.
    """

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray):
        lengths = np.diff(bounds)
        vocabulary, terms = np.unique(hashes, return_inverse=True)
        postings, term_freqs = np.unique(
            terms * len(lengths) + bounds_to_run_ids(bounds), return_counts=True
        )
        terms, self._entries = np.divmod(postings, len(lengths))
        doc_freqs = np.bincount(terms)
        idf = np.log(1 + (len(lengths) - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (1 - B + B * lengths / lengths.mean())
        weights = (
            idf[terms]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm[self._entries])
        )
        self._weights = weights / np.bincount(self._entries, weights)[self._entries]
        self._vocabulary = pd.Index(vocabulary)
        self._lengths, self._repeats = lengths, term_freqs

        # A run holds the postings of one term in one block.
        self._blocks = -(-len(lengths) // _BLOCK_SIZE)
        run_keys = terms * self._blocks + self._entries // _BLOCK_SIZE
        self._run_bounds = find_run_bounds(run_keys)
        starts = self._run_bounds[:-1]
        self._runs = pd.Index(run_keys[starts])
        self._run_max = np.maximum.reduceat(self._weights, starts)
        self._run_members = np.add.reduceat(1 << self._entries % _BLOCK_SIZE, starts)
        run_terms, self._run_blocks = np.divmod(run_keys[starts], self._blocks)
        self._term_runs = find_run_bounds(run_terms)

        common_terms = np.argsort(-np.diff(self._term_runs), kind="stable")[
            :_NUM_COMMON_TERMS
        ]
        self._common_row = np.full(len(vocabulary), -1)
        self._common_row[common_terms] = np.arange(len(common_terms))
        self._common_max = np.zeros((len(common_terms), self._blocks), np.float32)
        rows = self._common_row[run_terms]
        self._common_max[rows[rows >= 0], self._run_blocks[rows >= 0]] = self._run_max[
            rows >= 0
        ]

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id for each hash, or -1 if it is not in the vocabulary."""
        return self._vocabulary.get_indexer(hashes)

    def least_scores(self, counts: np.ndarray) -> np.ndarray:
        """Return a lower bound on the score of queries matching ``counts[i]`` positions of entry ``i``.

        Each term's weight is split evenly across its positions, and the smallest weights are summed.
        """
        position_weights = np.repeat(self._weights / self._repeats, self._repeats)
        entries = np.repeat(self._entries, self._repeats)
        order = np.lexsort((position_weights, entries))
        smallest_indices = order[
            concat_ranges(0, self._lengths) < counts[entries[order]]
        ]
        min_scores = np.bincount(
            entries[smallest_indices], position_weights[smallest_indices], len(counts)
        )
        return min_scores - 10.0**-_SCORE_DECIMALS

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float | np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every ``(query, entry, score)`` that meets the scalar or per-entry threshold.

        Query ``queries[i]`` contains the in-vocabulary term ``terms[i]``; duplicate terms count once.
        """
        thresholds = np.broadcast_to(threshold, len(self._lengths))
        block_thresholds = (
            np.minimum.reduceat(thresholds, np.arange(0, len(thresholds), _BLOCK_SIZE))
            - _SCORE_TOLERANCE
        )
        pairs = sorted_distinct(queries << 32 | terms)
        queries, terms = pairs >> 32, pairs & (2**32 - 1)
        batch_size = max(1, _MAX_MATRIX_CELLS // (self._blocks + _NUM_COMMON_TERMS))
        for start, end in pairwise(find_run_bounds(queries // batch_size)):
            batch_queries = queries[start:end] - queries[start]
            batch_terms = terms[start:end]
            upper_bounds = self._block_bounds(batch_queries, batch_terms)
            query_ids, block_ids = np.nonzero(
                (upper_bounds > 0) & (upper_bounds >= block_thresholds)
            )
            term_starts = np.searchsorted(batch_queries, query_ids)
            counts = np.searchsorted(batch_queries, query_ids, "right") - term_starts
            for low, high in pairwise(
                find_run_bounds(np.cumsum(counts) // _MAX_MATRIX_CELLS)
            ):
                search_ids = np.repeat(np.arange(low, high), counts[low:high])
                query_terms = batch_terms[
                    concat_ranges(term_starts[low:high], counts[low:high])
                ]
                runs = self._runs.get_indexer(
                    query_terms * self._blocks + block_ids[search_ids]
                )
                search_ids = search_ids[runs >= 0]
                runs = runs[runs >= 0]
                for search_id, *hit in self._wand(
                    search_ids, runs, thresholds, block_thresholds
                ):
                    yield queries[start] + query_ids[search_id], *hit

    def _block_bounds(self, queries: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return a score upper bound per query and block: the sum of the terms' block maxima."""
        rows = self._common_row[terms]
        has_term = np.zeros((queries[-1] + 1, len(self._common_max)), np.float32)
        has_term[queries[rows >= 0], rows[rows >= 0]] = 1
        upper_bounds = has_term @ self._common_max
        queries = queries[rows < 0]
        terms = terms[rows < 0]
        counts = self._term_runs[terms + 1] - self._term_runs[terms]
        runs = concat_ranges(self._term_runs[terms], counts)
        cells = np.repeat(queries * self._blocks, counts) + self._run_blocks[runs]
        return upper_bounds + np.bincount(
            cells, self._run_max[runs], upper_bounds.size
        ).reshape(upper_bounds.shape)

    def _wand(
        self,
        search_ids: np.ndarray,
        runs: np.ndarray,
        thresholds: np.ndarray,
        block_thresholds: np.ndarray,
    ) -> Iterator[tuple]:
        """Run vectorised WAND over all (query, block) searches, with one cursor per term's run.

        ``thresholds`` is per entry, and ``block_thresholds`` is below every threshold in each block.
        """
        cursors = self._run_bounds[runs]
        while len(cursors):
            order = np.argsort(
                search_ids * _BLOCK_SIZE + self._entries[cursors] % _BLOCK_SIZE,
                kind="stable",
            )
            search_ids = search_ids[order]
            runs = runs[order]
            cursors = cursors[order]
            bounds = find_run_bounds(search_ids)
            entries = self._entries[cursors]
            maxima = self._run_max[runs]
            starts = bounds[:-1]
            group_ids = bounds_to_run_ids(bounds)

            # The pivot is the first entry at which the cumulative upper bound meets the threshold.
            cum_maxima = np.cumsum(maxima)
            meets_threshold = (
                cum_maxima - (cum_maxima - maxima)[starts][group_ids]
                >= block_thresholds[self._run_blocks[runs]]
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, entries % _BLOCK_SIZE, _BLOCK_SIZE), starts
            )
            aligned = entries[starts] % _BLOCK_SIZE == pivots
            on_pivot = entries % _BLOCK_SIZE == pivots[group_ids]
            scores = np.add.reduceat(self._weights[cursors] * on_pivot, starts).round(
                _SCORE_DECIMALS
            )
            hits = aligned & (scores >= thresholds[entries[starts]])
            yield from zip(
                search_ids[starts[hits]], entries[starts[hits]], scores[hits]
            )

            skip_mask = (1 << pivots + aligned)[group_ids] - 1
            num_skipped = np.bitwise_count(self._run_members[runs] & skip_mask)
            cursors = np.maximum(cursors, self._run_bounds[runs] + num_skipped)
            is_active = cursors < self._run_bounds[runs + 1]
            search_ids = search_ids[is_active]
            runs = runs[is_active]
            cursors = cursors[is_active]

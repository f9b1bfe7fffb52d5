"""Trie-based similarity join over a bounded number of sets, run within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from blotter.llm.arrays import bounds_to_run_ids

_UINT64_ONE = np.uint64(1)


class OrderedSets:
    """Token sets, each sorted ascending; set ``i`` is ``tokens[bounds[i]:bounds[i + 1]]``.

    ``sizes`` holds the full set sizes, including tokens omitted because no other set contains them.
    """

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray, sizes: np.ndarray):
        self._vocabulary, ranks = np.unique(tokens, return_inverse=True)
        self._paths = [ranks[start:end] for start, end in pairwise(bounds)]
        self._lengths = np.diff(bounds)
        self._sizes = sizes
        self._bits = self._bitmaps(bounds_to_run_ids(bounds), ranks, len(sizes))
        cumulative_counts = np.bitwise_count(self._bits).cumsum(axis=1, dtype=np.int32)
        self._after_word = cumulative_counts[:, -1:] - cumulative_counts

    def join(
        self,
        build_rows: np.ndarray,
        probe_rows: np.ndarray,
        percent: int,
        first_tokens: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield build-side sets with the probes whose Jaccard similarity is at least ``percent``.

        The build-side sets form a path-compressed trie. Probes traverse it together, each tracking
        its running overlap, so a shared prefix is compared once for its whole subtree. A probe is
        pruned when the remaining tokens cannot reach the threshold, and subtrees with no active
        probes are skipped. Only pairs whose first common token is in ``first_tokens`` are reported.
        """
        first_token_mask = self._bitmaps(
            0, np.searchsorted(self._vocabulary, first_tokens), 1
        )[0]
        leaves = np.array(
            sorted(build_rows, key=lambda i: self._paths[i].astype(">u4").tobytes())
        )
        prefix_lengths = np.array(
            [self._common_prefix(a, b) for a, b in pairwise(leaves)], np.int64
        )
        stack = [(0, len(leaves), 0, probe_rows, np.zeros(len(probe_rows), np.int64))]
        while stack:
            low, high, parent_depth, active, overlap = stack.pop()
            subtree = leaves[low:high]
            path = self._paths[leaves[low]]
            depth = prefix_lengths[low : high - 1].min(initial=len(path))
            remaining = self._lengths[subtree].max() - depth
            if depth > parent_depth:
                edge_overlap, probe_remaining = self._follow(
                    subtree[0], path[parent_depth:depth], active
                )
                overlap, remaining = overlap + edge_overlap, np.minimum(
                    remaining, probe_remaining
                )
            min_size_sum = self._sizes[subtree].min() + self._sizes[active]
            is_candidate = (100 + percent) * (
                overlap + remaining
            ) >= percent * min_size_sum
            active, overlap = active[is_candidate], overlap[is_candidate]
            if not len(active):
                continue
            if len(subtree) == 1:
                yield subtree[0], active[
                    self._first_meet_in(subtree[0], active, first_token_mask)
                ]
                continue
            split_points = (
                low + 1 + np.flatnonzero(prefix_lengths[low : high - 1] == depth)
            )
            stack += [
                (a, b, depth, active, overlap)
                for a, b in pairwise([low, *split_points, high])
            ]

    def _bitmaps(
        self, rows: np.ndarray | int, ranks: np.ndarray, num_rows: int
    ) -> np.ndarray:
        num_words = len(self._vocabulary) // 64 + 1
        bits = np.zeros(num_rows * num_words, np.uint64)
        np.bitwise_or.at(
            bits,
            rows * num_words + (ranks >> 6),
            _UINT64_ONE << (ranks & 63).astype(np.uint64),
        )
        return bits.reshape(num_rows, num_words)

    def _common_prefix(self, a: int, b: int) -> int:
        length = min(self._lengths[a], self._lengths[b])
        mismatches = self._paths[a][:length] != self._paths[b][:length]
        return mismatches.argmax() if mismatches.any() else length

    def _follow(
        self, leaf: int, edge: np.ndarray, probe_rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each probe's overlap with a trie edge and its token count after that edge."""
        (first_word, first_bit), (last_word, last_bit) = divmod(
            int(edge[0]), 64
        ), divmod(int(edge[-1]), 64)
        last_word_mask = np.uint64(2 ** (last_bit + 1) - 1)
        edge_bits = self._bits[leaf, first_word : last_word + 1].copy()
        edge_bits[0] &= ~np.uint64(2**first_bit - 1)
        edge_bits[-1] &= last_word_mask
        probe_bits = self._bits[probe_rows, first_word : last_word + 1]
        remaining = self._after_word[probe_rows, last_word] + np.bitwise_count(
            probe_bits[:, -1] & ~last_word_mask
        )
        return (
            np.bitwise_count(probe_bits & edge_bits).sum(axis=1, dtype=np.int64),
            remaining,
        )

    def _first_meet_in(
        self, leaf: int, probe_rows: np.ndarray, token_mask: np.ndarray
    ) -> np.ndarray:
        intersection = self._bits[probe_rows] & self._bits[leaf]
        first_word = (intersection != 0).argmax(axis=1)
        bits = intersection[np.arange(len(probe_rows)), first_word]
        return bits & -bits & token_mask[first_word] != 0

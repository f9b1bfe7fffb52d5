"""Sequence packing for training, using bounded-space best fit (Csirik and Johnson, 2001).

Pieces are hash-partitioned into lanes that are packed in parallel. Each lane keeps a bounded number
of sequences open, puts each piece in the tightest fit, and closes the fullest to make room.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import settings
from blotter.llm.arrays import Batches, concat_ranges, group_sorted_batches
from blotter.llm.documents import select_texts
from blotter.llm.tokenizing import broadcast_encoder, ids_to_binary_array
from blotter.llm.words import split_into_chunks
from blotter.storage import materialize

_PIECE_KEYS = ["doc_id", "piece"]


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``piece`` is zero-based. Only documents longer than ``capacity`` tokens are split, and only the
    first piece may be shorter than ``capacity``. ``ids`` is a binary column of little-endian uint32
    token IDs. ``end_id`` is appended to every document, so a null or empty text yields one
    single-token piece. See :mod:`blotter.llm.documents` for other edge cases.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one id")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    return select_texts(docs).mapInArrow(
        partial(_tokenize_and_split, encoder=encoder, end_id=end_id, capacity=capacity),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    open_bins: int = 1024,
    lane_pieces: int = 16_384,
) -> DataFrame:
    """Assign each row from :func:`tokenize_into_pieces` a ``sequence_id`` and an ``offset``.

    Pieces are contiguous within a sequence. Only ``doc_id``, ``piece`` and ``length`` are read.
    Other columns are joined back, and any existing ``sequence_id`` or ``offset`` is replaced. The
    result does not depend on how the input is partitioned.

    Each lane processes its pieces in rounds sorted by descending length, so that short pieces
    arrive while the sequences that long pieces left partly filled are still open.
    """
    if open_bins < 1:
        raise ValueError("at least one sequence must be open")
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    num_pieces = pieces.count()
    num_lanes = max(1, math.ceil(num_pieces / lane_pieces))
    num_rounds = max(1, math.ceil(num_pieces / num_lanes / (2 * open_bins)))
    num_partitions = min(
        num_lanes, settings.get_shuffle_partitions(pieces.sparkSession)
    )
    round_id = F.expr(f"pmod(xxhash64(piece, doc_id), {num_rounds})")
    assignments = (
        pieces.selectExpr(
            *_PIECE_KEYS,
            "length",
            f"pmod(xxhash64(doc_id, piece), {num_lanes}) AS lane",
        )
        .repartitionById(num_partitions, F.expr(f"int(lane % {num_partitions})"))
        .sortWithinPartitions("lane", round_id, F.desc("length"), *_PIECE_KEYS)
        .mapInArrow(
            partial(
                _pack_lanes, lanes=num_lanes, capacity=capacity, open_bins=open_bins
            ),
            "doc_id long, piece int, sequence_id long, offset long",
        )
    )
    return pieces.join(assignments, _PIECE_KEYS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


class OpenBins:
    """Best-fit bin packer that keeps at most ``limit`` bins open.

    A bitset tracks free space: bit ``n`` is set if an open bin has exactly ``n`` free slots.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._by_space: dict[int, list[int]] = defaultdict(list)
        self._spaces = self._open = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin, and return the bin ID and the piece's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} ids cannot go in a sequence of {self._capacity}"
            )
        if self._spaces >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            if self._open == self._limit:
                self._take_tightest(0)
            bin_id, free_space = self._started, self._capacity
            self._started += 1
        if free_space > length:
            self._by_space[free_space - length].append(bin_id)
            self._spaces |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take_tightest(self, min_space: int) -> tuple[int, int]:
        candidate_bits = self._spaces >> min_space
        free_space = min_space + (candidate_bits & -candidate_bits).bit_length() - 1
        bin_id = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bin_id, free_space


def _tokenize_and_split(
    batches: Batches, encoder: Broadcast, end_id: int, capacity: int
) -> Batches:
    for chunk in split_into_chunks(batches):
        token_ids, bounds = encoder.value.encode(chunk["text"], end_id)
        doc_lengths = np.diff(bounds)
        piece_counts = -(-doc_lengths // capacity)
        piece_indices = concat_ranges(0, piece_counts)
        ends = (
            np.repeat(doc_lengths - (piece_counts - 1) * capacity, piece_counts)
            + piece_indices * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": np.repeat(chunk["doc_id"].to_numpy(), piece_counts),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": ids_to_binary_array(
                    token_ids, np.append(0, np.repeat(bounds[:-1], piece_counts) + ends)
                ),
            }
        )


def _pack_lanes(batches: Batches, lanes: int, capacity: int, open_bins: int) -> Batches:
    for lane_batches in group_sorted_batches(batches, "lane"):
        bins = OpenBins(capacity, open_bins)
        for batch in lane_batches:
            lengths = batch["length"].to_numpy().tolist()
            bin_ids, offsets = np.array([bins.place(length) for length in lengths]).T
            sequence_ids = bin_ids * lanes + batch["lane"].to_numpy()
            key_columns = {name: batch[name] for name in _PIECE_KEYS}
            yield pa.record_batch(
                {**key_columns, "sequence_id": sequence_ids, "offset": offsets}
            )

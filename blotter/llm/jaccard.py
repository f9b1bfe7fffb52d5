"""Exact Jaccard similarity self-join on word shingles, using prefix filtering and tries.

1. Order all shingles by document frequency, rarest first. Prune documents with too many unique
   shingles to reach the similarity threshold.
2. Group documents with the same size and shared shingles into an equivalence class, so that each
   class is joined only once.
3. Apply prefix filtering: similar sets share a token in a short prefix of that order. Each token's
   blocking key (``home``) is the smallest class ID with that token in its prefix, and each class
   is assigned to the few blocks of its prefix tokens.
4. Join the classes in each block through a trie, first splitting skewed blocks into tiles. A pair
   is counted only in the block of its first common token, and therefore exactly once.
5. Emit link counts and spanning star graphs from each tile instead of all pairs, then merge the
   stars into connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import settings
from blotter.llm.arrays import (
    Batches,
    lengths_to_bounds,
    to_list_array,
    factorize_keys,
    bounds_to_run_ids,
    concat_ranges,
    mix64,
    sorted_distinct,
    group_sorted_batches,
)
from blotter.llm.census import (
    NAME_BITS,
    SMALL_BATCHES,
    ChunkWindows,
    buckets_for,
    read_shared_windows,
    find_shared_windows,
)
from blotter.llm.documents import select_texts
from blotter.llm.set_trie import OrderedSets
from blotter.llm.words import (
    ASCII_LOWER,
    TokenizedTexts,
    split_into_chunks,
    window_hashes,
)
from blotter.operators.components import connected_components
from blotter.operators.skew import join_summary
from blotter.storage import materialize

# Minimum token load charged per set, which also bounds the number of sets in a trie.
_MIN_TILE_LOAD = 256
# Split a block across tasks once each of its partitions can hold this many sets.
_MIN_TILE_SETS = 100
# Give each document without tokens its own class to avoid a hot key.
_CLASS_KEY_SQL = """if(size(tokens) = 0, binary(string(doc_id)),
    unhex(sha2(concat(n_shingles, string(tokens)), 256)))"""
_TILE_KEYS = ("home", "stored_part", "probe_part")


def similarity_join(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    count_links: bool = True,
    trie_tokens: int = 131_072,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    ``percent``. ``component_id`` is the smallest ID in the connected component, and ``n_links``
    counts direct neighbours. Text is split on ASCII whitespace, with A to Z lowercased. A text with
    fewer than ``shingle_words`` words is one shingle; a null or blank text has no shingles or
    links. See :mod:`blotter.llm.documents` for other edge cases. ``trie_tokens`` bounds memory per
    task and does not affect the result.

    Counting all links takes quadratic time within a cluster of distinct near-duplicates, although
    the work is spread across all tasks; exact duplicates add no cost. If ``count_links`` is false,
    ``n_links`` is omitted and documents already known to share a component are not compared.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "percent runs from 1 to 100, and a shingle has at least one word"
        )
    texts = select_texts(docs)
    shared_shingles, _ = find_shared_windows(
        texts.sortWithinPartitions("doc_id"),
        partial(_extract_shingles, width=shingle_words),
        buckets_for(texts),
    )
    token_sets = shared_shingles.mapInArrow(
        partial(_build_ordered_sets, percent=percent),
        "doc_id long, n_shingles long, tokens array<long>",
    )
    with settings.overridden(docs.sparkSession, SMALL_BATCHES):
        token_sets = materialize(
            token_sets.withColumn("class_key", F.expr(_CLASS_KEY_SQL))
        )
    candidates = token_sets.filter("size(tokens) > 0")
    classes = materialize(
        candidates.groupBy("class_key", "n_shingles").agg(
            F.min("doc_id").alias("class_id"),
            F.count("*").alias("members"),
            F.first("tokens").alias("tokens"),
        )
    )
    tiled_join = _TiledJoin(classes, percent, trie_tokens)
    blocks = _visits(classes, percent)
    with settings.overridden(docs.sparkSession, SMALL_BATCHES):
        stars = (
            tiled_join.all_links(blocks)
            if count_links
            else tiled_join.connecting_links(blocks)
        )
    linked_classes = _summarise_linked_classes(classes, stars, percent)
    joined = join_summary(
        token_sets.drop("tokens"), linked_classes, "class_key", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0L) AS n_links",
    )
    return joined if count_links else joined.drop("n_links")


def _extract_shingles(batches: Batches, width: int) -> Iterator[ChunkWindows]:
    """Yield each document's distinct shingle hashes, one per position."""
    for chunk in split_into_chunks(batches):
        words = TokenizedTexts(chunk["text"], ASCII_LOWER)
        word_counts = np.diff(words.bounds)
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        doc_indices = bounds_to_run_ids(lengths_to_bounds(shingle_counts))
        starts = concat_ranges(words.bounds[:-1], shingle_counts)
        hashes = window_hashes(
            words.hashes(), starts, np.minimum(word_counts, width)[doc_indices]
        )
        distinct = np.sort(factorize_keys([hashes ^ mix64(doc_indices)])[1])
        bounds = np.searchsorted(distinct, lengths_to_bounds(shingle_counts))
        yield ChunkWindows(
            chunk["doc_id"].to_numpy(),
            bounds,
            np.arange(bounds[-1]),
            [hashes[distinct]],
        )


def _build_ordered_sets(batches: Batches, percent: int) -> Batches:
    """Encode each document's shared shingles as tokens sorted by ascending document frequency.

    Documents with too few shared shingles to reach the threshold get an empty token list.
    """
    for shared in read_shared_windows(batches):
        sizes = np.diff(shared.bounds)
        shared_counts = np.diff(np.searchsorted(shared.places, shared.bounds))
        is_candidate = 100 * shared_counts >= percent * sizes
        doc_freq = np.minimum(shared.documents, 2 ** (63 - NAME_BITS) - 1)
        tokens = (doc_freq << NAME_BITS | shared.names)[
            np.repeat(is_candidate, shared_counts)
        ]
        bounds = lengths_to_bounds(shared_counts * is_candidate)
        for doc_index in np.flatnonzero(is_candidate):
            tokens[bounds[doc_index] : bounds[doc_index + 1]].sort()
        yield pa.record_batch(
            {
                "doc_id": shared.doc_ids,
                "n_shingles": sizes,
                "tokens": to_list_array(bounds, tokens),
            }
        )


def _visits(classes: DataFrame, percent: int) -> DataFrame:
    """Return one row per class and block (``home``), with its ``load`` and prefix tokens there."""
    prefix_sql = f"slice(tokens, 1, int(size(tokens) - ({percent} * n_shingles + 99) DIV 100 + 1))"
    prefixes = classes.selectExpr(
        "class_id",
        f"greatest(size(tokens), {_MIN_TILE_LOAD}) AS load",
        f"{prefix_sql} AS prefix",
    ).selectExpr("class_id", "load", "explode(prefix) AS token")
    block_keys = prefixes.groupBy("token").agg(
        F.min("class_id").alias("home"), F.count("*").alias("n")
    )
    return materialize(
        join_summary(prefixes, block_keys.filter("n > 1").drop("n"), "token")
        .groupBy("class_id", "load", "home")
        .agg(F.collect_list("token").alias("home_tokens"))
    )


@dataclass(frozen=True)
class _TiledJoin:
    """Partitions each block and distributes the pairs of partitions (*tiles*) across join tasks.

    Results are star graphs: a ``class_id``, its ``root``, and its ``links`` count within the tile.
    """

    classes: DataFrame
    percent: int
    trie_tokens: int

    def all_links(self, blocks: DataFrame) -> DataFrame:
        """Join each partition of a block with itself and every other partition of that block."""
        return self._join(self._paired(blocks.withColumn("settled", F.lit(False))))

    def connecting_links(self, blocks: DataFrame) -> DataFrame:
        """Find enough links to build the components, in linear time for a near-duplicate cluster.

        The first pass compares each class only within two random partitions, which almost fully
        connects a cluster. The largest component of each block is then marked ``settled``, and
        only the remaining classes are compared against the whole block.
        """
        sized_blocks = join_summary(
            blocks, blocks.groupBy("home").agg(self._parts("true", "parts")), "home"
        )
        random_parts_sql = "array(pmod(xxhash64(class_id, 1), parts), pmod(xxhash64(class_id, 2), parts))"
        assignments = sized_blocks.withColumn(
            "part", F.expr(f"explode(array_distinct({random_parts_sql}))")
        )
        stars = self._join(assignments.withColumn("other", F.col("part")))
        skewed_blocks = sized_blocks.filter("parts > 1").drop("parts")
        if skewed_blocks.isEmpty():
            return stars
        with_components = materialize(
            skewed_blocks.join(_merge_stars(stars), "class_id", "left")
        )
        largest_components = (
            with_components.groupBy("home", "smallest")
            .agg(F.count("smallest").alias("size"))
            .groupBy("home")
            .agg(F.max_by("smallest", "size").alias("largest"))
        )
        flagged_blocks = join_summary(
            with_components, largest_components, "home"
        ).selectExpr(*blocks.columns, "coalesce(smallest = largest, false) AS settled")
        return stars.union(self._join(self._paired(flagged_blocks)))

    @property
    def _tasks(self) -> int:
        return settings.get_shuffle_partitions(self.classes.sparkSession)

    def _parts(self, condition: str, alias: str) -> Column:
        """Return an aggregate for the number of partitions needed by rows matching ``condition``.

        Uses enough partitions for each to fit in a trie and, for a skewed block, enough to give
        every task a tile.
        """
        num_sets = f"count_if({condition})"
        total_load = f"sum(if({condition}, load, 0))"
        parts_for_parallelism = (
            f"least({num_sets} DIV {_MIN_TILE_SETS}, {math.isqrt(2 * self._tasks)})"
        )
        parts_for_memory = f"ceil({total_load} / {self.trie_tokens})"
        return F.expr(
            f"least({num_sets}, greatest({parts_for_memory}, {parts_for_parallelism})) AS {alias}"
        )

    def _paired(self, blocks: DataFrame) -> DataFrame:
        """Assign each row a ``part`` and replicate it for every ``other`` partition it must join.

        Settled partitions are numbered last.
        """
        part_counts = self._parts("NOT settled", "open"), self._parts("settled", "shut")
        part_sql = (
            "if(settled, open, 0) + pmod(xxhash64(class_id), if(settled, shut, open))"
        )
        return (
            join_summary(
                blocks,
                blocks.groupBy("home").agg(*part_counts).filter("open > 0"),
                "home",
            )
            .withColumn("part", F.expr(part_sql))
            .withColumn(
                "other",
                F.expr("explode(sequence(0L, open + if(settled, 0, shut) - 1))"),
            )
        )

    def _join(self, assignments: DataFrame) -> DataFrame:
        tile_exprs = (
            "least(part, other) AS stored_part",
            "greatest(part, other) AS probe_part",
        )
        # Assign the tiles of a block to consecutive tasks.
        tile_index_sql = (
            "hash(home) + probe_part * (probe_part + 1) DIV 2 + stored_part"
        )
        return materialize(
            assignments.selectExpr(
                "class_id", "home", "home_tokens", "part", *tile_exprs
            )
            .join(self.classes.drop("class_key"), "class_id")
            .repartitionById(
                self._tasks, F.expr(f"int(pmod({tile_index_sql}, {self._tasks}))")
            )
            .sortWithinPartitions(*_TILE_KEYS)
            .mapInArrow(
                partial(_join_tiles, percent=self.percent),
                "class_id long, root long, links long",
            )
        )


def _join_tiles(batches: Batches, percent: int) -> Batches:
    for group in group_sorted_batches(batches, *_TILE_KEYS):
        tile = pa.concat_batches(list(group))
        part_ids = tile["part"].to_numpy()
        build_rows = np.flatnonzero(part_ids == tile["stored_part"][0].as_py())
        probe_rows = np.flatnonzero(part_ids == tile["probe_part"][0].as_py())
        if len(build_rows) and len(probe_rows):
            yield _join_tile(tile, build_rows, probe_rows, percent)


def _join_tile(
    tile: pa.RecordBatch, build_rows: np.ndarray, probe_rows: np.ndarray, percent: int
) -> pa.RecordBatch:
    """Return each linked class in a tile with its star root and number of linked documents."""
    class_ids = tile["class_id"].to_numpy()
    class_sizes = tile["members"].to_numpy()
    token_sets = OrderedSets(
        tile["tokens"].flatten().to_numpy(),
        lengths_to_bounds(tile["tokens"].value_lengths().to_numpy()),
        tile["n_shingles"].to_numpy(),
    )
    block_tokens = sorted_distinct(tile["home_tokens"].flatten().to_numpy())
    roots = class_ids.copy()
    link_counts = np.zeros(len(class_ids), np.int64)
    for leaf, matches in token_sets.join(build_rows, probe_rows, percent, block_tokens):
        if build_rows[0] == probe_rows[0]:
            matches = matches[matches > leaf]
        link_counts[leaf] += class_sizes[matches].sum()
        link_counts[matches] += class_sizes[leaf]
        if (roots[matches] != roots[leaf]).any():
            roots_to_merge = np.append(roots[matches], roots[leaf])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.record_batch(
        {"class_id": class_ids, "root": roots, "links": link_counts}
    ).filter(link_counts > 0)


def _merge_stars(stars: DataFrame) -> DataFrame:
    """Map each ``class_id`` in a star to the ``smallest`` class ID in its connected component."""
    edges = (
        stars.filter("class_id <> root")
        .selectExpr("class_id AS a", "root AS b")
        .distinct()
    )
    nodes = connected_components(edges.withColumn("locality", F.col("b")))
    min_ids = nodes.groupBy("component").agg(F.min("node").alias("smallest"))
    return join_summary(nodes, min_ids, "component").selectExpr(
        "node AS class_id", "smallest"
    )


def _summarise_linked_classes(
    classes: DataFrame, stars: DataFrame, percent: int
) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for classes whose members have at least one link."""
    # Members of a class share exactly the class's tokens, which may fall short of the threshold.
    members_match_sql = f"{100 + percent}L * size(tokens) >= {2 * percent} * n_shingles"
    return (
        classes.selectExpr(
            "class_key",
            "class_id",
            f"if({members_match_sql}, members - 1, 0) AS within",
        )
        .join(
            stars.groupBy("class_id").agg(F.sum("links").alias("beyond")),
            "class_id",
            "left",
        )
        .join(_merge_stars(stars), "class_id", "left")
        .selectExpr(
            "class_key",
            "coalesce(smallest, class_id) AS component_id",
            "within + coalesce(beyond, 0) AS n_links",
        )
        .filter("n_links > 0")
    )

"""Connected components by randomised contraction.

Based on Bögeholz et al. (In-Database Connected Component Analysis, 2020): each node is merged into
the neighbour with the lowest random priority, the edges are relabelled, and the process repeats on
the contracted graph. This version considers every node reachable within a partition, not just
direct neighbours, so a graph with any locality converges in very few iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import settings
from blotter.functions.shipping import register_pickle_by_value
from blotter.storage import materialize

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, identified by a member node's id.

    ``edges`` needs node ids ``a`` and ``b`` and a sortable ``locality`` column, which is used to
    co-locate nearby edges by range partitioning. Partitions stay balanced even with skewed degrees.
    """
    rows_per_task = settings.get_rows_per_task(edges.sparkSession)
    label_mappings = []
    while True:
        edges = materialize(edges)
        num_partitions = max(1, math.ceil(edges.count() / rows_per_task))
        if num_partitions == 1:
            partitioned = edges.coalesce(1)
        else:
            partitioned = edges.repartitionByRange(num_partitions, "locality", "a", "b")
        local_roots = partitioned.select("a", "b").mapInArrow(
            partial(_contract_edges, seed=len(label_mappings)),
            "node long, root long, priority long",
        )
        labels = local_roots.groupBy("node").agg(
            F.min_by("root", "priority").alias("component")
        )
        label_mappings.append(materialize(labels))
        if num_partitions == 1:
            return reduce(_compose_labels, reversed(label_mappings))
        edges = _relabel_edges(edges, label_mappings[-1])


def union_edges(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest and return the lowest index connected to each index.

    ``roots`` may be modified in place, so use only the returned array afterwards.
    """
    while True:
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
        if not len(a):
            return roots
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        edges.join(labels.toDF("a", "new_a"), "a")
        .join(labels.toDF("b", "new_b"), "b")
        .filter("new_a <> new_b")
        .groupBy(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .agg(F.min("locality").alias("locality"))
    )


def _compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = earlier.join(later.toDF("component", "final"), "component", "left")
    return joined.select("node", F.coalesce("final", "component").alias("component"))


def _contract_edges(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-priority node reachable from it within the partition."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints, axis=1)
    priorities, first_indices, node_indices = np.unique(
        _hash_ids(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes = endpoints.ravel()[first_indices]
    roots = union_edges(np.arange(len(nodes)), *node_indices.reshape(endpoints.shape))
    yield pa.record_batch(
        {"node": nodes, "root": nodes[roots], "priority": priorities[roots]}
    )


def _hash_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash 64-bit ids without collisions, as xor-shifts and odd multipliers are both invertible."""
    hashed = ids.astype(np.uint64)
    for multiplier in np.random.default_rng(seed).integers(
        2**63, size=2, dtype=np.uint64
    ):
        hashed = (hashed ^ (hashed >> np.uint64(32))) * (multiplier | np.uint64(1))
    return hashed.astype(np.int64)

"""Test shard assignment against the optimal contiguous partitioning."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import accumulate, groupby

import pytest

from blotter.llm import sharding
from tests.llm.corpus import documents, generate_near_duplicate_corpus

UNIFORM_TEXTS = {n: "é" * (n % 90) + str(n % 250) for n in range(400)}


def min_max_shard_size(sizes: list[int], num_shards: int) -> int:
    best = prefix_sums = list(accumulate(sizes, initial=0))
    for _ in range(num_shards - 1):
        best = [
            min(max(best[i], total - prefix_sums[i]) for i in range(n + 1))
            for n, total in enumerate(prefix_sums)
        ]
    return best[-1]


@pytest.mark.parametrize(
    "texts, shards, filled",
    [
        (UNIFORM_TEXTS, 7, 7),
        (generate_near_duplicate_corpus(10), 8, 8),
        ({1: None, 2: "", 3: "a"}, 5, 2),
        (UNIFORM_TEXTS, 1, 1),
    ],
    ids=["even groups", "one huge group", "fewer groups than shards", "one shard"],
)
def test_sharding_minimizes_max_shard_size(spark, monkeypatch, texts, shards, filled):
    monkeypatch.setattr(sharding, "_PAGE_BYTES", 1000)
    rows = (
        sharding.shard_documents(documents(spark, texts), shards)
        .sort("shard", "slot")
        .collect()
    )
    text_bytes = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected_order = sorted(
        text_bytes,
        key=lambda doc_id: (hashlib.sha256(text_bytes[doc_id]).digest(), doc_id),
    )
    assert [(row.doc_id, row.size) for row in rows] == [
        (n, len(text_bytes[n]) + 1) for n in expected_order
    ]

    shard_sizes, next_slot = Counter(), Counter()
    for row in rows:
        assert row.slot == next_slot[row.shard] and 0 <= row.shard < shards
        shard_sizes[row.shard] += row.size
        next_slot[row.shard] += 1
    groups = [
        list(group) for _, group in groupby(rows, lambda row: text_bytes[row.doc_id])
    ]
    assert all(group[0].shard == group[-1].shard for group in groups)
    group_sizes = [sum(row.size for row in group) for group in groups]
    assert (max(shard_sizes.values()), len(shard_sizes)) == (
        min_max_shard_size(group_sizes, shards),
        filled,
    )

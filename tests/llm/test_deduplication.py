"""Test exact, near-duplicate and substring deduplication against brute-force references."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import blocks, census, words
from blotter.llm.arrays import lengths_to_bounds
from blotter.llm.exact_dedup import find_exact_duplicates
from blotter.llm.jaccard import similarity_join
from blotter.llm.set_trie import OrderedSets
from blotter.llm.substrings import find_longest_repeats, remove_duplicate_substrings
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_near_duplicate_corpus, split_words


@pytest.fixture
def many_chunks_and_hops(monkeypatch):
    """Lower size limits so a small corpus needs many chunks and shuffle stages, like a large one."""
    monkeypatch.setattr(words, "CHUNK_BYTES", 5000)
    monkeypatch.setattr(blocks, "FAN_OUT", 3)
    monkeypatch.setattr(blocks, "BUCKETS_PER_PLACE", 2)
    monkeypatch.setattr(blocks, "PART_RECORDS", 50)


@settings(deadline=None)
@given(st.lists(st.text("ab é\t\n\x00語", max_size=30), max_size=6))
def test_words_are_split_and_hashed_bytewise(texts):
    tokenized = words.TokenizedTexts(pa.array(["skipped", *texts])[1:], words.VERBATIM)
    expected = [word for text in texts for word in split_words(text)]
    assert tokenized.strings().to_pylist() == expected
    assert np.diff(tokenized.bounds).tolist() == [
        len(split_words(text)) for text in texts
    ]
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_exact_dedup_groups_only_identical_texts(spark):
    texts = generate_near_duplicate_corpus(1)
    # These end at, just before and just after a hash digit boundary, or differ in their last byte.
    edge_cases = [
        "é" * 128,
        "é" * 128,
        "é" * 128 + "\x00",
        "é" * 127 + "è",
        "x" * 69_999 + "y",
    ]
    texts |= dict(enumerate(edge_cases, 10_000))
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text or ""].append(doc_id)
    expected = [
        (i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids
    ]
    assert_same_rows(find_exact_duplicates(documents(spark, texts)), expected)


def meets_jaccard_threshold(a: set, b: set, percent: int) -> bool:
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.sampled_from([1, 30]),
    st.integers(1, 100),
)
def test_trie_join_matches_brute_force(sets, scale, percent):
    sets = [{scale * token + n for token in s for n in range(scale)} for s in sets]
    tokens = np.concatenate([sorted(s) for s in sets])
    sizes = np.array([*map(len, sets)])
    set_ids = np.arange(len(sets))
    joined = OrderedSets(tokens, lengths_to_bounds(sizes), sizes).join(
        set_ids, set_ids, percent, tokens
    )
    actual = sorted((a, b) for a, matches in joined for b in matches)
    pairs = product(set_ids, set_ids)
    assert actual == [
        (a, b) for a, b in pairs if meets_jaccard_threshold(sets[a], sets[b], percent)
    ]


def brute_force_jaccard_join(texts: dict, percent: int, width: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = tuple(word.encode().lower() for word in split_words(text))
        num_shingles = max(len(tokens) - width + 1, bool(tokens))
        shingles[doc_id] = {tokens[i : i + width] for i in range(num_shingles)}
    component, degree = {doc_id: doc_id for doc_id in texts}, dict.fromkeys(texts, 0)
    for a, b in combinations(texts, 2):
        if meets_jaccard_threshold(shingles[a], shingles[b], percent):
            degree[a], degree[b] = degree[a] + 1, degree[b] + 1
            low, high = sorted([component[a], component[b]])
            component = {
                node: low if root == high else root for node, root in component.items()
            }
    return [
        (node, len(shingles[node]), component[node], degree[node]) for node in texts
    ]


def test_similarity_join_finds_each_pair_exactly_once(spark):
    texts = generate_near_duplicate_corpus(2)
    # Add pairs exactly at the similarity threshold and just below it.
    texts |= {10_000 + n: " ".join(f"w{i}" for i in range(n)) for n in (7, 8, 9)}
    assert_same_rows(
        similarity_join(documents(spark, texts)), brute_force_jaccard_join(texts, 80, 5)
    )


def test_similarity_join_matches_brute_force_with_small_tiles(
    spark, many_chunks_and_hops, tiny_tasks
):
    texts = generate_near_duplicate_corpus(3)
    joined_df = similarity_join(
        documents(spark, texts), 60, shingle_words=3, trie_tokens=2000
    )
    assert_same_rows(joined_df, brute_force_jaccard_join(texts, 60, 3))


@pytest.mark.parametrize("percent", [50, 80])
def test_connected_components_are_unchanged_without_link_counts(spark, percent):
    texts = generate_near_duplicate_corpus(5)
    joined_df = similarity_join(
        documents(spark, texts), percent, count_links=False, trie_tokens=600
    )
    assert_same_rows(
        joined_df, [row[:3] for row in brute_force_jaccard_join(texts, percent, 5)]
    )


def brute_force_removal(texts: dict, window: int) -> list[tuple]:
    seen, expected = set(), []
    for doc_id in sorted(texts):
        tokens = tuple(split_words(texts[doc_id]))
        ngrams = [tokens[i : i + window] for i in range(len(tokens) - window + 1)]
        removed = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        seen.update(ngrams)
        cleaned_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )
        expected.append((doc_id, len(tokens), len(removed), cleaned_text))
    return expected


@pytest.mark.parametrize("window", [2, 13])
def test_duplicate_substrings_are_kept_only_in_first_document(
    spark, many_chunks_and_hops, window
):
    texts = generate_near_duplicate_corpus(4)
    cleaned_df = remove_duplicate_substrings(documents(spark, texts), window).drop(
        "removed"
    )
    assert_same_rows(cleaned_df, brute_force_removal(texts, window))


def test_passage_in_every_document_is_counted_across_bucket_parts(spark, monkeypatch):
    monkeypatch.setattr(words, "CHUNK_BYTES", 1)
    monkeypatch.setattr(blocks, "PART_RECORDS", 1)
    passage = " ".join(f"common{n}" for n in range(13))
    texts = {n: f"before{n} {passage} after{n}" for n in range(60)}
    cleaned_df = remove_duplicate_substrings(documents(spark, texts)).drop("removed")
    assert_same_rows(cleaned_df, brute_force_removal(texts, 13))


def test_removed_spans_are_reported_and_never_cross_document_boundaries(spark):
    texts = {1: "a b c", 2: "d e f", 3: "b c d e", 4: "x a b c d e f y a b c"}
    cleaned_df = remove_duplicate_substrings(
        documents(spark, texts).coalesce(1), 3, first_length=1
    )
    spans = [{"start": 1, "length": 6}, {"start": 8, "length": 3}]
    assert_same_rows(cleaned_df.filter("n_removed > 0"), [(4, 11, 9, spans, "x y")])


def test_window_length_doubles_until_no_repeats_remain(spark):
    texts = {n: " ".join(f"w{i}" for i in range(n)) for n in (3, 7, 16, 20)}
    assert_same_rows(
        find_longest_repeats(documents(spark, texts)), [(7, 4), (16, 16), (20, 16)]
    )


def test_thousands_of_buckets_use_one_shuffle_and_are_read_separately(spark):
    def to_records(batches):
        for batch in batches:
            yield np.stack([batch["id"].to_numpy() % 5000, batch["id"].to_numpy()])

    def summarize_buckets(batches):
        stats = [
            (bucket[0].min(), bucket[0].max(), bucket[1].sum())
            for bucket in read_buckets(batches)
        ]
        if stats:
            yield pa.record_batch(list(np.array(stats).T), ["low", "high", "total"])

    read_buckets = blocks.read_buckets
    shuffled_df = blocks.shuffle_records(spark.range(10_000), to_records, 5000)
    assert (
        shuffled_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    stats_df = shuffled_df.mapInArrow(
        summarize_buckets, "low long, high long, total long"
    )
    assert_same_rows(stats_df, [(n, n, 2 * n + 5000) for n in range(5000)])


def test_find_shared_windows_limits_arrow_batch_size(spark):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 3 * 2**20:
                raise MemoryError(f"{batch.nbytes} bytes in one batch")
        return []

    texts_df = spark.range(0, 200, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 10000) AS text"
    )
    result_df, any_shared = census.find_shared_windows(texts_df, check_batch_sizes, 8)
    assert result_df.isEmpty() and not any_shared


def test_substring_dedup_with_thousands_of_buckets_needs_no_extra_shuffle(
    spark, monkeypatch
):
    original_checkpointed = census.checkpointed
    map_in_arrow_counts = []

    def spy_checkpointed(df):
        map_in_arrow_counts.append(
            df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")
        )
        return original_checkpointed(df)

    monkeypatch.setattr(census, "checkpointed", spy_checkpointed)
    monkeypatch.setattr("blotter.llm.substrings.buckets_for", lambda texts: 2400)
    texts = generate_near_duplicate_corpus(4)
    cleaned_df = remove_duplicate_substrings(documents(spark, texts)).drop("removed")
    assert_same_rows(cleaned_df, brute_force_removal(texts, 13))
    assert map_in_arrow_counts == [2, 2, 2]

"""Test encoding, token files and sequence packing against the reference tokenizer."""

from __future__ import annotations

import io
import random
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from blotter.llm import tokenizing
from blotter.llm.elias_fano import EliasFano
from blotter.llm.packing import (
    OpenBins,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from blotter.llm.token_files import TokenFile, read_token_files, write_token_files
from blotter.llm.tokenizing import Encoder, resolve_tokenizer_path
from blotter.settings import overridden
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_near_duplicate_corpus

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [*"aZ9 \n\t\r.,!?;:'é×÷İΣß語😀́\u0085  　", "'s", "<|endoftext|>"]


def reference_token_ids(
    tokenizer: Tokenizer, text: str | None, end_id: int
) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def assert_matches_reference_encoding(encoder: Encoder, texts: list[str]) -> None:
    ids, bounds = encoder.encode(pa.array(texts, pa.string()), 7)
    actual = [ids[start:end].tolist() for start, end in pairwise(bounds)]
    assert actual == [reference_token_ids(encoder.tokenizer, text, 7) for text in texts]


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE])
def encoder(request):
    return Encoder(Path(resolve_tokenizer_path(request.param)).read_text("utf-8"))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), max_size=4
    )
)
def test_per_word_encoding_matches_reference(encoder, texts):
    assert_matches_reference_encoding(encoder, texts)


def test_encoding_matches_reference_when_cache_is_full(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 100)
    for text in EDGE_CASE_TEXTS:
        assert_matches_reference_encoding(encoder, [text or "", "one two"])


def test_split_sensitive_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_matches_reference_encoding(
        Encoder(tokenizer.to_str()), ["One, two.\nThree!"]
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), min_size=1),
    st.integers(1, 300),
)
def test_elias_fano_round_trips_with_random_access(values, repeats):
    values = np.repeat(np.array(sorted(values), np.uint64), repeats)
    stream = io.BytesIO()
    EliasFano.encode(values).write(stream)
    indices = np.random.default_rng(0).permutation(len(values))
    assert (
        EliasFano.read(io.BytesIO(stream.getvalue())).values_at(indices)
        == values[indices]
    ).all()


def test_elias_fano_size_is_near_optimal():
    offsets = np.random.default_rng(0).integers(1, 2000, 50_000).cumsum()
    stream = io.BytesIO()
    EliasFano.encode(offsets).write(stream)
    assert 8 * stream.tell() / len(offsets) < 2.2 + np.log2(offsets[-1] / len(offsets))


@pytest.mark.parametrize("end_id, width", [(1, "<u2"), (70_000, "<u4")])
def test_token_files_store_all_ids_in_document_order(spark, tmp_path, end_id, width):
    texts = generate_near_duplicate_corpus(5, families=5)
    path = tmp_path / "token files"
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE))
    ids = [
        np.array(reference_token_ids(tokenizer, texts[doc_id], end_id), "<u4")
        for doc_id in sorted(texts)
    ]
    write_args = (
        documents(spark, texts),
        str(path),
        resolve_tokenizer_path(WORD_BPE),
        end_id,
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        file_names = sorted(
            row.name for row in write_token_files(*write_args).collect()
        )
    # Simulate a partial file left behind by a lost executor.
    (path / "part-000000-lost.bin").write_bytes(b"half")

    starts = accumulate(map(len, ids), initial=0)
    lengths = map(len, ids)
    expected = zip(
        sorted(texts), starts, lengths, (token_ids.tobytes() for token_ids in ids)
    )
    assert_same_rows(read_token_files(spark, str(path)), expected)
    stored_ids = [np.fromfile(path / f"{name}.bin", width) for name in file_names]
    assert len(stored_ids) > 1 and np.array_equal(
        np.concatenate(stored_ids), np.concatenate(ids)
    )
    assert np.array_equal(TokenFile(path.as_uri(), file_names[0])[3], ids[3])
    with pytest.raises(FileExistsError):
        write_token_files(*write_args)


@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_bin_packing_uses_best_fit_and_closes_fullest_bin(lengths, max_open_bins):
    bins, free_spaces, used_by_bin = OpenBins(20, max_open_bins), [], defaultdict(int)
    for length in lengths:
        best_fit = min((space for space in free_spaces if space >= length), default=20)
        if best_fit < 20 or len(free_spaces) == max_open_bins:
            free_spaces.remove(best_fit if best_fit < 20 else min(free_spaces))
        free_spaces += [best_fit - length] * (best_fit > length)
        bin_id, offset = bins.place(length)
        assert offset == 20 - best_fit == used_by_bin[bin_id]
        used_by_bin[bin_id] += length


def test_packing_includes_each_token_once_with_high_utilization(spark):
    rng, capacity = random.Random(6), 128
    sizes = (round(rng.lognormvariate(3.5, 1)) for _ in range(1500))
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *(" word" * size for size in (127, 128, 255, *sizes))]
        )
    )
    pieces_df = tokenize_into_pieces(
        documents(spark, texts), resolve_tokenizer_path(BYTE_BPE), 0, capacity
    )
    packed_df = pack_pieces(pieces_df, capacity, open_bins=256, lane_pieces=700)
    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )

    restored = defaultdict(list)
    rows = packed_df.sort("doc_id", "piece").collect()
    for row in rows:
        assert row.start == len(restored[row.doc_id])
        assert row.length == capacity or row.piece == 0
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        restored[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    assert restored == {
        doc_id: reference_token_ids(tokenizer, text, 0)
        for doc_id, text in texts.items()
    }
    lengths = [len(ids) // 4 for ids in sequences.values()]
    assert max(lengths) <= capacity and sum(lengths) == sum(row.length for row in rows)
    assert sum(lengths) > 0.98 * capacity * len(lengths)
    repacked_df = pack_pieces(
        packed_df.repartition(2), capacity, open_bins=256, lane_pieces=700
    )
    assert_same_rows(repacked_df, collect_rows(packed_df))

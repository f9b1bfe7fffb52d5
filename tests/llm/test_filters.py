"""Test toxicity scoring, benchmark decontamination and license detection.

All insults, benchmark items and license notices are synthetic test data.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.arrays import lengths_to_bounds, bounds_to_run_ids
from blotter.llm.bm25 import B, K1, Bm25Index
from blotter.llm.decontamination import find_leaks, split_last_sentence
from blotter.llm.lexicon import NO_MATCH, Lexicon, allowed_edits
from blotter.llm.licenses import LICENSE_TEMPLATES, scan_licenses
from blotter.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.comparing import assert_same_rows, collect_rows
from tests.feeds import create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

BENCHMARK_ITEM_SCHEMA = "item_id long, question string, answer string"


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(
                min(prev_row[j] + (x not in (y, "*")), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.from_regex(r"[ab]{3,13}\*?", fullmatch=True), max_size=4),
    st.lists(
        st.text("abé", min_size=1, max_size=14) | st.text("ab", min_size=4), max_size=20
    ),
)
def test_automaton_matches_reference_edit_distance(terms, words):
    lexicon = Lexicon(terms)
    for word in [*words, *(term[:2] + term[3:].replace("*", "é") for term in terms)]:
        prefixes = [word[:length] for length in range(1, len(word) + 1)]
        match_distances = [
            edits
            for term in terms
            for candidate in (prefixes if term.endswith("*") else [word])
            if term[0] == word[0]
            and (edits := edit_distance(term, candidate)) <= allowed_edits(term)
        ]
        assert lexicon.edits(word) == min(match_distances, default=NO_MATCH)


def test_toxicity_flags_misspelled_abuse_but_not_quotations(spark):
    toxic = [
        "You nitwit.",
        "What a N1TWIT, and a blokhead too",
        "you niitwit",
        "you n!twit",
        "é, you bl**khead",
        "you bl*ckhe@d!",
        "you nitwit!go away",
        'A stray " mark\nand then: nitwit, blockhead. "',
        "fine " * 50_000 + "you nitwit",
    ]
    clean = [
        "The sign read “you nitwit” and was taken down.",
        "They were called a blockhead and left.",
        "> you nitwit\nPlease be polite.",
        "You sank the blockheap.",
        'Do you mind the word "n*twit"?',
        "Are you nit@example.org? Or n! twit?",
        *EDGE_CASE_TEXTS,
    ]
    model = ToxicityModel(["nitwit", "blockhead"], harmless=frozenset({"blockheap"}))
    scores_df = score_toxicity(documents(spark, dict(enumerate(toxic + clean))), model)
    predictions = [row.score >= 0.5 for row in scores_df.sort("doc_id").collect()]
    assert predictions == [True] * len(toxic) + [False] * len(clean)


@pytest.mark.parametrize(
    "term, word", [("oaf", "oaf"), ("nitwit", "nitwit"), ("zorp*", "zorps")]
)
def test_digit_or_symbol_matches_any_single_letter(term, word):
    lexicon = Lexicon([term])
    for i in range(len(term.removesuffix("*"))):
        for mask in "0123456789*@$#" + "!" * (i + 1 < len(word)):
            assert lexicon.edits(word[:i] + mask + word[i + 1 :]) == 1


def test_detects_masked_first_letters_and_masked_short_terms(spark):
    # These obfuscated insults and their benign look-alikes are synthetic test data.
    toxic = [
        "1diot",
        "$tupid",
        "sc*m",
        "scu*",
        "!diot",
        "**$tupid**",
        "5cum!!!",
        "1d10t",
        "s***id",
    ]
    toxic += ["1diots", "$" * 500 + "tupid" + "#" * 500]
    clean = [
        "scam",
        "adiot",
        "2024",
        "****",
        "$100",
        "100m",
        "10um",
        "id123",
        "**id**!",
        "scu!",
    ]
    texts = dict(enumerate(f"you {word}" for word in toxic + clean))
    scores_df = score_toxicity(
        documents(spark, texts), ToxicityModel(["idiot", "scum", "stupid"])
    )
    predictions = [
        (row.score >= 0.5, row.n_misspelt) for row in scores_df.sort("doc_id").collect()
    ]
    assert predictions == [(True, 1)] * len(toxic) + [(False, 0)] * len(clean)


def test_fit_learns_terms_and_stems_but_not_cooccurring_words(spark):
    rng = random.Random(7)
    filler = [f"w{n}" for n in range(30)]
    texts = {n: " ".join(rng.choices(filler, k=20)) for n in range(200)}
    for n in range(20):
        texts[n] += f" nitwit w{n} nitwit" + " w1 bystander w2" * (n < 15)
        texts[20 + n] += f" zorp{n % 10}a zorp{n % 7}b"
        texts[40 + n] += ' nitwat "nitwit"'
    labels = [
        *((n, int(n < 40)) for n in texts),
        (0, 0),
        (50, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        documents(spark, texts), create_df(spark, labels, "doc_id long, toxic int")
    )
    assert (model.terms, model.harmless) == (["nitwit", "zorp*"], {"nitwat"})


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6, 1])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(8)
    entries = [rng.zipf(1.2, rng.integers(1, 40)) % 900 for _ in range(70)]
    queries = [*entries[:9], *(rng.zipf(1.2, 120) % 900 for _ in range(60))]
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean([*map(len, entries)])

    def bm25_score(query, entry) -> float:
        length_norm = K1 * (1 - B + B * len(entry) / mean_length)
        return sum(
            math.log((len(entries) + 1) / (doc_freq[term] + 0.5))
            * tf
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
            if term in query
        )

    expected = [
        (q, e, round(normalized_score, 9))
        for q, query in enumerate(map(set, queries))
        for e, entry in enumerate(entries)
        if (
            normalized_score := bm25_score(query, entry) / bm25_score(set(entry), entry)
        )
        >= threshold
    ]
    index = Bm25Index(np.concatenate(entries), lengths_to_bounds([*map(len, entries)]))
    term_ids = index.term_numbers(np.concatenate(queries))
    query_ids = bounds_to_run_ids(lengths_to_bounds([*map(len, queries)]))
    hits = index.search(query_ids[term_ids >= 0], term_ids[term_ids >= 0], threshold)
    assert_same_rows([(int(q), int(e), score) for q, e, score in hits], expected)


@pytest.mark.parametrize("index_bytes", [2**20, 1500])
def test_leaks_are_detected_at_any_offset_and_verified(spark, index_bytes):
    question = [f"frage{n}ß" for n in range(40)]
    answer = [f"é{n}" for n in range(10)]
    long_question = [f"long{n}" for n in range(300)]
    items = [
        (1, " ".join(question), " ".join(answer)),
        (2, " ".join(long_question), None),
    ]
    items += [
        items[0],
        (3, "one two three", ""),
        (4, None, None),
        (None, "again " * 9, ""),
    ]
    filler = [f"w{n}" for n in range(20_000)]
    full_leaks = {
        n: " ".join(filler[:n] + question + answer + filler[:70])
        for n in range(0, 140, 9)
    }
    full_leaks |= {
        200: " ".join(filler + question + answer),
        201: "—".join(question + answer).upper(),
    }
    texts = {
        300: " ".join(question),
        301: " ".join(filler[:50] + long_question),
        302: " ".join(reversed(question + answer)),
        303: " ".join(question[:8]),
        **dict(enumerate(EDGE_CASE_TEXTS, 400)),
    }
    docs_df = documents(spark, full_leaks | texts)
    leaks_df = find_leaks(
        docs_df, create_df(spark, items, BENCHMARK_ITEM_SCHEMA), index_bytes=index_bytes
    )
    expected = [
        (300, 1, 0.8, False),
        (301, 2, 1.0, False),
        *((n, 1, 1.0, True) for n in full_leaks),
    ]
    assert_same_rows(
        leaks_df.select("doc_id", "item_id", "overlap", "has_answer"), expected
    )


def test_detects_excerpt_covering_small_fraction_of_long_item(spark):
    story = [f"story{n}" for n in range(1000)]
    filler = [f"w{n}" for n in range(90)]
    excerpts = {
        1: story[200:330],
        2: story[925:],
        3: story[128:177],
        4: story[330:200:-1],
    }
    texts = {n: " ".join(filler + excerpt + filler) for n, excerpt in excerpts.items()}
    leaks_df = find_leaks(
        documents(spark, texts),
        create_df(spark, [(7, " ".join(story), "")], BENCHMARK_ITEM_SCHEMA),
    )
    assert_same_rows(
        leaks_df.select("doc_id", "item_id", "n_copied"), [(1, 7, 130), (2, 7, 75)]
    )


@pytest.mark.parametrize("length", [13, 50, 200])
def test_detects_minimum_length_excerpt_at_any_item_offset(spark, length):
    story = [f"story{n}" for n in range(640)]
    filler = [f"w{n}" for n in range(211)]
    texts = {
        start: " ".join(
            filler[: start * 7 % 211]
            + story[start : start + length]
            + filler[: start % 90]
        )
        for start in range(len(story) - length + 2)
    }
    items_df = create_df(spark, [(7, " ".join(story), "")], BENCHMARK_ITEM_SCHEMA)
    leaks_df = find_leaks(documents(spark, texts), items_df, min_copied=length)
    # The last excerpt is one word short of min_copied.
    assert_same_rows(
        leaks_df.select("doc_id", "n_copied"), [(start, length) for start in texts][:-1]
    )


def test_detects_short_question_without_its_long_answer(spark):
    question = "Which moon has the tallest cliff?"
    answer = " ".join(f"a{n}" for n in range(60))
    docs_df = documents(
        spark, {1: f"Quiz night. {question} Write in!", 2: "Which moon has the most?"}
    )
    leaks_df = find_leaks(
        docs_df, create_df(spark, [(7, question, answer)], BENCHMARK_ITEM_SCHEMA)
    )
    actual_df = leaks_df.select("doc_id", "item_id", "question_overlap", "has_answer")
    assert collect_rows(actual_df) == [(1, 7, 1.0, False)]


@pytest.mark.parametrize("min_overlap, width", [(0.5, 5), (0.3, 3), (1.0, 5)])
def test_find_leaks_matches_brute_force(spark, min_overlap, width):
    rng = random.Random(10)
    common_words = [f"c{n}" for n in range(12)]
    items, texts = [(["again"] * 30, 8)], []
    for n in range(40):
        # Half of each item contains only common words, so it has little BM25 weight.
        half = rng.choice([3, 5, 10, 17, 30, 70])
        words = rng.choices(common_words, k=half) + [
            f"rare{n}x{i}" for i in range(half)
        ]
        items.append(
            (words[:: rng.choice([1, -1])], rng.randint(0, min(18, len(words))))
        )
    for words, question_len in items:
        half, gap = len(words) // 2, ["gap"] * 200
        scattered = [
            word for i in range(0, len(words), 9) for word in words[i : i + 5] + gap
        ]
        excerpts = (
            words[:question_len],
            words[question_len // 2 : question_len + 4],
            words[:half],
            words[half:],
        )
        texts += [*excerpts, words[1:half], words[:50], words[:49], scattered]

    def to_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    expected = []
    for doc_id, doc_ngrams in enumerate(set(to_ngrams(text)) for text in texts):
        for item_id, (words, question_len) in enumerate(items):
            starts = [
                i for i, ngram in enumerate(to_ngrams(words)) if ngram in doc_ngrams
            ]
            copied = {start + offset for start in starts for offset in range(width)}
            overlaps = len(copied) / len(words), sum(
                i < question_len for i in copied
            ) / max(1, question_len)
            if max(overlaps) >= min_overlap or len(copied) >= 50:
                expected.append((doc_id, item_id, len(copied), *overlaps))
    rows = [
        (n, " ".join(tokens[:split]), " ".join(tokens[split:]))
        for n, (tokens, split) in enumerate(items)
    ]
    docs_df = documents(spark, dict(enumerate(map(" ".join, texts))))
    leaks_df = find_leaks(
        docs_df,
        create_df(spark, rows, BENCHMARK_ITEM_SCHEMA),
        min_overlap=min_overlap,
        gram_words=width,
    )
    actual_df = leaks_df.select(
        "doc_id", "item_id", "n_copied", "overlap", "question_overlap"
    )
    assert_same_rows(actual_df, expected)


def test_empty_benchmark_yields_no_leaks(spark):
    assert find_leaks(
        documents(spark, {1: "some text"}), create_df(spark, [], BENCHMARK_ITEM_SCHEMA)
    ).isEmpty()


def test_splits_last_sentence_into_answer(spark):
    rows = [(1, "One. Two?\nThree 3.5."), (2, "Only one."), (3, None)]
    items_df = split_last_sentence(create_df(spark, rows, "item_id long, text string"))
    expected = [(1, "One. Two?", "\nThree 3.5."), (2, "Only one.", ""), (3, None, None)]
    assert collect_rows(items_df) == expected


def test_base_license_phrases_match_consecutive_words(spark):
    rng = random.Random(9)
    fragments = [
        "under the",
        "MIT License",
        "Apache license, version",
        "2",
        "CC",
        "by",
        "NC",
        "é",
        "-",
    ]
    texts = [
        rng.choice(" _\n").join(rng.choices(fragments, k=n)) for n in range(0, 900, 6)
    ]
    texts = dict(enumerate([*texts, *EDGE_CASE_TEXTS, "cc by nc", "by nc", "cc by nc"]))
    expected = []
    for doc_id, text in texts.items():
        lowercased = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        matches = [
            (pos, label)
            for label, phrase in [
                (template.label, template.words)
                for template in LICENSE_TEMPLATES
                if template.base
            ]
            for pos in range(len(words))
            if words[pos : pos + len(phrase)] == phrase
        ]
        positions = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        position_range = min(positions, default=None), max(positions, default=None)
        expected.append((doc_id, len(words), len(matches), *position_range, labels))
    scanned_df = scan_licenses(documents(spark, texts))
    assert_same_rows(scanned_df.drop("labels", "score", "notices"), expected)


def test_license_match_tolerates_edits_only_outside_key_phrases(spark):
    texts = {
        n: f"Preface. {template.text}" for n, template in enumerate(LICENSE_TEMPLATES)
    }
    texts[100] = "under the GNU General Public Licence, version 3"
    texts[101] = "under the GNU General Public License, version 7"
    rows_by_id = {
        row.doc_id: row for row in scan_licenses(documents(spark, texts)).collect()
    }
    for n, template in enumerate(LICENSE_TEMPLATES):
        assert rows_by_id[n].notices == [(1, template.label, template.base, 1)]
        assert (rows_by_id[n].labels, rows_by_id[n].score) == (template.label, 1)
    assert rows_by_id[100].labels == "gpl-3" and 0.7 < rows_by_id[100].score < 1
    assert (rows_by_id[101].labels, rows_by_id[101].score) == ("", 0)

"""Licence notice detection in pure Spark SQL, using a positional index of rare template words.

The first scan computes the inverse document frequency (IDF) of every template word in the corpus,
and each template is indexed by its rarest words. The second scan looks those words up. Each posting
votes for the position where its template would start, and positions with enough votes are verified
against the template's key phrases word for word. Only the document frequency counts are shuffled.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.documents import select_texts

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NUM_INDEXED_WORDS = 2


def _words(text: str) -> list[str]:
    return [
        word
        for word in re.split(_SEPARATOR_PATTERN, text.encode().lower().decode())
        if word
    ]


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence notice template. Phrases in square brackets are required; other words may differ.

    For ``base`` templates, the result also reports the match count and first and last positions.
    """

    label: str
    text: str
    base: bool = False

    def __post_init__(self) -> None:
        if not self.key_phrases:
            raise ValueError(f"{self.text!r} has no key phrase in square brackets")

    @property
    def words(self) -> list[str]:
        return _words(self.text)

    @property
    def key_phrases(self) -> list[dict]:
        """The words of each required phrase, and its word offset in the template."""
        return [
            {
                "offset": len(_words(self.text[: match.start()])),
                "words": _words(match[0]),
            }
            for match in re.finditer(r"\[[^]]*\w[^]]*]", self.text)
        ]


# Standard wording of common licence notices, labelled with shortened SPDX identifiers.
LICENSE_TEMPLATES = (
    LicenseTemplate("mit", "[under the MIT license]", base=True),
    LicenseTemplate("apache-2", "[Apache License, Version 2]", base=True),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]", base=True),
    LicenseTemplate(
        "mit", "Permission is [hereby granted, free of charge], to any person obtaining"
    ),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    LicenseTemplate("apache-2", "www.[apache.org/licenses/LICENSE-2.0]"),
    LicenseTemplate("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    LicenseTemplate("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    LicenseTemplate("cc-by-sa", "[CC BY-SA]"),
    LicenseTemplate("cc-by", "[Creative Commons Attribution 4.0] International"),
    LicenseTemplate("cc-by", "[CC BY 4.0]"),
    LicenseTemplate("cc0", "[CC0 1.0] Universal"),
    LicenseTemplate("gpl-2", "under the [GNU General Public] License, [version 2]"),
    LicenseTemplate("gpl-3", "under the [GNU General Public] License, [version 3]"),
    LicenseTemplate(
        "gpl",
        "[GNU General Public] License as published by the [Free Software Foundation]",
    ),
    LicenseTemplate("lgpl", "the [GNU Lesser General Public] License"),
    LicenseTemplate("agpl", "the [GNU Affero General Public] License"),
    LicenseTemplate("mpl-2", "the [Mozilla Public] License, v. [2.0]"),
    LicenseTemplate(
        "bsd", "[Redistribution and use] in [source and binary forms], with or without"
    ),
    LicenseTemplate(
        "isc",
        "distribute this software [for any purpose with or without fee] is hereby",
    ),
    LicenseTemplate(
        "unlicense", "This is [free and unencumbered software] released into the public"
    ),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
)

_VOTES_SQL = """sort_array(flatten(transform(
    filter(if(size(rare) = 0, array(), sequence(0, size(words) - 1)),
        at -> array_contains(rare, words[at])),
    at -> transform(postings[words[at]], p -> struct(p.template, at - p.offset AS start)))))"""

# Votes are sorted, so a position has a quorum if the vote (quorum - 1) entries later is the same.
_CANDIDATES_SQL = """array_distinct(filter(votes,
    (vote, i) -> vote = get(votes, i + templates[vote.template].quorum - 1)))"""

_VERIFIED_MATCHES_SQL = f"""filter({_CANDIDATES_SQL}, place -> forall(templates[place.template].key_phrases,
    phrase -> phrase.words = transform(phrase.words,
        (word, i) -> coalesce(get(words, place.start + phrase.offset + i), ''))))"""

_NOTICES_SQL = f"""transform({_VERIFIED_MATCHES_SQL}, place -> struct(
    bigint(place.start) AS start,
    templates[place.template].label AS label,
    templates[place.template].base AS base,
    1 - aggregate(
        transform(templates[place.template].terms,
            (term, i) -> if(get(words, place.start + i) <=> term.word, 0D, term.weight)),
        0D, (missing, weight) -> missing + weight) AS score))"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_score: float = 0.7,
) -> DataFrame:
    """Return one row per document with the licence notices it contains.

    ``labels`` and ``base_labels`` are sorted and comma-separated. ``n_base`` counts base template
    matches, and ``first_word`` and ``last_word`` are the zero-based start positions of the first
    and last of them. ``notices`` lists all matches. A notice's score is the IDF-weighted fraction
    of template words found at their expected positions, and must be at least ``min_score``. A
    document's ``score`` is its highest notice score, or 0 if it has no notices.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A null or
    empty text has no words, empty labels and null positions. See :mod:`blotter.llm.documents` for
    other edge cases.
    """
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized_docs = select_texts(docs).select(
        "doc_id",
        F.array_remove(F.split(lowercase_text, _SEPARATOR_PATTERN), "").alias("words"),
    )
    idf = _compute_idf(
        tokenized_docs,
        sorted({word for template in templates for word in template.words}),
    )
    return (
        tokenized_docs.withColumns(_index(templates, idf))
        .withColumn("rare", F.expr("array_intersect(words, map_keys(postings))"))
        .withColumn("votes", F.expr(_VOTES_SQL))
        .withColumn(
            "notices",
            F.expr(f"filter({_NOTICES_SQL}, each -> each.score >= {min_score})"),
        )
        .withColumn("base", F.expr("filter(notices, each -> each.base)"))
        .selectExpr(
            "doc_id",
            "bigint(size(words)) AS n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.start) AS first_word",
            "array_max(base.start) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(sort_array(array_distinct(notices.label)), ',') AS labels",
            "coalesce(array_max(notices.score), 0D) AS score",
            "sort_array(notices) AS notices",
        )
    )


def _json_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _compute_idf(
    tokenized_docs: DataFrame, vocabulary: Sequence[str]
) -> dict[str, float]:
    """Compute the IDF of each vocabulary word, counting total documents under a null sentinel."""
    matched_words = F.array_intersect(
        "words", _json_literal(vocabulary, "array<string>")
    )
    occurrences = tokenized_docs.select(
        F.explode(F.array_append(matched_words, F.lit(None).cast("string")))
    )
    doc_freq = defaultdict(int, occurrences.groupBy("col").count().collect())
    return {
        word: math.log(1 + (doc_freq[None] + 1) / (doc_freq[word] + 1))
        for word in vocabulary
    }


def _index(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> dict[str, Column]:
    """Build literal columns holding the templates and the postings of their rarest words."""
    entries, postings = [], defaultdict(list)
    for template_id, template in enumerate(templates):
        words, phrases = template.words, template.key_phrases
        # Index only required words, so that every valid notice reaches its quorum.
        required_offsets = [
            phrase["offset"] + i
            for phrase in phrases
            for i in range(len(phrase["words"]))
        ]
        rarest_offsets = sorted(
            required_offsets, key=lambda offset: -idf[words[offset]]
        )[:_NUM_INDEXED_WORDS]
        for offset in rarest_offsets:
            postings[words[offset]].append({"template": template_id, "offset": offset})
        total_idf = sum(idf[word] for word in words)
        entries.append(
            {
                "label": template.label,
                "base": template.base,
                "quorum": len(rarest_offsets),
                "key_phrases": phrases,
                "terms": [
                    {"word": word, "weight": idf[word] / total_idf} for word in words
                ],
            }
        )
    return {
        "postings": _json_literal(
            postings, "map<string, array<struct<template: int, offset: int>>>"
        ),
        "templates": _json_literal(
            entries,
            """array<struct<label: string, base: boolean, quorum: int,
                key_phrases: array<struct<offset: int, words: array<string>>>,
                terms: array<struct<word: string, weight: double>>>>""",
        ),
    }

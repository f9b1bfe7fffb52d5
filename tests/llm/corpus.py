"""Small test corpora that include edge cases. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tests.feeds import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One  two\tthree",
    "one two three",
    "no break   stays\x00 \x1c İK Straße ΟΔΟΣ 語。　語 😀!",
    "it's 3.14 <|endoftext|> ×. é, x  \n\n  y\r\n",
    "x" * 70_000,
    "again " * 3000,
]


def generate_near_duplicate_corpus(
    seed: int, families: int = 25
) -> dict[int, str | None]:
    """Generate edge-case texts and clusters of lightly edited duplicates, keyed by random IDs."""
    rng = random.Random(seed)
    vocabulary = [
        f"{stem}{n}" for stem in ("a", "Bé", "a-rather-long-word-") for n in range(12)
    ]
    shared_prefix = rng.choices(vocabulary, k=60)
    texts = EDGE_CASE_TEXTS * 2
    texts += [
        " ".join(shared_prefix + rng.choices(vocabulary, k=n // 2)) for n in range(36)
    ]
    for _ in range(families):
        words = rng.choices(vocabulary, k=rng.choice([4, 5, 12, 13, 14, 40, 150, 900]))
        for _ in range(rng.randint(1, 9)):
            texts.append(rng.choice([" ", " ", "\n "]).join(words))
            for _ in range(rng.randint(0, 3)):
                edit_pos = rng.randrange(len(words) + 1)
                words[edit_pos : edit_pos + rng.randint(0, 2)] = rng.choices(
                    vocabulary, k=rng.randint(0, 2)
                )
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 5000), len(texts) - 2)]
    return dict(zip(rng.sample(doc_ids, len(doc_ids)), texts))


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    return create_df(
        spark, list(texts.items()), "doc_id long, text string"
    ).repartition(3, "doc_id")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")

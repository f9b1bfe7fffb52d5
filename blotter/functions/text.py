"""Tokenization and n-grams for free-text descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text_col: str) -> Column:
    """Split ``text_col`` into lowercase alphanumeric tokens; null gives an empty array."""
    return F.expr(
        rf"regexp_extract_all(lower(coalesce({text_col}, '')), r'[\p{{L}}\p{{N}}]+', 0)"
    )


def unigrams_and_bigrams(words_col: str) -> Column:
    """Return the distinct unigrams and bigrams of the array column ``words_col``."""
    next_words = f"slice({words_col}, 2, size({words_col}))"
    bigrams = f"zip_with({words_col}, {next_words}, (word, next) -> concat_ws(' ', word, next))"
    return F.expr(f"array_union({words_col}, {bigrams})")

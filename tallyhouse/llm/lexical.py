"""Column expressions that compute lexical features of short texts for classifiers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    element_at,
    length,
    lit,
    log2,
    regexp_count,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    try_divide,
    when,
)

from tallyhouse.llm.corpus import bind


def count_matched_chars(text: Column, pattern: str) -> Column:
    """Count the characters matched by the regex."""
    return length(text) - length(regexp_replace(text, pattern, ""))


def matched_char_ratio(text: Column, pattern: str) -> Column:
    """Return the fraction of characters matched by the regex, or null for an empty string."""
    return try_divide(count_matched_chars(text, pattern), length(text))


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of the text in bits per character, or 0 for an empty string."""

    def compute_entropy(value: Column) -> Column:
        probabilities = transform(
            array_distinct(split(value, "")),
            lambda char: 1 - length(replace(value, char)) / length(value),
        )
        return when(value == "", 0.0).otherwise(
            aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))
        )

    return bind(text, compute_entropy)


def any_of(words: Iterable[str]) -> str:
    """Build a case-insensitive regex that matches any of the words, trying the longest first."""
    return f"(?i:{'|'.join(sorted(words, key=len, reverse=True))})"


def keyword_proximity(preceding_text: Column, keywords: Iterable[str]) -> Column:
    """Score the last keyword's proximity to the end of the text as 1 / (1 + words after it), or 0 if none occurs.

    CamelCase transitions, as in ``apiKey``, also count as word boundaries when matching keywords.
    """
    word_boundary = "(?:(?<![A-Za-z])|(?![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
    split_text = split(
        preceding_text, f"{word_boundary}{any_of(keywords)}{word_boundary}"
    )

    def compute_proximity(parts: Column) -> Column:
        num_trailing_words = regexp_count(element_at(parts, -1), lit(r"\p{L}+"))
        return when(size(parts) > 1, 1 / (1 + num_trailing_words)).otherwise(0.0)

    return bind(split_text, compute_proximity)

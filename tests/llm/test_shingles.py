"""Tests for the ragged array helpers and for word and shingle hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyhouse.llm import ragged
from tallyhouse.llm.corpus import bounded_sample
from tallyhouse.llm.shingles import shingle_sets

WORDS = (
    "a",
    "A",
    "b",
    "é",
    "É",
    "abcdefgh",
    "abcdefghi",
    "x" * 24,
    "x" * 25,
    "x" * 24 + "y",
    "x" * 16 + "y",
)
TEXTS = st.none() | st.lists(st.sampled_from((*WORDS, *" \n\t " * 3))).map("".join)


@settings(database=None, deadline=None)
@given(st.lists(TEXTS), st.integers(1, 5))
@example(["  "], 1)
@example(["a", "a\u00a0", "a \n", "a "], 1)
def test_hashes_match_iff_shingles_match(texts, width):
    hashes, offsets = shingle_sets(
        pa.array(["skipped", *texts], pa.string())[1:], width
    )
    actual = [hashes[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    tokenized = [(text or "").lower().split() for text in texts]
    expected = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        - {()}
        for words in tokenized
    ]
    assert all(doc_hashes == sorted(set(doc_hashes)) for doc_hashes in actual)
    assert [len(set(a) & set(b)) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_chunk_slices_cover_input_and_isolate_oversized_items():
    chunks = list(ragged.chunk_slices(np.array([3, 3, 3, 20, 0, 1]), 6))
    assert chunks == [slice(0, 2), slice(2, 3), slice(3, 4), slice(4, 6)]


def test_empty_segments_sum_to_zero():
    assert ragged.segment_sums(
        np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])
    ).tolist() == [0, 3, 0, 3, 0]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        bounded_sample(spark.range(5000, numPartitions=count), 100).collect()
        for count in (1, 7)
    )
    assert sample_a == sample_b and 70 <= len(sample_a) <= 100
    assert bounded_sample(spark.range(40), 100).count() == 40

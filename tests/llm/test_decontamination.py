"""Test benchmark leak detection against a brute-force comparison of every window with every item."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.decontamination import (
    BenchmarkIndex,
    MatchConfig,
    decontaminate,
    find_leaks,
    weighted_shingles,
)
from tallyhouse.llm.simhash import BITS, HammingIndex, compute_simhashes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
    collect_records,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def make_benchmark_df(spark, rows):
    return documents(spark, rows).toDF("item_id", "text")


def build_bag_of_words(words):
    weights = Counter()
    for i in range(len(words) - 4):
        weights[tuple(words[i : i + 5])] += sum(
            min(len(word.encode()), 16) for word in words[i : i + 5]
        )
    return weights


def find_best_window(text, item, config):
    """Return the similarity and start offset of the best item-sized window, within the Hamming radius if set."""
    words, item_words = (
        re.findall(r"[^\W_]+", content.lower()) for content in (text, item)
    )
    if len(words) < 5:
        return 0, 0

    def make_windows(values):
        return sliding_window_view(values, min(len(values), len(item_words) - 4))

    window_hashes, item_hash = (
        compute_simhashes(make_windows(shingles.hashes), make_windows(shingles.sizes))
        for shingles in (
            weighted_shingles(pa.array([content]), 5) for content in (text, item)
        )
    )
    candidate_starts = np.flatnonzero(
        np.bitwise_count(window_hashes ^ item_hash) <= (config.radius or BITS)
    ).tolist()
    bags = {
        start: build_bag_of_words(words[start : start + len(item_words)])
        for start in candidate_starts
    }
    scores = [
        (
            (bag & build_bag_of_words(item_words)).total()
            / (bag | build_bag_of_words(item_words)).total(),
            start,
        )
        for start, bag in bags.items()
    ]
    return max(scores, key=lambda score: score[0], default=(0, 0))


@pytest.mark.parametrize(
    ("radius", "blocks"), [(0, 1), (3, 4), (7, 4), (14, 5), (20, 7)]
)
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(radius, blocks):
    rng = Random(radius)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(300)], np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius + i % 2))
        for i in range(300)
    ]
    queries = fingerprints ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        HammingIndex(fingerprints, radius, blocks).within_radius(queries), expected
    )


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(threshold=0.5),
        MatchConfig(threshold=0.5, radius=20, blocks=7),
    ],
)
def test_leaks_match_brute_force(matching):
    rng = Random(1)
    items = [
        generate_text(rng, rng.choice((5, 14, 30, 30, 60, 120))) for _ in range(12)
    ]
    passages = [
        replace_random_words(rng, rng.choice(items), rng.choice((0, 0, 1, 2, 4)))
        for _ in range(80)
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(30))} {passage} {generate_text(rng, rng.randrange(30))}"
        for passage in passages
    ]
    # An item split across two adjacent texts must not match either of them.
    longest = max(items, key=len)
    texts += [
        longest[: len(longest) * 2 // 5],
        longest[len(longest) * 2 // 5 :],
        f"{items[0]} {items[1]} {items[0]}",
    ]
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}), matching
    )
    actual = [
        sorted(tuple(leak.values()) for leak in leaks)
        for leaks in index.leaks(pa.array(texts)).to_pylist()
    ]
    best_matches = [
        [
            (item_id, *find_best_window(text, item, matching))
            for item_id, item in enumerate(items)
        ]
        for text in texts
    ]
    assert actual == [
        [leak for leak in leaks if leak[1] >= matching.threshold]
        for leaks in best_matches
    ]
    assert any(0 < leak[1] < 1 for leaks in actual for leak in leaks)


@pytest.mark.parametrize(("threshold", "words"), [(0.8, 52), (0.6, 26)])
def test_detects_edited_items_just_above_threshold(threshold, words):
    rng = Random(5)
    items = [generate_text(rng, words) for _ in range(600)]
    texts = [replace_random_words(rng, item, 1) for item in items]
    bags = [
        (build_bag_of_words(text.split()), build_bag_of_words(item.split()))
        for text, item in zip(texts, items)
    ]
    expected = [
        (text_bag & item_bag).total() / (text_bag | item_bag).total() >= threshold
        for text_bag, item_bag in bags
    ]
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}),
        MatchConfig(threshold=threshold),
    )
    assert [
        bool(leaks) for leaks in index.leaks(pa.array(texts)).to_pylist()
    ] == expected
    assert sum(expected) > 300


def test_text_shorter_than_item_is_compared_in_full():
    words = generate_text(Random(6), 30).split()
    excerpts = [
        words[start:stop]
        for start in range(8)
        for stop in (start, start + 4, *range(20, 31))
    ] + [words[1:]]
    index = BenchmarkIndex(
        pa.table({"item_id": [1], "text": [" ".join(words)]}), MatchConfig()
    )
    actual = index.leaks(
        pa.array(" ".join(excerpt) for excerpt in excerpts)
    ).to_pylist()
    similarities = [
        build_bag_of_words(excerpt).total() / build_bag_of_words(words).total()
        for excerpt in excerpts
    ]
    assert actual == [
        [{"item_id": 1, "similarity": score, "first_word": 0}] if score >= 0.8 else []
        for score in similarities
    ]


@pytest.mark.parametrize(
    "index_bytes", [2**20, 1500], ids=["one part", "several parts"]
)
def test_handles_edge_cases_and_conflicting_columns(spark, index_bytes):
    rng = Random(2)
    item = generate_text(rng, 20)
    other_item = generate_text(rng, 30)
    items = [
        (1, item),
        (1, item),
        (2, item.upper()),
        (None, other_item),
        (4, None),
        (5, ""),
        (6, "x"),
        (7, "w" * 3000),
    ]
    long_text = f"{generate_text(rng, 100_000)} {item} end"
    reformatted = '"' + other_item.title().replace(" ", ",\n") + '!"'
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (None, reformatted),
        (22, item),
        (22, item),
        (23, item.rsplit(" ", 1)[0]),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "leaks")
    result = collect_records(
        find_leaks(
            docs_df,
            make_benchmark_df(spark, items),
            MatchConfig(index_bytes=index_bytes),
        )
    )
    leaks = Counter(
        (row["doc_id"], *leak.values()) for row in result for leak in row["leaks"]
    )
    tied_matches = [
        (doc_id, item_id, 1, start)
        for doc_id, start in [(20, 100_000), (22, 0), (22, 0)]
        for item_id in (1, 2)
    ]
    similarity = (
        build_bag_of_words(item.split()[:-1]).total()
        / build_bag_of_words(item.split()).total()
    )
    assert leaks == Counter(
        [
            *tied_matches,
            (None, None, 1, 0),
            (23, 1, similarity, 0),
            (23, 2, similarity, 0),
        ]
    )
    assert len(result) == len(rows) and preserves_conflicting_columns(result)


def test_keeps_clean_documents_without_shuffle(spark):
    item = generate_text(Random(3), 20)
    docs_df = with_conflicting_columns(
        documents(spark, [(1, f"a {item} b"), (2, "clean"), (3, None)]), "leaks"
    )
    clean_df = decontaminate(docs_df, make_benchmark_df(spark, [(1, item)]))
    assert collect_records(clean_df) == collect_records(docs_df)[1:]
    assert (
        "Exchange" not in get_physical_plan(clean_df)
        and get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    )


def test_handles_empty_input(spark):
    rows = [(1, generate_text(Random(4), 20))]
    assert [
        row["leaks"]
        for row in collect_records(
            find_leaks(documents(spark, rows), make_benchmark_df(spark, []))
        )
    ] == [[]]
    assert (
        collect_records(
            find_leaks(documents(spark, []), make_benchmark_df(spark, rows))
        )
        == []
    )

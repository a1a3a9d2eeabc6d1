"""Test patience diff and deduplication of repeated line blocks."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.line_dedup import OverlapConfig, dedup_lines
from tallyhouse.llm.outlines import HashedLines, find_repeated_lines
from tallyhouse.llm.patience import Block, aligned_blocks, moved_blocks
from tests import support
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    collect_records,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, measured, rows_of


def run_dedup_lines(spark, *texts, config=OverlapConfig()):
    docs_df = documents(spark, enumerate("\n".join(lines) for lines in texts))
    return [
        text.split("\n") if text else []
        for _, text in rows_of(dedup_lines(docs_df, config), "doc_id", "text")
    ]


@settings(database=None, deadline=None)
@given(st.text("abcdef"), st.text("abcdeg"))
def test_aligned_blocks_are_ordered_and_all_blocks_cover_shared_items(earlier, later):
    aligned = aligned_blocks(earlier, later)
    blocks = [*aligned, *moved_blocks(earlier, later, aligned)]
    assert all(earlier[a : a + size] == later[b : b + size] for a, b, size in blocks)
    assert all(
        x.earlier + x.size <= y.earlier and x.later + x.size <= y.later
        for x, y in zip(aligned, aligned[1:])
    )
    covered = sorted(i for _, start, size in blocks for i in range(start, start + size))
    assert covered == [i for i, item in enumerate(later) if item in earlier]


@settings(database=None, deadline=None)
@given(st.permutations(range(9)))
def test_unique_items_align_as_longest_common_subsequence(later):
    lcs_lengths = []
    for i, item in enumerate(later):
        lcs_lengths.append(
            1
            + max(
                (
                    size
                    for size, previous in zip(lcs_lengths, later[:i])
                    if previous < item
                ),
                default=0,
            )
        )
    assert sum(block.size for block in aligned_blocks(range(9), later)) == max(
        lcs_lengths
    )


def test_alignment_prefers_unique_line_over_frequent_lines():
    assert aligned_blocks("u}}}a", "}}}ub") == [Block(0, 3, 1)]


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(st.integers(0, 9), max_size=40),
    st.lists(st.integers(-4, 5), max_size=40),
    st.integers(1, 12),
)
def test_excerpt_yields_same_repeated_lines_as_full_document(earlier, later, min_chars):
    # Use the absolute hash value as the line length, so 0 represents a blank line.
    earlier, later = (
        HashedLines.of(np.array(lines, int), np.abs(np.array(lines, int)))
        for lines in (earlier, later)
    )
    expected = find_repeated_lines(earlier, later, min_chars)
    assert find_repeated_lines(earlier.excerpt(later), later, min_chars) == expected
    assert find_repeated_lines(earlier, later.excerpt(earlier), min_chars) == expected


def test_removes_shared_lines_from_later_document(spark):
    rng = Random(1)
    a, b, c, d, e, f = (generate_text(rng, 25) for _ in range(6))
    short_lines = [generate_text(rng, 4) for _ in range(8)]
    g = generate_text(rng, 25)
    result = run_dedup_lines(
        spark,
        [a, b, "}", c, "All rights reserved."],
        [d, f"  {a}\r", "", b, e, "All rights reserved."],
        [c, f, a, a],
        [a, b, "}", c, "All rights reserved."],
        [g, "All rights reserved."],
        short_lines,
        ["own", *short_lines[1:], "lines"],
    )
    assert result[:4] == [[a, b, "}", c, "All rights reserved."], [d, e], [f], []]
    assert result[4] == [g]
    assert result[5:] == [short_lines, ["own", "lines"]]


@pytest.mark.parametrize("pages", [4, 101, 300])
def test_removes_non_contiguous_lines_regardless_of_document_frequency(spark, pages):
    rng = Random(2)
    shared_lines = [generate_text(rng, 6) for _ in range(5)]
    texts = [
        [line for shared in shared_lines for line in (shared, generate_text(rng, 20))]
        for _ in range(pages)
    ]
    assert run_dedup_lines(spark, *texts) == [
        texts[0],
        *(text[1::2] for text in texts[1:]),
    ]


def test_removes_shared_lines_first_seen_in_different_documents(spark):
    rng = Random(6)
    line_pool = [generate_text(rng, 20)[:59] + "." for _ in range(12)]
    texts = [[line] for line in line_pool]
    texts += [
        [
            line
            for shared in rng.sample(line_pool, 3)
            for line in (shared, generate_text(rng, 9))
        ]
        for _ in range(30)
    ]
    intersections = [
        (later, set(texts[earlier]) & set(texts[later]))
        for earlier, later in combinations(range(len(texts)), 2)
    ]
    overlaps = [
        (later, lines) for later, lines in intersections if sum(map(len, lines)) >= 100
    ]
    result = run_dedup_lines(spark, *texts)
    assert overlaps and all(
        lines.isdisjoint(result[later]) for later, lines in overlaps
    )
    assert result == [*texts[:12], *(text[1::2] for text in texts[12:])]


def test_removes_single_shared_block_and_empties_exact_duplicates_of_any_length(spark):
    line = "a line of twenty-nine letters"
    block = ["ten chars.", "ten others"]
    short_doc = ["ok", "}"]
    earlier_docs = [
        [line, "}"],
        ["a", block[0]],
        ["b", block[1]],
        ["c", *block],
        short_doc,
    ]
    later_docs = [
        [line, "}"],
        [line, "d", "}"],
        ["e", *block, "f"],
        short_doc,
        [*short_doc, "g"],
        ["}"],
    ]
    assert run_dedup_lines(spark, *earlier_docs, *later_docs) == [
        *earlier_docs,
        [],
        ["d", "}"],
        ["e", "f"],
        [],
        [*short_doc, "g"],
        ["}"],
    ]


def test_removes_entire_block_when_its_long_line_first_appeared_alone(spark):
    line = "a line of twenty-nine letters"
    assert run_dedup_lines(spark, [line], ["a", line, "}"], ["b", line, "}"]) == [
        [line],
        ["a", "}"],
        ["b"],
    ]


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    rng = Random(3)
    passages = [
        [generate_text(rng, rng.choice((4, 30))) for _ in range(8)] for _ in range(30)
    ]
    # Emit each line of the frequent passage as its own document first, so no line first occurs in the full passage.
    passages[0] = [generate_text(rng, 5) for _ in range(12)]
    texts = [[line] for line in passages[0]]
    expected = [[line] for line in passages[0]]
    seen = {0}
    for i in range(450):
        unique_lines = [generate_text(rng, 20), generate_text(rng, 20)]
        passage_id = 0 if i % 3 == 0 else rng.randrange(1, 30)
        texts.append([unique_lines[0], *passages[passage_id], unique_lines[1]])
        expected.append(unique_lines if passage_id in seen else texts[-1])
        seen.add(passage_id)
    with support.settings(spark, LARGE_DATA_CONF):
        assert run_dedup_lines(spark, *texts) == expected


@pytest.mark.parametrize("book_is_first", [True, False])
def test_shuffle_does_not_replicate_large_document_per_overlap(spark, book_is_first):
    rng = Random(5)
    quotes, remarks = ([generate_text(rng, 30) for _ in range(5_000)] for _ in range(2))
    chapters = [
        [f"line {line_number} of chapter {chapter}" for line_number in range(3)]
        for chapter in range(len(quotes))
    ]
    book = [line for quote, lines in zip(quotes, chapters) for line in (quote, *lines)]
    pages = [list(page) for page in zip(quotes, remarks)]
    with support.settings(spark, LARGE_DATA_CONF), measured(spark) as metrics:
        if book_is_first:
            assert run_dedup_lines(spark, book, *pages) == [
                book,
                *([remark] for remark in remarks),
            ]
        else:
            assert run_dedup_lines(spark, *pages, book) == [
                *pages,
                [line for lines in chapters for line in lines],
            ]
    assert metrics["bytes_shuffled"] < 4 * sum(
        len(line) for text in (book, *pages) for line in text
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    rng = Random(4)
    long_text = "\n".join(generate_text(rng, 3) + str(i) for i in range(30_000))
    shared_line = generate_text(rng, 30)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
        (50, long_text),
        (51, f"own\n{long_text}"),
        (None, long_text),
    ]
    same_id_rows = [(60, f"{shared_line}\none"), (60, f"{shared_line}\ntwo")]
    result = collect_records(
        dedup_lines(
            with_conflicting_columns(
                documents(spark, rows + same_id_rows), "lines_removed"
            )
        )
    )
    actual = Counter(
        (row["doc_id"], row["text"], row["lines_removed"])
        for row in result
        if row["doc_id"] != 60
    )
    assert actual == Counter(
        [*((*row, 0) for row in rows[:-2]), (51, "own", 30_000), (None, "", 30_000)]
    )
    assert sorted(row["lines_removed"] for row in result if row["doc_id"] == 60) == [
        0,
        1,
    ]
    assert preserves_conflicting_columns(result)


def test_handles_empty_input(spark):
    assert run_dedup_lines(spark) == []

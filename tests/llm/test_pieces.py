"""Test token IDs against the sentencepiece package, and Viterbi segmentation against brute force."""

from __future__ import annotations

from itertools import product
from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import ragged
from tallyhouse.llm.pieces import (
    WORD_BOUNDARY_MARKER,
    UNKNOWN_TEXT,
    PieceCodec,
    decode_pieces,
    encode_pieces,
)
from tallyhouse.llm.queries import PIECE_MODEL
from tallyhouse.llm.viterbi import UnigramLattice
from tallyhouse.llm.word_codes import WordTokenCache, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    collect_records,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

FRAGMENTS = (
    *" \n\r\t.aeilnst=-é漢🙂",
    WORD_BOUNDARY_MARKER,
    "  ",
    "the",
    "ing",
    "tion",
    "aaa",
    "inter",
    "national",
    "====",
    "0",
)


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path):
    return PieceCodec(Path(model_path).read_bytes())


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_sentencepiece(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts, num_threads=1)
    assert codec.decode(ids).to_pylist() == [
        text.replace(WORD_BOUNDARY_MARKER, " ") for text in texts
    ]


def test_unigram_segmentation_is_optimal():
    rng = Random(1)
    strings = [
        "".join(letters)
        for size in range(1, 7)
        for letters in product("abc", repeat=size)
    ]
    vocabulary = [*"abc", *rng.sample(strings[3:120], 40)]
    scores = [-rng.uniform(1, 9) for _ in vocabulary]

    def find_best_score(word):
        path_scores = [
            score + find_best_score(word[len(piece) :])
            for piece, score in zip(vocabulary, scores)
            if word.startswith(piece)
        ]
        return max(path_scores, default=0)

    words = sorted(strings)
    lattice = UnigramLattice(
        dict(zip(vocabulary, enumerate(scores))), [], unknown_id=99
    )
    for word, ids in zip(words, lattice.segment(words)):
        assert "".join(vocabulary[token_id] for token_id in ids) == word
        assert sum(scores[token_id] for token_id in ids) == pytest.approx(
            find_best_score(word)
        )
    assert lattice.segment(["a?b"]) == [[0, 99, 1]]


def test_each_trie_node_is_scored_once():
    words = ["inter", "internal", "international", "into"]
    lattice = UnigramLattice({"in": (0, -1.0)}, [], 1)
    with patch.object(lattice, "_forward", wraps=lattice._forward) as forward_spy:
        lattice.segment(words)
    assert forward_spy.call_count == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


@pytest.mark.parametrize(("memory_bytes", "again"), [(1000, []), (0, [b"a", b" bb"])])
def test_cached_words_are_not_reencoded(memory_bytes, again):
    encoded_words = []

    def encode_as_lengths(words):
        encoded_words.extend(words.to_pylist())
        return pa.array(
            [[len(word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordTokenCache(encode_as_lengths, memory_bytes)
    data, offsets = ragged.from_bytes(pa.array(["a bb bb", "", "a"]))
    for _ in range(2):
        assert cache.encode(data, offsets, data == ord(" ")).to_pylist() == [
            [1, 3, 3],
            [],
            [1],
        ]
    assert encoded_words == [b"a", b" bb", *again]


def test_edge_case_texts_round_trip(spark, model_path, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, generate_text(Random(2), 30_000, "de"))] * 2,
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, rows), "ids"), model_path
    )
    decoded_df = decode_pieces(encoded_df, model_path, text="decoded")
    result = collect_records(decoded_df)
    assert [row["decoded"] for row in result] == [text for _, text in rows]
    assert [row["ids"] for row in result] == [
        None if text is None else library.encode(text) for _, text in rows
    ]
    assert preserves_conflicting_columns(
        result
    ) and "Exchange" not in get_physical_plan(decoded_df)


def test_decodes_control_tokens_partial_utf8_and_invalid_ids(
    spark, model_path, library
):
    hello_ids = library.encode("Hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [[1, *hello_ids, 2], [lead_byte_id], [None, -1, 10**6], [1], []]
    ids_df = spark.createDataFrame(
        pa.table({"ids": pa.array(id_lists, pa.list_(pa.int64()))})
    )
    decoded = [
        row["text"]
        for row in collect_records(
            decode_pieces(ids_df.withColumn("text", lit(0)), model_path)
        )
    ]
    assert decoded == ["Hello", "�", UNKNOWN_TEXT * 3, "", ""]


def test_handles_empty_input(spark, model_path):
    assert (
        collect_records(
            decode_pieces(encode_pieces(documents(spark, []), model_path), model_path)
        )
        == []
    )

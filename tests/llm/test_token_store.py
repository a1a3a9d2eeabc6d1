"""Tests for token id parity with the tokenizers package and for token store round trips."""

from __future__ import annotations

import json
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallyhouse.llm.queries import BYTE_TOKENIZER
from tallyhouse.llm.token_ids import TokenEncoder
from tallyhouse.llm.token_store import read_tokens, write_tokens
from tallyhouse.llm.word_codes import get_tokenizer_path
from tests import support
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF

FRAGMENTS = (
    *"   \n\n\r\t.,.'!1asté \u0085 　\x1c漢한ह🙂",
    "the",
    "'s",
    "'ll",
    "à",
    "<|endoftext|>",
)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return TokenEncoder(Path(path).read_bytes()), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Write a multi-shard token store and return its path and the input rows in storage order."""
    rng = Random(1)
    folder = tmp_path_factory.mktemp("tokens") / "a store"
    rows = [
        *enumerate(EDGE_CASE_TEXTS, start=-5),
        *((doc_id, generate_text(rng, 40)) for doc_id in range(100, 700)),
        *[(700, "a row that comes again and again")] * 300,
        (None, generate_text(rng, 50_000)),
    ]
    with support.settings(spark, LARGE_DATA_CONF):
        docs = with_conflicting_columns(
            documents(spark, rng.sample(rows, len(rows))), "origin"
        )
        write_tokens(docs, str(folder), get_tokenizer_path(BYTE_TOKENIZER), end_id=2)
    return folder, rows


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_round_trip_returns_all_rows_in_doc_id_order(spark, store):
    folder, rows = store
    reference = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    ids_per_doc = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, starts, ids_per_doc)
    ]
    assert [
        tuple(row.values())
        for row in collect_records(read_tokens(spark, str(folder)).orderBy("start"))
    ] == expected
    assert json.loads((folder / "manifest.json").read_text())["n_tokens"] == sum(
        map(len, ids_per_doc)
    )


def test_store_supports_random_access_and_dictionary_improves_compression(spark, store):
    folder, _ = store
    index = pq.read_table(folder / "index").sort_by("start").to_pylist()
    locations = [(entry["shard"], entry["offset"]) for entry in index]
    assert locations == sorted(locations) and len({shard for shard, _ in locations}) > 3

    (entry,) = (entry for entry in index if entry["doc_id"] == 333)
    frame = (folder / "shards" / entry["shard"]).read_bytes()[entry["offset"] :][
        : entry["length"]
    ]
    dictionary = zstandard.ZstdCompressionDict(
        (folder / "dictionary.zstd").read_bytes()
    )
    serialized = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    records = collect_records(read_tokens(spark, str(folder), "doc_id IN (333, 335)"))
    assert [row["doc_id"] for row in records] == [333, 335] and records[0][
        "ids"
    ] == np.frombuffer(serialized, "<u2").tolist()
    assert len(frame) < 0.8 * len(zstandard.compress(serialized))


def test_preserves_uint32_ids_and_detects_corruption(spark, tmp_path):
    folder = tmp_path / "store"
    docs = documents(spark, [(1, "one short text")])
    assert (
        write_tokens(
            docs, str(folder), get_tokenizer_path(BYTE_TOKENIZER), end_id=70_000
        ).id_type
        == "<u4"
    )
    assert collect_records(read_tokens(spark, str(folder)))[0]["ids"][-1] == 70_000
    with pytest.raises(FileExistsError):
        write_tokens(docs, str(folder), get_tokenizer_path(BYTE_TOKENIZER), end_id=2)

    # Simulate a corrupt shard, then a mismatched dictionary.
    (shard,) = (folder / "shards").iterdir()
    shard.write_bytes(shard.read_bytes()[:-4] + bytes(4))
    with pytest.raises(PythonException, match="checksum"):
        read_tokens(spark, str(folder)).collect()
    mismatched_store = tmp_path / "other"
    mismatched_store.mkdir()
    (mismatched_store / "manifest.json").write_bytes(
        (folder / "manifest.json").read_bytes()
    )
    (mismatched_store / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        read_tokens(spark, str(mismatched_store))


def test_empty_table_produces_empty_store(spark, tmp_path):
    assert (
        write_tokens(
            documents(spark, []),
            f"{tmp_path}/store",
            get_tokenizer_path(BYTE_TOKENIZER),
            2,
        ).n_tokens
        == 0
    )
    assert collect_records(read_tokens(spark, f"{tmp_path}/store")) == []

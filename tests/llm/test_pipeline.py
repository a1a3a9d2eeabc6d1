"""Test each pipeline stage on synthetic documents and the predefined queries on the sample tables."""

from __future__ import annotations

import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.word_codes import get_tokenizer_path
from tallyhouse.session import materialize
from tallyhouse.sources.table import Table
from tests.llm.corpora import (
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
    collect_records,
    with_conflicting_columns,
)
from tests.support import rows_of, write_file

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
BENCHMARK = Table("benchmark", "item_id bigint, text string")


def write_corpus(folder, rows, benchmark_texts):
    records = [
        {"doc_id": doc_id, "text": text, "lang": lang, "n_chars": len(text or "")}
        for doc_id, text, lang in rows
    ]
    write_file(folder / "documents.parquet", DOCUMENTS, records)
    write_file(
        folder / "benchmark.parquet",
        BENCHMARK,
        [{"item_id": 1, "text": text} for text in benchmark_texts],
    )
    return str(folder)


@pytest.fixture(scope="module")
def small_folder(samples):
    return str(samples / "sf0.001")


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = Random(1)
    shared_line = generate_text(rng, 60)
    german_text = generate_text(rng, 300, "de")
    benchmark_text = generate_text(rng, 25)
    original_text = f"{generate_text(rng, 30)}\n{shared_line}"
    unique_line = generate_text(rng, 40)
    rows = [
        *[
            (1, original_text, "en"),
            (2, german_text, "de"),
            (2, german_text, "de"),
            (3, generate_text(rng, 60_000), None),
        ],
        (None, generate_text(rng, 20), "en"),
        *[(10, None, "en"), (11, "", None), (12, "404 !!!", "en")],
        *[(20, original_text, "en"), (21, f"{shared_line}\n{unique_line}", "en")],
        (30, replace_random_words(rng, german_text, 2), "de"),
        (
            40,
            f"{generate_text(rng, 50)} {benchmark_text} {generate_text(rng, 50)}",
            "en",
        ),
    ]
    folder = write_corpus(tmp_path, rows, [benchmark_text, None])
    docs_df = input_df = with_conflicting_columns(
        read_table(spark, folder, "documents"), "score", "lines_removed", "leaks"
    )
    expected_ids = [doc_id for doc_id, _, _ in rows]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, ([10, 11, 12], [20], [2, 30], [40])
    ):
        docs_df = materialize(stage(spark, docs_df, folder), name)
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        records = collect_records(docs_df)
        assert sorted((row["doc_id"] for row in records), key=str) == sorted(
            expected_ids, key=str
        )
        assert docs_df.dtypes == input_df.dtypes and preserves_conflicting_columns(
            records
        )
        assert all(row["n_chars"] == len(row["text"]) for row in records)
    assert rows_of(docs_df.filter("doc_id = 21"), "text") == [(unique_line,)]
    encoded_df = corpus_pipeline.encode_documents(spark, docs_df, folder)
    assert rows_of(encoded_df, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id in (None, 1, 2, 3, 21)
    ]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert (
        result_df.columns == ["doc_id", "ids", "n_tokens", "round_trip"]
        and result_df.isEmpty()
    )


def test_language_id_accuracy_on_held_out_documents(spark, sample_folder):
    labels = dict(
        rows_of(read_table(spark, sample_folder, "documents"), "doc_id", "lang")
    )
    predictions = rows_of(queries.language_id(spark, sample_folder))
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in labels
    ]
    assert (
        np.mean(
            [
                labels[doc_id] == language
                for doc_id, held_out, language, _ in predictions
                if held_out
            ]
        )
        > 0.97
    )


def test_token_file_offsets_and_checksums_match_reference_tokenizer(
    spark, small_folder
):
    docs = rows_of(read_table(spark, small_folder, "documents"), "doc_id", "text")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))
    encoded_docs = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for _, text in docs
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (doc_id, offset, len(token_ids), zlib.crc32(token_ids))
        for (doc_id, _), offset, token_ids in zip(docs, offsets, encoded_docs)
    ]
    assert rows_of(queries.token_files(spark, small_folder)) == expected


def test_nearest_neighbour_recall_on_sample_vectors(spark, sample_folder):
    table = pq.read_table(f"{sample_folder}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(len(ids))
    exact_pairs = {
        (ids[row], neighbour_id)
        for row in np.flatnonzero(ids % 50 == 0)
        for neighbour_id in ids[np.argsort(-similarities[row])[:5]]
    }
    retrieved_pairs = rows_of(
        queries.vector_neighbours(spark, sample_folder), "query_id", "vec_id"
    )
    assert len(retrieved_pairs) == len(exact_pairs) and len(
        exact_pairs & set(retrieved_pairs)
    ) >= 0.9 * len(exact_pairs)


@pytest.mark.parametrize(
    ("query", "finding"),
    [
        (queries.line_dedup, "lines_removed > 0"),
        (queries.benchmark_leaks, "contaminated"),
        (queries.near_duplicates, "class_id < doc_id"),
        (queries.sentence_pieces, "round_trip AND n_tokens > 1000"),
    ],
)
def test_query_returns_one_row_per_sample_document(spark, small_folder, query, finding):
    result_df = materialize(query(spark, small_folder), "result")
    assert rows_of(result_df, "doc_id") == rows_of(
        read_table(spark, small_folder, "documents"), "doc_id"
    )
    assert 0 < result_df.filter(finding).count() < result_df.count() / 2

"""Preprocess raw documents into token IDs for training.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns, regardless of column names, and all return an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py FOLDER OUTPUT
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.language import filter_by_language_score, train_language_model
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.pieces import encode_and_verify
from tallyhouse.llm.queries import PIECE_MODEL
from tallyhouse.llm.word_codes import get_tokenizer_path
from tallyhouse.session import build_session, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents it cannot classify.

    Documents whose text is null or has no letters are dropped. A null ``lang`` alone does not exclude a document,
    but if no document is labelled, all are dropped. Duplicate rows are kept or dropped together.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def cut_repeated_blocks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks seen in earlier documents, update ``n_chars``, and drop documents that become blank.

    Documents with no removed lines pass through unchanged, including those with null or empty text.
    Duplicate rows are treated identically.
    """
    deduped = dedup_lines(docs.select("doc_id", "text", struct("*").alias("own")))
    is_unchanged = col("lines_removed") == 0
    n_chars = when(is_unchanged, col("own.n_chars")).otherwise(length("text"))
    updated_row = (
        col("own").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return (
        deduped.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(updated_row.alias("own"))
        .select("own.*")
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster, and deduplicate identical rows.

    Null IDs sort last. Texts that are null or contain no words are never considered duplicates.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the benchmark table. Null and empty texts never match."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``. Null text yields null IDs."""
    return encode_and_verify(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_blocks),
    ("jaccard_join", keep_one_per_class),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into token ids that are ready for training."
    )
    parser.add_argument(
        "folder", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder that takes the token ids as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
